"""Turn raw documents into packed training sequences using the operators in `airtally.llm`.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus folder, and processes the full
output of the previous stage. All stages but the last preserve the columns of `docs`. Null text is
treated as empty, so such rows are deduplicated to one, which is packed as a single end token.
Duplicate rows are also reduced to one, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from airtally.llm import corpus
from airtally.llm.exact_dedup import drop_exact_duplicates
from airtally.llm.queries import PASSAGE_WORDS, learn_corpus_insults, build_packing_plan
from airtally.llm.repeats import remove_repeats
from airtally.llm.simhash import drop_near_duplicates
from airtally.llm.toxicity import drop_toxic
from airtally.scratch import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using insult terms learned from the corpus's labelled documents."""
    return drop_toxic(docs, learn_corpus_insults(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the first."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates found by SimHash."""
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages and drop documents that contain nothing else."""
    return remove_repeats(docs, min_words=PASSAGE_WORDS)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output in the shared folder."""
    docs = corpus.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
