"""Corpus pipeline tests. The insult used as test data is synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from airtally.scratch import materialize
from tests.builders import to_multiset, to_tuples
from tests.llm.corpora import documents, generate_text
from tests.llm.test_packing import PIECE_COLUMNS, expected_pieces, sequence_lengths

ORIGINAL = generate_text("original", 20_000)
PASSAGE = generate_text("passage", 100)

CLEAN_DOCS = [
    (1, ORIGINAL),
    (None, generate_text(2, 50)),
    (3, None),
    (4, generate_text(4, 90)),
    (4, generate_text(5, 90)),
]
TOXIC_DOCS = [(0, f"{ORIGINAL} You idiot.")]
EXACT_DUPLICATE_DOCS = [
    (10, ORIGINAL.replace(" ", "\n")),
    (11, ""),
    (4, generate_text(4, 90)),
]
NEAR_DUPLICATE_DOCS = [(20, f"{ORIGINAL} more")]
SHARED_PASSAGE_DOCS = [
    (30, f"first:{PASSAGE}!"),
    (31, f"second;{PASSAGE}?"),
    (32, PASSAGE[:450]),
]
TRIMMED_DOCS = [(30, "first:!"), (31, "second;?")]


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows):
        documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
        pq.write_table(
            pa.table({"doc_id": [0, 1], "toxic": [1, 0]}), tmp_path / "labels.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_only_targeted_content(spark, corpus):
    overlapping_docs = [
        (n, f"{generate_text(n, 300)} {text}") for n, text in SHARED_PASSAGE_DOCS[:2]
    ] + SHARED_PASSAGE_DOCS[2:]
    trimmed_docs = [(n, f"{generate_text(n, 300)} {text}") for n, text in TRIMMED_DOCS]
    data_dir = corpus(
        CLEAN_DOCS
        + overlapping_docs
        + NEAR_DUPLICATE_DOCS
        + EXACT_DUPLICATE_DOCS
        + TOXIC_DOCS
    )
    remaining_by_stage = [
        overlapping_docs + NEAR_DUPLICATE_DOCS + EXACT_DUPLICATE_DOCS,
        overlapping_docs + NEAR_DUPLICATE_DOCS,
        overlapping_docs,
        trimmed_docs,
    ]
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (name, stage), remaining_docs in zip(
        filter_stages, remaining_by_stage, strict=True
    ):
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        assert to_multiset(docs_df.select("doc_id", "text")) == Counter(
            CLEAN_DOCS + remaining_docs
        ), name
    packed = packing_stage(spark, docs_df, data_dir).toArrow()
    assert to_multiset(packed.select(PIECE_COLUMNS)) == expected_pieces(
        CLEAN_DOCS + trimmed_docs
    )
    assert sequence_lengths(packed)


def test_removes_shared_passage_above_word_threshold_but_below_byte_threshold(spark):
    words = [f"w{i}" for i in range(100)]
    passage = " ".join(words[:51])
    short_passage = " ".join(words[51:])
    assert len(passage.encode()) < 400
    unchanged_docs = [(3, f"e {short_passage} f"), (4, f"g {short_passage} h")]
    docs_df = documents(
        spark, [(1, f"a {passage} b"), (2, f"c\n{passage}"), *unchanged_docs]
    )
    deduplicated_df = corpus_pipeline.suffix_array_dedup(spark, docs_df, "")
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        [(1, "a  b"), (2, "c\n"), *unchanged_docs]
    )


def test_empty_corpus_returns_no_pieces(spark, corpus):
    assert to_tuples(corpus_pipeline.run(spark, corpus([]))) == []
