"""Queries that run each corpus operator on its full table, as functions of `(spark, folder)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm import corpus
from airtally.llm.bpe import encode
from airtally.llm.exact_dedup import find_exact_duplicates
from airtally.llm.licenses import scan_licenses
from airtally.llm.packing import tokenize_into_pieces, pack_pieces
from airtally.llm.repeats import find_repeats
from airtally.llm.rows import text_bytes
from airtally.llm.search import quantise, top_k
from airtally.llm.sharding import assign_shards
from airtally.llm.simhash import find_near_duplicates
from airtally.llm.toxic_lexicon import learn_insults
from airtally.llm.toxicity import score_toxicity
from airtally.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from airtally.scratch import materialize

NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16

# Fifty words of typical prose count as a passage, although they rarely reach the byte threshold.
PASSAGE_WORDS = 50

NUM_NEIGHBOURS = 5
QUERY_ID_STRIDE = 50

PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, so that shard row counts differ by at most one."""
    manifest = corpus.documents(spark, folder).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    return assign_shards(materialize(manifest), "doc_id", NUM_SHARDS).select(
        *manifest.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = score_toxicity(
        corpus.documents(spark, folder), learn_corpus_insults(spark, folder)
    )
    return scored.select(
        "doc_id", corpus.is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's repeated passages of at least 400 bytes and hash the remaining text.

    Repeated sequences of at least 50 words, of any byte length, are reported in separate columns.
    """
    docs = corpus.documents(spark, folder).select("doc_id", "text")
    kept_bytes = F.coalesce("kept_bytes", F.lit(b""))
    word_span_bytes = F.aggregate(
        "word_spans", F.lit(0), lambda acc, span: acc + (span.end - span.start)
    )
    return find_repeats(docs, min_words=PASSAGE_WORDS, words_apart=True).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length(kept_bytes)).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(kept_bytes, 256).alias("kept_sha256"),
        word_span_bytes.cast("long").alias("n_repeated_word_bytes"),
        F.size("word_spans").cast("long").alias("n_repeated_word_spans"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences each document declares and their most restrictive category."""
    return scan_licenses(corpus.documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other vectors by inner product for each id divisible by 50."""
    vectors = quantise(corpus.embeddings(spark, folder))
    return top_k(
        vectors.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 1024-token sequences."""
    return build_packing_plan(corpus.documents(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to the character models."""
    return filter_urls(corpus.pages(spark, folder), URL_RULES).drop("url")


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = corpus.tokenizer_file(WORD_TOKENIZER)
    return encode(corpus.documents(spark, folder), tokenizer, decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return find_near_duplicates(corpus.documents(spark, folder)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate group size and retained id, after normalising whitespace."""
    return find_exact_duplicates(corpus.documents(spark, folder)).drop("text_hash")


def learn_corpus_insults(spark: SparkSession, folder: str) -> dict[str, float]:
    """Learn the insult lexicon from the corpus's training labels."""
    return learn_insults(
        corpus.documents(spark, folder), corpus.read_training_labels(spark, folder)
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack `docs`, replacing each piece's tokens with a checksum."""
    pieces = tokenize_into_pieces(docs, corpus.tokenizer_file(PACKING_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))
