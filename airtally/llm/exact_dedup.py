"""Exact deduplication by content-defined chunk signatures, using only built-in Spark functions.

Each text is split into chunks, and each distinct chunk gets a collision-checked identifier. Two
texts are equal if their signatures (ordered lists of identifiers) are equal. Text is shuffled once,
as distinct chunks, to detect hash collisions. Later stages shuffle only signatures, which are about
1% of the size of the text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.text import null_to_empty
from airtally.llm.rows import filter_kept_rows, dedup_priority, text_hash
from airtally.operators.joins import broadcast_if_small
from airtally.operators.sliced import hash_slice
from airtally.scratch import materialize

# Matches any run of whitespace that is not already a single space.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))"

# A chunk ends after a phrase whose hash is divisible by `PHRASES_PER_CHUNK`, so boundaries depend
# on the preceding content rather than on offsets. `MAX_PHRASES` caps chunk size in repetitive text.
_PHRASE_PATTERN = r"[^.!?]{1,512}[.!?]?|[.!?]{1,512}"
PHRASES_PER_CHUNK = 16
MAX_PHRASES = 256

_ROW_KEY_COLUMNS = ["doc_id", "text_hash", "text_sha256"]


def find_exact_duplicates(
    docs: DataFrame, chunk_hash: Callable[[str], Column] = F.xxhash64
) -> DataFrame:
    """Group documents whose texts are equal after collapsing ASCII whitespace to single spaces.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` of the
    normalised text, and `text_hash`. Null text is treated as empty. Exactly one row per group is
    kept, even among identical rows: the one with the lowest `doc_id`, nulls last. Other columns are
    ignored. The result does not depend on `chunk_hash`, regardless of its collision rate.
    """
    signatures_df = materialize(
        _build_chunk_signatures(chunks(docs), chunk_hash)
    ).withColumn("slice", hash_slice("doc_id"))
    signature_window = Window.partitionBy("recipe")
    groups_df = (
        signatures_df.groupBy("recipe", "slice")
        .agg(
            F.min(dedup_priority()).alias("keeper"), F.sum("copies").alias("group_size")
        )
        .withColumn("keeper", F.min("keeper").over(signature_window))
        .withColumn("group_size", F.sum("group_size").over(signature_window))
    )
    return (
        signatures_df.join(groups_df, ["recipe", "slice"])
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            ((dedup_priority() == F.col("keeper")) & (F.col("copy") == 1)).alias(
                "kept"
            ),
            "text_sha256",
            "text_hash",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, unchanged and with all their columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))


def chunks(docs: DataFrame) -> DataFrame:
    """Split each normalised text into (`position`, `chunk`) rows. Empty text is one empty chunk."""
    normalised_text = F.regexp_replace(
        null_to_empty("text"), _IRREGULAR_WHITESPACE, " "
    )
    phrases_df = docs.select(
        "doc_id", text_hash(), normalised_text.alias("normalised")
    ).select(
        "doc_id",
        "text_hash",
        F.sha2("normalised", 256).alias("text_sha256"),
        F.regexp_extract_all("normalised", F.lit(_PHRASE_PATTERN), 0).alias("phrases"),
    )
    num_phrases = F.size("phrases")

    def find_boundary(phrase: Column, index: Column) -> Column:
        is_boundary = (F.xxhash64(phrase) % PHRASES_PER_CHUNK == 0) & (
            index + 1 < num_phrases
        )
        return F.when(is_boundary, index + 1)

    def split_segment(end: Column, index: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            size = F.least(end - start, F.lit(MAX_PHRASES))
            return F.array_join(F.slice("phrases", start + 1, size), "")

        segment_start = F.coalesce(F.get("ends", index - 1), F.lit(0))
        return F.transform(
            F.sequence(
                segment_start, F.greatest(segment_start, end - 1), F.lit(MAX_PHRASES)
            ),
            build_chunk,
        )

    segment_ends = F.array_append(
        F.array_compact(F.transform("phrases", find_boundary)), num_phrases
    )
    # Use `posexplode_outer` so the optimizer does not infer a filter that re-chunks every text.
    exploded_chunks = F.posexplode_outer(F.flatten(F.transform("ends", split_segment)))
    return phrases_df.withColumn("ends", segment_ends).select(
        *_ROW_KEY_COLUMNS, exploded_chunks.alias("position", "chunk")
    )


def _build_chunk_signatures(
    chunks_df: DataFrame, chunk_hash: Callable[[str], Column]
) -> DataFrame:
    """Return the signature (`recipe`) and occurrence count (`copies`) of each distinct row.

    A chunk is identified by its hash if no other distinct chunk has the same hash. Chunks whose
    hashes collide are identified by their full text.
    """
    collisions_df = broadcast_if_small(
        chunks_df.select("chunk")
        .distinct()
        .groupBy(chunk_hash("chunk").alias("hash"))
        .agg(F.count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    signature_entry = F.struct(
        "position", "hash", F.when(F.isnotnull("rivals"), F.col("chunk")).alias("text")
    )
    return (
        chunks_df.withColumn("hash", chunk_hash("chunk"))
        .join(collisions_df, "hash", "left")
        .select(*_ROW_KEY_COLUMNS, signature_entry.alias("step"))
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_set("step")).alias("recipe"),
            F.count_if(F.col("step.position") == 0).alias("copies"),
        )
    )
