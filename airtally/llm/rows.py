"""Row keys and join helpers for documents whose ids may be duplicated or null."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from airtally.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_dimension,
)
from airtally.scratch import materialize

ROW_KEY = ["id_hash", "text_hash"]


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def sanitised_text() -> Column:
    """Return `text` that Python can decode: null becomes empty and invalid bytes become U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def text_hash() -> Column:
    """Hash `text` to distinguish documents that share a `doc_id`."""
    return F.xxhash64("text").alias("text_hash")


def id_hash() -> Column:
    """Hash `doc_id` into a join key that is never null."""
    return F.xxhash64("doc_id").alias("id_hash")


def dedup_priority() -> Column:
    """Return a sort key whose minimum is the row to keep: `doc_id` (nulls last), `text_hash`."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")


def store_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with the number of rows written."""
    observation = Observation()
    return (
        materialize(df.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )


def join_details(facts: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Left join a narrow `details` table, unique on `key`: broadcast if small, otherwise salted."""
    details, row_count = store_with_count(details)
    if row_count <= MAX_BROADCAST_ROWS:
        return facts.join(F.broadcast(details), key, "left")
    return join_dimension(facts, details, key)


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked `kept`, deduplicated by id and text.

    `decisions` must have `doc_id`, `text_hash` and `kept` for every row. Only dropped or duplicated
    keys are joined, which avoids shuffling the texts while those keys are few enough to broadcast.
    """
    dropped_or_duplicated = broadcast_if_small(
        decisions.groupBy(id_hash(), "text_hash")
        .agg(F.max("kept").alias("kept"), F.count("*").alias("copies"))
        .filter("NOT kept OR copies > 1")
    )
    flagged = docs.select(id_hash(), text_hash(), F.struct("*").alias("row")).join(
        dropped_or_duplicated, ROW_KEY, "left"
    )
    retained = flagged.filter("kept IS NULL")
    if not dropped_or_duplicated.filter("kept").isEmpty():
        retained = retained.unionByName(flagged.filter("kept").dropDuplicates(ROW_KEY))
    return retained.select("row.*")
