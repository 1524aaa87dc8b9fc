"""Pre-load checks on the landing directory. Landed files are never moved or modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.tab_format import count_records
from airtally.functions.text import empty_to_null
from airtally.functions.times import parse_run_id, seconds_between
from airtally.operators.sliced import with_group_aggregate
from airtally.schemas import OBSERVATION_SCHEMA
from airtally.scratch import checkpoint
from airtally.sources.files import LocationLike
from airtally.sources.landing import is_loadable, read_in_place
from airtally.sources.tables import save_version
from airtally.sources.tsv import TsvFiles


def inventory(listing: DataFrame) -> DataFrame:
    """Return each file's size, loadable flag, run id and delay between the run and landing."""
    run_id = empty_to_null(
        F.regexp_extract("file_name", r"\Astream_([0-9]{14})\.tsv\z", 1)
    )
    delay = F.floor(seconds_between(parse_run_id(F.col("run_id")), F.col("landed_at")))
    return listing.withColumn("run_id", run_id).select(
        "file_name",
        "size_bytes",
        is_loadable(F.col("file_name")).alias("loadable"),
        "run_id",
        delay.cast("long").alias("delay_seconds"),
    )


def has_loadable_files(listing: DataFrame) -> bool:
    return not listing.filter(is_loadable(F.col("file_name"))).isEmpty()


def quarantine_malformed(
    spark: SparkSession, landing: LocationLike, quarantine: LocationLike
) -> DataFrame:
    """Save and return the records a load would reject, with their file, position and raw text."""
    return save_version(read_in_place(spark, landing, TsvFiles.rejects), quarantine)


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return snapshots that duplicate an earlier file's content, with their duplicate row counts.

    `files` must have `file_name`, `landed_at` and `file_text` (see
    `sources.landing.read_file_texts`). Contents are compared by SHA-256 digest to avoid shuffling
    the text.
    """
    fingerprints = checkpoint(
        files.filter(is_loadable(F.col("file_name"))).select(
            "file_name",
            "landed_at",
            F.sha2("file_text", 256).alias("digest"),
            count_records(F.col("file_text"), len(OBSERVATION_SCHEMA)).alias(
                "repeated_rows"
            ),
        )
    ).filter("repeated_rows > 0")
    arrival_order = F.struct("landed_at", "file_name")
    return (
        with_group_aggregate(
            fingerprints,
            "digest",
            F.min,
            arrival_order,
            "original",
            spread_by="file_name",
        )
        .selectExpr("file_name", "original.file_name AS original_file", "repeated_rows")
        .filter("file_name != original_file")
    )
