"""Measure how a plain delimited table, with no quote or header handling, misparses snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.text import is_count
from airtally.schemas import OBSERVATION_SCHEMA, text_struct
from airtally.sources.files import Location, LocationLike
from airtally.sources.frames import from_rows
from airtally.sources.landing import entry_name, read_in_place, list_pending_names
from airtally.sources.tsv import TsvFiles

_FIELD_COUNT = len(OBSERVATION_SCHEMA)
_METRIC_COLUMNS = (
    "plain_rows",
    "true_rows",
    "intact_rows",
    "plain_viewers",
    "true_viewers",
)


def measure_parsing_errors(spark: SparkSession, staging_dir: LocationLike) -> DataFrame:
    """Compare plain and quote-aware parsing of each snapshot in a directory, without modifying it.

    Plain parsing (`plain_*`) treats every line ending in CRLF, CR or LF as a row and splits it on
    every tab. Quote-aware parsing (`true_*`) keeps the data records with 14 fields. `intact_rows`
    counts the rows common to both, matching duplicates one to one, and the viewer columns sum each
    parser's well-formed counts. Empty files report zeros. Rows are matched by digest, which avoids
    shuffling the text and distributes a large file across all tasks.
    """
    file_names = [(name,) for name in list_pending_names(Location.of(staging_dir))]
    digest_metrics = (
        read_in_place(spark, staging_dir, _parse_plain_and_quoted)
        .groupBy(entry_name(), "digest")
        .agg(
            F.expr("count_if(is_plain) AS plain_rows"),
            F.expr("count_if(NOT is_plain) AS true_rows"),
            F.expr("sum(viewers) FILTER (WHERE is_plain) AS plain_viewers"),
            F.expr("sum(viewers) FILTER (WHERE NOT is_plain) AS true_viewers"),
        )
        .withColumn("intact_rows", F.least("plain_rows", "true_rows"))
    )
    return (
        from_rows(spark, file_names, text_struct(["file_name"]))
        .unionByName(digest_metrics, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in _METRIC_COLUMNS])
    )


def _parse_plain_and_quoted(files: TsvFiles) -> DataFrame:
    plain_fields = F.slice(F.split("line", "\t", _FIELD_COUNT + 1), 1, _FIELD_COUNT)
    valid_records = files.records().filter("malformed IS NULL")
    return _summarize_rows(files.lines(), plain_fields, is_plain=True).union(
        _summarize_rows(
            valid_records, F.array(*OBSERVATION_SCHEMA.names), is_plain=False
        )
    )


def _summarize_rows(df: DataFrame, fields: Column, is_plain: bool) -> DataFrame:
    # Plain fields never contain a tab, so a quote-aware row has the same digest as a plain row only
    # if all fields are equal.
    viewers = F.get("fields", _FIELD_COUNT - 1)
    return df.withColumn("fields", fields).select(
        "file_name",
        F.lit(is_plain).alias("is_plain"),
        F.unhex(F.sha2(F.array_join("fields", "\t"), 256)).alias("digest"),
        F.when(is_count(viewers), viewers.cast("long")).alias("viewers"),
    )
