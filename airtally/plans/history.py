"""History table maintenance: repair, compaction and promotion to a typed table."""

from collections.abc import Collection
from datetime import date
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.text import null_to_empty
from airtally.functions.times import hour_start, parse_capture_time
from airtally.operators.keys import compare_keys, missing_keys
from airtally.plans.observations import get_typed_observations, rejects
from airtally.schemas import OBSERVATION_SCHEMA
from airtally.sources.files import Location, LocationLike
from airtally.sources.landing import read_pending_observations
from airtally.sources.tables import (
    RowCountMismatchError,
    Table,
    VersionedTable,
    replace_dates,
)

# The history is filtered by date only if the landed records have at most this many capture dates.
MAX_FILTERED_DAYS = 10_000

_MAX_RANGES = 64
_DAY_LENGTH = len("yyyy-MM-dd")


def _capture_date() -> Column:
    return parse_capture_time(F.col("captured_at")).cast("date")


def _capture_date_prefix() -> Column:
    """Return the prefix of `captured_at`, which is its date if the value is well-formed."""
    return null_to_empty("captured_at").substr(1, _DAY_LENGTH)


def filter_by_days(history: DataFrame, days: Collection[str]) -> DataFrame:
    """Return the rows whose `captured_at` starts with one of `days`, which need not be valid dates.

    The filter includes range predicates that can be pushed down to a Parquet scan for data skipping.
    """
    captured_at = F.col("captured_at")
    range_filters = []
    for chunk in batched(sorted(days), len(days) // _MAX_RANGES + 1):
        first, last = chunk[0], chunk[-1]
        in_range = captured_at.between(first, last)
        range_filters.append(
            in_range | captured_at.startswith(last)
            if len(last) == _DAY_LENGTH
            else in_range
        )
    pushdown_filter = reduce(
        or_, range_filters, captured_at.isNull() if "" in days else F.lit(False)
    )
    return history.filter(pushdown_filter & _capture_date_prefix().isin(list(days)))


def _compare_landed_to_history(landed: DataFrame, history: DataFrame) -> DataFrame:
    """Compare whole rows, flagging `is_seen` if in `landed` and `is_known` if in `history`.

    Landing holds a few days of data and the history holds years, so where possible the history is
    filtered to the landed dates before the shuffle.
    """
    landed_days = (
        landed.select(_capture_date_prefix()).distinct().take(MAX_FILTERED_DAYS + 1)
    )
    if len(landed_days) <= MAX_FILTERED_DAYS:
        history = filter_by_days(history, [day for (day,) in landed_days])
    return compare_keys(landed, history)


def repair(history: Table, landing: LocationLike) -> DataFrame:
    """Append the distinct landed records missing from `history`, and return the appended batch.

    Records go missing when a collector is interrupted between its two writes.
    """
    landed = read_pending_observations(history.spark, landing)
    batch_number = history.next_number()
    history.append(missing_keys(_compare_landed_to_history(landed, history.read())))
    return history.read_batch(batch_number)


def reconcile_landing_with_history(
    history: DataFrame, landing: LocationLike
) -> DataFrame:
    """For each hour of the landed dates, count the distinct rows in both sources and in only one.

    Rows counted in `only_landed` need a `repair`. Rows counted in `only_in_history` belong to a
    snapshot that was never published or was truncated in transit, and will not reach staging.
    """
    landed = read_pending_observations(history.sparkSession, landing)
    comparison = _compare_landed_to_history(landed, history)
    hour = hour_start(parse_capture_time(F.col("captured_at"))).alias("hour_start")
    hourly_counts = comparison.groupBy(hour).agg(
        F.expr("count_if(is_seen AND is_known)").alias("in_both"),
        F.expr("count_if(NOT is_known)").alias("only_landed"),
        F.expr("count_if(NOT is_seen)").alias("only_in_history"),
    )
    daily_landed_count = F.expr(
        "sum(in_both + only_landed) OVER (PARTITION BY to_date(hour_start))"
    )
    return (
        hourly_counts.withColumn("landed_that_day", daily_landed_count)
        .filter("hour_start IS NOT NULL AND landed_that_day > 0")
        .drop("landed_that_day")
    )


def compact(history: DataFrame, target: LocationLike) -> DataFrame:
    """Write and return a new version of `target`, deduplicated and partitioned by date.

    `copies` counts each row's occurrences. The version is committed only after the written counts
    are verified against the input row count.
    """
    deduplicated = (
        history.fillna("")
        .groupBy(OBSERVATION_SCHEMA.names)
        .agg(F.count("*").alias("copies"))
        .select(
            *OBSERVATION_SCHEMA.names, _capture_date().alias("capture_date"), "copies"
        )
    )
    table = VersionedTable(history.sparkSession, target, deduplicated.schema)
    with table.new_batch() as folder:
        # Rebalance to write few files per date while still splitting skewed dates across tasks.
        deduplicated.hint("rebalance", "capture_date").write.partitionBy(
            "capture_date"
        ).parquet(folder.uri)
        written_count = table.read_from(folder).agg(F.sum("copies")).first()[0] or 0
        if written_count != (expected_count := history.count()):
            raise RowCountMismatchError(
                f"the compacted table stands for {written_count} of {expected_count} rows"
            )
    return table.read()


def promote(
    history: DataFrame,
    target: LocationLike,
    quarantine: LocationLike,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Write valid rows to `target` and rejected rows to `quarantine`, and return the typed table.

    Both are partitioned by `capture_date`, and only the partitions present in `history` are
    overwritten. If `dates` is given, exactly those partitions are overwritten. Rows without a valid
    capture time are quarantined under a null date, but only when `dates` is omitted.
    """
    if dates is not None:
        history = filter_by_days(history, list(map(str, dates))).filter(
            _capture_date().isNotNull()
        )
    target = Location.of(target)
    valid_rows = get_typed_observations(history).select(
        "capture_date", *OBSERVATION_SCHEMA.names
    )
    rejected_rows = rejects(history).withColumn("capture_date", _capture_date())
    replace_dates(
        {target: valid_rows, quarantine: rejected_rows}, "capture_date", dates or ()
    )
    return (
        history.sparkSession.read.schema(valid_rows.schema)
        .parquet(target.uri)
        .select(valid_rows.columns)
    )
