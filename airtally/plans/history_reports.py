"""Data quality and completeness reports on the observation history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.text import is_count, null_to_empty, parse_boolean
from airtally.functions.times import (
    hour_start,
    hours_interval,
    parse_capture_time,
    parse_service_time,
    seconds_between,
)
from airtally.operators.sliced import SlicedWindow
from airtally.plans.observations import get_valid_observations
from airtally.scratch import checkpoint


def profile_data_quality(history: DataFrame) -> DataFrame:
    """Return the row, blank, malformed and distinct counts and the max length of each column."""
    name, value = F.col("column_name"), F.col("value")
    value_counts = (
        history.unpivot([], history.columns, "column_name", "value")
        .groupBy(name, null_to_empty(value).alias("value"))
        .agg(F.count("*").alias("copies"))
    )
    # Validate once per distinct value rather than once per row.
    is_malformed = (
        F.when(value == "", False)
        .when(name == "captured_at", parse_capture_time(value).isNull())
        .when(name == "streamer_start_time", parse_service_time(value).isNull())
        .when(name == "maturity", parse_boolean(value).isNull())
        .when(name == "viewer_count", ~is_count(value))
    )
    column_stats = value_counts.groupBy(name).agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.when(value == "", F.col("copies"))).alias("blank_count"),
        F.sum(F.when(is_malformed, F.col("copies"))).alias("malformed_count"),
        F.count_if(value != "").alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
    )
    column_names = history.sparkSession.tvf.explode(F.lit(history.columns)).toDF(
        "column_name"
    )
    return column_names.join(column_stats, "column_name", "left").fillna(0)


def _hourly_window() -> SlicedWindow:
    """Return a window ordered by `hour_start`, for tables with one row per hour."""
    return SlicedWindow([], F.year("hour_start"), ["hour_start"])


def capture_gaps(history: DataFrame) -> DataFrame:
    """Return collector outages: ranges of consecutive clock hours with no observations."""
    hour = hour_start(parse_capture_time(F.col("captured_at")))
    captured_hours = (
        history.select("captured_at").distinct().select(hour.alias("hour_start"))
    )
    lagged = _hourly_window().lag(
        captured_hours.distinct().dropna(), ["hour_start"], "before"
    )
    gaps = lagged.select(
        (F.col("before.hour_start") + hours_interval(1)).alias("gap_start"),
        F.col("hour_start").alias("gap_end"),
    )
    missing_hours = seconds_between(F.col("gap_start"), F.col("gap_end")) / 3600
    return gaps.filter("gap_start < gap_end").withColumn(
        "missing_hours", missing_hours.cast("long")
    )


def compute_hourly_churn(history: DataFrame) -> DataFrame:
    """Count the broadcasts that appeared, continued and vanished between adjacent captured hours.

    A broadcast continues if and only if it was last seen in the previous captured hour. Grouping
    by current and last-seen hour therefore avoids comparing each hour's set of broadcasts.
    """
    stream_hours = (
        get_valid_observations(history).select("stream_id", "hour_start").distinct()
    )
    # Each broadcast has at most one row per hour, which bounds the window partition size.
    last_seen = F.lag("hour_start").over(
        Window.partitionBy("stream_id").orderBy("hour_start")
    )
    transitions = checkpoint(
        stream_hours.withColumn("previous_hour", last_seen)
        .groupBy("hour_start", "previous_hour")
        .agg(F.count("*").alias("continued"))
    )
    live_counts = transitions.groupBy("hour_start").agg(
        F.sum("continued").alias("live")
    )
    return (
        _hourly_window()
        .lag(live_counts, ["hour_start", "live"], "before")
        .selectExpr(
            "*", "before.hour_start AS previous_hour", "before.live AS previous_live"
        )
        .join(transitions, ["hour_start", "previous_hour"], "left")
        .fillna(0)
        .selectExpr(
            "hour_start",
            "previous_hour",
            "live",
            "live - continued AS appeared",
            "continued",
            "previous_live - continued AS vanished",
        )
    )
