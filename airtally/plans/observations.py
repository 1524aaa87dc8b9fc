"""Validate raw string observations and cast them to typed columns.

An observation is *valid* if it has a parseable capture time, a stream id, a streamer id and a
well-formed viewer count. All audience reports are built on valid observations.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.text import is_count, parse_boolean
from airtally.functions.times import hour_start, parse_capture_time, parse_service_time
from airtally.schemas import TIME

VALIDATED_COLUMNS = ("captured_at", "stream_id", "streamer_user_id", "viewer_count")


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid row must satisfy, keyed by rejection reason."""
    return {
        "bad_time": parse_capture_time(F.col("captured_at")).isNotNull(),
        "no_stream_id": F.col("stream_id") != "",
        "no_streamer_id": F.col("streamer_user_id") != "",
        "bad_viewer_count": is_count(F.col("viewer_count")),
    }


def get_valid_observations(history: DataFrame) -> DataFrame:
    """Return valid rows with a typed time and viewer count, plus `capture_date` and `hour_start`.

    Only `VALIDATED_COLUMNS` are required. Other columns remain strings, with nulls replaced by ''.
    """
    captured_at = F.col("captured_at")
    typed_columns = {
        "captured_at": captured_at.try_cast(TIME),
        "viewer_count": F.col("viewer_count").try_cast("long"),
    }
    derived_columns = {
        "capture_date": captured_at.cast("date"),
        "hour_start": hour_start(captured_at),
    }
    valid_rows = history.filter(reduce(and_, _validation_rules().values()))
    return valid_rows.fillna("").withColumns(typed_columns).withColumns(derived_columns)


def get_typed_observations(history: DataFrame) -> DataFrame:
    """Return valid rows with start time and maturity also parsed, or null if malformed."""
    return get_valid_observations(history).withColumns(
        {
            "streamer_start_time": parse_service_time(F.col("streamer_start_time")),
            "maturity": parse_boolean(F.col("maturity")),
        }
    )


def rejects(history: DataFrame) -> DataFrame:
    """Return invalid rows unchanged, with every failed rule listed in `reasons`."""
    reasons = [
        F.when(rule, None).otherwise(reason)
        for reason, rule in _validation_rules().items()
    ]
    return history.withColumn("reasons", F.concat_ws(",", *reasons)).filter(
        "reasons != ''"
    )


def compute_hourly_peak_viewers(observations: DataFrame, *group_cols: str) -> DataFrame:
    """Return the peak `viewers` per broadcast, clock hour and `group_cols`.

    A broadcast captured several times in an hour is counted once. Summing its hourly peaks gives
    its viewer hours.
    """
    return observations.groupBy("stream_id", "hour_start", *group_cols).agg(
        F.max("viewer_count").alias("viewers")
    )
