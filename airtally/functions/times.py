"""Helpers for UTC timestamps stored as `timestamp_ntz`.

`date_format`, `date_trunc` and `timestamp_diff` convert such values through the session time zone,
which shifts those that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.schemas import TEXT, TIME

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast(TIME)


def parse_capture_time(text: Column) -> Column:
    """Strictly parse a `yyyy-MM-dd HH:mm:ss` timestamp; return null if it is invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), text.try_cast(TIME)
    )


def parse_service_time(text: Column) -> Column:
    """Strictly parse a `yyyy-MM-ddTHH:mm:ssZ` timestamp; return null if it is invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}Z\z"),
        text.substr(1, 19).try_cast(TIME),
    )


def parse_run_id(run_id: Column) -> Column:
    """Strictly parse a `yyyyMMddHHmmss` run ID as a timestamp; return null if it is invalid."""
    pattern = r"\A(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z"
    formatted = F.regexp_replace(run_id, pattern, "$1-$2-$3 $4:$5:$6")
    return F.when(run_id.rlike(pattern), parse_capture_time(formatted))


def format_capture_time(time: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return time.cast(TEXT).substr(1, 19)


def format_run_id(time: Column) -> Column:
    """Format a timestamp as `yyyyMMddHHmmss`."""
    return F.translate(format_capture_time(time), "-: ", "")


def hours_interval(hours: int) -> Column:
    return F.expr(f"INTERVAL {hours} HOURS")


def hour_start(time: Column) -> Column:
    return time.cast("date").cast(TIME) + F.hour(time) * hours_interval(1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference in seconds, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18, 6)")


def time_bucket(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing `time`, counted from the Unix epoch."""
    return F.floor(
        (time - time_literal(datetime(1970, 1, 1))).cast("long") / bucket_seconds
    )
