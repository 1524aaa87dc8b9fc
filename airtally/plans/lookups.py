"""Extract profiles and metrics from stored user service responses.

A successful response is a *hit* if it contains records (the first is the profile), and a *miss*
otherwise. The latest successful response for an id takes precedence: a later miss overrides a hit,
but a later failure does not. Rows that share a `lookup_id` are duplicates of the same response.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.functions.responses import decode
from airtally.functions.text import fields_as_text, null_to_empty
from airtally.functions.times import format_capture_time, seconds_between
from airtally.operators.keys import max_row_per_key
from airtally.plans.feed import run_id
from airtally.plans.feed_reports import rate_per_second
from airtally.schemas import PROFILE_FIELDS


def decode_lookups(
    lookups: DataFrame, columns: Sequence[str] = ("login",)
) -> DataFrame:
    """Decode each response body into `is_good`, `is_hit` and the profile `columns` as strings."""
    fields = {name: PROFILE_FIELDS[name] for name in columns}
    decoded = decode(lookups, StructType(list(fields.values())))
    return decoded.withColumn("record", F.get("data", 0)).select(
        *[name for name in lookups.columns if name != "body"],
        "is_good",
        (F.col("item_count") > 0).alias("is_hit"),
        *fields_as_text("record", fields),
    )


def hits(lookups: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `user_id`, `fetched_at`, `lookup_id` and the profile `columns` for every hit."""
    hit_rows = decode_lookups(lookups, columns).filter("is_hit")
    return hit_rows.select(
        F.col("requested_id").alias("user_id"), "fetched_at", "lookup_id", *columns
    )


def extract_found_profiles(lookups: DataFrame) -> DataFrame:
    """Return a user table row for each id whose latest successful response is a hit."""
    successful = decode_lookups(lookups, list(PROFILE_FIELDS)).filter("is_good")
    latest = max_row_per_key(
        successful.select(
            "requested_id", "fetched_at", "lookup_id", "is_hit", *PROFILE_FIELDS
        ),
        ["requested_id"],
        ["fetched_at", "lookup_id"],
    )
    return latest.filter("is_hit").select(
        F.col("requested_id").alias("user_id"), *PROFILE_FIELDS
    )


def find_closed_accounts(lookups: DataFrame) -> DataFrame:
    """Return each non-empty `user_id` whose latest successful response is a miss.

    `confirmed_at` is the timestamp of that response.
    """
    successful = decode_lookups(lookups.filter("requested_id != ''")).filter("is_good")
    latest = max_row_per_key(
        successful.select("requested_id", "fetched_at", "lookup_id", "is_hit"),
        ["requested_id"],
        ["fetched_at", "lookup_id"],
    )
    misses = latest.filter("NOT is_hit")
    return misses.selectExpr("requested_id AS user_id", "fetched_at AS confirmed_at")


def left_join_profiles(ids: DataFrame, lookups: DataFrame) -> DataFrame:
    """Left join the distinct `ids` to their profiles. Unmatched ids get null profile columns."""
    joined = ids.toDF("user_id").join(
        extract_found_profiles(lookups), "user_id", "left"
    )
    return joined.select(
        "user_id", F.col("login").isNotNull().alias("is_found"), *PROFILE_FIELDS
    )


def compute_run_metrics(lookups: DataFrame) -> DataFrame:
    """Compute hits, misses, failures, throughput and peak request rate for each lookup run."""
    count_conditions = {
        "requests": "true",
        "hits": "is_hit",
        "misses": "is_good AND NOT is_hit",
        "failures": "NOT is_good",
        "throttled": "http_status = 429",
    }
    per_second = (
        decode_lookups(lookups)
        .drop("requested_id", "login")
        .distinct()
        .groupBy(run_id(), format_capture_time(F.col("fetched_at")))
        .agg(
            *[
                F.expr(f"count_if({condition})").alias(name)
                for name, condition in count_conditions.items()
            ],
            F.min("run_started_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
        )
    )
    elapsed = seconds_between(F.min("started_at"), F.max("ended_at")).cast("double")
    per_run = per_second.groupBy("run_id").agg(
        *[F.sum(name).alias(name) for name in count_conditions],
        elapsed.alias("elapsed_seconds"),
        F.max("requests").alias("peak_per_second"),
    )
    rate = rate_per_second("hits", "elapsed_seconds").alias("users_per_second")
    return per_run.select(
        "run_id", *count_conditions, "elapsed_seconds", rate, "peak_per_second"
    )


def find_unresolved_ids(
    history: DataFrame, profiles: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return the missing ids that a refresh cannot resolve, with the reason and attempt count."""
    missing_ids = (
        history.groupBy(null_to_empty("streamer_user_id").alias("user_id"))
        .agg(F.count("*").alias("observations"))
        .join(profiles.select("user_id").distinct(), "user_id", "anti")
    )
    latest_success = F.max(
        F.when(F.col("is_good"), F.struct("fetched_at", "lookup_id", "is_hit"))
    )
    lookup_stats = (
        decode_lookups(lookups)
        .groupBy(F.col("requested_id").alias("user_id"))
        .agg(
            F.count_distinct("lookup_id").alias("attempts"),
            F.max("fetched_at").alias("last_asked_at"),
            latest_success["is_hit"].alias("is_found"),
        )
    )
    return (
        missing_ids.join(lookup_stats, "user_id", "left")
        .filter("is_found IS NOT TRUE")
        .selectExpr(
            "user_id AS streamer_user_id",
            """CASE WHEN attempts IS NULL THEN 'never_asked'
                    WHEN is_found IS NULL THEN 'only_failures'
                    ELSE 'not_found' END AS reason""",
            "coalesce(attempts, 0) AS attempts",
            "last_asked_at",
            "observations",
        )
    )
