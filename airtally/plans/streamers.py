"""Streamer and broadcast analytics derived from the stream history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.text import ascii_lower
from airtally.operators.components import connected_components
from airtally.operators.sliced import SlicedWindow, with_group_aggregate
from airtally.plans.observations import get_typed_observations, get_valid_observations
from airtally.schemas import STREAMER_ID_COLUMN
from airtally.scratch import checkpoint


def broadcasts(history: DataFrame) -> DataFrame:
    """Return one row per broadcast with its time range, game count and viewer metrics."""
    broadcast_keys = ["stream_id", STREAMER_ID_COLUMN]
    # Grouping sets give both distinct counts in one scan: a row per broadcast hour and per game.
    distinct_columns = ["hour_start", "game_id"]
    partial_aggregates = (
        get_typed_observations(history)
        .groupingSets(
            [[*broadcast_keys, name] for name in distinct_columns],
            *broadcast_keys,
            *distinct_columns
        )
        .agg(
            F.min("streamer_start_time").alias("started_at"),
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
            F.max("viewer_count").alias("viewers"),
        )
    )
    return partial_aggregates.groupBy(broadcast_keys).agg(
        F.min("started_at").alias("started_at"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("hour_start").alias("hours_seen"),
        F.expr("count_if(game_id != '')").alias("games"),
        F.max("viewers").alias("peak_viewers"),
        F.expr("sum(viewers) FILTER (WHERE hour_start IS NOT NULL)").alias(
            "viewer_hours"
        ),
    )


def find_login_changes(history: DataFrame) -> DataFrame:
    """Detect streamer login changes, which the insert-only user table does not record."""
    logins = (
        get_valid_observations(history)
        .filter("streamer_login_name != ''")
        .groupBy(STREAMER_ID_COLUMN, "captured_at")
        .agg(F.max("streamer_login_name").alias("login"))
    )
    streamer_window = SlicedWindow(
        [STREAMER_ID_COLUMN], F.to_date("captured_at"), ["captured_at"]
    )
    return (
        streamer_window.lag(logins, ["captured_at", "login"], "before")
        .filter("login != before.login")
        .selectExpr(
            STREAMER_ID_COLUMN,
            "captured_at AS changed_at",
            "before.captured_at AS previous_seen_at",
            "before.login AS old_login",
            "login AS new_login",
        )
    )


def _get_active_days(history: DataFrame) -> DataFrame:
    """Return one row per streamer and active day, with the first active day as `cohort_date`."""
    active_days = (
        get_valid_observations(history)
        .select(STREAMER_ID_COLUMN, "capture_date")
        .distinct()
    )
    return active_days.withColumn(
        "cohort_date",
        F.min("capture_date").over(Window.partitionBy(STREAMER_ID_COLUMN)),
    )


def retention(history: DataFrame) -> DataFrame:
    """Compute retention for each daily cohort of new streamers by day offset."""
    day_offset = F.datediff("capture_date", "cohort_date").alias("day_offset")
    # The whole cohort is active on its first day, so the maximum daily count is the cohort size.
    cohort_size = F.max("active_streamers").over(Window.partitionBy("cohort_date"))
    return (
        _get_active_days(history)
        .groupBy("cohort_date", day_offset)
        .agg(F.count("*").alias("active_streamers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_streamers") / F.col("cohort_size"))
    )


def compute_daily_profile_coverage(
    history: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute daily counts of observed, new and missing streamers, and the share with a profile."""
    known_ids = profiles.select("user_id").distinct()
    return (
        _get_active_days(history)
        .join(known_ids, F.col(STREAMER_ID_COLUMN) == F.col("user_id"), "left")
        .groupBy("capture_date")
        .agg(
            F.count("*").alias("seen_ids"),
            F.expr("count_if(capture_date = cohort_date)").alias("new_ids"),
            F.expr("count_if(user_id IS NULL)").alias("missing_ids"),
        )
        .withColumn("coverage", F.expr("(seen_ids - missing_ids) / seen_ids"))
    )


def find_identity_groups(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Group user IDs transitively linked by shared logins, using the minimum ID as `group_id`."""
    user_logins = checkpoint(
        profiles.select("user_id", "login")
        .union(history.select(STREAMER_ID_COLUMN, "streamer_login_name"))
        .filter("user_id != '' AND login != ''")
        .withColumn("login", ascii_lower("login"))
        .distinct()
    )
    # Linking each ID to its login's minimum ID yields the same components as linking all pairs.
    edges = with_group_aggregate(
        user_logins, "login", F.min, F.col("user_id"), "first", spread_by="user_id"
    )
    components = connected_components(edges.select("user_id", "first")).toDF(
        "user_id", "group_id"
    )
    members = components.union(components.select("group_id", "group_id").distinct())
    members_with_size = with_group_aggregate(
        members, "group_id", F.sum, F.lit(1), "size", spread_by="user_id"
    )
    return (
        user_logins.select("user_id")
        .distinct()
        .join(members_with_size, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(group_id, user_id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )
