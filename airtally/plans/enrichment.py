"""Enrich observations with streamer profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.times import parse_service_time
from airtally.operators.joins import find_hot_keys, join_as_of, join_dimension
from airtally.plans.lookups import hits
from airtally.plans.observations import get_valid_observations
from airtally.plans.profiles import deduplicate_profiles
from airtally.schemas import STREAMER_ID_COLUMN


def with_stored_profile(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the streamer's profile and account age to each valid observation, without join fan-out."""
    facts = get_valid_observations(history).select(
        "captured_at", "stream_id", STREAMER_ID_COLUMN, "game_id", "viewer_count"
    )
    dimension = deduplicate_profiles(profiles).select(
        F.col("user_id").alias(STREAMER_ID_COLUMN),
        "display_name",
        "broadcaster_type",
        parse_service_time(F.col("created_at")).cast("date").alias("created_on"),
    )
    return join_dimension(
        facts, dimension, STREAMER_ID_COLUMN, find_hot_keys(history, STREAMER_ID_COLUMN)
    ).select(
        *facts.columns,
        F.col("display_name").isNotNull().alias("has_profile"),
        "display_name",
        "broadcaster_type",
        F.datediff(F.to_date("captured_at"), "created_on").alias("account_age_days"),
    )


def with_profile_as_of(history: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join each distinct observation to the latest profile fetched at or before its capture time."""
    observations = (
        get_valid_observations(history)
        .select(STREAMER_ID_COLUMN, "stream_id", "captured_at")
        .distinct()
    )
    profile_versions = hits(lookups, ["login", "broadcaster_type"]).withColumnsRenamed(
        {"user_id": STREAMER_ID_COLUMN, "fetched_at": "profile_fetched_at"}
    )
    hot_keys = find_hot_keys(
        history.select(STREAMER_ID_COLUMN).union(lookups.select("requested_id")),
        STREAMER_ID_COLUMN,
    )
    order_by = ["profile_fetched_at", "lookup_id"]
    return join_as_of(
        observations,
        profile_versions,
        STREAMER_ID_COLUMN,
        "captured_at",
        order_by,
        hot_keys,
    ).drop("lookup_id")
