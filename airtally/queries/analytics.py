"""Queries on streamers, broadcasts, games and their audiences."""

from pyspark.sql import DataFrame, SparkSession

from airtally.plans import audience, enrichment, games, streamers
from airtally.scratch import new_scratch_dir
from airtally.sources.dataset import stream_history, user_lookups, user_profiles
from airtally.sources.tables import save_version


def enrich_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each valid observation with its streamer's stored profile."""
    return enrichment.with_stored_profile(
        stream_history(spark, folder), user_profiles(spark, folder)
    )


def enrich_observations_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Join each observation to the latest profile fetched as of its capture time."""
    return enrichment.with_profile_as_of(
        stream_history(spark, folder), user_lookups(spark, folder)
    )


def broadcast_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a summary table with one row per broadcast."""
    summary = streamers.broadcasts(stream_history(spark, folder))
    return save_version(summary, new_scratch_dir(spark, "broadcasts"))


def streamer_login_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return all streamer login changes found in the history."""
    return streamers.find_login_changes(stream_history(spark, folder))


def streamer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each daily cohort of new streamers that is active on later days."""
    return streamers.retention(stream_history(spark, folder))


def login_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group user IDs that are linked by shared logins."""
    return streamers.find_identity_groups(
        stream_history(spark, folder), user_profiles(spark, folder)
    )


def game_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a dimension table with each game's latest name and activity counts."""
    return save_version(
        games.build_game_dimension(stream_history(spark, folder)),
        new_scratch_dir(spark, "games"),
    )


def game_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Count game-to-game transitions within broadcasts and their net viewer change."""
    return games.switches(stream_history(spark, folder))


def game_streamer_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of games that have streamers in common."""
    return games.compute_streamer_overlap(stream_history(spark, folder))


def hourly_game_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly broadcast count, viewers and audience share per game."""
    return audience.hourly_by_game(stream_history(spark, folder))


def daily_top_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's ten most watched games with their previous day's rank."""
    return audience.daily_top_games(stream_history(spark, folder))


def top_streamers_by_game(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most watched streamers per game, joined to their profiles."""
    return audience.top_streamers(
        stream_history(spark, folder), user_profiles(spark, folder)
    )


def audience_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the audience by language, maturity and broadcaster type, with all subtotals."""
    return audience.by_segment(
        stream_history(spark, folder), user_profiles(spark, folder)
    )
