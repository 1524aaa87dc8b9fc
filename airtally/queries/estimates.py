"""Approximate queries based on sketches or ML models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airtally.models import games, streamers, viewers
from airtally.plans import estimates
from airtally.scratch import new_scratch_dir
from airtally.sources.dataset import stream_history, user_profiles

FORECAST_FROM = datetime(2024, 3, 1)


def approx_reconciliation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of known, observed and missing (observed but not known) IDs."""
    return estimates.reconciliation_counts(
        stream_history(spark, folder), user_profiles(spark, folder)
    )


def approx_missing_streamers(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing streamers using a stored filter of known IDs.

    A few missing streamers may be omitted, but a known streamer is never returned.
    """
    known_ids_filter = estimates.store_known_ids_filter(
        user_profiles(spark, folder), new_scratch_dir(spark, "known-ids")
    )
    return estimates.find_missing_ids_approx(
        stream_history(spark, folder), known_ids_filter
    )


def approx_rolling_streamers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each game's distinct streamers per day and over the trailing week."""
    sketch_dir = new_scratch_dir(spark, "daily-streamers")
    daily_sketches = estimates.store_daily_streamer_sketches(
        stream_history(spark, folder), sketch_dir
    )
    return estimates.estimate_rolling_streamers(daily_sketches)


def approx_viewer_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of viewer count per game."""
    return estimates.estimate_viewer_quantiles(stream_history(spark, folder))


def approx_frequent_title_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent words and tags in stream titles."""
    return estimates.find_frequent_title_words(stream_history(spark, folder))


def predict_broadcaster_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each streamer's broadcaster type from streaming behaviour."""
    return streamers.predict_broadcaster_type(
        stream_history(spark, folder), user_profiles(spark, folder)
    )


def cluster_streamers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster streamers into six segments by audience size, streaming time and game variety."""
    return streamers.segment_streamers(stream_history(spark, folder))


def infer_missing_game(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the game of unlabelled and held-out broadcasts from their title and streamer."""
    return games.infer_games(stream_history(spark, folder))


def forecast_broadcast_viewers(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast hourly viewer counts from `FORECAST_FROM` onward, training on earlier data."""
    return viewers.forecast_next_hour(stream_history(spark, folder), FORECAST_FROM)


def detect_inflated_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Score each broadcast by how far its peak viewer count exceeds its streamer's baseline."""
    return viewers.score_inflation(
        stream_history(spark, folder), user_profiles(spark, folder)
    )
