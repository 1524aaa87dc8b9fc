"""Queries that reconcile observed streamers with stored user profiles."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.keys import distinct_keys, key_count_aggregates, matched_keys
from airtally.plans import reconcile, streamers
from airtally.schemas import USER_HEADER
from airtally.scratch import new_scratch_dir
from airtally.sources import tsv
from airtally.sources.dataset import stream_history, user_profiles


def find_missing_streamers(spark: SparkSession, folder: str) -> DataFrame:
    """Find observed streamers without a profile by reconciling TSV exports of both tables."""
    work_dir = new_scratch_dir(spark, "missing")
    tsv.write(stream_history(spark, folder), work_dir / "history", header=None)
    tsv.write(user_profiles(spark, folder), work_dir / "users", header=USER_HEADER)
    return reconcile.reconcile_files(
        spark, work_dir / "history", work_dir / "users"
    ).missing


def matched_streamer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs of observed streamers that have a profile."""
    return matched_keys(
        reconcile.get_streamer_status(
            stream_history(spark, folder), user_profiles(spark, folder)
        )
    )


def reconciliation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count known, observed and missing (observed but not known) IDs."""
    status = reconcile.get_streamer_status(
        stream_history(spark, folder), user_profiles(spark, folder)
    )
    return status.agg(*key_count_aggregates())


def missing_key_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return (ID, login) pairs with no matching profile: unknown streamers and stale logins."""
    return reconcile.find_missing_logins(
        stream_history(spark, folder), user_profiles(spark, folder)
    )


def distinct_key_tuples(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct (game, streamer) pairs, selecting the key columns by position."""
    return distinct_keys(stream_history(spark, folder), [7, 2])


def profile_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily counts of observed and new streamers, and the share with a profile."""
    return streamers.compute_daily_profile_coverage(
        stream_history(spark, folder), user_profiles(spark, folder)
    )
