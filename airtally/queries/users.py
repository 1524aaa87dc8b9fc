"""Queries on the user service and the user table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import replay
from airtally.operators.keys import distinct_keys, missing_keys
from airtally.plans import lookups, profile_requests, profiles
from airtally.plans.reconcile import get_streamer_status
from airtally.plans.refresh import live_lookup_source, refresh, stored_lookup_source
from airtally.schemas import PROFILE_SCHEMA, USER_HEADER, USER_LOOKUP_SCHEMA
from airtally.scratch import new_scratch_dir
from airtally.sources.dataset import (
    landing_files,
    stream_history,
    user_lookups,
    user_profiles,
)
from airtally.sources.landing import read_pending_observations
from airtally.sources.tables import Table, TsvTable, VersionedTable, save_version

USERS_URL = "https://api.example/users"


def _find_missing_ids(spark: SparkSession, folder: str) -> DataFrame:
    status_df = get_streamer_status(
        stream_history(spark, folder), user_profiles(spark, folder)
    )
    return missing_keys(status_df)


def refresh_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user table with missing streamers' profiles appended and flagged as `is_new`."""
    user_table = replay.create_working_copy(
        user_profiles(spark, folder), new_scratch_dir(spark, "refresh")
    )
    lookup_source = stored_lookup_source(user_lookups(spark, folder))
    refresh(stream_history(spark, folder), user_table, lookup_source)
    existing_df = user_table.read_batch(0).fillna("").withColumn("is_new", F.lit(False))
    return existing_df.union(user_table.read_since(1).withColumn("is_new", F.lit(True)))


def bootstrap_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new TSV user table by running an initial refresh on the landed snapshots."""
    work_dir = new_scratch_dir(spark, "bootstrap")
    landing_dir = replay.restore_files(
        landing_files(spark, folder), work_dir / "landing"
    )
    user_table = TsvTable(spark, work_dir / "users", PROFILE_SCHEMA, header=USER_HEADER)
    observations_df = read_pending_observations(spark, landing_dir)
    refresh(
        observations_df, user_table, stored_lookup_source(user_lookups(spark, folder))
    )
    return user_table.read()


def fetch_live_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Request each missing profile under the shared rate limit and return the profiles added.

    The service is simulated from recorded lookups. `python -m airtally refresh` calls a real one.
    """
    work_dir = new_scratch_dir(spark, "fetch")
    service = replay.replay_user_service(user_lookups(spark, folder))
    response_table = Table(spark, work_dir / "responses", USER_LOOKUP_SCHEMA)
    return refresh(
        stream_history(spark, folder),
        replay.create_working_copy(user_profiles(spark, folder), work_dir / "users"),
        live_lookup_source(service, response_table),
    ).added


def throttled_profile_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the request outcome per missing id, simulating the service from recorded lookups."""
    responses_df = profile_requests.request_profiles(
        _find_missing_ids(spark, folder),
        replay.replay_user_service(user_lookups(spark, folder)),
        Table(spark, new_scratch_dir(spark, "responses"), USER_LOOKUP_SCHEMA),
    )
    return profile_requests.summarize_request_outcomes(responses_df)


def lookup_request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each missing id's request URL and the earliest send time the rate limit allows."""
    return profile_requests.build_request_plan(
        _find_missing_ids(spark, folder), USERS_URL
    )


def lookup_profiles_left(spark: SparkSession, folder: str) -> DataFrame:
    """Left join every observed streamer to its lookup result, keeping streamers not found."""
    streamer_ids_df = distinct_keys(stream_history(spark, folder), [2])
    return lookups.left_join_profiles(streamer_ids_df, user_lookups(spark, folder))


def lookup_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return profiles found, failures, throughput and peak request rate for each lookup run."""
    return lookups.compute_run_metrics(user_lookups(spark, folder))


def lookup_quota_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lookup run's peak burst size and number of requests over the quota."""
    return profile_requests.audit_quota(user_lookups(spark, folder))


def unresolved_streamer_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unresolved ids that every refresh will request again, with the reason for each."""
    return lookups.find_unresolved_ids(
        stream_history(spark, folder),
        user_profiles(spark, folder),
        user_lookups(spark, folder),
    )


def upsert_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest lookup results into the user table and return it, one row per id."""
    user_table = VersionedTable(
        spark, new_scratch_dir(spark, "upsert"), profiles.MERGED_PROFILE_SCHEMA
    )
    user_table.replace(
        user_profiles(spark, folder).withColumn("merge_action", F.lit("inserted"))
    )
    profiles.upsert_profiles(user_table, user_lookups(spark, folder))
    return user_table.read()


def duplicate_profile_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate ids in the user table and the columns in which their rows differ."""
    return profiles.audit_duplicates(user_profiles(spark, folder))


def profile_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return each profile's version history with validity periods (SCD Type 2)."""
    versions_df = profiles.versions(user_lookups(spark, folder))
    return save_version(versions_df, new_scratch_dir(spark, "versions"))
