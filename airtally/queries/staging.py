"""Queries on the landing directory and the staging table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from airtally import replay
from airtally.plans import landing_checks, loader
from airtally.plans.ingest import summarize_ingested_streamers, ingest
from airtally.plans.refresh import stored_lookup_source
from airtally.scratch import new_scratch_dir
from airtally.sources.dataset import (
    feed_pages,
    landing_files,
    user_lookups,
    user_profiles,
)
from airtally.sources.landing import listing_from_table

log = logging.getLogger(__name__)


def load_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing files twice and return the staging table; the second load is a no-op."""
    work_dir = new_scratch_dir(spark, "load")
    landing_dir = replay.restore_files(
        landing_files(spark, folder), work_dir / "landing"
    )
    staging = replay.create_staging_table(spark, work_dir)
    loader.load(landing_dir, staging)
    loader.load(landing_dir, staging)
    return staging.read()


def staging_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staging table and return up to 20 rows, reading it by its catalog name."""
    work_dir = new_scratch_dir(spark, "preview")
    staging = replay.create_staging_table(spark, work_dir)
    loader.load(
        replay.restore_files(landing_files(spark, folder), work_dir / "landing"),
        staging,
    )
    return staging.preview()


def staging_daily_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Run an end-of-day load for each day with new files, plus one more; return the load log."""
    work_dir = new_scratch_dir(spark, "daily")
    load_log = loader.DailyLoadLog(
        replay.create_staging_table(spark, work_dir), work_dir / "ledger"
    )
    for day in replay.land_files_by_day(
        landing_files(spark, folder), work_dir / "landing"
    ):
        load_log.load(work_dir / "landing", day)
    return load_log.read()


def ingest_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run collection, staging and profile refresh, then summarize the staged streamers."""
    work_dir = new_scratch_dir(spark, "ingest")
    staging = replay.create_staging_table(spark, work_dir)
    report = ingest(
        feed_pages(spark, folder),
        stored_lookup_source(user_lookups(spark, folder)),
        snapshots=work_dir / "snapshots",
        history=work_dir / "history",
        landing=replay.restore_files(
            landing_files(spark, folder), work_dir / "landing"
        ),
        staging=staging,
        users=replay.create_working_copy(
            user_profiles(spark, folder), work_dir / "users"
        ),
    )
    return summarize_ingested_streamers(staging.read(), report.refresh)


def landing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landing file's size, load eligibility and arrival delay."""
    listing = listing_from_table(landing_files(spark, folder))
    log.info("a load is needed: %s", landing_checks.has_loadable_files(listing))
    return landing_checks.inventory(listing)


def landing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine landing records that do not have 14 fields and return their file and position."""
    work_dir = new_scratch_dir(spark, "validate")
    landing_dir = replay.restore_files(
        landing_files(spark, folder), work_dir / "landing"
    )
    rejects = landing_checks.quarantine_malformed(
        spark, landing_dir, work_dir / "quarantine"
    )
    return rejects.select(replay.decode_file_name(), "record_no", "field_count")


def landing_duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate snapshots uploaded under a different file name."""
    return landing_checks.find_duplicate_files(landing_files(spark, folder))
