"""Queries on the feed and its collector."""

from pyspark.sql import DataFrame, SparkSession

from airtally import replay
from airtally.plans import collector, feed, feed_reports
from airtally.plans.feed_scan import scan_feed
from airtally.schemas import FEED_PAGE_SCHEMA
from airtally.scratch import new_scratch_dir
from airtally.sources.dataset import feed_pages
from airtally.sources.tables import Table


def collect_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Run the collector on the stored pages and return the published snapshots."""
    work_dir = new_scratch_dir(spark, "collect")
    pages = feed_pages(spark, folder)
    collector.collect(
        pages, work_dir / "snapshots", work_dir / "history", work_dir / "landing"
    )
    return collector.read_published(spark, work_dir / "landing")


def collect_live_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate the feed for each run, collect the pages, and return each run's final state.

    The feed is simulated by replaying recorded pages. `python -m airtally scan` uses a real feed.
    """
    work_dir = new_scratch_dir(spark, "scan")
    recorded_pages = feed_pages(spark, folder)
    pages_table = Table(spark, work_dir / "pages", FEED_PAGE_SCHEMA)
    scan_feed(
        recorded_pages.select("run_started_at"),
        replay.replay_feed_service(recorded_pages),
        pages_table,
    )
    collector.collect(
        pages_table.read(),
        work_dir / "snapshots",
        work_dir / "history",
        work_dir / "landing",
    )
    return collector.read_runs(spark, work_dir / "snapshots")


def resume_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Return incomplete runs with their fetched page and row counts and resume cursor."""
    return collector.write_resume_list(
        feed_pages(spark, folder), new_scratch_dir(spark, "resume")
    )


def flatten_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten successful responses into one observation per item, with fetch ID and position."""
    return feed.flatten(feed_pages(spark, folder))


def feed_page_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each response's outcome, item count and next cursor."""
    return feed_reports.get_page_status(feed_pages(spark, folder))


def collection_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rows saved, failures and throughput for each collector run."""
    return feed_reports.compute_run_metrics(feed_pages(spark, folder))


def cursor_chain_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's page order, flagging superseded and unreachable responses."""
    return feed_reports.compute_page_positions(feed_pages(spark, folder))


def cross_page_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Find broadcasts collected more than once within a run."""
    return feed_reports.find_duplicate_broadcasts(feed_pages(spark, folder))


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily schema drift in feed items: present, missing and unexpected fields."""
    return feed_reports.compute_schema_drift(feed_pages(spark, folder))
