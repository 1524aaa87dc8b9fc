"""Run collection, staging and the profile refresh as a single job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.plans.collector import CollectionReport, collect
from airtally.plans.loader import LoadReport, StagingTable, load
from airtally.plans.refresh import LookupSource, RefreshReport, refresh
from airtally.sources.files import LocationLike
from airtally.sources.tables import Table


@dataclass(frozen=True)
class IngestReport:
    collection: CollectionReport
    load: LoadReport
    refresh: RefreshReport


def ingest(
    pages: DataFrame,
    lookup_source: LookupSource,
    *,
    snapshots: LocationLike,
    history: LocationLike,
    landing: LocationLike,
    staging: StagingTable,
    users: Table,
) -> IngestReport:
    """Publish the complete runs in `pages`, stage all landed files, and fetch new profiles.

    The job is idempotent: each stage derives its pending work from persisted state. Rerun it to
    recover from an interruption in any stage. A run with no new data is a no-op.
    """
    return IngestReport(
        collect(pages, snapshots, history, landing),
        load(landing, staging),
        refresh(staging.read(), users, lookup_source),
    )


def summarize_ingested_streamers(staged: DataFrame, report: RefreshReport) -> DataFrame:
    """Return each streamer's row count and profile state: `known`, `added` or `unresolved`."""
    join_key = "streamer_user_id"
    missing_ids = report.before.missing.withColumn("was_missing", F.lit(True))
    added_profiles = report.added.selectExpr(
        f"user_id AS {join_key}", "login AS added_login"
    )
    return (
        staged.groupBy(join_key)
        .agg(F.count("*").alias("staged_rows"))
        .join(missing_ids, join_key, "left")
        .join(added_profiles, join_key, "left")
        .selectExpr(
            join_key,
            "staged_rows",
            """CASE WHEN was_missing IS NULL THEN 'known'
                    WHEN added_login IS NULL THEN 'unresolved'
                    ELSE 'added' END AS profile_state""",
            "added_login",
        )
    )
