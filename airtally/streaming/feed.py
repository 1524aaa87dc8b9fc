"""Streaming jobs over incoming feed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.joins import broadcast_if_small
from airtally.plans import feed
from airtally.plans.refresh import LookupSource, refresh
from airtally.sources.files import LocationLike
from airtally.sources.merged_tables import DatePartitionedTable, KeyedTable
from airtally.sources.tables import Table
from airtally.streaming.job import StreamingJob


class RunStatus(StreamingJob):
    """Track each run's state and page and item counts.

    A late response can fill a pagination gap or replace a page. Only the links between pages are
    stored, not the response bodies, and each micro-batch follows the cursor chains of only the runs
    it has responses for.
    """

    def __init__(self, spark: SparkSession, folder: LocationLike):
        super().__init__(folder)
        self.links = DatePartitionedTable(
            spark,
            self.folder / "page_links",
            """run_id string, run_started_at timestamp_ntz, fetch_id bigint,
               fetched_at timestamp_ntz, cursor string, is_good boolean, item_count int,
               next_cursor string, run_date date""",
            "run_date",
        )
        self.runs = KeyedTable(
            spark,
            self.folder / "runs",
            "run_id string, run_state string, page_count bigint, item_count bigint",
            keys=["run_id"],
        )

    def transform(self, pages: DataFrame) -> DataFrame:
        links = feed.page_links(feed.decode_pages(pages))
        return links.withColumn("run_date", F.to_date("run_started_at"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_links = self.links.read(self.links.append(batch_df, batch_id))
        affected_runs = (
            stored_links.filter(F.col("batch") == batch_id).select("run_id").distinct()
        )
        links = stored_links.join(broadcast_if_small(affected_runs), "run_id", "semi")
        self.runs.upsert(feed.compute_run_states(links), batch_id)

    def result(self) -> DataFrame:
        return self.runs.read()


class ProfileRefresh(StreamingJob):
    """Append a profile to `users` for each streamer in the feed that is missing from the table.

    Each micro-batch is compared with the table's current contents, so replays are idempotent.
    """

    def __init__(self, users: Table, source: LookupSource, folder: LocationLike):
        super().__init__(folder)
        self.users = users
        self.source = source

    def transform(self, pages: DataFrame) -> DataFrame:
        return feed.flatten(pages, keep=(), columns=["streamer_user_id"]).select(
            "streamer_user_id"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        refresh(batch_df, self.users, self.source)

    def result(self) -> DataFrame:
        return self.users.read()
