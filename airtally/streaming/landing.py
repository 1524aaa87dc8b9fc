"""Load snapshots from the landing folder into staging as they arrive."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtally.plans.loader import StagingTable
from airtally.scratch import new_scratch_dir
from airtally.sources.files import Location, LocationLike
from airtally.sources.landing import is_loadable, claim_files, list_pending_names
from airtally.sources.tables import Table
from airtally.streaming.job import StreamingJob


class LandingLoad(StreamingJob):
    """Stage the files named in a stream of file notifications, writing a ledger row for each.

    A notification is a row with a `file_name`. If the uploader sends none, use `watch` to poll
    instead. Loading moves the file, so duplicate notifications and replayed batches are no-ops.
    """

    def __init__(
        self, landing: LocationLike, staging: StagingTable, folder: LocationLike
    ):
        super().__init__(folder)
        self.landing = Location.of(landing)
        self.staging = staging
        self.ledger = Table(
            staging.spark,
            self.folder / "ledger",
            "file_name string, loaded_rows bigint, rejected_rows bigint, streamers bigint",
        )
        self._unrecorded = self.ledger.next_number()
        staging.ensure()

    def transform(self, notifications: DataFrame) -> DataFrame:
        return notifications.select("file_name").filter(is_loadable(F.col("file_name")))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._load(row.file_name for row in batch_df.toLocalIterator())

    def sweep(self) -> None:
        """Load all pending files, including empty and hidden ones that Spark's file source skips."""
        self._load(list_pending_names(self.landing))

    def watch(self, every: str) -> StreamingQuery:
        """Poll the landing folder by calling `sweep` at interval `every`, such as "5 minutes"."""
        spark = self.staging.spark
        return (
            spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
            .writeStream.option(
                "checkpointLocation", new_scratch_dir(spark, "ticks").uri
            )
            .trigger(processingTime=every)
            .foreachBatch(lambda batch_df, batch_id: self.sweep())
            .start()
        )

    def _load(self, file_names: Iterable[str]) -> None:
        self.staging.stage_claimed()
        claim_files(file_names, self.landing, self.staging.claimed())
        self.staging.stage_claimed()
        for load_id in range(self._unrecorded, self.staging.next_load()):
            self.ledger.append(self.staging.file_ledger(load_id), load_id)
            self._unrecorded = load_id + 1

    def result(self) -> DataFrame:
        return self.ledger.read()
