"""Base classes that run streaming jobs and keep their checkpoint and output in one folder."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airtally.scratch import released_afterwards
from airtally.sources.files import Location, LocationLike
from airtally.sources.merged_tables import KeyedTable

MAX_BYTES_PER_BATCH = 256 << 30

# By default, the file source ignores files modified more than a week before the newest one.
UNLIMITED_FILE_AGE = "36500d"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_parquet_stream(
    spark: SparkSession,
    folder: LocationLike,
    schema: StructType,
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Return a streaming DataFrame of the Parquet files under `folder` and its subfolders."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    reader = reader.option("maxFileAge", UNLIMITED_FILE_AGE)
    return reader.parquet(Location.of(folder).uri, recursiveFileLookup=True)


class StreamingJob(ABC):
    """Base class for jobs whose result is independent of arrival order, batching and restarts.

    The checkpoint and output tables are both stored in `folder` so that they stay in sync. A job
    restarted on the same folder resumes from its checkpoint.
    """

    output_mode = "append"

    def __init__(self, folder: LocationLike):
        self.folder = Location.of(folder)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `transform` output. A restart may replay the last batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, such as "5 minutes".

        By default, process all available data and then stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "progress").uri)
            .trigger(**trigger)
            .foreachBatch(released_afterwards()(self.write_batch))
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, blocking until done."""
        self.start(*streams).awaitTermination()


class AggregatingJob(StreamingJob):
    """Base class for jobs that aggregate in Spark's state store and upsert updates into `table`.

    Every micro-batch commits every state partition, however small, and the partition count is fixed
    on the first start. `state_partitions` sets it independently of the session's shuffle partitions.
    """

    output_mode = "update"
    table: KeyedTable

    def __init__(self, folder: LocationLike, state_partitions: int | None = None):
        super().__init__(folder)
        self.state_partitions = state_partitions

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        conf = streams[0].sparkSession.conf
        original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
        # A query copies the session config on start, so the original can be restored right after.
        conf.set(_SHUFFLE_PARTITIONS_KEY, self.state_partitions or original_partitions)
        try:
            return super().start(*streams, every=every)
        finally:
            conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # The batch is already written, but it must still be evaluated to advance the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
