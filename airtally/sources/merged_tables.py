"""Parquet tables that store the state of recurring jobs. Batch writes are idempotent."""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from airtally.operators.keys import max_row_per_key
from airtally.scratch import checkpoint_with_dates
from airtally.sources.files import Location, LocationLike
from airtally.sources.frames import empty
from airtally.sources.tables import BatchDirectory

_FULL_BATCH_MARKER = "_FULL"


def _read_partitions(
    spark: SparkSession,
    table_dir: Location,
    partition_dirs: Iterable[Location],
    schema: StructType,
) -> DataFrame:
    """Read the given partitions of the table at `table_dir`, including the `batch` column."""
    schema = StructType([*schema, StructField("batch", LongType())])
    paths = [
        partition_dir.uri for partition_dir in partition_dirs if partition_dir.exists()
    ]
    if not paths:
        return empty(spark, schema)
    reader = spark.read.schema(schema).option("basePath", table_dir.uri)
    return reader.parquet(*paths).select(schema.names)


def _get_active_batch_dirs(
    batches: BatchDirectory, before: float = math.inf
) -> list[Location]:
    """Return the directories of the latest full batch and all later batches, newest first."""
    active_dirs = []
    for batch_id in reversed(batches.numbers()):
        if batch_id < before:
            active_dirs.append(batches.folder(batch_id))
            if (active_dirs[-1] / _FULL_BATCH_MARKER).exists():
                break
    return active_dirs


class DatePartitionedTable:
    """An append-only table partitioned by `date_column` and then by batch.

    Reading specific dates never opens or lists other partitions, regardless of table size.
    """

    def __init__(
        self, spark: SparkSession, location: LocationLike, schema: str, date_column: str
    ):
        self.spark = spark
        self.location = Location.of(location)
        self.schema = StructType.fromDDL(schema)
        self.column = date_column

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the rows for `dates` (all rows by default), including the `batch` column."""
        partition_dirs = (
            [self.location] if dates is None else map(self._folder, sorted(dates))
        )
        return _read_partitions(self.spark, self.location, partition_dirs, self.schema)

    def append(self, df: DataFrame, batch_id: int) -> list[date]:
        """Append `df` as `batch_id` to each partition missing that batch; return the dates in `df`."""
        with self.location.draft_folder() as staging_dir:
            df.to(self.schema).write.partitionBy(self.column).parquet(staging_dir.uri)
            dates = [
                date.fromisoformat(name.partition("=")[2])
                for name in staging_dir.folder_names()
            ]
            for date_dir in map(self._folder, dates):
                if not BatchDirectory(date_dir).has(batch_id):
                    (staging_dir / date_dir.name).move_to(
                        BatchDirectory(date_dir).folder(batch_id)
                    )
        return dates

    def _folder(self, day: date) -> Location:
        return self.location / f"{self.column}={day}"


class KeyedTable(BatchDirectory):
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Reads deduplicate by key, keeping the row with the highest `precedence` columns and breaking
    ties by latest batch. If `deleted` names a column, a row where it is true is a tombstone for its
    key. Every `fold_every`-th write compacts the table into one full batch, so a read never opens
    more batches than that. Batches written by this instance are deleted one compaction after they
    are superseded, which gives in-flight readers time to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: LocationLike,
        schema: str,
        keys: Sequence[str],
        *,
        precedence: Sequence[str] = (),
        deleted: str | None = None,
        fold_every: int = 16,
    ):
        super().__init__(location)
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.keys = keys
        self.precedence = precedence
        self.deleted = deleted
        self.fold_every = fold_every
        self._written: list[Location] = []

    def read(self) -> DataFrame:
        return self._current(self._stored(_get_active_batch_dirs(self)))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df` as batch `batch_id`. Does nothing if that batch already exists."""
        if self.has(batch_id):
            return
        active_dirs = _get_active_batch_dirs(self)
        should_compact = len(active_dirs) >= self.fold_every
        with self.new_batch(batch_id) as staging_dir:
            if should_compact:
                self._current(self._after(active_dirs, df, batch_id)).write.parquet(
                    staging_dir.uri
                )
                (staging_dir / _FULL_BATCH_MARKER).write_once(b"")
            else:
                df.to(self.schema).write.parquet(staging_dir.uri)
        if should_compact:
            self._release(self.location, active_dirs)
        self._written.append(self.folder(batch_id))

    def _release(self, parent: Location, active_dirs: list[Location]) -> None:
        for stale_dir in [
            d for d in self._written if d.parent == parent and d not in active_dirs
        ]:
            stale_dir.system.remove_folder(stale_dir.path)
            self._written.remove(stale_dir)

    def _stored(self, batch_dirs: Iterable[Location]) -> DataFrame:
        return _read_partitions(self.spark, self.location, batch_dirs, self.schema)

    def _after(
        self, batch_dirs: Iterable[Location], df: DataFrame, batch_id: int
    ) -> DataFrame:
        updates_df = df.to(self.schema).withColumn("batch", F.lit(batch_id))
        return self._stored(batch_dirs).unionByName(updates_df)

    def _current(self, stored_df: DataFrame) -> DataFrame:
        latest_df = max_row_per_key(stored_df, self.keys, [*self.precedence, "batch"])
        latest_df = latest_df.select(self.schema.names)
        return latest_df.filter(~F.col(self.deleted)) if self.deleted else latest_df


class DatePartitionedKeyedTable(KeyedTable):
    """A `KeyedTable` partitioned by its first key, a date. Dates are read and compacted separately.

    A batch is written one partition at a time and is committed once its table-level batch
    directory exists.
    """

    def read(
        self,
        since: date = date.min,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current rows dated on or after `since`.

        `prefilter` is applied to the stored rows before deduplication by key, so if it keeps a row
        it must also keep every update to that row.
        """
        days = (day for day in self._dates() if day >= since)
        next_batch_id = self.next_number()
        stored_df = self._stored(
            batch_dir
            for day in days
            for batch_dir in _get_active_batch_dirs(self._of(day), next_batch_id)
        )
        return self._current(prefilter(stored_df) if prefilter else stored_df)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        if self.has(batch_id):
            return
        date_column = self.keys[0]
        df, dates = checkpoint_with_dates(df.to(self.schema), date_column)
        active_dirs = {
            day: _get_active_batch_dirs(self._of(day), batch_id) for day in dates
        }
        dates_to_compact = [
            day for day in dates if len(active_dirs[day]) >= self.fold_every
        ]
        if dates_to_compact:
            should_compact = F.col(date_column).isin(dates_to_compact)
            batch_dirs = [
                batch_dir for day in dates_to_compact for batch_dir in active_dirs[day]
            ]
            compacted_df = self._current(
                self._after(batch_dirs, df.filter(should_compact), batch_id)
            )
            df = df.filter(~should_compact).union(compacted_df)
        with self.location.draft_folder() as staging_dir:
            df.hint("rebalance", date_column).write.partitionBy(date_column).parquet(
                staging_dir.uri
            )
            for day in dates:
                batches = self._of(day)
                staged_partition = staging_dir / batches.location.name
                if day in dates_to_compact:
                    (staged_partition / _FULL_BATCH_MARKER).write_once(b"")
                    self._release(
                        batches.location, active_dirs[day] + [batches.folder(batch_id)]
                    )
                if not batches.has(batch_id):
                    staged_partition.move_to(batches.folder(batch_id))
                    self._written.append(batches.folder(batch_id))
        self.folder(batch_id).make_folder()

    def _dates(self) -> list[date]:
        split_names = (name.partition("=") for name in self.location.folder_names())
        return [
            date.fromisoformat(day)
            for column, _, day in split_names
            if column == self.keys[0]
        ]

    def _of(self, day: date) -> BatchDirectory:
        return BatchDirectory(self.location / f"{self.keys[0]}={day}")
