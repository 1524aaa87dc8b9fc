"""Streaming jobs over incoming observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.text import null_to_empty
from airtally.functions.times import parse_capture_time
from airtally.operators.keys import max_row_per_key, min_row_per_key
from airtally.plans.observations import get_valid_observations
from airtally.scratch import checkpoint_with_dates
from airtally.sources.files import LocationLike
from airtally.sources.merged_tables import DatePartitionedTable, KeyedTable
from airtally.streaming.job import AggregatingJob, StreamingJob


class UnknownStreamers(AggregatingJob):
    """Track the observation count and first and last seen times of streamers without a profile."""

    def __init__(
        self,
        profiles: DataFrame,
        folder: LocationLike,
        state_partitions: int | None = None,
    ):
        super().__init__(folder, state_partitions)
        self.known = profiles.select(
            F.col("user_id").alias("streamer_user_id")
        ).distinct()
        self.table = KeyedTable(
            profiles.sparkSession,
            self.folder / "unknown_streamers",
            """streamer_user_id string, observations bigint,
               first_seen timestamp_ntz, last_seen timestamp_ntz""",
            keys=["streamer_user_id"],
        )

    def transform(self, history: DataFrame) -> DataFrame:
        captured_at = parse_capture_time(F.col("captured_at"))
        streamer_stats = history.groupBy(
            null_to_empty("streamer_user_id").alias("streamer_user_id")
        ).agg(
            F.count("*").alias("observations"),
            F.min(captured_at).alias("first_seen"),
            F.max(captured_at).alias("last_seen"),
        )
        return streamer_stats.join(self.known, "streamer_user_id", "anti")


class HourlyDeduplication(StreamingJob):
    """Deduplicate observations by broadcast and clock hour.

    Keeps the earliest observation from the first micro-batch that contains the key. The output
    table doubles as the deduplication state, and only the batch's date partitions are read.
    """

    _KEY = ["stream_id", "hour_start"]

    def __init__(self, spark: SparkSession, folder: LocationLike):
        super().__init__(folder)
        self.table = DatePartitionedTable(
            spark,
            self.folder / "observations",
            """stream_id string, hour_start timestamp_ntz, captured_at timestamp_ntz,
               streamer_user_id string, game_id string, viewer_count bigint, capture_date date""",
            "capture_date",
        )

    def transform(self, history: DataFrame) -> DataFrame:
        return get_valid_observations(history).select(self.table.schema.names)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates, dates = checkpoint_with_dates(
            min_row_per_key(batch_df, self._KEY), "hour_start"
        )
        self.table.append(
            candidates.join(self.table.read(dates), self._KEY, "anti"), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("capture_date", "batch")


class StreamerState(StreamingJob):
    """Track each streamer's latest observation. Late rows never overwrite newer state."""

    _RECENCY = ["last_seen", "viewer_count", "stream_id", "game_id", "streamer_title"]

    def __init__(self, spark: SparkSession, folder: LocationLike):
        super().__init__(folder)
        self.table = KeyedTable(
            spark,
            self.folder / "streamer_state",
            """streamer_user_id string, last_seen timestamp_ntz, stream_id string,
               game_id string, streamer_title string, viewer_count bigint""",
            keys=["streamer_user_id"],
            precedence=self._RECENCY,
        )

    def transform(self, history: DataFrame) -> DataFrame:
        observations = get_valid_observations(history).withColumnRenamed(
            "captured_at", "last_seen"
        )
        return observations.select(self.table.schema.names)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            max_row_per_key(batch_df, self.table.keys, self._RECENCY), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read()


class LanguageAudience(AggregatingJob):
    """Aggregate observation and viewer counts per language over six-hour windows sliding hourly.

    State grows by one row per language and hour, regardless of the number of observations.
    """

    def __init__(
        self, spark: SparkSession, folder: LocationLike, state_partitions: int = 4
    ):
        super().__init__(folder, state_partitions)
        self.table = KeyedTable(
            spark,
            self.folder / "language_audience",
            """window_start timestamp_ntz, stream_language string,
               observations bigint, mean_viewers double, peak_viewers bigint""",
            keys=["window_start", "stream_language"],
        )

    def transform(self, history: DataFrame) -> DataFrame:
        sliding_window = F.window("captured_at", "6 hours", "1 hour")
        grouped = get_valid_observations(history).groupBy(
            sliding_window, "stream_language"
        )
        return grouped.agg(
            F.col("window.start").alias("window_start"),
            F.count("*").alias("observations"),
            F.avg("viewer_count").alias("mean_viewers"),
            F.max("viewer_count").alias("peak_viewers"),
        )
