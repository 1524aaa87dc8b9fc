"""Incremental sessionization of streamer observations, which may arrive out of order."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.times import hour_start
from airtally.operators.joins import broadcast_if_small
from airtally.plans.observations import get_valid_observations
from airtally.schemas import STREAMER_ID_COLUMN
from airtally.scratch import checkpoint, checkpoint_with_dates
from airtally.sources.files import LocationLike
from airtally.sources.merged_tables import DatePartitionedKeyedTable
from airtally.streaming.job import StreamingJob

# Long enough to cover a reconnect and one missed hourly snapshot.
MAX_GAP = "INTERVAL 150 MINUTES"


class StreamerSessions(StreamingJob):
    """Group each streamer's observations into sessions, splitting on gaps longer than `MAX_GAP`.

    The table has one row per session and broadcast, holding the start and end of the whole session.
    This keeps the broadcast count exact when a late row merges two sessions. The table is
    partitioned by session end date. Each micro-batch merges only its own streamers' sessions near
    their new observations, and rewrites only the sessions it adds to.
    """

    def __init__(self, spark: SparkSession, folder: LocationLike):
        super().__init__(folder)
        self.table = DatePartitionedKeyedTable(
            spark,
            self.folder / "session_broadcasts",
            """streamer_user_id string, first_seen timestamp_ntz, stream_id string,
               last_seen timestamp_ntz, last_date date, peak_viewers bigint, is_absorbed boolean""",
            keys=["last_date", STREAMER_ID_COLUMN, "first_seen", "stream_id"],
            deleted="is_absorbed",
        )

    def transform(self, history: DataFrame) -> DataFrame:
        return get_valid_observations(history).select(
            STREAMER_ID_COLUMN, "stream_id", "hour_start", "captured_at", "viewer_count"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # An hour is shorter than MAX_GAP, so observations in the same hour share a session.
        new_intervals = batch_df.groupBy(
            STREAMER_ID_COLUMN, "stream_id", "hour_start"
        ).agg(
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
            F.max("viewer_count").alias("peak_viewers"),
            F.lit(True).alias("is_fresh"),
        )
        new_intervals, dates = checkpoint_with_dates(new_intervals, "hour_start")
        if not dates:
            return
        # Prune old partitions: sessions only grow, and those that ended days earlier are unaffected.
        candidate_sessions = self.table.read(
            min(dates) - timedelta(days=1), partial(within_reach, new_intervals)
        )
        stored_intervals = candidate_sessions.withColumns(
            {"hour_start": hour_start(F.col("first_seen")), "is_fresh": F.lit(False)}
        )
        intervals = new_intervals.union(
            checkpoint(stored_intervals.select(new_intervals.columns))
        )
        sessionized = intervals.join(
            _changed_sessions(intervals), [STREAMER_ID_COLUMN, "hour_start"]
        )
        # A stored interval whose key has changed also emits a tombstone for its old key.
        new_key = (
            "struct(session_start AS first_seen, to_date(session_end) AS last_date)"
        )
        old_key = "struct(first_seen, to_date(last_seen) AS last_date)"
        keys = F.inline(
            F.expr(f"IF(is_fresh, array({new_key}), array({new_key}, {old_key}))")
        )
        is_stale_key = F.expr(
            "first_seen != session_start OR last_date != to_date(session_end)"
        )
        passthrough_columns = [
            STREAMER_ID_COLUMN,
            "stream_id",
            "peak_viewers",
            "session_start",
            "session_end",
        ]
        changes = (
            sessionized.select(*passthrough_columns, keys)
            .groupBy(self.table.keys)
            .agg(
                F.max("session_end").alias("last_seen"),
                F.max("peak_viewers").alias("peak_viewers"),
                F.max(is_stale_key).alias("is_absorbed"),
            )
        )
        self.table.upsert(changes, batch_id)

    def result(self) -> DataFrame:
        sessions = self.table.read().groupBy(
            STREAMER_ID_COLUMN, "first_seen", "last_seen"
        )
        return sessions.agg(
            F.count("*").alias("broadcasts"),
            F.max("peak_viewers").alias("peak_viewers"),
        )


def within_reach(fresh: DataFrame, sessions: DataFrame) -> DataFrame:
    """Filter `sessions` to those within `MAX_GAP` of their streamer's time range in `fresh`."""
    time_bounds = fresh.groupBy(STREAMER_ID_COLUMN).agg(
        F.expr(f"min(first_seen) - {MAX_GAP} AS since"),
        F.expr(f"max(last_seen) + {MAX_GAP} AS until"),
    )
    joined = sessions.join(broadcast_if_small(time_bounds), STREAMER_ID_COLUMN)
    return joined.filter("last_seen >= since AND first_seen <= until").select(
        sessions.columns
    )


def _changed_sessions(pieces: DataFrame) -> DataFrame:
    """Map each streamer and start hour in `pieces` to its session, for sessions with new data.

    Intervals are pre-aggregated, so the window functions process at most one row per streamer and
    hour regardless of the number of observations.
    """
    hourly = pieces.groupBy(STREAMER_ID_COLUMN, "hour_start").agg(
        F.min("first_seen").alias("start"),
        F.max("last_seen").alias("end"),
        F.max("is_fresh").alias("is_changed"),
    )
    streamer_window = Window.partitionBy(STREAMER_ID_COLUMN).orderBy("hour_start")
    previous_end = F.max("end").over(
        streamer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("start") <= previous_end + F.expr(MAX_GAP)
    new_session_start = F.when(is_within_gap, None).otherwise(F.col("start"))
    session_window = Window.partitionBy(STREAMER_ID_COLUMN, "session_start")
    return (
        hourly.withColumn("opening", new_session_start)
        .withColumn("session_start", F.max("opening").over(streamer_window))
        .withColumn("session_end", F.max("end").over(session_window))
        .withColumn("is_changed", F.max("is_changed").over(session_window))
        .filter("is_changed")
        .select(STREAMER_ID_COLUMN, "hour_start", "session_start", "session_end")
    )
