"""Join broadcasts to profiles fetched within 24 hours after the broadcast was observed."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.intervals import ROWS_PER_TILE, join_within, join_within_tiled
from airtally.operators.joins import broadcast_if_small
from airtally.plans.lookups import hits
from airtally.plans.observations import get_valid_observations
from airtally.schemas import STREAMER_ID_COLUMN
from airtally.sources.files import LocationLike
from airtally.sources.merged_tables import DatePartitionedTable
from airtally.streaming.job import StreamingJob


class LateProfileJoin(StreamingJob):
    """Emit one row per broadcast and lookup hit fetched 0 to 24 hours after any observation of it.

    Either side can arrive arbitrarily late, so both are stored in a date-partitioned events table
    rather than in unbounded join state. Each micro-batch reads only its own and adjacent dates.
    Streamers with more than `rows_per_tile` events on those dates use a tiled join to handle skew.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: LocationLike,
        rows_per_tile: int = ROWS_PER_TILE,
    ):
        super().__init__(folder)
        self.rows_per_tile = rows_per_tile
        self.events = DatePartitionedTable(
            spark,
            self.folder / "events",
            """streamer_user_id string, stream_id string, lookup_id bigint, broadcaster_type string,
               first_at timestamp_ntz, last_at timestamp_ntz, event_date date""",
            "event_date",
        )
        self.matches = DatePartitionedTable(
            spark,
            self.folder / "matches",
            """stream_id string, lookup_id bigint, streamer_user_id string,
               fetched_at timestamp_ntz, broadcaster_type string, fetch_date date""",
            "fetch_date",
        )

    def transform(self, history: DataFrame, lookups: DataFrame) -> DataFrame:
        observations = get_valid_observations(history).selectExpr(
            STREAMER_ID_COLUMN, "stream_id", "captured_at AS at"
        )
        lookup_hits = hits(lookups, ["broadcaster_type"]).withColumnsRenamed(
            {"user_id": STREAMER_ID_COLUMN, "fetched_at": "at"}
        )
        return observations.unionByName(lookup_hits, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Observations on the same date are under 24 hours apart, so the first and last are enough.
        event_key = [STREAMER_ID_COLUMN, "stream_id", "lookup_id", "broadcaster_type"]
        daily_spans = batch_df.groupBy(
            *event_key, F.to_date("at").alias("event_date")
        ).agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
        batch_dates = self.events.append(daily_spans, batch_id)
        dates = {
            day + timedelta(offset) for day in batch_dates for offset in (-1, 0, 1)
        }
        events = self.events.read(dates)
        event_counts = events.groupBy(STREAMER_ID_COLUMN).count()
        hot_keys = broadcast_if_small(
            event_counts.filter(F.col("count") > self.rows_per_tile)
        )
        if hot_keys.isEmpty():
            matches = _find_new_matches(events, batch_id, join_within)
        else:
            tiled_join = partial(join_within_tiled, rows_per_tile=self.rows_per_tile)
            matches = _find_new_matches(
                events.join(hot_keys, STREAMER_ID_COLUMN, "anti"), batch_id, join_within
            ).union(
                _find_new_matches(
                    events.join(hot_keys, STREAMER_ID_COLUMN, "semi"),
                    batch_id,
                    tiled_join,
                )
            )
        new_matches = matches.distinct().join(
            self.matches.read(dates), ["stream_id", "lookup_id"], "anti"
        )
        self.matches.append(new_matches, batch_id)

    def result(self) -> DataFrame:
        return self.matches.read().drop("fetch_date", "batch")


def _find_new_matches(
    events: DataFrame, batch_id: int, join_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Return the matches whose observation or lookup hit arrived in batch `batch_id`."""
    observations = events.filter("stream_id IS NOT NULL").selectExpr(
        STREAMER_ID_COLUMN,
        "event_date",
        f"batch = {batch_id} AS is_new_sighting",
        "stream_id",
        "first_at AS since",
        "last_at + INTERVAL 24 HOURS AS until",
    )
    lookup_hits = events.filter("lookup_id IS NOT NULL").selectExpr(
        STREAMER_ID_COLUMN,
        "explode(array(event_date, event_date - 1)) AS sighting_date",
        f"explode(IF(batch = {batch_id}, array(true, false), array(true))) AS is_new_sighting",
        "lookup_id",
        "first_at AS at",
        "broadcaster_type",
        "event_date AS fetch_date",
    )
    lookup_hits = lookup_hits.withColumnRenamed("sighting_date", "event_date")
    return join_fn(
        observations, lookup_hits, [STREAMER_ID_COLUMN, "event_date", "is_new_sighting"]
    ).selectExpr(
        "stream_id",
        "lookup_id",
        STREAMER_ID_COLUMN,
        "at AS fetched_at",
        "broadcaster_type",
        "fetch_date",
    )
