"""Point-in-interval range joins, including for keys that are skewed on both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.times import time_bucket
from airtally.operators.joins import broadcast_if_small, shuffle_partitions

# Each side is bucketed by time period, then hashed into tiles of about this many rows.
ROWS_PER_TILE = 1000
PERIOD_SECONDS = 3600


def join_within(spans: DataFrame, moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join `spans` to `moments` on `keys` where `at` is between `since` and `until`, inclusive."""
    return spans.join(moments, list(keys)).filter("at BETWEEN since AND until")


def join_within_tiled(
    spans: DataFrame,
    moments: DataFrame,
    keys: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Compute the same result as `join_within`, using tiling to handle hot keys.

    Only tiles that overlap in time are joined, and each tile pair has its own join key.
    """
    spans, span_tiles_df = _assign_tiles(
        spans, keys, "span_tile", "since", "until", rows_per_tile
    )
    moments, moment_tiles_df = _assign_tiles(
        moments, keys, "moment_tile", "at", "at", rows_per_tile
    )
    join_keys = [*keys, "span_tile", "moment_tile"]
    tile_pairs_df = broadcast_if_small(
        span_tiles_df.alias("span")
        .join(moment_tiles_df.alias("moment"), list(keys))
        .filter("span.earliest <= moment.latest AND moment.earliest <= span.latest")
        .select(join_keys)
    )
    num_partitions = shuffle_partitions(spans)
    spans = spans.join(tile_pairs_df, [*keys, "span_tile"]).repartition(
        num_partitions, *join_keys
    )
    moments = moments.join(tile_pairs_df, [*keys, "moment_tile"]).repartition(
        num_partitions, *join_keys
    )
    return join_within(spans, moments, join_keys).drop("span_tile", "moment_tile")


def _assign_tiles(
    df: DataFrame,
    keys: Sequence[str],
    tile_col: str,
    start_col: str,
    end_col: str,
    rows_per_tile: int,
) -> tuple[DataFrame, DataFrame]:
    """Return `df` with a tile ID in `tile_col`, and each tile's `earliest` and `latest` time."""
    periods = F.array(
        *(
            time_bucket(F.col(time_col), PERIOD_SECONDS)
            for time_col in (start_col, end_col)
        )
    )
    bucketed_df = df.withColumn("periods", periods)
    tile_counts_df = broadcast_if_small(
        bucketed_df.groupBy(*keys, "periods").agg(
            F.ceil(F.count("*") / rows_per_tile).alias("tiles")
        )
    )
    tile_id = F.xxhash64("periods", F.pmod(F.xxhash64(*df.columns), "tiles")).alias(
        tile_col
    )
    tiled_df = bucketed_df.join(tile_counts_df, [*keys, "periods"]).select(
        *df.columns, tile_id
    )
    time_bounds = F.min(start_col).alias("earliest"), F.max(end_col).alias("latest")
    return tiled_df, tiled_df.groupBy(*keys, tile_col).agg(*time_bounds)
