"""Audience metrics by game, streamer and segment, all aggregated from hourly readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.operators.joins import broadcast_if_small
from airtally.operators.sliced import with_group_aggregate
from airtally.plans.games import filter_with_game_id
from airtally.plans.observations import (
    compute_hourly_peak_viewers,
    get_valid_observations,
)
from airtally.plans.profiles import get_broadcaster_types, deduplicate_profiles
from airtally.schemas import STREAMER_ID_COLUMN
from airtally.scratch import checkpoint


def _sum_viewer_hours(observations_df: DataFrame, *group_cols: str) -> DataFrame:
    readings_df = compute_hourly_peak_viewers(observations_df, *group_cols)
    return readings_df.groupBy(*group_cols).agg(F.sum("viewers").alias("viewer_hours"))


def _top_n_by_viewer_hours(
    totals_df: DataFrame, group_col: str, id_col: str, rank_col: str, n: int
) -> DataFrame:
    """Return the top `n` rows per group by viewer hours.

    Spark applies the limit within each task first, so a large group is never shuffled in full.
    """
    rank_window = Window.partitionBy(group_col).orderBy(F.desc("viewer_hours"), id_col)
    return totals_df.withColumn(rank_col, F.row_number().over(rank_window)).filter(
        F.col(rank_col) <= n
    )


def hourly_by_game(history_df: DataFrame) -> DataFrame:
    """Return the broadcast count, viewers and audience share per game and hour."""
    hourly_df = checkpoint(
        compute_hourly_peak_viewers(get_valid_observations(history_df), "game_id")
        .groupBy("hour_start", "game_id")
        .agg(
            F.count("*").alias("broadcasts"),
            F.sum("viewers").alias("viewers"),
            F.max("viewers").alias("top_viewers"),
        )
    )
    with_totals_df = with_group_aggregate(
        hourly_df,
        "hour_start",
        F.sum,
        F.col("viewers"),
        "all_viewers",
        spread_by="game_id",
    )
    return with_totals_df.selectExpr(
        *hourly_df.columns, "try_divide(viewers, all_viewers) AS audience_share"
    )


def daily_top_games(history_df: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's `n` most watched games, with their overall rank on the previous day.

    The previous rank is computed by counting the games that ranked at least as high, which avoids
    sorting a full day of data. Each game is compared with at most `n` top games.
    """
    totals_df = checkpoint(
        _sum_viewer_hours(filter_with_game_id(history_df), "capture_date", "game_id")
    )
    top_games_df = _top_n_by_viewer_hours(
        totals_df, "capture_date", "game_id", "game_rank", n
    )
    previous_day_df = totals_df.withColumn(
        "capture_date", F.date_add("capture_date", 1)
    )
    join_keys = ["capture_date", "game_id"]
    previous_ranks_df = (
        broadcast_if_small(previous_day_df.join(top_games_df, join_keys, "semi"))
        .join(
            previous_day_df.toDF("capture_date", "rival_id", "rival_hours"),
            "capture_date",
        )
        .filter(
            "rival_hours > viewer_hours OR rival_hours = viewer_hours AND rival_id <= game_id"
        )
        .groupBy(join_keys)
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return top_games_df.join(previous_ranks_df, join_keys, "left").select(
        "capture_date", "game_rank", "game_id", "viewer_hours", "previous_rank"
    )


def top_streamers(
    history_df: DataFrame, profiles_df: DataFrame, n: int = 5
) -> DataFrame:
    """Return the `n` most watched streamers per game, enriched with their stored profile."""
    totals_df = _sum_viewer_hours(
        filter_with_game_id(history_df), "game_id", STREAMER_ID_COLUMN
    )
    profile_cols = ["display_name", "broadcaster_type"]
    return (
        _top_n_by_viewer_hours(
            totals_df, "game_id", STREAMER_ID_COLUMN, "streamer_rank", n
        )
        .join(
            deduplicate_profiles(profiles_df).withColumnRenamed(
                "user_id", STREAMER_ID_COLUMN
            ),
            STREAMER_ID_COLUMN,
            "left",
        )
        .select(
            "game_id",
            "streamer_rank",
            STREAMER_ID_COLUMN,
            "viewer_hours",
            *profile_cols
        )
    )


def by_segment(history_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Aggregate the audience by language, maturity and broadcaster type; null marks a subtotal.

    Maturity is the raw string as collected. Readings are pre-aggregated to one row per streamer
    and segment before the cube is built.
    """
    group_cols = [STREAMER_ID_COLUMN, "stream_language", "maturity"]
    return (
        compute_hourly_peak_viewers(get_valid_observations(history_df), *group_cols)
        .groupBy(group_cols)
        .agg(F.count("*").alias("readings"), F.sum("viewers").alias("viewer_hours"))
        .join(get_broadcaster_types(profiles_df), STREAMER_ID_COLUMN, "left")
        .fillna({"broadcaster_type": "no_profile"})
        .cube("stream_language", "maturity", "broadcaster_type")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("viewer_hours").alias("viewer_hours"),
            F.count_distinct(STREAMER_ID_COLUMN).alias("streamers"),
        )
    )
