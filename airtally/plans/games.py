"""Game-level aggregates over the history. Observations without a game id are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.keys import max_row_per_key
from airtally.operators.overlap import count_shared_members
from airtally.operators.sliced import SlicedWindow
from airtally.plans.observations import get_valid_observations


def filter_with_game_id(history: DataFrame) -> DataFrame:
    return get_valid_observations(history).filter("game_id != ''")


def build_game_dimension(history: DataFrame) -> DataFrame:
    """Build one row per game with its latest name, first and last seen times, and distinct counts."""
    distinct_cols = ["game_name", "streamer_user_id", "stream_id"]
    distinct_values = (
        filter_with_game_id(history)
        .groupingSets(
            [["game_id", name] for name in distinct_cols], "game_id", *distinct_cols
        )
        .agg(
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
        )
    )
    has_name = F.col("game_name") != ""
    latest_name = F.max(F.when(has_name, F.struct("last_seen", "game_name")))[
        "game_name"
    ]
    return distinct_values.groupBy("game_id").agg(
        latest_name.alias("game_name"),
        F.count_if(has_name).alias("name_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("streamer_user_id").alias("streamers"),
        F.count("stream_id").alias("broadcasts"),
    )


def switches(history: DataFrame) -> DataFrame:
    """Count mid-broadcast switches from one game to another, with the net change in viewers."""
    captures = max_row_per_key(
        filter_with_game_id(history).select(
            "stream_id", "captured_at", "viewer_count", "game_id"
        ),
        ["stream_id", "captured_at"],
    )
    stream_window = SlicedWindow(
        ["stream_id"], F.to_date("captured_at"), ["captured_at"]
    )
    return (
        stream_window.lag(captures, ["game_id", "viewer_count"], "before")
        .filter("game_id != before.game_id")
        .groupBy(
            F.expr("before.game_id AS from_game_id"), F.expr("game_id AS to_game_id")
        )
        .agg(
            F.count("*").alias("switches"),
            F.expr("sum(viewer_count - before.viewer_count)").alias("viewer_change"),
        )
    )


def compute_streamer_overlap(history: DataFrame) -> DataFrame:
    """Return the pairs of games that share at least two streamers, with their Jaccard similarity."""
    return count_shared_members(
        filter_with_game_id(history).select("game_id", "streamer_user_id")
    ).selectExpr(
        "set_a AS game_a",
        "set_b AS game_b",
        "shared AS shared_streamers",
        "shared / (size_a + size_b - shared) AS jaccard",
    )
