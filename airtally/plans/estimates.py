"""Approximate metrics from small mergeable sketches, for checks too frequent to compute exactly."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.text import null_to_empty
from airtally.operators.bloom import build_bloom_filter, find_definitely_absent_keys
from airtally.plans.games import filter_with_game_id
from airtally.plans.observations import get_valid_observations
from airtally.sources.files import LocationLike
from airtally.sources.tables import save_version

# 2**14 registers give a HyperLogLog sketch a standard error of about 0.8%.
HLL_LG_REGISTERS = 14

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000

# Per-task word sketches are pre-merged into this many groups to bound the final single-task merge.
SKETCH_GROUPS = 256


def reconciliation_counts(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Estimate the distinct ids in `profiles`, in `history`, and only in `history`.

    No ids are shuffled. The missing count is the size of the union minus the known count.
    """
    # Hash the ids first because the sketch would ignore '', which must count as an id.
    known_ids = profiles.select(F.xxhash64(null_to_empty("user_id")).alias("known"))
    seen_ids = history.select(
        F.xxhash64(null_to_empty("streamer_user_id")).alias("seen")
    )
    sketches = known_ids.unionByName(seen_ids, allowMissingColumns=True).agg(
        F.hll_sketch_agg("known", HLL_LG_REGISTERS).alias("known"),
        F.hll_sketch_agg("seen", HLL_LG_REGISTERS).alias("seen"),
    )
    known_count = F.hll_sketch_estimate("known")
    seen_count = F.hll_sketch_estimate("seen")
    missing_count = F.hll_sketch_estimate(F.hll_union("known", "seen")) - known_count
    return sketches.select(
        known_count.alias("known_ids"),
        seen_count.alias("seen_ids"),
        F.least(F.greatest(missing_count, F.lit(0)), seen_count).alias("missing_ids"),
    )


def store_known_ids_filter(
    profiles: DataFrame, filter_location: LocationLike
) -> DataFrame:
    """Store a Bloom filter of the ids that have a profile, and return the stored copy."""
    return save_version(
        build_bloom_filter(profiles.select("user_id").fillna("")), filter_location
    )


def find_missing_ids_approx(
    history: DataFrame, known_ids_filter: DataFrame
) -> DataFrame:
    """Return observed ids that definitely have no profile. About 0.3% of missing ids go undetected."""
    return find_definitely_absent_keys(
        history.select("streamer_user_id").fillna(""), known_ids_filter
    )


def store_daily_streamer_sketches(
    history: DataFrame, sketch_location: LocationLike
) -> DataFrame:
    """Store a HyperLogLog sketch of the streamers per game and date, and return the stored copy."""
    sketches = (
        filter_with_game_id(history)
        .groupBy("capture_date", "game_id")
        .agg(F.hll_sketch_agg("streamer_user_id", HLL_LG_REGISTERS).alias("streamers"))
    )
    return save_version(sketches, sketch_location)


def estimate_rolling_streamers(daily_sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each game's distinct streamers per date and trailing `days` window from sketches."""
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("streamers"))
    return (
        exploded.groupBy(
            F.date_add("capture_date", F.col("age")).alias("capture_date"), "game_id"
        )
        .agg(
            F.max(daily_estimate).alias("daily_streamers"),
            F.hll_sketch_estimate(F.hll_union_agg("streamers")).alias(
                "weekly_streamers"
            ),
        )
        .filter("daily_streamers IS NOT NULL")
    )


def estimate_viewer_quantiles(history: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each game's viewer counts."""
    quantiles = F.percentile_approx("viewer_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        get_valid_observations(history)
        .groupBy("game_id")
        .agg(F.count("*").alias("observations"), quantiles.alias("at"))
        .selectExpr(
            "game_id", "observations", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def find_frequent_title_words(
    history: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every word with at least `min_share` of all title words, and none below half of that.

    Uses a fixed-size frequent-items sketch instead of counting the whole vocabulary. Its error is
    less than a quarter of `min_share`, so the threshold is set at three quarters of `min_share`.
    """
    words = (
        get_valid_observations(history)
        .select(F.explode(F.split("streamer_title", r"[ \t\r\n]")).alias("word"))
        .filter("word != ''")
    )
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(16 / min_share)
    return (
        words.withColumn("sketch_group", F.spark_partition_id() % SKETCH_GROUPS)
        .groupBy("sketch_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_tracked}) sketch"),
            F.expr("count(*) total"),
        )
        # Group by a constant: in a global aggregate, a task with no sketch would fail to combine.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) sketch"),
            F.expr("sum(total) total"),
        )
        .withColumn("top", F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .select("total", F.inline("top").alias("word", "occurrences"))
        .filter(F.col("occurrences") >= 0.75 * min_share * F.col("total"))
        .drop("total")
    )
