"""Viewer count models. Both use ln(1 + viewers), since audience sizes span orders of magnitude."""

import math
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.times import hours_interval, seconds_between, time_literal
from airtally.operators.joins import broadcast_if_small, join_dimension
from airtally.plans.observations import (
    get_typed_observations,
    compute_hourly_peak_viewers,
    get_valid_observations,
)
from airtally.plans.profiles import get_broadcaster_types
from airtally.schemas import STREAMER_ID_COLUMN
from airtally.scratch import checkpoint

_RECENT_READINGS = 6
_MAX_LOG_VIEWERS = math.log(1e12)

# Forecast feature expressions and their prior weights. `level` is the previous reading and
# `recent` is the rolling median of the readings before it, both on the log scale.
_FORECAST_PRIOR = {
    "1": 0.0,
    "level": 0.0,
    "exp(-level)": 0.0,
    # Mean reversion: noise decays by the next hour, more so for small audiences, and spikes
    # revert fully.
    "coalesce(level - recent, 0)": -0.3,
    "coalesce((level - recent) * exp(-recent / 2), 0)": -0.3,
    "coalesce(greatest(level - recent - 1, 0), 0)": -0.5,
    # Viewer counts are still ramping up early in a broadcast.
    "IF(recent IS NULL, 1, 0)": 0.0,
    "coalesce(exp(-age_hours), 0)": 0.2,
    "coalesce(exp(-age_hours - level), 0)": 0.0,
    # Time-of-day seasonality.
    "sin(hour(hour_start) * pi() / 12)": 0.0,
    "cos(hour(hour_start) * pi() / 12)": 0.0,
}

# Regularization strength: each prior weight counts as this many examples with a feature value of 1.
_PRIOR_STRENGTH = 100

SUSPECT_Z_SCORE = 4
SUSPECT_EXTRA_VIEWERS = 25

_MIN_VARIANCE = 0.01


def forecast_next_hour(history_df: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Forecast each hourly reading from `train_cutoff` onward that has one in the previous hour.

    Fits a linear model of the hourly change on readings before the cutoff. With less training data,
    the model stays closer to a prior that reverts to the recent median. To avoid leakage, a
    forecast uses no data captured during or after its target hour.
    """
    age_hours = (
        seconds_between(F.col("streamer_start_time"), F.col("captured_at")).cast(
            "double"
        )
        / 3600
    )
    readings_df = (
        get_typed_observations(history_df)
        .groupBy("stream_id", "hour_start")
        .agg(
            F.max("viewer_count").alias("viewers"),
            F.max(F.when(age_hours >= 0, age_hours)).alias("age_hours"),
        )
    )
    # A broadcast has one reading per hour, which bounds the size of its window partition.
    stream_window = Window.partitionBy("stream_id").orderBy("hour_start")
    older_levels = F.collect_list(F.log1p("viewers")).over(
        stream_window.rowsBetween(-1 - _RECENT_READINGS, -2)
    )
    median_sql = (
        "(get(older, (size(older) - 1) DIV 2) + get(older, size(older) DIV 2)) / 2"
    )
    features_df = checkpoint(
        readings_df.withColumns(
            {
                "previous_hour": F.lag("hour_start").over(stream_window),
                "previous_viewers": F.lag("viewers").over(stream_window),
                "age_hours": F.lag("age_hours").over(stream_window),
                "older": F.sort_array(older_levels),
            }
        )
        .filter(F.col("previous_hour") + hours_interval(1) == F.col("hour_start"))
        .withColumns(
            {"level": F.log1p("previous_viewers"), "recent": F.expr(median_sql)}
        )
        .drop("older", "previous_hour")
    )
    is_training = F.col("hour_start") < time_literal(train_cutoff)
    terms = zip(_FORECAST_PRIOR, _fit_weights(features_df.filter(is_training)))
    prediction = F.expr(
        " + ".join(f"{weight!r}D * {feature}" for feature, weight in terms)
    )
    forecast_df = features_df.filter(~is_training).withColumn("prediction", prediction)
    clipped_level = F.least(
        F.greatest(F.expr("level + prediction"), F.lit(0.0)), F.lit(_MAX_LOG_VIEWERS)
    )
    return forecast_df.withColumn("predicted_viewers", F.expm1(clipped_level)).select(
        "stream_id", "hour_start", "previous_viewers", "viewers", "predicted_viewers"
    )


def _fit_weights(training_df: DataFrame) -> list[float]:
    """Fit a ridge regression centered on the prior, aggregating the normal equations in one pass."""
    exprs = [*_FORECAST_PRIOR, "log1p(viewers) - level"]
    num_features = len(_FORECAST_PRIOR)
    matrix_df = training_df.selectExpr(
        *(f"{expr} AS x{index}" for index, expr in enumerate(exprs))
    )
    products = (
        f"coalesce(sum(x{i} * x{j}), 0)"
        for i in range(num_features)
        for j in range(num_features + 1)
    )
    sums = np.array(matrix_df.selectExpr(*products).first(), float).reshape(
        num_features, num_features + 1
    )
    penalty = _PRIOR_STRENGTH * np.eye(num_features)
    prior = list(_FORECAST_PRIOR.values())
    return np.linalg.solve(
        sums[:, :-1] + penalty, sums[:, -1] + penalty @ prior
    ).tolist()


def score_inflation(history_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Compute the z-score of each broadcast's peak viewers against the streamer's baseline.

    The baseline is a leave-one-out estimate from the streamer's *other* broadcasts, so an inflated
    broadcast cannot mask itself. With few broadcasts, it shrinks toward the mean for the same
    broadcaster type, and the standard deviation widens accordingly. A high score warrants review
    but is not proof: a raid from another streamer produces the same pattern.
    """
    broadcasts_df = checkpoint(
        compute_hourly_peak_viewers(
            get_valid_observations(history_df), STREAMER_ID_COLUMN
        )
        .groupBy("stream_id", STREAMER_ID_COLUMN)
        .agg(
            F.count("*").alias("hours_seen"),
            F.max("viewers").alias("peak_viewers"),
            F.median(F.log1p("viewers")).alias("level"),
            F.expr("var_pop(log1p(viewers)) * count(*)").alias("hourly_squares"),
        )
    )
    streamers_df = checkpoint(
        broadcasts_df.groupBy(STREAMER_ID_COLUMN)
        .agg(
            F.expr("count(*) - 1").alias("other_broadcasts"),
            F.sum("level").alias("level_sum"),
            F.avg("level").alias("level_mean"),
            F.expr("var_pop(level) * count(*)").alias("level_squares"),
            F.sum("hourly_squares").alias("hourly_squares"),
            F.expr("sum(hours_seen - 1)").alias("other_hours"),
        )
        .join(get_broadcaster_types(profiles_df), STREAMER_ID_COLUMN, "left")
        .fillna({"broadcaster_type": "no_profile"})
    )
    variances = {
        "between_streamers": "var_pop(level_mean)",
        "between_broadcasts": "try_divide(sum(level_squares), sum(other_broadcasts))",
        "between_hours": "try_divide(sum(hourly_squares), sum(other_hours))",
    }
    peer_stats_df = streamers_df.groupBy("broadcaster_type").agg(
        F.avg("level_mean").alias("peer_level"),
        *[
            F.greatest(F.expr(variance), F.lit(_MIN_VARIANCE)).alias(name)
            for name, variance in variances.items()
        ],
    )
    baselines_df = streamers_df.join(
        broadcast_if_small(peer_stats_df), "broadcaster_type"
    ).drop("hourly_squares")

    # Shrinkage weight: the peer mean counts as this many of the streamer's own broadcasts.
    peer_weight = F.col("between_broadcasts") / F.col("between_streamers")
    total_weight = F.col("other_broadcasts") + peer_weight
    baseline = (
        F.col("level_sum") - F.col("level") + peer_weight * F.col("peer_level")
    ) / total_weight
    stddev = F.sqrt(
        F.col("between_hours") + F.col("between_broadcasts") * (1 + 1 / total_weight)
    )
    scored_df = join_dimension(broadcasts_df, baselines_df, STREAMER_ID_COLUMN).select(
        "stream_id",
        STREAMER_ID_COLUMN,
        "broadcaster_type",
        "hours_seen",
        "other_broadcasts",
        "peak_viewers",
        F.round(F.expm1(baseline), 2).alias("usual_viewers"),
        F.round((F.log1p("peak_viewers") - baseline) / stddev, 3).alias(
            "inflation_score"
        ),
    )
    is_suspect = (F.col("inflation_score") >= SUSPECT_Z_SCORE) & (
        F.col("peak_viewers") - F.col("usual_viewers") >= SUSPECT_EXTRA_VIEWERS
    )
    return scored_df.withColumn("is_suspect", is_suspect)
