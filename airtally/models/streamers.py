"""Classify and cluster streamers by their streaming behaviour."""

from operator import mul

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.plans.observations import get_valid_observations
from airtally.plans.profiles import get_broadcaster_types
from airtally.schemas import STREAMER_ID_COLUMN
from airtally.scratch import checkpoint


def build_behaviour_features(history: DataFrame) -> DataFrame:
    """Return one row per streamer with audience size, hours streamed and number of distinct games."""
    dimensions = ["hour_start", "game_id"]
    partial_aggregates = (
        get_valid_observations(history)
        .groupingSets(
            [[STREAMER_ID_COLUMN, name] for name in dimensions],
            STREAMER_ID_COLUMN,
            *dimensions,
        )
        .agg(F.max("viewer_count").alias("viewers"))
    )
    return partial_aggregates.groupBy(STREAMER_ID_COLUMN).agg(
        F.max("viewers").alias("peak_viewers"),
        F.count("hour_start").alias("hours_seen"),
        F.expr("count_if(game_id != '')").alias("games"),
        F.expr("avg(log1p(viewers)) FILTER (WHERE hour_start IS NOT NULL)").alias(
            "log_viewers"
        ),
    )


def predict_broadcaster_type(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each streamer's `predicted_type` from a multinomial logistic regression on behaviour.

    Streamers with a profile form the training set, except that ids ending in 0 or 1 are held out as
    a test set whose labels the model never sees.
    """
    data_split = F.expr(f"""CASE WHEN actual_type IS NULL THEN 'unlabelled'
                 WHEN right({STREAMER_ID_COLUMN}, 1) IN ('0', '1') THEN 'test'
                 ELSE 'train' END""")
    labels = get_broadcaster_types(profiles).withColumnRenamed(
        "broadcaster_type", "actual_type"
    )
    features = [
        F.col("log_viewers"),
        *map(F.log1p, ["peak_viewers", "hours_seen", "games"]),
    ]
    streamers = checkpoint(
        build_behaviour_features(history).join(labels, STREAMER_ID_COLUMN, "left")
    )
    streamers = streamers.withColumn("data_split", data_split)
    prediction = _fit_classifier(
        streamers.filter("data_split = 'train'"), features, "actual_type"
    )
    return streamers.select(
        STREAMER_ID_COLUMN,
        "data_split",
        "actual_type",
        prediction.alias("predicted_type"),
    )


def _fit_classifier(
    training: DataFrame, features: list[Column], label_col: str
) -> Column:
    """Return an expression that predicts the string column `label_col`; null if `training` is empty."""
    indexer = StringIndexer(inputCol=label_col, outputCol="label").fit(training)
    if len(indexer.labels) < 2:
        return F.lit(next(iter(indexer.labels), None)).cast("string")
    examples = indexer.transform(training).withColumn(
        "features", array_to_vector(F.array(features))
    )
    regression = LogisticRegression(
        family="multinomial", regParam=0.001, maxIter=50, tol=1e-3
    )
    model = regression.fit(examples)
    # Score from the coefficients directly. A two-class model holds a reference to the session,
    # which Spark cannot serialise for tasks once any job has observed metrics.
    scores = []
    for index, label in enumerate(indexer.labels):
        weights = model.coefficientMatrix.toArray()[index].tolist()
        score = sum(map(mul, features, weights), float(model.interceptVector[index]))
        scores.append(F.struct(score.alias("score"), F.lit(label).alias("name")))
    return F.greatest(*scores)["name"]


def segment_streamers(
    history: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each streamer a `segment` by k-means on standardised log peak viewers, hours and games."""
    feature_cols = ["peak_viewers", "hours_seen", "games"]
    streamers = checkpoint(
        build_behaviour_features(history).select(STREAMER_ID_COLUMN, *feature_cols)
    )
    # Many streamers have identical features, so fit on deduplicated points weighted by their count.
    weighted_points = checkpoint(streamers.groupBy(feature_cols).count())
    # Spark's k-means fails with fewer than two distinct points, where only one cluster is possible.
    if len(weighted_points.take(2)) < 2:
        return streamers.withColumn("segment", F.lit(0))
    log_features = array_to_vector(F.array(*map(F.log1p, feature_cols)))
    scaler = StandardScaler(withMean=True, inputCol="logs", outputCol="features")
    scaler_model = scaler.fit(streamers.withColumn("logs", log_features))

    def scale_features(df: DataFrame) -> DataFrame:
        return scaler_model.transform(df.withColumn("logs", log_features))

    k_means = KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.02, weightCol="count")
    clustered = k_means.fit(scale_features(weighted_points)).transform(
        scale_features(streamers)
    )
    return clustered.select(*streamers.columns, F.col("prediction").alias("segment"))
