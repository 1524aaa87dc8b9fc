"""Check that the models beat their baselines on held-out data and are free of data leakage."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from airtally.models import games, streamers, viewers
from airtally.queries import estimates
from airtally.queries.common_sql import VALID_OBSERVATIONS_CTE
from airtally.sources.dataset import stream_history, user_profiles
from tests import odd_dataset
from tests.builders import (
    to_multiset,
    column,
    make_df,
    observation,
    profile,
    run_sql,
    write_dataset,
)


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), **odd_dataset.build_tables())


_READINGS = "(SELECT stream_id, hour_start, max(viewer_count) AS viewers FROM usable GROUP BY ALL)"

# Reference SQL for each model's output, excluding the prediction columns.
PARTIAL_REFERENCE_SQL = {
    "predict_broadcaster_type": """
        SELECT streamer_user_id,
               CASE WHEN count(user_id) = 0 THEN 'unlabelled'
                    WHEN streamer_user_id SIMILAR TO '.*[01]' THEN 'test'
                    ELSE 'train' END AS data_split,
               max(coalesce(broadcaster_type, '')) FILTER (user_id IS NOT NULL) AS actual_type
        FROM usable LEFT JOIN user_profiles ON user_id = streamer_user_id GROUP BY 1""",
    "cluster_streamers": """
        SELECT streamer_user_id, max(viewer_count) AS peak_viewers,
               count(DISTINCT hour_start) AS hours_seen,
               count(DISTINCT nullif(game_id, '')) AS games
        FROM usable GROUP BY 1""",
    "infer_missing_game": """
        SELECT DISTINCT stream_id, streamer_user_id, streamer_title, game_id
        FROM usable WHERE game_id = '' OR ends_with(stream_id, '0')""",
    "forecast_broadcast_viewers": f"""
        SELECT later.stream_id, later.hour_start, earlier.viewers AS previous_viewers, later.viewers
        FROM {_READINGS} later JOIN {_READINGS} earlier ON later.stream_id = earlier.stream_id
         AND later.hour_start = earlier.hour_start + INTERVAL 1 HOUR
        WHERE later.hour_start >= '2024-03-01'""",
    "detect_inflated_audiences": """
        SELECT stream_id, streamer_user_id, count(DISTINCT hour_start) AS hours_seen,
               max(viewer_count) AS peak_viewers
        FROM usable GROUP BY ALL""",
}


@pytest.mark.parametrize("name", PARTIAL_REFERENCE_SQL)
@pytest.mark.parametrize("dataset", ["odd", "sample"])
def test_every_row_gets_a_prediction(spark, request, name, dataset):
    folder = request.getfixturevalue(dataset)
    actual = getattr(estimates, name)(spark, folder).toArrow()
    expected = run_sql(
        folder, f"WITH {VALID_OBSERVATIONS_CTE} {PARTIAL_REFERENCE_SQL[name]}"
    )
    assert to_multiset(actual.select(expected.schema.names)) == to_multiset(expected)
    assert (
        not actual.drop_columns(expected.schema.names).to_pandas().isna().any(axis=None)
    )


def test_broadcaster_type_model_beats_majority_class_baseline(spark, large):
    predictions = estimates.predict_broadcaster_type(spark, large).toArrow().to_pandas()
    train = predictions[predictions.data_split == "train"]
    test = predictions[predictions.data_split == "test"]
    baseline = (test.actual_type == train.actual_type.mode()[0]).mean()
    assert (test.actual_type == test.predicted_type).mean() >= baseline + 0.1


def test_held_out_labels_do_not_affect_broadcaster_type_predictions(spark, sample):
    history_df = stream_history(spark, sample)
    profiles_df = user_profiles(spark, sample)
    relabelled_df = profiles_df.withColumn(
        "broadcaster_type",
        F.expr("IF(user_id RLIKE '[01]$', 'other', broadcaster_type)"),
    )
    expected_df, actual_df = (
        streamers.predict_broadcaster_type(history_df, df)
        for df in (profiles_df, relabelled_df)
    )
    assert to_multiset(expected_df.drop("actual_type")) == to_multiset(
        actual_df.drop("actual_type")
    )


@pytest.mark.parametrize("known, predicted", [("1", None), ("2", "partner")])
def test_prediction_is_constant_with_fewer_than_two_classes(spark, known, predicted):
    history_df = make_df(
        spark, "stream_history", [observation(streamer=id_) for id_ in "123"]
    )
    profiles_df = make_df(
        spark, "user_profiles", [profile(known, broadcaster_type="partner")]
    )
    predictions_df = streamers.predict_broadcaster_type(history_df, profiles_df)
    assert to_multiset(predictions_df.select("predicted_type")) == {(predicted,): 3}


def test_binary_classification_works_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    viewer_counts = {"2": 2, "3": 3, "4": 900, "5": 800, "6": 1, "7": 999}
    rows = [
        observation(streamer=id_, viewers=str(count))
        for id_, count in viewer_counts.items()
    ]
    labelled_profiles = [
        profile(id_, broadcaster_type="partner" * (viewer_counts[id_] > 9))
        for id_ in "2345"
    ]
    predictions_df = streamers.predict_broadcaster_type(
        make_df(spark, "stream_history", rows),
        make_df(spark, "user_profiles", labelled_profiles),
    )
    assert column(
        predictions_df.where("predicted_type = 'partner'"), "streamer_user_id"
    ) == ["4", "5", "7"]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_root, scale):
    clustered = (
        estimates.cluster_streamers(spark, str(data_root / scale)).toArrow().to_pandas()
    )
    feature_cols = ["peak_viewers", "hours_seen", "games"]
    log_features = np.log1p(clustered[feature_cols])
    standardized = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = standardized - standardized.groupby(clustered.segment).transform("mean")
    assert set(clustered.segment) == set(range(6))
    assert (residuals**2).to_numpy().sum() <= 0.3 * (standardized**2).to_numpy().sum()
    assert clustered.groupby(feature_cols).segment.nunique().max() == 1


def test_identical_streamers_share_a_segment(spark):
    history_df = make_df(
        spark, "stream_history", [observation(streamer=id_) for id_ in "123"]
    )
    assert column(streamers.segment_streamers(history_df), "segment") == [0, 0, 0]


def test_small_input_gets_one_segment_per_distinct_feature_vector(spark):
    rows = [
        observation(streamer=id_, viewers=count) for id_, count in zip("1234", "1129")
    ]
    segments_df = streamers.segment_streamers(make_df(spark, "stream_history", rows))
    members_df = segments_df.groupBy("segment").agg(
        F.sort_array(F.collect_list("streamer_user_id"))
    )
    assert column(members_df, members_df.columns[1]) == [["1", "2"], ["3"], ["4"]]


def test_game_inference_beats_majority_class_baseline(spark, sample):
    predictions = estimates.infer_missing_game(spark, sample).toArrow().to_pandas()
    held_out = predictions[predictions.game_id != ""]
    baseline = held_out.game_id.value_counts(normalize=True).max()
    assert (held_out.game_id == held_out.predicted_game_id).mean() >= baseline + 0.3
    by_streamer_and_title = predictions.groupby(["streamer_user_id", "streamer_title"])
    assert by_streamer_and_title.predicted_game_id.nunique().max() == 1


def test_held_out_games_are_excluded_from_training(spark):
    held_out = observation(stream="10", game_id="secret", streamer_title="chess")
    training = observation(
        stream="11", streamer="2", game_id="public", streamer_title="cards"
    )
    for rows, expected in [([held_out], None), ([held_out, training], "public")]:
        predictions_df = games.infer_games(make_df(spark, "stream_history", rows))
        assert column(predictions_df, "predicted_game_id") == [expected]


@pytest.mark.parametrize(
    "since, ratio",
    [("", 0.9), ("2024-02-29 18", 0.97), ("2024-02-29 22", 0.97), ("2024-03-01", 0.97)],
)
def test_forecasts_beat_naive_baseline_for_any_training_window(
    spark, sample, since, ratio
):
    history_df = stream_history(spark, sample).where(F.col("captured_at") >= since)
    forecasts = (
        viewers.forecast_next_hour(history_df, estimates.FORECAST_FROM)
        .toArrow()
        .to_pandas()
    )

    def rmsle(predicted):
        return np.sqrt(
            np.mean((np.log1p(predicted) - np.log1p(forecasts.viewers)) ** 2)
        )

    assert forecasts.predicted_viewers.min() >= 0
    assert rmsle(forecasts.predicted_viewers) <= ratio * rmsle(
        forecasts.previous_viewers
    )


def test_forecasts_do_not_use_data_from_target_hour_or_later(spark, sample):
    history_df = stream_history(spark, sample)
    cutoff = "2024-03-02 12:00:00"
    count_expr = f"IF(captured_at >= '{cutoff}', translate(viewer_count, '123', '789'), viewer_count)"
    perturbed_df = history_df.withColumn("viewer_count", F.expr(count_expr))
    expected_df, actual_df = (
        viewers.forecast_next_hour(df, estimates.FORECAST_FROM)
        .where(f"hour_start <= TIMESTAMP_NTZ '{cutoff}'")
        .select("stream_id", "hour_start", F.round("predicted_viewers", 4))
        for df in (history_df, perturbed_df)
    )
    assert to_multiset(expected_df) == to_multiset(actual_df)


def test_flags_inflated_broadcasts_but_not_large_streamers(spark):
    # Synthetic audiences: every 40th broadcast gets extra viewers on top of its baseline.
    rng = random.Random(5)
    rows = []
    inflated_ids = set()
    for streamer in range(60):
        baseline = 5000 if streamer == 0 else rng.lognormvariate(2.5, 1)
        for day in range(6):
            stream = f"{streamer}-{day}"
            extra_viewers = (
                300 + 10 * baseline if (streamer * 6 + day) % 40 == 39 else 0
            )
            inflated_ids |= {stream} if extra_viewers else set()
            for hour in range(4):
                captured_at = datetime(2024, 3, 1) + timedelta(day, hours=hour)
                count = int(baseline * rng.lognormvariate(0, 0.25) + extra_viewers)
                rows.append(
                    observation(str(captured_at), stream, str(streamer), str(count))
                )
    history_df = make_df(spark, "stream_history", rows)
    profiles_df = make_df(spark, "user_profiles", [])
    suspects_df = viewers.score_inflation(history_df, profiles_df).where("is_suspect")
    assert set(column(suspects_df, "stream_id")) == inflated_ids
