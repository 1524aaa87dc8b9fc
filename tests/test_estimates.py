"""Check that sketch-based estimates stay within their error bounds of the exact results."""

import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from airtally.queries import estimates, reconciliation_sql
from airtally.queries.common_sql import VALID_OBSERVATIONS_CTE
from tests import odd_dataset
from tests.builders import to_multiset, run_sql, to_tuples, write_dataset


@pytest.fixture(scope="module", params=["large sample", "odd"])
def folder(request, data_root, tmp_path_factory):
    if request.param == "odd":
        return write_dataset(
            tmp_path_factory.mktemp("odd"), **odd_dataset.build_tables()
        )
    return str(data_root / "sf0.1")


def select_usable_rows(data_dir, columns):
    return to_tuples(
        run_sql(data_dir, f"WITH {VALID_OBSERVATIONS_CTE} SELECT {columns} FROM usable")
    )


def test_reconciliation_counts(spark, folder):
    ((known, seen, missing),) = to_tuples(
        run_sql(folder, reconciliation_sql.RECONCILIATION_COUNTS)
    )
    (actual,) = to_tuples(estimates.approx_reconciliation_counts(spark, folder))
    assert actual[:2] == pytest.approx((known, seen), rel=0.03)
    assert actual[2] == pytest.approx(missing, abs=0.03 * (known + seen))


def test_missing_streamers_has_no_false_positives_and_high_recall(spark, folder):
    expected = to_multiset(run_sql(folder, reconciliation_sql.FIND_MISSING_STREAMERS))
    actual = to_multiset(estimates.approx_missing_streamers(spark, folder))
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected)


def test_rolling_streamers(spark, folder):
    daily_streamers = defaultdict(set)
    for day, game, streamer in select_usable_rows(
        folder, "capture_date, game_id, streamer_user_id"
    ):
        if game:
            daily_streamers[day, game].add(streamer)
    actual = to_tuples(estimates.approx_rolling_streamers(spark, folder))
    assert sorted(row[:2] for row in actual) == sorted(daily_streamers)
    for day, game, daily_count, weekly_count in actual:
        weekly_streamers = set().union(
            *(daily_streamers.get((day - timedelta(lag), game), ()) for lag in range(7))
        )
        assert (daily_count, weekly_count) == pytest.approx(
            (len(daily_streamers[day, game]), len(weekly_streamers)), rel=0.03
        )


def test_viewer_quantiles(spark, folder):
    viewers_by_game = defaultdict(list)
    for game, viewers in sorted(select_usable_rows(folder, "game_id, viewer_count")):
        viewers_by_game[game].append(viewers)
    actual = to_tuples(estimates.approx_viewer_quantiles(spark, folder))
    assert {row[0]: row[1] for row in actual} == {
        game: len(v) for game, v in viewers_by_game.items()
    }
    for game, row_count, *values in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = [
                rank
                for rank, viewers in enumerate(viewers_by_game[game], 1)
                if viewers == value
            ]
            assert (
                min(abs(rank - quantile * row_count) for rank in ranks)
                <= 0.001 * row_count + 1
            )


def test_frequent_title_words(spark, folder):
    titles = select_usable_rows(folder, "streamer_title")
    word_counts = Counter(
        word for (title,) in titles for word in re.findall(r"[^ \t\r\n]+", title)
    )
    error_bound = 0.001 * word_counts.total()
    actual = dict(to_tuples(estimates.approx_frequent_title_words(spark, folder)))
    assert actual.keys() >= {
        word for word, count in word_counts.items() if count >= 2 * error_bound
    }
    for word, occurrences in actual.items():
        assert (
            word_counts[word] >= error_bound
            and abs(occurrences - word_counts[word]) <= error_bound
        )
