"""Test report queries on small synthetic inputs against hand-calculated results."""

from collections import Counter
from datetime import date, datetime

import pytest

from airtally.queries import analytics, collection, history, users
from tests.builders import (
    to_multiset,
    lookup,
    observation,
    page,
    profile,
    snapshot_text,
    write_dataset,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: to_multiset(
        query(spark, write_dataset(tmp_path, **tables))
    )


def at(hour, minute=0, day=1):
    return datetime(2024, 3, day, hour, minute)


def seen(captured_at, stream, viewers=1, **overrides):
    return observation(str(captured_at), stream, viewers=str(viewers), **overrides)


def test_daily_top_games(run):
    ranked_games = list(enumerate("abcdefghijk", 1))
    rows = [
        *(seen(at(9), game, 20 - rank, game_id=game) for rank, game in ranked_games),
        seen(at(9, 0, 2), "s", 4, game_id="k"),
        seen(at(9, 30, 2), "s", 6, game_id="k"),
        seen(at(10, 0, 2), "s", 1, game_id="k"),
        seen(at(9, 0, 2), "t", 5, game_id="9"),
        seen(at(9, 0, 2), "u", 5, game_id="10"),
        seen(at(9, 0, 2), "v", 99, game_id=""),
    ]
    expected = [
        (date(2024, 3, 1), rank, game, 20 - rank, None)
        for rank, game in ranked_games[:10]
    ]
    for row in [(1, "k", 7, 11), (2, "10", 5, None), (3, "9", 5, None)]:
        expected.append((date(2024, 3, 2), *row))
    assert run(analytics.daily_top_games, stream_history=rows) == Counter(expected)


def test_audience_by_segment(run):
    segment_fields = dict(stream_language="en", maturity="True")
    rows = [
        seen(at(9), "s", 3, **segment_fields),
        seen(at(9, 30), "s", 4, **segment_fields),
        seen(at(10), "s", 6, **segment_fields),
        seen(at(9), "t", 1, streamer="2", **segment_fields),
    ]
    profiles = [
        profile("1", broadcaster_type=type_) for type_ in ("affiliate", "partner")
    ]
    assert run(
        analytics.audience_by_segment, stream_history=rows, user_profiles=profiles
    ) == {
        (language, maturity, *totals): 1
        for language in ("en", None)
        for maturity in ("True", None)
        for totals in [("partner", 2, 10, 1), ("no_profile", 1, 1, 1), (None, 3, 11, 2)]
    }


def test_hourly_broadcast_churn(run):
    streams_by_hour = {9: "aab", 10: "bc", 14: "a"}
    rows = [
        seen(at(hour, 5), stream)
        for hour in streams_by_hour
        for stream in streams_by_hour[hour]
    ]
    assert run(history.hourly_broadcast_churn, stream_history=rows) == {
        (at(9), None, 2, 2, 0, 0): 1,
        (at(10), at(9), 2, 1, 1, 1): 1,
        (at(14), at(10), 1, 1, 0, 2): 1,
    }


def test_game_switches(run):
    timeline = [
        (9, 10, "a"),
        (10, 50, ""),
        (11, 14, "a"),
        (11, 14, "b"),
        (12, 5, "a"),
        (20, 7, "b"),
    ]
    rows = [
        seen(at(hour), "s", viewers, game_id=game) for hour, viewers, game in timeline
    ]
    actual = run(
        analytics.game_switches, stream_history=[*rows, seen(at(13), "t", game_id="c")]
    )
    assert actual == {("a", "b", 2, 6): 1, ("b", "a", 1, -9): 1}


def test_profile_versions(run):
    lookups = [
        lookup("1", {"login": "old", "view_count": 1}, at=at(9)),
        lookup("1", {"login": "old", "view_count": 2, "description": ""}, at=at(10)),
        lookup("1", at=at(11)),
        lookup("1", {"login": "new"}, at=at(12)),
        lookup("1", {"login": "failed"}, at=at(13), status=500),
        lookup("1", {"login": "old"}, at=at(14)),
    ]
    assert run(users.profile_versions, user_lookups=lookups) == {
        ("1", 1, "old", "", "", "", at(9), at(12)): 1,
        ("1", 2, "new", "", "", "", at(12), at(14)): 1,
        ("1", 3, "old", "", "", "", at(14), None): 1,
    }


def test_feed_schema_drift(run):
    items = [{"id": "", "title": None, "tags": []}, {"id": "2", "extra": {"nested": 1}}]
    pages = [
        page("", None, items, at(9)),
        page("", None, [{"failed": 1}], at(9), status=500),
    ]
    stats_by_field = {
        row[1]: row[2:] for row in run(collection.feed_schema_drift, feed_pages=pages)
    }
    assert len(stats_by_field) == 15
    assert [
        stats_by_field[name] for name in ("id", "title", "language", "tags", "extra")
    ] == [
        (True, 2, 0, 0),
        (True, 0, 1, 1),
        (True, 0, 0, 2),
        (False, 1, 0, 1),
        (False, 1, 0, 1),
    ]


def test_landing_history_balance(run):
    matched = seen(at(9), "a")
    landing_only = seen(at(9, 1), "b")
    history_only = seen(at(10), "c")
    landing_file = dict(
        file_name="a.tsv",
        landed_at=at(11),
        file_text=snapshot_text(matched, landing_only, landing_only),
    )
    rows = [matched, matched, history_only, seen(at(9, day=2), "d")]
    actual = run(
        history.landing_history_balance,
        stream_history=rows,
        landing_files=[landing_file],
    )
    assert actual == {(at(9), 1, 1, 0): 1, (at(10), 0, 0, 1): 1}
