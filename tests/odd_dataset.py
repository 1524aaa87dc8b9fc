"""A small dataset of edge cases. All data, including the malformed text, is synthetic."""

from datetime import datetime, timedelta

from airtally.schemas import HEADER_NAMES
from tests.builders import (
    EDGE_CASE_TEXTS,
    RUN_STARTED_AT,
    item,
    lookup,
    observation,
    page,
    profile,
    snapshot_text,
)


def _make_observation(
    captured_at, stream_id, streamer_id, viewers, game_id="g1", login=None, **overrides
):
    login = f"login{streamer_id}" if login is None else login
    return observation(
        captured_at,
        stream_id,
        streamer_id,
        viewers,
        game_id=game_id,
        streamer_login_name=login,
        **overrides,
    )


def _stream_history_rows():
    future_start = "2024-03-13T00:00:00Z"
    invalid_start = "2024-02-30T00:00:00Z"
    duplicate_row = _make_observation(
        "2024-03-09 23:59:59", "a", "1", "007", game_name="Old", maturity="True"
    )
    return [
        duplicate_row,
        duplicate_row,
        # Three rows with the same timestamp: ties are broken by viewers, game and login.
        _make_observation(
            "2024-03-10 02:30:00", "a", "1", "9", "g2", "Renamed", stream_language="EN"
        ),
        _make_observation(
            "2024-03-10 02:30:00", "a", "1", "10", "g1", "renamed", game_name="New"
        ),
        _make_observation(
            "2024-03-10 02:30:00", "a", "1", "10", "g3", "", stream_language="en"
        ),
        # Boundary cases: a gap of exactly 150 minutes, then a gap one second longer.
        _make_observation("2024-03-10 05:00:00", "b", "1", "0", None, maturity="None"),
        _make_observation("2024-03-10 07:30:01", "b", "1", "999999999999", "g2"),
        _make_observation(
            "2024-03-12 00:00:00", "c", "2", "4", "g1", streamer_start_time=future_start
        ),
        _make_observation(
            "2024-03-12 01:00:00",
            "c",
            "2",
            "4",
            "g2",
            streamer_start_time=invalid_start,
        ),
        _make_observation("2025-01-01 00:00:00", "c", "007", "1", "g1", "RENAMED"),
        _make_observation("2024-12-31 23:00:00", "c", "7 ", "1", "g1", "Élan"),
        _make_observation("2024-03-09 10:00:00", "d", "7", "1", "日本", "élan"),
        _make_observation("2024-03-09 10:00:00", "e", "8", "1", "🎮"),
        _make_observation("2024-03-09 10:00:00", "f", "9", "1", "～"),
        *[
            _make_observation("2024-03-09 11:00:00", "t", "3", "2", streamer_title=t)
            for t in EDGE_CASE_TEXTS
        ],
        *[
            _make_observation(captured_at, "x", "4", "1")
            for captured_at in [
                "",
                "2024-02-30 01:00:00",
                "2024-03-01 24:00:00",
                "2024-03-01 01:00:00\n",
            ]
        ],
        *[
            _make_observation("2024-03-09 12:00:00", "x", "5", n)
            for n in [None, "-1", "1\n", "٣", "1" * 13]
        ],
        _make_observation("2024-03-09 13:00:00", None, None, "1"),
        _make_observation("2024-03-09 13:00:00", "", "", "1"),
        HEADER_NAMES,
    ]


def _landing_file_rows():
    full_snapshot = snapshot_text(*_stream_history_rows())
    file_contents = {
        "stream_20240310023000.tsv": full_snapshot,
        "stream_20240310023000_again.tsv": full_snapshot,
        "_hidden name +%/é.tsv": full_snapshot + "short\tone\r\n",
        "stream_20240230000000.tsv": "",
        "stream_20240311000000.tsv": snapshot_text(),
        "header_again.tsv": snapshot_text(),
        "gaps.tsv": "\r\n" + snapshot_text(observation()) + "\r\n\r\n" + "\t" * 13,
        "wide.tsv": snapshot_text() + "\t" * 14 + '\r\n""\r\n' + "\t" * 14 + "\r\n",
        "cut.tsv": snapshot_text(observation(streamer="20"))
        + 'a\t"never\tclosed\r\nb\tc\r\n',
        "stream_20240310030000.TSV": full_snapshot,
        "notes.txt": "checked\n",
    }
    return [
        {
            "file_name": name,
            "file_text": text,
            "landed_at": RUN_STARTED_AT + timedelta(index // 4, 0, -1),
        }
        for index, (name, text) in enumerate(file_contents.items())
    ]


def _feed_page_rows():
    cyclic_run, broken_run, empty_run, failed_run, mixed_run = (
        RUN_STARTED_AT + timedelta(hours=n) for n in range(1, 6)
    )
    title_items = [
        item(f"t{n}", "21", title=text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        page(None, "", [item("hidden by the landed file", "30")]),
        page(None, "a", [item("lost")], mixed_run, 0.5, status=503),
        page("", "a", [item("1"), item("1"), None, {}], mixed_run),
        page(None, "z", [item("superseded", "31")], mixed_run),
        page("z", None, [item("orphan", "32")], mixed_run),
        page(
            "a",
            "b",
            run=mixed_run,
            body='{"pagination": {"cursor": "b"}, "data": null}',
        ),
        page("b", "c", run=mixed_run),
        page(
            "c",
            None,
            [item("1", None, is_mature=None, tags=[], x={"id": 1}), *title_items],
            mixed_run,
        ),
        page("", "a", [item("1", "2")], cyclic_run),
        page("a", "b", [item("1", "2"), item("")], cyclic_run),
        page("b", "a", [item("")], cyclic_run),
        page("", "a", [item("2", is_mature=True)], broken_run, -1),
        *[
            page("a", None, run=broken_run, second=0, body=body)
            for body in [
                None,
                "",
                "null",
                "[{}]",
                '{"data": [',
                "{} x",
                "<html>",
                "{'data': []}",
            ]
        ],
        page("", None, run=empty_run, body="{}"),
        page("", None, run=failed_run, status=None),
    ]


def _user_profile_rows():
    return [
        profile("1", broadcaster_type="partner", created_at="2024-03-10T02:30:00Z"),
        profile(
            "1",
            display_name="B",
            broadcaster_type=None,
            created_at="2025-01-01T00:00:00Z",
        ),
        profile("2", description=None, created_at="2020-01-01"),
        profile("2", description="", created_at="2020-01-01"),
        profile("7", login="LOGIN2"),
        profile("99", login=None),
    ]


def _user_lookup_rows():
    def at_offset(**offset):
        return {"at": RUN_STARTED_AT + timedelta(**offset)}

    duplicate_lookup = lookup("1", {"login": "a", "view_count": 12})
    return [
        duplicate_lookup,
        duplicate_lookup,
        lookup("1", {"login": "b", "broadcaster_type": "partner"}),
        lookup(
            "1",
            {"login": "b", "broadcaster_type": "partner", "type": "x"},
            **at_offset(minutes=1),
        ),
        lookup("1", {"login": "a", "description": ""}, **at_offset(hours=24)),
        lookup("1", {"login": "c"}, **at_offset(hours=24, microseconds=1)),
        lookup(
            "2",
            {"login": "login2", "created_at": "2020-01-01"},
            at=datetime(2024, 3, 12),
        ),
        lookup("3", {"login": "closed later"}),
        lookup("3", **at_offset(days=1)),
        lookup("4", {"id": "other", "login": "first"}, {"login": "second"}),
        lookup("4", status=429, **at_offset(days=1)),
        *[lookup("5", body=body) for body in ['{"data": [{"login": "cut', "", None]],
        lookup("5", {"login": "fourth try"}, **at_offset(seconds=1)),
        lookup("8", status=None),
        lookup("9", body="{}"),
        lookup("", None),
        lookup("007", {"description": "".join(EDGE_CASE_TEXTS)}),
        lookup("21", {"login": "from the feed"}),
    ]


def build_tables():
    return {
        "stream_history": _stream_history_rows(),
        "landing_files": _landing_file_rows(),
        "feed_pages": _feed_page_rows(),
        "user_profiles": _user_profile_rows(),
        "user_lookups": _user_lookup_rows(),
    }
