from datetime import timedelta
from types import SimpleNamespace

import pytest

from airtally.plans import collector, landing_checks, loader
from airtally.schemas import SNAPSHOT_HEADER
from airtally.sources.files import Location
from airtally.sources.landing import list_folder
from tests.builders import (
    RUN_STARTED_AT,
    Stop,
    read_all_files,
    make_df,
    item,
    page,
    read_tsv_file,
    fail_nth_rename,
    to_tuples,
)

FULL = "stream_20240310023000.tsv"
EMPTY = "stream_20240310033000.tsv"
BROKEN = "20240310043000"

PAGES = [
    page("b", None, [item("4", title='tab\t"quote"\r\n')], second=3),
    page("a", "b", [item("3"), item("1")], second=2),
    page(None, "a", [item("2"), item("1")]),
    page(None, None, run=RUN_STARTED_AT + timedelta(hours=1)),
    page(None, "lost", [item("9")], RUN_STARTED_AT + timedelta(hours=2)),
]


@pytest.fixture
def collect(spark, tmp_path, landing):
    def run_collector(pages=PAGES, landing=landing, **options):
        output_paths = tmp_path / "snapshots", tmp_path / "history", landing
        return collector.collect(
            make_df(spark, "feed_pages", pages), *output_paths, **options
        )

    return run_collector


def read_snapshot(snapshot_dir):
    """Return the records from all part files, asserting that each starts with the header."""
    parts = [read_tsv_file(path) for path in sorted(snapshot_dir.glob("*.tsv"))]
    assert {part[0] for part in parts} == {SNAPSHOT_HEADER}
    return [record for part in parts for record in part[1:]]


def read_history_records(tmp_path):
    return sorted(
        r for path in (tmp_path / "history").rglob("*.tsv") for r in read_tsv_file(path)
    )


def test_saves_and_publishes_complete_runs_in_page_order(collect, tmp_path, landing):
    report = collect()
    assert (report.rows_saved, report.runs_published, report.runs_withheld) == (
        5,
        2,
        (),
    )
    assert sorted(path.name for path in landing.iterdir()) == [FULL, EMPTY]
    assert read_snapshot(landing / EMPTY) == []
    records = read_snapshot(landing / FULL)
    assert [(r[0][-2:], r[1]) for r in records] == [
        ("01", "2"),
        ("01", "1"),
        ("02", "3"),
        ("02", "1"),
        ("03", "4"),
    ]
    assert read_history_records(tmp_path) == sorted(records)
    (saved_snapshot,) = (tmp_path / "snapshots").rglob(FULL)
    assert read_snapshot(saved_snapshot) == records


def test_throughput_uses_total_elapsed_time(collect, monkeypatch):
    monkeypatch.setattr(
        collector, "time", SimpleNamespace(monotonic=iter([10, 14]).__next__)
    )
    assert collect().rows_per_second == 5 / 4


def test_rerun_is_idempotent_after_loader_consumes_file(collect, tmp_path, landing):
    collect()
    (landing / FULL).rename(tmp_path / "loaded")
    files_before = read_all_files(tmp_path)
    report = collect()
    assert (report.rows_saved, report.runs_published) == (0, 0)
    assert read_all_files(tmp_path) == files_before


def test_collects_incomplete_run_once_missing_page_arrives(collect, tmp_path, landing):
    collect()
    report = collect(
        [*PAGES, page("lost", "", [item("8")], RUN_STARTED_AT + timedelta(hours=2))]
    )
    assert (report.rows_saved, report.runs_published) == (2, 1)
    assert len(read_snapshot(landing / f"stream_{BROKEN}.tsv")) == 2
    assert len(read_history_records(tmp_path)) == 7


def test_publishes_multipart_run_as_one_entry_with_single_rename(
    spark, collect, landing, staging, monkeypatch
):
    cursors = ["", *map(str, range(1, 1200)), None]
    targets = []
    original_move_to = Location.move_to
    monkeypatch.setattr(
        Location,
        "move_to",
        lambda src, dst: (targets.append(dst.path), original_move_to(src, dst)),
    )
    collect([page(cursors[n], cursors[n + 1], [item(str(n))]) for n in range(1200)])
    assert [path for path in targets if path.startswith(str(landing))] == [
        str(landing / FULL)
    ]
    assert [record[1] for record in read_snapshot(landing / FULL)] == list(
        map(str, range(1200))
    )
    assert len(list((landing / FULL).iterdir())) == 3

    total_bytes = sum(map(len, read_all_files(landing).values()))
    inventory_df = landing_checks.inventory(list_folder(spark, landing)).drop(
        "delay_seconds"
    )
    assert to_tuples(inventory_df) == [(FULL, total_bytes, True, "20240310023000")]
    assert loader.load(landing, staging).counts == loader.LoadCounts(1, 1200, 0)
    assert to_tuples(staging.file_ledger(0)) == [(FULL, 1200, 0, 1)]


def test_incremental_collect_does_not_list_old_snapshots_or_parse_old_runs(
    collect, monkeypatch
):
    collect()
    listed_paths = []
    parsed_counts = []
    original_entries = Location.entries
    original_read_links = collector.feed.read_links

    def spy_entries(location, **options):
        listed_paths.append(location.path)
        return original_entries(location, **options)

    def spy_read_links(pages_df):
        parsed_counts.append(pages_df.count())
        return original_read_links(pages_df)

    monkeypatch.setattr(Location, "entries", spy_entries)
    monkeypatch.setattr(collector.feed, "read_links", spy_read_links)
    assert (
        collect(
            [*PAGES, page("", None, run=RUN_STARTED_AT + timedelta(hours=3))]
        ).runs_published
        == 1
    )
    assert parsed_counts == [1]
    assert not any("snapshots/batch=0000000000" in path for path in listed_paths)


def test_does_not_overwrite_or_append_to_published_run(collect, landing):
    (landing / FULL).write_text("from another collector")
    assert collect(pages_per_part=2).runs_withheld == ("20240310023000",)
    assert (landing / FULL).read_text() == "from another collector"
    assert sorted(path.name for path in landing.iterdir()) == [FULL, EMPTY]


def test_failed_publish_raises_and_is_retried_on_rerun(collect, tmp_path, landing):
    (tmp_path / "not a folder").write_text("")
    with pytest.raises(collector.PublishError, match="2 runs"):
        collect(landing=tmp_path / "not a folder")
    report = collect()
    assert (report.rows_saved, report.runs_published) == (0, 2)
    assert len(read_history_records(tmp_path)) == 5


@pytest.mark.parametrize("rename", [1, 8, *range(9, 15)])
def test_restart_does_not_lose_or_duplicate_rows(
    collect, tmp_path, landing, monkeypatch, rename
):
    fail_nth_rename(monkeypatch, rename)
    with pytest.raises(Stop):
        collect(pages_per_part=1)
    collect(pages_per_part=1)
    published_records = sorted(
        r for path in landing.iterdir() for r in read_snapshot(path)
    )
    assert len(published_records) == 5
    assert read_history_records(tmp_path) == published_records
