"""Tests for the loader, standalone and within the ingestion pipeline. Malformed records are synthetic."""

import os
from collections import Counter
from datetime import date

import pytest

from airtally.plans import landing_checks, loader
from airtally.plans.ingest import summarize_ingested_streamers, ingest
from airtally.plans.refresh import stored_lookup_source
from airtally.queries import staging as staging_queries
from airtally.queries.staging_sql import LOAD_STAGING
from airtally.schemas import OBSERVATION_SCHEMA, PROFILE_SCHEMA
from airtally.sources.landing import list_folder, read_file_texts
from airtally.sources.tables import Table
from airtally.streaming.landing import LandingLoad
from tests.builders import (
    Stop,
    to_multiset,
    column,
    read_all_files,
    fields,
    make_df,
    item,
    land_snapshot,
    lookup,
    observation,
    page,
    profile,
    run_sql,
    fail_nth_rename,
    to_tuples,
)

ROW = observation(streamer_title='a\t"b"\r\nc')


def test_staging_table_is_external_with_observation_schema(spark, landing, staging):
    report = loader.load(landing, staging)
    assert report.skipped and report.preview == []
    assert spark.catalog.getTable(staging.name).tableType == "EXTERNAL"
    assert staging.read().schema == OBSERVATION_SCHEMA


def test_rejects_existing_table_with_different_location(
    spark, tmp_path, landing, staging
):
    staging.ensure()
    land_snapshot(landing, "a.tsv", ROW)
    with pytest.raises(ValueError, match="another location"):
        loader.load(
            landing, loader.StagingTable(spark, staging.name, tmp_path / "elsewhere")
        )
    assert (landing / "a.tsv").exists()


def test_loads_each_tsv_file_once_and_ignores_other_files(landing, staging):
    for name in ("a.tsv", "a_again.tsv", "b.TSV", "c.tsv.tmp"):
        land_snapshot(landing, name, *[ROW] * 15)
    first = loader.load(landing, staging)
    second = loader.load(landing, staging)
    assert (first.counts, second.skipped) == (loader.LoadCounts(2, 30, 0), True)
    assert len(first.preview) == len(second.preview) == 20
    assert sorted(path.name for path in landing.iterdir()) == ["b.TSV", "c.tsv.tmp"]
    land_snapshot(landing, "later.tsv", ROW)
    loader.load(landing, staging)
    assert to_multiset(staging.read()) == {fields(ROW): 31}


def test_batches_moved_out_of_staging_are_not_reloaded(tmp_path, landing, staging):
    land_snapshot(landing, "a.tsv", observation(stream="a"))
    loader.load(landing, staging)
    (batch_dir,) = (tmp_path / "staging").iterdir()
    batch_dir.rename(tmp_path / "handed on")
    land_snapshot(landing, "b.tsv", observation(stream="b"))
    loader.load(landing, staging)
    assert column(staging.read(), "stream_id") == ["b"]


def test_load_is_not_skipped_when_all_files_are_empty(landing, staging):
    (landing / "empty.tsv").write_text("")
    assert loader.load(landing, staging).counts == loader.LoadCounts(1, 0, 0)
    assert loader.load(landing, staging).skipped


def test_malformed_records_are_quarantined(landing, staging):
    land_snapshot(landing, "a [1].tsv", ROW, tail='torn\t"x\ty"\r\n')
    assert loader.load(landing, staging).counts == loader.LoadCounts(1, 1, 1)
    assert to_tuples(staging.quarantine.read()) == [("a [1].tsv", 2, 2, 'torn\t"x\ty"')]


@pytest.mark.parametrize("job", ["load", "watch"])
def test_loads_empty_files_and_files_with_special_names(
    spark, tmp_path, landing, staging, job
):
    names = [".x.tsv", "100%25+.tsv", "_a.tsv", "a_10:00.tsv"]
    for name in names:
        land_snapshot(landing, name, ROW, tail="torn")
    (landing / "empty.tsv").write_text("")
    assert column(list_folder(spark, landing), "file_name") == [*names, "empty.tsv"]
    watcher = LandingLoad(landing, staging, tmp_path / "job")
    if job == "load":
        assert loader.load(landing, staging).counts == loader.LoadCounts(5, 4, 4)
    watcher.sweep()
    expected = [*((name, 1, 1, 1) for name in names), ("empty.tsv", 0, 0, 0)]
    assert sorted(to_tuples(watcher.result())) == expected
    assert to_multiset(staging.read()) == {fields(ROW): 4}
    assert list(landing.iterdir()) == []


def test_unreadable_file_is_quarantined_without_blocking_others(
    tmp_path, landing, staging
):
    land_snapshot(landing, "bad one.tsv", observation(stream="bad"))
    land_snapshot(landing, "good.tsv", observation(stream="good"))
    # Write an invalid checksum to the claim directory so the file fails to read once moved there.
    (staging.claimed() / ".bad one.tsv.crc").write_once(b"crc\0\0\0\2\0wrong sum")
    assert loader.load(landing, staging).counts == loader.LoadCounts(
        1, 1, 0, ("bad one.tsv",)
    )
    quarantined = {
        path.name: content
        for path, content in read_all_files(tmp_path / "staging_unreadable").items()
    }
    assert (
        quarantined.keys() == {"bad one.tsv", "reason.txt"}
        and b"Checksum" in quarantined["reason.txt"]
    )
    land_snapshot(landing, "later.tsv", observation(stream="later"))
    loader.load(landing, staging)
    assert column(staging.read(), "stream_id") == ["good", "later"]


def test_strict_load_fails_on_malformed_records_and_restores_files(landing, staging):
    land_snapshot(landing, "_good.tsv", ROW)
    land_snapshot(landing, "torn.tsv", ROW, tail="torn\r\n")
    before = read_all_files(landing)
    with pytest.raises(loader.MalformedRecordsError, match="torn.tsv"):
        loader.load(landing, staging, strict=True)
    assert read_all_files(landing) == before
    assert staging.read().count() == 0
    land_snapshot(landing, "torn.tsv", ROW)
    assert loader.load(landing, staging, strict=True).counts.rows == 2


@pytest.mark.parametrize("rename", range(1, 5))
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    landing, staging, monkeypatch, rename
):
    land_snapshot(landing, "a.tsv", observation(stream="a"), tail="torn\r\n")
    land_snapshot(landing, "b.tsv", observation(stream="b"))
    fail_nth_rename(monkeypatch, rename)
    with pytest.raises(Stop):
        loader.load(landing, staging)
    land_snapshot(landing, "c.tsv", observation(stream="c"), tail="torn\r\n")
    loader.load(landing, staging)
    assert column(staging.read(), "stream_id") == ["a", "b", "c"]
    assert column(staging.quarantine.read(), "file_name") == ["a.tsv", "c.tsv"]


def test_load_log_includes_load_interrupted_before_logging(tmp_path, landing, staging):
    land_snapshot(landing, "a.tsv", ROW, ROW)
    loader.load(landing, staging)
    for day in (1, 1, 2):
        loader.DailyLoadLog(staging, tmp_path / "ledger").load(
            landing, date(2024, 3, day)
        )
    assert sorted(
        to_tuples(loader.DailyLoadLog(staging, tmp_path / "ledger").read())
    ) == [
        (date(2024, 3, 1), 1, 2, 2, False),
        (date(2024, 3, 2), 0, 0, 2, True),
    ]


def test_load_log_does_not_scan_staging_table(tmp_path, landing, staging, monkeypatch):
    monkeypatch.delattr(loader.StagingTable, "read")
    monkeypatch.delattr(Table, "read_batch")
    load_log = loader.DailyLoadLog(staging, tmp_path / "ledger")
    for day in (1, 2):
        land_snapshot(landing, "a.tsv", *[ROW] * day)
        load_log.load(landing, date(2024, 3, day))
    assert column(load_log.read(), "staged_rows") == [1, 3]


def test_preview_shows_loaded_records(spark, sample):
    preview_rows = to_multiset(staging_queries.staging_preview(spark, sample))
    assert preview_rows.total() == 20
    assert preview_rows <= to_multiset(run_sql(sample, LOAD_STAGING))


def test_lists_landing_folder_without_modifying_it(spark, tmp_path, landing):
    assert to_tuples(list_folder(spark, tmp_path / "missing")) == []
    (landing / "notes.txt").write_text("é")
    assert not landing_checks.has_loadable_files(list_folder(spark, landing))
    (landing / "stream_20240301000000.tsv").write_text("")
    before = read_all_files(landing)
    listing_df = list_folder(spark, landing)
    assert landing_checks.has_loadable_files(listing_df)
    assert to_tuples(landing_checks.inventory(listing_df).drop("delay_seconds")) == [
        ("notes.txt", 2, False, None),
        ("stream_20240301000000.tsv", 0, True, "20240301000000"),
    ]
    assert read_all_files(landing) == before


def test_finds_duplicate_files_in_landing_folder(spark, landing):
    for age, name in enumerate(["a again.tsv", "z.tsv", "z.tsv.bak"]):
        land_snapshot(landing, name, ROW, ROW)
        os.utime(landing / name, (0, 1_700_000_000 - age))
    land_snapshot(landing, "other.tsv", ROW)
    duplicates_df = landing_checks.find_duplicate_files(read_file_texts(spark, landing))
    assert to_tuples(duplicates_df) == [("a again.tsv", "z.tsv", 2)]


class TestIngest:
    @pytest.fixture
    def users(self, spark, tmp_path):
        table = Table(spark, tmp_path / "users", PROFILE_SCHEMA)
        table.append(make_df(spark, "user_profiles", [profile("1")]))
        return table

    @pytest.fixture
    def run(self, spark, tmp_path, landing, staging, users):
        land_snapshot(
            landing, "earlier.tsv", observation(streamer="1"), observation(streamer="3")
        )
        pages_df = make_df(
            spark, "feed_pages", [page("", None, [item("a", "1"), item("b", "2")])]
        )
        lookups_df = make_df(
            spark, "user_lookups", [lookup("2", {"login": "two"}), lookup("3")]
        )
        output_paths = {
            "snapshots": tmp_path / "snapshots",
            "history": tmp_path / "history",
        }
        return lambda: ingest(
            pages_df,
            stored_lookup_source(lookups_df),
            landing=landing,
            staging=staging,
            users=users,
            **output_paths,
        )

    def test_reports_every_stage_and_is_idempotent(self, run, tmp_path, staging):
        report = run()
        assert report.collection.rows_saved == 2
        assert report.load.counts.rows == 4
        assert report.refresh.users_saved == 1
        assert sorted(
            to_tuples(summarize_ingested_streamers(staging.read(), report.refresh))
        ) == [
            ("1", 2, "known", None),
            ("2", 1, "added", "two"),
            ("3", 1, "unresolved", None),
        ]
        before = read_all_files(tmp_path)
        run()
        assert read_all_files(tmp_path) == before

    @pytest.mark.parametrize("rename", [3, 4, 6, 7, 9, 10, 11])
    def test_resumes_after_failure_in_any_stage(
        self, run, staging, users, monkeypatch, rename
    ):
        fail_nth_rename(monkeypatch, rename)
        with pytest.raises(Stop):
            run()
        run()
        assert Counter(column(staging.read(), "streamer_user_id")) == {
            "1": 2,
            "2": 1,
            "3": 1,
        }
        assert column(users.read(), "user_id") == ["1", "2"]
