"""Tests for migrating legacy flat files. The malformed records are synthetic."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from airtally import replay
from airtally.plans import collector, loader
from airtally.plans.adoption import (
    MigrationReport,
    LegacyInstallation,
    MigrationTotals,
    adopt,
)
from airtally.plans.plain_staging import measure_parsing_errors
from airtally.plans.refresh import refresh, stored_lookup_source
from airtally.schemas import (
    OBSERVATION_SCHEMA,
    PROFILE_SCHEMA,
    SNAPSHOT_HEADER,
    USER_HEADER,
)
from airtally.sources.files import Location
from airtally.sources.tables import RowCountMismatchError, Table, TsvTable
from tests.builders import (
    EDGE_CASE_TEXTS,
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
    read_tsv_file,
    to_tsv,
    to_tuples,
)

EDGE_CASE_OBSERVATIONS = [observation(streamer_title=text) for text in EDGE_CASE_TEXTS]
HISTORY_RECORDS = [
    *map(fields, EDGE_CASE_OBSERVATIONS),
    SNAPSHOT_HEADER,
    fields({}),
    fields({}),
]
USER_RECORDS = [(user_id, *[""] * 9) for user_id in ("1", "007", "007")]
EXPECTED_REPORT = MigrationReport(
    MigrationTotals(len(HISTORY_RECORDS), 1),
    MigrationTotals(3, 0),
    MigrationTotals(4, 1),
)


@pytest.fixture
def old(tmp_path):
    staging_dir = tmp_path / "old" / "staging"
    staging_dir.mkdir(parents=True)
    history_path = tmp_path / "old" / "history.tsv"
    users_path = tmp_path / "old" / "users.txt"
    history_path.write_bytes(to_tsv([*HISTORY_RECORDS, ["torn"]]).encode())
    users_path.write_bytes(to_tsv(USER_RECORDS).encode())
    land_snapshot(
        staging_dir, "a.tsv", observation(), observation(), tail="too\tfew\r\n"
    )
    for name in ("_b.tsv", "c_10:00.tsv", "ignored.TSV"):
        land_snapshot(staging_dir, name, observation(streamer="2"))
    return LegacyInstallation(history_path, users_path, staging_dir)


@pytest.fixture
def history(spark, tmp_path):
    return TsvTable(spark, tmp_path / "history", OBSERVATION_SCHEMA, header=None)


@pytest.fixture
def users(spark, tmp_path):
    return TsvTable(spark, tmp_path / "users", PROFILE_SCHEMA, header=USER_HEADER)


def rejected(table):
    quarantine = Table(
        table.spark, table.location.sibling("_quarantine"), loader.REJECT_SCHEMA
    )
    return column(quarantine.read(), "record")


def test_migration_preserves_records_and_is_idempotent(
    old, history, users, staging, tmp_path
):
    legacy_files = read_all_files(tmp_path / "old")
    assert adopt(old, history, users, staging) == EXPECTED_REPORT
    assert (to_multiset(history.read()), to_multiset(users.read())) == (
        Counter(HISTORY_RECORDS),
        Counter(USER_RECORDS),
    )
    assert column(staging.read(), "streamer_user_id") == ["1", "1", "2", "2"]
    assert (rejected(history), rejected(staging.loads)) == (["torn"], ["too\tfew"])
    files_before_rerun = read_all_files(tmp_path)
    assert adopt(old, history, users, staging) == EXPECTED_REPORT
    assert read_all_files(tmp_path) == files_before_rerun
    assert read_all_files(tmp_path / "old") == legacy_files


def test_skips_headers_and_reads_no_rows_from_missing_or_empty_files(
    old, history, users, staging
):
    old.history.write_bytes(b"")
    misconfigured = replace(
        old, staging=old.staging / "missing", users_have_header=True
    )
    report = adopt(misconfigured, history, users, staging)
    assert report == MigrationReport(
        MigrationTotals(0, 0), MigrationTotals(2, 0), MigrationTotals(0, 0)
    )
    assert column(users.read(), "user_id") == ["007", "007"]
    assert adopt(old, history, users, staging) == replace(
        report, staging=EXPECTED_REPORT.staging
    )


def test_hidden_source_file_raises_instead_of_reading_as_empty(
    old, history, users, staging
):
    hidden_path = old.users.with_name("_users.tsv")
    hidden_path.write_bytes(old.users.read_bytes())
    with pytest.raises(ValueError, match="cannot open"):
        adopt(replace(old, users=hidden_path), history, users, staging)


def test_recurring_jobs_run_on_migrated_tables(
    spark, old, history, users, staging, landing, tmp_path
):
    adopt(old, history, users, staging)
    pages_df = make_df(spark, "feed_pages", [page("", None, [item("s", streamer="9")])])
    collector.collect(pages_df, tmp_path / "snapshots", history.location, landing)
    load_log = loader.DailyLoadLog(staging, tmp_path / "ledger")
    load_log.load(landing, date(2024, 3, 10))
    assert history.read().count() == len(HISTORY_RECORDS) + 1
    assert to_tuples(load_log.read().select("rows_loaded", "staged_rows")) == [(1, 5)]
    requested_ids = []

    def fake_lookup_source(ids_df):
        requested_ids.extend(column(ids_df, "user_id"))
        return stored_lookup_source(
            make_df(spark, "user_lookups", [lookup("9", {"login": "nine"})])
        )(ids_df)

    refresh(staging.read(), users, fake_lookup_source)
    assert requested_ids == ["2", "9"]
    assert column(users.read(), "user_id") == ["007", "007", "1", "9"]


@pytest.mark.parametrize("table", ["staging_quarantine", "staging", "users", "history"])
def test_restart_does_not_lose_or_duplicate_rows(
    old, history, users, staging, monkeypatch, table
):
    original_move_to = Location.move_to

    def fail_before_commit(source, target):
        if target.parent.name == table:
            raise Stop(target.uri)
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Location, "move_to", fail_before_commit)
        adopt(old, history, users, staging)
    assert adopt(old, history, users, staging) == EXPECTED_REPORT
    assert [target.read().count() for target in (history, users, staging)] == [
        len(HISTORY_RECORDS),
        3,
        4,
    ]
    assert (rejected(history), rejected(staging.loads)) == (["torn"], ["too\tfew"])


def test_row_count_mismatch_commits_no_tables(
    old, history, users, staging, monkeypatch
):
    original_write = Table._write
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df, location: original_write(table, df.distinct(), location),
    )
    with pytest.raises(RowCountMismatchError):
        adopt(old, history, users, staging)
    assert [target.read().count() for target in (history, users, staging)] == [0, 0, 0]


def test_writes_multiple_partitions_to_single_tsv(spark, tmp_path):
    df = make_df(spark, "stream_history", EDGE_CASE_OBSERVATIONS).repartition(5)
    replay.write_single_tsv(df, Location.of(tmp_path / "one.tsv"))
    assert sorted(read_tsv_file(tmp_path / "one.tsv")) == sorted(
        map(fields, EDGE_CASE_OBSERVATIONS)
    )


def test_writes_single_tsv_without_second_uncompressed_copy(
    spark, tmp_path, monkeypatch
):
    original_move_to = Location.move_to
    disk_usage = []

    def measure_and_move(source, target):
        disk_usage.append(
            sum(path.stat().st_size for path in tmp_path.rglob("*") if path.is_file())
        )
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", measure_and_move)
    rows = [observation(streamer=str(i)) for i in range(5000)]
    replay.write_single_tsv(
        make_df(spark, "stream_history", rows), Location.of(tmp_path / "one.tsv")
    )
    assert sorted(read_tsv_file(tmp_path / "one.tsv")) == sorted(map(fields, rows))
    assert max(disk_usage) < 1.5 * (tmp_path / "one.tsv").stat().st_size


def test_measures_parsing_errors_per_file(spark, landing):
    land_snapshot(
        landing, "clean.tsv", observation(), observation(), observation(viewers="None")
    )
    land_snapshot(landing, "quote.tsv", observation(streamer_title='say "hi"'))
    land_snapshot(
        landing, "_tab.tsv", observation(streamer_title="a\tb", thumbnail_url="70")
    )
    land_snapshot(
        landing,
        "breaks 10:00.tsv",
        observation(streamer_title="a\rb\nc\r\nd"),
        tail="\r\n",
    )
    land_snapshot(
        landing,
        "wide.tsv",
        observation(),
        tail="\t".join([*fields(observation()), "more"]),
    )
    land_snapshot(landing, "other.tsv.bak", observation())
    (landing / "empty.tsv").touch()
    files_before = read_all_files(landing)
    assert sorted(to_tuples(measure_parsing_errors(spark, landing))) == [
        ("_tab.tsv", 2, 1, 0, 70, 5),
        ("breaks 10:00.tsv", 6, 1, 0, 0, 5),
        ("clean.tsv", 4, 3, 3, 10, 10),
        ("empty.tsv", 0, 0, 0, 0, 0),
        ("quote.tsv", 2, 1, 0, 5, 5),
        ("wide.tsv", 3, 1, 1, 10, 5),
    ]
    assert read_all_files(landing) == files_before
