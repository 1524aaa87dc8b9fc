from collections import Counter
from datetime import timedelta
from itertools import count

import pytest

from airtally.operators.joins import leave_out, semi_join_keys
from airtally.plans import erasure
from airtally.plans.erasure import ErasureReport, erase, read_ledger
from airtally.schemas import OBSERVATION_SCHEMA, PROFILE_SCHEMA, USER_HEADER
from airtally.sources.tables import RowCountMismatchError, Table, TsvTable
from tests.builders import (
    RUN_STARTED_AT,
    Stop,
    to_multiset,
    column,
    read_all_files,
    fields,
    make_df,
    lookup,
    observation,
    profile,
    fail_nth_rename,
    to_tuples,
)

NEXT_RUN = RUN_STARTED_AT + timedelta(days=1)
LOOKUPS = [
    lookup("gone", {"login": "was"}),
    lookup("gone", at=NEXT_RUN),
    lookup("gone", {"login": "failure"}, at=NEXT_RUN + timedelta(days=1), status=500),
    lookup("back"),
    lookup("back", {"login": "again"}, at=NEXT_RUN),
    lookup("failing", body='{"data": ['),
    lookup("7", body="{}"),
    lookup(""),
]
RETAINED_OBSERVATIONS = [
    observation(streamer=streamer, streamer_title='a\t"b"\r\n')
    for streamer in ("back", "back", "failing", "007", "gone ", "", None)
]
ERASED_OBSERVATIONS = [observation(streamer="gone", streamer_title="erase me")] * 2
EXPECTED_LEDGER = [("7", RUN_STARTED_AT, 0, 0), ("gone", NEXT_RUN, 4, 2)]


@pytest.fixture(params=["parquet", "tsv"])
def tables(request, spark, tmp_path):
    base_dir = tmp_path / "a b%20"
    if request.param == "parquet":
        history = Table(spark, base_dir / "history", OBSERVATION_SCHEMA)
        users = Table(spark, base_dir / "users", PROFILE_SCHEMA)
    else:
        history = TsvTable(spark, base_dir / "history", OBSERVATION_SCHEMA, header=None)
        users = TsvTable(spark, base_dir / "users", PROFILE_SCHEMA, header=USER_HEADER)
    for rows in (
        RETAINED_OBSERVATIONS[:1],
        RETAINED_OBSERVATIONS[1:] + ERASED_OBSERVATIONS,
        ERASED_OBSERVATIONS,
    ):
        history.append(make_df(spark, "stream_history", rows).coalesce(1))
    users.append(
        make_df(spark, "user_profiles", map(profile, ["gone", "gone", "007"])).coalesce(
            1
        )
    )
    return history, users


@pytest.fixture
def run(spark, tables, tmp_path):
    def run_erasure(*extra_lookups):
        return erase(
            *tables,
            make_df(spark, "user_lookups", [*LOOKUPS, *extra_lookups]),
            tmp_path / "ledger"
        )

    return run_erasure


@pytest.fixture
def ledger(spark, tmp_path):
    return lambda: sorted(to_tuples(read_ledger(spark, tmp_path / "ledger")))


def test_erases_only_closed_accounts(tables, run, ledger, tmp_path):
    history, users = tables
    history_dir = tmp_path / "a b%20" / "history"
    unaffected_files = read_all_files(history_dir / history.folder(0).name)
    (history.location.unused_draft() / "left by a killed writer").write_once(
        b"erase me"
    )
    report = run()
    assert (report.observations_removed, report.profiles_removed) == (4, 2)
    assert ledger() == EXPECTED_LEDGER
    assert to_multiset(history.read().fillna("")) == Counter(
        map(fields, RETAINED_OBSERVATIONS)
    )
    assert column(users.read(), "user_id") == ["007"]
    assert not any(
        b"erase me" in content for content in read_all_files(history_dir).values()
    )
    assert read_all_files(history_dir).items() >= unaffected_files.items()
    files_before_rerun = read_all_files(tmp_path)
    assert run() == ErasureReport()
    assert read_all_files(tmp_path) == files_before_rerun


def test_new_rows_and_lookups_update_ledger(spark, tables, run, ledger):
    run()
    tables[0].append(make_df(spark, "stream_history", ERASED_OBSERVATIONS))
    assert run(lookup("7", at=NEXT_RUN)).observations_removed == 2
    assert ledger() == [("7", NEXT_RUN, 0, 0), ("gone", NEXT_RUN, 6, 2)]


def test_erasure_is_atomic_per_table_and_completes_on_restart(
    tables, run, ledger, monkeypatch
):
    with monkeypatch.context() as skip_apply_patch:
        skip_apply_patch.setattr(erasure, "_carry_out", lambda *_: ErasureReport())
        run()
    for crash_count in count():
        try:
            with monkeypatch.context() as crash_patch:
                fail_nth_rename(crash_patch, 2)
                run()
            break
        except Stop:
            assert tables[0].read().count() in (
                len(RETAINED_OBSERVATIONS) + 4,
                len(RETAINED_OBSERVATIONS),
            )
            assert tables[1].read().count() in (3, 1)
            assert ledger() == []
    assert crash_count >= 5
    assert ledger() == EXPECTED_LEDGER
    assert [table.read().count() for table in tables] == [len(RETAINED_OBSERVATIONS), 1]


def test_row_count_mismatch_leaves_tables_unchanged(tables, run, ledger, monkeypatch):
    monkeypatch.setattr(
        erasure, "leave_out", lambda df, ids_df: leave_out(df, ids_df).limit(1)
    )
    with pytest.raises(RowCountMismatchError):
        run()
    assert [table.read().count() for table in tables] == [
        len(RETAINED_OBSERVATIONS) + 4,
        3,
    ]
    assert ledger() == []


def test_rejects_table_that_skips_malformed_records(spark, tmp_path):
    history = TsvTable(
        spark, tmp_path / "history", OBSERVATION_SCHEMA, header=None, malformed="skip"
    )
    users = Table(spark, tmp_path / "users", PROFILE_SCHEMA)
    with pytest.raises(ValueError, match="torn records"):
        erase(
            history, users, make_df(spark, "user_lookups", LOOKUPS), tmp_path / "ledger"
        )


@pytest.mark.parametrize("max_rows", [0, 10])
def test_anti_and_semi_joins_match_with_and_without_broadcast(spark, max_rows):
    df = make_df(spark, "stream_history", RETAINED_OBSERVATIONS + ERASED_OBSERVATIONS)
    ids_df = make_df(spark, "stream_history", ERASED_OBSERVATIONS[:1]).select(
        "streamer_user_id"
    )
    assert to_multiset(leave_out(df, ids_df, max_rows).fillna("")) == Counter(
        map(fields, RETAINED_OBSERVATIONS)
    )
    assert to_multiset(semi_join_keys(df, ids_df, max_rows).fillna("")) == Counter(
        map(fields, ERASED_OBSERVATIONS)
    )
