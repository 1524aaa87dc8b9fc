import pytest
from pyspark.sql import functions as F

from airtally.plans import profiles
from airtally.plans.reconcile import reconcile_files
from airtally.plans.refresh import refresh, stored_lookup_source
from airtally.schemas import PROFILE_SCHEMA, USER_HEADER
from airtally.sources.tables import Table, TsvTable, VersionedTable
from tests.builders import (
    to_multiset,
    column,
    read_all_files,
    fields,
    make_df,
    lookup,
    observation,
    profile,
    read_tsv_file,
    to_tsv,
    to_tuples,
)


@pytest.fixture
def seen(spark):
    return make_df(
        spark, "stream_history", [observation(streamer=id_) for id_ in "12234"]
    )


@pytest.fixture
def lookups(spark):
    responses = [
        lookup(id_, {"login": f"new{id_}", "description": "a\tb\r\n"}) for id_ in "123"
    ]
    return make_df(spark, "user_lookups", [*responses, lookup("4")])


@pytest.fixture
def asked():
    return []


@pytest.fixture
def source(lookups, asked):
    def spy_lookup_source(ids_df):
        asked.append(column(ids_df, "user_id"))
        return stored_lookup_source(lookups)(ids_df)

    return spy_lookup_source


def test_only_missing_ids_are_requested_and_inserted_once(
    spark, tmp_path, seen, source, asked
):
    users = Table(spark, tmp_path / "users", PROFILE_SCHEMA)
    users.append(
        make_df(spark, "user_profiles", [profile("1"), profile("1"), profile("9")])
    )
    report = refresh(seen, users, source)
    assert (
        report.before.known_ids,
        report.before.seen_ids,
        report.before.missing_ids,
    ) == (2, 4, 3)
    assert report.users_saved == 2 and report.users_per_second > 0
    assert column(report.added, "user_id") == ["2", "3"]
    before = read_all_files(tmp_path)
    rerun_report = refresh(seen, users, source)
    assert (rerun_report.users_saved, to_tuples(rerun_report.added)) == (0, [])
    assert asked == [["2", "3", "4"], ["4"]]
    assert read_all_files(tmp_path) == before
    assert column(users.read(), "login") == [
        "login1",
        "login1",
        "login9",
        "new2",
        "new3",
    ]


def test_initial_refresh_creates_table_with_headers(
    spark, tmp_path, seen, source, asked
):
    users = TsvTable(spark, tmp_path / "users", PROFILE_SCHEMA, header=USER_HEADER)
    assert [refresh(seen, users, source).users_saved for _ in range(2)] == [3, 0]
    assert asked == [["1", "2", "3", "4"], ["4"]]
    assert {read_tsv_file(path)[0] for path in tmp_path.rglob("*.tsv")} == {USER_HEADER}
    assert column(users.read(), "description") == ["a\tb\r\n"] * 3


def test_skips_lookup_when_no_ids_are_missing(spark, tmp_path, seen, source, asked):
    users = Table(spark, tmp_path / "users", PROFILE_SCHEMA)
    users.append(make_df(spark, "user_profiles", map(profile, "1234")))
    assert refresh(seen, users, source).before.seen_ids == 4
    assert asked == []


def test_reconciles_files_on_configurable_key_columns(spark, tmp_path):
    rows = [
        observation(streamer=id_, streamer_login_name="a") for id_ in ("1", "2", "007")
    ]
    streams_path = tmp_path / "streams.tsv"
    users_path = tmp_path / "users.tsv"
    streams_path.write_bytes(to_tsv(map(fields, rows)).encode())
    assert reconcile_files(spark, streams_path, users_path).missing_ids == 3
    user_rows = [USER_HEADER, ["1", "a", *[""] * 8], ["2", "b", *[""] * 8]]
    users_path.write_bytes(to_tsv(user_rows).encode())
    assert to_tuples(reconcile_files(spark, streams_path, users_path).missing) == [
        ("007",)
    ]
    missing_keys_df = reconcile_files(
        spark, streams_path, users_path, [3, 2], [1, 0]
    ).missing
    assert sorted(to_tuples(missing_keys_df)) == [("a", "007"), ("a", "2")]


def test_profile_upsert_is_idempotent(spark, tmp_path, lookups):
    users = VersionedTable(spark, tmp_path / "users", profiles.MERGED_PROFILE_SCHEMA)
    existing_df = make_df(spark, "user_profiles", map(profile, "114"))
    users.replace(existing_df.withColumn("merge_action", F.lit("inserted")))
    profiles.upsert_profiles(users, lookups)
    first_run_df = users.read()
    assert dict(to_tuples(first_run_df.select("user_id", "merge_action"))) == {
        "1": "updated",
        "2": "inserted",
        "3": "inserted",
        "4": "unchanged",
    }
    profiles.upsert_profiles(users, lookups)
    assert to_multiset(users.read()) == to_multiset(
        first_run_df.withColumn("merge_action", F.lit("unchanged"))
    )
