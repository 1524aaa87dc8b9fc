"""Tests for streaming jobs under failures, replayed micro-batches and late-arriving data."""

import random
import time
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from airtally import replay
from airtally.queries import streams, streams_sql
from airtally.queries.common_sql import VALID_OBSERVATIONS_CTE
from airtally.streaming import sessions
from airtally.streaming.feed import RunStatus
from airtally.streaming.job import StreamingJob, read_parquet_stream
from airtally.streaming.landing import LandingLoad
from airtally.streaming.late_profiles import LateProfileJoin
from airtally.streaming.observations import LanguageAudience, StreamerState
from airtally.streaming.sessions import StreamerSessions
from tests import odd_dataset, random_dataset
from tests.builders import (
    RUN_STARTED_AT,
    TABLE_SCHEMAS,
    Stop,
    to_multiset,
    read_all_files,
    make_df,
    item,
    land_snapshot,
    observation,
    page,
    run_sql,
    fail_nth_rename,
    to_tuples,
    write_dataset,
    write_table,
)

SEED = 2
QUERIES_WITH_REFERENCE_SQL = [
    name.lower() for name in vars(streams_sql) if name.startswith("STREAMING_")
]


@pytest.fixture
def odd(tmp_path):
    return write_dataset(tmp_path, **odd_dataset.build_tables())


@pytest.fixture
def replayed_batches(monkeypatch):
    """Fail a job after it writes its second batch but before Spark commits it, then restart it."""
    original_catch_up = StreamingJob.catch_up
    replayed_ids = []

    def catch_up_with_restart(job, *inputs):
        def write_then_fail(batch_df, batch_id):
            type(job).write_batch(job, batch_df, batch_id)
            if batch_id == 1 and not replayed_ids:
                replayed_ids.append(batch_id)
                raise Stop

        job.write_batch = write_then_fail
        try:
            original_catch_up(job, *inputs)
        except StreamingQueryException as exc:
            assert "Stop" in str(exc)
            original_catch_up(job, *inputs)

    monkeypatch.setattr(StreamingJob, "catch_up", catch_up_with_restart)
    yield
    assert replayed_ids


@pytest.fixture
def deliver(spark, tmp_path):
    def process_batch(job, table, *rows):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir(exist_ok=True)
        write_table(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet", table, rows
        )
        job.catch_up(read_parquet_stream(spark, input_dir, TABLE_SCHEMAS[table]))
        return sorted(to_tuples(job.result()))

    return process_batch


def observation_after(minutes, stream_id, viewers):
    return observation(
        str(RUN_STARTED_AT + timedelta(minutes=minutes)), stream_id, "1", str(viewers)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_batch_replay_is_idempotent(spark, odd, replayed_batches, name):
    actual_df = getattr(streams, name)(spark, odd)
    assert to_multiset(actual_df) == to_multiset(
        run_sql(odd, getattr(streams_sql, name.upper()))
    )


@pytest.mark.parametrize("dataset", ["odd", "sample"])
def test_dedup_keeps_one_input_row_per_broadcast_and_hour(
    spark, request, replayed_batches, dataset
):
    data_dir = request.getfixturevalue(dataset)
    deduped_df = streams.streaming_dedup_observations(spark, data_dir)
    candidates = to_multiset(
        run_sql(
            data_dir,
            f"WITH {VALID_OBSERVATIONS_CTE} SELECT {', '.join(deduped_df.columns)} FROM usable",
        )
    )
    assert to_multiset(deduped_df) <= candidates
    assert to_multiset(deduped_df.select("stream_id", "hour_start")) == {
        row[:2]: 1 for row in candidates
    }


def generate_daily_batches(seed):
    """Return random tables, plus their observations and lookups as shuffled single-date batches."""
    tables = random_dataset.generate_tables(seed)
    batches = defaultdict(list)
    for table, timestamp_col in [
        ("stream_history", "captured_at"),
        ("user_lookups", "fetched_at"),
    ]:
        for row in tables[table]:
            batches[table, str(row[timestamp_col])[:10]].append(row)
    shuffled_keys = random.Random(seed).sample(sorted(batches), len(batches))
    return tables, [(table, batches[table, day]) for table, day in shuffled_keys]


def test_sessions_span_out_of_order_daily_batches(spark, tmp_path, deliver):
    tables, batches = generate_daily_batches(SEED)
    job = StreamerSessions(spark, tmp_path / "job")
    job.table.fold_every = 2
    for table, rows in batches:
        if table == "stream_history":
            deliver(job, table, *rows)
    expected = run_sql(
        write_dataset(tmp_path, **tables), streams_sql.STREAMING_STREAMER_SESSIONS
    )
    assert to_multiset(job.result()) == to_multiset(expected)


def test_profile_join_matches_across_out_of_order_daily_batches(spark, tmp_path):
    tables, batches = generate_daily_batches(SEED)
    job = LateProfileJoin(spark, tmp_path / "job")
    inputs = []
    for table in ("stream_history", "user_lookups"):
        (tmp_path / table).mkdir()
        inputs.append(
            read_parquet_stream(spark, tmp_path / table, TABLE_SCHEMAS[table])
        )
    for batch_index, (table, rows) in enumerate(batches):
        write_table(tmp_path / table / f"{batch_index}.parquet", table, rows)
        job.catch_up(*inputs)
    expected = run_sql(
        write_dataset(tmp_path, **tables), streams_sql.STREAMING_LATE_PROFILE_JOIN
    )
    assert to_multiset(job.result()) == to_multiset(expected)


def test_landing_files_load_exactly_once_after_failure(
    spark, tmp_path, landing, staging, monkeypatch
):
    for name in ("a.tsv", "b.tsv"):
        land_snapshot(landing, name, observation())
    job = LandingLoad(landing, staging, tmp_path / "job")
    fail_nth_rename(monkeypatch, 3)
    with pytest.raises(Stop):
        job.sweep()
    query = job.watch("1 hour")
    deadline = time.monotonic() + 120
    while query.isActive and not query.lastProgress and time.monotonic() < deadline:
        time.sleep(0.1)
    query.stop()
    assert sorted(to_tuples(job.result())) == [("a.tsv", 1, 0, 1), ("b.tsv", 1, 0, 1)]
    assert staging.read().count() == 2


def test_late_row_merges_two_sessions(spark, tmp_path, deliver):
    job = StreamerSessions(spark, tmp_path / "job")
    initial_rows = [
        observation_after(0, "a", 3),
        observation_after(300, "a", 9),
        observation_after(301, "b", 1),
    ]
    assert (
        len(
            deliver(
                job, "stream_history", *initial_rows, observation_after(452, "b", 2)
            )
        )
        == 3
    )
    assert deliver(job, "stream_history", observation_after(150, "c", 4)) == [
        ("1", RUN_STARTED_AT, RUN_STARTED_AT + timedelta(minutes=301), 3, 9),
        (
            "1",
            RUN_STARTED_AT + timedelta(minutes=452),
            RUN_STARTED_AT + timedelta(minutes=452),
            1,
            2,
        ),
    ]


def test_very_late_row_updates_only_its_own_session(
    spark, tmp_path, deliver, monkeypatch
):
    job = StreamerSessions(spark, tmp_path / "job")
    year_minutes = 365 * 24 * 60
    job.table.fold_every = 1
    streamer_rows = [
        observation_after(minutes, "a", 1)
        for minutes in (-year_minutes, -year_minutes // 2, 0)
    ]
    deliver(
        job,
        "stream_history",
        *streamer_rows,
        *({**row, "streamer_user_id": "2"} for row in streamer_rows),
    )
    table_dir = tmp_path / "job" / "session_broadcasts"
    input_counts = []
    original_merge = sessions._changed_sessions
    files_before = read_all_files(table_dir)

    def merge_spy(segments_df):
        input_counts.append(segments_df.count())
        return original_merge(segments_df)

    monkeypatch.setattr(sessions, "_changed_sessions", merge_spy)
    assert deliver(job, "stream_history", observation_after(60 - year_minutes, "b", 7))[
        0
    ][3:] == (2, 7)
    assert input_counts == [2]
    written_partitions = {
        path.relative_to(table_dir).parts[0]
        for path in read_all_files(table_dir).keys() - files_before.keys()
    }
    assert written_partitions == {"last_date=2023-03-11"}


def test_profile_join_matches_reference_with_skewed_keys(spark, tmp_path):
    tables = random_dataset.generate_tables(SEED)
    inputs = [
        make_df(spark, name, tables[name])
        for name in ("stream_history", "user_lookups")
    ]
    job = LateProfileJoin(spark, tmp_path / "job", rows_per_tile=3)
    expected = run_sql(
        write_dataset(tmp_path, **tables), streams_sql.STREAMING_LATE_PROFILE_JOIN
    )
    assert to_multiset(
        replay.replay_as_stream(job, *inputs, deliveries=2)
    ) == to_multiset(expected)


def test_late_row_does_not_overwrite_newer_state(spark, tmp_path, deliver):
    job = StreamerState(spark, tmp_path / "job")
    current_state = deliver(job, "stream_history", observation_after(0, "now", 1))
    assert (
        deliver(job, "stream_history", observation_after(-500_000, "last year", 99))
        == current_state
    )


def test_late_responses_fill_gap_and_replace_page(spark, tmp_path, deliver):
    job = RunStatus(spark, tmp_path / "job")
    first_and_last_pages = [page("", "a", [item("1")]), page("b", None, [item("3")])]
    assert deliver(job, "feed_pages", *first_and_last_pages)[0][1:] == ("broken", 1, 1)
    assert deliver(job, "feed_pages", page("a", "b", [item("2")]))[0][1:] == (
        "complete",
        3,
        3,
    )
    assert deliver(job, "feed_pages", page("a", "a", second=0.1))[0][1:] == (
        "looped",
        2,
        1,
    )


def test_aggregates_survive_restarts_and_compaction_on_rocksdb(
    spark, tmp_path, configure, deliver
):
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    configure("spark.sql.streaming.stateStore.providerClass", provider)
    job = LanguageAudience(spark, tmp_path / "job", state_partitions=2)
    job.table.fold_every = 2
    for viewers in (1, 2, 3, 10):
        windows = deliver(job, "stream_history", observation_after(0, "a", viewers))
    assert [window[2:] for window in windows] == [(4, 4.0, 10)] * 6
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_job_runs_with_processing_time_trigger(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = StreamerState(spark, tmp_path / "job")
    stream_df = read_parquet_stream(
        spark, tmp_path / "inbox", TABLE_SCHEMAS["stream_history"]
    )
    query = job.start(stream_df, every="100 milliseconds")
    try:
        for minutes in (0, 60):
            write_table(
                tmp_path / "upload",
                "stream_history",
                [observation_after(minutes, "a", minutes)],
            )
            (tmp_path / "upload").rename(tmp_path / "inbox" / f"{minutes}.parquet")
            query.processAllAvailable()
            assert to_tuples(job.result().select("viewer_count")) == [(minutes,)]
    finally:
        query.stop()
