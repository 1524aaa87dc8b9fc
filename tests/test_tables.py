from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from airtally import scratch
from airtally.sources.files import Location
from airtally.sources.merged_tables import (
    DatePartitionedKeyedTable,
    DatePartitionedTable,
    KeyedTable,
)
from airtally.sources.tables import Table, VersionedTable
from tests.builders import Stop, to_multiset, column, fail_nth_rename, to_tuples


def make_failing_df(spark):
    return spark.range(0, 100, numPartitions=4).filter(
        "id < 99 OR raise_error('lost') IS NULL"
    )


def test_paths_and_uris_resolve_to_same_location(spark, tmp_path):
    (tmp_path / "a b%20").write_text("x")
    for path in (tmp_path, f"{tmp_path}/", f"file:{tmp_path}", f"file://{tmp_path}"):
        assert (Location.of(path) / "a b%20").read_bytes() == b"x"


@pytest.mark.parametrize("name", ["..", "../up", "a/b", ""])
def test_location_rejects_path_traversal_and_invalid_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        Location.of(tmp_path) / name


def test_files_are_never_overwritten(spark, tmp_path):
    directory = Location.of(tmp_path)
    (directory / "a").write_once(b"first")
    (directory / "a").write_once(b"second")
    (directory / "b").write_once(b"third")
    with pytest.raises(FileExistsError):
        (directory / "b").move_to(directory / "a")
    assert (directory / "a").read_bytes() == b"first"


def test_reading_missing_table_creates_no_files(spark, tmp_path):
    assert to_tuples(Table(spark, tmp_path / "t", "id bigint").read()) == []
    assert list(tmp_path.iterdir()) == []


def test_append_preserves_existing_files(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "t"))
    table = Table(spark, tmp_path / "t", "id bigint")
    assert [table.append(spark.range(2, 4)), table.append(spark.range(0))] == [2, 0]
    assert table.numbers() == [0]
    assert column(table.read(), "id") == [0, 1, 2, 3]


def test_append_with_batch_id_is_idempotent(spark, tmp_path):
    table = Table(spark, tmp_path / "t", "id bigint")
    assert [table.append(spark.range(3), 7), table.append(spark.range(3), 7)] == [3, 0]
    assert table.read().count() == 3


def test_failed_append_commits_no_rows(spark, tmp_path):
    table = Table(spark, tmp_path / "t", "id bigint")
    with pytest.raises(PySparkException):
        table.append(make_failing_df(spark))
    assert to_tuples(table.read()) == []


def test_versioned_table_replace_is_atomic(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, tmp_path / "t", spark.range(0).schema)
    table.replace(spark.range(2))
    fail_nth_rename(monkeypatch, 1)
    with pytest.raises(Stop):
        table.replace(spark.range(5, 7))
    assert column(table.read(), "id") == [0, 1]
    table.replace(spark.range(5, 7))
    assert column(table.read(), "id") == [5, 6]


def make_three_day_df(spark):
    return spark.range(3).selectExpr("id", "DATE'2024-03-01' + INT(id) AS day")


def test_date_partitioned_table_reads_only_requested_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, tmp_path / "t", "id bigint, day date", "day")
    assert table.append(make_three_day_df(spark), 0) == [
        date(2024, 3, day) for day in (1, 2, 3)
    ]
    assert table.append(make_three_day_df(spark).limit(0), 1) == []
    (first_day_file,) = (tmp_path / "t").glob("day=2024-03-01/*/*.parquet")
    # Deliberately corrupt this file so the read fails unless its partition is pruned.
    first_day_file.write_bytes(b"unreadable")
    assert to_tuples(table.read([date(2024, 3, 2), date(2024, 3, 9)])) == [
        (1, date(2024, 3, 2), 0)
    ]


def test_retry_completes_partially_written_batch(spark, tmp_path, monkeypatch):
    table = DatePartitionedTable(spark, tmp_path / "t", "id bigint, day date", "day")
    fail_nth_rename(monkeypatch, 2)
    with pytest.raises(Stop):
        table.append(make_three_day_df(spark), 0)
    assert len(table.append(make_three_day_df(spark), 0)) == 3
    assert column(table.read(), "id") == [0, 1, 2]


def test_upserts_survive_compaction(spark, tmp_path):
    schema = "key int, value int, gone boolean"
    table = KeyedTable(
        spark, tmp_path / "t", schema, ["key"], deleted="gone", fold_every=3
    )
    expected = {}
    for batch_id in range(8):
        key, is_deleted = batch_id % 3, batch_id in (4, 5)
        table.upsert(
            spark.sql(
                f"SELECT {key} AS key, {-batch_id} AS value, {is_deleted} AS gone"
            ),
            batch_id,
        )
        expected[key] = (key, -batch_id, is_deleted)
        assert sorted(to_tuples(table.read())) == [
            row for row in expected.values() if not row[2]
        ]
    assert {path.split("batch=")[1][:10] for path in table.read().inputFiles()} == {
        "0000000006",
        "0000000007",
    }
    assert table.numbers() == [3, 4, 5, 6, 7]


def test_partially_written_upsert_is_not_visible(spark, tmp_path, monkeypatch):
    table = DatePartitionedKeyedTable(
        spark, tmp_path / "t", "id bigint, day date", ["day"], fold_every=1
    )
    table.upsert(make_three_day_df(spark), 0)
    updates_df = make_three_day_df(spark).selectExpr("id + 10 AS id", "day")
    fail_nth_rename(monkeypatch, 2)
    with pytest.raises(Stop):
        table.upsert(updates_df, 1)
    assert column(table.read(), "id") == [0, 1, 2]
    table.upsert(updates_df, 1)
    assert column(table.read(since=date(2024, 3, 2)), "id") == [11, 12]


def test_cleanup_deletes_only_data_materialized_within_context(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.released_afterwards():
        inner_df = scratch.materialize(spark.range(1))
    assert [
        Location.of(df.inputFiles()[0]).exists() for df in (outer_df, inner_df)
    ] == [True, False]


def test_precedence_columns_override_write_order(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path / "t", "key int, at int", ["key"], precedence=["at"]
    )
    for batch_id, event_time in enumerate([5, 9, 7]):
        table.upsert(spark.sql(f"SELECT 1 AS key, {event_time} AS at"), batch_id)
    assert to_multiset(table.read()) == {(1, 9): 1}


def make_fake_session(master, checkpoint_dir):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    conf = {scratch.CHECKPOINT_DIR_KEY: checkpoint_dir}
    return SimpleNamespace(sparkContext=context, conf=conf), recorded_dirs


def test_uses_configured_checkpoint_dir():
    session, recorded_dirs = make_fake_session("yarn", "hdfs://cluster/checkpoints")
    assert (
        [scratch.get_checkpoint_dir(session)]
        == recorded_dirs
        == ["hdfs://cluster/checkpoints"]
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(make_fake_session(master, None)[0])
