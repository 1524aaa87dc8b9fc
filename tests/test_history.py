from datetime import date

import pytest
from pyspark.sql import functions as F

from airtally.plans import history
from airtally.schemas import OBSERVATION_SCHEMA
from airtally.sources.tables import TsvTable, VersionedTable
from tests.builders import (
    Stop,
    column,
    read_all_files,
    make_df,
    land_snapshot,
    observation,
    fail_nth_rename,
    to_tuples,
)


def rows(spark, *observations):
    return make_df(spark, "stream_history", observations)


def observation_on_day(day, stream, viewers="5"):
    return observation(f"2024-03-{day:02d} 10:00:00", stream, viewers=viewers)


@pytest.fixture
def stored(spark, tmp_path):
    table = TsvTable(spark, tmp_path / "history", OBSERVATION_SCHEMA, header=None)
    table.append(
        rows(
            spark,
            observation_on_day(1, "a"),
            observation_on_day(1, "a"),
            observation_on_day(2, "b"),
        )
    )
    return table


def test_append_preserves_existing_files(spark, tmp_path, stored):
    before = read_all_files(tmp_path)
    stored.append(rows(spark, observation_on_day(3, "c")))
    assert before.items() < read_all_files(tmp_path).items()


def test_repair_reads_files_with_special_names_without_modifying_them(stored, landing):
    for name in ("plain%41.tsv", "_hidden.tsv", ".dot.tsv", "at_10:00.tsv"):
        land_snapshot(landing, name, observation_on_day(1, name))
    before = read_all_files(landing)
    appended = column(history.repair(stored, landing), "stream_id")
    assert appended == sorted(path.name for path in before)
    assert read_all_files(landing) == before


@pytest.mark.parametrize("max_days", [history.MAX_FILTERED_DAYS, 1])
def test_repair_appends_each_missing_record_once(
    stored, landing, monkeypatch, max_days
):
    monkeypatch.setattr(history, "MAX_FILTERED_DAYS", max_days)
    land_snapshot(
        landing,
        "one.tsv",
        observation_on_day(1, "a"),
        observation_on_day(1, "lost"),
        observation_on_day(1, "lost"),
    )
    land_snapshot(
        landing,
        "two.tsv",
        observation_on_day(1, "lost"),
        observation_on_day(2, "b"),
        observation_on_day(3, "late"),
    )
    fail_nth_rename(monkeypatch, 2)
    with pytest.raises(Stop):
        history.repair(stored, landing)
    assert column(history.repair(stored, landing), "stream_id") == ["late", "lost"]
    assert to_tuples(history.repair(stored, landing)) == []
    assert column(stored.read(), "stream_id") == ["a", "a", "b", "late", "lost"]


def test_compaction_is_not_committed_on_row_count_mismatch(
    spark, tmp_path, stored, monkeypatch
):
    compacted_df = history.compact(stored.read(), tmp_path / "compact")
    assert sorted(to_tuples(compacted_df.select("stream_id", "copies"))) == [
        ("a", 2),
        ("b", 1),
    ]
    assert len(list(tmp_path.glob("compact/*/capture_date=*"))) == 2
    before = read_all_files(tmp_path)
    original_read_from = VersionedTable.read_from
    monkeypatch.setattr(
        VersionedTable, "read_from", lambda *args: original_read_from(*args).limit(1)
    )
    with pytest.raises(history.RowCountMismatchError):
        history.compact(stored.read(), tmp_path / "compact")
    assert read_all_files(tmp_path) == before


class TestPromotion:
    @pytest.fixture
    def promote(self, spark, tmp_path):
        def run_promotion(*observations, dates=None):
            input_df = rows(spark, *observations)
            quarantine_path = tmp_path / "quarantine"
            typed_df = history.promote(
                input_df, tmp_path / "typed", quarantine_path, dates
            )
            rejected_df = spark.read.parquet(str(quarantine_path))
            return column(typed_df, "stream_id"), dict(
                to_tuples(rejected_df.select("stream_id", "reasons"))
            )

        run_promotion(
            observation_on_day(1, "a"),
            observation_on_day(1, "bad", None),
            observation_on_day(2, "b"),
            observation("soon", "undated", ""),
        )
        return run_promotion

    def test_invalid_rows_are_quarantined_unchanged(self, spark, tmp_path, promote):
        rejected_df = spark.read.parquet(str(tmp_path / "quarantine")).orderBy(
            "stream_id"
        )
        assert to_tuples(
            rejected_df.select("captured_at", F.isnull("viewer_count"), "reasons")
        ) == [
            ("2024-03-01 10:00:00", True, "bad_viewer_count"),
            ("soon", False, "bad_time,no_streamer_id"),
        ]

    def test_rerunning_a_date_overwrites_only_that_partition(self, tmp_path, promote):
        other_partition_files = read_all_files(
            tmp_path / "typed" / "capture_date=2024-03-02"
        )
        valid_ids, rejected = promote(observation_on_day(1, "mended"))
        assert (valid_ids, list(rejected)) == (["b", "mended"], ["undated"])
        assert (
            read_all_files(tmp_path / "typed" / "capture_date=2024-03-02")
            == other_partition_files
        )

    def test_partition_is_cleared_when_all_rows_become_invalid(self, promote):
        valid_ids, rejected = promote(observation_on_day(2, "b", "None"))
        assert (valid_ids, sorted(rejected)) == (["a"], ["b", "bad", "undated"])

    def test_explicit_dates_select_partitions_to_overwrite(self, promote):
        valid_ids, rejected = promote(
            observation_on_day(2, "ignored"), dates=[date(2024, 3, 1)]
        )
        assert (valid_ids, list(rejected)) == (["b"], ["undated"])
