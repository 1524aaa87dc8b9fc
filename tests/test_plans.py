"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from airtally.operators.bloom import build_bloom_filter, find_definitely_absent_keys
from airtally.operators.intervals import join_within, join_within_tiled
from airtally.operators.joins import semi_join_keys
from airtally.plans import history as upkeep
from airtally.plans.refresh import stored_lookup_source
from airtally.queries import analytics, collection, estimates, history, reconciliation
from airtally.scratch import materialize
from airtally.sources.dataset import stream_history, user_lookups
from tests.builders import to_multiset, column, plan_text


@pytest.fixture
def plan_of(spark, sample, capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)

    def explain(query):
        df = query(spark, sample)
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_reconciliation_reads_only_key_columns_and_shuffles_once(plan_of):
    plan = plan_of(reconciliation.matched_streamer_ids)
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "streamer_user_id:string",
        "user_id:string",
    ]
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan


@pytest.mark.parametrize(
    "query", [collection.flatten_feed_pages, collection.feed_page_status]
)
def test_pages_are_parsed_once_without_shuffle_or_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert plan.count("from_json") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_validation_does_not_shuffle(plan_of):
    assert "Exchange" not in plan_of(history.observation_rejects)


def test_valid_observation_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: \[IsNotNull", plan_of(analytics.streamer_retention)
    )


def test_top_streamers_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(analytics.top_streamers_by_game)
    )


def test_approximate_counts_shuffle_only_sketches(plan_of):
    assert "hashpartitioning" not in plan_of(estimates.approx_reconciliation_counts)


def test_lookups_are_semi_joined_before_json_parsing(spark, sample, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookups_df = user_lookups(spark, sample)
    ids_df = materialize(lookups_df.select("requested_id").distinct().limit(5))
    downstream, _, upstream = plan_text(
        stored_lookup_source(lookups_df)(ids_df)
    ).partition("from_json")
    assert "Join" not in downstream and re.search(
        "BroadcastHashJoin .* LeftSemi", upstream
    )
    assert to_multiset(semi_join_keys(lookups_df, ids_df, max_rows=0)) == to_multiset(
        semi_join_keys(lookups_df, ids_df)
    )


def test_date_filter_is_pushed_down_to_history_scan(
    spark, sample, tmp_path, plan_of, monkeypatch
):
    pushdown_pattern = r"PushedFilters: \[.*GreaterThanOrEqual\(captured_at"
    assert re.search(pushdown_pattern, plan_of(history.landing_history_balance))
    plans = []
    original_replace_dates = upkeep.replace_dates

    def spy_replace_dates(outputs, *args):
        plans.extend(map(plan_text, outputs.values()))
        original_replace_dates(outputs, *args)

    monkeypatch.setattr(upkeep, "replace_dates", spy_replace_dates)
    history_df = stream_history(spark, sample)
    upkeep.promote(
        history_df, tmp_path / "typed", tmp_path / "unusable", [date(2024, 3, 1)]
    )
    assert [bool(re.search(pushdown_pattern, plan)) for plan in plans] == [True, True]


@pytest.mark.parametrize(
    "max_broadcast, shuffles", [(1000, ["id"]), (0, ["block_no"] * 2)]
)
def test_bloom_filter_probe_shuffles_each_side_at_most_once(
    spark, configure, max_broadcast, shuffles
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    seen_df = spark.range(0, 2200, 1, 2).selectExpr("id % 1100 AS id")
    absent_df = find_definitely_absent_keys(
        seen_df, materialize(build_bloom_filter(spark.range(1000))), max_broadcast
    )
    assert re.findall(r"hashpartitioning\((\w+)", plan_text(absent_df)) == shuffles
    absent_ids = column(absent_df, "id")
    assert absent_ids[0] >= 1000 and 95 <= len(absent_ids) == len(set(absent_ids))


def test_word_sketches_use_two_stage_aggregation(plan_of):
    plan = plan_of(estimates.approx_frequent_title_words)
    assert re.findall(r"partial_approx_top_k(\w*)", plan) == ["_combine", "_accumulate"]
    assert plan.count("Exchange") == 2 and "hashpartitioning(sketch_group" in plan


def test_tiled_join_distributes_key_skewed_on_both_sides(spark):
    timestamp_expr = "TIMESTAMP_NTZ '2024-03-01' + id * INTERVAL 1 MINUTE"
    intervals_df = spark.range(300).selectExpr(
        "1 AS key", f"{timestamp_expr} AS since", f"{timestamp_expr} * 2 AS until"
    )
    events_df = spark.range(400).selectExpr("1 AS key", f"{timestamp_expr} AS at")
    intervals_df = materialize(intervals_df)
    events_df = materialize(events_df)
    tiled_df = join_within_tiled(intervals_df, events_df, ["key"], rows_per_tile=20)
    assert to_multiset(tiled_df) == to_multiset(
        join_within(intervals_df, events_df, ["key"])
    )
    rows_per_partition = to_multiset(tiled_df.select(F.spark_partition_id()))
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 4
