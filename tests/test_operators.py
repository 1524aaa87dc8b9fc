"""Test the generic operators against plain Python on small random inputs with one hot key."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.operators import bloom, keys
from airtally.operators.chains import compute_chain_positions
from airtally.operators.components import connected_components
from airtally.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    join_as_of,
    join_dimension,
)
from airtally.operators.overlap import count_shared_members
from airtally.operators.sliced import SlicedWindow, with_group_aggregate
from airtally.sources.frames import from_rows
from tests.builders import RUN_STARTED_AT, to_multiset, column, to_tuples


def create_df(spark, rows, schema):
    return from_rows(spark, rows, StructType.fromDDL(schema))


def test_keys_are_compared_as_exact_strings(spark):
    seen_df = create_df(spark, zip(["1", "2", "2", "007", "", None, "9 "]), "id string")
    status_df = keys.compare_keys(
        seen_df, create_df(spark, zip(["1", "1", "7", "9"]), "user string")
    )
    assert column(keys.matched_keys(status_df), "id") == ["1"]
    assert column(keys.missing_keys(status_df), "id") == ["", "007", "2", "9 "]
    assert to_tuples(status_df.agg(*keys.key_count_aggregates())) == [(3, 5, 4)]


def test_composite_keys_are_compared_column_by_column(spark):
    rows = [("23", "x", "1"), ("3", "x", "12"), (None, "x", "2")]
    seen_df = create_df(spark, rows, "a string, b string, c string")
    known_df = create_df(spark, [("1", "23"), ("2", "")], "id string, login string")
    assert to_tuples(
        keys.missing_keys(
            keys.compare_keys(keys.select_key_columns(seen_df, [2, 0]), known_df)
        )
    ) == [("12", "3")]


def test_sliced_windows_match_native_window_functions(spark):
    df = spark.range(400).selectExpr(
        "IF(id % 3 = 0, 0, id % 17) AS key",
        "id * 7 AS at",
        "nullif(hash(id) % 5, 0) AS value",
    )
    window = SlicedWindow(["key"], F.floor(F.col("at") / 100), ["at"])
    over = "OVER (PARTITION BY key ORDER BY at"
    over_preceding = f"{over} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    value = F.col("value")
    for sliced_df, native_expr in [
        (
            window.lag(df, ["value"], "x").withColumn("x", F.to_json("x")),
            f"to_json(lag(struct(value)) {over}))",
        ),
        (
            window.lead(df, ["at"], "x").withColumn("x", F.col("x.at")),
            f"lead(at) {over})",
        ),
        (window.row_number(df, "x"), f"row_number() {over})"),
        (
            window.sum_before(df, value, "x"),
            f"coalesce(sum(value) {over_preceding}, 0)",
        ),
        (window.max_before(df, value, "x"), f"max(value) {over_preceding}"),
        (
            with_group_aggregate(df, "key", F.sum, value, "x", spread_by="at"),
            "sum(value) OVER (PARTITION BY key)",
        ),
    ]:
        assert to_multiset(sliced_df) == to_multiset(
            df.selectExpr("*", native_expr)
        ), native_expr


@pytest.mark.parametrize("size, is_broadcast", [(5, True), (6, False)])
def test_only_small_tables_are_broadcast(spark, configure, capsys, size, is_broadcast):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(size), max_rows=5), "id"
    )
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert joined_df.count() == size


def test_salted_join_distributes_identical_hot_key_rows_and_matches_plain_join(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    facts_df = spark.range(0, 6000, numPartitions=60).selectExpr(
        "IF(id % 2 = 0, 1, id) AS key"
    )
    dimension_df = spark.range(0, 3000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = join_dimension(
        facts_df, dimension_df, "key", find_hot_keys(facts_df, "key", rows_per_salt=50)
    )
    assert to_multiset(joined_df) == to_multiset(
        facts_df.join(dimension_df, "key", "left")
    )
    assert max(to_multiset(joined_df.select(F.spark_partition_id())).values()) < 1500


@pytest.mark.parametrize(
    "rows_per_salt", [1000, 60, 1], ids=["cool", "one hot", "all hot"]
)
def test_as_of_join_matches_latest_update_at_or_before_each_fact(spark, rows_per_salt):
    rng = random.Random(1)

    def random_event():
        return rng.choice("aaabcd"), RUN_STARTED_AT + timedelta(
            hours=rng.randrange(0, 300, 6)
        )

    facts = [random_event() for _ in range(200)] + [("never updated", RUN_STARTED_AT)]
    updates = [(*random_event(), tiebreaker) for tiebreaker in range(60)]
    facts_df = create_df(spark, facts, "key string, seen timestamp_ntz")
    joined_df = join_as_of(
        facts_df,
        create_df(spark, updates, "key string, fetched timestamp_ntz, tie int"),
        "key",
        "seen",
        ["fetched", "tie"],
        find_hot_keys(facts_df, "key", rows_per_salt),
    )

    def get_latest_update(key, as_of):
        candidates = [
            (ts, tiebreaker)
            for update_key, ts, tiebreaker in updates
            if update_key == key and ts <= as_of
        ]
        return max(candidates, default=(None, None))

    assert to_multiset(joined_df) == Counter(
        (*fact, *get_latest_update(*fact)) for fact in facts
    )


def build_chain_cases():
    def build_chain(length, last_successor):
        nodes = ["", *map(str, range(1, length))]
        return dict(zip(nodes, [*nodes[1:], last_successor]))

    return {
        "complete": build_chain(37, None) | {"orphan": "5", "adrift": "adrift"},
        "looped": build_chain(21, "4"),
        "loops on itself": build_chain(16, "15"),
        "broken": build_chain(17, "lost") | {"beyond": None},
        "headless": {str(n): str(n + 1) for n in range(9)},
        "single": build_chain(1, None),
        "short loop": build_chain(3, "1"),
    }


@pytest.mark.parametrize("max_walked_links", [2048, 5], ids=["walked", "doubled"])
def test_chain_positions_match_sequential_traversal(spark, max_walked_links):
    expected = Counter()
    for run, successors in build_chain_cases().items():
        node, path = "", []
        while node in successors and node not in path:
            path.append(node)
            expected[run, node, successors[node], len(path)] += 1
            node = successors[node]
    links = [
        (run, *link)
        for run, successors in build_chain_cases().items()
        for link in successors.items()
    ]
    random.Random(2).shuffle(links)
    links = create_df(spark, links, "run string, node string, next string")
    assert (
        to_multiset(
            compute_chain_positions(links, "run", "node", "next", max_walked_links)
        )
        == expected
    )


@pytest.mark.parametrize("edges_per_batch", [1, 20, 10_000])
def test_connected_components_of_path_star_and_cycle_graphs(
    spark, configure, edges_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    path = list(range(60))
    random.Random(3).shuffle(path)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        *[(200, 201), (201, 202), (202, 200), (201, 200), (300, 300)],
    ]
    expected = [
        (n, n // 100 * 100) for n in [*range(1, 60), *range(101, 200), 201, 202]
    ]
    assert (
        sorted(to_tuples(connected_components(create_df(spark, edges, "a int, b int"))))
        == expected
    )


@pytest.mark.parametrize("sets_per_tile", [256, 3])
def test_overlap_counts_match_pairwise_intersections(spark, sets_per_tile):
    rng = random.Random(4)
    memberships = [
        (rng.randrange(40), int(rng.paretovariate(0.5)) % 50) for _ in range(300)
    ]
    memberships += [(game, 999) for game in range(0, 60, 2)]
    sets = defaultdict(set)
    for game, member in memberships:
        sets[game].add(member)
    expected = Counter(
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= 2
    )
    actual_df = count_shared_members(
        create_df(spark, memberships, "a int, b int"), sets_per_tile
    )
    assert to_multiset(actual_df) == expected


def test_member_of_every_set_does_not_cause_pair_explosion(spark):
    # Enumerating all pairs of this member's sets would produce five billion rows.
    hot_member_df = spark.range(100_000).selectExpr("id", "-1L")
    other_members_df = spark.range(100_000).selectExpr("id", "IF(id < 2, 0, id)")
    assert to_tuples(count_shared_members(hot_member_df.union(other_members_df))) == [
        (0, 1, 2, 2, 2)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(40_000).selectExpr("STRING(id) AS id")
    blocks_df = bloom.build_bloom_filter(ids_df.filter("INT(id) < 20000"))
    absent_ids = [
        int(id_)
        for id_ in column(
            bloom.find_definitely_absent_keys(ids_df.union(ids_df), blocks_df), "id"
        )
    ]
    assert min(absent_ids) >= 20_000
    assert 19_800 <= len(absent_ids) == len(set(absent_ids))
    assert blocks_df.count() < 600
