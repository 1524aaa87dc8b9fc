import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from airtally.llm import queries, sharding
from airtally.llm.sharding import HashRing, assign_shards, write_shards
from tests.builders import to_multiset, to_tuples
from tests.llm.corpora import EDGE_CASE_DOCS, documents, load_sample_documents


def loads(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in to_tuples(assignments.select(["shard", "slot"])):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


def test_bulk_fill_matches_row_by_row_assignment():
    ring = HashRing(5, virtual_nodes=3)
    capacities = [9, 9, 8, 8, 8]
    arc_counts = [(0, 2, 20), (0, 14, 7), (1, 2, 5), (1, 7, 10)]
    shard_loads, expected = Counter(), []
    for _, arc, count in arc_counts:
        for _ in range(count):
            probe_order = ring.owners[arc:] + ring.owners[:arc]
            shard = next(
                shard for shard in probe_order if shard_loads[shard] < capacities[shard]
            )
            expected.append((shard, shard_loads[shard]))
            shard_loads[shard] += 1
    assert expected == [
        (shard, first_slot + offset)
        for _, _, start, end, shard, first_slot, _ in ring.fill(arc_counts, capacities)
        for offset in range(end - start)
    ]


def test_adding_shard_preserves_existing_ring_points():
    before, after = (
        set(zip(ring.points, ring.owners)) for ring in (HashRing(4), HashRing(5))
    )
    assert before < after and {owner for _, owner in after - before} == {4}


@pytest.mark.parametrize("slack, most_moved", [(0, 0.2), (0.25, 0.12)])
def test_adding_shard_reassigns_few_rows(spark, slack, most_moved):
    before, after = (
        assign_shards(spark.range(5000), "id", n, slack).toArrow() for n in (10, 11)
    )
    assert max(loads(before).values()) <= 500 * (1 + slack)
    moved = to_multiset(before.select(["id", "shard"])) - to_multiset(
        after.select(["id", "shard"])
    )
    assert moved.total() <= most_moved * 5000


def test_balances_shards_with_edge_cases_and_hot_key(spark):
    rows = [*EDGE_CASE_DOCS, *[(7, "hot")] * 40, *((7, str(n)) for n in range(40))]
    assignments = assign_shards(documents(spark, rows), "doc_id", 4).toArrow()
    assert loads(assignments) == {0: 25, 1: 24, 2: 24, 3: 24}
    assert to_multiset(assignments.select(["doc_id", "text", "row"])) == Counter(
        (*row, "extra") for row in rows
    )


def test_splits_hot_key_into_small_batches(spark, monkeypatch):
    batch_sizes, original_fill = [], HashRing.fill

    def spy_fill(ring, arc_counts, capacities):
        batch_sizes.extend(count for *_, count in arc_counts)
        return original_fill(ring, arc_counts, capacities)

    monkeypatch.setattr(HashRing, "fill", spy_fill)
    monkeypatch.setattr(sharding, "ROWS_PER_TASK", 10)
    skewed_df = spark.range(3000).selectExpr("id", "IF(id < 2000, NULL, id) AS key")
    assert loads(assign_shards(skewed_df, "key", 3).toArrow()) == dict.fromkeys(
        range(3), 1000
    )
    assert max(batch_sizes) < 30


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(assign_shards(documents(spark, []), "doc_id", 3)) == []


def test_writes_shards_in_slot_order_regardless_of_partitioning(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(0, 90, 1, 7), "id", 3), str(tmp_path / "out")
    )
    expected_df = (
        assign_shards(spark.range(0, 90, 1, 2), "id", 3)
        .filter("shard = 1")
        .orderBy("slot")
    )
    assert to_tuples(pq.read_table(tmp_path / "out" / "shard=1")) == to_tuples(
        expected_df.drop("shard")
    )


def test_distributes_sample_evenly_across_shards(spark, sample):
    assignments = queries.document_shards(spark, sample).toArrow()
    assert loads(assignments) == dict.fromkeys(range(40), len(assignments) // 40)
    assert to_multiset(
        assignments.select(["doc_id", "size", "text_crc32", "law", "grown_shard"])
    ) == Counter(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in load_sample_documents(sample)
    )
