import math
import random
from collections import Counter

import numpy as np
import pytest

from airtally.llm import queries
from airtally.llm.queries_sql import NEAREST_EMBEDDINGS
from airtally.llm.search import SortedListIndex, quantise, top_k
from tests.builders import to_multiset, to_tuples
from tests.llm.corpora import run_sql, table


def search(spark, rows, **blocks):
    vectors_df = quantise(table(spark, rows, "vec_id long, embedding array<double>"))
    return top_k(vectors_df.filter("vec_id % 5 = 0"), vectors_df, 3, **blocks)


def brute_force_search(rows):
    vectors = [
        (vec_id, tuple(math.floor(256 * x) for x in values))
        for vec_id, values in rows
        if None not in (vec_id, values)
        and all(x is not None and math.isfinite(x) for x in values)
    ]
    results = Counter()
    for query_id, query in {row for row in vectors if row[0] % 5 == 0}:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        top_matches = enumerate(sorted(scores)[:3], 1)
        results.update(
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_matches
        )
    return results


def test_sample_matches_reference_sql(spark, sample):
    actual = queries.nearest_embeddings(spark, sample).toArrow()
    expected = run_sql(sample, NEAREST_EMBEDDINGS)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("blocks", [{}, {"query_block": 9, "candidate_block": 15}])
def test_ties_and_edge_cases_match_brute_force(spark, blocks):
    rng = random.Random(1)
    rows = [(n, rng.choices([-1.0, -0.001, 0.0, 0.5], k=3)) for n in range(-20, 130)]
    rows += [
        rows[20],
        rows[21],
        (0, [2.0, 2.0, 2.0]),
        (None, [9.0]),
        (200, []),
        (205, [1.0]),
    ]
    rows += [(210, None), (215, [None, 1.0]), (220, [math.nan]), (225, [-math.inf])]
    rows += [
        (231, [1e12, 0.3, 0.0, 7.0]),
        (235, [0.0, 1e6 + 0.004]),
        (236, [0.0, 1e6 + 0.004]),
    ]
    assert to_multiset(search(spark, rows, **blocks)) == brute_force_search(rows)


def test_returns_all_candidates_when_fewer_than_k(spark):
    assert to_tuples(search(spark, [(0, [1.0]), (1, [-1.0])])) == [(0, 1, 1, -65536)]
    assert to_tuples(search(spark, [])) == []


def test_index_search_terminates_early_once_top_k_exceeds_upper_bound():
    vectors = np.random.default_rng(1).normal(0, 100, (5000, 3)).astype(np.int64)
    index = SortedListIndex(np.arange(5000), vectors)
    query = np.array([[5, -2, 1]])
    (_, result_ids, _), (depth,) = index.search(np.array([-1]), query, 5)
    assert list(result_ids) == list(
        np.argsort(-(vectors @ query[0]), kind="stable")[:5]
    )
    assert depth < 250
