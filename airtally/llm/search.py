"""Exact top-k search by inner product, using Fagin's threshold algorithm.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001). Candidates are
partitioned into blocks, each with one sorted list per dimension. The lists are scanned best first
and every candidate encountered is scored. A query terminates once its threshold, the upper bound
given by the values at the current depth, falls below its kth score. The per-block results are then
merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.arrays import concat_ranges
from airtally.llm.rows import store_with_count
from airtally.operators.joins import shuffle_partitions

QUERY_BLOCK_SIZE = 2048
CANDIDATE_BLOCK_SIZE = 8192

_QUERY_BATCH_SIZE = 128
_INT64_LIMITS = np.iinfo(np.int64)


def quantise(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and an integer `vector` of `floor(scale * x)` for each `x` in `embedding`.

    Rows with a null id or embedding, or with a null, infinite or NaN component, are dropped.
    """

    def is_finite(component: Column) -> Column:
        return F.abs(component.cast("double")) < math.inf

    def quantise_component(component: Column) -> Column:
        return F.floor(component.cast("double") * scale)

    valid_vectors = vectors.filter(
        F.isnotnull("vec_id") & F.forall("embedding", is_finite)
    )
    return valid_vectors.select(
        "vec_id", F.transform("embedding", quantise_component).alias("vector")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = QUERY_BLOCK_SIZE,
    candidate_block: int = CANDIDATE_BLOCK_SIZE,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs use the schema returned by `quantise`; other columns are ignored. Ties are broken by
    the smaller `vec_id`, and a query never matches its own id. Duplicate candidates are ranked once
    per row and duplicate queries are deduplicated, but queries that share only an id are searched
    separately. Shorter vectors are zero-padded, and scores are clamped to the range of a long.
    """
    if k < 1:
        raise ValueError("k must be positive")
    key_columns = [F.col("vec_id").cast("long").alias("vec_id"), "vector"]
    queries, query_count = store_with_count(queries.select(*key_columns).distinct())
    candidates, candidate_count = store_with_count(
        candidates.groupBy(*key_columns)
        .count()
        .select(
            "vec_id",
            "vector",
            F.expr(f"explode(sequence(1, least(count, {k}))) AS copy"),
        )
    )
    block_counts = {
        "query_block": max(1, math.ceil(query_count / query_block)),
        "candidate_block": max(1, math.ceil(candidate_count / candidate_block)),
    }

    def group_by_block_pair(df: DataFrame, block_col: str, other_block_col: str):
        """Hash each row to a block and replicate it for every block of the other side."""
        return (
            df.withColumn("ticket", F.xxhash64("vec_id", "vector"))
            .withColumn(
                block_col, F.pmod("ticket", F.lit(block_counts[block_col])).cast("int")
            )
            .withColumn(
                other_block_col,
                F.explode(
                    F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))
                ),
            )
            .repartition(shuffle_partitions(df), *block_counts)
            .groupBy(*block_counts)
        )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(query_table, candidate_table.sort_by("vec_id"), k)

    block_results = (
        group_by_block_pair(queries, "query_block", "candidate_block")
        .cogroup(group_by_block_pair(candidates, "candidate_block", "query_block"))
        .applyInArrow(search, "query_id long, ticket long, vec_id long, score long")
    )
    rank_window = Window.partitionBy("query_id", "ticket").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = block_results.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search_block(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    query_ids = query_table["vec_id"].to_numpy()
    candidate_ids = candidate_table["vec_id"].to_numpy()
    if len(query_table) and len(candidate_table):
        vectors = _to_matrix(
            pa.concat_arrays(
                [*query_table["vector"].chunks, *candidate_table["vector"].chunks]
            )
        )
        queries = vectors[: len(query_table)]
        index = SortedListIndex(candidate_ids, vectors[len(query_table) :])
        for offset in range(0, len(query_table), _QUERY_BATCH_SIZE):
            batch_slice = slice(offset, offset + _QUERY_BATCH_SIZE)
            top_matches, _ = index.search(
                query_ids[batch_slice], queries[batch_slice], k
            )
            results.append(top_matches + [[offset], [0], [0]])
    query_idx, candidate_idx, scores = np.concatenate(results, axis=1)
    query_hashes = query_table["ticket"].to_numpy()
    columns = [
        query_ids[query_idx],
        query_hashes[query_idx],
        candidate_ids[candidate_idx],
        scores,
    ]
    return pa.table(columns, ["query_id", "ticket", "vec_id", "score"])


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack the vectors as rows, using the fastest dtype that keeps their inner products exact."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())), np.int64)
    matrix.flat[concat_ranges(np.arange(len(vectors)) * matrix.shape[1], lengths)] = (
        vectors.flatten()
    )
    score_bound = np.square(matrix, dtype=np.float64).sum(axis=1).max()
    return matrix.astype(
        np.float64
        if score_bound < 2**52
        else np.int64 if score_bound < 2**62 else object
    )


class SortedListIndex:
    """An index of candidates ordered by id, with one list per dimension sorted by value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._rising = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rising, axis=0)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` as rows of query index, candidate index and score, plus scan depths.

        All queries scan the lists together, doubling the depth at each step, and the depth at which
        each query stopped is returned. A list is scanned from the top if any active query has a
        non-negative weight for its dimension, and from the bottom if any has a negative weight.
        """
        top_matches = np.empty((3, 0), np.int64)
        seen = np.zeros(len(self._ids), bool)
        active = np.arange(len(queries))
        depths = np.zeros(len(queries), int)
        depth = 0
        while len(active) and not seen.all():
            weights = queries[active]
            scan_range = slice(depth, min(2 * depth + 1, len(seen)))
            from_top = self._rising[::-1][scan_range, (weights >= 0).any(axis=0)]
            from_bottom = self._rising[scan_range, (weights < 0).any(axis=0)]
            prev_seen = seen.copy()
            seen[from_top] = seen[from_bottom] = True
            new_matches = self._score(
                query_ids, queries, active, np.flatnonzero(seen & ~prev_seen), k
            )
            top_matches, rank = _keep_top_k(
                np.concatenate([top_matches, new_matches], axis=1), k
            )
            depths[active] = depth = scan_range.stop

            frontier = np.where(
                queries >= 0, self._values[-depth], self._values[depth - 1]
            )
            threshold = _as_long((queries * frontier).sum(axis=1))
            query_idx, _, kth_score = top_matches[:, rank == k - 1]
            # Compare strictly: an unseen candidate equal to the kth score could win the tie-break.
            active = np.setdiff1d(active, query_idx[threshold[query_idx] < kth_score])
        return top_matches, depths

    def _score(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        active: np.ndarray,
        new_candidates: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Score the new candidates by random access and keep each query's top `k`, with ties."""
        scores = _as_long(queries[active] @ self._vectors[new_candidates].T)
        keep_mask = query_ids[active, None] != self._ids[new_candidates]
        if len(new_candidates) > k:
            masked_scores = np.where(keep_mask, scores, _INT64_LIMITS.min)
            keep_mask &= scores >= np.partition(masked_scores, -k, axis=1)[:, [-k]]
        query_idx, candidate_idx = np.nonzero(keep_mask)
        return np.stack(
            [
                active[query_idx],
                new_candidates[candidate_idx],
                scores[query_idx, candidate_idx],
            ]
        )


def _keep_top_k(matches: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    query_idx, candidate_idx, scores = matches
    matches = matches[:, np.lexsort((candidate_idx, ~scores, query_idx))]
    rank = np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0])
    return matches[:, rank < k], rank[rank < k]


def _as_long(scores: np.ndarray) -> np.ndarray:
    clamped = (
        scores.clip(_INT64_LIMITS.min, _INT64_LIMITS.max)
        if scores.dtype == object
        else scores
    )
    return clamped.astype(np.int64)
