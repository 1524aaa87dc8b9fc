"""SimHash near-deduplication using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance `d` match in at least `8 - d` of their eight bytes. The index
has one posting list per byte position and value. Pairs that share at least that many posting lists
become candidates (count filtering), and their Hamming distance is then verified.

A single posting list holds 1/256 of the corpus, so the first byte matches are found by a shuffle:
Spark groups fingerprints into buckets (`cell`), the intersections of two or three lists. Tasks
count matches at the later positions within each bucket, and emit only enough edges to preserve the
connected components.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import blocks, run_start_mask, concat_ranges
from airtally.llm.rows import (
    join_details,
    filter_kept_rows,
    dedup_priority,
    store_with_count,
    text_bytes,
    text_hash,
)
from airtally.operators.components import connected_components
from airtally.operators.joins import broadcast_if_small, shuffle_partitions

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SEED = 42

# Larger buckets are split into blocks of about this size; each block pair is compared separately.
BLOCK_SIZE = 512

_FINGERPRINT_BYTES = 8
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 19
_EDGE_BATCH_SIZE = 1 << 19
_EDGE_SCHEMA = "one long, other long"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Group documents into connected components of fingerprints at most `max_distance` bits apart.

    Returns one row per input row with `doc_id`, `fingerprint` (a signed long), `component_id`,
    `kept` and `text_hash`. A null or blank text has fingerprint zero and is matched like any other.
    The smallest `doc_id` (nulls last) is the component id and is kept. Rows with the same id and
    text get the same result. Other columns are ignored.
    """
    fingerprints, doc_count = store_with_count(
        docs.select(
            "doc_id", text_hash(), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    roots = cluster_fingerprints(
        fingerprints.select("fingerprint").distinct(), doc_count, max_distance
    )
    clustered = join_details(fingerprints, roots, "fingerprint").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = (
        clustered.groupBy("root")
        .agg(F.min(dedup_priority()).alias("keeper"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    representative = F.coalesce("keeper", dedup_priority())
    return join_details(clustered, representatives, "root").select(
        "doc_id",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        (dedup_priority() == representative).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one row per component of `find_near_duplicates`, with all its columns unchanged."""
    return filter_kept_rows(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of `text` by strict bitwise majority of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased before shingling.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text_bytes())


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), signed=True
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    approx_count: int,
    max_distance: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Map each distinct `fingerprint` to its `root`, the smallest in its connected component.

    Roots themselves are omitted. `approx_count` estimates the number of fingerprints and only
    affects bucket granularity.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"count filtering needs a distance from 0 to {_FINGERPRINT_BYTES - 1}"
        )
    min_matches = _FINGERPRINT_BYTES - max_distance
    key_bytes = min(
        min_matches - 1, 2 if approx_count < block_size * 256**2 // 4 else 3
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
            for block in blocks(bucket_sizes**2 // 2, _PAIR_BATCH_SIZE):
                left, right = _find_candidate_pairs(
                    batch[block], min_matches - key_bytes
                )
                within_distance = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                )
                yield _to_star_edges(left[within_distance], right[within_distance])

    buckets = _build_candidate_buckets(
        fingerprints, key_bytes, max_distance, block_size
    )
    edges, edge_count = store_with_count(buckets.mapInArrow(find_edges, _EDGE_SCHEMA))
    coalesced_edges = edges.coalesce(max(1, math.ceil(edge_count / _EDGE_BATCH_SIZE)))
    return connected_components(
        coalesced_edges.mapInArrow(_contract_edges, _EDGE_SCHEMA)
    ).toDF("fingerprint", "root")


def _build_candidate_buckets(
    fingerprints: DataFrame, key_bytes: int, max_distance: int, block_size: int
) -> DataFrame:
    """Build size-bounded buckets whose `members` share `key_bytes` bytes before `tally_from`.

    The first `key_bytes` matching bytes of a near-duplicate pair always fall within its first
    `max_distance + key_bytes` positions.
    """
    bucket_keys = [
        F.struct(
            F.xxhash64(F.lit(index), *map(_byte_at, positions)).alias("cell"),
            F.lit(max(positions, default=-1) + 1).alias("tally_from"),
        )
        for index, positions in enumerate(
            combinations(range(max_distance + key_bytes), key_bytes)
        )
    ]
    postings = fingerprints.select("fingerprint", F.inline(F.array(*bucket_keys)))
    oversized_buckets = broadcast_if_small(
        postings.groupBy("cell")
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    tiled = (
        postings.join(oversized_buckets, "cell", "left")
        .fillna({"blocks": 1})
        .withColumn("own", F.expr("pmod(xxhash64(fingerprint), blocks)"))
        .withColumn("partner", F.expr("explode(sequence(0, blocks - 1))"))
        .withColumn(
            "tile",
            F.expr("xxhash64(cell, least(own, partner), greatest(own, partner))"),
        )
    )
    return (
        tiled.repartition(shuffle_partitions(fingerprints), "tile")
        .groupBy("tile", "tally_from")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
    )


def _byte_at(position: int) -> Column:
    return F.shiftright("fingerprint", 8 * position).bitwiseAND(255)


def _find_candidate_pairs(
    buckets: pa.RecordBatch, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint pairs that share at least `min_matches` posting lists within a bucket."""
    fingerprints = buckets["members"].flatten().to_numpy()
    bucket_idx = np.repeat(
        np.arange(len(buckets)), buckets["members"].value_lengths().to_numpy()
    )
    start_positions = buckets["tally_from"].to_numpy()[bucket_idx]
    pair_keys = []
    for position in range(_FINGERPRINT_BYTES):
        postings = np.flatnonzero(start_positions <= position)
        list_keys = bucket_idx[postings] * 256 + (
            fingerprints[postings] >> 8 * position & 255
        )
        order = np.argsort(list_keys, kind="stable")
        postings = postings[order]
        is_list_start = run_start_mask(list_keys[order])
        list_end = np.append(np.flatnonzero(is_list_start), len(postings))[
            np.cumsum(is_list_start)
        ]
        next_idx = np.arange(1, len(postings) + 1)
        pair_counts = list_end - next_idx
        pair_keys.append(
            np.repeat(postings * len(fingerprints), pair_counts)
            + postings[concat_ranges(next_idx, pair_counts)]
        )
    pairs, match_counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    left_idx, right_idx = np.divmod(
        pairs[match_counts >= min_matches], len(fingerprints)
    )
    return fingerprints[left_idx], fingerprints[right_idx]


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Replace the edges with a star per component, linking each node to the smallest node."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = nodes != nodes[roots]
    return pa.record_batch(
        {"one": nodes[non_root_mask], "other": nodes[roots][non_root_mask]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge stars from different buckets as far as memory allows, to reduce global iterations."""

    def merge_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return _to_star_edges(
            *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
        )

    buffer, edge_count = [], 0
    for batch in batches:
        if edge_count + len(batch) > 2 * _EDGE_BATCH_SIZE and buffer:
            yield merge_batches(buffer)
            buffer, edge_count = [], 0
        buffer.append(batch)
        edge_count += len(batch)
    if buffer:
        yield merge_batches(buffer)
