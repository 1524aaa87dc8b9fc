import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from airtally.llm import queries
from airtally.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)
from tests.builders import to_multiset, to_tuples
from tests.llm.corpora import EDGE_CASE_DOCS, documents, load_sample_documents, table


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[pos : pos + 4]) for pos in range(max(1, len(words) - 3)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(fingerprints, max_distance=4):
    unvisited = set(fingerprints)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            members += neighbors
            unvisited -= neighbors
        yield set(members)


def brute_force_clusters(docs):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    rows = Counter()
    for component in connected_components(
        fingerprint for _, fingerprint in fingerprints
    ):
        members = [row for row in fingerprints if row[1] in component]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        rows.update(
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        )
    return rows


def test_sample_matches_brute_force(spark, sample):
    groups_df = queries.near_duplicate_groups(spark, sample)
    assert to_multiset(groups_df) == brute_force_clusters(load_sample_documents(sample))


def test_edge_cases_match_brute_force(spark):
    rows = to_tuples(find_near_duplicates(documents(spark, EDGE_CASE_DOCS)))
    actual = Counter((row[0], f"{row[1] % 2**64:016x}", row[2]) for row in rows)
    assert actual == brute_force_clusters(EDGE_CASE_DOCS)


@pytest.mark.parametrize(
    "count, distance, block_size",
    [(1, 4, 16), (10**10, 4, 512), (1, 7, 128), (1, 1, 512)],
)
def test_links_chains_and_dense_clusters_regardless_of_bucketing(
    spark, count, distance, block_size
):
    rng, fingerprints = random.Random(distance), set()

    def flip_random_bits(value, num_bits):
        positions = (
            8 * byte + rng.randrange(8) for byte in rng.sample(range(8), num_bits)
        )
        return value ^ sum(1 << position for position in positions)

    chain_tail = cluster_center = rng.getrandbits(64)
    for _ in range(300):
        chain_tail = flip_random_bits(
            chain_tail, rng.choice([distance] * 5 + [distance + 1])
        )
        fingerprints |= {
            chain_tail - 2**63,
            flip_random_bits(cluster_center, rng.randint(1, 6)) - 2**63,
        }
    fingerprints_df = table(spark, zip(fingerprints), "fingerprint long")
    expected = {
        node: min(component)
        for component in connected_components(fingerprints, distance)
        for node in component
    }
    actual = dict(
        to_tuples(cluster_fingerprints(fingerprints_df, count, distance, block_size))
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_keeps_one_row_per_component(spark):
    rows = [(2, "A b"), (1, "a  B"), (1, "a  B"), (None, "c"), (4, None), (3, " ")]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == {
        (1, "a  B"): 1,
        (None, "c"): 1,
        (3, " "): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(find_near_duplicates(documents(spark, []))) == []
