import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from airtally.llm import queries
from airtally.llm.corpus import tokenizer_file
from airtally.llm.genetic_packing import Island
from airtally.llm.packing import tokenize_into_pieces, pack_pieces, assemble_sequences
from tests.builders import to_multiset, to_tuples
from tests.llm.corpora import EDGE_CASE_DOCS, documents, load_sample_documents, table

TOKENIZER = tokenizer_file(queries.PACKING_TOKENIZER)
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def expected_pieces(docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = Counter()
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(0, end - 1024)
            pieces[doc_id, piece, start, end - start, zlib.crc32(ids[start:end])] += 1
    return pieces


def sequence_lengths(packed, capacity=1024):
    lengths = Counter()
    placements = to_tuples(packed.select(["sequence_id", "offset", "length"]))
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert max(lengths.values()) <= capacity
    return lengths


def test_offspring_are_valid_and_inherit_whole_bins():
    sizes = np.random.default_rng(1).integers(10, 60, 300)
    island = Island(sizes, 100, [1])
    singleton_packing = np.arange(len(sizes))
    donor = island.founders()[1]

    def get_bins(packing):
        return {
            tuple(np.flatnonzero(packing == bin_id))
            for bin_id in range(packing.max() + 1)
        }

    for _ in range(20):
        child = island.crossover(singleton_packing, donor)
        assert get_bins(child) & get_bins(donor) - get_bins(singleton_packing)
        for packing in (child, island.mutate(child)):
            assert 0 < island.loads(packing).min() <= island.loads(packing).max() <= 100


def test_evolution_improves_on_initial_population_and_is_deterministic():
    sizes = np.random.default_rng(2).integers(200, 500, 400)
    island, same_seed_island = (Island(sizes, 1000, [7]) for _ in range(2))
    best = island.evolve(island.founders(), 150)[0]
    assert island.cost(best)[0] < min(
        island.cost(individual)[0] for individual in island.founders()
    )
    assert np.array_equal(
        best, same_seed_island.evolve(same_seed_island.founders(), 150)[0]
    )


def test_packs_sample_within_one_percent_of_lower_bound(spark, sample):
    packed = queries.packed_documents(spark, sample).toArrow()
    assert packed.schema.names == [*PIECE_COLUMNS, "sequence_id", "offset"]
    assert to_multiset(packed.select(PIECE_COLUMNS)) == expected_pieces(
        load_sample_documents(sample)
    )
    lengths = sequence_lengths(packed)
    assert len(lengths) <= 1.01 * lengths.total() / 1024


def test_splits_and_packs_edge_cases(spark):
    docs = EDGE_CASE_DOCS + [
        (num_words, " a" * num_words) for num_words in (1022, 1023, 1024, 2047)
    ]
    packed = queries.build_packing_plan(documents(spark, docs)).toArrow()
    assert to_multiset(packed.select(PIECE_COLUMNS)) == expected_pieces(docs)
    assert sequence_lengths(packed)
    assert to_tuples(queries.build_packing_plan(documents(spark, []))) == []


def test_handles_multiple_pools_duplicate_rows_and_invalid_lengths(spark):
    rows = (
        [(n, n % 10 + 1) for n in range(100)]
        + [(7, 3)] * 90
        + [(0, None), (0, 0), (0, 11)]
    )
    pieces_df = table(spark, rows, "doc_id long, length long")
    packed = pack_pieces(pieces_df, capacity=10, pool_pieces=20).toArrow()
    assert to_multiset(packed.select(["doc_id", "length", "size"])) == Counter(
        (*row, "extra") for row in rows
    )
    assert len(packed.drop_null()) == 190
    assert sequence_lengths(packed.drop_null(), 10).total() == 820
    assert to_multiset(
        pack_pieces(pieces_df.repartition(5), capacity=10, pool_pieces=20)
    ) == to_multiset(packed)


def test_assembled_sequences_contain_document_tokens(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, [(1, "two words"), (2, "one")]), TOKENIZER
    )
    ((_, tokens, doc_ids, offsets),) = to_tuples(
        assemble_sequences(pack_pieces(pieces_df))
    )
    assert (
        Tokenizer.from_file(TOKENIZER).decode(np.frombuffer(tokens, "<u4"))
        == "one#two words#"
    )
    assert (doc_ids, offsets) == ([2, 1], [0, 2])
