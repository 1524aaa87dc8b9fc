"""Best-fit packing of documents into training sequences with an island-model genetic algorithm.

Pieces are hash-partitioned into bounded pools with similar length distributions. Each pool is
packed on several islands, one task each. Between epochs, a shuffle migrates each island's best
packing to the next island, and the best overall is applied at the end. The search uses only piece
lengths.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)
from airtally.llm.bpe import encode_blocks
from airtally.llm.genetic_packing import Island
from airtally.llm.rows import store_with_count, text_bytes
from airtally.llm.vocabulary import Vocabulary
from airtally.operators.joins import shuffle_partitions
from airtally.scratch import materialize

SEQUENCE_CAPACITY = 1024
EOS_TOKEN_ID = 2

PIECES_PER_POOL = 1 << 15
NUM_ISLANDS = 3
NUM_EPOCHS = 2
NUM_OFFSPRING = 30

_PACKINGS_SCHEMA = (
    "pool long, island int, sizes array<int>, cost struct<bins: long, spread: long>, "
    "bins array<int>, offsets array<int>"
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each `text`, append `eos_token_id`, and split only documents exceeding `capacity`.

    Every piece of a document except the first is full. Returns `doc_id`, `piece` (zero-based),
    `start`, `length` and `tokens` (ids encoded as little-endian uint32). Null or empty text yields
    one single-token piece, duplicate rows yield duplicate pieces, and other columns are ignored.
    """
    vocabulary = Vocabulary(tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, token_ids in encode_blocks(batches, vocabulary):
            token_counts = token_ids.value_lengths().to_numpy().astype(np.int64) + 1
            tokens = np.insert(
                token_ids.flatten().to_numpy(),
                np.cumsum(token_counts - 1),
                eos_token_id,
            )
            piece_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(rows)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            end = (
                token_counts[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            start = np.maximum(0, end - capacity)
            token_bytes = to_binary_array(
                tokens.astype("<u4").view(np.uint8), 4 * sizes_to_offsets(end - start)
            )
            columns = [
                piece_indices.astype(np.int32),
                start,
                end - start,
                token_bytes.cast(pa.binary()),
            ]
            yield pa.record_batch(
                [rows["doc_id"].take(doc_indices), *columns], schema.names
            )

    piece_fields = StructType.fromDDL(
        "piece int, start long, length long, tokens binary"
    )
    schema = StructType([docs.schema["doc_id"], *piece_fields])
    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(
        tokenize_batches, schema
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    pool_pieces: int = PIECES_PER_POOL,
    islands: int = NUM_ISLANDS,
    num_epochs: int = NUM_EPOCHS,
    children: int = NUM_OFFSPRING,
) -> DataFrame:
    """Bin-pack rows by `length`, assigning each a `sequence_id` and a contiguous `offset` in it.

    No sequence exceeds `capacity`, and no pool uses more sequences than best-fit decreasing would.
    Every row, including duplicates, gets its own position, and the assignment is deterministic.
    Rows whose length is null, below 1 or above `capacity` get nulls. Existing `sequence_id` and
    `offset` columns are overwritten. Each island breeds up to `children` times in each of the
    `num_epochs` epochs.
    """
    size = F.when(F.col("length").between(1, capacity), F.col("length")).cast("int")
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    rows_df, row_count = store_with_count(
        pieces.select(
            F.struct("*").alias("row"), size.alias("size"), row_hash.alias("ticket")
        )
    )
    max_pool_size = 2 * pool_pieces
    pooled_df = materialize(
        _assign_pools(
            rows_df, max(1, math.ceil(row_count / pool_pieces)), max_pool_size
        )
    )
    population_df = (
        pooled_df.filter(F.col("size") < capacity)
        .groupBy("pool")
        .agg(F.sort_array(F.collect_list("size")).alias("sizes"))
        .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
        .withColumn("bins", F.lit(None).cast("array<int>"))
    )
    for epoch in range(num_epochs):
        population_df = (
            population_df.repartition(shuffle_partitions(pieces), "pool", "island")
            .groupBy("pool", "island")
            .agg(
                F.expr("first(sizes) AS sizes"),
                F.expr("sort_array(collect_list(bins)) AS bins"),
            )
            .mapInArrow(
                partial(_evolve_islands, capacity, islands, epoch, children),
                _PACKINGS_SCHEMA,
            )
        )
    assignments_df = (
        population_df.groupBy("pool")
        .agg(F.min(F.struct("cost", "bins", "offsets")).alias("best"))
        .select(
            "pool",
            F.posexplode(F.arrays_zip("best.bins", "best.offsets")).alias("seat", "at"),
        )
    )
    # A full piece forms its own sequence, keyed by its pool index (`seat`), which exceeds all bin ids.
    sequence_id = F.col("pool") * max_pool_size + F.coalesce("at.bins", "seat")
    offset = F.coalesce("at.offsets", F.lit(0)).cast("long")
    output_row = (
        F.col("row")
        .withField("sequence_id", F.when(F.isnotnull("size"), sequence_id))
        .withField("offset", F.when(F.isnotnull("size"), offset))
    )
    return (
        pooled_df.join(assignments_df, ["pool", "seat"], "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row of `tokens`, `doc_ids` and `offsets` per sequence."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    sequence_tokens = F.aggregate(
        "parts.tokens", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return (
        packed_df.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            sequence_tokens.alias("tokens"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _assign_pools(
    rows_df: DataFrame, num_buckets: int, max_pool_size: int
) -> DataFrame:
    """Assign each row a `pool` and an index within it (`seat`), in ascending order of size.

    A hash bucket with more than `max_pool_size` rows is split into several pools.
    """
    bucket_window = Window.partitionBy("lot").orderBy(
        F.asc_nulls_last("size"), "ticket"
    )
    return (
        rows_df.withColumn("lot", F.pmod("ticket", F.lit(num_buckets)))
        .withColumn("turn", F.row_number().over(bucket_window) - 1)
        .selectExpr(
            "row",
            "size",
            f"lot + {num_buckets} * (turn div {max_pool_size}) AS pool",
            f"turn % {max_pool_size} AS seat",
        )
    )


def _evolve_islands(
    capacity: int,
    islands: int,
    epoch: int,
    children: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Evolve each island, emitting its population and copying its best packing to the next one."""

    def to_int32_lists(arrays: list[np.ndarray]) -> pa.Array:
        return to_list_array(
            np.concatenate(arrays).astype(np.int32),
            sizes_to_offsets(list(map(len, arrays))),
        )

    for batch in batches:
        for row in batch.to_struct_array():
            pool_id = row["pool"].as_py()
            island_id = row["island"].as_py()
            sizes = row["sizes"].values
            island = Island(
                sizes.to_numpy(), capacity, seed=(pool_id, island_id, epoch)
            )
            input_packings = [
                bins.values.to_numpy().astype(np.int64) for bins in row["bins"]
            ]
            population = island.evolve(input_packings or island.founders(), children)
            packings = [*population, population[0]]
            costs = [
                dict(zip(("bins", "spread"), island.cost(packing)))
                for packing in packings
            ]
            target_islands = [island_id] * len(population) + [(island_id + 1) % islands]
            yield pa.record_batch(
                {
                    "pool": [pool_id] * len(packings),
                    "island": pa.array(target_islands, pa.int32()),
                    "sizes": to_int32_lists([sizes.to_numpy()] * len(packings)),
                    "cost": costs,
                    "bins": to_int32_lists(packings),
                    "offsets": to_int32_lists(
                        [island.offsets(packing) for packing in packings]
                    ),
                }
            )
