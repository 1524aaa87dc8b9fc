"""A Bloom filter backed by a table, so it can be built, stored and probed at any scale.

Implements a split block filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters",
2007): each key hashes to one block, stored as a row, and sets one bit in each word of that block.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.operators.joins import MAX_BROADCAST_ROWS

WORD_COLUMNS = [f"word_{index}" for index in range(8)]

# About 13 bits per key, for a false positive rate of about 0.3%.
KEYS_PER_BLOCK = 40


def build_bloom_filter(keys_df: DataFrame) -> DataFrame:
    """Build a Bloom filter from the values in the single-column `keys_df`."""
    (key,) = keys_df.columns
    distinct_count = keys_df.agg(F.approx_count_distinct(key)).first()[0]
    block_count = max(1, math.ceil(distinct_count / KEYS_PER_BLOCK))
    words = [
        F.bit_or(_bit_mask(key, index)).alias(word)
        for index, word in enumerate(WORD_COLUMNS)
    ]
    blocks_df = keys_df.groupBy(_block_index(key, block_count)).agg(*words)
    return blocks_df.withColumn("block_count", F.lit(block_count).cast("long"))


def find_definitely_absent_keys(
    keys_df: DataFrame,
    filter_df: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the distinct non-null keys in `keys_df` that are definitely not in the Bloom filter.

    Keys are shuffled once. If the filter is small enough to broadcast, only the absent keys are
    shuffled. Otherwise keys are collected into one set per block, which stays small because a
    filter of that size has many blocks.
    """
    (key,) = keys_df.columns
    (block_count,) = filter_df.select("block_count").first() or (1,)
    has_all_bits = F.lit(True)
    for index, word in enumerate(WORD_COLUMNS):
        has_all_bits &= F.col(word).bitwiseAND(_bit_mask(key, index)) != 0
    is_absent = ~F.coalesce(has_all_bits, F.lit(False))
    probes_df = keys_df.select(key, _block_index(key, block_count))
    if block_count <= max_broadcast_rows:
        joined_df = probes_df.join(F.broadcast(filter_df), "block_no", "left")
        return joined_df.filter(is_absent).select(key).distinct()
    block_keys_df = probes_df.groupBy("block_no").agg(F.collect_set(key).alias("keys"))
    joined_df = block_keys_df.join(filter_df, "block_no", "left").withColumn(
        key, F.explode("keys")
    )
    return joined_df.filter(is_absent).select(key)


def _block_index(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(block_count)).alias("block_no")


def _bit_mask(key: str, word_index: int) -> Column:
    """Return the key's single-bit mask for word `word_index`, using six bits of a second hash."""
    return F.expr(
        f"shiftleft(1L, CAST(shiftright(xxhash64(`{key}`, 1), {6 * word_index}) & 63 AS INT))"
    )
