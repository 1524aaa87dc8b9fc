"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

See Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). Rows are
processed in a deterministic pseudo-random order, and each is assigned to the first shard clockwise
with spare capacity. All rows on the same arc of the ring probe the shards in the same order, so the
assignment is computed from per-arc counts, whose number depends on the ring size and not the data.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.sources.frames import from_rows

VIRTUAL_NODES = 256

# Rows are assigned in waves (passes over the whole ring), so shards only fill up near the end.
WAVES = 8

# One task numbers all rows of a (wave, arc) group. A group that exceeds this limit and is far
# larger than average, e.g. because of a hot key, is split into several smaller waves.
ROWS_PER_TASK = 100_000

# Bounds the size of the collected counts and the broadcast plan: about `WAVES` rows per node.
MAX_RING_NODES = 1 << 17


class HashRing:
    """A consistent-hash ring. Arc `i` ends at `points[i]`, a virtual node of shard `owners[i]`."""

    def __init__(self, num_shards: int, virtual_nodes: int = VIRTUAL_NODES):
        if num_shards < 1 or not 1 <= num_shards * virtual_nodes <= MAX_RING_NODES:
            raise ValueError(f"a ring has 1 to {MAX_RING_NODES} virtual nodes in all")
        node_names = (
            f"{shard}/{node}"
            for shard in range(num_shards)
            for node in range(virtual_nodes)
        )
        hashes = [xxhash.xxh64_intdigest(name.encode()) for name in node_names]
        points = np.array(hashes, np.uint64).view(np.int64)
        order = np.argsort(points, kind="stable")
        self.points = points[order]
        self.owners = (order // virtual_nodes).tolist()

    def arc_of(self, key: str) -> Column:
        points = self.points

        @F.arrow_udf("long")
        def next_node(position: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(points, position.to_numpy()) % len(points))

        # Make the column non-nullable so that joins add no null filter that would rerun the UDF.
        return F.coalesce(next_node(F.xxhash64(key)), F.lit(0))

    def fill(
        self, arc_counts: Iterable[tuple], capacities: list[int]
    ) -> Iterator[tuple]:
        """Allocate each `(wave, arc, count)` to shards clockwise, yielding a row per allocation."""
        loads = [0] * len(capacities)
        for wave, arc, count in arc_counts:
            node, offset = arc, 0
            while offset < count:
                shard = self.owners[node]
                if allocated := min(count - offset, capacities[shard] - loads[shard]):
                    yield wave, arc, offset, offset + allocated, shard, loads[
                        shard
                    ], self.owners[arc]
                    loads[shard] += allocated
                    offset += allocated
                node = (node + 1) % len(self.owners)


def assign_shards(
    df: DataFrame,
    key: str,
    num_shards: int,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add `shard`, a consecutive `slot` within it, and `home_shard`, the shard the key hashes to.

    Without `slack`, shard row counts differ by at most one. With it, a shard holds up to
    `1 + slack` times the mean, and fewer rows are reassigned when rows or shards are added.

    Every row gets a unique shard and slot: null is treated as an ordinary key, rows that share a
    key are spread across waves by their other columns, and identical rows are assigned
    consecutively. Existing columns with the three output names are overwritten. `df` is read twice
    and must be deterministic.
    """
    if slack < 0:
        raise ValueError("slack cannot be negative")
    ring = HashRing(num_shards, virtual_nodes)
    hashed_rows = df.select(
        F.struct("*").alias("row"),
        ring.arc_of(key).alias("arc"),
        F.xxhash64(F.to_json(F.struct("*"))).alias("ticket"),
    )
    hashed_rows, arc_counts = _assign_waves(hashed_rows, len(ring.owners))
    capacities = _shard_capacities(
        sum(count for *_, count in arc_counts), num_shards, slack
    )
    schema = StructType.fromDDL(
        "wave long, arc long, since long, until long, shard int, first_slot long, home_shard int"
    )
    plan = from_rows(df.sparkSession, ring.fill(arc_counts, capacities), schema)
    row_index = (
        F.row_number().over(Window.partitionBy("wave", "arc").orderBy("ticket")) - 1
    )
    output_row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.expr("first_slot + turn - since"))
        .withField("home_shard", F.col("home_shard"))
    )
    return (
        hashed_rows.withColumn("turn", row_index)
        .join(F.broadcast(plan), ["wave", "arc"])
        .filter("since <= turn AND turn < until")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _assign_waves(
    hashed_rows: DataFrame, num_nodes: int
) -> tuple[DataFrame, list[tuple]]:
    """Derive `wave` from the row hash (`ticket`) and count the rows per `wave` and `arc`."""

    def collect_counts(df: DataFrame) -> tuple[DataFrame, list[tuple]]:
        return df, sorted(df.groupBy("wave", "arc").count().collect())

    hashed_rows, counts = collect_counts(
        hashed_rows.withColumn("wave", F.expr(f"pmod(ticket, {WAVES}) << 32"))
    )
    max_rows = max(
        ROWS_PER_TASK, 4 * sum(count for *_, count in counts) // (WAVES * num_nodes)
    )
    if not (
        skewed_groups := [
            (wave, arc, -(-count // max_rows))
            for wave, arc, count in counts
            if count > max_rows
        ]
    ):
        return hashed_rows, counts
    split_counts = from_rows(
        hashed_rows.sparkSession,
        skewed_groups,
        StructType.fromDDL("wave long, arc long, n long"),
    )
    joined = hashed_rows.join(F.broadcast(split_counts), ["wave", "arc"], "left")
    return collect_counts(
        joined.withColumn("wave", F.expr("wave + pmod(ticket >> 32, coalesce(n, 1))"))
    )


def _shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil(num_rows * (1 + slack) / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def write_shards(df: DataFrame, folder: str) -> None:
    """Write the output of `assign_shards` to a new folder, partitioned by shard, sorted by slot."""
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
