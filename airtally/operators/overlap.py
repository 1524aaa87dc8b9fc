"""Exact set overlap join that uses prefix filtering to find sets sharing at least two members.

See Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning" (2006).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.joins import join_dimension
from airtally.operators.sliced import with_group_aggregate
from airtally.scratch import checkpoint

SETS_PER_TILE = 256


def count_shared_members(
    memberships_df: DataFrame, sets_per_tile: int = SETS_PER_TILE
) -> DataFrame:
    """Return one row per pair `set_a` < `set_b`, with `size_a`, `size_b` and the `shared` count.

    `memberships_df` has two columns: a set ID and one of its members.

    A plain self-join on member is quadratic for very frequent members, even though one shared
    member is not enough to qualify a pair. Each set's most frequent member, its *anchor*, is
    therefore excluded from the join. Sets with two common members still match on the rarer one,
    and the anchors are added to the count afterwards by key lookups.
    """
    members_df = memberships_df.toDF("set_id", "member").distinct()
    members_df = checkpoint(
        with_group_aggregate(
            members_df, "member", F.sum, F.lit(1), "breadth", spread_by="set_id"
        )
    )
    sets_df = members_df.groupBy("set_id").agg(
        F.count("*").alias("size"),
        F.max(F.struct("breadth", "member"))["member"].alias("anchor"),
    )
    prefixes_df = join_dimension(
        members_df.filter("breadth > 1"), sets_df, "set_id"
    ).filter("member != anchor")
    candidates_df = _count_cooccurrences(checkpoint(prefixes_df), sets_per_tile)

    def build_anchor_lookup(set_col: str, anchor_col: str) -> DataFrame:
        return members_df.selectExpr(
            f"set_id AS {set_col}", f"member AS {anchor_col}", f"1 AS has_{anchor_col}"
        )

    shared_count_sql = (
        "meetings + has_anchor_a + IF(anchor_a = anchor_b, 0, has_anchor_b) AS shared"
    )
    return (
        candidates_df.join(
            build_anchor_lookup("set_b", "anchor_a"), ["set_b", "anchor_a"], "left"
        )
        .join(build_anchor_lookup("set_a", "anchor_b"), ["set_a", "anchor_b"], "left")
        .fillna(0, ["has_anchor_a", "has_anchor_b"])
        .selectExpr("set_a", "set_b", "size_a", "size_b", shared_count_sql)
        .filter("shared >= 2")
    )


def _count_cooccurrences(prefixes_df: DataFrame, sets_per_tile: int) -> DataFrame:
    """Count the prefix members that each pair of sets has in common.

    A member's sets are hashed into tiles, and each tile pair has its own join key, so no key
    produces much more than `sets_per_tile` squared rows, regardless of the member's frequency.
    """
    num_tiles = F.ceil(F.col("breadth") / sets_per_tile)

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return prefixes_df.select(
            "member",
            F.col("set_id").alias(f"set_{suffix}"),
            F.col("size").alias(f"size_{suffix}"),
            F.col("anchor").alias(f"anchor_{suffix}"),
            F.pmod(F.xxhash64("set_id"), num_tiles).alias(f"tile_{suffix}"),
            F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias(
                f"tile_{other_suffix}"
            ),
        )

    # The join has a high fan-out, so AQE must not coalesce its partitions based on input size.
    join_keys = ["member", "tile_a", "tile_b"]
    num_partitions = int(
        prefixes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        build_join_side("a", "b")
        .repartition(num_partitions, *join_keys)
        .join(build_join_side("b", "a").hint("shuffle_hash"), join_keys)
        .filter("set_a < set_b")
        .groupBy("set_a", "size_a", "anchor_a", "set_b", "size_b", "anchor_b")
        .agg(F.count("*").alias("meetings"))
    )
