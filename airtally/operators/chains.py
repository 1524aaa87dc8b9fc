"""Linked list ranking, for example to order the cursor-linked pages of a scan."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from airtally.operators.joins import broadcast_if_small
from airtally.scratch import materialize

# Lists with up to this many links are traversed within a single row. Longer ones are ranked by joins.
MAX_WALKED_LINKS = 2048


def compute_chain_positions(
    links_df: DataFrame,
    group_col: str,
    node_col: str,
    successor_col: str,
    max_traversal_links: int = MAX_WALKED_LINKS,
) -> DataFrame:
    """Return the links on each group's chain with their 1-based `position`.

    `links_df` must have one row per `group_col` and `node_col`, and is read more than once. A chain
    starts at node '' and follows `successor_col` until the successor is null, has no row, or was
    already visited. Chains can be of any length.
    """
    large_groups_df = (
        links_df.groupBy(group_col).count().filter(F.col("count") > max_traversal_links)
    )
    if large_groups_df.isEmpty():
        return _rank_by_traversal(links_df, group_col, node_col, successor_col)
    large_groups_df = broadcast_if_small(large_groups_df)
    large_group_links_df = materialize(
        links_df.join(large_groups_df, group_col, "semi")
    )
    ranks_df = _rank_by_pointer_jumping(
        large_group_links_df.select(group_col, node_col, successor_col)
    )
    ranked_df = large_group_links_df.join(
        ranks_df.toDF(group_col, node_col, "position"), [group_col, node_col]
    )
    return _rank_by_traversal(
        links_df.join(large_groups_df, group_col, "anti"),
        group_col,
        node_col,
        successor_col,
    ).unionByName(ranked_df)


def _rank_by_traversal(
    links_df: DataFrame, group_col: str, node_col: str, successor_col: str
) -> DataFrame:
    """Collect each group's links into an array and traverse it; `at` is 0 once the chain ends."""
    path = F.expr(f"""
        aggregate(
            nodes,
            named_struct('at', array_position(nodes, ''), 'path', CAST(array() AS ARRAY<BIGINT>)),
            (walk, _) -> IF(walk.at = 0 OR array_contains(walk.path, walk.at), walk, named_struct(
                'at', coalesce(array_position(nodes, links[walk.at - 1].`{successor_col}`), 0),
                'path', concat(walk.path, array(walk.at)))),
            walk -> transform(walk.path, at -> links[at - 1]))
    """)
    link_struct = F.struct(*[name for name in links_df.columns if name != group_col])
    return (
        links_df.groupBy(group_col)
        .agg(F.collect_list(link_struct).alias("links"))
        .withColumn("nodes", F.transform("links", lambda link: link[node_col]))
        .select(group_col, F.posexplode(path))
        .select(group_col, "col.*", (F.col("pos") + 1).alias("position"))
    )


def _rank_by_pointer_jumping(links_df: DataFrame) -> DataFrame:
    """Rank nodes by pointer jumping, in about log2(longest chain length) iterations.

    Loop invariant: the first `stride` nodes of every chain have a position, and each node's
    `target` is the node `stride` hops ahead.
    """
    links_df = links_df.toDF("chain", "node", "target")
    nodes_df = links_df.selectExpr("*", "IF(node = '', 1, NULL) AS position")
    stride = max_position = 1
    while max_position == stride:
        next_hop_df = nodes_df.selectExpr("chain", "node AS target", "target AS onward")
        jumped_df = nodes_df.filter("target IS NOT NULL").join(
            next_hop_df, ["chain", "target"]
        )
        updates_df = jumped_df.selectExpr(
            "chain",
            f"""inline(array(
                named_struct('node', node, 'target', onward, 'position', NULL),
                named_struct('node', target, 'target', NULL, 'position', position + {stride})))""",
        )
        # In a cycle, a node is reached at several positions. Keep the earliest.
        merged_df = (
            updates_df.unionByName(nodes_df.drop("target"), allowMissingColumns=True)
            .groupBy("chain", "node")
            .agg(F.max("target").alias("target"), F.min("position").alias("position"))
        )
        metrics = Observation()
        nodes_df = materialize(
            merged_df.observe(metrics, F.max("position").alias("longest"))
        )
        stride = 2 * stride
        max_position = metrics.get["longest"]
    return nodes_df.filter("position IS NOT NULL").drop("target")
