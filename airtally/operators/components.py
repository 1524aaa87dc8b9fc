"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in component size, and no step collects all of a node's neighbours in one task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.sliced import with_group_aggregate
from airtally.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node in its component.

    `edges_df` has two columns, the endpoints of an undirected edge. Roots have no row of their own.
    """
    edges_df = materialize(_contract_local_edges(_orient_edges(edges_df)))
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("neighbour", "root")


def _contract_local_edges(edges_df: DataFrame) -> DataFrame:
    """Contract each Arrow batch into star graphs with the same components, to reduce iterations."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parents = {}
            for edge in zip(*batch.to_pydict().values()):
                min_root, max_root = sorted(
                    _find_root(parents, endpoint) for endpoint in edge
                )
                if min_root != max_root:
                    parents[max_root] = min_root
            roots = [_find_root(parents, node) for node in parents]
            yield pa.record_batch([list(parents), roots], batch.schema)

    return edges_df.mapInArrow(contract_batches, edges_df.schema)


def _find_root(parents: dict, node: object) -> object:
    """Return the union-find root of `node`, applying path halving."""
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    """Direct edges from the larger endpoint to the smaller, dropping duplicates and self-loops."""
    return (
        edges_df.toDF("one", "other")
        .filter("one != other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS neighbour")
        .distinct()
    )


def _symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("neighbour", "node"))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    neighbour = F.col("neighbour")
    return with_group_aggregate(
        edges_df, "node", F.min, neighbour, "lowest", spread_by="neighbour"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = _with_min_neighbour(_symmetrise_edges(edges_df)).filter(
        "neighbour > node"
    )
    return _orient_edges(neighbours_df.selectExpr("neighbour", "least(node, lowest)"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours_df = _with_min_neighbour(edges_df)
    return _orient_edges(
        neighbours_df.selectExpr("IF(neighbour = lowest, node, neighbour)", "lowest")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees_df = (
        _symmetrise_edges(edges_df)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    )
    return degrees_df.filter("lowest < node AND degree > 1").isEmpty()
