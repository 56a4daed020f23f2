"""Connected components of a graph represented as an edge list.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of iterations is logarithmic in the longest path. Each
iteration uses only aggregations and joins, so no adjacency list is ever collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.core.joins import join_aggregate
from tillwatch.session import checkpoint_dataframe


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node in its connected component.

    `edges` must have the columns `node` and `root`, with `root` less than `node` in every row.
    Root nodes have no row of their own in the result.
    """
    edges = checkpoint_dataframe(edges.distinct())
    while not _has_converged(edges):
        edges = checkpoint_dataframe(_apply_small_star(_apply_large_star(edges)))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_aggregate(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_aggregate(edges, _find_min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id").groupBy("id")
    is_unconverged = F.bool_or(F.col("role") == "node") & (F.count("*") > 1)
    return endpoints.agg(is_unconverged.alias("unsettled")).where("unsettled").isEmpty()
