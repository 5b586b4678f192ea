"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and paths of any length converge in a roughly logarithmic number of iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.joins import aggregate_for_skew_join
from runledger.sources.files import materialize

# Edges are always directed from the larger node ID ("high") to the smaller one ("low").


def _select_edges(df: DataFrame, high_col: str, low_col: str) -> DataFrame:
    return df.filter(F.col(high_col) != F.col(low_col)).select(
        F.col(high_col).alias("high"), F.col(low_col).alias("low")
    )


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(
        edges, [F.col("high").alias("node")], F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each node's incoming edges to its smallest lower neighbor, if it has one."""
    return edges.join(
        _min_neighbors(edges), F.col("low") == F.col("node"), "left"
    ).select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbors to the smallest of them."""
    min_neighbors = _min_neighbors(edges)
    neighbors = edges.join(min_neighbors, F.col("high") == F.col("node"))
    return (
        _select_edges(neighbors, "low", "lowest")
        .union(_select_edges(min_neighbors, "node", "lowest"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with an outgoing edge has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("down"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("down") > 0) & (F.col("links") > 1)).isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Find the connected components of the two-column edge list ``pairs``.

    Returns ``node`` and ``group_id``, the smallest node in its component. These root nodes are
    themselves omitted from the result.
    """
    endpoint_cols = pairs.columns
    directed_edges = pairs.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materialize(_select_edges(directed_edges, "high", "low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("group_id"))


def components_by_shared_value(
    memberships: DataFrame, node_col: str, shared: Sequence[str]
) -> DataFrame:
    """Find the connected components of nodes linked by equal values in the ``shared`` columns.

    Returns ``node_col`` and ``group_id``, the smallest node in its component. These root nodes are
    themselves omitted from the result. Nodes that share a value are linked to the smallest among
    them rather than pairwise, and hot keys are handled by map-side aggregation and skew joins.
    """
    min_nodes = aggregate_for_skew_join(
        memberships, shared, F.min(node_col).alias("hub")
    )
    pairs = memberships.join(min_nodes, list(shared)).select(node_col, "hub")
    return connected_components(pairs).withColumnRenamed("node", node_col)
