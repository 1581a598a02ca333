"""Find connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and a path of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.ordered import with_window_measures, running_min
from tallyloom.runtime import materialize


def connected_components(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Return each non-root `node` of an edge list with its `root`, the smallest node in its component."""
    edges_df = df.select(
        F.greatest(src_column, dst_column).alias("node"),
        F.least(src_column, dst_column).alias("peer"),
    )
    edges_df = materialize(edges_df.filter("node != peer").distinct())
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("peer", "root")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, node, peer, peer, node) AS (node, peer)")


def _with_min_neighbor(edges_df: DataFrame) -> DataFrame:
    return with_window_measures(
        edges_df, ["node"], ["peer"], least_peer=running_min("peer")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    larger_neighbors_df = _with_min_neighbor(_symmetrize_edges(edges_df)).filter(
        "peer > node"
    )
    return larger_neighbors_df.selectExpr(
        "peer AS node", "least(node, least_peer) AS peer"
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    relinked_df = _with_min_neighbor(edges_df).selectExpr(
        "if(peer = least_peer, node, peer) AS node", "least_peer AS peer"
    )
    return relinked_df.distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("peer").alias("least_peer"))
    )
    return degrees_df.filter("least_peer < node AND degree > 1").isEmpty()
