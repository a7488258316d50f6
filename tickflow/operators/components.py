"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration
count grows logarithmically with path length, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.sources.scratch import materialize


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
    edges = materialize(
        input_edges.where(F.col(src_col) != F.col(dst_col)).select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _min_neighbors(edges: DataFrame, node_col: str) -> DataFrame:
    min_neighbors = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )
    # AQE splits a high-degree node's skewed partition only if both join sides get a new shuffle.
    return materialize(min_neighbors).hint("merge")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = edges.join(_min_neighbors(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its smallest neighbor."""
    joined = edges.join(_min_neighbors(edges, "high"), "high")
    node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(node.alias("high"), F.col("smallest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
