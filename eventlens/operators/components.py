"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The iteration count is polylogarithmic in the length of the longest path. Adjacency lists are never
collected: each step computes a minimum per node and joins it back to the edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from eventlens.operators.joins import join_skewed
from eventlens.sources.workspace import ScratchTable


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    low_min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_skewed(edges, low_min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_skewed(edges, _min_neighbours(edges), ["high"])
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("leaf")
    )
    return nodes.filter((col("leaf") == 1) & (col("degree") > 1)).isEmpty()


def connected_components(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component."""
    edges = raw_edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edge_table = ScratchTable(edges.distinct(), "edges")
    while not _has_converged(edge_table.rows):
        with edge_table as edges:
            edge_table = ScratchTable(
                _small_star(_large_star(edges)).distinct(), "edges"
            )
    return edge_table.rows.select(col("high").alias("node"), col("low").alias("root"))
