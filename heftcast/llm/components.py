"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected components in MapReduce and beyond" (2014). Each step is an
aggregation and a join, so no task has to hold a whole component or adjacency list in memory.
"""

from __future__ import annotations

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

from heftcast.llm.frames import ScratchStorage
from heftcast.operators.joins import join_with_aggregate


def connected_components(input_edges: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Return `(node, root)` for each non-root node, where `root` is its component's minimum node.

    Args:
        input_edges: Two-column edge list. Direction, duplicate edges and self-loops are ignored.
    """
    endpoints = [input_edges[column] for column in input_edges.columns]
    edges = input_edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = scratch.keep(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = scratch.keep(_large_star(scratch.keep(_small_star(edges))))
    return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbor_df = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        join_with_aggregate(edges, min_neighbor_df, "node")
        .select(source_node, "least")
        .toDF("node", "root")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbor_df = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined_df = join_with_aggregate(edges, min_neighbor_df, "root", "left")
    return joined_df.select("node", coalesce("least", "root").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with an outgoing edge appears in exactly one edge."""
    endpoints_df = edges.select(
        posexplode(array("root", "node")).alias("points", "node")
    )
    is_unconverged = (F.max("points") == 1) & (count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
