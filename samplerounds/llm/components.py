"""Connected components using alternating large-star/small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from samplerounds.runtime import ScratchScope, shuffle_partitions


def find_connected_components(edges: DataFrame, scratch: ScratchScope) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given an edge list of two numeric columns.

    The root is the smallest node ID and has no output row of its own. The number of iterations is
    logarithmic in component size, even for long chains.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    directed_edges = directed_edges.filter("node > root")
    while True:
        directed_edges = scratch.store(
            _small_star(scratch.store(_large_star(directed_edges)))
        )
        if _is_star_forest(directed_edges):
            return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node"))
    return (
        _with_min_neighbour(symmetric_edges)
        .filter("root > node")
        .select(col("root").alias("node"), least("node", "least").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    edges_with_min = _with_min_neighbour(edges)
    return edges_with_min.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour, salting the join to avoid skew from high-degree nodes."""
    n_salt_buckets = shuffle_partitions(edges.sparkSession)
    salted_edges = edges.withColumn("lane", pmod(xxhash64("root"), lit(n_salt_buckets)))
    min_neighbours = (
        salted_edges.groupBy("node", "lane")
        .agg(F.min("root").alias("least"))
        .withColumn("least", F.min("least").over(Window.partitionBy("node")))
    )
    return salted_edges.join(min_neighbours, ["node", "lane"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has no other edges."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_larger", "end")
    )
    is_inner = (F.max("is_larger") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
