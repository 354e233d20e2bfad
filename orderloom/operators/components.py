"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter, the number of edges never
grows, and no task holds a whole adjacency list: every step is a per-node minimum followed by a join.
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
    inline,
    least,
    lit,
    struct,
    when,
)

from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import Scratch


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return every ``node`` connected to another, with its ``component`` identified by the smallest node in it."""
    current_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    with Scratch(edges.sparkSession) as scratch:
        while True:
            previous_edges, current_edges = current_edges, scratch.store(
                _small_star(_large_star(current_edges))
            )
            scratch.release(previous_edges)
            if _is_forest_of_stars(current_edges):
                roots = (
                    scratch.keep(current_edges)
                    .select(col("parent").alias("node"), "parent")
                    .distinct()
                )
                return current_edges.unionByName(roots).withColumnRenamed(
                    "parent", "component"
                )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("parent")).agg(
        F.min(edges["parent"]).alias("smallest")
    )
    joined = lookup_join(edges, min_neighbours, "parent", "left")
    return joined.select("node", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return (
        lookup_join(edges, min_neighbours, "node")
        .select(child, "smallest")
        .toDF("node", "parent")
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a parent has no other edge."""
    ends = array(
        struct(col("node"), lit(True).alias("has_parent")),
        struct(col("parent").alias("node"), lit(False).alias("has_parent")),
    )
    nodes = (
        edges.select(inline(ends))
        .groupBy("node")
        .agg((F.max("has_parent") & (count("*") > 1)).alias("open"))
    )
    return nodes.filter("open").isEmpty()
