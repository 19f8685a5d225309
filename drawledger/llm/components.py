"""Connected components, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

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

from drawledger.operators.dimensions import join_dimension
from drawledger.workspace import stage_to_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node id in its component.

    ``input_edges`` has two columns of node ids. A step never increases the edge count or collects
    adjacency lists: it uses min aggregations, which combine map-side before the shuffle, and joins
    that salt high-degree nodes. Each iteration is staged to Parquet in the shared directory.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    while True:
        edges = stage_to_parquet(
            edges.filter(col("node") != col("root")).distinct(), "components"
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    min_neighbours = stage_to_parquet(min_neighbours, "least-neighbours")
    joined = join_dimension(
        edges.withColumnRenamed("root", "via"), min_neighbours, "via", "left"
    )
    return joined.select("node", coalesce("least", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_dimension(
        edges, stage_to_parquet(min_neighbours, "least-neighbours"), "node"
    )
    return joined.select(child_node.alias("node"), col("least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = array(
        struct(col("node"), lit(1).alias("roots")),
        struct(col("root").alias("node"), lit(0).alias("roots")),
    )
    degrees = edges.select(inline(endpoints)).groupBy("node")
    degrees = degrees.agg(F.sum("roots").alias("roots"), count("*").alias("links"))
    return degrees.filter("roots > 0 and links > 1").count() == 0
