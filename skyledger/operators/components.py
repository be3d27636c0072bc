"""Connected components by alternating star contraction.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations is
logarithmic in path length, and the edge count never increases. No step builds adjacency lists: each aggregates
a minimum per node and joins it back, so the algorithm scales to nodes with millions of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from skyledger.operators.shaping import as_lookup
from skyledger.sources.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column undirected edge list with its ``component``, the smallest reachable node."""
    node_cols = edge_list.columns
    distinct_edges = materialize(
        edge_list.select(
            greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
        ).distinct()
    )
    edges = distinct_edges.filter(col("high") != col("low"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    self_loops = distinct_edges.select(
        explode(array("high", "low")).alias("high")
    ).withColumn("low", col("high"))
    return (
        edges.unionByName(self_loops)
        .groupBy(col("high").alias("node"))
        .agg(F.min("low").alias("component"))
    )


def _smallest_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return as_lookup(
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", join_key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(_smallest_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_smallest_neighbours(edges, "high"), "high")
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
