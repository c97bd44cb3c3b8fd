"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
needs a logarithmic number of steps in practice, even on long chains, and never increases the edge
count. An edge is a `high, low` pair of integer node ids with `high > low`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.operators.skew import lookup_join


def build_edges(
    df: DataFrame, node_column: str, key_columns: Sequence[str]
) -> DataFrame:
    """Link each node to the smallest node with the same values in `key_columns`.

    This gives the same components as linking all pairs, with at most one edge per row.
    """
    nodes = df.select(
        F.col(node_column).alias("high"), F.struct(*key_columns).alias("shared")
    )
    bounds = nodes.groupBy("shared").agg(
        F.min("high").alias("low"), F.max("high").alias("last")
    )
    shared_keys = bounds.filter(F.col("low") < F.col("last")).drop("last")
    edges = lookup_join(nodes, shared_keys, ["shared"]).select("high", "low")
    return edges.filter(F.col("high") > F.col("low"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined = lookup_join(edges, _min_neighbours(edges), ["high"])
    return joined.select(high.alias("high"), F.col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` for all nodes with an edge. A component's id is its minimum node."""
    checkpoint = storage.IterationCheckpoint(edges.sparkSession, "edges")
    edges = checkpoint.advance(edges.distinct())
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = checkpoint.advance(step(edges).distinct())
    return edges.union(edges.select("low", "low").distinct()).toDF("node", "component")
