"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain
of n nodes converges in about log n iterations. Each step is a per-node min aggregation and a join,
so the neighbours of a high-degree node are never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.operators.skew import join_summary
from censario.storage import materialise


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return ``(node, root)`` for every node that is connected to a smaller one.

    ``root`` is the smallest node in the component. Roots and isolated nodes are omitted.
    """
    oriented = edges.filter(F.col(src_column) != F.col(dst_column)).select(
        F.greatest(src_column, dst_column).alias("high"),
        F.least(src_column, dst_column).alias("low"),
    )
    current_edges = materialise(oriented.distinct(), "links")
    while not _is_star_forest(current_edges):
        current_edges = materialise(_small_star(_large_star(current_edges)), "links")
    return current_edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_summary(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its smaller neighbours, to the smallest of them."""
    high = F.col("high")
    low = F.col("low")
    smallest = F.col("smallest")
    new_edges = join_summary(edges, _min_neighbours(edges), ["high"]).select(
        F.when(low == smallest, high).otherwise(low).alias("high"),
        smallest.alias("low"),
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()
