"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from ripplecast.llm.frames import settle
from ripplecast.skew import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots have no row of their own. The number of iterations is logarithmic in the component size,
    the edge count never grows, and no step needs all neighbours of a node in one task.
    """
    node_cols = edges.columns
    directed = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges = settle(directed.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = settle(_small_star(_large_star(edges)).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = salted_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), "node"
    )
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, is_upper)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_upper").alias("down"), count("*").alias("total")
    )
    return degrees.filter("down > 0 AND total > 1").count() == 0
