"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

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

from termjury.operators.skew import spread_join
from termjury.sources.scratch import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node id in its component.

    ``edges`` has two columns of node ids. The number of iterations is logarithmic in the longest
    path, and no step collects a node's adjacency list.
    """
    id_cols = edges.columns
    oriented = edges.select(
        greatest(*id_cols).alias("high"), least(*id_cols).alias("low")
    )
    edges = materialize(oriented.filter("high > low").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return spread_join(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = spread_join(edges, _min_neighbours(edges), ["high"])
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()
