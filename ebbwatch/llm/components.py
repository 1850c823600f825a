"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return `doc_id` and `component_id` (the smallest reachable id) from a two-column edge list.

    The smallest id in each component has no output row. Neighbours are aggregated with `min` rather
    than collected into lists. A chain of n documents takes about log n checkpointed iterations.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*id_cols).alias("high"), F.least(*id_cols).alias("low")
    )
    edges = materialize(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("doc_id", "component_id")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    # Checkpoint so the join can split skewed partitions caused by nodes with many larger neighbours.
    min_neighbours = materialize(_min_neighbours(edges).toDF("low", "lowest"))
    return edges.join(min_neighbours, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    min_neighbours = _min_neighbours(edges)
    sibling_edges = (
        edges.join(min_neighbours, "high")
        .filter("low > lowest")
        .select("low", "lowest")
    )
    return min_neighbours.union(sibling_edges).toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 and degree > 1").count() == 0
