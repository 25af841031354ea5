"""Connected components by alternating large-star and small-star operations (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.keyed import join_summary
from tillcast.scratch import materialize


def _min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_alias)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = join_summary(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to the node's minimum neighbour."""
    joined = join_summary(edges, _min_neighbours(edges, "high"), "high")
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()


def connected_components(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's minimum node.

    The minimum nodes themselves and isolated nodes are omitted. Long chains shrink by a constant factor in
    each iteration, and no step collects a node's adjacency list, so giant components are safe.
    """
    canonical_edges = edges.filter(F.col(source_col) != F.col(target_col))
    canonical_edges = canonical_edges.select(
        F.greatest(source_col, target_col).alias("high"),
        F.least(source_col, target_col).alias("low"),
    ).distinct()
    canonical_edges = materialize(canonical_edges, "components")
    while not _has_converged(canonical_edges):
        canonical_edges = materialize(
            _small_star(_large_star(canonical_edges)), "components"
        )
    return canonical_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
