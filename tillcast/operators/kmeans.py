"""K-means with batched restarts and deterministic results regardless of partitioning.

A single run of k-means often converges to a poor local optimum, and restarting MLlib's implementation multiplies the
passes over the data. Here all restarts share each pass over the full dataset: every k-means++ step and every Lloyd
iteration is one aggregation keyed by restart. Only centres are collected to the driver.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.scratch import materialize

RESTARTS = 24
MAX_ITERATIONS = 30
TOLERANCE = 1e-3


def squared_distance(vector: Column, centre: Column) -> Column:
    """Return the squared Euclidean distance between two arrays of doubles."""
    return F.aggregate(
        F.zip_with(vector, centre, lambda a, b: (a - b) * (a - b)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _array_literal(values: np.ndarray) -> Column:
    array_type = "array<" * values.ndim + "double" + ">" * values.ndim
    return F.from_json(F.lit(str(values.tolist())), array_type)


def _squared_distances(centres: Column) -> Column:
    return F.transform(
        centres, lambda centre: squared_distance(F.col("vector"), centre)
    )


def _nearest_centre_index(centres: Column) -> Column:
    indexed_distances = F.transform(
        _squared_distances(centres),
        lambda distance, index: F.struct(distance, index.alias("place")),
    )
    return F.array_min(indexed_distances)["place"]


def _expand_per_restart(
    points: DataFrame, centres: Mapping[int, np.ndarray]
) -> tuple[DataFrame, Column]:
    """Return the points replicated once per ``restart`` in ``centres``, and an expression for that restart's centres."""
    replicated = points.select(
        "*", F.posexplode(F.lit(list(centres))).alias("slot", "restart")
    )
    return replicated, F.get(_array_literal(np.stack(list(centres.values()))), "slot")


def _init_centres(
    points: DataFrame, k: int, n_restarts: int, seed: int
) -> dict[int, np.ndarray]:
    """Choose initial centres for each restart with k-means++.

    Taking the point with the smallest exponential variate divided by its weight samples in proportion to weight.
    """
    centres = {}
    for step in range(k):
        if centres:
            replicated, restart_centres = _expand_per_restart(points, centres)
            weight = F.col("count") * F.array_min(_squared_distances(restart_centres))
        else:
            replicated = points.withColumn(
                "restart", F.explode(F.lit(list(range(n_restarts))))
            )
            weight = F.col("count")
        uniform_draw = (
            F.pmod(
                F.xxhash64(F.lit(seed), F.lit(step), "restart", "vector"), F.lit(2**52)
            )
            + 0.5
        ) / 2**52
        next_centre = F.min_by(
            "vector", F.try_divide(-F.log(uniform_draw), weight)
        ).alias("winner")
        sampled_centres = (
            replicated.groupBy("restart").agg(next_centre).dropna().collect()
        )
        if len(sampled_centres) < n_restarts:
            break
        centres = {
            restart: np.array([*centres.get(restart, ()), vector])
            for restart, vector in sorted(sampled_centres)
        }
    return centres


@dataclass(frozen=True)
class _Clustering:
    """The ``centres`` used for assignment, the exact cluster ``means``, and the within-cluster sum of squares."""

    centres: np.ndarray
    means: np.ndarray
    cost: float


def _run_lloyd_iteration(
    points: DataFrame, centres: Mapping[int, np.ndarray]
) -> dict[int, _Clustering]:
    """Run one Lloyd iteration for every restart, omitting restarts that produce an empty cluster."""
    replicated, restart_centres = _expand_per_restart(points, centres)
    assigned = replicated.withColumn("cluster", _nearest_centre_index(restart_centres))
    residuals = F.zip_with(
        "vector",
        F.get(restart_centres, "cluster"),
        lambda value, centre: value - centre,
    )
    exploded = assigned.select("slot", "cluster", "count", F.posexplode(residuals))
    weight = F.col("count")
    moment_aggs = (
        F.sum(weight * F.col("col") ** power).alias(f"power_{power}")
        for power in range(3)
    )
    slots, clusters, dimensions, *moment_columns = (
        exploded.groupBy("slot", "cluster", "pos").agg(*moment_aggs).toArrow().columns
    )

    moments = np.zeros((3, len(centres), *next(iter(centres.values())).shape))
    moments[:, slots.to_numpy(), clusters.to_numpy(), dimensions.to_numpy()] = [
        column.to_numpy() for column in moment_columns
    ]
    clusterings = {}
    for (restart, current_centres), (counts, sums, squared_sums) in zip(
        centres.items(), moments.swapaxes(0, 1), strict=True
    ):
        if counts.all():
            # Floating-point sums depend on row order, so round them to keep the result deterministic.
            cost = float(f"{max(0.0, (squared_sums - sums**2 / counts).sum()):.9g}")
            clusterings[restart] = _Clustering(
                current_centres, np.round(current_centres + sums / counts, 12), cost
            )
    return clusterings


def _fit_best_clustering(
    points: DataFrame, centres: Mapping[int, np.ndarray]
) -> _Clustering:
    latest: dict[int, _Clustering] = {}
    for _ in range(MAX_ITERATIONS):
        clusterings = _run_lloyd_iteration(points, centres)
        centres = {
            restart: clustering.means
            for restart, clustering in clusterings.items()
            if restart not in latest
            or clustering.cost < latest[restart].cost * (1 - TOLERANCE)
        }
        latest |= clusterings
        if not centres:
            break
    return min(latest.values(), key=lambda clustering: clustering.cost)


def kmeans(
    df: DataFrame, vector_col: str, k: int, seed: int = 42, n_restarts: int = RESTARTS
) -> DataFrame:
    """Add each row's zero-based ``cluster`` and its ``distance`` to the mean of that cluster.

    ``vector_col`` must hold equal-length arrays of doubles. Clusters are never empty, and there are fewer than ``k``
    only if there are fewer than ``k`` distinct vectors. Identical vectors are assigned to the same cluster.
    """
    points = materialize(df.withColumn("vector", F.col(vector_col)), "kmeans")
    distinct_points = materialize(points.groupBy("vector").count(), "distinct-points")
    if not (centres := _init_centres(distinct_points, k, n_restarts, seed)):
        return df.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    best = _fit_best_clustering(distinct_points, centres)
    distance = F.sqrt(
        squared_distance(F.col("vector"), F.get(_array_literal(best.means), "cluster"))
    )
    clustered = points.withColumn(
        "cluster", _nearest_centre_index(_array_literal(best.centres))
    )
    return clustered.select(*df.columns, "cluster", distance.alias("distance"))
