"""Find near-duplicate embeddings with an exact metric range join (after Das Sarma et al., ClusterJoin, VLDB 2014).

On the unit sphere, a cosine threshold is equivalent to a radius. Each vector is assigned to the cell of its nearest
pivot (its home cell) and replicated to the other cells that the triangle inequality cannot prune. Cells are then
joined independently, with large cells split into tiles. Pivots affect only the cost, never the result, so their
number is chosen by trading off the comparisons saved against the replication added.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import (
    Batches,
    Columns,
    lengths_to_offsets,
    batch_to_columns,
    map_arrow_batches,
)
from tillcast.llm.corpus import sample_by_hash
from tillcast.llm.link_graph import compute_components, union_edges
from tillcast.llm.tiles import map_tiles
from tillcast.operators.salting import salted_join
from tillcast.scratch import materialize

_STRIP_ROWS = 256
_PANEL_ROWS = 2048
_KMEANS_ITERATIONS = 5
_SAMPLE_ROWS_PER_PIVOT = range(4, 64)
_MIN_PIVOTS = 4
# Shuffling a vector to one more cell takes about as long as this many comparisons.
_COMPARISONS_PER_REPLICA = 2000
# Shorter vectors still count as this many values toward the block size, to cover their id and count overhead.
_MIN_WEIGHT = 64
# Much larger than the rounding error of a distance, so rounding never drops a required replica.
_EPSILON = 1e-6


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _unit_vectors(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return _l2_normalize(
        pc.list_flatten(batch["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )


def _group_by_dimension[Rows: (pa.RecordBatch, pa.Table)](
    rows: Rows,
) -> Iterator[tuple[int, Rows]]:
    lengths = pc.list_value_length(rows["vector"])
    for dimension in pc.unique(lengths).to_pylist():
        yield dimension, rows.filter(pc.equal(lengths, dimension))


def fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Fit pivots near the sample's cluster centroids with a few iterations of spherical k-means."""
    pivots = sample[:n_pivots]
    for _ in range(_KMEANS_ITERATIONS):
        sums = pivots * _EPSILON
        for chunk in np.array_split(sample, math.ceil(len(sample) / _STRIP_ROWS)):
            np.add.at(sums, (chunk @ pivots.T).argmax(axis=1), chunk)
        pivots = _l2_normalize(sums)
    return pivots


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))


def assign_cells(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell and a boolean vector-by-cell membership matrix.

    By the triangle inequality, a vector can have a neighbour in a cell only if that cell's pivot is at most two
    radii further away than its home pivot. In Euclidean space the bound is tightened by the ratio of the distance
    between the two pivots to the sum of their distances to the vector. For each pair of cells, vectors are
    replicated in one direction only.
    """
    distances = _pairwise_distances(vectors, pivots)
    home = distances.argmin(axis=1, keepdims=True)
    home_distance = distances.min(axis=1, keepdims=True)
    bound_scale = np.minimum(
        1,
        (_pairwise_distances(pivots[home[:, 0]], pivots) + 2 * _EPSILON)
        / (distances + home_distance + _EPSILON),
    )
    within_bound = distances - home_distance <= 2 * radius * bound_scale + _EPSILON
    cell = np.arange(len(pivots))
    accepts_replicas = ((cell + home) % 2 == 1) == (cell < home)
    return home[:, 0], (cell == home) | (within_bound & accepts_replicas)


def choose_pivots(
    sample: np.ndarray, n_vectors: int, max_pivots: int, radius: float
) -> np.ndarray:
    """Return the pivots with the lowest estimated join cost for ``n_vectors``, halving down from ``max_pivots``."""

    def estimate_cost(pivots: np.ndarray) -> float:
        n_cells = (
            assign_cells(sample[-_STRIP_ROWS:], pivots, radius)[1].sum(axis=1).mean()
        )
        # A vector is compared with all home vectors of the cells it is replicated to, and half of those in its own.
        return (n_cells - 0.5) * n_vectors / len(
            pivots
        ) + n_cells * _COMPARISONS_PER_REPLICA

    pivot_counts = [max_pivots]
    while pivot_counts[-1] > _MIN_PIVOTS:
        pivot_counts.append(max(pivot_counts[-1] // 2, _MIN_PIVOTS))
    return min((fit_pivots(sample, count) for count in pivot_counts), key=estimate_cost)


def _cell_members(
    distinct: DataFrame, radius: float, cell_rows: int, sample_rows: int
) -> DataFrame:
    n_vectors = distinct.count()
    n_pivots = min(
        math.ceil(n_vectors / cell_rows),
        max(1, sample_rows // _SAMPLE_ROWS_PER_PIVOT.start),
    )
    sample = sample_by_hash(
        distinct, min(sample_rows, _SAMPLE_ROWS_PER_PIVOT.stop * n_pivots), "id"
    )
    shuffled = (
        sample.select(F.xxhash64("id").alias("draw"), "vector")
        .toArrow()
        .sort_by("draw")
    )
    pivots_by_dimension = {
        dimension: choose_pivots(
            _unit_vectors(rows),
            n_vectors * len(rows) // len(shuffled),
            n_pivots,
            radius,
        )
        for dimension, rows in _group_by_dimension(shuffled)
    }
    broadcast_pivots = distinct.sparkSession.sparkContext.broadcast(pivots_by_dimension)

    def assign_batches(batches: Batches) -> Iterator[Columns]:
        chunks = (
            batch.slice(start, _STRIP_ROWS)
            for batch in batches
            for start in range(0, len(batch), _STRIP_ROWS)
        )
        for dimension, rows in (
            group for chunk in chunks for group in _group_by_dimension(chunk)
        ):
            # A dimension too rare to appear in the sample falls back to a single cell.
            home, is_member = assign_cells(
                _unit_vectors(rows),
                broadcast_pivots.value.get(dimension, np.eye(1, dimension)),
                radius,
            )
            cells = pa.ListArray.from_arrays(
                lengths_to_offsets(is_member.sum(axis=1)),
                is_member.nonzero()[1] + (dimension << 32),
            )
            yield {
                **batch_to_columns(rows),
                "home": home + (dimension << 32),
                "cells": cells,
            }

    schema = f"id long, copies long, vector {dict(distinct.dtypes)['vector']}, home long, cells array<long>"
    assigned = materialize(
        map_arrow_batches(
            distinct.select("id", "copies", "vector"), assign_batches, schema
        ),
        "vector-cells",
    )
    members = assigned.withColumn("group", F.explode("cells"))
    weight = F.greatest(F.size("vector"), F.lit(_MIN_WEIGHT))
    return members.withColumns(
        {"is_home": F.col("group") == F.col("home"), "weight": weight}
    ).drop("home", "cells")


def iter_similarity_panels(
    vectors: np.ndarray, first: np.ndarray, second: np.ndarray | None, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, column indices and a match mask for two blocks of unit vectors, or one block with itself.

    Each matching pair is reported once. A float32 prefilter, with a margin for worst-case rounding error, prunes
    most rows. The remaining candidates are verified in float64.
    """
    others = first if second is None else second
    first_f32, others_f32 = (
        vectors[block].astype(np.float32) for block in (first, others)
    )
    prefilter_threshold = min_cosine - (vectors.shape[1] + 4) * float(
        np.finfo(np.float32).eps
    )
    for row_start in range(0, len(first), _STRIP_ROWS):
        for col_start in range(
            row_start if second is None else 0, len(others), _PANEL_ROWS
        ):
            row_slice = slice(row_start, row_start + _STRIP_ROWS)
            col_slice = slice(col_start, col_start + _PANEL_ROWS)
            is_candidate = (first_f32[row_slice] @ others_f32[col_slice].T).max(
                axis=1
            ) >= prefilter_threshold
            if is_candidate.any():
                rows = first[row_slice][is_candidate]
                columns = others[col_slice]
                is_match = vectors[rows] @ vectors[columns].T >= min_cosine
                yield rows, columns, (
                    is_match & (rows[:, None] < columns) if second is None else is_match
                )


def _join_tile(
    tile: pa.RecordBatch,
    first: np.ndarray,
    second: np.ndarray | None,
    min_cosine: float,
) -> Columns:
    """Return each linked vector in a tile with its link count and the smallest id in its tile-local component."""
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for rows, columns, is_match in iter_similarity_panels(
        _unit_vectors(tile), first, second, min_cosine
    ):
        n_links[rows] += is_match @ copies[columns]
        n_links[columns] += np.einsum("r,rc->c", copies[rows], is_match)
        row_indices, col_indices = np.nonzero(
            is_match & (roots[rows, None] != roots[columns])
        )
        union_edges(roots, np.stack((rows[row_indices], columns[col_indices])))
    return {
        "id": ids[n_links > 0],
        "root": ids[roots[n_links > 0]],
        "n_links": n_links[n_links > 0],
    }


def find_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    cell_rows: int = 4096,
    sample_rows: int = 16_384,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag.

    Two vectors are linked if and only if the cosine similarity of their ``embedding``, in double precision, is at
    least ``min_cosine``. A connected component is identified by its smallest id, which is the one kept. Identical
    vectors are deduplicated before the join, but every occurrence is counted. Cells hold roughly ``cell_rows``
    vectors or more, and pivots are fitted on at most ``sample_rows``. A task holds two blocks of about
    ``block_values`` values at a time, regardless of dimension. Data with no cluster structure allows little
    pruning, so the number of comparisons approaches quadratic.

    Vectors that are null, empty, all zero, or contain a null or non-finite element have no links, and vectors of
    different lengths are never linked. Rows with the same id collapse to one row, using the greatest valid vector.
    Rows with a null id collapse to one row that has no links and is kept. Empty input gives empty output. Other
    columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    valid_vector = F.when(
        F.col("vec_id").isNotNull() & _is_valid_vector(vector), vector
    )
    vectors = embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(valid_vector).alias("vector")
    )
    digest = F.when(
        F.col("vector").isNotNull(),
        F.array(*(F.xxhash64(F.lit(seed), "vector") for seed in (0, 1))),
    )
    vectors = materialize(vectors.withColumn("digest", digest), "vectors")
    dedup_aggs = (
        F.min("vec_id").alias("id"),
        F.count("*").alias("copies"),
        F.any_value("vector").alias("vector"),
    )
    distinct = materialize(
        vectors.filter(F.col("digest").isNotNull()).groupBy("digest").agg(*dedup_aggs),
        "distinct-vectors",
    )

    members = _cell_members(
        distinct, math.sqrt(2 - 2 * min_cosine), cell_rows, sample_rows
    )
    join_tile = partial(_join_tile, min_cosine=min_cosine)
    links = map_tiles(
        members, block_values, join_tile, "id long, root long, n_links long"
    )
    links = materialize(links, "vector-links")

    degrees = links.groupBy("id").agg(F.sum("n_links").alias("degree"))
    components = compute_components(links).withColumnRenamed("node", "id")
    n_links = F.coalesce("degree", F.lit(0)) + F.col("copies") - 1
    digest_results = distinct.join(degrees, "id", "left").join(components, "id", "left")
    digest_results = digest_results.select(
        "digest",
        n_links.alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    joined = salted_join(
        vectors,
        materialize(digest_results, "vector-classes"),
        ["digest"],
        "left",
        deal_by=["vec_id"],
    )
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
