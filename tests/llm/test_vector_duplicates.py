import math

import numpy as np
import pytest

from tests.llm.support import (
    reference_connected_components,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, get_sample_data_dir, settings
from tillcast.llm.queries import close_embeddings
from tillcast.llm.vector_duplicates import (
    choose_pivots,
    iter_similarity_panels,
    find_similar_vectors,
    fit_pivots,
    assign_cells,
)


def create_embeddings_df(spark, rows):
    return add_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<double>")
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_duplicates(vectors, min_cosine):
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= min_cosine
    component_roots = reference_connected_components(
        range(len(vectors)), np.argwhere(is_similar).tolist()
    )
    return [
        (vec_id, int(is_similar[vec_id].sum()) - 1, root, root == vec_id)
        for vec_id, root in component_roots.items()
    ]


@pytest.mark.parametrize("dimension, min_cosine", [(2, 0.999), (3, 0.99), (8, 0.9)])
def test_similar_pairs_are_compared_in_exactly_one_cell_and_distant_cells_are_pruned(
    dimension, min_cosine
):
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(1500, dimension)))
    home_cells, in_cell = assign_cells(
        vectors, fit_pivots(vectors, 60), math.sqrt(2 - 2 * min_cosine)
    )
    left, right = np.nonzero(
        (vectors @ vectors.T >= min_cosine) & (home_cells[:, None] != home_cells)
    )
    assert (
        len(left)
        and (in_cell[left, home_cells[right]] != in_cell[right, home_cells[left]]).all()
    )
    assert in_cell.sum(axis=1).mean() < 10


def test_chooses_many_pivots_for_clustered_vectors_and_few_for_scattered_vectors():
    rng = np.random.default_rng(2)
    scattered = rng.normal(size=(4096, 64))
    clustered = (
        rng.normal(size=(200, 64))[rng.integers(200, size=4096)] + 0.05 * scattered
    )
    assert (
        len(choose_pivots(l2_normalize(clustered), 1_000_000, 256, radius=0.2)) == 256
    )
    assert len(choose_pivots(l2_normalize(scattered), 50_000, 13, radius=0.45)) == 4


@pytest.mark.parametrize("split", [False, True])
def test_panels_yield_each_similar_pair_once_near_threshold(split):
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.normal(size=(2300, 64)))
    orthogonal = rng.normal(size=(2300, 64))
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    cosines = 0.9 + np.where(np.arange(2300) % 2, 1e-12, -1e-12)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    indices = np.arange(4600)
    panels = iter_similarity_panels(
        vectors, *(np.split(indices, 2) if split else (indices, None)), 0.9
    )
    pairs = [
        (left[i], right[j])
        for left, right, is_similar in panels
        for i, j in np.argwhere(is_similar)
    ]
    assert sorted(pairs) == [(i, i + 2300) for i in range(1, 2300, 2)]


@pytest.mark.parametrize("cell_rows, threshold", [(4096, "10m"), (40, "-1")])
def test_neighbor_counts_and_components_match_brute_force(spark, cell_rows, threshold):
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(400, 10))
    clustered = 1 + 0.3 * rng.normal(size=(300, 10))
    vectors = rng.permutation(
        np.vstack(
            [scattered, clustered, np.tile(clustered[0], (200, 1)), 3 * scattered[:20]]
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
        result_df = find_similar_vectors(
            embeddings_df, cell_rows=cell_rows, block_values=64 * cell_rows
        )
        assert_rows_equal(result_df, brute_force_duplicates(vectors, 0.9))


def test_handles_degenerate_vectors_and_duplicate_or_null_ids(spark):
    isolated_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    connected_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (20, None),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    result_df = find_similar_vectors(
        create_embeddings_df(
            spark,
            [
                *enumerate(isolated_vectors),
                *connected_rows,
                (None, [1.0, 1.0]),
                (None, None),
            ],
        )
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(isolated_vectors)), None]
    ]
    assert_rows_equal(
        result_df,
        [*expected, (20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(create_embeddings_df(spark, [])).collect() == []


def test_matches_brute_force_on_sample_data(spark):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_sample_rows("embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert_rows_equal(
        close_embeddings(spark, get_sample_data_dir("sf0.01")),
        brute_force_duplicates(vectors, 0.9),
    )
