"""Connected components over the edges emitted by tiles, resolved locally within each task where possible."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tillcast.llm.batches import Batches, Columns, map_arrow_batches
from tillcast.operators.components import connected_components
from tillcast.scratch import materialize


def union_edges(roots: np.ndarray, edges: np.ndarray) -> None:
    """Merge a 2 x N array of edges into the union-find ``roots`` in place. A root is its component's smallest index."""
    edge_roots = roots[edges]
    while (edge_roots := edge_roots[:, edge_roots[0] != edge_roots[1]]).size:
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
        edge_roots = roots[edge_roots]


def find_local_components(edges: np.ndarray) -> Columns:
    """Map each non-root ``node`` in a 2 x N array of edges to its ``component``, the smallest id connected to it."""
    nodes, edge_indices = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    union_edges(parents, edge_indices)
    has_parent = parents != np.arange(len(nodes))
    return {"node": nodes[has_parent], "component": nodes[parents[has_parent]]}


def compute_components(edges: DataFrame, edges_per_task: int = 1_000_000) -> DataFrame:
    """Compute the ``connected_components`` of materialized edges from ``id`` to ``root``.

    Each task first contracts its edges into star graphs, in chunks of bounded size. This reduces the number of shuffle
    rounds, and avoids them entirely if all edges fit in a single task.
    """

    def contract_edges(batches: Batches) -> Iterator[Columns]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(np.stack((batch["id"], batch["root"])))
            n_buffered += len(batch)
            if n_buffered > edges_per_task:
                yield find_local_components(np.hstack(buffer))
                buffer, n_buffered = [], 0
        if buffer:
            yield find_local_components(np.hstack(buffer))

    edges = edges.filter("id != root").select("id", "root")
    n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    star_edges = map_arrow_batches(
        edges.coalesce(n_tasks), contract_edges, "node long, component long"
    )
    return (
        materialize(star_edges, "components")
        if n_tasks == 1
        else connected_components(star_edges, "node", "component")
    )
