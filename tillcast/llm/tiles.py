"""Pairwise comparison within arbitrarily large groups, using tasks of bounded size.

Each group is hash-partitioned into blocks according to its total weight, and a tile is a pair of those blocks. Pairs
are only compared inside a task, and each tile emits at most one row per member.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import Batches, Columns, groups, map_arrow_batches
from tillcast.operators.salting import salted_join
from tillcast.operators.sizing import num_shuffle_partitions
from tillcast.scratch import materialize

# Takes a row index and candidate row indices within a tile, and returns the candidates that match the row.
MatchFn = Callable[[int, np.ndarray], np.ndarray]

_TILES_PER_BATCH = 256
_MEMBERS_PER_ANCHOR = 16


def _block_count(weight: Column, block_weight: int) -> Column:
    return F.ceil(F.sum(weight) / block_weight)


def _apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    def process_partition(batches: Batches) -> Iterator[Columns]:
        for results in batched(map(func, groups(batches, keys)), _TILES_PER_BATCH):
            yield {
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            }

    return map_arrow_batches(
        df.repartition(num_shuffle_partitions(df), *keys).sortWithinPartitions(
            *keys, "id"
        ),
        process_partition,
        schema,
    )


def map_tiles(
    members: DataFrame,
    block_weight: int,
    compare: Callable[[pa.RecordBatch, np.ndarray, np.ndarray | None], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to tiles that cover, exactly once, each pair in a ``group`` with at least one ``is_home`` member.

    ``members`` must also have an ``id`` and a positive ``weight``. ``compare`` receives a tile and the row indices of
    its two blocks; the second is None when a block is compared with itself.
    """
    is_home = F.col("is_home")
    weight = F.col("weight")
    block_counts = members.groupBy("group").agg(
        _block_count(F.when(is_home, weight).otherwise(0), block_weight).alias(
            "n_home"
        ),
        _block_count(F.when(is_home, 0).otherwise(weight), block_weight).alias(
            "n_guest"
        ),
    )
    with_counts = salted_join(
        members,
        materialize(block_counts.filter("n_home > 0"), "tile-counts"),
        ["group"],
        deal_by=["id"],
    )
    n_home = F.col("n_home")
    n_guest = F.col("n_guest")
    id_hash = F.xxhash64("id")
    with_blocks = with_counts.withColumn(
        "block",
        F.when(is_home, F.pmod(id_hash, n_home)).otherwise(
            n_home + F.pmod(id_hash, n_guest)
        ),
    )
    partners = F.sequence(
        F.lit(0), F.when(is_home, n_home + n_guest).otherwise(n_home) - 1
    )
    paired = with_blocks.withColumn("partner", F.explode(partners))
    tiled = paired.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )

    def process_tile(tile: pa.RecordBatch) -> Columns:
        block = tile["block"].to_numpy()
        partner = tile["partner"].to_numpy()
        right_rows = None if block[0] == partner[0] else np.flatnonzero(block > partner)
        return compare(tile, np.flatnonzero(block <= partner), right_rows)

    return _apply_per_group(tiled, ["group", "low", "high"], process_tile, schema)


def union_roots(roots: np.ndarray, row: int, matches: np.ndarray) -> None:
    """Merge the components of ``row`` and ``matches`` in place, labeling them with their smallest root."""
    merged_roots = np.append(roots[matches], roots[row])
    roots[np.isin(roots, merged_roots)] = merged_roots.min()


def union_matching_rows(
    roots: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray | None,
    match_fn: MatchFn,
) -> None:
    """Union the matching rows across two blocks, or within one. Pairs that already share a root are skipped."""
    for i, row in enumerate(left_rows):
        candidates = left_rows[i + 1 :] if right_rows is None else right_rows
        candidates = candidates[roots[candidates] != roots[row]]
        if len(candidates) and len(matches := match_fn(row, candidates)):
            union_roots(roots, row, matches)


def _link_within_blocks(
    members: DataFrame,
    block_weight: int,
    make_matcher: Callable[[pa.RecordBatch], MatchFn],
) -> DataFrame:
    """Find components within each block. Sampled anchors are replicated to all blocks of a large group to connect them.

    A member ``is_settled`` if it is connected to the largest component of anchors, which is the same in every block.
    """
    required_blocks = _block_count(F.col("weight"), block_weight)
    block_counts = members.groupBy("group").agg(
        required_blocks.alias("n"), F.min("id").alias("first")
    )
    with_counts = salted_join(
        members,
        materialize(block_counts.filter("n > 1"), "large-groups"),
        ["group"],
        "left",
        deal_by=["id"],
    )
    is_split = F.col("n").isNotNull()
    n_blocks = F.coalesce("n", F.lit(1))
    is_sampled = F.pmod(F.xxhash64("id", "group"), n_blocks * _MEMBERS_PER_ANCHOR) == 0
    with_anchors = with_counts.withColumn(
        "is_anchor", is_split & (is_sampled | (F.col("id") == F.col("first")))
    )
    assigned_block = F.array(F.pmod(F.xxhash64("id"), n_blocks))
    blocks = F.when(F.col("is_anchor"), F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        assigned_block
    )

    def process_block(block: pa.RecordBatch) -> Columns:
        ids = block["id"].to_numpy()
        match_fn = make_matcher(block)
        roots = ids.copy()
        anchors = np.flatnonzero(block["is_anchor"].to_numpy(zero_copy_only=False))
        main_anchor = 0
        if len(anchors):
            union_matching_rows(roots, anchors, None, match_fn)
            _, first_indices, counts = np.unique(
                roots[anchors], return_index=True, return_counts=True
            )
            main_anchor = anchors[first_indices[counts.argmax()]]
        union_matching_rows(roots, np.arange(len(ids)), None, match_fn)
        flags = {
            "is_split": np.full(len(ids), len(anchors) > 0),
            "is_settled": roots == roots[main_anchor],
        }
        return {
            "group": block["group"].to_numpy().copy(),
            "id": ids.copy(),
            "root": roots,
            **flags,
        }

    schema = "group long, id long, root long, is_split boolean, is_settled boolean"
    return _apply_per_group(
        with_anchors.withColumn("block", F.explode(blocks)),
        ["group", "block"],
        process_block,
        schema,
    )


def find_spanning_edges(
    members: DataFrame,
    block_weight: int,
    make_matcher: Callable[[pa.RecordBatch], MatchFn],
) -> DataFrame:
    """Return ``id`` to ``root`` edges with the same connected components as all matching pairs within each ``group``.

    Blocks are first processed independently, then only unsettled members are compared with the rest of their group.
    A very large group of near-duplicates therefore takes linear work without losing any connectivity.
    """
    block_results = materialize(
        _link_within_blocks(members, block_weight, make_matcher).filter(
            "is_split OR id != root"
        ),
        "block-links",
    )
    edges = block_results.select("id", "root")
    if block_results.filter("is_split AND NOT is_settled").isEmpty():
        return edges

    def compare_blocks(
        tile: pa.RecordBatch, left_rows: np.ndarray, right_rows: np.ndarray | None
    ) -> Columns:
        old_roots = tile["root"].to_numpy()
        roots = old_roots.copy()
        union_matching_rows(roots, left_rows, right_rows, make_matcher(tile))
        return {"id": old_roots[roots != old_roots], "root": roots[roots != old_roots]}

    by_member = block_results.filter("is_split").groupBy("group", "id")
    member_status = by_member.agg(
        F.min("root").alias("root"), (~F.max("is_settled")).alias("is_home")
    )
    split_members = materialize(
        members.join(member_status, ["group", "id"]), "split-groups"
    )
    return edges.union(
        materialize(
            map_tiles(
                split_members, block_weight, compare_blocks, "id long, root long"
            ),
            "tile-links",
        )
    )
