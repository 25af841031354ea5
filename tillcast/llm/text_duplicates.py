"""Near-duplicate detection with MinHash LSH candidates, odd sketch filtering and exact Jaccard verification.

1. Compute a signature for each text in one pass. Texts with identical shingle sets collapse to one representative.
2. Compare the bitmaps of representatives that share an LSH band to build candidate clusters.
3. Shuffle only the texts in those clusters, and keep only the edges verified on their full shingle sets.

Buckets and clusters of any size are processed in bounded tiles, and no stage materializes all candidate pairs.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import (
    Batches,
    Columns,
    lengths_to_offsets,
    bytes_of,
    map_arrow_batches,
    concat_ranges,
    slice_batches,
    to_binary_array,
)
from tillcast.llm.corpus import select_id_and_text
from tillcast.llm.link_graph import compute_components
from tillcast.llm.odd_sketches import Sketcher
from tillcast.llm.tiles import MatchFn, find_spanning_edges
from tillcast.llm.words import WHITESPACE_SPLIT_TABLE, Words
from tillcast.operators.salting import salted_join
from tillcast.scratch import materialize

# When sizing blocks, this many bytes of text count as one additional member.
_BYTES_PER_MEMBER = 2048


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text and the per-text offsets."""
    hashes, offsets = Words.split(texts, WHITESPACE_SPLIT_TABLE).shingles(shingle_size)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def _compute_signatures(
    texts: DataFrame, shingle_size: int, sketcher: Sketcher
) -> DataFrame:
    def sketch_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            hashes, offsets = build_shingle_sets(batch["text"], shingle_size)
            bands, bitmaps = sketcher.sketch(hashes, offsets)
            row_offsets = np.arange(len(offsets))
            yield {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    hashlib.sha256(hashes[start:end]).digest()[:16]
                    for start, end in pairwise(offsets.tolist())
                ],
                "bands": pa.ListArray.from_arrays(
                    row_offsets * bands.shape[1], bands.ravel()
                ),
                "bitmap": to_binary_array(
                    bitmaps.ravel(), row_offsets * bitmaps.shape[1]
                ),
            }

    return map_arrow_batches(
        texts,
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, bands array<long>, bitmap binary",
    )


def _candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of each LSH bucket that has more than one, deduplicating buckets with identical members."""
    banded = representatives.select("id", F.explode("bands").alias("group"))
    buckets = banded.groupBy("group").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("members")
    )
    unique_buckets = (
        buckets.filter("size > 1")
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
    )
    members = salted_join(
        banded,
        materialize(unique_buckets.select("group"), "buckets"),
        ["group"],
        deal_by=["id"],
    )
    return members.join(representatives.select("id", "bitmap"), "id").withColumn(
        "weight", F.lit(1)
    )


def _bitmap_matcher(tile: pa.RecordBatch, sketcher: Sketcher) -> MatchFn:
    bitmaps = bytes_of(tile["bitmap"])[0].view(np.uint64).reshape(len(tile), -1)
    threshold = sketcher.least_estimate
    return lambda row, candidates: candidates[
        sketcher.estimate(bitmaps[row], bitmaps[candidates]) >= threshold
    ]


def _exact_jaccard_matcher(
    tile: pa.RecordBatch, sketcher: Sketcher, shingle_size: int, percent: int
) -> MatchFn:
    prefilter = _bitmap_matcher(tile, sketcher)
    hashes, offsets = build_shingle_sets(tile["text"], shingle_size)
    unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    sizes = np.diff(offsets)
    last_seen_row = np.full(len(unique_hashes), -1, np.int32)

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = prefilter(row, candidates)
        last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == row
        )
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            100 * n_shared >= percent * (sizes[row] + sizes[candidates] - n_shared)
        ]

    return find_matches


def _duplicate_components(
    texts: DataFrame,
    representatives: DataFrame,
    sketcher: Sketcher,
    shingle_size: int,
    percent: int,
    block_rows: int,
) -> DataFrame:
    """Return each representative ``node`` that is connected to a smaller id, with its ``component``."""
    buckets = materialize(_candidate_buckets(representatives), "bucket-members")
    candidate_edges = find_spanning_edges(
        buckets, block_rows, lambda tile: _bitmap_matcher(tile, sketcher)
    )
    clusters = compute_components(candidate_edges)

    cluster_nodes = clusters.select(
        F.col("component").alias("group"),
        F.explode(F.array("node", "component")).alias("id"),
    )
    members = (
        cluster_nodes.distinct()
        .join(representatives.select("id", "bitmap"), "id")
        .join(texts.toDF("id", "text"), "id")
    )
    weight = 1 + F.octet_length("text") / _BYTES_PER_MEMBER
    members = materialize(
        members.distinct().withColumn("weight", weight), "cluster-members"
    )
    verified_edges = find_spanning_edges(
        members,
        block_rows,
        lambda tile: _exact_jaccard_matcher(tile, sketcher, shingle_size, percent),
    )
    return compute_components(verified_edges)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_rows: int = 4096,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, a ``kept`` flag and ``n_rows``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words is a
    single shingle. Two documents match if the Jaccard similarity of their shingle sets is at least ``percent`` percent.
    Each connected component is identified by its smallest id, which is the document kept. Every match is verified on
    the full sets of 64-bit shingle hashes; see ``Sketcher`` for the false negative rate. A task compares at most two
    blocks of about ``block_rows`` documents at a time.

    Null, empty and blank texts have no shingles and never match. Rows with the same id produce one row, with the
    largest shingle count and smallest component id among their texts. Rows with a null id never match and produce a
    single row marked as kept. Empty input gives empty output. Other columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent.")
    texts = select_id_and_text(documents)
    sketcher = Sketcher(percent / 100)
    can_match = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    signatures = _compute_signatures(texts, shingle_words, sketcher).withColumn(
        "digest", F.when(can_match, F.col("digest"))
    )
    signatures = materialize(signatures, "signatures")
    sketch_aggs = (F.any_value(name).alias(name) for name in ("bands", "bitmap"))
    representatives = (
        signatures.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), *sketch_aggs)
    )
    representatives = materialize(representatives, "distinct-sets")

    components = _duplicate_components(
        texts, representatives, sketcher, shingle_words, percent, block_rows
    )
    with_components = representatives.join(
        components, F.col("id") == F.col("node"), "left"
    )
    digest_components = materialize(
        with_components.select(
            "digest", F.coalesce("component", "id").alias("component")
        ),
        "set-classes",
    )
    doc_digests = signatures.select("doc_id", "n_shingles", "digest")
    by_doc_id = salted_join(
        doc_digests, digest_components, ["digest"], "left", deal_by=["doc_id"]
    ).groupBy("doc_id")
    component = F.coalesce(F.min("component"), "doc_id")
    return by_doc_id.agg(
        F.max("n_shingles").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.count("*").alias("n_rows"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``find_near_duplicates``.

    If several rows share a kept id, the one whose text sorts last is retained. All rows with a null id are retained.
    """
    assignments = find_near_duplicates(documents, shingle_words, percent)
    duplicates = assignments.filter(
        "doc_id IS NOT NULL AND (NOT kept OR n_rows > 1)"
    ).select("doc_id", "kept")
    duplicates = materialize(duplicates, "surplus-documents")
    unique_docs = documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    repeated_ids = duplicates.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_rows = documents.join(
        repeated_ids, documents["doc_id"] == repeated_ids["doc_id"], "left_semi"
    )
    deduplicated = repeated_rows.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.struct("text")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
