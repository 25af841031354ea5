"""Read and write a tokenized corpus as Simple-8b files, with file I/O done on the executors.

A corpus directory contains ``part-NNNNNN.s8b`` files in document order and ``index``, a Parquet table with each frame's
location and the number of token ids preceding it. The index is written last, so its presence marks the corpus as
complete. Each file is a sequence of frames, and documents never span frames. The frame layout is little-endian:

    header    "S8B1", bytes per escape (u32), and the document, token id, word and escape counts (u64 each)
    documents document ids (i64), then token counts (i64)
    blocks    word and escape offsets for the start of each block and the end of the last (two u32 each)
    words     Simple-8b words (u64), then the escapes
    trailer   a null flag for each document id (u8), then the CRC-32 of all preceding bytes (u32)
"""

import math
import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import simple8b
from tillcast.llm.batches import (
    Batches,
    Columns,
    lengths_to_offsets,
    map_arrow_batches,
    slice_batches,
    to_binary_array,
)
from tillcast.llm.corpus import select_id_and_text
from tillcast.llm.tokenizing import broadcast_tokenizer
from tillcast.operators.numbering import with_running_total
from tillcast.operators.sizing import num_shuffle_partitions, max_partition_bytes
from tillcast.scratch import materialize
from tillcast.sources import storage
from tillcast.sources.files import open_folder

_MAGIC = b"S8B1"
_HEADER_FORMAT = "<4sI4Q"
_CHECKSUM_BYTES = 4
_FRAME_INDEX_SCHEMA = "frame long, file string, offset long, n_bytes long, n_documents long, n_tokens long"


def _checksum(body: bytes | memoryview) -> bytes:
    return zlib.crc32(body).to_bytes(_CHECKSUM_BYTES, "little")


def pack_frame(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray
) -> bytes:
    """Serialize documents into a frame. ``doc_offsets`` delimits each document's slice of ``token_ids``."""
    packed = simple8b.encode(token_ids)
    counts = len(doc_ids), packed.n_ids, len(packed.words), len(packed.escapes)
    doc_metadata = np.concatenate(
        (doc_ids.fill_null(0).to_numpy(), np.diff(doc_offsets))
    ).astype("<i8")
    arrays = (
        doc_metadata,
        packed.offsets,
        packed.words,
        packed.escapes,
        doc_ids.is_null().to_numpy(zero_copy_only=False),
    )
    header = struct.pack(_HEADER_FORMAT, _MAGIC, packed.escapes.itemsize, *counts)
    body = b"".join([header, *(array.tobytes() for array in arrays)])
    return body + _checksum(body)


def unpack_frame(frame: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialize a frame into document ids, token ids and offsets. Raises ``ValueError`` if truncated or corrupt."""
    body = memoryview(frame)[:-_CHECKSUM_BYTES]
    checksum = frame[-_CHECKSUM_BYTES:]
    if not frame.startswith(_MAGIC) or _checksum(body) != checksum:
        raise ValueError("A frame of token ids is damaged.")
    _, escape_bytes, n_documents, n_ids, n_words, n_escapes = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    n_offsets = 2 * (math.ceil(n_ids / simple8b.IDS_PER_BLOCK) + 1)
    layout = [("<i8", n_documents)] * 2 + [
        ("<u4", n_offsets),
        ("<u8", n_words),
        (f"<u{escape_bytes}", n_escapes),
    ]
    arrays = []
    position = struct.calcsize(_HEADER_FORMAT)
    for dtype, count in [*layout, ("?", n_documents)]:
        arrays.append(np.frombuffer(body, dtype, count, position))
        position += arrays[-1].nbytes
    doc_ids, lengths, block_offsets, words, escapes, is_null = arrays
    token_ids = simple8b.decode(
        simple8b.PackedIds(n_ids, block_offsets.reshape(-1, 2), words, escapes)
    )
    return pa.array(doc_ids, mask=is_null), token_ids, lengths_to_offsets(lengths)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    frame_text_bytes: int = 4 << 20,
) -> None:
    """Tokenize each ``text`` without truncation, append ``eos_id``, and write a new corpus sorted by ``doc_id``.

    A null or empty text produces only ``eos_id``. Every row is written: null ids sort first, and ties are broken by a
    hash of the text. Empty input produces a corpus with no part files. Other columns are ignored.

    Task retries are idempotent (same bytes, same file name), and a file becomes visible only once fully written.
    Raises ``FileExistsError`` if ``path`` already contains a corpus.
    """
    spark = documents.sparkSession
    index_path = storage.join(path, "index")
    if storage.exists(spark, index_path):
        raise FileExistsError(f"{path} already holds a tokenized corpus.")
    folder = open_folder(spark, path)
    get_encoder = broadcast_tokenizer(spark, tokenizer_file)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        frame_stats = []

        def generate_frames() -> Iterator[bytes]:
            for batch in slice_batches(batches, "text", frame_text_bytes):
                token_ids, doc_offsets = get_encoder().encode(batch["text"], eos_id)
                frame = pack_frame(batch["doc_id"], token_ids, doc_offsets)
                frame_stats.append((len(frame), len(batch), len(token_ids)))
                yield frame

        file_name = f"part-{partition_id:06d}.s8b"
        frames = generate_frames()
        if first_frame := next(frames, None):
            folder.write(file_name, chain([first_frame], frames))
            n_bytes, n_documents, n_tokens = np.array(frame_stats).T
            locations = {
                "frame": (partition_id << 32) + np.arange(len(frame_stats)),
                "offset": lengths_to_offsets(n_bytes)[:-1],
            }
            counts = {
                "n_bytes": n_bytes,
                "n_documents": n_documents,
                "n_tokens": n_tokens,
            }
            yield {"file": [file_name] * len(frame_stats), **locations, **counts}

    texts = select_id_and_text(documents).withColumn("tie", F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange(
        num_shuffle_partitions(texts), "doc_id", "tie"
    ).sortWithinPartitions("doc_id", "tie")
    frame_index = materialize(
        map_arrow_batches(sorted_texts, write_partition, _FRAME_INDEX_SCHEMA),
        "token-frames",
    )
    with_totals = with_running_total(frame_index, "so_far", "n_tokens", "frame")
    start = (F.col("so_far") - F.col("n_tokens")).cast("long")
    with_totals.select(*frame_index.columns, start.alias("start")).write.parquet(
        index_path
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is a binary column of little-endian uint32 values. Frames are distributed across tasks regardless of
    which file they belong to.
    """
    folder = open_folder(spark, path)
    index = spark.read.schema(f"{_FRAME_INDEX_SCHEMA}, start long").parquet(
        storage.join(path, "index")
    )
    n_bytes = index.agg(F.sum("n_bytes")).first()[0] or 0
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_bytes / max_partition_bytes(spark)),
    )

    def read_frames(batches: Batches) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            doc_ids, token_ids, doc_offsets = unpack_frame(
                folder.read_range(entry["file"], entry["offset"], entry["n_bytes"])
            )
            positions = {
                "start": entry["start"] + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
            }
            yield {
                "doc_id": doc_ids,
                **positions,
                "token_ids": to_binary_array(token_ids, doc_offsets),
            }

    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return map_arrow_batches(index.repartition(n_tasks, "frame"), read_frames, schema)
