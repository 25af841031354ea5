"""Executor-side helpers for slicing and regrouping Arrow batches and for indexing ragged arrays."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, object]


def map_arrow_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It yields mappings of column name to array or list, cast to ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [pa.array(columns[field.name], field.type) for field in arrow_schema],
                schema=arrow_schema,
            )

    return df.mapInArrow(map_partition, schema)


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy use separate allocators and cannot reuse each other's memory."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def compress_arrays(**arrays: np.ndarray) -> bytes:
    """Serialize named arrays into a single zstd-compressed Arrow IPC stream."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(arr)], arr)
            for name, arr in arrays.items()
        }
    )
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(
        sink := pa.BufferOutputStream(), batch.schema, options=options
    ) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def decompress_arrays(payload: bytes, *names: str) -> list[np.ndarray]:
    """Deserialize only the named arrays from the output of ``compress_arrays``."""
    field_indices = [
        pa.ipc.open_stream(payload).schema.get_field_index(name) for name in names
    ]
    options = pa.ipc.IpcReadOptions(use_threads=False, included_fields=field_indices)
    batch = pa.ipc.open_stream(payload, options=options).read_next_batch()
    return [batch[name].values.to_numpy() for name in names]


def batch_to_columns(batch: pa.RecordBatch) -> Columns:
    """Convert a batch to a mapping of column name to array."""
    return dict(zip(batch.column_names, batch.columns, strict=True))


def slice_batches(
    batches: Batches, column: str, target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds about ``target_bytes`` of a string column. Values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_numpy()
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // target_bytes)
        ):
            yield batch.slice(start, end - start)


def _iter_key_runs(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        columns = [batch.column(key).to_numpy() for key in keys]
        for start, end in pairwise(
            np.unique(np.concatenate([find_run_offsets(column) for column in columns]))
        ):
            yield tuple(column[start] for column in columns), batch.slice(
                start, end - start
            )


def groups(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of consecutive rows with equal integer ``keys``. The caller must bound the run size."""
    for _, runs in groupby(_iter_key_runs(batches, keys), key=itemgetter(0)):
        parts = [part for _, part in runs]
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the number of values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a ragged array as a binary array with one value per row, without copying the data."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )
