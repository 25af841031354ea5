"""List, hash, read, copy and write individual files on the executors.

Spark's file sources skip empty files and certain names, load binary files fully into memory and generate their own
output file names. None of that suits raw file ingestion, so tasks stream bytes through Arrow's file systems (local,
HDFS, S3, GCS, Azure) while Spark distributes the files across the cluster. Every operation is safe for Spark to retry.
"""

import hashlib
import math
import os
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.operators.sizing import num_shuffle_partitions, max_partition_bytes
from tillcast.scratch import materialize
from tillcast.sources import storage

# Pickle this module by value, so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 4 << 20

_CHUNK_BYTES = 1 << 20
_PEEK_BYTES = 1 << 12
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_OPEN_COST_BYTES = 1 << 14
_REMOTE_THREADS = 16
_BATCH_BYTES = 4 << 20
_BYTES_PER_VALUE = 64
_PARTIAL_PREFIX = ".partial-"
# Non-data output from writers: success markers, checksums, partial files and staging directories.
_WRITER_ARTIFACT_PATTERN = re.compile(
    r"_SUCCESS|_temporary|\..*\.crc|\.partial-.*|\.spark-staging-.*"
)
# Skips an optional UTF-8 byte order mark and any empty lines, then captures the line and its terminator.
_FIRST_LINE_PATTERN = re.compile(rb"(?:\xef\xbb\xbf)?(?:\r?\n)*([^\n]*)(\n?)")
_LISTING_SCHEMA = "name string, size_bytes bigint, modified_ns bigint"


def _batch_by_size(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(
            _BYTES_PER_VALUE + (len(value) if isinstance(value, str) else 0)
            for value in row.values()
        )
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    yield batch


def map_rows(
    df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    schema: str,
    partition_by: Sequence[str],
    n_threads: int = 1,
    n_tasks: int | None = None,
) -> DataFrame:
    """Apply an I/O function to each row, using ``n_tasks`` tasks (default: one per core) of ``n_threads`` threads.

    Each task emits results in size-bounded batches. With one thread, the output of each ``func`` call is also
    streamed rather than buffered.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        with ThreadPoolExecutor(n_threads) as pool:
            chunk_results = (
                pool.map(lambda row: list(func(row)), chunk)
                for chunk in batched(rows, 2 * n_threads)
            )
            results = (
                chain.from_iterable(chunk_results) if n_threads > 1 else map(func, rows)
            )
            for output_rows in _batch_by_size(chain.from_iterable(results)):
                yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    n_tasks = n_tasks or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_tasks, *partition_by).mapInArrow(process_partition, schema)


def _num_tasks_for_size(spark: SparkSession, n_files: int, n_bytes: int | None) -> int:
    n_splits = math.ceil(
        (n_files * _OPEN_COST_BYTES + (n_bytes or 0)) / max_partition_bytes(spark)
    )
    return min(n_files, max(n_splits, spark.sparkContext.defaultParallelism)) or 1


def estimate_num_tasks(files: DataFrame, n_bytes: Column) -> int:
    """Estimate the task count: about one per input split and at least one per core, capped at the number of files."""
    return _num_tasks_for_size(
        files.sparkSession, *files.agg(F.count("*"), F.sum(n_bytes)).first()
    )


@dataclass(frozen=True)
class Folder:
    """A directory handle for use on the executors. File names are relative to the directory."""

    uri: str

    @property
    def threads(self) -> int:
        """The number of I/O threads per task. Remote storage has high latency, so it is accessed concurrently."""
        return 1 if self.uri.startswith("file:") else _REMOTE_THREADS

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = self.uri.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), rest
        return fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
        )

    def _locate(self, name: str) -> tuple[fs.FileSystem, str]:
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} points outside {self.uri}.")
        filesystem, base_path = self._opened
        return filesystem, f"{base_path}/{name}".rstrip("/")

    def entries(self, subfolder: str) -> Iterator[dict]:
        """Yield the direct children of ``subfolder``, or nothing if it does not exist. Directories have a null size."""
        filesystem, path = self._locate(subfolder)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        for name, size, mtime_ns in (
            _list_local_entries(path)
            if is_local
            else _list_remote_entries(filesystem, path)
        ):
            if not _WRITER_ARTIFACT_PATTERN.fullmatch(name):
                yield {
                    "name": f"{subfolder}/{name}".lstrip("/"),
                    "size_bytes": size,
                    "modified_ns": mtime_ns,
                }

    def stamp(self, name: str) -> tuple[int, int | None] | None:
        """Return a file's size and modification time, or None if the file does not exist."""
        filesystem, path = self._locate(name)
        file_info = filesystem.get_file_info(path)
        return (file_info.size, file_info.mtime_ns) if file_info.is_file else None

    def chunks(self, name: str, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[bytes]:
        filesystem, path = self._locate(name)
        with filesystem.open_input_stream(path, compression=None) as stream:
            while chunk := stream.read(chunk_bytes):
                yield chunk

    def read_range(self, name: str, offset: int, n_bytes: int) -> bytes:
        filesystem, path = self._locate(name)
        with filesystem.open_input_file(path) as file:
            return file.read_at(n_bytes, offset)

    def write(self, name: str, chunks: Iterable[bytes]) -> None:
        """Write to a hidden temporary file and then rename it, so that readers never see a partial file."""
        filesystem, path = self._locate(name)
        parent = path.rpartition("/")[0]
        temp_path = f"{parent}/{_PARTIAL_PREFIX}{uuid.uuid4().hex}"
        filesystem.create_dir(parent)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        filesystem.move(temp_path, path)

    def first_line(self, name: str) -> tuple[str | None, int]:
        """Return the first non-empty line (or None) and the offset of the byte after it."""
        n_bytes = _PEEK_BYTES
        while True:
            head = self.read_range(name, 0, n_bytes)
            match = _FIRST_LINE_PATTERN.match(head)
            if match[2] or len(head) < n_bytes:
                return (
                    match[1].removesuffix(b"\r").decode(errors="replace") or None,
                    match.end(),
                )
            n_bytes *= 4

    def lines_from(self, name: str, start: int, n_bytes: int) -> str:
        """Read the complete lines that begin within a byte range. ``start`` must be greater than zero."""
        filesystem, path = self._locate(name)
        with filesystem.open_input_file(path) as file:
            file.seek(start - 1)
            parts = [file.read(n_bytes + 1).partition(b"\n")[2]]
            while parts[-1] and not parts[-1].endswith(b"\n"):
                parts.append(b"".join(file.read(_PEEK_BYTES).partition(b"\n")[:2]))
        return b"".join(parts).decode(errors="replace")


def _list_local_entries(path: str) -> Iterator[tuple]:
    with suppress(FileNotFoundError, NotADirectoryError), os.scandir(path) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                stat = entry.stat()
                yield (
                    (entry.name, None, None)
                    if entry.is_dir()
                    else (entry.name, stat.st_size, stat.st_mtime_ns)
                )


def _list_remote_entries(filesystem: fs.FileSystem, path: str) -> Iterator[tuple]:
    for entry in filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        yield (
            (entry.base_name, entry.size, entry.mtime_ns)
            if entry.is_file
            else (entry.base_name, None, None)
        )


def open_folder(spark: SparkSession, path: str) -> Folder:
    """Return a serializable handle to the directory at ``path``."""
    return Folder(storage.qualify_path(spark, path))


def list_files(
    spark: SparkSession, root: str, subfolders: Sequence[str] = ("",)
) -> DataFrame:
    """Recursively list files in ``subfolders`` as ``name`` (relative to ``root``), ``size_bytes`` and ``modified_ns``.

    Only writer artifacts are skipped. Directories are repartitioned across tasks at each level of the tree.
    """
    folder = open_folder(spark, root)
    size = F.col("size_bytes")
    pending_dirs = spark.range(1).select(
        F.explode(F.lit(list(subfolders)).cast("array<string>")).alias("name")
    )
    levels, n_pending = [], len(subfolders)
    while n_pending or not levels:
        n_tasks = _num_tasks_for_size(spark, n_pending, 0)
        listing = map_rows(
            pending_dirs,
            lambda row: folder.entries(row["name"]),
            _LISTING_SCHEMA,
            ["name"],
            folder.threads,
            n_tasks,
        )
        levels.append(materialize(listing, "listing"))
        pending_dirs = levels[-1].where(size.isNull())
        n_pending = pending_dirs.count()
    return reduce(DataFrame.union, levels).where(size.isNotNull())


def describe_files(previous_metadata: DataFrame, root: str, n_tasks: int) -> DataFrame:
    """Return ``size_bytes``, ``modified_ns`` and ``md5`` for each ``name``, all null if the file does not exist.

    ``previous_metadata`` has the same columns from an earlier scan, or nulls. Files with an unchanged size and
    modification time are not read again.
    """
    folder = open_folder(previous_metadata.sparkSession, root)

    def describe_file(row: dict) -> list[dict]:
        if not (stat := folder.stamp(row["name"])):
            return [{"name": row["name"]}]
        if row["modified_ns"] is not None and stat == (
            row["size_bytes"],
            row["modified_ns"],
        ):
            return [row]
        digest = hashlib.md5(usedforsecurity=False)
        size = 0
        for chunk in folder.chunks(row["name"]):
            digest.update(chunk)
            size += len(chunk)
        return [
            {
                "name": row["name"],
                "size_bytes": size,
                "modified_ns": stat[1],
                "md5": digest.hexdigest(),
            }
        ]

    return map_rows(
        previous_metadata,
        describe_file,
        f"{_LISTING_SCHEMA}, md5 string",
        ["name"],
        folder.threads,
        n_tasks,
    )


def read_first_lines(listing: DataFrame, root: str) -> DataFrame:
    """Add each file's first non-empty ``line`` (or null) and the ``body_start`` offset after it to a file listing."""
    folder = open_folder(listing.sparkSession, root)

    def read_first_line(row: dict) -> list[dict]:
        line, body_start = folder.first_line(row["name"])
        return [{**row, "line": line, "body_start": body_start}]

    schema = f"{_LISTING_SCHEMA}, line string, body_start bigint"
    return map_rows(
        listing,
        read_first_line,
        schema,
        ["name"],
        folder.threads,
        estimate_num_tasks(listing, F.lit(0)),
    )


def read_bodies(
    first_lines: DataFrame, root: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``name`` and ``line`` from ``read_first_lines`` with the remaining ``text``, in line-aligned blocks.

    Files of all sizes use the same code path. Larger files just have more blocks, which are distributed across tasks.
    """
    folder = open_folder(first_lines.sparkSession, root)
    size = F.col("size_bytes")
    offsets = F.explode(F.sequence("body_start", size - 1, F.lit(block_bytes)))
    blocks = first_lines.where(F.col("body_start") < size).withColumn("start", offsets)
    blocks = blocks.select(
        "name",
        "line",
        "start",
        F.least(size - F.col("start"), F.lit(block_bytes)).alias("n_bytes"),
    )

    def read_block(row: dict) -> list[dict]:
        return [
            {
                **row,
                "text": folder.lines_from(row["name"], row["start"], row["n_bytes"]),
            }
        ]

    n_tasks = estimate_num_tasks(blocks, F.col("n_bytes"))
    return map_rows(
        blocks,
        read_block,
        "name string, line string, text string",
        ["name", "start"],
        folder.threads,
        n_tasks,
    )


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """Return the ``name`` and UTF-8 ``content`` of each file in a ``list_files`` result."""
    folder = open_folder(listing.sparkSession, root)

    def read_file(row: dict) -> list[dict]:
        return [
            {
                **row,
                "content": b"".join(folder.chunks(row["name"])).decode(
                    errors="replace"
                ),
            }
        ]

    n_tasks = estimate_num_tasks(listing, F.col("size_bytes"))
    return map_rows(
        listing,
        read_file,
        "name string, content string",
        ["name"],
        folder.threads,
        n_tasks,
    )


def copy_files(copy_plan: DataFrame, source_root: str, target_root: str) -> DataFrame:
    """Copy each ``source`` file, of about ``size_bytes``, to ``target``. Return ``target`` and its ``modified_ns``."""
    source, target = (
        open_folder(copy_plan.sparkSession, root) for root in (source_root, target_root)
    )

    def copy_file(row: dict) -> list[dict]:
        target.write(row["target"], source.chunks(row["source"]))
        return [
            {"target": row["target"], "modified_ns": target.stamp(row["target"])[1]}
        ]

    n_threads = max(source.threads, target.threads)
    n_tasks = estimate_num_tasks(copy_plan, F.col("size_bytes"))
    return materialize(
        map_rows(
            copy_plan,
            copy_file,
            "target string, modified_ns bigint",
            ["target"],
            n_threads,
            n_tasks,
        ),
        "copies",
    )


def _write_each(
    files: DataFrame, root: str, handled_errors: tuple[type[Exception], ...]
) -> DataFrame:
    folder = open_folder(files.sparkSession, root)

    def write_file(row: dict) -> list[dict]:
        try:
            folder.write(row["name"], [row["content"].encode()])
        except handled_errors as exc:
            return [
                {
                    "name": row["name"],
                    "error": os.strerror(exc.errno) if exc.errno else str(exc),
                }
            ]
        return []

    n_tasks = num_shuffle_partitions(
        files, at_least=files.sparkSession.sparkContext.defaultParallelism
    )
    contents = files.select("name", "content")
    return map_rows(
        contents,
        write_file,
        "name string, error string",
        ["name"],
        folder.threads,
        n_tasks,
    )


def write_files(files: DataFrame, root: str) -> None:
    """Write each ``content`` as UTF-8 to the file ``name``."""
    _write_each(files, root, ()).count()


def try_write_files(files: DataFrame, root: str) -> DataFrame:
    """Like ``write_files``, but continue after I/O errors. Return the ``name`` and ``error`` of each failed write."""
    return materialize(_write_each(files, root, (OSError,)), "failed-writes")
