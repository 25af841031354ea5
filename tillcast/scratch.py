"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources import storage

_scoped_scratch_dirs: ContextVar[list] = ContextVar("made_in_scope")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillcast-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lives until the application ends."""
    scratch_dir = storage.join(
        _get_checkpoint_dir(spark), f"tillcast-{label}-{uuid.uuid4().hex}"
    )
    filesystem, path = storage.resolve_hadoop_path(spark, scratch_dir)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    _scoped_scratch_dirs.get([]).append((filesystem, path))
    return filesystem.makeQualified(path).toString()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so that long-running streams do not accumulate them."""
    created_dirs = []
    token = _scoped_scratch_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for filesystem, path in created_dirs:
            filesystem.delete(path, True)
            filesystem.cancelDeleteOnExit(path)


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, using ``spark`` if given or else its own session.

    This truncates lineage, avoids re-evaluating side effects and random values, and gives the planner accurate size
    statistics, so that Spark broadcasts the table only if it is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    spark = spark or df.sparkSession
    scratch_dir = create_scratch_dir(spark, label)
    df.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the context so that multiple writes can reuse it. Spark recomputes any lost blocks."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
