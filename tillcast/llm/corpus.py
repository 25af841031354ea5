"""Shared helpers for reading corpus tables, building join keys and sampling rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources import storage

_REPARTITION_BYTES_RANGE = range(1 << 20, 128 << 20)
_SAMPLE_HASH_RANGE = 1 << 62


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``{name}.parquet``. A single file that Spark would read in one task is repartitioned across all cores."""
    location = storage.join(directory, f"{name}.parquet")
    df = spark.read.parquet(location)
    filesystem, path = storage.resolve_hadoop_path(spark, location)
    status = filesystem.getFileStatus(path)
    if status.isFile() and status.getLen() in _REPARTITION_BYTES_RANGE:
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def null_to_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, so other columns cannot collide with an operator's columns."""
    return documents.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )


def document_join_key(documents: DataFrame) -> Column:
    """Build a join key that distinguishes documents with null or duplicate ids. Only exact duplicates share a key."""
    return F.struct(
        documents["doc_id"].alias("doc_id"),
        F.xxhash64(documents["text"]).alias("text_hash"),
    )


def sample_by_hash(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Return up to ``size`` rows with the smallest hash of ``keys``, independent of partitioning.

    Rows are first filtered by a hash threshold, so the data gathered in a single task does not grow with the input.
    """
    n_rows = df.count()
    if n_rows <= size:
        return df
    key_hash = F.pmod(F.xxhash64(*keys), F.lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, (2 * size + 100) / n_rows)
    return (
        df.filter(key_hash <= int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(key_hash)
        .limit(size)
    )
