"""Partition counts based on input size, for shuffles that adaptive query execution cannot resize."""

import math

from pyspark.sql import DataFrame, SparkSession

# Data is compressed on disk and takes roughly 20 times as much space in a hash table or a sort.
_GROUPING_PARTITION_BYTES = 8 << 20


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the on-disk size of the source tables of ``df``, ignoring those whose size is unknown to Spark."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < default_size)


def max_partition_bytes(spark: SparkSession) -> int:
    """How much input the session gives one task: ``spark.sql.files.maxPartitionBytes``."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def num_shuffle_partitions(df: DataFrame, at_least: int | None = None) -> int:
    """Return one partition per input split, with a minimum of ``at_least`` (default ``spark.sql.shuffle.partitions``)."""
    spark = df.sparkSession
    min_partitions = at_least or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min_partitions, math.ceil(estimate_input_bytes(df) / max_partition_bytes(spark))
    )


def num_grouping_partitions(df: DataFrame) -> int:
    """Return a partition count at which each partition of ``df`` fits in memory, with at least one per core."""
    spark = df.sparkSession
    n_partitions = math.ceil(
        estimate_input_bytes(df)
        / min(_GROUPING_PARTITION_BYTES, max_partition_bytes(spark))
    )
    return max(spark.sparkContext.defaultParallelism, n_partitions)
