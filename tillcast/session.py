"""Spark session setup for the CLI. The jobs themselves can run in any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Sales can be heavily skewed toward one store, so split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Target shuffle data per file for rebalanced writes; the default would produce millions of small files.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Landed files are mostly small; a lower open cost packs more of them into each task.
    "spark.sql.files.openCostInBytes": "1m",
    # Per-day and iterative jobs repeat their plans; the default cache size would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The streaming queries never evict keys, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillcast").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
