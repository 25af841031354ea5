"""File system utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(root: str, *parts: str) -> str:
    """Join path parts with slashes."""
    return "/".join([root.rstrip("/"), *parts])


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path including its scheme, so that it resolves identically on every node."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_matching_paths(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """List the paths that match a glob, sorted and relative to ``root``. Intended for directories, not data files."""
    root = qualify_path(spark, root)
    filesystem, hadoop_pattern = resolve_hadoop_path(spark, join(root, pattern))
    statuses = filesystem.globStatus(hadoop_pattern) or []
    return sorted(status.getPath().toString()[len(root) + 1 :] for status in statuses)


def contains_file_with_suffix(spark: SparkSession, directory: str, suffix: str) -> bool:
    """Check ``directory`` recursively for a non-hidden file ending in ``suffix``, stopping at the first match."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)

    def search(path: JavaObject) -> bool:
        for entry in filesystem.listStatus(path):
            name = entry.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if (
                search(entry.getPath())
                if entry.isDirectory()
                else name.endswith(suffix)
            ):
                return True
        return False

    return search(hadoop_path)


def create_marker_files(spark: SparkSession, paths: Iterable[str]) -> None:
    """Create empty marker files, leaving existing ones unchanged."""

    def create_marker(path: str) -> None:
        filesystem, hadoop_path = resolve_hadoop_path(spark, path)
        filesystem.createNewFile(hadoop_path)

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(create_marker, paths))
