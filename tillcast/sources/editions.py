"""Versioned tables that are fully replaced on each write, such as dimension tables."""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.sources import storage
from tillcast.sources.partitioned import empty_dataframe


@dataclass(frozen=True)
class VersionedTable:
    """A table with one directory per version, visible once committed, so a job can read one while writing the next."""

    spark: SparkSession
    root: str
    schema: str

    def read(self) -> DataFrame:
        """Return the latest committed version, or an empty DataFrame if there is none."""
        commit_markers = storage.list_matching_paths(
            self.spark, self.root, "edition-*/_COMPLETE"
        )
        if not commit_markers:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            storage.join(self.root, commit_markers[-1].split("/")[0])
        )

    def publish(self, df: DataFrame) -> None:
        """Write and commit ``df`` as the latest version."""
        existing_dirs = storage.list_matching_paths(self.spark, self.root, "edition-*")
        next_version = (
            int(existing_dirs[-1].removeprefix("edition-")) + 1 if existing_dirs else 1
        )
        version_dir = storage.join(self.root, f"edition-{next_version:08d}")
        df.write.parquet(version_dir)
        storage.create_marker_files(
            self.spark, [storage.join(version_dir, "_COMPLETE")]
        )

    def publish_values(self, rows: Iterable[tuple]) -> None:
        """Publish driver-side tuples as a new version. Intended for small job metadata, such as one row per day."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(self.schema))
        table = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row, strict=True)) for row in rows],
            arrow_schema,
        )
        self.publish(self.spark.createDataFrame(table).coalesce(1))
