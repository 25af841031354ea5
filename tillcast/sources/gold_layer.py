"""Date-partitioned storage for the gold layer."""

import math
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.functions.keys import DATE_PARTITION_PREFIX
from tillcast.operators.columns import lowercase_columns, union_all
from tillcast.operators.numbering import NumberedDays
from tillcast.sources import storage
from tillcast.sources.partitioned import PartitionedTable, WriteResult, empty_dataframe
from tillcast.sources.redo import RedoLog

_SUCCESS_MARKER = "_SUCCESS"


def _day_from_file_path() -> Column:
    return (
        F.substring_index("_metadata.file_path", DATE_PARTITION_PREFIX, -1)
        .substr(1, 10)
        .cast("date")
    )


def _day_from_partition_path(path: str) -> date:
    return date.fromisoformat(path.split("/")[0].removeprefix(DATE_PARTITION_PREFIX))


class GoldLayer(PartitionedTable):
    """Gold table partitioned by day, with Parquet files stored directly or in a subdirectory per run or batch.

    A partition gets a ``_SUCCESS`` marker once a write commits. Ready notices are only published for marked days.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, schemas.GOLD)

    def complete_days(self) -> list[date]:
        """Return the days whose partitions have a ``_SUCCESS`` marker."""
        return [
            _day_from_partition_path(path)
            for path in storage.list_matching_paths(
                self.spark, self.root, f"{DATE_PARTITION_PREFIX}*/{_SUCCESS_MARKER}"
            )
        ]

    def days_with_files(self, days: Collection[date] | None = None) -> list[date]:
        """Return the days that have at least one Parquet file, optionally restricted to ``days``."""
        partition_dirs = [
            partition_dir
            for partition_dir in self.folders(days)
            if storage.contains_file_with_suffix(
                self.spark, storage.join(self.root, partition_dir), ".parquet"
            )
        ]
        return [
            _day_from_partition_path(partition_dir) for partition_dir in partition_dirs
        ]

    def read_as_stored(self, days: Collection[date]) -> DataFrame:
        """Read the given days with schema merging and lowercase column names. The days must have data files.

        Columns are matched by name across files, and missing columns are filled with null.
        """
        empty_df = empty_dataframe(self.spark, self.schema)
        if not days:
            return empty_df
        paths = [storage.join(self.root, self.folder(day)) for day in days]
        stored_df = self._reader().option("mergeSchema", True).parquet(*paths)
        return union_all(
            empty_df,
            lowercase_columns(stored_df.withColumn("date_key", _day_from_file_path())),
        )

    def repack(self, days: Collection[date], rows_per_file: int) -> None:
        """Compact days that share a schema into the fewest files of at most ``rows_per_file`` rows.

        An interrupted compaction is completed by the next write to the layer or by ``finish_repacking``.
        """
        df = self.read_as_stored(days).withColumn(
            "_rows_per_file", F.lit(rows_per_file)
        )
        self._repacking.run(lambda staging_dir: NumberedDays.write(df, staging_dir))

    def finish_repacking(self) -> None:
        """Complete an interrupted ``repack``."""
        self._repacking.finish_stopped()

    @property
    def _repacking(self) -> RedoLog:
        return RedoLog(
            self.spark, storage.join(self.root, "_repacking"), self._write_even_files
        )

    def _write_even_files(self, staging_dir: str) -> None:
        """Write staged rows to evenly sized files, one task per file, so large days are written in parallel."""
        numbered_days = NumberedDays.of(self.spark.read.parquet(staging_dir))
        (rows_per_file,) = numbered_days.placed.select("_rows_per_file").first()
        day_dfs, n_files = [], 0
        for day in numbered_days.parts:
            n_day_files = math.ceil(numbered_days.n_rows(day) / rows_per_file)
            file_id = (F.col("_number") % n_day_files + n_files).cast("int")
            day_dfs.append(
                numbered_days.read(day, "_number")
                .withColumn("_file", file_id)
                .drop("_number")
            )
            n_files += n_day_files
        df = (
            union_all(*day_dfs)
            .repartitionById(n_files, "_file")
            .drop("_file", "_partition", "_rows_per_file")
        )
        writer = df.write.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
        writer.mode("overwrite").partitionBy("date_key").parquet(self.root)
        self._mark_complete([self.folder(day) for day in numbered_days.parts])

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        return (
            self._reader()
            .schema(self.schema)
            .parquet(*paths)
            .withColumn("date_key", _day_from_file_path())
        )

    def _write(
        self, df: DataFrame, partition_cols: list[str], mode: str
    ) -> WriteResult:
        self.finish_repacking()
        result = super()._write(df, partition_cols, mode)
        self._mark_complete(result.folders)
        return result

    def _blank(
        self, partition_dirs: Collection[str], partition_cols: list[str]
    ) -> None:
        super()._blank(partition_dirs, partition_cols)
        self._mark_complete(partition_dirs)

    def _mark_complete(self, partition_dirs: Collection[str]) -> None:
        storage.create_marker_files(
            self.spark,
            {
                storage.join(self.root, partition_dir.split("/")[0], _SUCCESS_MARKER)
                for partition_dir in partition_dirs
            },
        )
