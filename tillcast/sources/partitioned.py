"""Partitioned tables with three idempotent write modes: partition overwrite, subpartition overwrite and upsert.

Only partition values, such as dates, are collected to the driver. Each table assumes a single writer at a time.
"""

from collections.abc import Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.operators.keyed import latest_per_key
from tillcast.sources import storage
from tillcast.sources.redo import RedoLog

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def day_range(start_date: date, end_date: date) -> list[date]:
    """Return the dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def distinct_partition_values(df: DataFrame, partition_col: str) -> list:
    """Collect the sorted distinct non-null values of a partition column. Not for high-cardinality columns."""
    return sorted(
        row[0] for row in df.select(partition_col).distinct().dropna().collect()
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(1).select(*columns).filter(F.lit(False))


def _rebalance(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Coalesce small partitions and split large ones to produce evenly sized output files."""
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", *partition_cols)
    return df.repartitionByRange(*partition_cols, F.xxhash64(*df.columns))


def _partition_path(partition_cols: list[str]) -> Column:
    values = {
        name: F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION))
        for name in partition_cols
    }
    return F.concat_ws(
        "/", *(F.concat(F.lit(f"{name}="), value) for name, value in values.items())
    )


@dataclass(frozen=True)
class WriteResult:
    """The row count and partition directories of a write. Directories are relative to the table root."""

    n_rows: int
    folders: frozenset[str]


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by ``column``. Subclasses may use another file format."""

    spark: SparkSession
    root: str
    schema: str
    column: str = "date_key"

    @property
    def columns(self) -> list[str]:
        """Column names in schema order."""
        return StructType.fromDDL(self.schema).names

    def folder(self, value: object) -> str:
        """Return the directory name for a partition value."""
        return f"{self.column}={_NULL_PARTITION if value is None else value}"

    def folders(self, values: Collection | None = None) -> list[str]:
        """List existing partition directories, optionally restricted to the given partition values."""
        if values is not None and len(values) == 1:
            return storage.list_matching_paths(
                self.spark, self.root, self.folder(*values)
            )
        existing_dirs = storage.list_matching_paths(
            self.spark, self.root, f"{self.column}=*"
        )
        return (
            existing_dirs
            if values is None
            else sorted(
                {self.folder(value) for value in values}.intersection(existing_dirs)
            )
        )

    def days(self) -> list[date]:
        """List the partition dates, skipping partitions whose value is not a ``yyyy-MM-dd`` date."""
        days = []
        for partition_dir in self.folders():
            with suppress(ValueError):
                day = date.fromisoformat(partition_dir.partition("=")[2])
                if partition_dir == self.folder(day):
                    days.append(day)
        return days

    def read(self, values: Collection | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. Files in other partitions are not listed."""
        paths = [
            storage.join(self.root, partition_dir)
            for partition_dir in self.folders(values)
        ]
        return (
            self._scan(paths).select(*self.columns)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )

    def append(self, df: DataFrame) -> WriteResult:
        """Append rows. Not idempotent: repeating the call writes duplicates."""
        return self._write(df, [self.column], "append")

    def replace(self, df: DataFrame, scope: Collection = ()) -> WriteResult:
        """Overwrite the partitions present in ``df`` and truncate those in ``scope`` that receive no rows."""
        existing_dirs = self.folders(scope) if scope else []
        result = self._write(df, [self.column], "overwrite")
        self._blank(set(existing_dirs) - result.folders, [self.column])
        return result

    def replace_slices(
        self, df: DataFrame, subpartition_col: str, subpartition_values: Collection
    ) -> WriteResult:
        """Write ``df`` by ``subpartition_col``, such as a run or batch ID, overwriting only those subpartitions.

        This lets several runs write to one partition, while a rerun overwrites only its own rows.
        """
        dir_names = {f"{subpartition_col}={value}" for value in subpartition_values}
        # For a single subpartition, match its exact name to avoid listing all the others in every partition.
        pattern = f"{self.column}=*/" + (
            next(iter(dir_names)) if len(dir_names) == 1 else f"{subpartition_col}=*"
        )
        existing_dirs = {
            path
            for path in storage.list_matching_paths(self.spark, self.root, pattern)
            if path.split("/")[1] in dir_names
        }
        result = self._write(df, [self.column, subpartition_col], "overwrite")
        self._blank(existing_dirs - result.folders, [self.column, subpartition_col])
        return result

    def write_batch(self, df: DataFrame, batch_id: int) -> WriteResult:
        """Write a batch idempotently: writing the same ``batch_id`` again overwrites it."""
        batch_df = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if self.column == "batch_id":
            return self.replace(batch_df, [batch_id])
        return self.replace_slices(batch_df, "batch_id", [batch_id])

    def merge(
        self, updates_df: DataFrame, keys: Sequence[str], newest: Sequence[str] = ()
    ) -> None:
        """Upsert by ``keys``, which must include the partition column, rewriting only the affected partitions.

        Keeps the row with the highest ``newest`` values, preferring the update on a tie. ``updates_df`` is read twice.
        Partition overwrites are not atomic, so the merged rows are staged in a redo log first. If the merge
        is interrupted, the next one replays the log and no existing rows are lost.
        """
        self._redo_log.finish_stopped()
        affected_partitions = distinct_partition_values(updates_df, self.column)
        if not affected_partitions:
            return
        versions_df = updates_df.select(*self.columns, F.lit(True).alias("_is_update"))
        versions_df = versions_df.unionByName(
            self.read(affected_partitions).withColumn("_is_update", F.lit(False))
        )
        merged_df = latest_per_key(versions_df, keys, [*newest, "_is_update"]).drop(
            "_is_update"
        )
        if not self.folders(affected_partitions):
            self.replace(merged_df)
            return
        self._redo_log.run(merged_df.write.parquet)

    @property
    def _redo_log(self) -> RedoLog:
        return RedoLog(self.spark, storage.join(self.root, "_redo"), self._apply)

    def _apply(self, staging_dir: str) -> None:
        self.replace(self.spark.read.schema(self.schema).parquet(staging_dir))

    def _write(
        self, df: DataFrame, partition_cols: list[str], mode: str
    ) -> WriteResult:
        observation = Observation()
        observed_df = _rebalance(
            df.select(*dict.fromkeys(self.columns + partition_cols)), partition_cols
        ).observe(
            observation,
            F.count("*").alias("n_rows"),
            F.collect_set(_partition_path(partition_cols)).alias("folders"),
        )
        writer = (
            self._encode(observed_df)
            .write.partitionBy(*partition_cols)
            .mode(mode)
            .option("partitionOverwriteMode", "dynamic")
        )
        self._save(writer, self.root)
        return WriteResult(
            observation.get["n_rows"], frozenset(observation.get["folders"])
        )

    def _blank(
        self, partition_dirs: Collection[str], partition_cols: list[str]
    ) -> None:
        """Truncate partitions. Dynamic overwrite skips those that receive no rows, which would leave stale data."""
        for partition_dir in partition_dirs:
            empty_df = self._encode(empty_dataframe(self.spark, self.schema)).drop(
                *partition_cols
            )
            self._save(
                empty_df.write.mode("overwrite"), storage.join(self.root, partition_dir)
            )

    def _scan(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.root)
            .parquet(*paths)
        )

    def _encode(self, df: DataFrame) -> DataFrame:
        return df

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path)
