"""The retail chain's input tables, each stored as a ``{name}.parquet`` file or directory under one root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast import schemas
from tillcast.operators.columns import require_columns
from tillcast.sources import storage

TABLE_SCHEMAS = {
    "raw_sales": schemas.RAW_SALES,
    "raw_weather": schemas.RAW_WEATHER,
    "weather_replies": schemas.WEATHER_REPLIES,
    "dim_store": schemas.DIM_STORE,
    "dim_product": schemas.DIM_PRODUCT,
    "source_files": schemas.SOURCE_FILES,
    "lake_files": schemas.LAKE_FILES,
    "ready_messages": schemas.READY_MESSAGES,
    "served_facts": schemas.SERVED_FACTS,
}

# Repartition keys for tables whose text is highly compressible and slow to parse.
_TEXT_TABLE_KEYS = {
    "raw_weather": ["date_key", "store_id"],
    "weather_replies": ["reply_id"],
    "lake_files": ["object_key"],
}
_REPARTITION_BYTE_RANGE = range(256 << 10, 128 << 20)
_FILES_PER_CORE = 4


@dataclass(frozen=True)
class Tables:
    """Batch and streaming access to the tables in ``folder``, with their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        if name == "raw_sales":
            # Reading with the declared schema would hide a missing or an extra column.
            stored_df = self.spark.read.parquet(self._path(name))
            require_columns(stored_df, schemas.SALES_COLUMNS, ignoring=["date_key"])
            return stored_df.to(StructType.fromDDL(schemas.RAW_SALES))
        return self._spread(
            name, self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, oldest files first, including files that are added later.

        Micro-batches are capped at ``files_per_batch`` (default: a few per core) to limit reprocessing after a failure.
        """
        files_per_batch = (
            files_per_batch
            or _FILES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The file stream source only accepts a single file if its path is a glob pattern.
        pattern = name if self._single_file_bytes(name) is None else f"{{{name}}}"
        return self._spread(name, reader.parquet(self._path(pattern)))

    def _path(self, name: str) -> str:
        return storage.join(self.folder, f"{name}.parquet")

    def _single_file_bytes(self, name: str) -> int | None:
        filesystem, path = storage.resolve_hadoop_path(self.spark, self._path(name))
        status = filesystem.getFileStatus(path)
        return status.getLen() if status.isFile() else None

    def _spread(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition a text table across all cores if it is a single file that Spark would read in one or two tasks."""
        if (
            name not in _TEXT_TABLE_KEYS
            or (self._single_file_bytes(name) or 0) not in _REPARTITION_BYTE_RANGE
        ):
            return df
        return df.repartition(
            self.spark.sparkContext.defaultParallelism, *_TEXT_TABLE_KEYS[name]
        )
