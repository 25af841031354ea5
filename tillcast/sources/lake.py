"""Data lake layout: the tables and directories that jobs read or write under a single root."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from tillcast import schemas
from tillcast.functions.keys import GOLD_FOLDER, SALES_FOLDER, WEATHER_FOLDER
from tillcast.scratch import create_scratch_dir
from tillcast.sources import storage
from tillcast.sources.csv_files import CsvFiles, CsvTable
from tillcast.sources.editions import VersionedTable
from tillcast.sources.gold_layer import GoldLayer
from tillcast.sources.partitioned import PartitionedTable
from tillcast.sources.ready_log import ReadyLog
from tillcast.sources.weather_zone import (
    FilePerDocumentZone,
    JsonLinesZone,
    WeatherZone,
)


@dataclass(frozen=True)
class Lake:
    """A data lake at ``root``. ``packed_weather`` stores weather as daily JSON Lines, not one file per document."""

    spark: SparkSession
    root: str
    packed_weather: bool = False

    @classmethod
    def temporary(cls, spark: SparkSession, packed_weather: bool = False) -> "Lake":
        """Create an empty lake in the cluster's shared scratch directory, kept until the application ends."""
        return cls(spark, create_scratch_dir(spark, "lake"), packed_weather)

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return storage.join(self.root, *parts)

    def table(
        self, relative_path: str, schema: str, partition_col: str = "date_key"
    ) -> PartitionedTable:
        """Return a partitioned Parquet table under the lake root."""
        return PartitionedTable(
            self.spark, self.path(relative_path), schema, partition_col
        )

    @property
    def raw_sales(self) -> CsvTable:
        """Raw sales CSV files, partitioned by day."""
        return CsvTable(self.spark, self.path(SALES_FOLDER), schemas.RAW_SALES)

    def sales_files(self, days: Collection[date | None] | None = None) -> CsvFiles:
        """Return the landed sales files regardless of their headers, optionally restricted to ``days``.

        Include None in ``days`` to select partitions whose value is not a valid date.
        """
        sales_table = self.raw_sales
        partition_dirs = set(sales_table.folders(days))
        if None in (days or ()):
            partition_dirs.update(
                set(sales_table.folders())
                - set(map(sales_table.folder, sales_table.days()))
            )
        return CsvFiles.from_folders(
            self.spark,
            self.root,
            [f"{SALES_FOLDER}/{partition_dir}" for partition_dir in partition_dirs],
        )

    @property
    def manifest(self) -> PartitionedTable:
        """Metadata for each landed file, partitioned by the file's partition date or ``master``."""
        return self.table("state/landing_manifest", schemas.LANDING_MANIFEST, "folder")

    @property
    def raw_weather(self) -> WeatherZone:
        """Raw weather documents."""
        if self.packed_weather:
            return JsonLinesZone(self.spark, self.path(f"{WEATHER_FOLDER}_packed"))
        return FilePerDocumentZone(self.spark, self.path(WEATHER_FOLDER))

    @property
    def weather_status(self) -> PartitionedTable:
        """Status of the latest weather request for each day and store."""
        return self.table("state/weather_status", schemas.WEATHER_STATUS)

    @property
    def ingested_sales(self) -> PartitionedTable:
        """Well-formed records from accepted sales files, as strings, partitioned by source partition date."""
        return self.table("silver/sales", schemas.INGESTED_SALES)

    @property
    def file_quarantine(self) -> PartitionedTable:
        """Rejected sales files and malformed records."""
        return self.table("quarantine/sales_files", schemas.FILE_QUARANTINE)

    @property
    def stores(self) -> VersionedTable:
        """The store dimension."""
        return VersionedTable(
            self.spark, self.path("silver/dim_store"), schemas.DIM_STORE
        )

    @property
    def silver_weather(self) -> PartitionedTable:
        """Typed weather observations, partitioned by the source document's ``date_key``."""
        return self.table("silver/weather", schemas.SILVER_WEATHER)

    @property
    def gold(self) -> GoldLayer:
        """Sales joined with weather, partitioned by sale date."""
        return GoldLayer(self.spark, self.path(GOLD_FOLDER))

    @property
    def ready_log(self) -> ReadyLog:
        """The export worker's queue."""
        return ReadyLog(self.spark, self.path("queue/ready"))

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return self.path("checkpoints", job_name)
