"""The raw weather zone: one document per day and store, stored exactly as the service returned it.

Two JSON layouts share the same interface. Both take day and store from the storage key, never from the body.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.functions.json_text import encode_json
from tillcast.functions.keys import (
    DATE_PARTITION_PREFIX,
    WEATHER_FILE,
    parse_partition_date,
    percent_decode,
    build_weather_path,
)
from tillcast.operators.columns import with_parsed_json
from tillcast.sources import files
from tillcast.sources.partitioned import PartitionedTable, empty_dataframe

_DOCUMENT_KEY = ',"document":'


def _to_file_rows(documents_df: DataFrame) -> DataFrame:
    return documents_df.select(
        build_weather_path(F.col("date_key"), F.col("store_id")), "body"
    ).toDF("name", "content")


def _parse_key_columns() -> tuple[Column, Column]:
    store_id = percent_decode(F.regexp_extract("name", "/store_id=([^/]*)/", 1))
    return parse_partition_date(F.col("name")).alias("date_key"), store_id.alias(
        "store_id"
    )


class FilePerDocumentZone:
    """One file per document, at ``date_key=D/store_id=S/weather_data.json``. Easy to browse but slow to list."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def days(self) -> list[date]:
        """List the partition dates."""
        return PartitionedTable(self.spark, self.root, schemas.RAW_WEATHER).days()

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the documents, optionally restricted to ``days``.

        Files are listed and read on the executors. A Spark scan would first build one file index over every
        store directory, which takes ten times as long and does not fit in memory for a large retail chain.
        """
        partition_dirs = [
            f"{DATE_PARTITION_PREFIX}{day}"
            for day in (self.days() if days is None else set(days))
        ]
        listing_df = files.list_files(self.spark, self.root, partition_dirs).filter(
            F.col("name").endswith(f"/{WEATHER_FILE}")
        )
        return files.read_files(listing_df, self.root).select(
            *_parse_key_columns(), F.col("content").alias("body")
        )

    def put(self, documents_df: DataFrame) -> None:
        """Upsert documents, at most one per day and store."""
        files.write_files(_to_file_rows(documents_df), self.root)

    def try_put(self, documents_df: DataFrame) -> DataFrame:
        """Like ``put``, but continue after failed writes and return the day, store and ``error`` of each failure."""
        return files.try_write_files(_to_file_rows(documents_df), self.root).select(
            *_parse_key_columns(), "error"
        )


class JsonLinesZone(PartitionedTable):
    """A few JSON Lines files per day, for retail chains with too many stores for a file per document.

    Each line is ``{"store_id": ..., "document": <the body>}``. A body that is not valid single-line JSON is
    also stored as a string under ``text``, so that every body round-trips exactly.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, schemas.RAW_WEATHER)

    def put(self, documents_df: DataFrame) -> None:
        """Upsert documents, at most one per day and store. Only the affected partitions are rewritten."""
        self.merge(documents_df, ["date_key", "store_id"])

    def try_put(self, documents_df: DataFrame) -> DataFrame:
        """Call ``put`` and return no failures: a day's documents share files, so they cannot fail individually."""
        self.put(documents_df)
        return empty_dataframe(
            self.spark, "date_key date, store_id string, error string"
        )

    def _encode(self, df: DataFrame) -> DataFrame:
        body = F.col("body")
        is_json = F.col("parsed").isNotNull()
        is_single_line_json = is_json & ~body.contains("\n") & ~body.contains("\r")
        envelope = F.when(is_single_line_json, encode_json("store_id")).otherwise(
            encode_json("store_id", body.alias("text"))
        )
        document = (
            F.when(is_single_line_json, body)
            .when(is_json, F.translate(body, "\r\n", "  "))
            .otherwise("null")
        )
        line = F.concat(
            F.left(envelope, F.length(envelope) - 1),
            F.lit(_DOCUMENT_KEY),
            document,
            F.lit("}"),
        )
        return with_parsed_json(df, "parsed", body).select(
            "date_key", line.alias("value")
        )

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.text(path, compression="gzip")

    def _scan(self, paths: list[str]) -> DataFrame:
        lines_df = (
            self.spark.read.schema("value string, date_key date")
            .option("basePath", self.root)
            .text(paths)
        )
        # Quotes inside the envelope's strings are escaped, so the first match is always the top-level key.
        split_df = lines_df.withColumn(
            "head", F.substring_index("value", _DOCUMENT_KEY, 1)
        ).select(
            "date_key",
            F.from_json(
                F.concat("head", F.lit("}")), "store_id string, text string"
            ).alias("envelope"),
            F.substr("value", F.length("head") + len(_DOCUMENT_KEY) + 1).alias("rest"),
        )
        body = F.coalesce("envelope.text", F.left("rest", F.length("rest") - 1))
        return split_df.select("date_key", "envelope.store_id", body.alias("body"))


WeatherZone = FilePerDocumentZone | JsonLinesZone
