"""Streaming alternatives to the daily jobs that build the lake's layers. State is stored in lake tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.functions.keys import SALES_FOLDER, is_sales_key
from tillcast.functions.numbers import parse_money
from tillcast.operators.columns import union_all
from tillcast.plans.late_arrivals import merge_batch
from tillcast.plans.sales_files import (
    accepted,
    has_sales_header,
    quarantined,
    sales_files_among,
    sales_records,
)
from tillcast.plans.silver import flatten_documents
from tillcast.plans.weather_collection import DOCUMENT_KEY, with_reply_class
from tillcast.schemas import MONEY_TOTAL
from tillcast.scratch import cached
from tillcast.sources import storage
from tillcast.sources.csv_files import CsvFiles
from tillcast.sources.files import list_files
from tillcast.sources.lake import Lake
from tillcast.streaming.runner import run_stream

FILES_PER_BATCH = 100_000

_FILE_AUDIT_SCHEMA = f"object_key string, status string, n_rows bigint, n_broken bigint, revenue {MONEY_TOTAL}, batch_id bigint"
_LANDED_FILES_SCHEMA = "name string, size_bytes bigint, modified_ns bigint"
_FAILED_REPLIES_SCHEMA = (
    f"{schemas.WEATHER_REPLIES}, reply_class string, batch_id bigint"
)


def landed_sales_stream(
    lake: Lake, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Record new sales files, including empty ones, in the landed files log and return the log as a stream."""
    spark = lake.spark
    log_dir = lake.path("queue/landed_files")
    filesystem, path = storage.resolve_hadoop_path(spark, log_dir)
    filesystem.mkdirs(path)
    listing_df = list_files(spark, lake.root, [SALES_FOLDER]).filter(
        is_sales_key(F.col("name"))
    )
    new_files_df = listing_df.join(
        spark.read.schema(_LANDED_FILES_SCHEMA).parquet(log_dir), "name", "left_anti"
    )
    if not new_files_df.isEmpty():
        new_files_df.hint("rebalance").write.option(
            "maxRecordsPerFile", files_per_batch
        ).mode("append").parquet(log_dir)
    return (
        spark.readStream.schema(_LANDED_FILES_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(log_dir)
    )


def _build_file_audit(headers_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return each sales file's status (LOADED or REFUSED), valid and malformed record counts, and revenue."""
    is_valid = F.col("broken_line").isNull()
    totals_df = records_df.groupBy("object_key").agg(
        F.count_if(is_valid).alias("n_rows"),
        F.count_if(~is_valid).alias("n_broken"),
        F.sum(F.when(is_valid, parse_money(F.col("sales_amount")))).alias("revenue"),
    )
    statuses_df = headers_df.select(
        "object_key",
        F.when(has_sales_header(), "LOADED").otherwise("REFUSED").alias("status"),
    )
    return statuses_df.join(totals_df, "object_key", "left").fillna(
        0, ["n_rows", "n_broken"]
    )


def ingest_files(
    lake: Lake, landed_files_df: DataFrame, every: str | None = None
) -> DataFrame:
    """Ingest each sales file exactly once and return the file audit table.

    ``landed_files_df`` is a stream of ``object_key`` and ``content``, or this lake's ``landed_sales_stream``.
    """
    audit_table = lake.table("state/ingested_files", _FILE_AUDIT_SCHEMA, "batch_id")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = (
            sales_files_among(batch_df)
            if "content" in batch_df.columns
            else CsvFiles.from_listing(batch_df, lake.root)
        )
        with cached(files.headers) as headers_df, cached(
            sales_records(files)
        ) as records_df:
            lake.ingested_sales.write_batch(accepted(records_df), batch_id)
            lake.file_quarantine.write_batch(
                quarantined(headers_df, records_df), batch_id
            )
            audit_table.write_batch(_build_file_audit(headers_df, records_df), batch_id)

    run_stream(
        landed_files_df, ingest_batch, lake.checkpoint("ingest_files"), every=every
    )
    return audit_table.read().drop("batch_id")


def upsert_silver(
    lake: Lake, replies_df: DataFrame, every: str | None = None
) -> DataFrame:
    """Upsert possibly out-of-order weather replies into silver, keeping the GOOD reply with the highest ID per key."""
    silver_table = lake.table(
        "silver/weather", f"{schemas.SILVER_WEATHER}, reply_id bigint"
    )
    quarantine_table = lake.table(
        "quarantine/weather_replies", _FAILED_REPLIES_SCHEMA, "batch_id"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_good = F.col("reply_class") == "GOOD"
        with cached(batch_df):
            silver_table.merge(
                flatten_documents(batch_df.filter(is_good), "reply_id"),
                DOCUMENT_KEY,
                newest=["reply_id"],
            )
            quarantine_table.write_batch(batch_df.filter(~is_good), batch_id)

    run_stream(
        with_reply_class(replies_df),
        upsert_batch,
        lake.checkpoint("silver_weather"),
        every=every,
    )
    return silver_table.read()


def join_into_gold(
    lake: Lake, raw_sales: DataFrame, documents: DataFrame, every: str | None = None
) -> DataFrame:
    """Join the sales and weather document streams into gold, writing each matched pair exactly once.

    Without a watermark, Spark's stream-stream join would keep every sale in its state store indefinitely and
    skew a high-volume store's sales into one task. Unmatched rows are buffered in the lake instead; see ``merge_batch``.
    """
    is_sale = F.col("is_sale")
    combined_df = union_all(
        raw_sales.withColumn("is_sale", F.lit(True)),
        documents.withColumn("is_sale", F.lit(False)),
    )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(
            lake,
            batch_id,
            batch_df.filter(is_sale).select(*raw_sales.columns),
            flatten_documents(batch_df.filter(~is_sale)),
        )

    run_stream(combined_df, join_batch, lake.checkpoint("gold"), every=every)
    return lake.gold.read()
