"""Query wrappers for the streaming jobs. Each processes all available input into a temporary lake and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.lake import Lake
from tillcast.sources.tables import Tables
from tillcast.streaming import first_notices, layers, running_tables


def stream_dedupe_ready_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ready notices, keeping the first message for each request ID."""
    return first_notices.keep_first_notices(
        Lake.temporary(spark), Tables(spark, data_dir).stream("ready_messages")
    )


def stream_sales_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landed sales file exactly once and return the file audit table."""
    return layers.ingest_files(
        Lake.temporary(spark), Tables(spark, data_dir).stream("lake_files")
    )


def stream_silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert weather service replies into silver. A refetch replaces the row for its store and day."""
    return layers.upsert_silver(
        Lake.temporary(spark), Tables(spark, data_dir).stream("weather_replies")
    )


def stream_gold_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold by joining the sales and weather document streams."""
    tables = Tables(spark, data_dir)
    return layers.join_into_gold(
        Lake.temporary(spark), tables.stream("raw_sales"), tables.stream("raw_weather")
    )


def stream_store_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running sales totals per store and day, including late-arriving rows."""
    return running_tables.keep_store_day_totals(
        Lake.temporary(spark), Tables(spark, data_dir).stream("raw_sales")
    )


def stream_latest_store_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather observation for each store."""
    return running_tables.keep_latest_weather(
        Lake.temporary(spark), Tables(spark, data_dir).stream("raw_weather")
    )


def stream_fetch_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weather service calls and failures in ten-minute windows."""
    return running_tables.keep_failure_rates(
        Lake.temporary(spark), Tables(spark, data_dir).stream("weather_replies")
    )
