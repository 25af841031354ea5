"""Query entry points that run the audits against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.audits import files, gold, sales, weather
from tillcast.plans.inputs import load_sales_and_silver
from tillcast.plans.silver import flatten_documents
from tillcast.sources.tables import Tables


def duplicate_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw zone files with their checksum and size, flagging duplicates landed under another key."""
    return files.find_duplicate_files(Tables(spark, data_dir).read("lake_files"))


def distinct_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stores in each daily sales batch, flagging those missing from the store master."""
    tables = Tables(spark, data_dir)
    return sales.list_stores_per_batch(
        tables.read("raw_sales"), tables.read("dim_store")
    )


def recompute_sales_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose amount differs from units times list price."""
    tables = Tables(spark, data_dir)
    return sales.find_mispriced_sales(
        tables.read("raw_sales"), tables.read("dim_product")
    )


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction IDs that are duplicated within a daily batch."""
    return sales.find_duplicate_transaction_ids(
        Tables(spark, data_dir).read("raw_sales")
    )


def missing_transaction_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of transaction numbers missing from each daily batch."""
    return sales.find_missing_transactions(Tables(spark, data_dir).read("raw_sales"))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product names in sales that differ from the product master, with sales count and revenue for each."""
    tables = Tables(spark, data_dir)
    return sales.find_product_name_variants(
        tables.read("raw_sales"), tables.read("dim_product")
    )


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which each store has no weather document."""
    tables = Tables(spark, data_dir)
    return weather.find_coverage_gaps(
        tables.read("dim_store"), tables.read("raw_weather")
    )


def misfiled_weather_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather documents whose observation date does not match their partition date."""
    return weather.find_misfiled_documents(
        flatten_documents(Tables(spark, data_dir).read("raw_weather"))
    )


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weather API call outcomes per day and region."""
    tables = Tables(spark, data_dir)
    return weather.summarize_service_reliability(
        tables.read("weather_replies"), tables.read("dim_store")
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather, sales and gold row counts for each daily run."""
    return gold.count_daily_run_rows(*load_sales_and_silver(spark, data_dir))


def unmatched_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales and revenue that the weather join drops from each batch, by reason."""
    return gold.summarize_unmatched_sales(*load_sales_and_silver(spark, data_dir))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store-days where multiple observations duplicate the sales in gold."""
    return gold.find_join_fanout(*load_sales_and_silver(spark, data_dir))


def reconcile_gold_and_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gold, the message queue and the serving table per day."""
    tables = Tables(spark, data_dir)
    return gold.reconcile_with_serving_table(
        *load_sales_and_silver(spark, data_dir),
        tables.read("ready_messages"),
        tables.read("served_facts")
    )
