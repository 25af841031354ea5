"""Batch jobs exposed as queries over a directory of tables. Jobs that write output use a temporary lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast import schemas
from tillcast.functions.times import STORE_TIMEZONE
from tillcast.plans import (
    gold,
    late_arrivals,
    sales,
    silver,
    synthetic,
)
from tillcast.plans.inputs import build_temp_gold_lake, load_sales_and_silver
from tillcast.sources.lake import Lake
from tillcast.sources.partitioned import day_range, distinct_partition_values
from tillcast.sources.tables import Tables


def build_silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all weather documents, write the silver layer partitioned by day and return it."""
    lake = Lake.temporary(spark)
    silver.write_silver(lake, Tables(spark, data_dir).read("raw_weather"))
    return lake.silver_weather.read()


def build_gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every sale to the weather observed at its store that day, write the gold layer and return it."""
    return build_temp_gold_lake(spark, data_dir).gold.read()


def build_gold_local_days(
    spark: SparkSession, data_dir: str, zone: str = STORE_TIMEZONE
) -> DataFrame:
    """Build gold with observation dates in the stores' time zone, so early readings join to the correct sales day."""
    return gold.gold_rows(*load_sales_and_silver(spark, data_dir), zone)


def build_gold_day_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold as the scheduled daily runs do, with each run reading only its own day's partitions."""
    lake = Lake.temporary(spark)
    raw_sales, weather = load_sales_and_silver(spark, data_dir)
    gold.write_daily_runs(
        lake, raw_sales, weather, distinct_partition_values(raw_sales, "date_key")
    )
    return lake.table("gold", f"run_date date, {schemas.GOLD}").read()


def merge_late_arrivals_into_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all source partitions into gold, and return the deltas per gold partition and arrival date."""
    lake = Lake.temporary(spark)
    tables = Tables(spark, data_dir)
    raw_sales = tables.read("raw_sales")
    documents = tables.read("raw_weather")
    sales_partitions = distinct_partition_values(raw_sales, "date_key")
    weather_partitions = distinct_partition_values(documents, "date_key")
    late_arrivals.merge_folders(
        lake,
        raw_sales,
        sales_partitions,
        silver.flatten_documents(documents),
        weather_partitions,
    )
    return late_arrivals.read_change_log(lake)


def write_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sales as date-partitioned CSV files with headers, and return the records."""
    return sales.write_csv(
        Tables(spark, data_dir).read("raw_sales"), Lake.temporary(spark).raw_sales
    )


def refile_sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sales partitioned by sale date, and report how late the rows arrived."""
    return sales.repartition_by_sale_day(
        Tables(spark, data_dir).read("raw_sales"), Lake.temporary(spark).raw_sales
    )


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with the date, units and amount parsed; invalid values become null."""
    return sales.select_clean_sales(Tables(spark, data_dir).read("raw_sales"))


def preview_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five transactions of each daily batch."""
    return sales.preview_sales(Tables(spark, data_dir).read("raw_sales"))


def attach_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with its product's name, category, list price and base quantity."""
    tables = Tables(spark, data_dir)
    keys = ["date_key", "transaction_id", "store_id", "product_id"]
    enriched = sales.with_product_attributes(
        tables.read("raw_sales"), tables.read("dim_product")
    )
    return enriched.select(
        *keys, "product_name", "category", "unit_price", "base_units"
    )


def renumber_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a single gap-free sequence of transaction ids across all sales."""
    return sales.reassign_transaction_ids(Tables(spark, data_dir).read("raw_sales"))


def quarantine_bad_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sales into accepted and quarantined rows, and return the quarantined rows with their rejection reasons."""
    tables = Tables(spark, data_dir)
    raw_sales, stores, products = map(
        tables.read, ("raw_sales", "dim_store", "dim_product")
    )
    return sales.validate_sales(
        Lake.temporary(spark), raw_sales, stores, products
    ).quarantine


def normalize_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize store and product weights to probabilities that sum to one."""
    tables = Tables(spark, data_dir)
    return synthetic.choice_probabilities(
        tables.read("dim_store"), tables.read("dim_product")
    )


def weighted_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a store and a product to each transaction by weighted sampling."""
    tables = Tables(spark, data_dir)
    transactions = synthetic.distinct_transactions(tables.read("raw_sales"))
    return synthetic.draw_stores_and_products(
        transactions, tables.read("dim_store"), tables.read("dim_product")
    )


def gaussian_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a quantity for each transaction from a Gaussian around the product's base quantity."""
    tables = Tables(spark, data_dir)
    return synthetic.draw_units(
        synthetic.distinct_transactions(tables.read("raw_sales"), "product_id"),
        tables.read("dim_product"),
    )


def uniform_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a sale time for each transaction uniformly within opening hours."""
    return synthetic.draw_sale_times(
        synthetic.distinct_transactions(Tables(spark, data_dir).read("raw_sales"))
    )
