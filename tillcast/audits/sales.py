"""Data quality audits for raw sales rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.keys import parse_transaction_number
from tillcast.functions.numbers import compute_line_amount
from tillcast.operators.gaps import find_missing_ranges
from tillcast.plans.sales import with_product_attributes, with_typed_measures
from tillcast.schemas import SALES_COLUMNS


def list_stores_per_batch(raw_sales: DataFrame, stores: DataFrame) -> DataFrame:
    """List the distinct store IDs in each daily batch and whether each has an exact match in the store master."""
    master_stores = stores.select("store_id", F.lit(True).alias("in_master"))
    batch_stores = (
        raw_sales.select("date_key", "store_id")
        .distinct()
        .join(master_stores, "store_id", "left")
    )
    return batch_stores.select(
        "date_key", "store_id", F.col("in_master").isNotNull().alias("in_master")
    )


def find_mispriced_sales(raw_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the sales whose recorded amount differs from units times list price."""
    priced_sales = with_product_attributes(with_typed_measures(raw_sales), products)
    expected_amount = compute_line_amount(F.col("units_sold"), F.col("unit_price"))
    return priced_sales.filter(F.col("sales_amount") != expected_amount).select(
        "date_key",
        "transaction_id",
        "store_id",
        "product_id",
        "units_sold",
        "unit_price",
        "sales_amount",
        expected_amount.alias("expected_amount"),
        (F.col("sales_amount") - expected_amount)
        .cast("decimal(30,2)")
        .alias("difference"),
    )


def find_duplicate_transaction_ids(raw_sales: DataFrame) -> DataFrame:
    """Return transaction IDs duplicated within a daily batch, as COPY (identical rows) or CONFLICT (rows differ)."""
    versions = (
        raw_sales.filter(F.col("transaction_id").isNotNull())
        .groupBy("date_key", *SALES_COLUMNS)
        .count()
    )
    id_counts = versions.groupBy("date_key", "transaction_id").agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_versions")
    )
    kind = F.when(F.col("n_versions") == 1, "COPY").otherwise("CONFLICT")
    return id_counts.filter(F.col("n_rows") > 1).withColumn("kind", kind)


def find_missing_transactions(raw_sales: DataFrame) -> DataFrame:
    """Find gaps in each daily batch's transaction numbers. IDs are sequential from 1, so a gap means lost sales."""
    numbers = raw_sales.select(
        "date_key", parse_transaction_number(F.col("transaction_id")).alias("number")
    )
    start_sentinels = (
        raw_sales.select("date_key").distinct().withColumn("number", F.lit(0))
    )
    gaps = find_missing_ranges(numbers.union(start_sentinels), "number", ["date_key"])
    return gaps.withColumn(
        "n_missing", F.col("last_missing") - F.col("first_missing") + 1
    )


def find_product_name_variants(raw_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Find product names that differ from the master. Gold has no product ID, so each looks like a separate product."""
    totals = (
        with_typed_measures(raw_sales)
        .groupBy("product_id", "product_name")
        .agg(F.count("*").alias("n_sales"), F.sum("sales_amount").alias("revenue"))
    )
    master = products.select(
        F.col("id").alias("product_id"), F.col("name").alias("master_name")
    )
    product_name = F.col("product_name")
    master_name = F.col("master_name")
    normalized_match = F.lower(F.trim(product_name)) == F.lower(F.trim(master_name))
    kind = (
        F.when(product_name.isNull(), "MISSING")
        .when(normalized_match, "CASE_OR_SPACE")
        .otherwise("OTHER")
    )
    variants = totals.join(master, "product_id").filter(
        ~product_name.eqNullSafe(master_name)
    )
    return variants.select(
        "product_id",
        "master_name",
        "product_name",
        kind.alias("kind"),
        "n_sales",
        "revenue",
    )
