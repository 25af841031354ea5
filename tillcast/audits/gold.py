"""Audits of rows dropped or duplicated by the weather join, and reconciliation with the serving table.

These audits do not build gold. Sales are aggregated per store and day before being joined to the observations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.plans.gold import FOLDER_STORE_DAY_KEYS, observations_by_folder
from tillcast.plans.notices import decode_messages
from tillcast.plans.sales import parse_sales
from tillcast.plans.silver import STORE_DAY_KEYS, select_observations
from tillcast.schemas import MONEY_TOTAL
from tillcast.scratch import materialize


def _aggregate_sales_per_store_day(raw_sales: DataFrame, *extra_keys: str) -> DataFrame:
    return (
        parse_sales(raw_sales)
        .groupBy(*extra_keys, *STORE_DAY_KEYS)
        .agg(F.count("*").alias("n_sales"), F.sum("sales_amount").alias("revenue"))
    )


def count_daily_run_rows(raw_sales: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the weather, sales, gold and dropped sales rows for each scheduled run."""
    joined = _aggregate_sales_per_store_day(raw_sales, "date_key").join(
        observations_by_folder(silver), FOLDER_STORE_DAY_KEYS, "left"
    )
    sales_counts = joined.groupBy("date_key").agg(
        F.sum("n_sales").alias("sales_rows"),
        F.sum(F.when(F.col("observed_at").isNotNull(), F.col("n_sales"))).alias(
            "gold_rows"
        ),
    )
    run_counts = (
        silver.groupBy("date_key")
        .agg(F.count("*").alias("weather_rows"))
        .join(sales_counts, "date_key", "full")
        .fillna(0)
    )
    dropped_rows = F.col("sales_rows") - F.col("gold_rows")
    return run_counts.withColumnRenamed("date_key", "run_date").withColumn(
        "dropped_rows", dropped_rows
    )


def summarize_unmatched_sales(raw_sales: DataFrame, silver: DataFrame) -> DataFrame:
    """Aggregate sales and revenue per daily batch by join outcome: matched, or the first reason for no match."""
    silver = materialize(silver, "silver")
    present = F.lit(True)
    observed_days = (
        select_observations(silver)
        .select(*STORE_DAY_KEYS, present.alias("is_observed"))
        .distinct()
    )
    documents = silver.select(
        "store_id",
        F.col("date_key").alias("day"),
        F.col("timestamp").isNotNull().alias("has_time"),
    )
    covered_stores = silver.select("store_id", present.alias("is_covered")).distinct()
    outcome = (
        F.when(F.col("store_id").isNull(), "NULL_STORE")
        .when(F.col("day").isNull(), "BAD_DATE")
        .when(F.col("is_observed"), "MATCHED")
        .when(F.col("is_covered").isNull(), "STORE_WITHOUT_WEATHER")
        .when(F.col("has_time").isNull(), "NO_DOCUMENT")
        .when(F.col("has_time"), "OTHER_DAY")
        .otherwise("NO_TIME")
    )
    sales = _aggregate_sales_per_store_day(raw_sales, "date_key")
    joined = (
        sales.join(observed_days, STORE_DAY_KEYS, "left")
        .join(documents, STORE_DAY_KEYS, "left")
        .join(covered_stores, "store_id", "left")
    )
    return joined.groupBy("date_key", outcome.alias("outcome")).agg(
        F.sum("n_sales").alias("n_sales"),
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
    )


def find_join_fanout(raw_sales: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the store-days whose sales are duplicated in gold by join fan-out, with the overstated revenue."""
    n_observations = F.col("n_observations")
    observation_counts = (
        select_observations(silver)
        .groupBy(*STORE_DAY_KEYS)
        .agg(
            F.count("*").alias("n_observations"),
            F.count_distinct("weather_condition").alias("n_conditions"),
        )
    )
    return (
        _aggregate_sales_per_store_day(raw_sales)
        .join(observation_counts.filter(n_observations > 1), STORE_DAY_KEYS)
        .select(
            "store_id",
            F.col("day").alias("sale_date"),
            "n_sales",
            "n_observations",
            (F.col("n_sales") * n_observations).alias("gold_rows"),
            "n_conditions",
            "revenue",
            (F.col("revenue") * (n_observations - 1))
            .cast("decimal(38,2)")
            .alias("overstated_revenue"),
        )
    )


def reconcile_with_serving_table(
    raw_sales: DataFrame, silver: DataFrame, messages: DataFrame, served: DataFrame
) -> DataFrame:
    """Compare gold, the message queue and the serving table per day, and assign a reconciliation ``state``."""
    gold_totals = (
        _aggregate_sales_per_store_day(raw_sales)
        .join(select_observations(silver), STORE_DAY_KEYS)
        .groupBy(F.col("day").alias("sale_date"))
        .agg(
            F.sum("n_sales").alias("gold_rows"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("gold_revenue"),
        )
    )
    served_totals = (
        served.filter(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(
            F.count("*").alias("served_rows"),
            F.sum("sales_amount").alias("served_revenue"),
            F.count_distinct("loaded_at").alias("n_loads"),
        )
    )
    dated_messages = decode_messages(messages).filter(F.col("date_key").isNotNull())
    request_counts = dated_messages.groupBy(F.col("date_key").alias("sale_date")).agg(
        F.count_distinct("request_id").alias("n_requests")
    )
    daily_totals = gold_totals.join(served_totals, "sale_date", "full").join(
        request_counts, "sale_date", "full"
    )

    no_gold = F.col("gold_rows") == 0
    not_served = F.col("served_rows") == 0
    totals_match = (F.col("gold_rows") == F.col("served_rows")) & F.col(
        "gold_revenue"
    ).eqNullSafe(F.col("served_revenue"))
    state = (
        F.when(no_gold & not_served, "NO_DATA")
        .when(no_gold, "SERVED_ONLY")
        .when(not_served & (F.col("n_requests") == 0), "UNANNOUNCED")
        .when(not_served, "PENDING")
        .when(totals_match, "MATCH")
        .otherwise("MISMATCH")
    )
    return daily_totals.fillna(
        0, ["gold_rows", "served_rows", "n_requests", "n_loads"]
    ).select(
        *gold_totals.columns,
        "served_rows",
        "served_revenue",
        "n_requests",
        "n_loads",
        state.alias("state")
    )
