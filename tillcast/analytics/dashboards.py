"""Dashboard aggregations of sales by weather."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.analytics.store_days import get_latest_daily_weather, sales_aggregates
from tillcast.functions.times import SECONDS_PER_HOUR, iso_weekday, week_start
from tillcast.operators.keyed import join_summary
from tillcast.operators.sizing import num_grouping_partitions
from tillcast.plans.sales import sales_with_store_and_day, with_product_attributes
from tillcast.plans.silver import STORE_DAY_KEYS, select_observations
from tillcast.schemas import MONEY_TOTAL
from tillcast.scratch import materialize

_PRODUCT_BUCKETS = 8


def _rollup_aggregates() -> list[Column]:
    return [
        F.sum("n_sales").alias("n_sales"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
    ]


def aggregate_weekly_by_condition(raw_sales: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute gold totals per week and weather condition without building the gold table.

    Gold repeats a store-day's sales once per observation, so its totals are weighted by the observation count.
    """
    daily_sales = (
        sales_with_store_and_day(raw_sales)
        .groupBy(*STORE_DAY_KEYS)
        .agg(*sales_aggregates())
    )
    daily_totals = (
        daily_sales.join(select_observations(silver), STORE_DAY_KEYS)
        .groupBy(*STORE_DAY_KEYS, "weather_condition")
        .agg(
            *_rollup_aggregates(),
            F.sum(F.col("n_sales") * F.col("temperature_celsius")).alias("degrees"),
            F.sum(
                F.when(F.col("temperature_celsius").isNotNull(), F.col("n_sales"))
            ).alias("n_measured"),
        )
    )
    return daily_totals.groupBy(
        week_start(F.col("day")).alias("week_start"), "weather_condition"
    ).agg(
        F.sum("n_sales").alias("n_rows"),
        F.count("*").alias("n_store_days"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        (F.sum("degrees") / F.sum("n_measured")).alias("avg_temperature"),
        (F.sum("revenue").cast("double") / F.count("*")).alias("revenue_per_store_day"),
    )


def aggregate_by_temperature_band(gold: DataFrame, band_width: int = 5) -> DataFrame:
    """Compute each product's sales totals and share of sales per temperature band.

    Temperatures whose band would overflow a 64-bit integer are grouped into a null band.
    """
    whole_degrees = F.when(
        F.abs("temperature_celsius") < 2.0**63, F.floor("temperature_celsius")
    )
    band_start = (whole_degrees - F.pmod(whole_degrees, F.lit(band_width))).alias(
        "band_start"
    )
    totals = (
        gold.filter(F.col("temperature_celsius").isNotNull())
        .groupBy(band_start, "product_name")
        .agg(*sales_aggregates())
    )
    product_totals = materialize(totals.withColumnRenamed("n_sales", "n_rows"), "bands")
    band_totals = product_totals.groupBy(F.col("band_start").alias("band")).agg(
        F.sum("n_rows").alias("band_rows")
    )
    share = (F.col("n_rows") / F.col("band_rows")).alias("share_of_band")
    return join_summary(
        product_totals, band_totals, F.col("band_start").eqNullSafe(F.col("band"))
    ).select(*product_totals.columns, share)


def build_revenue_cube(
    raw_sales: DataFrame, silver: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of sales totals by region, category and weather condition; ``rolled_up`` is the grouping ID.

    The cube expands its input eightfold, so sales are pre-aggregated to one row per store, category and condition.
    That row count grows with the number of stores, so each step first repartitions according to the input size.
    """
    sales = with_product_attributes(sales_with_store_and_day(raw_sales), products)
    n_partitions = num_grouping_partitions(raw_sales)
    # Salt with the input partition ID to spread a skewed store-day across tasks.
    partial_totals = (
        sales.select(
            *STORE_DAY_KEYS,
            "category",
            "units_sold",
            "sales_amount",
            F.spark_partition_id().alias("_source"),
        )
        .repartition(n_partitions, *STORE_DAY_KEYS, "_source")
        .groupBy(*STORE_DAY_KEYS, "_source", "category")
        .agg(*sales_aggregates())
    )
    store_totals = (
        partial_totals.repartition(n_partitions, *STORE_DAY_KEYS)
        .join(
            get_latest_daily_weather(silver).repartition(n_partitions, *STORE_DAY_KEYS),
            STORE_DAY_KEYS,
            "left",
        )
        .repartition(n_partitions, "store_id")
        .groupBy("store_id", "category", "weather_condition")
        .agg(*_rollup_aggregates())
    )
    dimensions = ["region", "category", "weather_condition"]
    cube = (
        store_totals.join(
            stores.select("store_id", "region").repartition(n_partitions, "store_id"),
            "store_id",
            "left",
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.count_distinct("store_id").alias("n_stores"),
            *_rollup_aggregates(),
        )
    )
    return cube.select(
        "rolled_up", *dimensions, "n_sales", "n_stores", "units", "revenue"
    )


def rank_top_products(gold: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top products by revenue per store and weather condition, breaking ties by ascending product name.

    There are nearly as many groups as sales, so the shuffle before aggregation is sized to the input. Products are
    hashed into buckets to spread a skewed store, and only the top rows of each bucket reach the final ranking.
    """
    group_keys = ["store_id", "weather_condition"]
    product_totals = (
        gold.dropna(subset=["weather_condition", "product_name", "sales_amount"])
        .withColumn("_lot", F.pmod(F.xxhash64("product_name"), F.lit(_PRODUCT_BUCKETS)))
        .repartition(num_grouping_partitions(gold), *group_keys, "_lot")
        .groupBy(*group_keys, "_lot", "product_name")
        .agg(F.sum("sales_amount").alias("revenue"), F.count("*").alias("n_rows"))
    )
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("revenue"), "product_name")
    )
    ranked_products = product_totals.select(
        *group_keys, rank.alias("place"), "product_name", "revenue", "n_rows"
    )
    return ranked_products.filter(F.col("place") <= top_n)


def build_hourly_profile(raw_sales: DataFrame, silver: DataFrame) -> DataFrame:
    """Aggregate sales by weekday and hour for wet and dry days, in a single scan of the sales."""
    sale_hour = (
        F.floor(F.col("second") / SECONDS_PER_HOUR).cast("int").alias("sale_hour")
    )
    hourly_sales = (
        sales_with_store_and_day(raw_sales)
        .groupBy(*STORE_DAY_KEYS, sale_hour)
        .agg(*sales_aggregates())
    )
    with_weather = hourly_sales.join(
        get_latest_daily_weather(silver).filter(F.col("is_wet").isNotNull()),
        STORE_DAY_KEYS,
    )
    # Each store-day has exactly one first hour, so counting first hours gives the number of distinct store-days.
    flagged_hours = with_weather.withColumn(
        "is_first",
        F.col("sale_hour")
        == F.min("sale_hour").over(Window.partitionBy(*STORE_DAY_KEYS)),
    )
    profile = flagged_hours.groupBy(
        "is_wet", iso_weekday(F.col("day")).alias("iso_weekday"), "sale_hour"
    ).agg(*_rollup_aggregates(), F.count_if("is_first").alias("n_first"))
    with_day_counts = profile.withColumn(
        "n_store_days",
        F.sum("n_first").over(Window.partitionBy("is_wet", "iso_weekday")),
    )
    return with_day_counts.drop("units", "n_first").withColumn(
        "sales_per_store_day", F.col("n_sales") / F.col("n_store_days")
    )
