"""Sketch-style summaries of the gold table, for aggregations that would otherwise reshuffle nearly all of it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.keyed import join_summary
from tillcast.plans.gold import join_sales_to_weather
from tillcast.plans.sales import sales_with_store_and_day
from tillcast.plans.silver import STORE_DAY_KEYS, select_observations
from tillcast.schemas import MONEY
from tillcast.scratch import materialize

# 2^14 HyperLogLog registers have a standard error of 0.8%; a KLL sketch of this size has a rank error near 0.04%.
HLL_LOG_REGISTERS = 14
KLL_SIZE = 8192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_assortment_reach(gold: DataFrame) -> DataFrame:
    """Estimate distinct stores and store-product pairs per weather condition and day, plus an all-days rollup.

    The rollup row has a null ``sale_date`` and is the union of the daily sketches, so gold is scanned only once.
    """
    daily_sketches = (
        gold.dropna(subset=["weather_condition", "product_name"])
        .groupBy("weather_condition", "sale_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("store_id"), HLL_LOG_REGISTERS).alias("stores"),
            F.hll_sketch_agg(
                F.xxhash64("store_id", "product_name"), HLL_LOG_REGISTERS
            ).alias("store_products"),
        )
    )
    with_rollup_rows = daily_sketches.withColumn(
        "sale_date", F.explode(F.array("sale_date", F.lit(None)))
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("stores", "store_products")
    )
    return with_rollup_rows.groupBy("weather_condition", "sale_date").agg(
        F.sum("n_rows").alias("n_rows"), *estimates
    )


def estimate_amount_quantiles(
    raw_sales: DataFrame, silver: DataFrame, stores: DataFrame
) -> DataFrame:
    """Estimate ``QUANTILES`` of gold sale amounts per region and weather condition.

    The sketch stores integer cents, so each estimate is an actual amount from the data, even for very large values.
    Regions are joined to the observations rather than to gold, which avoids a second shuffle of the sales.
    """
    regional_observations = select_observations(silver).join(
        stores.select("store_id", "region"), "store_id", "left"
    )
    weather = materialize(
        regional_observations.select(*STORE_DAY_KEYS, "region", "weather_condition"),
        "regional-weather",
    )
    sales = join_sales_to_weather(raw_sales, weather).filter(
        F.col("sales_amount").isNotNull()
    )
    sketch = F.kll_sketch_agg_bigint(
        (F.col("sales_amount") * 100).cast("bigint"), KLL_SIZE
    )
    group_quantiles = sales.groupBy("region", "weather_condition").agg(
        F.count("*").alias("n_rows"),
        F.kll_sketch_get_quantile_bigint(sketch, F.lit(list(QUANTILES.values()))).alias(
            "cents"
        ),
    )
    quantile_cols = {
        name: (F.col("cents")[index].cast("decimal(20,0)") / 100).cast(MONEY)
        for index, name in enumerate(QUANTILES)
    }
    return group_quantiles.withColumns(quantile_cols).drop("cents")


def find_heavy_hitters(
    raw_sales: DataFrame, silver: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Find the store-product pairs that account for at least 1 / ``inverse_support`` of a condition's gold rows.

    A pair's count cannot exceed its store's, and at most ``inverse_support`` stores per condition meet the threshold.
    A first pass finds these candidate stores from store-day counts, and only their sales are then counted by product.
    This shuffles as little data as a sketch would, and the counts are exact.
    """
    product_sales = raw_sales.filter(F.col("product_name").isNotNull())
    weather = (
        select_observations(silver)
        .select(*STORE_DAY_KEYS, "weather_condition")
        .dropna()
    )
    daily_counts = (
        sales_with_store_and_day(product_sales).groupBy(*STORE_DAY_KEYS).count()
    )
    observed_days = materialize(
        daily_counts.join(weather, STORE_DAY_KEYS), "observed-days"
    )

    store_keys = ["weather_condition", "store_id"]
    condition_counts = observed_days.groupBy("weather_condition").agg(
        F.sum("count").alias("condition_rows")
    )
    store_counts = observed_days.groupBy(*store_keys).agg(F.sum("count").alias("count"))
    is_heavy_hitter = F.col("count") * inverse_support >= F.col("condition_rows")
    candidate_stores = (
        join_summary(store_counts, condition_counts, "weather_condition")
        .filter(is_heavy_hitter)
        .drop("count")
    )
    candidate_days = materialize(
        observed_days.drop("count").join(candidate_stores, store_keys), "heavy-stores"
    )

    heavy_hitters = (
        join_sales_to_weather(product_sales, candidate_days)
        .groupBy(*store_keys, "product_name", "condition_rows")
        .count()
        .filter(is_heavy_hitter)
    )
    return heavy_hitters.select(
        *store_keys,
        "product_name",
        F.col("count").alias("approx_rows"),
        "condition_rows",
    )
