"""Query entry points that run the analytics reports on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.analytics import (
    dashboards,
    product_effects,
    sketches,
    store_days,
    weather_matching,
)
from tillcast.plans.gold import gold_rows
from tillcast.plans.inputs import load_sales_and_silver
from tillcast.sources.tables import Tables


def _load_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_rows(*load_sales_and_silver(spark, data_dir))


def store_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily sales totals joined to that day's weather."""
    return store_days.summarize_store_days(*load_sales_and_silver(spark, data_dir))


def rolling_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's rolling seven-day sales and weather metrics, and its revenue a week earlier."""
    return store_days.compute_rolling_week(store_day_summary(spark, data_dir))


def weather_change_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-over-day change in sales for each weather condition transition."""
    return store_days.compute_weather_change_response(
        store_day_summary(spark, data_dir)
    )


def wet_spell_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's runs of consecutive wet days, with the sales during and after each run."""
    return store_days.find_wet_spells(store_day_summary(spark, data_dir))


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store-days whose sales are outliers relative to the store's median in similar weather."""
    return store_days.find_outlier_days(store_day_summary(spark, data_dir))


def sales_by_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sales and revenue per weather condition."""
    return dashboards.aggregate_weekly_by_condition(
        *load_sales_and_silver(spark, data_dir)
    )


def temperature_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's sales and share of sales per five-degree temperature band."""
    return dashboards.aggregate_by_temperature_band(_load_gold(spark, data_dir))


def region_category_weather_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by region, category and weather condition, with all subtotals."""
    tables = Tables(spark, data_dir)
    return dashboards.build_revenue_cube(
        *load_sales_and_silver(spark, data_dir),
        tables.read("dim_store"),
        tables.read("dim_product")
    )


def top_products_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue per store and weather condition."""
    return dashboards.rank_top_products(_load_gold(spark, data_dir))


def hourly_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by weekday and hour for wet and dry days."""
    return dashboards.build_hourly_profile(*load_sales_and_silver(spark, data_dir))


def product_wet_day_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's lift in units sold on wet days relative to dry days."""
    return product_effects.compute_wet_day_lift(
        Tables(spark, data_dir).read("raw_sales"), store_day_summary(spark, data_dir)
    )


def product_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of each product's share of sales with temperature and humidity."""
    return product_effects.compute_weather_correlation(
        Tables(spark, data_dir).read("raw_sales"), store_day_summary(spark, data_dir)
    )


def sales_with_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its store's weather for that day, without dropping or duplicating sales."""
    return weather_matching.with_daily_weather(*load_sales_and_silver(spark, data_dir))


def asof_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the latest preceding weather reading for its store."""
    return weather_matching.latest_reading_before_sale(
        *load_sales_and_silver(spark, data_dir)
    )


def nearest_store_weather_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather imputed from the nearest store for store-days with no observation."""
    return weather_matching.impute_from_nearest_store(
        *load_sales_and_silver(spark, data_dir),
        Tables(spark, data_dir).read("dim_store")
    )


def shared_weather_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zones of stores close enough to share one weather request."""
    return weather_matching.build_weather_zones(
        Tables(spark, data_dir).read("dim_store")
    )


def approx_assortment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of stores and store-product pairs with sales per weather condition."""
    return sketches.estimate_assortment_reach(_load_gold(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of sale amounts per region and weather condition."""
    return sketches.estimate_amount_quantiles(
        *load_sales_and_silver(spark, data_dir),
        Tables(spark, data_dir).read("dim_store")
    )


def approx_heavy_store_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store-product pairs that account for a large share of sales per weather condition."""
    return sketches.find_heavy_hitters(*load_sales_and_silver(spark, data_dir))
