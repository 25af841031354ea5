"""Query entry points that run the models on a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.analytics.queries import store_day_summary
from tillcast.models import category_regression, demand, segments, wet_weather
from tillcast.plans.silver import flatten_documents
from tillcast.sources.lake import Lake
from tillcast.sources.tables import Tables

FIRST_HELD_OUT = date(2024, 3, 18)


def fit_weather_demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multiplicative daily sales factors for each store, weekday and weather condition."""
    return demand.fit_demand_factors(store_day_summary(spark, data_dir))


def weather_adjusted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store-day's sales count with the weather effect removed."""
    return demand.adjust_for_weather(store_day_summary(spark, data_dir))


def category_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each category's share of sales on temperature, humidity and rain."""
    tables = Tables(spark, data_dir)
    return category_regression.fit_category_shares(
        tables.read("raw_sales"),
        store_day_summary(spark, data_dir),
        tables.read("dim_product"),
    )


def forecast_store_demand(
    spark: SparkSession, data_dir: str, holdout_start: date = FIRST_HELD_OUT
) -> DataFrame:
    """Forecast the sales count of each store-day on or after ``holdout_start``, training on earlier days."""
    model = demand.DemandModel(Lake.temporary(spark))
    return demand.backtest(
        model, store_day_summary(spark, data_dir), holdout_start
    ).forecasts


def infer_wet_weather(
    spark: SparkSession, data_dir: str, holdout_start: date = FIRST_HELD_OUT
) -> DataFrame:
    """Predict the probability of wet weather for unlabelled observations and those on or after ``holdout_start``."""
    return wet_weather.predict_wet_probability(
        flatten_documents(Tables(spark, data_dir).read("raw_weather")), holdout_start
    )


def segment_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by product category mix."""
    return segments.cluster_stores(
        *map(Tables(spark, data_dir).read, ("raw_sales", "dim_store", "dim_product"))
    )
