"""Temporal and spatial matching of sales to weather, for cases where an equi-join on store and day is not enough."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.analytics.store_days import get_latest_daily_weather
from tillcast.functions.geo import is_located
from tillcast.functions.times import (
    SECONDS_PER_HOUR,
    STORE_TIMEZONE,
    local_time_to_timestamp,
)
from tillcast.operators.asof import asof_join
from tillcast.operators.columns import with_column_no_pushdown
from tillcast.operators.components import connected_components
from tillcast.operators.keyed import join_summary
from tillcast.operators.salting import sample_for_skew
from tillcast.operators.spatial import (
    COORDINATES,
    find_nearest_within_radius,
    sum_weight_within_radius,
)
from tillcast.plans.gold import SALE_MEASURES, join_sales_to_weather
from tillcast.plans.sales import sales_with_store_and_day, parse_sales
from tillcast.plans.silver import STORE_DAY_KEYS, select_observations
from tillcast.scratch import materialize


def with_daily_weather(raw_sales: DataFrame, silver: DataFrame) -> DataFrame:
    """Left-join sales to the day's latest observation. Each sale appears once, so totals match the point-of-sale data."""
    return join_sales_to_weather(
        raw_sales, get_latest_daily_weather(silver), how="left"
    ).select(
        "date_key",
        "transaction_id",
        "store_id",
        F.col("day").alias("sale_date"),
        "product_id",
        *SALE_MEASURES,
        "temperature_celsius",
        "humidity_percent",
        "weather_condition",
    )


def latest_reading_before_sale(
    raw_sales: DataFrame,
    silver: DataFrame,
    zone: str = STORE_TIMEZONE,
    max_age_hours: int = 48,
) -> DataFrame:
    """As-of join each sale to its store's latest preceding reading. Sale times are local to the time zone ``zone``."""

    def with_sale_timestamp(df: DataFrame) -> DataFrame:
        return with_column_no_pushdown(
            parse_sales(df),
            "sold_at",
            local_time_to_timestamp(F.col("day"), F.col("second"), zone),
        )

    matched_sales = asof_join(
        with_sale_timestamp(raw_sales),
        select_observations(silver).drop("day"),
        key="store_id",
        event_time="sold_at",
        reading_time="observed_at",
        tie_break="filed_on",
        max_age_seconds=max_age_hours * SECONDS_PER_HOUR,
        sample=with_sale_timestamp(sample_for_skew(raw_sales)),
    )
    age_seconds = (F.unix_seconds("sold_at") - F.unix_seconds("observed_at")).alias(
        "age_seconds"
    )
    sale_cols = ["date_key", "transaction_id", "store_id", "sales_amount", "sold_at"]
    return matched_sales.select(
        *sale_cols,
        "observed_at",
        age_seconds,
        "temperature_celsius",
        "weather_condition",
    )


def _filter_geolocated_stores(stores: DataFrame) -> DataFrame:
    return stores.filter(is_located(F.col("latitude"), F.col("longitude"))).select(
        "store_id", *COORDINATES
    )


def impute_from_nearest_store(
    raw_sales: DataFrame, silver: DataFrame, stores: DataFrame, radius_km: float = 10.0
) -> DataFrame:
    """Impute weather for store-days with sales but no observation from the nearest store within ``radius_km`` that has one."""
    geolocated_stores = _filter_geolocated_stores(stores)
    weather = materialize(
        get_latest_daily_weather(silver).select(
            *STORE_DAY_KEYS, "temperature_celsius", "weather_condition"
        ),
        "daily-weather",
    )
    daily_sales = (
        sales_with_store_and_day(raw_sales)
        .groupBy(*STORE_DAY_KEYS)
        .agg(F.count("*").alias("n_sales"))
    )
    unmatched_days = materialize(
        daily_sales.join(weather, STORE_DAY_KEYS, "left_anti").join(
            geolocated_stores, "store_id", "left"
        ),
        "needy",
    )

    join_keys = ["day", *COORDINATES]
    donors = (
        weather.join(geolocated_stores, "store_id")
        .groupBy(*join_keys)
        .agg(F.min("store_id").alias("donor_store_id"))
    )
    nearest_donors = find_nearest_within_radius(
        unmatched_days.select(*join_keys).dropna().distinct(),
        donors,
        "donor_store_id",
        radius_km,
        keys=["day"],
    )
    imputed_weather = nearest_donors.join(
        weather.withColumnRenamed("store_id", "donor_store_id"),
        ["donor_store_id", "day"],
    )
    return unmatched_days.join(imputed_weather, join_keys, "left").select(
        "store_id",
        F.col("day").alias("sale_date"),
        "n_sales",
        "donor_store_id",
        "distance_km",
        "temperature_celsius",
        "weather_condition",
    )


def build_weather_zones(stores: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Cluster stores into zones, the connected components of neighbours within ``radius_km``, keyed by minimum store ID."""
    geolocated_stores = _filter_geolocated_stores(stores)
    neighbour_counts = materialize(
        sum_weight_within_radius(
            geolocated_stores.groupBy(*COORDINATES).count(), "count", radius_km
        ),
        "reach",
    )
    components = connected_components(
        neighbour_counts, "patch", "other_patch"
    ).withColumnRenamed("node", "patch")
    locations = (
        neighbour_counts.groupBy(*COORDINATES, "patch")
        .agg((F.sum("count") - 1).alias("n_neighbours"))
        .join(components, "patch", "left")
    )

    zone_members = geolocated_stores.join(locations, COORDINATES).select(
        "store_id", "n_neighbours", F.coalesce("component", "patch").alias("zone")
    )
    zone_members = materialize(zone_members, "zone-members")
    zones = zone_members.groupBy("zone").agg(
        F.min("store_id").alias("zone_id"), F.count("*").alias("zone_size")
    )
    return stores.join(
        join_summary(zone_members, zones, "zone"), "store_id", "left"
    ).select(
        "store_id",
        F.coalesce("zone_id", "store_id").alias("zone_id"),
        F.coalesce("zone_size", F.lit(1)).alias("zone_size"),
        F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours"),
    )
