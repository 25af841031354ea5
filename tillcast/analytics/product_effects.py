"""Effects of weather on product demand.

A product counts as zero on store-days when it did not sell. These zeros are never materialized: they contribute
nothing to sums of cross products, so every statistic can be derived from the days with sales and a few totals.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.plans.gold import join_sales_to_weather
from tillcast.plans.sales import sales_with_store_and_day
from tillcast.plans.silver import STORE_DAY_KEYS
from tillcast.scratch import materialize


def _filter_complete_store_days(
    store_days: DataFrame, reading_cols: Sequence[str]
) -> DataFrame:
    """Return the store-days with no nulls in ``reading_cols``, materialized because they are read twice."""
    daily_readings = store_days.select(
        "store_id", F.col("sale_date").alias("day"), "n_sales", *reading_cols
    )
    return materialize(daily_readings.dropna(), "store-days")


def compute_wet_day_lift(raw_sales: DataFrame, store_days: DataFrame) -> DataFrame:
    """Compute each product's ratio of units per wet store-day to units per dry store-day."""
    complete_days = _filter_complete_store_days(store_days, ["is_wet"])
    is_wet = F.col("is_wet")
    day_counts = complete_days.select(F.count_if(is_wet), F.count_if(~is_wet)).first()
    n_wet_days, n_dry_days = (F.lit(count).cast("bigint") for count in day_counts)
    product_units = (
        join_sales_to_weather(
            raw_sales.filter(F.col("product_id").isNotNull()), complete_days
        )
        .groupBy("product_id")
        .agg(
            F.coalesce(F.sum(F.when(is_wet, F.col("units_sold"))), F.lit(0)).alias(
                "wet_units"
            ),
            F.coalesce(F.sum(F.when(~is_wet, F.col("units_sold"))), F.lit(0)).alias(
                "dry_units"
            ),
        )
    )
    lift = F.try_divide(
        F.try_divide("wet_units", n_wet_days), F.try_divide("dry_units", n_dry_days)
    )
    return product_units.withColumns(
        {"wet_days": n_wet_days, "dry_days": n_dry_days, "lift": lift}
    )


@dataclass(frozen=True)
class ShareMoments:
    """Sufficient statistics for a least-squares fit of each item's share of store-day sales on weather readings.

    ``means`` and ``scatter`` (centred sums of cross products) describe the readings over all ``n_days``. ``items``
    has the columns ``n_selling_days``, ``mean_share``, ``share_scatter`` (null for a constant share) and
    ``co_scatter``, an array with one centred sum of cross products per reading.
    """

    n_days: int
    means: np.ndarray
    scatter: np.ndarray
    items: DataFrame


def _compute_reading_moments(
    store_days: DataFrame, reading_cols: Sequence[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    readings = [F.col(name).cast("double") for name in reading_cols]
    n_days, means, has_variance, covariances = store_days.select(
        F.count("*"),
        F.array(*map(F.avg, readings)),
        F.array(*(F.min(reading) < F.max(reading) for reading in readings)),
        F.array(*(F.array(*(F.covar_pop(a, b) for b in readings)) for a in readings)),
    ).first()
    # A constant reading must have a scatter of exactly 0, regardless of floating-point error.
    variance_mask = np.outer(
        np.array(has_variance, dtype=bool), np.array(has_variance, dtype=bool)
    )
    scatter = np.where(variance_mask, np.array(covariances, dtype=float) * n_days, 0.0)
    return n_days, np.array(means, dtype=float), scatter


def compute_share_moments(
    sales: DataFrame, item_col: str, store_days: DataFrame, reading_cols: Sequence[str]
) -> ShareMoments:
    """Compute moments per non-null ``item_col`` value in dated ``sales``, over store-days with no nulls in ``reading_cols``."""
    complete_days = _filter_complete_store_days(store_days, reading_cols)
    n_days, means, scatter = _compute_reading_moments(complete_days, reading_cols)
    item_counts = (
        sales.filter(F.col(item_col).isNotNull())
        .groupBy(*STORE_DAY_KEYS, item_col)
        .count()
        .join(complete_days, STORE_DAY_KEYS)
    )

    share = F.col("count") / F.col("n_sales")
    n_selling_days = F.count("*")
    between_group_scatter = (
        F.avg(share) ** 2 * n_selling_days * (1 - n_selling_days / n_days)
    )
    has_variance = (n_selling_days < n_days) | (F.min(share) < F.max(share))
    centred_readings = (
        F.col(name).cast("double") - float(mean)
        for name, mean in zip(reading_cols, means, strict=True)
    )
    item_moments = item_counts.groupBy(item_col).agg(
        n_selling_days.alias("n_selling_days"),
        (F.sum(share) / n_days).alias("mean_share"),
        F.when(
            has_variance, F.var_pop(share) * n_selling_days + between_group_scatter
        ).alias("share_scatter"),
        F.array(*(F.sum(share * reading) for reading in centred_readings)).alias(
            "co_scatter"
        ),
    )
    return ShareMoments(n_days, means, scatter, item_moments)


def compute_weather_correlation(
    raw_sales: DataFrame, store_days: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation of each product's share of store-day sales with temperature and with humidity."""
    reading_cols = ["temperature_celsius", "humidity_percent"]
    moments = compute_share_moments(
        sales_with_store_and_day(raw_sales), "product_id", store_days, reading_cols
    )

    def correlation(reading_index: int) -> Column:
        scatter_product = F.col("share_scatter") * float(
            moments.scatter[reading_index, reading_index]
        )
        return F.try_divide(F.col("co_scatter")[reading_index], F.sqrt(scatter_product))

    return moments.items.select(
        "product_id",
        F.lit(moments.n_days).cast("bigint").alias("n_store_days"),
        "n_selling_days",
        correlation(0).alias("temperature_corr"),
        correlation(1).alias("humidity_corr"),
    )
