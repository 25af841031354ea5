"""Fit a least-squares regression per product category from a single aggregation.

Every category is fitted on the same store-days, so they share one 3 x 3 system of normal equations.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.analytics.product_effects import compute_share_moments
from tillcast.plans.sales import sales_with_store_and_day, with_product_attributes

_COEFFICIENT_COLUMNS = {
    "temperature_celsius": "temperature_coef",
    "humidity_percent": "humidity_coef",
    "is_wet": "wet_coef",
}
_COLLINEARITY_THRESHOLD = 1e-12


def _invert_scatter_matrix(scatter: np.ndarray) -> list[list[float | None]]:
    """Invert the feature scatter matrix, or return all nulls if any feature is constant or collinear."""
    scale = np.sqrt(np.outer(np.diag(scatter), np.diag(scatter)))
    if (
        not scale.all()
        or np.linalg.eigvalsh(scatter / scale).min() < _COLLINEARITY_THRESHOLD
    ):
        return np.full(scatter.shape, None).tolist()
    return (np.linalg.inv(scatter / scale) / scale).tolist()


def fit_category_shares(
    raw_sales: DataFrame, store_days: DataFrame, products: DataFrame
) -> DataFrame:
    """Regress each category's share of a store-day's sales on temperature, humidity and rain."""
    moments = compute_share_moments(
        with_product_attributes(sales_with_store_and_day(raw_sales), products),
        "category",
        store_days,
        list(_COEFFICIENT_COLUMNS),
    )
    co_scatter = [F.col("co_scatter")[i] for i in range(len(_COEFFICIENT_COLUMNS))]

    def dot(left: list, right: list[Column]) -> Column:
        return sum(
            F.lit(a).cast("double") * b for a, b in zip(left, right, strict=True)
        )

    slopes = [dot(row, co_scatter) for row in _invert_scatter_matrix(moments.scatter)]
    return moments.items.select(
        "category",
        F.lit(moments.n_days).cast("bigint").alias("n_store_days"),
        (F.col("mean_share") - dot(moments.means.tolist(), slopes)).alias("intercept"),
        *(
            slope.alias(name)
            for slope, name in zip(slopes, _COEFFICIENT_COLUMNS.values(), strict=True)
        ),
        F.try_divide(dot(slopes, co_scatter), "share_scatter").alias("r_squared"),
    )
