"""Multiplicative model of daily store demand, with factors for store size, weekday and weather."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.times import iso_weekday
from tillcast.operators.columns import union_all
from tillcast.operators.factors import fit_factors
from tillcast.scratch import materialize
from tillcast.sources.editions import VersionedTable
from tillcast.sources.lake import Lake

log = logging.getLogger(__name__)

_EFFECTS = ["weekday", "condition"]
_FORECAST_SWEEPS = 3
# Shrinkage: a weekday or condition needs about this many sales before its data outweighs the no-effect prior.
_PRIOR_SALES = 50.0


def _with_effect_levels(store_days: DataFrame) -> DataFrame:
    levels = {
        "store": F.col("store_id"),
        "weekday": iso_weekday(F.col("sale_date")).cast("string"),
        "condition": F.col("weather_condition"),
    }
    return store_days.withColumns(levels)


def _weighted_mean_factor() -> Column:
    return F.sum(F.col("factor") * F.col("n_rows")) / F.sum("n_rows")


def _with_forecast_levels(store_days: DataFrame) -> DataFrame:
    """Add effect levels for forecasting, lowercasing the condition and treating null as its own level."""
    return _with_effect_levels(store_days).withColumn(
        "condition", F.coalesce(F.lower("condition"), F.lit(""))
    )


def fit_demand_factors(store_days: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Estimate the effect of weather on sales counts, controlling for store size and weekday."""
    with_weather = _with_effect_levels(
        store_days.filter(F.col("weather_condition").isNotNull())
    )
    return fit_factors(
        with_weather, "n_sales", "store", _EFFECTS, n_iterations
    ).withColumnRenamed("n_rows", "n_store_days")


def adjust_for_weather(store_days: DataFrame) -> DataFrame:
    """Normalize each store-day's sales to average weather so that days are comparable.

    ``weather_factor`` is the fitted factor for the day's condition divided by the weighted mean over all
    conditions, or 1 if the condition is null.
    """
    days = materialize(
        store_days.select("store_id", "sale_date", "weather_condition", "n_sales"),
        "store-days",
    )
    with_weather = _with_forecast_levels(
        days.filter(F.col("weather_condition").isNotNull())
    )
    factors = fit_factors(
        with_weather, "n_sales", "store", _EFFECTS, _FORECAST_SWEEPS, _PRIOR_SALES
    )
    conditions = materialize(
        factors.filter(F.col("kind") == "condition"), "condition-factors"
    )
    factor = F.coalesce(
        F.col("factor") / conditions.select(_weighted_mean_factor()).scalar(),
        F.lit(1.0),
    )
    return days.join(
        conditions, F.lower("weather_condition") == F.col("name"), "left"
    ).select(
        *days.columns,
        factor.alias("weather_factor"),
        (F.col("n_sales") / factor).alias("adjusted_sales"),
    )


@dataclass(frozen=True)
class DemandModel:
    """Forecasts a store's daily sales count. Persisted as a lake table so that downstream jobs can score with it."""

    lake: Lake

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.lake.spark,
            self.lake.path("models/store_demand"),
            "kind string, name string, factor double",
        )

    def train(self, store_days: DataFrame) -> None:
        """Fit and save the factors, each store's mean sales as a baseline, and fallback averages for new stores."""
        factors = fit_factors(
            _with_forecast_levels(store_days),
            "n_sales",
            "store",
            _EFFECTS,
            _FORECAST_SWEEPS,
            _PRIOR_SALES,
        )
        baselines = store_days.groupBy(
            F.lit("baseline").alias("kind"), F.col("store_id").alias("name")
        ).agg(F.count("*").alias("n_rows"), F.avg("n_sales").alias("factor"))
        level_factors = materialize(union_all(factors, baselines), "demand-model")
        averages = level_factors.groupBy("kind").agg(
            _weighted_mean_factor().alias("factor")
        )
        self._table.publish(union_all(level_factors.drop("n_rows"), averages))

    def predict(self, store_days: DataFrame) -> DataFrame:
        """Add ``baseline_sales`` and ``predicted_sales`` using only each row's store, date and weather."""
        model = self._table.read()
        averages = dict(
            model.filter(F.col("name").isNull()).select("kind", "factor").collect()
        )
        scored = _with_forecast_levels(store_days).withColumn(
            "baseline", F.col("store_id")
        )
        factors = {}
        for kind in ("baseline", "store", *_EFFECTS):
            levels = model.filter(F.col("kind") == kind).select(
                F.col("name").alias(kind), F.col("factor").alias(f"{kind}_factor")
            )
            scored = scored.join(levels, kind, "left")
            factors[kind] = F.coalesce(f"{kind}_factor", F.lit(averages.get(kind)))
        # Round for reproducibility: the last digits depend on floating-point summation order.
        predicted = F.round(
            factors["store"] * factors["weekday"] * factors["condition"], 4
        )
        return scored.select(
            *store_days.columns,
            factors["baseline"].alias("baseline_sales"),
            predicted.alias("predicted_sales"),
        )


@dataclass(frozen=True)
class BacktestResult:
    """The ``forecasts`` for the held-out days, and the mean absolute errors of the model and the baseline."""

    forecasts: DataFrame
    model_error: float | None
    baseline_error: float | None


def backtest(
    model: DemandModel, store_days: DataFrame, holdout_start: date
) -> BacktestResult:
    """Train and save ``model`` on the days before ``holdout_start``, and forecast the remaining days."""
    days = materialize(
        store_days.select("store_id", "sale_date", "weather_condition", "n_sales"),
        "store-days",
    )
    is_held_out = F.col("sale_date") >= holdout_start
    model.train(days.filter(~is_held_out))
    forecasts = (
        model.predict(days.filter(is_held_out))
        .drop("weather_condition")
        .withColumnRenamed("n_sales", "actual_sales")
    )
    errors = forecasts.select(
        *(
            F.avg(F.abs(F.col(name) - F.col("actual_sales")))
            for name in ("predicted_sales", "baseline_sales")
        )
    ).first()
    log.info(
        "Mean absolute error on the held-out days: model %s, baseline %s.", *errors
    )
    return BacktestResult(forecasts, *errors)
