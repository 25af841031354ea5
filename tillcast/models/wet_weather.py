"""Predict wet weather from temperature, humidity and wind, for observations with no reported condition."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.analytics.store_days import is_wet
from tillcast.scratch import materialize

# Plausible range and quantization step for each reading, as (min, max, step).
_FEATURE_GRID = {
    "temp_celsius": (-60, 60, 1.0),
    "humidity_percent": (0, 100, 1.0),
    "wind_speed": (0, 50, 0.25),
}
_REG_PARAM = 1e-3


def _quantize_readings() -> list[Column]:
    """Clamp and round the readings, which limits outliers and leaves at most a few million combinations."""
    readings = []
    for name, (low, high, step) in _FEATURE_GRID.items():
        value = F.col(name)
        clamped = F.when(value < low, low).when(value > high, high).otherwise(value)
        readings.append((F.rint(clamped / step) * step).alias(name))
    return readings


def _build_features(readings: list[Column], feature_means: list[float]) -> list[Column]:
    """Return the mean-centred readings, with nulls imputed as 0, followed by their missing-value indicators."""
    centred = [
        F.coalesce(reading - mean, F.lit(0.0))
        for reading, mean in zip(readings, feature_means, strict=True)
    ]
    return centred + [reading.isNull().cast("double") for reading in readings]


@dataclass(frozen=True)
class WetWeatherModel:
    """Logistic regression model. Predicts ``wet_share`` if ``weights`` is None, e.g. after single-class training."""

    wet_share: float
    typical: list[float]
    intercept: float = 0.0
    weights: list[float] | None = None

    def probability(self) -> Column:
        """Return the probability of wet weather for a silver row. Never null."""
        if self.weights is None:
            return F.lit(self.wet_share)
        terms = zip(
            self.weights,
            _build_features(_quantize_readings(), self.typical),
            strict=True,
        )
        return 1 / (
            1
            + F.exp(
                -sum(
                    (weight * feature for weight, feature in terms),
                    start=self.intercept,
                )
            )
        )


def train_wet_model(labelled: DataFrame) -> WetWeatherModel:
    """Fit on silver rows with a non-null ``is_wet``. The input is scanned once; training iterates on binned counts."""
    grid = materialize(
        labelled.groupBy(
            *_quantize_readings(), F.col("is_wet").cast("double").alias("label")
        ).count(),
        "wet-grid",
    )
    weighted_means = (
        F.sum(F.col(name) * F.col("count"))
        / F.sum(F.when(F.col(name).isNotNull(), F.col("count")))
        for name in ("label", *_FEATURE_GRID)
    )
    wet_share, *feature_means = grid.select(*weighted_means).first()
    feature_means = [mean or 0.0 for mean in feature_means]
    if wet_share in (None, 0.0, 1.0):
        return WetWeatherModel(0.5 if wet_share is None else wet_share, feature_means)
    examples = grid.withColumn(
        "features",
        array_to_vector(
            F.array(*_build_features(list(map(F.col, _FEATURE_GRID)), feature_means))
        ),
    )
    lr_model = LogisticRegression(weightCol="count", regParam=_REG_PARAM, tol=1e-7).fit(
        examples
    )
    # Round for reproducibility: the last digits depend on floating-point summation order.
    intercept, *weights = (
        round(float(value), 4) for value in (lr_model.intercept, *lr_model.coefficients)
    )
    return WetWeatherModel(wet_share, feature_means, intercept, weights)


def predict_wet_probability(silver: DataFrame, holdout_start: date) -> DataFrame:
    """Train on labelled rows with ``date_key`` before ``holdout_start``; predict ``wet_probability`` for the rest."""
    observations = silver.withColumn("is_wet", is_wet(F.col("weather_main")))
    is_training = F.col("is_wet").isNotNull() & (F.col("date_key") < holdout_start)
    model = train_wet_model(observations.filter(is_training))
    return observations.filter(~is_training).select(
        "store_id", "date_key", "is_wet", model.probability().alias("wet_probability")
    )
