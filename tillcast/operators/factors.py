"""Multiplicative factor models, fitted by iterative proportional fitting."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.columns import union_all
from tillcast.scratch import materialize

MAX_BROADCAST_COMBINATIONS = 10_000

# Planning time is superlinear in plan depth, so lineage is truncated at this interval and before the last sweep.
_SWEEPS_PER_PLAN = 3


def _factor_product(effect_cols: Sequence[str]) -> Column:
    return math.prod(
        (F.col(f"{effect}_factor") for effect in effect_cols), start=F.lit(1.0)
    )


def _with_entity_factor(
    cells: DataFrame,
    combinations: DataFrame,
    entity_col: str,
    effect_cols: Sequence[str],
) -> DataFrame:
    entity_window = Window.partitionBy(entity_col)
    exposure = F.sum(F.col("n_rows") * _factor_product(effect_cols)).over(entity_window)
    joined = cells.join(combinations.drop("n_rows"), list(effect_cols))
    return joined.withColumn(
        f"{entity_col}_factor", F.sum("total").over(entity_window) / exposure
    )


def _update_effect_factors(
    exposures: DataFrame, effect_cols: Sequence[str], prior: float
) -> DataFrame:
    for effect in effect_cols:
        level_window = Window.partitionBy(effect)
        expected = F.sum(
            F.col("exposure")
            * _factor_product([other for other in effect_cols if other != effect])
        ).over(level_window)
        observed = F.sum("total").over(level_window)
        exposures = exposures.withColumn(
            f"{effect}_factor", (observed + prior) / (expected + prior)
        )
    return exposures.drop("total", "exposure")


def _summarize_factors(df: DataFrame, level_col: str) -> DataFrame:
    levels = df.groupBy(
        F.lit(level_col).alias("kind"), F.col(level_col).cast("string").alias("name")
    )
    return levels.agg(
        F.sum("n_rows").alias("n_rows"), F.max(f"{level_col}_factor").alias("factor")
    )


def fit_factors(
    df: DataFrame,
    target_col: str,
    entity_col: str,
    effect_cols: Sequence[str],
    n_sweeps: int,
    prior: float = 0.0,
    max_broadcast: int = MAX_BROADCAST_COMBINATIONS,
) -> DataFrame:
    """Fit the positive ``target_col`` as the product of one factor for ``entity_col`` and one per effect column.

    All factors start at 1. Each sweep updates the entity factors and then each effect's factors, always using the
    latest values: a factor is set to the sum of its rows' targets divided by the sum of the products of their other
    factors. ``prior``, in units of the target, shrinks the factors of rare effect levels towards 1. The result has
    one row per factor: ``kind`` (the column name), ``name`` (the column value), ``n_rows`` and ``factor``.

    Only the table of effect combinations is carried between sweeps. With up to ``max_broadcast`` rows it is
    broadcast, and the data is shuffled by entity just once; a larger table is materialized and shuffle-joined.
    """
    if n_sweeps < 1:
        raise ValueError("At least one sweep is needed.")
    factor_cols = [f"{effect}_factor" for effect in effect_cols]
    totals = df.groupBy(entity_col, *effect_cols).agg(
        F.count("*").alias("n_rows"), F.sum(target_col).alias("total")
    )
    totals = materialize(totals, "factor-cells")
    cells = totals.repartition(entity_col)
    combinations = (
        totals.select(*effect_cols)
        .distinct()
        .withColumns(dict.fromkeys(factor_cols, F.lit(1.0)))
    )
    use_broadcast = combinations.count() <= max_broadcast

    for sweep in range(1, n_sweeps + 1):
        if (n_sweeps - sweep) % _SWEEPS_PER_PLAN == 0 or not use_broadcast:
            combinations = materialize(combinations, "factors")
        fitted = _with_entity_factor(
            cells,
            F.broadcast(combinations) if use_broadcast else combinations,
            entity_col,
            effect_cols,
        )
        exposures = fitted.groupBy(*effect_cols, *factor_cols).agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("total").alias("total"),
            F.sum(F.col("n_rows") * F.col(f"{entity_col}_factor")).alias("exposure"),
        )
        combinations = _update_effect_factors(
            exposures.coalesce(1) if use_broadcast else exposures, effect_cols, prior
        )
    return union_all(
        _summarize_factors(fitted, entity_col),
        *(_summarize_factors(combinations, effect) for effect in effect_cols),
    )
