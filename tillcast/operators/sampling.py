"""Weighted sampling with replacement from a potentially large table of choices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import is_finite
from tillcast.operators.numbering import with_running_total

# Weights are quantized to integer multiples of 1e-24 of the maximum weight. Their sums are then exact in any order,
# so the choices' intervals cover the unit interval without gaps or overlaps.
_WEIGHT_SCALE = 1e24
_BUCKETS_PER_BLOCK = 4096


def sanitize_weight(weight: Column) -> Column:
    """Return the weight if it is finite and positive, otherwise 0."""
    return F.when(is_finite(weight) & (weight > 0), weight).otherwise(0.0)


def with_normalized_weight(
    df: DataFrame, weight_col: str, output_col: str
) -> DataFrame:
    """Add the sanitized weights normalized to sum to 1, or null on every row if no weight is valid."""
    sanitized_weight = sanitize_weight(F.col(weight_col))
    # Divide by the maximum weight first so that the sum cannot overflow.
    relative_weight = F.try_divide(
        sanitized_weight, df.select(F.max(sanitized_weight)).scalar()
    )
    scaled = df.withColumn(output_col, relative_weight)
    return scaled.withColumn(
        output_col, F.col(output_col) / scaled.select(F.sum(output_col)).scalar()
    )


def _bucketed_intervals(
    choices: DataFrame, max_weight: float, n_buckets: int
) -> DataFrame:
    """Return each choice's cumulative probability interval ``[_low, _high)``, with one row per bucket it overlaps."""
    quantized_weight = (F.col("_weight") / max_weight * _WEIGHT_SCALE).cast(
        "decimal(26,0)"
    )
    cumulative = with_running_total(
        choices.select("_choice", quantized_weight.alias("_units")),
        "_through",
        "_units",
        "_choice",
    )
    total_weight = cumulative.select(F.sum("_units").cast("double")).scalar()
    intervals = cumulative.select(
        "_choice",
        ((F.col("_through") - F.col("_units")).cast("double") / total_weight).alias(
            "_low"
        ),
        (F.col("_through").cast("double") / total_weight).alias("_high"),
    )
    first_bucket = F.floor(F.col("_low") * n_buckets)
    last_bucket = F.floor(F.col("_high") * n_buckets)
    # A dominant choice overlaps most buckets, so explode in blocks to keep each generated array small.
    blocks = intervals.withColumn(
        "_block",
        F.explode(F.sequence(first_bucket, last_bucket, F.lit(_BUCKETS_PER_BLOCK))),
    )
    block_buckets = F.sequence(
        "_block", F.least(F.col("_block") + _BUCKETS_PER_BLOCK - 1, last_bucket)
    )
    return blocks.withColumn("_bucket", F.explode(block_buckets)).drop("_block")


def assign_weighted(
    df: DataFrame,
    output_col: str,
    uniform_draw: Column,
    choices: DataFrame,
    choice_col: str,
    weight_col: str,
) -> DataFrame:
    """Add the first ``choice_col`` value, in ascending order, whose cumulative probability exceeds ``uniform_draw``.

    ``uniform_draw`` must be in [0, 1) and ``choice_col`` must be unique. The result is null if no weight is valid.
    The unit interval is split into as many buckets as there are choices, which turns the range lookup into an
    equi-join with two candidates per row on average. Uniform draws spread evenly over the buckets for any weights.
    """
    valid_choices = choices.select(
        F.col(choice_col).alias("_choice"),
        sanitize_weight(F.col(weight_col)).alias("_weight"),
    )
    valid_choices = valid_choices.filter(F.col("_weight") > 0)
    n_choices, max_weight = valid_choices.select(F.count("*"), F.max("_weight")).first()
    if n_choices == 0:
        return df.withColumn(
            output_col, F.lit(None).cast(choices.schema[choice_col].dataType)
        )
    intervals = _bucketed_intervals(valid_choices, max_weight, n_choices)
    draw = F.col("_draw")
    join_condition = (
        (F.floor(draw * n_choices) == F.col("_bucket"))
        & (F.col("_low") <= draw)
        & (draw < F.col("_high"))
    )
    matched = df.withColumn("_draw", uniform_draw).join(
        intervals, join_condition, "left"
    )
    return matched.select(*df.columns, F.col("_choice").alias(output_col))
