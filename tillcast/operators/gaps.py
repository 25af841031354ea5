"""Gap detection for integer sequences of any length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.columns import union_all

_BLOCK_BITS = 16


def find_missing_ranges(
    df: DataFrame, sequence_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return the gaps in ``sequence_col`` for each key, as inclusive ranges from ``first_missing`` to ``last_missing``.

    Sorting a whole sequence would run in a single task. Instead, gaps are found within blocks of 65,536 values, then
    between those blocks at each coarser level, so no window partition ever holds more than 65,536 rows.
    """
    distinct_values = (
        df.filter(F.col(sequence_col).isNotNull())
        .select(*keys, F.col(sequence_col).cast("bigint").alias("low"))
        .distinct()
    )
    ranges = distinct_values.withColumn("high", F.col("low"))
    boundary_dfs = []
    block_ids = [
        F.shiftright("low", bits) for bits in range(_BLOCK_BITS, 64, _BLOCK_BITS)
    ]
    for block_id in (*block_ids, F.lit(0)):
        block_ranges = ranges.withColumn("block", block_id)
        prev_high = F.lag("high").over(
            Window.partitionBy(*keys, "block").orderBy("low")
        )
        boundary_dfs.append(
            block_ranges.select(*keys, prev_high.alias("before"), "low")
        )
        ranges = block_ranges.groupBy(*keys, "block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    gaps = union_all(*boundary_dfs).filter(F.col("before") + 1 < F.col("low"))
    return gaps.select(
        *keys,
        (F.col("before") + 1).alias("first_missing"),
        (F.col("low") - 1).alias("last_missing")
    )
