"""Per-key operators that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.scratch import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, plus any ``extra_aggs`` over the key's rows.

    This uses an aggregation, so each task partially aggregates before the shuffle. It also supports streaming.
    """
    values = F.struct(*(name for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("_latest"), *extra_aggs
    )
    agg_cols = aggregated.columns[len(keys) + 1 :]
    return aggregated.select(
        *(name if name in keys else f"_latest.{name}" for name in df.columns), *agg_cols
    )


def top_n_per_key(
    df: DataFrame,
    rank_col: str,
    key: str,
    order_by: Sequence[str],
    n_rows: int,
    sample_fraction: float = 0.005,
) -> DataFrame:
    """Return the exact first ``n_rows`` per ``key`` by ``order_by`` (ascending, nulls last), numbered in ``rank_col``.

    A window alone would sort every row. The n-th row of a sample never sorts before the n-th row of the whole
    group, so a small sample gives an upper bound, and rows beyond it are filtered out before the sort.
    """
    first_sort_col = order_by[0]
    sample = df.select(key, F.col(first_sort_col).alias("_limit")).sample(
        sample_fraction, seed=0
    )
    sample_rank = F.row_number().over(
        Window.partitionBy(key).orderBy(F.asc_nulls_last("_limit"))
    )
    upper_bounds = materialize(
        sample.withColumn(rank_col, sample_rank)
        .filter(F.col(rank_col) == n_rows)
        .drop(rank_col),
        "limits",
    )
    candidates = df.join(upper_bounds, key, "left").filter(
        F.col("_limit").isNull() | (F.col(first_sort_col) <= F.col("_limit"))
    )
    rank = F.row_number().over(
        Window.partitionBy(key).orderBy(*map(F.asc_nulls_last, order_by))
    )
    return candidates.select(*df.columns, rank.alias(rank_col)).filter(
        F.col(rank_col) <= n_rows
    )


def fingerprint(*columns: str) -> Column:
    """Return an order-independent checksum of a group, built from its row count and the sum of its row hashes."""
    return F.concat_ws(
        "/", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))
    )


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``summary`` that was grouped or windowed by the join key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from the join's
    own shuffle. A summary is already partitioned by the key, which would send all rows of a hot key to one task.
    Rebalancing the summary, which is the smaller side, re-enables skew join handling.
    """
    return df.join(summary.hint("rebalance"), on, how)
