"""A salted equi-join that spreads hot keys over many tasks, for skewed data that cannot be pre-aggregated.

Adaptive query execution (AQE) splits a partition only once it is hundreds of megabytes compressed, and a hot key's
rows compress so well that ten million of them stay below that threshold. Salting uses each key's share of rows instead.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.sizing import estimate_input_bytes, num_shuffle_partitions
from tillcast.scratch import materialize

_SAMPLE_FRACTION = 0.002
_SAMPLE_BYTES = 2 << 20
_SALTS_PER_PARTITION = 4
_MIN_SAMPLE_COUNT = 20


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample enough of ``df`` to detect hot keys: a small fraction, but at least a few megabytes."""
    input_bytes = estimate_input_bytes(df)
    return df.sample(
        min(
            1.0,
            max(_SAMPLE_FRACTION, _SAMPLE_BYTES / input_bytes if input_bytes else 0.0),
        ),
        seed=0,
    )


def find_hot_keys(
    sample: DataFrame, keys: Sequence[str], n_partitions: int
) -> DataFrame:
    """Return the keys that would skew a shuffle partition, each with ``_n_salts`` proportional to its share of rows.

    The total number of salts is capped at a fixed number per partition, which bounds the result for any input size.
    """
    total_salts = _SALTS_PER_PARTITION * n_partitions
    key_counts = materialize(sample.groupBy(*keys).count(), "key-counts")
    n_salts = F.floor(
        F.col("count") * total_salts / key_counts.select(F.sum("count")).scalar()
    )
    frequent_keys = key_counts.filter(F.col("count") >= _MIN_SAMPLE_COUNT)
    return frequent_keys.select(*keys, n_salts.alias("_n_salts")).filter(
        F.col("_n_salts") > 1
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    also: Sequence[Column] = (),
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    return left.join(
        right.withColumnsRenamed(key_aliases), [*key_conditions, *also], how
    ).drop(*key_aliases.values())


def salted_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    also: Sequence[Column] = (),
    sample: DataFrame | None = None,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join on ``keys`` and the extra conditions in ``also``, salting hot keys without changing the result.

    A hot key's rows are salted by a hash of their input partition ID and the ``deal_by`` columns, both of which are
    stable across task retries, and its rows in ``other`` are replicated for each salt. The ``sample`` of ``df`` is
    only used to detect hot keys; pass one if it can be taken before an expensive transformation. Salting is skipped
    if ``other`` is small enough to broadcast.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A {how} join cannot be salted.")
    if is_broadcastable(other):
        return _join(df, other, keys, how, also)

    if how == "inner":
        # Spark infers these not-null filters for a plain join and pushes them down to the scan, but not for a salted one.
        df = reduce(lambda acc, key: acc.filter(F.col(key).isNotNull()), keys, df)
    n_partitions = max(num_shuffle_partitions(df), num_shuffle_partitions(other))
    hot_keys = F.broadcast(
        find_hot_keys(
            sample_for_skew(df) if sample is None else sample, keys, n_partitions
        )
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))
    salt_hash = F.xxhash64(F.spark_partition_id(), *deal_by)
    # A row with a null join key never matches, so it can take any salt.
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    salt = F.when(has_null_key, salt_hash).otherwise(F.pmod(salt_hash, n_salts))
    salted = _join(df, hot_keys, keys, "left").withColumn("_salt", salt)
    replicated = _join(other, hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    # An explicit partition count stops AQE from coalescing the salted partitions by size.
    left, right = (
        side.drop("_n_salts").repartition(n_partitions, *keys, "_salt")
        for side in (salted, replicated)
    )
    return _join(left, right, [*keys, "_salt"], how, also).drop("_salt")
