"""Consecutive row numbers and running totals without moving all data to a single partition.

Rows are materialized once with their partition ID. Each row's offset is then the total of all preceding
partitions. Only those totals, one per partition, are collected to the driver.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.scratch import materialize, create_scratch_dir

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33
_INTEGER_DECIMAL = "decimal(38,0)"
_ROWS_PER_SORT = 500_000


def _lookup_by_partition(
    values: Sequence[int], data_type: str, first_partition: int = 0
) -> Column:
    """Look up each row's ``_partition`` in ``values``, whose first element corresponds to ``first_partition``."""
    return F.get(
        F.from_json(F.lit(str(values)), f"array<{data_type}>"),
        F.col("_partition") - first_partition,
    )


def _partition_offset(df: DataFrame, agg_expr: Column, data_type: str) -> Column:
    """Return, for each row, the sum of ``agg_expr`` over all preceding partitions."""
    totals = dict(df.groupBy("_partition").agg(agg_expr).collect())
    ordered_totals = (
        int(totals.get(partition, 0)) for partition in range(max(totals, default=0))
    )
    return _lookup_by_partition(list(accumulate(ordered_totals, initial=0)), data_type)


def _with_partition_positions(df: DataFrame) -> DataFrame:
    position = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
    return df.withColumns({"_partition": F.spark_partition_id(), "_place": position})


def with_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers in the current row order, without a shuffle. The numbers are stable across reads."""
    indexed = materialize(_with_partition_positions(df), "numbered")
    row_number = (
        _partition_offset(indexed, F.count("*"), "bigint") + F.col("_place") + 1
    )
    return indexed.select(*df.columns, row_number.alias(output_col))


def with_ordered_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add 1-based row numbers ordered by ``order_by``. Ties get consecutive numbers."""
    # Break ties by source partition ID so that heavily duplicated sort keys spread over many range partitions.
    partitioned = df.withColumn("_source", F.spark_partition_id()).repartitionByRange(
        *order_by, "_source"
    )
    return with_row_number(
        partitioned.drop("_source").sortWithinPartitions(*order_by), output_col
    )


def with_running_total(
    df: DataFrame, output_col: str, value_col: str, order_by: str
) -> DataFrame:
    """Add the exact, inclusive cumulative sum of the integers in ``value_col``. ``order_by`` must be unique."""
    partitioned = materialize(
        df.repartitionByRange(order_by).withColumn(
            "_partition", F.spark_partition_id()
        ),
        "ranged",
    )
    running_window = (
        Window.partitionBy("_partition")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = _partition_offset(
        partitioned, F.sum(value_col), _INTEGER_DECIMAL
    ) + F.sum(value_col).over(running_window)
    return partitioned.select(*df.columns, running_total.alias(output_col))


def _split_oversized_partitions(df: DataFrame) -> DataFrame:
    """If any partition is too large to sort, repartition each day by its row count; otherwise return ``df`` unchanged.

    Input splits are sized by bytes on disk, so a split of highly compressed files can hold many millions of rows.
    """
    partition_counts = Counter()
    day_counts = Counter()
    grouped = df.select("date_key", F.spark_partition_id().alias("_partition")).groupBy(
        "date_key", "_partition"
    )
    for day, partition, n_rows in grouped.count().collect():
        partition_counts[partition] += n_rows
        day_counts[day] += n_rows
    if max(partition_counts.values(), default=0) <= _ROWS_PER_SORT:
        return df
    map_entries, n_partitions = [], 0
    for day, n_rows in sorted(day_counts.items()):
        n_day_partitions = math.ceil(n_rows / _ROWS_PER_SORT)
        map_entries += [F.lit(day), F.lit([n_partitions, n_day_partitions])]
        n_partitions += n_day_partitions
    partition_range = F.create_map(*map_entries)[F.col("date_key")]
    target_partition = (
        partition_range[0] + F.monotonically_increasing_id() % partition_range[1]
    ).cast("int")
    return (
        df.withColumn("_part", target_partition)
        .repartitionById(n_partitions, "_part")
        .drop("_part")
    )


@dataclass(frozen=True)
class NumberedDays:
    """A dataset partitioned by ``date_key``, so each day can be read separately and numbered from 1 without a shuffle.

    ``parts`` maps each day and partition ID to the first row position and row count of that day in that partition.
    """

    placed: DataFrame
    parts: Mapping[date, Mapping[int, tuple[int, int]]]

    @classmethod
    def write(cls, df: DataFrame, path: str | None = None) -> "NumberedDays":
        """Write ``df`` to a new directory at ``path``, which defaults to a scratch directory."""
        path = path or create_scratch_dir(df.sparkSession, "numbered-days")
        indexed = _with_partition_positions(
            _split_oversized_partitions(df).sortWithinPartitions("date_key")
        )
        indexed.write.mode("append").partitionBy("date_key").parquet(path)
        return cls.of(df.sparkSession.read.schema(indexed.schema).parquet(path))

    @classmethod
    def of(cls, indexed: DataFrame) -> "NumberedDays":
        """Create an instance from a DataFrame that reads the output of ``write``."""
        parts = defaultdict(dict)
        partition_stats = indexed.groupBy("date_key", "_partition").agg(
            F.min("_place"), F.count("*")
        )
        for day, partition, first_position, n_rows in partition_stats.collect():
            parts[day][partition] = first_position, n_rows
        return cls(indexed, dict(sorted(parts.items())))

    def sizes(self, day: date) -> dict[int, int]:
        """Return the row count per ``_partition`` for ``day``."""
        return {
            partition: n_rows
            for partition, (_, n_rows) in self.parts.get(day, {}).items()
        }

    def n_rows(self, day: date) -> int:
        """Return the total row count for ``day``."""
        return sum(self.sizes(day).values())

    def read(self, day: date, output_col: str) -> DataFrame:
        """Return the rows for ``day`` with their ``_partition`` and a 1-based row number in ``output_col``."""
        partitions = sorted(self.parts[day])
        offsets = {}
        n_preceding = 0
        for partition in partitions:
            first_position, n_rows = self.parts[day][partition]
            offsets[partition], n_preceding = (
                n_preceding + 1 - first_position,
                n_preceding + n_rows,
            )
        dense_offsets = [
            offsets.get(partition, 0)
            for partition in range(partitions[0], partitions[-1] + 1)
        ]
        offset = _lookup_by_partition(dense_offsets, "bigint", partitions[0])
        return (
            self.placed.filter(F.col("date_key") == day)
            .withColumn(output_col, F.col("_place") + offset)
            .drop("_place")
        )
