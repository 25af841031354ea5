"""Compact the small files that daily and late loads leave in gold's date partitions, without changing any rows."""

import logging
from collections import defaultdict
from collections.abc import Collection, Iterable
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.keys import parse_partition_date
from tillcast.scratch import materialize
from tillcast.sources.files import list_files
from tillcast.sources.gold_layer import GoldLayer
from tillcast.sources.partitioned import distinct_partition_values

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000


def _count_files_per_day(
    gold: GoldLayer, days: Collection[date] | None, count_col: str
) -> DataFrame:
    files = list_files(gold.spark, gold.root, gold.folders(days)).filter(
        F.col("name").endswith(".parquet")
    )
    return files.groupBy(parse_partition_date(F.col("name")).alias("date_key")).agg(
        F.count("*").alias(count_col)
    )


def _group_days_by_schema(
    gold: GoldLayer, days: Collection[date]
) -> Iterable[Collection[date]]:
    """Group days by stored schema, so that rewriting a group never adds one partition's columns to another."""
    if gold.read_as_stored(days).columns == gold.columns:
        return [days]
    days_by_schema = defaultdict(list)
    for day in days:
        days_by_schema[frozenset(gold.read_as_stored([day]).dtypes)].append(day)
    return days_by_schema.values()


def compact_gold(
    gold: GoldLayer,
    rows_per_file: int = ROWS_PER_FILE,
    days: Collection[date] | None = None,
    days_per_job: int = 92,
) -> DataFrame:
    """Compact date partitions (all, or ``days``) that have excess files, and report on every non-empty partition.

    A partition is either COMPACTED into exactly as many files as its row count requires, or KEPT unchanged. The call
    is safe to retry after an interruption. Compaction discards a partition's run and batch boundaries, so those runs
    and batches must not be rerun afterwards.
    """
    if rows_per_file < 1:
        raise ValueError("A file must be allowed at least one row.")
    gold.finish_repacking()
    stats = (
        gold.read(days)
        .groupBy("date_key")
        .count()
        .join(_count_files_per_day(gold, days, "files_before"), "date_key")
    )
    action = F.when(
        F.col("files_before") > F.ceil(F.col("count") / rows_per_file), "COMPACTED"
    ).otherwise("KEPT")
    plan = materialize(
        stats.select("date_key", action.alias("action"), "files_before"), "compaction"
    )

    for batch in batched(
        distinct_partition_values(
            plan.filter(F.col("action") == "COMPACTED"), "date_key"
        ),
        days_per_job,
    ):
        for schema_group in _group_days_by_schema(gold, batch):
            gold.repack(schema_group, rows_per_file)
        log.info("Compacted %d gold days up to %s.", len(batch), batch[-1])

    totals = (
        gold.read(days)
        .groupBy("date_key")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("units_sold").alias("units"),
            F.sum("sales_amount").alias("revenue"),
        )
    )
    return plan.join(_count_files_per_day(gold, days, "files_after"), "date_key").join(
        totals, "date_key"
    )
