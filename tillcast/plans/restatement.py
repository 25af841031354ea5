"""Restate gold after sales files are corrected or added, or weather is refetched."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.plans.gold import read_gold_inputs, gold_rows
from tillcast.plans.progress import FolderProgress
from tillcast.plans.sales_files import ingest_sales
from tillcast.plans.silver import run_silver
from tillcast.schemas import MONEY_TOTAL
from tillcast.scratch import materialize
from tillcast.sources.lake import Lake
from tillcast.sources.partitioned import distinct_partition_values
from tillcast.sources.stamps import folder_stamps

log = logging.getLogger(__name__)


def diff_gold(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per changed day and store, with the counts of removed and added rows and before/after totals.

    Rows are compared on all columns and duplicates are counted. Identical rows are aggregated before the shuffle.
    """
    is_new = F.col("is_new")
    amount = F.col("sales_amount")
    combined = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    row_counts = combined.groupBy(*old.columns).agg(
        F.count_if(~is_new).alias("before"), F.count_if(is_new).alias("after")
    )
    before, after = F.col("before"), F.col("after")

    def sum_revenue(row_count: Column) -> Column:
        return F.sum(F.when(row_count > 0, row_count * amount)).cast(MONEY_TOTAL)

    totals = row_counts.groupBy("date_key", "store_id").agg(
        F.sum(before).alias("rows_before"),
        F.sum(before - F.least(before, after)).alias("rows_removed"),
        F.sum(after - F.least(before, after)).alias("rows_added"),
        F.sum(after).alias("rows_after"),
        sum_revenue(before).alias("revenue_before"),
        sum_revenue(after).alias("revenue_after"),
    )
    return totals.filter(F.col("rows_removed") + F.col("rows_added") > 0)


def restate_gold(lake: Lake, zone: str = "UTC") -> DataFrame:
    """Update gold to match a full rebuild from the raw zones, and return the ``diff_gold`` report.

    Raw partitions whose file listings changed since the last restatement are reprocessed (all of them on the first
    run). Of the gold partitions affected by their old or new rows, only those that actually differ are rewritten.
    Progress is checkpointed last, so the call is safe to retry after an interruption.
    """
    sales_fingerprints, weather_fingerprints = (
        folder_stamps(lake.spark, table.root)
        for table in (lake.raw_sales, lake.raw_weather)
    )
    fingerprints = {
        partition: f"{sales_fingerprints.get(partition)} {weather_fingerprints.get(partition)} {zone}"
        for partition in sales_fingerprints.keys() | weather_fingerprints.keys()
    }
    progress = FolderProgress(lake, "restatement", fingerprints, zone)
    ingest_sales(lake, progress.stale)
    run_silver(lake, progress.stale)
    affected_days, source_partitions = progress.begin()

    rebuilt = materialize(
        gold_rows(
            *read_gold_inputs(lake, affected_days, zone, source_partitions), zone
        ),
        "restated-gold",
    )
    report = materialize(
        diff_gold(lake.gold.read(affected_days), rebuilt), "gold-differences"
    )
    if changed_days := distinct_partition_values(report, "date_key"):
        lake.gold.replace(
            rebuilt.filter(F.col("date_key").isin(*changed_days)), changed_days
        )
    progress.finish()
    log.info("Restated %d gold days.", len(changed_days))
    return report
