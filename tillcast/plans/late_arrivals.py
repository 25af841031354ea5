"""Incrementally merge late-arriving sales and observations into gold without rebuilding any partition."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.columns import union_all
from tillcast.operators.salting import salted_join, is_broadcastable
from tillcast.plans.gold import SALE_MEASURES, project_gold
from tillcast.plans.sales import sales_with_store_and_day
from tillcast.plans.silver import STORE_DAY_KEYS, select_observations
from tillcast.schemas import MONEY, MONEY_TOTAL, SALES_COLUMNS
from tillcast.scratch import materialize
from tillcast.sources.editions import VersionedTable
from tillcast.sources.lake import Lake
from tillcast.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

_ARRIVED_SALES_SCHEMA = (
    f"store_id string, date_key date, product_name string, units_sold int, sales_amount {MONEY},"
    " day date, batch_id bigint"
)
_ARRIVED_WEATHER_SCHEMA = (
    "store_id string, filed_on date, temperature_celsius double, humidity_percent int,"
    " weather_condition string, weather_description string, day date, batch_id bigint"
)
_CHANGES_SCHEMA = f"run_date date, date_key date, rows_added bigint, amount_added {MONEY_TOTAL}, batch_id bigint"
_MERGED_FOLDERS_SCHEMA = (
    "batch_id bigint, sales_folders array<date>, weather_folders array<date>"
)


def _write_batch(table: PartitionedTable, df: DataFrame, batch_id: int) -> list[date]:
    """Write a batch partitioned by event date, and return the dates written."""
    write_result = table.write_batch(df, batch_id)
    return [
        date.fromisoformat(folder.split("/")[0].removeprefix("day="))
        for folder in write_result.folders
    ]


def merge_batch(
    lake: Lake, batch_id: int, raw_sales: DataFrame, silver: DataFrame
) -> DataFrame:
    """Append to gold the new join matches from this batch of sales and silver rows, and return the per-day deltas.

    A row's match may arrive arbitrarily late, so both sides are persisted in the lake, partitioned by event
    date, and a batch reads only the partitions that it has rows for. Batch ids increase from 0; rerunning a
    batch overwrites its previous output.
    """
    arrived_sales = lake.table("silver/arrived_sales", _ARRIVED_SALES_SCHEMA, "day")
    arrived_weather = lake.table(
        "silver/arrived_weather", _ARRIVED_WEATHER_SCHEMA, "day"
    )
    new_weather = materialize(
        select_observations(silver).drop("observed_at"), "new-weather"
    )
    weather_days = _write_batch(arrived_weather, new_weather, batch_id)
    sales_days = _write_batch(
        arrived_sales, sales_with_store_and_day(raw_sales), batch_id
    )

    # Join new sales to all weather, and earlier sales only to new weather. Broadcasting small weather avoids a shuffle.
    join_inputs = [
        (
            arrived_sales.read(sales_days).filter(F.col("batch_id") == batch_id),
            arrived_weather.read(sales_days),
        ),
        (
            arrived_sales.read(weather_days if batch_id else []).filter(
                F.col("batch_id") < batch_id
            ),
            new_weather,
        ),
    ]
    join_inputs = [
        (sales.drop("batch_id"), weather.drop("batch_id"))
        for sales, weather in join_inputs
    ]
    joined = union_all(
        *(
            salted_join(sales, weather, STORE_DAY_KEYS, deal_by=SALE_MEASURES)
            for sales, weather in join_inputs
        )
    )
    write_result = lake.gold.write_batch(project_gold(joined), batch_id)
    log.info(
        "Batch %d added %d rows to %d gold days.",
        batch_id,
        write_result.n_rows,
        len(write_result.folders),
    )
    return _sum_deltas_by_run_and_day(
        union_all(*(_compute_deltas(sales, weather) for sales, weather in join_inputs))
    )


def _compute_deltas(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the joined row counts and amounts by arrival date. Sales are pre-aggregated if the join must shuffle."""
    measures = {"rows_added": F.lit(1), "amount_added": F.col("sales_amount")}
    totals = sales.withColumns(measures)
    if not is_broadcastable(weather):
        totals = totals.groupBy(*STORE_DAY_KEYS, "date_key").agg(
            *(F.sum(name).alias(name) for name in measures)
        )
    run_date = F.greatest("date_key", "filed_on")
    return totals.join(weather, STORE_DAY_KEYS).withColumns(
        {"run_date": run_date, "date_key": F.col("day")}
    )


def _sum_deltas_by_run_and_day(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("run_date", "date_key").agg(
        F.sum("rows_added").alias("rows_added"),
        F.sum("amount_added").cast(MONEY_TOTAL).alias("amount_added"),
    )


def merge_folders(
    lake: Lake,
    raw_sales: DataFrame,
    sales_partitions: Collection[date],
    silver: DataFrame,
    weather_partitions: Collection[date],
) -> None:
    """Merge the given partitions into gold, skipping those already merged. Pass a partition only once it is complete.

    The checkpoint is written last, so an interrupted merge is retried under the same batch id.
    """
    checkpoint = VersionedTable(
        lake.spark, lake.path("state/merged_folders"), _MERGED_FOLDERS_SCHEMA
    )
    last_batch_id, merged_sales_days, merged_weather_days = (
        checkpoint.read().first() or (-1, [], [])
    )
    new_sales_days = sorted(set(sales_partitions) - set(merged_sales_days))
    new_weather_days = sorted(set(weather_partitions) - set(merged_weather_days))
    if not new_sales_days and not new_weather_days:
        return

    batch_id = last_batch_id + 1
    partition_col = F.col("date_key")
    batch_inputs = raw_sales.filter(partition_col.isin(*new_sales_days)), silver.filter(
        partition_col.isin(*new_weather_days)
    )
    _changes_table(lake).write_batch(
        merge_batch(lake, batch_id, *batch_inputs), batch_id
    )
    checkpoint.publish_values(
        [
            (
                batch_id,
                merged_sales_days + new_sales_days,
                merged_weather_days + new_weather_days,
            )
        ]
    )


def run_merge(lake: Lake, end_date: date) -> None:
    """Merge the lake's ingested sales and silver weather partitions up to and including ``end_date``."""
    sales_partitions = [day for day in lake.ingested_sales.days() if day <= end_date]
    weather_partitions = [day for day in lake.silver_weather.days() if day <= end_date]
    sales = lake.ingested_sales.read(sales_partitions).select(
        *SALES_COLUMNS, "date_key"
    )
    merge_folders(
        lake,
        sales,
        sales_partitions,
        lake.silver_weather.read(weather_partitions),
        weather_partitions,
    )


def _changes_table(lake: Lake) -> PartitionedTable:
    return lake.table("state/gold_changes", _CHANGES_SCHEMA, "batch_id")


def read_change_log(lake: Lake) -> DataFrame:
    """Return the deltas per gold partition and arrival date, regardless of how arrivals were batched into merges."""
    deltas = _sum_deltas_by_run_and_day(_changes_table(lake).read())
    return deltas.withColumn(
        "rows_after",
        F.sum("rows_added").over(Window.partitionBy("date_key").orderBy("run_date")),
    )
