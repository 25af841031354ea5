"""Aggregate tables maintained by stateful streaming queries.

The queries set no watermark, because rows must be included however late they arrive. State is one small row
per key, and Spark partially aggregates each micro-batch before the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.times import to_local_date
from tillcast.operators.keyed import latest_per_key
from tillcast.plans.sales import sales_with_store_and_day
from tillcast.plans.silver import flatten_documents
from tillcast.scratch import materialize
from tillcast.sources.lake import Lake
from tillcast.streaming.runner import run_stream

STORE_BUCKETS = 16


def _upsert_streaming_aggregate(
    lake: Lake,
    name: str,
    aggregate_df: DataFrame,
    partition_col: str,
    key_cols: Sequence[str],
    every: str | None,
) -> DataFrame:
    """Upsert each micro-batch's updated groups into a table. Rows hold cumulative values, so replays are idempotent."""
    table = lake.table(
        f"running/{name}", aggregate_df.schema.toNullable().toDDL(), partition_col
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # Adaptive query execution is disabled in a stateful stream's session, so run the merge in the lake's session.
        table.merge(materialize(batch_df, name, lake.spark), [partition_col, *key_cols])

    run_stream(aggregate_df, upsert_batch, lake.checkpoint(name), "update", every)
    return table.read()


def keep_store_day_totals(
    lake: Lake, raw_sales: DataFrame, every: str | None = None
) -> DataFrame:
    """Maintain sales totals per store and sale date, updating earlier dates when late rows arrive."""
    totals_df = (
        sales_with_store_and_day(raw_sales)
        .groupBy("store_id", F.col("day").alias("sale_date"))
        .agg(
            F.count("*").alias("n_sales"),
            F.sum("units_sold").alias("units"),
            F.sum("sales_amount").alias("revenue"),
            F.count_if(F.col("date_key") > F.col("day")).alias("n_late"),
            F.max("date_key").alias("last_folder"),
        )
    )
    return _upsert_streaming_aggregate(
        lake, "store_day_totals", totals_df, "sale_date", ["store_id"], every
    )


def keep_latest_weather(
    lake: Lake, documents: DataFrame, every: str | None = None
) -> DataFrame:
    """Maintain the latest weather observation per store. Out-of-order observations never overwrite newer ones."""
    timestamped_df = (
        flatten_documents(documents)
        .withColumnRenamed("timestamp", "observed_at")
        .filter(F.col("observed_at").isNotNull())
    )
    readings_df = timestamped_df.select(
        "store_id",
        "observed_at",
        "date_key",
        "temp_celsius",
        "humidity_percent",
        "weather_main",
    )
    latest_df = latest_per_key(
        readings_df,
        ["store_id"],
        ["observed_at", "date_key"],
        F.count("*").alias("n_observations"),
    )
    bucketed_df = latest_df.withColumn(
        "bucket", F.pmod(F.xxhash64("store_id"), F.lit(STORE_BUCKETS))
    )
    return _upsert_streaming_aggregate(
        lake, "latest_store_weather", bucketed_df, "bucket", ["store_id"], every
    ).drop("bucket")


def keep_failure_rates(
    lake: Lake,
    responses_df: DataFrame,
    width: str = "10 minutes",
    every: str | None = None,
) -> DataFrame:
    """Maintain weather API call counts and failure rates per tumbling window of call time."""
    status = F.col("http_status")
    counts_df = responses_df.groupBy(F.window("called_at", width)).agg(
        F.count("*").alias("n_calls"),
        F.count_if(status.isNull() | (status >= 400)).alias("n_failed"),
        F.count_if(status.isNull()).alias("n_unanswered"),
        F.count_if(status == 429).alias("n_throttled"),
    )
    rates_df = counts_df.select(
        F.col("window.start").alias("window_start"),
        *counts_df.columns[1:],
        (F.col("n_failed") / F.col("n_calls")).alias("failure_rate"),
        to_local_date(F.col("window.start")).alias("call_day"),
    )
    return _upsert_streaming_aggregate(
        lake, "fetch_failure_rates", rates_df, "call_day", ["window_start"], every
    ).drop("call_day")
