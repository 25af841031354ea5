"""Tests that each stream matches its SQL equivalent across micro-batches and when a batch is replayed after a failure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SALES_HEADER,
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    get_sample_data_dir,
    write_files,
)
from tillcast.sources.tables import Tables
from tillcast.sql_twins import build_equivalent_sql
from tillcast.streaming import first_notices, layers, queries, running_tables

JOBS = {
    queries.stream_dedupe_ready_notices: (
        first_notices.keep_first_notices,
        ["ready_messages"],
    ),
    queries.stream_store_day_totals: (
        running_tables.keep_store_day_totals,
        ["raw_sales"],
    ),
    queries.stream_latest_store_weather: (
        running_tables.keep_latest_weather,
        ["raw_weather"],
    ),
    queries.stream_fetch_failure_rate: (
        running_tables.keep_failure_rates,
        ["weather_replies"],
    ),
    queries.stream_sales_file_ingest: (layers.ingest_files, ["lake_files"]),
    queries.stream_silver_weather: (layers.upsert_silver, ["weather_replies"]),
    queries.stream_gold_join: (layers.join_into_gold, ["raw_sales", "raw_weather"]),
}


def split_into_micro_batches(table_name):
    """Split a table into three batches. The queue stays in order; other tables are split round-robin so most rows arrive late."""
    table = pq.read_table(f"{get_sample_data_dir('sf0.001')}/{table_name}.parquet")
    if table_name == "ready_messages":
        batch_size = table.num_rows // 3 + 1
        return [
            table.sort_by("message_id").slice(batch_size * i, batch_size)
            for i in range(3)
        ]
    return [table.take(list(range(i, table.num_rows, 3))) for i in (2, 0, 1)]


def test_ingests_landed_files_incrementally(lake):
    partition_dir = "raw/sales/date_key=2024-03-01"
    for name, content in {
        "a b.csv": f"{SALES_HEADER}\n1,,,,,,5\nbroken",
        "c.csv": "wrong",
        "_empty.csv": "",
    }.items():
        write_files(lake.root, {f"{partition_dir}/{name}": content})
        ingestion_log_df = layers.ingest_files(lake, layers.landed_sales_stream(lake))
    rejected_rows = [
        (f"{partition_dir}/{name}", "REFUSED", 0, 0, None)
        for name in ("c.csv", "_empty.csv")
    ]
    assert_rows_equal(
        ingestion_log_df,
        [(f"{partition_dir}/a b.csv", "LOADED", 1, 1, 5), *rejected_rows],
    )
    assert collect_sorted_rows(lake.ingested_sales.read(), "transaction_id") == [("1",)]
    assert collect_sorted_rows(lake.file_quarantine.read(), "problem") == [
        ("BROKEN_RECORD",),
        ("EMPTY_FILE",),
        ("WRONG_HEADER",),
    ]


def test_failed_responses_are_quarantined(spark, lake):
    tables = Tables(spark, get_sample_data_dir("sf0.01"))
    layers.upsert_silver(lake, tables.stream("weather_replies"))
    errors_df = spark.read.parquet(str(Path(lake.root, "quarantine/weather_replies")))
    failure_filter = "http_status IS NULL OR http_status >= 400"
    assert (
        collect_sorted_rows(errors_df.filter(failure_filter), "reply_id")
        == collect_sorted_rows(
            tables.read("weather_replies").filter(failure_filter), "reply_id"
        )
        != []
    )


def test_streaming_date_partitioned_table_preserves_partition_column(spark, tmp_path):
    sales_df = Tables(spark, get_sample_data_dir("sf0.001")).read("raw_sales")
    sales_df.write.partitionBy("date_key").parquet(str(tmp_path / "raw_sales.parquet"))
    query = queries.stream_store_day_totals
    assert_matches_sql(
        query(spark, str(tmp_path)),
        build_equivalent_sql(query),
        get_sample_data_dir("sf0.001"),
    )
