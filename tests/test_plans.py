"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_weather_row,
    get_final_plan,
    create_df,
    march_date,
    get_sample_data_dir,
    settings,
)
from tillcast import schemas
from tillcast.analytics import dashboards
from tillcast.analytics import queries as analytics
from tillcast.analytics.weather_matching import (
    latest_reading_before_sale,
    with_daily_weather,
)
from tillcast.audits.files import find_duplicate_files
from tillcast.functions.keys import transaction_id
from tillcast.operators.numbering import with_ordered_row_number
from tillcast.plans import queries as plans
from tillcast.plans.gold import gold_rows
from tillcast.plans.silver import flatten_documents


@pytest.fixture
def as_if_large(spark):
    """Lower Spark's size thresholds so a few megabytes are planned like terabytes."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def hot_store(spark):
    """Return one day of skewed sales and silver weather, where one of 200 stores has a third of the sales."""
    row_id = F.col("id")
    sales_df = spark.range(0, 90_000, numPartitions=12).select(
        transaction_id(row_id),
        F.concat(F.lit("S"), F.when(row_id % 3 == 0, 0).otherwise(row_id % 200)),
        F.lit("20240301 12:00:00"),
        F.lit("P001"),
        F.md5(row_id.cast("string")),
        F.lit("1"),
        F.hash(row_id).cast("string"),
        F.lit(march_date(1)),
    )
    raw_weather_df = create_df(
        spark,
        [make_weather_row(f"S{store}", 1) for store in range(200)],
        schemas.RAW_WEATHER,
    )
    return sales_df.toDF(*schemas.SALES_COLUMNS, "date_key"), flatten_documents(
        raw_weather_df
    )


@pytest.mark.parametrize(
    "join", [gold_rows, with_daily_weather, latest_reading_before_sale]
)
def test_weather_joins_handle_store_skew_without_aqe(
    spark, as_if_large, hot_store, join
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            size
            for _, size in join(*hot_store)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < sum(partition_sizes) / 8


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_large_gold_partition_is_written_in_parallel(
    spark, as_if_large, hot_store, lake, adaptive
):
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        lake.gold.replace(gold_rows(*hot_store))
    assert len(lake.gold.read().inputFiles()) >= 8


def test_large_duplicate_group_triggers_skew_join(spark, as_if_large):
    row_id = F.col("id")
    content = F.when(row_id % 2 == 0, 0).otherwise(row_id).cast("string")
    files_df = spark.range(0, 60_000, numPartitions=12).select(
        F.md5(row_id.cast("string")), F.timestamp_seconds(row_id), content
    )
    assert "skew=true" in get_final_plan(
        find_duplicate_files(files_df.toDF("object_key", "landed_at", "content"))
    )


def test_identical_rows_are_numbered_in_parallel(spark, as_if_large):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_ordered_row_number(
            spark.range(0, 9000, numPartitions=9).select(F.lit(1).alias("same")),
            "place",
            ["same"],
        )
    assert len(numbered_df.inputFiles()) >= 8


def test_sales_are_preaggregated_before_shuffle_and_join(spark):
    plan = get_final_plan(
        analytics.store_day_summary(spark, get_sample_data_dir("sf0.001"))
    )
    assert plan.index("Join") < plan.index("partial_count") < plan.index("FileScan")
    assert "product_name" not in plan


@pytest.mark.parametrize(
    "query", [plans.preview_daily_sales, analytics.top_products_by_condition]
)
def test_top_n_limit_is_pushed_below_shuffle(spark, query):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_final_plan(
            query(spark, get_sample_data_dir("sf0.001"))
        ).splitlines()
    )


@pytest.fixture
def summing_width(spark, hot_store, tmp_path):
    """Return a function that counts the shuffle partitions before a report's first sum, given maxPartitionBytes."""
    sales_df, silver_df = hot_store
    sales_df.write.parquet(sales_path := str(tmp_path / "sales"))

    def count_shuffle_partitions(build_report, max_partition_bytes):
        with settings(
            spark, {"spark.sql.files.maxPartitionBytes": str(max_partition_bytes)}
        ):
            plan = (
                build_report(spark.read.parquet(sales_path), silver_df)
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )
        return int(
            re.findall(
                r"(\d+)\), REPARTITION_BY_NUM|$", plan.rpartition("partial_sum")[2]
            )[0]
            or 0
        )

    return count_shuffle_partitions


def test_top_products_aggregation_parallelism_scales_with_input_size(summing_width):
    def build_report(sales_df, silver_df):
        return dashboards.rank_top_products(gold_rows(sales_df, silver_df))

    assert summing_width(build_report, 2000) > 3 * summing_width(build_report, 8000) > 0


def test_cube_aggregation_parallelism_scales_with_input_size(spark, summing_width):
    def build_report(sales_df, silver_df):
        dimension_dfs = (
            create_df(spark, [], schema)
            for schema in (schemas.DIM_STORE, schemas.DIM_PRODUCT)
        )
        return dashboards.build_revenue_cube(sales_df, silver_df, *dimension_dfs)

    assert summing_width(build_report, 2000) > 3 * summing_width(build_report, 8000) > 0


def test_gold_parses_each_value_once_without_python_udfs(spark):
    plan = get_final_plan(
        plans.build_gold_local_days(spark, get_sample_data_dir("sf0.001"))
    )
    assert (plan.count("parseJson"), plan.count("(?!0000)")) == (1, 1)
    assert "Python" not in plan and "Arrow" not in plan
