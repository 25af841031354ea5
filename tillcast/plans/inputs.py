"""Derived inputs shared by the queries that run on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans.gold import write_gold
from tillcast.plans.silver import flatten_documents
from tillcast.scratch import materialize
from tillcast.sources.lake import Lake
from tillcast.sources.tables import Tables


def load_sales_and_silver(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the raw sales and the flattened weather documents."""
    tables = Tables(spark, data_dir)
    return tables.read("raw_sales"), flatten_documents(tables.read("raw_weather"))


def build_temp_gold_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a temporary lake and build its gold layer from the tables' full history."""
    lake = Lake.temporary(spark)
    raw_sales, silver = load_sales_and_silver(spark, data_dir)
    write_gold(lake, raw_sales, materialize(silver, "silver"))
    return lake
