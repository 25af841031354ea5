"""Crawlers that infer the raw zones' schemas, register them in the catalog, and track schema drift.

A crawl reads every record and never modifies or rejects a file. Columns and partitions that disappear between
crawls stay in the catalog, marked as deprecated, so that existing queries keep running.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillcast.functions.keys import extract_partition_value
from tillcast.operators.columns import union_all
from tillcast.operators.json_paths import (
    build_nested_schema,
    infer_scalar_paths,
    widest_type,
)
from tillcast.scratch import materialize
from tillcast.sources.csv_files import CsvFiles
from tillcast.sources.database import checked_name
from tillcast.sources.editions import VersionedTable
from tillcast.sources.lake import Lake
from tillcast.sources.raw_tables import register_sales, register_weather

_ENTRY_SCHEMA = (
    "kind string, name string, data_type string, steps array<string>, first_crawl int, place bigint,"
    " is_deprecated boolean"
)
_SPARK_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}


@dataclass(frozen=True)
class CrawlResult:
    """The catalog ``table`` name, the entries this crawl ``found``, and the ``changes`` since the previous crawl."""

    table: str
    found: DataFrame
    changes: DataFrame


def _normalize_column_name(text: Column) -> Column:
    return F.lower(F.trim(text))


def _infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column's non-empty values, ignoring malformed records."""
    value = F.col("value")
    value_type = (
        F.when(value.rlike(r"\A-?\d{1,18}\z"), "bigint")
        .when(value.rlike(r"\A-?\d++(?:\.\d++)?\z"), "double")
        .otherwise("string")
    )
    cells = (
        records.filter(~F.col("is_broken"))
        .select(F.inline(F.arrays_zip("header", "fields")))
        .toDF("name", "value")
    )
    observed_types = (
        cells.filter(value != "")
        .select("name", value_type.alias("data_type"))
        .distinct()
    )
    by_name = observed_types.groupBy(
        _normalize_column_name(F.col("name")).alias("name")
    )
    return by_name.agg(widest_type(F.col("data_type")).alias("data_type"))


def profile_sales_files(files: CsvFiles) -> DataFrame:
    """Return one row per column and per date partition, with its file count and, for columns, the inferred type.

    ``place`` is the column's position in the most common header, or null if that header does not include it.
    """
    header_counts = (
        files.headers.dropna()
        .groupBy(F.transform("header", _normalize_column_name).alias("names"))
        .count()
    )
    most_common_header = (
        header_counts.orderBy(F.desc("count"), "names")
        .limit(1)
        .select("names")
        .scalar()
    )
    header_columns = header_counts.select(
        F.explode(F.array_remove(F.array_distinct("names"), "")).alias("name"), "count"
    )
    columns = header_columns.groupBy("name").agg(F.sum("count").alias("n_files"))

    typed_columns = columns.join(
        _infer_column_types(files.records), "name", "left"
    ).select(
        F.lit("column").alias("kind"),
        "name",
        F.coalesce("data_type", F.lit("string")).alias("data_type"),
        "n_files",
        F.array("name").alias("steps"),
        F.nullif(F.array_position(most_common_header, F.col("name")), F.lit(0)).alias(
            "place"
        ),
    )
    by_partition = files.headers.groupBy(
        F.lit("partition").alias("kind"),
        extract_partition_value(F.col("object_key")).alias("name"),
    )
    return union_all(typed_columns, by_partition.agg(F.count("*").alias("n_files")))


def _evolve_schema(stored_entries: DataFrame, crawled_entries: DataFrame) -> DataFrame:
    """Merge the stored and newly crawled entries, adding ``old_type``, ``new_type`` and ``change`` to each."""
    old = stored_entries.select("kind", "name", F.struct("*").alias("old"))
    new = crawled_entries.select(
        "kind", "name", F.struct("data_type", "steps", "place").alias("new")
    )
    joined = old.join(new, ["kind", "name"], "full")
    was_active = F.col("old.is_deprecated").eqNullSafe(False)
    is_active = F.col("new").isNotNull()
    change_type = (
        F.when(is_active & ~was_active, "ADDED")
        .when(was_active & ~is_active, "DEPRECATED")
        .when(F.col("old.data_type") != F.col("new.data_type"), "UPDATED")
        .otherwise("UNCHANGED")
    )
    crawl_number = (
        F.coalesce(stored_entries.select(F.max("first_crawl")).scalar(), F.lit(0)) + 1
    )
    return joined.select(
        "kind",
        "name",
        F.coalesce("new.data_type", "old.data_type").alias("data_type"),
        F.coalesce("new.steps", "old.steps").alias("steps"),
        F.coalesce("old.first_crawl", crawl_number).alias("first_crawl"),
        F.when(F.col("old").isNull(), F.col("new.place"))
        .otherwise(F.col("old.place"))
        .alias("place"),
        (~is_active).alias("is_deprecated"),
        F.when(was_active, F.col("old.data_type")).alias("old_type"),
        F.col("new.data_type").alias("new_type"),
        change_type.alias("change"),
    )


def _to_leaf_field(entry: Row) -> tuple[list[str | None], StructField]:
    metadata = {"comment": "deprecated"} if entry.is_deprecated else None
    return entry.steps, StructField(
        entry.name, _SPARK_TYPES[entry.data_type], metadata=metadata
    )


def _save_crawl(
    lake: Lake, table_name: str, crawled_entries: DataFrame
) -> tuple[StructType, list[str], DataFrame]:
    """Persist a crawl's entries and return the table's schema, its deprecated partitions and the changes."""
    state = VersionedTable(
        lake.spark, lake.path("state/crawls", table_name), _ENTRY_SCHEMA
    )
    evolved = materialize(_evolve_schema(state.read(), crawled_entries), "crawl")
    is_partition = F.col("kind") == "partition"
    # Keep column order stable across crawls, with new columns appended last.
    columns = (
        evolved.filter(~is_partition)
        .orderBy("first_crawl", F.asc_nulls_last("place"), "name")
        .collect()
    )
    deprecated_days = (
        evolved.filter(is_partition & F.col("is_deprecated"))
        .select(F.sort_array(F.collect_list("name")))
        .first()[0]
    )
    state.publish(evolved.drop("old_type", "new_type", "change"))
    changes = evolved.select("kind", "name", "old_type", "new_type", "change")
    return build_nested_schema(map(_to_leaf_field, columns)), deprecated_days, changes


def crawl_sales(lake: Lake, prefix: str = "raw_") -> CrawlResult:
    """Register the sales zone as ``{prefix}sales``, matching columns by name. The prefix may include a database."""
    table_name = checked_name(f"{prefix}sales")
    files = lake.sales_files()
    profile = materialize(profile_sales_files(files), "sales-profile")
    schema, deprecated_days, changes = _save_crawl(lake, table_name, profile)
    if schema:
        register_sales(lake, table_name, files, schema, deprecated_days)
    return CrawlResult(
        table_name, profile.select("kind", "name", "data_type", "n_files"), changes
    )


def crawl_weather(
    lake: Lake, prefix: str = "raw_", days: Collection[date] | None = None
) -> CrawlResult:
    """Register the weather zone as ``{prefix}weather``, crawling all date partitions or only ``days``."""
    table_name = checked_name(f"{prefix}weather")
    documents = lake.raw_weather.read(days)
    profile = materialize(
        infer_scalar_paths(documents, "body", "date_key"), "weather-profile"
    )
    fields = profile.select(
        F.lit("field").alias("kind"),
        F.col("field_path").alias("name"),
        "data_type",
        "steps",
        (-F.col("n_documents")).alias("place"),
    )
    partitions = (
        documents.select("date_key")
        .distinct()
        .select(
            F.lit("partition").alias("kind"),
            F.col("date_key").cast("string").alias("name"),
        )
    )
    schema, deprecated_days, changes = _save_crawl(
        lake, table_name, union_all(fields, partitions)
    )
    if schema:
        register_weather(lake, table_name, schema, deprecated_days)
    return CrawlResult(table_name, profile.drop("steps"), changes)
