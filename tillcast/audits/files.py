"""Audits of the files in the raw zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.keys import parse_partition_date
from tillcast.operators.keyed import join_summary
from tillcast.plans.sales_files import has_sales_header, header_problem
from tillcast.schemas import SALES_COLUMNS
from tillcast.scratch import materialize
from tillcast.sources.csv_files import CsvFiles


def validate_headers(files: CsvFiles) -> DataFrame:
    """Return each sales file's header, its missing and extra columns, and a verdict: EMPTY, OK, NAMES or ORDER."""
    expected = F.lit(list(SALES_COLUMNS))
    actual = F.coalesce("header", F.array().cast("array<string>"))
    missing = F.array_except(expected, actual)
    extra = F.array_except(actual, expected)
    verdict = (
        F.when(F.col("header").isNull(), "EMPTY")
        .when(has_sales_header(), "OK")
        .when(F.size(missing) + F.size(extra) > 0, "NAMES")
        .otherwise("ORDER")
    )
    column_lists = {"actual": actual, "missing": missing, "extra": extra}
    return files.headers.select(
        "object_key",
        *(
            F.array_join(names, ",").alias(alias)
            for alias, names in column_lists.items()
        ),
        verdict.alias("verdict"),
    )


def summarize_ingestion_losses(files: CsvFiles) -> DataFrame:
    """Count the affected sales files and the records rejected during ingestion, per date partition and problem type."""
    rejected_counts = (
        files.records.filter(~has_sales_header() | F.col("is_broken"))
        .groupBy("object_key")
        .count()
    )
    problem = F.coalesce(header_problem(), F.when(F.col("count") > 0, "BROKEN_RECORD"))
    return (
        files.headers.join(rejected_counts, "object_key", "left")
        .filter(problem.isNotNull())
        .groupBy(
            parse_partition_date(F.col("object_key")).alias("date_key"),
            problem.alias("problem"),
        )
        .agg(
            F.count("*").alias("n_files"),
            F.sum(F.zeroifnull("count")).alias("n_records"),
        )
    )


def find_duplicate_files(lake_files: DataFrame) -> DataFrame:
    """Return each file's checksum, size and number of copies, and the object key of the copy that landed first."""
    content = F.col("content")
    file_metadata = lake_files.select(
        "object_key",
        "landed_at",
        F.md5(content).alias("md5"),
        F.octet_length(content).cast("bigint").alias("size_bytes"),
    )
    manifest = materialize(file_metadata, "manifest")
    content_keys = ["md5", "size_bytes"]
    content_groups = manifest.groupBy(*content_keys).agg(
        F.count("*").alias("n_copies"),
        F.min(F.struct("landed_at", "object_key"))["object_key"].alias("original_key"),
    )
    is_duplicate = (F.col("object_key") != F.col("original_key")).alias("is_duplicate")
    return join_summary(manifest, content_groups, content_keys).select(
        "object_key", *content_groups.columns, is_duplicate
    )
