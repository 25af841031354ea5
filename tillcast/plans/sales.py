"""Jobs that parse, validate, renumber and repartition raw sales rows."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.functions.csv_text import join_fields
from tillcast.functions.keys import build_sales_key, transaction_id
from tillcast.functions.numbers import parse_int, parse_money
from tillcast.functions.times import format_sale_time, parse_sale_day, parse_sale_second
from tillcast.operators.columns import require_columns, with_column_no_pushdown
from tillcast.operators.keyed import top_n_per_key
from tillcast.operators.numbering import with_ordered_row_number
from tillcast.operators.salting import salted_join
from tillcast.schemas import MONEY, SALES_COLUMNS
from tillcast.sources.csv_files import CsvTable
from tillcast.sources.lake import Lake
from tillcast.sources.partitioned import distinct_partition_values

log = logging.getLogger(__name__)

# Validation rules in order, each mapped to the lookup or parsed column that must not be null.
VALIDATION_RULES = {
    "STORE": "known_store",
    "DATE": "sale_day",
    "PRODUCT": "known_product",
    "UNITS": "units",
    "AMOUNT": "amount",
}

_TYPED_COLUMNS_DDL = f"sale_day date, sale_second int, units int, amount {MONEY}"
_ACCEPTED_SCHEMA = f"transaction_id string, store_id string, product_id string, product_name string, {_TYPED_COLUMNS_DDL}, date_key date"
_QUARANTINE_SCHEMA = f"{schemas.RAW_SALES}, reasons string"


def with_sale_time(raw_sales: DataFrame) -> DataFrame:
    """Add the sale's wall-clock ``day`` and ``second`` of day. Both are null if ``sale_date`` cannot be parsed."""
    dated_df = with_column_no_pushdown(
        raw_sales, "day", parse_sale_day(F.col("sale_date"))
    )
    return dated_df.withColumn(
        "second",
        F.when(F.col("day").isNotNull(), parse_sale_second(F.col("sale_date"))),
    )


def with_typed_measures(raw_sales: DataFrame) -> DataFrame:
    """Parse the ``units_sold`` and ``sales_amount`` strings as numbers. Invalid values become null."""
    measures = {
        "units_sold": parse_int(F.col("units_sold")),
        "sales_amount": parse_money(F.col("sales_amount")),
    }
    return raw_sales.withColumns(measures)


def parse_sales(raw_sales: DataFrame) -> DataFrame:
    """Add ``day`` and ``second`` and parse the units and amount, without dropping any rows."""
    require_columns(raw_sales, SALES_COLUMNS, ignoring=["date_key"])
    return with_typed_measures(with_sale_time(raw_sales))


def sales_with_store_and_day(raw_sales: DataFrame) -> DataFrame:
    """Return the parsed sales with a non-null ``store_id`` and ``day``."""
    return parse_sales(raw_sales).filter(
        F.col("store_id").isNotNull() & F.col("day").isNotNull()
    )


def select_clean_sales(raw_sales: DataFrame) -> DataFrame:
    """Select the five sales columns used to build the gold table."""
    keys = (F.col("store_id").alias("sales_store_id"), F.col("day").alias("sales_date"))
    return parse_sales(raw_sales).select(
        *keys, "product_name", "units_sold", "sales_amount"
    )


def preview_sales(raw_sales: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows of each date partition, in lexicographic order."""
    preview_df = top_n_per_key(raw_sales, "row_no", "date_key", SALES_COLUMNS, n_rows)
    return preview_df.select("date_key", "row_no", *SALES_COLUMNS)


def with_product_attributes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Look up ``product_name``, ``category``, ``unit_price`` and ``base_units``; null for unknown products."""
    product_lookup_df = products.select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        "category",
        F.col("price").alias("unit_price"),
        F.col("base").alias("base_units"),
    )
    return sales.drop("product_name").join(product_lookup_df, "product_id", "left")


def reassign_transaction_ids(raw_sales: DataFrame) -> DataFrame:
    """Assign consecutive transaction ids across all partitions, ordered by ``date_key`` and then lexicographically."""
    sort_order = [F.asc_nulls_last(name) for name in ("date_key", *SALES_COLUMNS)]
    numbered_df = with_ordered_row_number(raw_sales, "seq_no", sort_order)
    return numbered_df.select(
        "seq_no",
        transaction_id(F.col("seq_no")).alias("new_transaction_id"),
        "date_key",
        *SALES_COLUMNS,
    )


def with_failed_rules(
    raw_sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Add parsed columns and ``reasons``, a comma-separated list of failed ``VALIDATION_RULES`` (empty if valid)."""
    known_stores = stores.select("store_id", F.lit(True).alias("known_store"))
    known_products = products.select(
        F.col("id").alias("product_id"), F.lit(True).alias("known_product")
    )
    failed_rules = (
        F.when(F.col(column).isNull(), rule)
        for rule, column in VALIDATION_RULES.items()
    )
    return (
        with_sale_time(
            salted_join(
                raw_sales, known_stores, ["store_id"], "left", deal_by=["sale_date"]
            )
        )
        .withColumnsRenamed({"day": "sale_day", "second": "sale_second"})
        .withColumns(
            {
                "units": parse_int(F.col("units_sold")),
                "amount": parse_money(F.col("sales_amount")),
            }
        )
        .join(known_products, "product_id", "left")
        .withColumn("reasons", F.concat_ws(",", *failed_rules))
    )


@dataclass(frozen=True)
class ValidationResult:
    """Valid rows (typed), quarantined rows (raw strings with failure reasons) and failure counts per rule."""

    accepted: DataFrame
    quarantine: DataFrame
    failures: dict[str, int]


def validate_sales(
    lake: Lake, raw_sales: DataFrame, stores: DataFrame, products: DataFrame
) -> ValidationResult:
    """Split sales into accepted and quarantine tables, partitioned by date. A rerun overwrites the dates in its input.

    The tables are two partitions of a single write, so the sales are parsed and joined only once.
    """
    is_invalid = F.col("reasons") != ""
    raw_if_invalid = {
        name: F.when(is_invalid, F.col(name))
        for name in ("sale_date", "units_sold", "sales_amount")
    }
    status = F.when(is_invalid, "quarantined").otherwise("accepted")
    validated_df = with_failed_rules(raw_sales, stores, products).withColumns(
        {**raw_if_invalid, "verdict": status}
    )
    days = distinct_partition_values(raw_sales, "date_key")
    table = lake.table(
        "silver/checked_sales",
        f"{_QUARANTINE_SCHEMA}, {_TYPED_COLUMNS_DDL}, verdict string",
        "verdict",
    )
    table.replace_slices(validated_df, "date_key", days)

    accepted_df = lake.table(
        "silver/checked_sales/verdict=accepted", _ACCEPTED_SCHEMA
    ).read(days)
    quarantine_df = lake.table(
        "silver/checked_sales/verdict=quarantined", _QUARANTINE_SCHEMA
    ).read(days)
    count_exprs = (
        F.count_if(F.col("reasons").contains(rule)).alias(rule)
        for rule in VALIDATION_RULES
    )
    failure_counts = quarantine_df.select(*count_exprs).first().asDict()
    log.info("Sales rows failing each rule: %s", failure_counts)
    return ValidationResult(accepted_df, quarantine_df, failure_counts)


def write_csv(raw_sales: DataFrame, target: CsvTable) -> DataFrame:
    """Overwrite the input's date partitions as CSV with headers. Return each row's ``csv_record`` as written."""
    require_columns(raw_sales, SALES_COLUMNS, ignoring=["date_key"])
    target.replace(raw_sales)
    return raw_sales.select(
        "date_key", join_fields(*map(F.col, SALES_COLUMNS)).alias("csv_record")
    )


def repartition_by_sale_day(raw_sales: DataFrame, target: CsvTable) -> DataFrame:
    """Write each row to the partition for its sale date and return a summary per source and target partition.

    Rows with an unparseable sale date keep their ``date_key``. Target partitions are fully overwritten, so
    ``raw_sales`` must include every source partition that contributes to them.
    """
    routed_df = with_sale_time(raw_sales).withColumn(
        "target_date", F.coalesce("day", "date_key")
    )
    target.replace(routed_df.withColumn("date_key", F.col("target_date")))
    target_date = F.col("target_date")
    return routed_df.groupBy("date_key", "target_date").agg(
        build_sales_key(target_date).alias("target_path"),
        F.datediff("date_key", "target_date").alias("days_late"),
        F.count("*").alias("n_rows"),
        F.count_if(F.col("day").isNull()).alias("n_undated"),
        format_sale_time(target_date, F.min("second")).alias("first_sale"),
        format_sale_time(target_date, F.max("second")).alias("last_sale"),
    )
