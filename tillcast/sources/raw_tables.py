"""Register the raw zones as catalog tables and views. Raw files are never modified."""

from collections.abc import Sequence

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillcast.functions.csv_text import split_fields_sql
from tillcast.functions.keys import (
    DATE_PARTITION_PREFIX,
    SALES_FOLDER,
    WEATHER_FILE,
    extract_partition_value,
)
from tillcast.operators.columns import union_all
from tillcast.sources.catalog import (
    ExternalTable,
    register_view,
    quote_identifier,
    quote_literal,
)
from tillcast.sources.csv_files import NONCHARACTERS, CsvFiles
from tillcast.sources.lake import Lake

# Disable delimiter and quote handling so the CSV source skips each file's header and returns other lines unparsed.
_WHOLE_LINE_CSV_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "sep": NONCHARACTERS[0],
    "quote": NONCHARACTERS[1],
    "escape": NONCHARACTERS[1],
    "columnNameOfCorruptRecord": "whole_line",
}


def _url_decode_sql(sql_expr: str) -> str:
    return f"try_url_decode(replace({sql_expr}, '+', '%2B'))"


def _partition_key_column(name: str, sql_expr: str) -> tuple[StructField, str]:
    return StructField(name, StringType()), sql_expr


def _register_headers(lake: Lake, table_name: str, files: CsvFiles) -> None:
    """Write and register a table of each file's header, or of its records if Spark's scan would miss any.

    The scan skips subdirectories, hidden files and whitespace-only lines. Such lines are valid records only in
    single-column files.
    """
    is_visible = F.col("object_key").rlike(
        rf"\A{SALES_FOLDER}/[^/]+/[^._/][^/]*(?<!\._COPYING_)\z"
    )
    is_scanned = is_visible & (F.size("header") > 1)
    unscanned_df = files.records.filter(~is_scanned & ~F.col("is_broken")).select(
        "object_key", "header", "fields"
    )
    crawled_df = union_all(files.headers.filter(is_scanned), unscanned_df).select(
        F.substring_index("object_key", "/", -1).alias("file_name"),
        "size_bytes",
        F.expr("modified_ns div 1000000000").alias("modified_second"),
        F.transform("header", lambda name: F.lower(F.trim(name))).alias("header"),
        "fields",
        extract_partition_value(F.col("object_key")).alias("date_key"),
    )
    table = ExternalTable(
        lake.spark, table_name, lake.path("state/crawls", table_name), "parquet", [], {}
    )
    crawled_df.hint("rebalance").write.mode("overwrite").parquet(table.location)
    table.register(crawled_df.schema.toNullable(), [])


def register_sales(
    lake: Lake,
    name: str,
    files: CsvFiles,
    schema: StructType,
    deprecated_days: Sequence[str],
) -> None:
    """Register raw sales as the partitioned table ``{name}_lines`` and the parsed records as the view ``name``.

    Spark reads CSV columns by position, so the view joins each line to its file's header to resolve them by name.
    The view excludes malformed records, as well as new or modified files until they have been crawled.
    """
    lines_table = ExternalTable(
        lake.spark,
        f"{name}_lines",
        lake.raw_sales.root,
        "csv",
        ["date_key"],
        _WHOLE_LINE_CSV_OPTIONS,
    )
    lines_table.register(
        StructType.fromDDL("line string, whole_line string"), deprecated_days
    )
    _register_headers(lake, f"{name}_headers", files)
    from_clause = rf"""FROM (
        SELECT date_key, header, {split_fields_sql("line")} AS fields
        FROM (
            SELECT
                date_key,
                {_url_decode_sql("_metadata.file_name")} AS file_name,
                _metadata.file_size AS size_bytes,
                unix_seconds(_metadata.file_modification_time) AS modified_second,
                regexp_replace(coalesce(whole_line, line), r'\r\z', '') AS line
            FROM {lines_table.name}
        ) JOIN {name}_headers USING (date_key, file_name, size_bytes, modified_second)
        UNION ALL
        SELECT date_key, header, fields FROM {name}_headers
    ) WHERE array_size(fields) = array_size(header)"""

    def resolve_by_name(field: StructField) -> tuple[StructField, str]:
        value_sql = (
            f"get(fields, int(array_position(header, {quote_literal(field.name)})) - 1)"
        )
        return (
            field,
            f"try_cast(nullif({value_sql}, '') AS {field.dataType.simpleString()})",
        )

    data_cols = [resolve_by_name(field) for field in schema if field.name != "date_key"]
    register_view(
        lake.spark,
        name,
        [*data_cols, _partition_key_column("date_key", "date_key")],
        from_clause,
    )


def register_weather(
    lake: Lake, name: str, document_schema: StructType, deprecated_days: Sequence[str]
) -> None:
    """Register the raw weather documents as ``name``, with ``date_key`` and ``store_id`` columns.

    The JSON Lines layout is a table partitioned by day. The file-per-document layout would need a partition per
    document, so it uses the unpartitioned table ``{name}_files`` and a view that parses day and store from each path.
    """
    root = lake.raw_weather.root
    if lake.packed_weather:
        envelope_schema = StructType(
            [
                StructField("store_id", StringType()),
                StructField("document", document_schema),
            ]
        )
        ExternalTable(lake.spark, name, root, "json", ["date_key"], {}).register(
            envelope_schema, deprecated_days
        )
        return
    options = {
        "recursiveFileLookup": "true",
        "pathGlobFilter": WEATHER_FILE,
        "multiLine": "true",
    }
    ExternalTable(lake.spark, f"{name}_files", root, "json", [], options).register(
        document_schema, deprecated_days
    )
    pattern = quote_literal(f"/{DATE_PARTITION_PREFIX}([^/]*)/store_id=([^/]*)/[^/]*$")
    date_key_sql, store_id_sql = (
        f"regexp_extract(_metadata.file_path, {pattern}, {group})" for group in (1, 2)
    )
    # Decode twice: the store ID is percent-encoded in the directory name, and again in the file URL.
    key_cols = [
        _partition_key_column("date_key", date_key_sql),
        _partition_key_column(
            "store_id", _url_decode_sql(_url_decode_sql(store_id_sql))
        ),
    ]
    data_cols = [
        (field, quote_identifier(field.name))
        for field in document_schema
        if field.name.lower() not in ("date_key", "store_id")
    ]
    register_view(lake.spark, name, [*data_cols, *key_cols], f"FROM {name}_files")
