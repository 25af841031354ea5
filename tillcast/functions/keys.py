"""Build and parse object keys, partition paths and formatted IDs. Object keys are relative to the lake root."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.times import (
    format_compact_date,
    parse_compact_date,
    parse_iso_date,
)

# Directory and file names in the lake.
MASTER_FOLDER = "raw/master"
SALES_FOLDER = "raw/sales"
WEATHER_FOLDER = "raw/weather"
GOLD_FOLDER = "gold"
DATE_PARTITION_PREFIX = "date_key="
WEATHER_FILE = "weather_data.json"

# Matches a source sales file name, capturing the date and the optional part suffix.
_SALES_FILE_PATTERN = r"\Asales_transaction_data_(\d{8})((?:_\d+)?)\.csv\z"


def format_padded_id(prefix: str, number: Column, width: int) -> Column:
    """Return ``prefix`` followed by ``number`` zero-padded to ``width`` digits. Longer numbers are not truncated."""
    digits = number.cast("string")
    return F.concat(
        F.lit(prefix), F.repeat(F.lit("0"), width - F.length(digits)), digits
    )


def transaction_id(number: Column) -> Column:
    """Format a transaction ID as ``TRX`` followed by at least seven digits."""
    return format_padded_id("TRX", number, 7)


def parse_transaction_number(identifier: Column) -> Column:
    """Extract the number from a transaction ID, or null if the ID is malformed."""
    return F.when(
        identifier.rlike(r"\ATRX\d{7,18}\z"),
        F.substr(identifier, F.lit(4)).try_cast("bigint"),
    )


def build_partition_path(folder: str, day: Column) -> Column:
    """Build the partition path ``{folder}/date_key={yyyy-MM-dd}/``."""
    return F.concat(
        F.lit(f"{folder}/{DATE_PARTITION_PREFIX}"), day.cast("string"), F.lit("/")
    )


def build_sales_key(day: Column, suffix: Column | str = "") -> Column:
    """Build the object key for a day's sales file. ``suffix`` distinguishes the parts of a multi-part delivery."""
    file_name = F.concat(
        F.lit("sales_data_"), format_compact_date(day), F.lit(suffix), F.lit(".csv")
    )
    return F.concat(build_partition_path(SALES_FOLDER, day), file_name)


def escape_partition_value(value: Column) -> Column:
    """Percent-encode a value that is unsafe in a ``name=value`` partition directory, such as one with a slash."""
    encoded = F.replace(F.url_encode(value), F.lit("+"), F.lit("%20"))
    return F.when(value.rlike(r"[%/\\:=\p{Cntrl}]"), encoded).otherwise(value)


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs."""
    return F.when(
        text.contains("%"), F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)


def build_weather_path(day: Column, store_id: Column) -> Column:
    """Build the path of a store's daily weather document, relative to the weather directory."""
    store_partition = F.concat(F.lit("/store_id="), escape_partition_value(store_id))
    return F.concat(
        F.lit(DATE_PARTITION_PREFIX),
        day.cast("string"),
        store_partition,
        F.lit(f"/{WEATHER_FILE}"),
    )


def build_weather_key(day: Column, store_id: Column) -> Column:
    """Build the object key for a store's daily weather document."""
    return F.concat(F.lit(f"{WEATHER_FOLDER}/"), build_weather_path(day, store_id))


def is_master_file(file_name: Column, master_name: str) -> Column:
    """Return whether a file is ``{master_name}.csv`` or one of its numbered parts."""
    return file_name.rlike(rf"\A{master_name}(?:_\d+)?\.csv\z")


def parse_sales_file_date(file_name: Column) -> Column:
    """Parse the date from a source sales file name; null for other names and invalid dates."""
    return parse_compact_date(F.regexp_extract(file_name, _SALES_FILE_PATTERN, 1))


def route(file_name: Column) -> Column:
    """Return the destination object key for a source file, or null if the file name is not recognized."""
    is_master = is_master_file(file_name, "dim_store") | is_master_file(
        file_name, "dim_product"
    )
    sales_key = build_sales_key(
        parse_sales_file_date(file_name),
        F.regexp_extract(file_name, _SALES_FILE_PATTERN, 2),
    )
    return F.when(is_master, F.concat(F.lit(f"{MASTER_FOLDER}/"), file_name)).otherwise(
        sales_key
    )


def is_sales_key(object_key: Column) -> Column:
    """Return whether an object key is under a date partition of the raw sales directory."""
    return object_key.startswith(f"{SALES_FOLDER}/{DATE_PARTITION_PREFIX}")


def extract_partition_value(object_key: Column) -> Column:
    """Extract the text between ``date_key=`` and the next slash."""
    return F.regexp_extract(object_key, f"{DATE_PARTITION_PREFIX}([^/]*)", 1)


def parse_partition_date(object_key: Column) -> Column:
    """Parse the partition date from an object key; null if it is missing or invalid."""
    return parse_iso_date(extract_partition_value(object_key))
