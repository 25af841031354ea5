"""Spark DDL schemas for the tables that the jobs read and write."""

# Required header for every sales file. Case and column order must match.
SALES_COLUMNS = (
    "transaction_id",
    "store_id",
    "sale_date",
    "product_id",
    "product_name",
    "units_sold",
    "sales_amount",
)

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

RAW_SALES = ", ".join(f"{name} string" for name in SALES_COLUMNS) + ", date_key date"
INGESTED_SALES = f"{RAW_SALES}, object_key string, sale_day date"
FILE_QUARANTINE = "object_key string, problem string, line string, date_key date"

RAW_WEATHER = "date_key date, store_id string, body string"
WEATHER_REPLIES = "reply_id bigint, store_id string, date_key date, called_at timestamp, http_status int, body string"
WEATHER_STATUS = "store_id string, latitude double, longitude double, attempts int, status string, message string, date_key date"

# The weather document fields that the jobs use. The API returns inconsistent JSON types, so readings are
# parsed as strings, and fields whose JSON type matters are parsed as variants.
WEATHER_DOCUMENT_TYPE = (
    "struct<dt: variant, main: struct<temp: string, humidity: string>, wind: struct<speed: string>,"
    " weather: array<struct<main: variant, description: variant>>>"
)

SILVER_WEATHER = (
    "store_id string, date_key date, temp_celsius double, humidity_percent int, wind_speed double,"
    " weather_main string, weather_desc string, timestamp timestamp"
)

_SALE_WITH_WEATHER = (
    f"product_name string, units_sold int, sales_amount {MONEY}, temperature_celsius double, humidity_percent int,"
    " weather_condition string, weather_description string, sale_date date"
)
GOLD = f"store_id string, date_key date, {_SALE_WITH_WEATHER}"
SERVED_FACTS = f"fact_id bigint, row_uid string, loaded_at timestamp, store_id string, {_SALE_WITH_WEATHER}"

DIM_STORE = "store_id string, city string, province string, latitude double, longitude double, region string, weight double"
DIM_PRODUCT = f"id string, name string, price {MONEY}, category string, base double, prob_weight double"

SOURCE_FILES = "file_name string, listed_at timestamp, content string"
LAKE_FILES = "object_key string, landed_at timestamp, content string"
LANDING_MANIFEST = (
    "object_key string, md5 string, size_bytes bigint, copied_on date, replaced_md5 string, n_skips bigint,"
    " source_modified_ns bigint, landed_modified_ns bigint, folder string"
)
READY_MESSAGES = (
    "message_id bigint, request_id string, published_at timestamp, body string"
)
