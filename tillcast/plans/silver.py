"""The silver layer: weather documents flattened to typed observations."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.functions.json_text import json_integer, json_string
from tillcast.functions.numbers import parse_double
from tillcast.functions.times import to_local_date, epoch_to_timestamp
from tillcast.operators.columns import with_column_no_pushdown, with_parsed_json
from tillcast.sources.lake import Lake

log = logging.getLogger(__name__)

STORE_DAY_KEYS = ["store_id", "day"]


def flatten_documents(documents: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Flatten each document into one silver row, with any ``passthrough_columns`` appended.

    Numbers may be quoted. A missing or invalid field nulls only its own column, and a body that is not a JSON
    object produces a row with all readings null. If there are several weather conditions, the first is used.
    """
    parsed_df = with_parsed_json(
        documents, "parsed", F.col("body"), schemas.WEATHER_DOCUMENT_TYPE
    )
    typed_df = with_column_no_pushdown(parsed_df, "document", F.col("parsed"))
    epoch_df = with_column_no_pushdown(
        typed_df, "epoch", json_integer(F.col("document.dt"))
    )
    timestamped_df = with_column_no_pushdown(
        epoch_df, "timestamp", epoch_to_timestamp(F.col("epoch"))
    )
    condition = F.get("document.weather", 0)
    return timestamped_df.select(
        "store_id",
        "date_key",
        parse_double(F.col("document.main.temp")).alias("temp_celsius"),
        parse_double(F.col("document.main.humidity"))
        .try_cast("int")
        .alias("humidity_percent"),
        parse_double(F.col("document.wind.speed")).alias("wind_speed"),
        json_string(condition["main"]).alias("weather_main"),
        json_string(condition["description"]).alias("weather_desc"),
        "timestamp",
        *passthrough_columns,
    )


def select_observations(silver: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return the silver rows that have a timestamp, with gold column names and their ``day`` in ``time_zone``.

    Sale dates have four-digit years, so readings outside that range cannot match a sale and are also dropped.
    """
    dated_df = silver.select(
        "store_id",
        to_local_date(F.col("timestamp"), time_zone).alias("day"),
        F.col("date_key").alias("filed_on"),
        F.col("timestamp").alias("observed_at"),
        F.col("temp_celsius").alias("temperature_celsius"),
        "humidity_percent",
        F.col("weather_main").alias("weather_condition"),
        F.col("weather_desc").alias("weather_description"),
    )
    return dated_df.filter(
        F.col("day").between(date.min.isoformat(), date.max.isoformat())
    )


def write_silver(lake: Lake, documents: DataFrame, scope: Collection[date] = ()) -> int:
    """Overwrite the silver partitions in ``documents``, clear the others in ``scope``, and return the row count."""
    n_rows = lake.silver_weather.replace(flatten_documents(documents), scope).n_rows
    log.info("Wrote %d silver weather rows.", n_rows)
    return n_rows


def run_silver(lake: Lake, days: Collection[date | None] | None = None) -> int:
    """Rebuild silver from the lake's raw weather, for all days or for ``days``."""
    days = days and set(days) - {None}
    return write_silver(lake, lake.raw_weather.read(days), days or ())
