"""Date and time expressions. Results are independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STORE_TIMEZONE = "+07:00"
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Patterns for the formats yyyyMMdd HH:mm:ss, yyyy-MM-dd and yyyyMMdd.
_SALE_TIME_PATTERN = r"\A(?!0000)\d{8} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_COMPACT_DATE_PATTERN = r"\A(?!0000)\d{8}\z"

# The weather service sends epoch seconds or milliseconds; values above this threshold are milliseconds.
_EPOCH_MILLIS_THRESHOLD = 10**12
_TIMESTAMP_LIMIT_SECONDS = 9 * 10**12


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; null if invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def _compact_to_iso_date(text: Column) -> Column:
    return F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))


def parse_compact_date(text: Column) -> Column:
    """Parse a date in strict ``yyyyMMdd`` format; null if invalid."""
    return F.when(
        text.rlike(_COMPACT_DATE_PATTERN), _compact_to_iso_date(text).try_cast("date")
    )


def parse_sale_day(text: Column) -> Column:
    """Parse the date from a local timestamp in strict ``yyyyMMdd HH:mm:ss`` format; null if invalid."""
    return F.when(
        text.rlike(_SALE_TIME_PATTERN), _compact_to_iso_date(text).try_cast("date")
    )


def parse_sale_second(text: Column) -> Column:
    """Parse the time of day as seconds since midnight. Expects text that ``parse_sale_day`` accepts."""
    hour, minute, second = (
        text.substr(start, 2).try_cast("int") for start in (10, 13, 16)
    )
    return hour * SECONDS_PER_HOUR + minute * 60 + second


def local_time_to_timestamp(day: Column, second_of_day: Column, zone: str) -> Column:
    """Convert a local date and wall-clock seconds since midnight in ``zone`` to a UTC timestamp."""
    return F.to_utc_timestamp(
        F.timestamp_seconds(
            F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + second_of_day
        ),
        zone,
    )


def epoch_to_timestamp(epoch: Column) -> Column:
    """Convert epoch seconds (milliseconds if above 10^12) to a whole-second timestamp; null outside Spark's range."""
    seconds = F.when(
        epoch > _EPOCH_MILLIS_THRESHOLD, F.call_function("div", epoch, F.lit(1000))
    ).otherwise(epoch)
    in_range = epoch.between(-_TIMESTAMP_LIMIT_SECONDS, _TIMESTAMP_LIMIT_SECONDS * 1000)
    return F.when(in_range, F.timestamp_seconds(seconds))


def to_local_date(timestamp: Column, zone: str = "UTC") -> Column:
    """Return the date of a timestamp in ``zone``, which is an offset such as ``+07:00`` or a region ID."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, zone))
    return F.date_from_unix_date(F.floor(local_seconds / SECONDS_PER_DAY).cast("int"))


def iso_weekday(day: Column) -> Column:
    """Return the ISO day of the week, where Monday is 1 and Sunday is 7."""
    return F.weekday(day) + 1


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def format_compact_date(day: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return F.replace(day.cast("string"), F.lit("-"), F.lit(""))


def format_sale_time(day: Column, second_of_day: Column) -> Column:
    """Format a date and seconds since midnight as ``yyyyMMdd HH:mm:ss``."""
    parts = (
        F.floor(second_of_day / SECONDS_PER_HOUR),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    hour, minute, second = (F.lpad(part.cast("string"), 2, "0") for part in parts)
    return F.concat(
        format_compact_date(day),
        F.lit(" "),
        hour,
        F.lit(":"),
        minute,
        F.lit(":"),
        second,
    )
