"""Strict JSON parsing using Spark's variant type, which preserves the distinction between numbers and strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_SENTINEL = "end of the JSON text"


def parse_wrapped_json(text: Column) -> Column:
    """Parse ``text`` wrapped in an array that ends with a sentinel. Use ``unwrap_json`` to extract the value.

    Spark's parser stops after the first value, so without the wrapper it would accept ``404 Not Found``.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))


def unwrap_json(wrapped: Column, as_type: str = "variant") -> Column:
    """Extract the value from a ``parse_wrapped_json`` result; null unless the text was exactly one valid JSON value.

    If part of the value cannot be cast to ``as_type``, only that part is null.
    """
    is_single_value = F.try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
    return F.when(is_single_value, F.try_variant_get(wrapped, "$[0]", as_type))


def json_field(value: Column, key: str) -> Column:
    """Return the variant for a case-sensitive key, or null if ``value`` is not an object or lacks the key."""
    return F.try_variant_get(value, f"$.{key}", "variant")


def json_members(value: Column) -> Column:
    """Return a JSON object as a map of variants, or null for any other value."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def json_elements(value: Column) -> Column:
    """Return a JSON array as an array of variants, or null for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def json_string(value: Column) -> Column:
    """Return the contents of a JSON string, or null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Return a 64-bit JSON integer written without a decimal point or exponent, or null for any other value."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def encode_json(*columns: Column | str) -> Column:
    """Serialize columns as a JSON object with one key per column, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
