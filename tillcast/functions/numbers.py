"""Strict number parsing. Non-numeric text yields null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.schemas import MONEY

_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_DECIMAL_PATTERN = rf"\A\s*+{_MANTISSA_PATTERN}\s*+\z"
_DECIMAL_PATTERN = rf"\A\s*+{_MANTISSA_PATTERN}(?:[eE][+-]?\d++)?\s*+\z"


def is_finite(number: Column) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign. Surrounding whitespace is allowed."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def parse_money(text: Column) -> Column:
    """Parse a monetary amount, rounding half away from zero to two decimal places; null on overflow."""
    amount = text.try_cast(MONEY)
    # Short-circuit tiny values: rounding 1e-999999999 exactly would build a billion-digit number.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    scientific_amount = F.when(is_near_zero, F.lit(0).cast(MONEY)).otherwise(amount)
    return F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), amount).when(
        text.rlike(_DECIMAL_PATTERN), scientific_amount
    )


def compute_line_amount(units: Column, unit_price: Column) -> Column:
    """Multiply units by unit price, exact to two decimal places."""
    return (units * unit_price).cast("decimal(30,2)")
