"""Column expressions that validate the check digits of card, account and bank routing numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The value of each digit at the positions that the Luhn algorithm doubles.
_LUHN_DOUBLED = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
# The repeating checksum weights of an ABA routing number.
_ROUTING_WEIGHTS = [3, 7, 1]


def extract_digits(text: Column) -> Column:
    """Remove all non-digit characters."""
    return F.regexp_replace(text, "[^0-9]+", "")


def _to_base36_values(text: Column) -> Column:
    """Convert a string to an array of integers, mapping digits to 0-9 and letters to 10-35."""
    return F.transform(F.split(text, ""), lambda char: F.conv(char, 36, 10).cast("int"))


def _sum_is_multiple_of_ten(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_luhn(digits: Column) -> Column:
    """Check whether the digits end in a valid Luhn check digit."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 1, F.lit(_LUHN_DOUBLED)[digit]).otherwise(digit)

    return _sum_is_multiple_of_ten(
        F.transform(_to_base36_values(F.reverse(digits)), luhn_term)
    )


def passes_routing_check(digits: Column) -> Column:
    """Check whether nine digits pass the ABA routing number checksum."""
    return _sum_is_multiple_of_ten(
        F.transform(
            _to_base36_values(digits),
            lambda digit, index: digit * F.lit(_ROUTING_WEIGHTS)[index % 3],
        )
    )


def passes_mod97(iban: Column) -> Column:
    """Check whether an IBAN, with or without spaces, passes the mod-97 checksum (ISO 7064)."""
    rotated = F.regexp_replace(F.replace(iban, F.lit(" ")), "^(.{4})(.*)$", "$2$1")

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(_to_base36_values(rotated), F.lit(0), update_remainder) == 1
