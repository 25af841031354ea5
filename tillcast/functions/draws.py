"""Deterministic random sampling from a seed and a row key, so results are stable across retries and repartitioning."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.numbers import is_finite
from tillcast.functions.times import SECONDS_PER_HOUR

# Store opening hours, and the standard deviation of a quantity as a fraction of its baseline.
OPENING_SECOND = 8 * SECONDS_PER_HOUR
CLOSING_SECOND = 22 * SECONDS_PER_HOUR
QUANTITY_RELATIVE_STDDEV = 0.2


def uniform(key: Column, salt: str, seed: int) -> Column:
    """Sample uniformly from the open interval (0, 1). Different salts give independent samples for the same key."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), key))
    return (F.conv(digest.substr(1, 8), 16, 10).cast("bigint") + 0.5) / float(2**32)


def sample_standard_normal(key: Column, salt: str, seed: int) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(uniform(key, f"{salt}1", seed)))
    return radius * F.cos(2.0 * math.pi * uniform(key, f"{salt}2", seed))


def sample_quantity(baseline: Column, key: Column, seed: int) -> Column:
    """Sample an integer quantity of at least 1 around ``baseline``; null on overflow or a non-finite baseline."""
    quantity = F.rint(
        baseline
        * (1.0 + QUANTITY_RELATIVE_STDDEV * sample_standard_normal(key, "units", seed))
    )
    return F.when(is_finite(baseline), F.greatest(quantity, F.lit(1.0)).try_cast("int"))


def sample_business_hours_second(key: Column, seed: int) -> Column:
    """Sample a time within opening hours, as whole seconds since midnight."""
    return OPENING_SECOND + F.floor(
        (CLOSING_SECOND - OPENING_SECOND) * uniform(key, "time", seed)
    )
