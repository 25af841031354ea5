"""Discovery of the named queries that the CLI can run against a directory of tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillcast.analytics import queries as analytics
from tillcast.audits import queries as audits
from tillcast.models import queries as models
from tillcast.plans import queries as plans
from tillcast.streaming import queries as streaming


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (plans, audits, analytics, models, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
