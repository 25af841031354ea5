"""DataFrame column operators: validation, renaming, union by name and single evaluation of expressions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.json_text import parse_wrapped_json, unwrap_json


class ColumnMismatchError(ValueError):
    """Raised when a table or file does not have exactly the expected column names."""

    def __init__(
        self, expected: Sequence[str], actual: Sequence[str], subject: str = "The input"
    ):
        self.missing = [name for name in expected if name not in actual]
        self.extra = [name for name in actual if name not in expected]
        cause = f"missing {self.missing}, extra {self.extra}"
        if not self.missing and not self.extra:
            cause = "the names are repeated or in another order"
        super().__init__(
            f"{subject} has columns {list(actual)} instead of {list(expected)}: {cause}."
        )


def require_columns(
    df: DataFrame, expected: Sequence[str], ignoring: Sequence[str] = ()
) -> None:
    """Raise ``ColumnMismatchError`` unless the columns, excluding ``ignoring``, match ``expected`` in case and order."""
    actual = [name for name in df.columns if name not in ignoring]
    if actual != list(expected):
        raise ColumnMismatchError(expected, actual)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ``ValueError`` if any of them collide."""
    names = [name.lower() for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"Columns {df.columns} collide when lower-cased.")
    return df.toDF(*names)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_no_pushdown(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but keep predicate pushdown from duplicating an expensive expression.

    Catalyst inlines a projected expression into every filter that it pushes down, including the not-null
    filters that it infers for join keys. It does not inline a generator's output, so ``expr`` is evaluated once.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def with_parsed_json(
    df: DataFrame, output_col: str, json_text: Column, data_type: str = "variant"
) -> DataFrame:
    """Add ``json_text`` parsed as ``data_type``, or null unless it is exactly one valid JSON value.

    If an object has duplicate keys, the last value is used. Spark only supports this through a session config that
    it reads at execution time, so the config is enabled here and stays enabled.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_column_no_pushdown(
        df, output_col, parse_wrapped_json(json_text)
    ).withColumn(output_col, unwrap_json(F.col(output_col), data_type))
