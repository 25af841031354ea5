"""Shared test data builders and assertion helpers."""

import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.schemas import SALES_COLUMNS

SALES_HEADER = ",".join(SALES_COLUMNS)


def get_sample_data_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def march_date(day: int) -> date:
    return date(2024, 3, day)


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def sale(
    store_id: str | None,
    day: int,
    folder: int | None = None,
    amount: str | None = "10.00",
    product_name: str = "Tea",
) -> tuple:
    """Build a raw sales row for noon on ``day`` of March 2024. ``folder`` overrides the partition day."""
    return (
        "TRX0000001",
        store_id,
        f"202403{day:02d} 12:00:00",
        "P001",
        product_name,
        "1",
        amount,
        march_date(folder or day),
    )


def body(
    day: int,
    hour: int = 3,
    condition: str | None = "Rain",
    degrees: float = 25.0,
    humidity: int = 80,
) -> str:
    """Build a weather JSON document observed at the given UTC day and hour in March 2024."""
    observed_at = int(datetime(2024, 3, day, hour, tzinfo=UTC).timestamp())
    conditions = (
        [{"main": condition, "description": f"{condition} sky"}] if condition else []
    )
    return json.dumps(
        {
            "dt": observed_at,
            "main": {"temp": degrees, "humidity": humidity},
            "wind": {"speed": 2},
            "weather": conditions,
        }
    )


def make_weather_row(
    store_id: str, day: int, folder: int | None = None, **readings: object
) -> tuple:
    """Build a raw weather row for ``day`` of March 2024. ``folder`` overrides the partition day."""
    return (march_date(folder or day), store_id, body(day, **readings))


def write_files(root: Path | str, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        path = Path(root) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(root)


def get_file_mtimes(root: Path | str) -> dict[str, int]:
    """Return the modification time of each non-hidden file under ``root``, to detect which files a job modified."""
    files = (path for path in Path(root).rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps as naive UTC datetimes."""
    return sorted(
        _arrow_to_tuples((df.select(*columns) if columns else df).toArrow()),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    )


def _close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a small tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    if len(actual_rows) == len(expected_rows) and all(
        a == b or all(_close(*pair) for pair in zip(a, b, strict=True))
        for a, b in zip(actual_rows, expected_rows)
    ):
        return
    unexpected = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    raise AssertionError(
        f"{len(actual_rows)} rows for {len(expected_rows)}; surplus {list(unexpected)[:3]}, lacking {list(missing)[:3]}"
    )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, _arrow_to_tuples(expected))
