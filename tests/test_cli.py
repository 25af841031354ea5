import pytest

from tests.support import (
    SALES_HEADER,
    make_weather_row,
    get_file_mtimes,
    create_df,
    get_sample_data_dir,
    write_files,
)
from tillcast import schemas
from tillcast.cli import main

SALES_FILE = "raw/sales/date_key=2024-03-01/sales_data_20240301.csv"


@pytest.fixture
def day_of_sales(spark, lake):
    """Populate the raw zone with 300 sales across three stores and the matching weather data."""
    records = (
        f"TRX{n:07d},S{n % 3},20240301 12:00:00,P001,Tea,1,10" for n in range(300)
    )
    write_files(lake.root, {SALES_FILE: "\n".join([SALES_HEADER, *records])})
    lake.raw_weather.put(
        create_df(
            spark, [make_weather_row(f"S{n}", 1) for n in range(3)], schemas.RAW_WEATHER
        )
    )


def test_query_command_writes_to_new_output_directory(spark, tmp_path):
    main(
        [
            "query",
            "stage_row_counts",
            "--tables",
            get_sample_data_dir("sf0.001"),
            "--output",
            str(tmp_path / "counts"),
        ],
        spark,
    )
    assert "dropped_rows" in spark.read.parquet(str(tmp_path / "counts")).columns


def test_stream_command_is_idempotent(spark, lake):
    command = [
        "stream",
        "silver",
        "--lake",
        lake.root,
        "--tables",
        get_sample_data_dir("sf0.001"),
        "--files-per-batch",
        "1",
    ]
    main(command, spark)
    first_run_mtimes = get_file_mtimes(lake.silver_weather.root)
    main(command, spark)
    assert get_file_mtimes(lake.silver_weather.root) == first_run_mtimes != {}
