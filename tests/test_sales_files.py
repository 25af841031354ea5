import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SALES_HEADER,
    assert_rows_equal,
    create_df,
    march_date,
    collect_sorted_rows,
    sale,
    settings,
    write_files,
)
from tillcast import schemas
from tillcast.audits.files import validate_headers
from tillcast.plans import sales
from tillcast.sources.csv_files import CsvFiles

DAY_FOLDER = "raw/sales/date_key=2024-03-01"
# Synthetic test data with intentionally malformed records and invalid headers.
FILES = {
    f"{DAY_FOLDER}/marked.csv": "\r\n".join(
        [
            "\ufeff",
            SALES_HEADER,
            '1, S1,,"","Hat, ""Large""",a\\,\uffff',
            "",
            '2,"open,,,,,',
            "short",
            SALES_HEADER,
        ]
    ),
    f"{DAY_FOLDER}/till 7+8%/quoted.csv": '"'
    + SALES_HEADER.replace(",", '","')
    + '"\n3,S2,,,,,\n',
    f"{DAY_FOLDER}/empty.csv": "",
    f"{DAY_FOLDER}/drifted.csv": "Store_Id,till,Shift,transaction_id\nS3,7,late,4\nS3,,,5\n",
    f"{DAY_FOLDER}/colliding.csv": "a,A\n1,2\n",
    "raw/sales/date_key=unknown/undated.csv": f"{SALES_HEADER}\n6,,,,,,",
}


@pytest.fixture
def contents(spark):
    return create_df(spark, FILES.items(), "object_key string, content string")


def test_large_file_is_split_across_partitions_without_losing_lines(spark, lake):
    write_files(
        lake.root,
        {
            f"{DAY_FOLDER}/large.csv": SALES_HEADER
            + "".join(f"\r\n{i},,,,,," for i in range(3000))
        },
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        records_df = CsvFiles.from_folders(
            spark, lake.root, [DAY_FOLDER], block_bytes=1000
        ).records
        assert records_df.select(F.spark_partition_id()).distinct().count() > 5
        assert_rows_equal(
            records_df.select("line"), [(f"{i},,,,,,",) for i in range(3000)]
        )


@pytest.mark.parametrize("large_file_bytes", [1, 50, 10**6])
def test_from_folders_matches_from_contents(lake, contents, large_file_bytes):
    write_files(lake.root, FILES)
    disk_files = CsvFiles.from_folders(lake.spark, lake.root, ["raw"], large_file_bytes)
    table_files = CsvFiles.from_contents(contents, large_file_bytes)
    assert collect_sorted_rows(
        disk_files.headers, *table_files.headers.columns
    ) == collect_sorted_rows(table_files.headers)
    assert collect_sorted_rows(disk_files.records) == collect_sorted_rows(
        table_files.records, *disk_files.records.columns
    )


def test_validate_headers_reports_status_per_file(spark):
    headers = {
        "ok": SALES_HEADER,
        "empty": "\r\n",
        "twice": f"{SALES_HEADER},store_id",
        "names": SALES_HEADER.replace("units_sold", "z,a,z"),
    }
    result_df = validate_headers(
        CsvFiles.from_contents(
            create_df(spark, headers.items(), "object_key string, content string")
        )
    )
    assert_rows_equal(
        result_df.drop("actual"),
        [
            ("ok", "", "", "OK"),
            ("empty", SALES_HEADER, "", "EMPTY"),
            ("twice", "", "", "ORDER"),
            ("names", "units_sold", "z,a", "NAMES"),
        ],
    )


def test_written_csv_files_match_returned_records(spark, lake):
    values = ["#1", " padded ", 'say "hi"', "a,b", "two\nlines", "back\\", "\r"]
    for rows in (
        [sale("S9", 1)],
        [(*values, march_date(1)), ("", None, "", None, "ชา", None, "", march_date(2))],
    ):
        records_df = sales.write_csv(
            create_df(spark, rows, schemas.RAW_SALES), lake.raw_sales
        )
    for day, record in collect_sorted_rows(records_df):
        (path,) = Path(lake.raw_sales.root).glob(f"date_key={day}/*.csv")
        assert path.read_bytes().decode() == f"{SALES_HEADER}\n{record}\n"
    assert list(csv.reader([collect_sorted_rows(records_df)[0][1]])) == [values]


def test_repartition_by_sale_day_moves_late_rows_and_keeps_undated_rows(spark, lake):
    undated_row = ("TRX0000002", "S1", "soon", "P001", "Tea", "1", "1", march_date(5))
    sales_df = create_df(
        spark, [sale("S1", 2, folder=5), sale("S1", 2), undated_row], schemas.RAW_SALES
    )
    for _ in range(2):
        report_df = sales.repartition_by_sale_day(sales_df, lake.raw_sales)
    assert_rows_equal(
        lake.raw_sales.read(), [sale("S1", 2), sale("S1", 2), undated_row]
    )
    assert_rows_equal(
        report_df.select("days_late", "n_undated", "first_sale"),
        [(0, 0, "20240302 12:00:00"), (3, 0, "20240302 12:00:00"), (0, 1, None)],
    )


def test_validation_quarantines_invalid_rows_and_rerun_accepts_newly_valid_rows(
    spark, lake
):
    sales_df = create_df(
        spark,
        [sale("S1", 1, amount="-5"), sale("S2", 2), (*[None] * 7, march_date(1))],
        schemas.RAW_SALES,
    )
    stores_df = create_df(spark, [("S1",), ("S2",)], "store_id string")
    products_df = create_df(spark, [("P001",)], "id string")
    validation = sales.validate_sales(
        lake, sales_df, stores_df.filter("store_id = 'S1'"), products_df
    )
    assert collect_sorted_rows(validation.quarantine, "reasons") == [
        ("STORE",),
        ("STORE,DATE,PRODUCT,UNITS,AMOUNT",),
    ]
    assert validation.failures == {
        "STORE": 2,
        "DATE": 1,
        "PRODUCT": 1,
        "UNITS": 1,
        "AMOUNT": 1,
    }
    rerun = sales.validate_sales(lake, sales_df, stores_df, products_df)
    assert rerun.quarantine.count() == 1
    assert_rows_equal(
        rerun.accepted.select("store_id", "sale_day", "amount"),
        [("S1", march_date(1), -5), ("S2", march_date(2), 10)],
    )
