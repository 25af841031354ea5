import json
import uuid
from pathlib import Path

import pytest

from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    create_df,
    march_date,
    collect_sorted_rows,
    write_files,
)
from tillcast import schemas
from tillcast.operators.json_paths import infer_scalar_paths
from tillcast.plans.crawl import crawl_sales, crawl_weather
from tillcast.sources.lake import Lake

FIRST = "raw/sales/date_key=2024-03-01/a.csv"
SECOND = "raw/sales/date_key=2024-03-02/a.csv"


@pytest.fixture
def prefix():
    return f"t{uuid.uuid4().hex}_"


def get_schema_changes(crawl_result):
    return collect_sorted_rows(
        crawl_result.changes.filter("change <> 'UNCHANGED'"),
        "name",
        "old_type",
        "new_type",
        "change",
    )


def test_sales_schema_evolves_and_deprecates_removed_columns(spark, lake, prefix):
    write_files(
        lake.root,
        {
            FIRST: "Id, units,note,\n1,2,,x\n3,oops\n",
            FIRST.replace("a.csv", "empty.csv"): "",
        },
    )
    original_mtimes = get_file_mtimes(lake.raw_sales.root)
    result = crawl_sales(lake, prefix)
    assert_rows_equal(
        result.found.drop("kind"),
        [
            ("id", "bigint", 1),
            ("units", "bigint", 1),
            ("note", "string", 1),
            ("2024-03-01", None, 2),
        ],
    )
    assert (1, 2, None, "2024-03-01") in collect_sorted_rows(spark.table(result.table))
    assert get_file_mtimes(lake.raw_sales.root) == original_mtimes

    write_files(lake.root, {SECOND: "id,units,note,till\n5,6,,7\n"})
    assert get_schema_changes(crawl_sales(lake, prefix)) == [
        ("2024-03-02", None, None, "ADDED"),
        ("till", None, "bigint", "ADDED"),
    ]
    assert (5, 6, None, 7, "2024-03-02") in collect_sorted_rows(
        spark.table(result.table)
    )

    write_files(lake.root, {SECOND: "id,units\n5,6.5\n"})
    assert get_schema_changes(crawl_sales(lake, prefix)) == [
        ("till", "bigint", None, "DEPRECATED"),
        ("units", "bigint", "double", "UPDATED"),
    ]
    assert get_schema_changes(crawl_sales(lake, prefix)) == []
    columns = {
        column.name: (column.dataType, column.description)
        for column in spark.catalog.listColumns(result.table)
    }
    assert (columns["units"], columns["till"]) == (
        ("double", None),
        ("bigint", "deprecated"),
    )


def test_sales_table_resolves_columns_by_name_in_each_file(spark, lake, prefix):
    drifted_files = {
        "a.csv": "id,till\n1,7\nbroken\n",
        "b +%.csv": '\ufeff\r\nTill,"it\'s `a`", ID\r\n8,"x,""y""",2\r\n9,"open,2\r\n',
        "_c.csv": "till,id\n9,3",
        "resend/d.csv": "till,id\n,4",
        "e.csv": "it's `a`\n \n",
    }
    write_files(Path(lake.root, FIRST).parent, drifted_files)
    table = crawl_sales(lake, prefix).table
    expected = [
        (1, 7, None),
        (2, 8, 'x,"y"'),
        (3, 9, None),
        (4, None, None),
        (None, None, " "),
    ]
    assert_rows_equal(spark.table(table).select("id", "till", "`it's ``a```"), expected)

    write_files(lake.root, {FIRST: "id,discount\n1,50\n"})
    crawl_sales(lake, prefix)
    assert collect_sorted_rows(
        spark.table(table).filter("id = 1"), "till", "discount"
    ) == [(None, 50)]


def test_reports_all_fields_of_wide_document(spark, lake, prefix):
    lake = Lake(spark, lake.root, packed_weather=True)
    wide_document = json.dumps({f"key{n}": n for n in range(20_001)})
    lake.raw_weather.put(
        create_df(spark, [(march_date(1), "S1", wide_document)], schemas.RAW_WEATHER)
    )
    result = crawl_weather(lake, prefix)
    assert (
        result.found.count()
        == len(spark.table(result.table).schema["document"].dataType)
        == 20_001
    )


def test_missing_partition_stays_registered_after_type_change(spark, lake, prefix):
    write_files(lake.root, {FIRST: "id\n1"})
    crawl_sales(lake, prefix)
    Path(lake.root, FIRST).parent.rename(Path(lake.root, SECOND).parent)
    write_files(lake.root, {SECOND: "id\nx"})
    table = crawl_sales(lake, prefix).table
    assert collect_sorted_rows(spark.sql(f"SHOW PARTITIONS {table}_lines")) == [
        ("date_key=2024-03-01",),
        ("date_key=2024-03-02",),
    ]
    assert collect_sorted_rows(spark.table(table)) == [("x", "2024-03-02")]


def test_raises_if_table_exists_with_different_location(spark, lake, prefix, tmp_path):
    other_lake = Lake(spark, str(tmp_path / "other"))
    for root in (lake.root, other_lake.root):
        write_files(root, {FIRST: "id\n1"})
    crawl_sales(lake, prefix)
    with pytest.raises(ValueError, match="exists"):
        crawl_sales(other_lake, prefix)


@pytest.mark.parametrize("packed", [False, True], ids=["loose", "packed"])
def test_weather_table_is_nested_and_deprecates_missing_fields_and_partitions(
    spark, lake, prefix, packed
):
    lake = Lake(spark, lake.root, packed)
    field_prefix = "document." if packed else ""
    lake.raw_weather.put(
        create_df(
            spark,
            [
                (
                    march_date(1),
                    "S1",
                    '{"main": {"temp": 20, "old": true}, "sky": [{"id": 1}]}',
                )
            ],
            schemas.RAW_WEATHER,
        )
    )
    crawl_weather(lake, prefix)
    lake.raw_weather.put(
        create_df(
            spark,
            [(march_date(2), "S2", '{"main": {"temp": 20.5}, "sky": [{"id": 2}]}')],
            schemas.RAW_WEATHER,
        )
    )
    result = crawl_weather(lake, prefix, [march_date(2)])
    assert get_schema_changes(result) == [
        ("2024-03-01", None, None, "DEPRECATED"),
        ("2024-03-02", None, None, "ADDED"),
        ("main.old", "boolean", None, "DEPRECATED"),
        ("main.temp", "bigint", "double", "UPDATED"),
    ]
    assert get_schema_changes(crawl_weather(lake, prefix, [march_date(2)])) == []
    values_df = spark.table(result.table).selectExpr(
        "date_key",
        "store_id",
        f"{field_prefix}main.temp",
        f"{field_prefix}main.old",
        f"{field_prefix}sky[0].id",
    )
    assert_rows_equal(
        values_df,
        [("2024-03-01", "S1", 20.0, True, 1), ("2024-03-02", "S2", 20.5, None, 2)],
    )
    base_table = result.table if packed else f"{result.table}_files"
    assert ("deprecated_partitions", "2024-03-01") in collect_sorted_rows(
        spark.sql(f"SHOW TBLPROPERTIES {base_table}")
    )
    assert [
        column.name
        for column in spark.catalog.listColumns(base_table)
        if column.isPartition
    ] == ["date_key"] * packed
    assert spark.table(result.table).select(f"{field_prefix}main").schema[
        "main"
    ].dataType["old"].metadata == {"comment": "deprecated"}


def test_infers_paths_from_nested_mixed_type_and_malformed_documents(
    spark, lake, prefix
):
    # Synthetic documents; the last two are not valid JSON objects.
    json_strings = [
        '{"n": 1, "whole": 1.0, "big": 9223372036854775808, "list": [1, 2.5, null], "none": [{}, []]}',
        '{"n": "1", "N": true, "list": [{"a": 1}, {"a": 2}, 3, [4]], "odd `key": 1}',
        '{"d":' * 9 + "1" + "}" * 9,
        '[{"n": 1}]',
        '{"cut": 1',
    ]
    documents_df = create_df(
        spark,
        [(march_date(day), "S1", text) for day, text in enumerate(json_strings, 1)],
        schemas.RAW_WEATHER,
    )
    paths_df = infer_scalar_paths(documents_df, "body", "date_key")
    assert_rows_equal(
        paths_df.select("field_path", "data_type", "n_documents"),
        [
            ("n", "string", 2),
            ("N", "boolean", 1),
            ("whole", "double", 1),
            ("big", "double", 1),
            ("list[]", "double", 2),
            ("list[].a", "bigint", 1),
            ("list[][]", "bigint", 1),
            ("odd `key", "bigint", 1),
            (".".join("d" * 9), "bigint", 1),
        ],
    )
    lake.raw_weather.put(documents_df)
    dtypes = dict(spark.table(crawl_weather(lake, prefix).table).dtypes)
    assert (dtypes["list"], dtypes["n"], dtypes["odd `key"]) == (
        "array<string>",
        "string",
        "bigint",
    )
