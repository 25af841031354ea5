from datetime import datetime

import pytest

from tests.support import (
    assert_rows_equal,
    make_weather_row,
    create_df,
    march_date,
    collect_sorted_rows,
    sale,
)
from tillcast import schemas
from tillcast.operators.columns import ColumnMismatchError
from tillcast.plans import gold
from tillcast.plans.sales import write_csv
from tillcast.plans.silver import flatten_documents
from tillcast.sources.gold_layer import GoldLayer

NULL_READINGS = (None,) * 6
# Synthetic JSON documents, several of them intentionally malformed.
FLATTEN_CASES = {
    '{"dt":1704423600999,"main":{"temp":"29.5","humidity":55.9},"wind":{"speed":1},"store_id":"X"}': (
        (29.5, 55, 1.0, None, None, datetime(2024, 1, 5, 3))
    ),
    '{"dt":0,"weather":[{"main":"Rain","description":" light "},{"main":"Mist"}]}': (
        None,
        None,
        None,
        "Rain",
        " light ",
        datetime(1970, 1, 1),
    ),
    '{"dt":"1704423600","main":{"temp":"--","humidity":"-0.9"},"wind":5,"weather":[]}': (
        None,
        0,
        None,
        None,
        None,
        None,
    ),
    '{"dt":1704423600.0,"main":{"temp":1e999,"humidity":3e9},"wind":{"speed":true},"weather":[{"main":5}]}': NULL_READINGS,
    '{"DT":1,"Main":{"temp":1},"weather":{"main":"Rain"}}': NULL_READINGS,
    '[{"dt":1}]': NULL_READINGS,
    '{"dt":1,"main":{"temp":1}': NULL_READINGS,
    '{"dt":1} and more': NULL_READINGS,
}

SALES = [
    sale("S1", 1),
    sale("S1", 1),
    sale("S1", 1, folder=3),
    sale("S2", 2),
    sale("S1", 3),
    sale("s1", 1),
    sale(None, 1),
]
DOCUMENTS = [
    make_weather_row("S1", 1),
    make_weather_row("S1", 1, folder=3, hour=23, condition="Clear"),
    make_weather_row("S2", 2, folder=4),
]


@pytest.fixture
def inputs(spark):
    return create_df(spark, SALES, schemas.RAW_SALES), flatten_documents(
        create_df(spark, DOCUMENTS, schemas.RAW_WEATHER)
    )


def collect_store_day_conditions(df):
    return [
        (store, day.day, condition)
        for store, day, condition in collect_sorted_rows(
            df, "store_id", "date_key", "weather_condition"
        )
    ]


def test_invalid_field_nulls_only_its_own_column(spark):
    raw_weather_df = create_df(
        spark,
        [(march_date(1), f"S{n}", payload) for n, payload in enumerate(FLATTEN_CASES)],
        schemas.RAW_WEATHER,
    )
    assert_rows_equal(
        flatten_documents(raw_weather_df),
        [
            (f"S{n}", march_date(1), *row)
            for n, row in enumerate(FLATTEN_CASES.values())
        ],
    )


def test_gold_joins_each_sale_to_all_observations_for_its_store_and_day(inputs):
    assert collect_store_day_conditions(gold.gold_rows(*inputs)) == [
        ("S1", 1, "Clear")
    ] * 3 + [("S1", 1, "Rain")] * 3 + [("S2", 2, "Rain")]


def test_store_timezone_shifts_late_evening_reading_to_next_day(inputs):
    assert collect_store_day_conditions(gold.gold_rows(*inputs, "+07:00")) == [
        ("S1", 1, "Rain")
    ] * 3 + [("S2", 2, "Rain")]


def test_gold_rejects_sales_with_mismatched_columns(inputs):
    with pytest.raises(
        ColumnMismatchError, match=r"missing \['units_sold'\], extra \['qty'\]"
    ):
        gold.gold_rows(inputs[0].withColumnRenamed("units_sold", "qty"), inputs[1])


def test_interrupted_backfill_reprocesses_only_incomplete_days(
    lake, inputs, monkeypatch
):
    original_replace_slices = GoldLayer.replace_slices

    def fail_on_march_3(self, df, column, days):
        if march_date(3) in days:
            raise InterruptedError
        return original_replace_slices(self, df, column, days)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(GoldLayer, "replace_slices", fail_on_march_3)
        gold.write_daily_runs(
            lake, *inputs, [march_date(1), march_date(3)], days_per_job=1
        )
    assert gold.write_daily_runs(lake, *inputs, [march_date(1), march_date(3)]) == [
        march_date(3)
    ]
