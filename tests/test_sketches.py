"""Test sketch estimates against exact results over the gold layer."""

from decimal import Decimal

import pytest

from tests.support import (
    assert_rows_equal,
    make_weather_row,
    connect_duckdb,
    create_df,
    sale,
    get_sample_data_dir,
)
from tillcast import schemas
from tillcast.analytics import queries
from tillcast.analytics.sketches import estimate_amount_quantiles
from tillcast.plans.queries import build_gold_layer
from tillcast.plans.silver import flatten_documents
from tillcast.sql_twins import build_equivalent_sql


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_data_dir("sf0.1")


def compute_exact_results(data_dir, sql):
    return {
        row[:2]: row[2:]
        for row in connect_duckdb(data_dir)
        .sql(f"WITH gold_layer AS ({build_equivalent_sql(build_gold_layer)}) {sql}")
        .fetchall()
    }


def test_quantiles_preserve_decimal_precision_for_extreme_amounts(spark):
    amount = Decimal("-9999999999999999.99")
    sales_df = create_df(spark, [sale("S1", 1, amount=str(amount))], schemas.RAW_SALES)
    silver_df = flatten_documents(
        create_df(
            spark, [make_weather_row("S1", 1, condition=None)], schemas.RAW_WEATHER
        )
    )
    quantiles_df = estimate_amount_quantiles(
        sales_df, silver_df, create_df(spark, [], schemas.DIM_STORE)
    )
    assert_rows_equal(quantiles_df, [(None, None, 1, amount, amount, amount)])
