"""Test reports and audits on small inputs against hand-computed values. 4 March 2024 is a Monday."""

import hashlib
import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tests.support import (
    assert_rows_equal,
    make_weather_row,
    create_df,
    march_date,
    sale,
)
from tillcast.query_list import discover_queries
from tillcast.sources.tables import TABLE_SCHEMAS, Tables

STORES = [
    ("S1", None, None, 9.0, 108.0, "North", 1.0),
    ("S2", None, None, None, 108.0, None, 1.0),
]
PRODUCTS = [
    ("P001", "Tea", Decimal("2.50"), "Drinks", 3.0, 1.0),
    ("P002", "Hat", None, None, None, 1.0),
]


@pytest.fixture
def run(spark, monkeypatch):
    def run_query(name, **tables):
        rows_by_table = {"dim_store": STORES, "dim_product": PRODUCTS, **tables}
        monkeypatch.setattr(
            Tables,
            "read",
            lambda _, table: create_df(
                spark, rows_by_table.get(table, []), TABLE_SCHEMAS[table]
            ),
        )
        return discover_queries()[name](spark, "unused")

    return run_query


def make_sale_row(
    store="S1",
    day=4,
    *,
    number="T1",
    hour=12,
    product="P001",
    name="Tea",
    units="1",
    amount="10",
    folder=None,
):
    sale_time = f"202403{day:02d} {hour:02d}:00:00" if day else "soon"
    return (
        number,
        store,
        sale_time,
        product,
        name,
        units,
        amount,
        march_date(folder or day),
    )


def march_timestamp(day, hour=0):
    return datetime(2024, 3, day, hour, tzinfo=UTC)


def make_store_history(days, store="S1"):
    """Build raw sales and weather rows from a mapping of day to (sale count, weather condition).

    Each sale is for 10.00, and each day's temperature equals its day of the month.
    """
    return {
        "raw_sales": [
            sale(store, day)
            for day, (n_sales, _) in days.items()
            for _ in range(n_sales)
        ],
        "raw_weather": [
            make_weather_row(store, day, condition=condition, degrees=day)
            for day, (_, condition) in days.items()
        ],
    }


def make_serving_row(fact_id, day, load_day, amount=10):
    return (
        fact_id,
        f"uid{fact_id}",
        march_timestamp(load_day),
        "S1",
        "Tea",
        1,
        amount,
        None,
        None,
        None,
        None,
        day and march_date(day),
    )


def test_store_day_summary_counts_sales_once_and_breaks_ties_by_partition_date(run):
    sales = [
        make_sale_row(),
        make_sale_row(),
        make_sale_row(amount="bad", units="2", folder=5),
        make_sale_row("S2", amount=None),
        make_sale_row(None),
        make_sale_row(day=5),
    ]
    weather = [
        make_weather_row("S1", 4, condition="Clear"),
        make_weather_row("S1", 4, 5),
        make_weather_row("S1", 5, 6, condition="rain"),
    ]
    assert_rows_equal(
        run("store_day_summary", raw_sales=sales, raw_weather=weather),
        [
            ("S1", march_date(4), 3, 4, 20, 2, 25.0, 80, "Rain", True),
            ("S1", march_date(5), 1, 1, 10, 1, 25.0, 80, "rain", False),
            ("S2", march_date(4), 1, 1, None, 0, None, None, None, None),
        ],
    )


def test_rolling_store_sales_spans_seven_calendar_days(run):
    assert_rows_equal(
        run(
            "rolling_store_sales",
            **make_store_history({1: (1, "Rain"), 7: (2, "Clear"), 8: (4, "Drizzle")}),
        ).drop("store_id"),
        [
            (march_date(1), 10, 1, 1, 10, 1.0, None),
            (march_date(7), 20, 2, 1, 30, 4.0, None),
            (march_date(8), 40, 2, 1, 60, 7.5, 10),
        ],
    )


def test_weather_change_response_excludes_transitions_across_missing_days_or_conditions(
    run,
):
    days = {
        1: (1, "Rain"),
        2: (3, "Rain"),
        3: (3, "Rain"),
        4: (1, "Clear"),
        5: (1, None),
        6: (1, "Mist"),
        8: (1, "Mist"),
    }
    assert_rows_equal(
        run("weather_change_response", **make_store_history(days)),
        [("Rain", "Rain", 2, 4, 6, 1, 1.5), ("Rain", "Clear", 1, 3, 1, 0, 1 / 3)],
    )


def test_wet_spell_ends_on_day_with_no_sales_or_null_condition(run):
    days = {
        1: (1, "Rain"),
        2: (2, "Thunderstorm"),
        3: (0, "Rain"),
        4: (1, "Drizzle"),
        5: (5, None),
        6: (1, "Rain"),
    }
    assert_rows_equal(
        run("wet_spell_sales", **make_store_history(days)).drop("store_id"),
        [
            (march_date(1), march_date(2), 2, 3, 30, None),
            (march_date(4), march_date(4), 1, 1, 10, 5),
            (march_date(6), march_date(6), 1, 1, 10, None),
        ],
    )


def test_unusual_sales_days_requires_seven_baseline_days_and_uses_inclusive_thresholds(
    run,
):
    wet_days = [(n, "Rain") for n in (2, 3, 4, 4, 4, 7, 8)]
    dry_days = [(n, "Clear") for n in (1, 4, 4, 4, 4, 20)]
    assert_rows_equal(
        run(
            "unusual_sales_days",
            **make_store_history(dict(enumerate(wet_days + dry_days, 1))),
        ).drop("store_id"),
        [
            (march_date(1), True, 2, 7, 4.0, "LOW"),
            (march_date(7), True, 8, 7, 4.0, "HIGH"),
        ],
    )


def test_sales_by_weather_condition_weights_temperature_by_sales_and_starts_weeks_on_monday(
    run,
):
    assert_rows_equal(
        run(
            "sales_by_weather_condition",
            **make_store_history({4: (1, "Rain"), 10: (2, "Rain"), 11: (1, None)}),
        ),
        [
            (march_date(4), "Rain", 3, 2, 3, 30, 8.0, 15.0),
            (march_date(11), None, 1, 1, 1, 10, 11.0, 10.0),
        ],
    )


def test_temperature_bands_round_down_and_handle_out_of_range_readings(run):
    weather = [
        make_weather_row("S1", day, degrees=temperature)
        for day, temperature in enumerate([-0.1, 25.0, 29.99, None, -1e30], 1)
    ]
    sales = [make_sale_row(day=day) for day in range(1, 6)] + [
        make_sale_row(day=2, name=None)
    ]
    assert_rows_equal(
        run("temperature_band_sales", raw_sales=sales, raw_weather=weather),
        [
            (-5, "Tea", 1, 1, 10, 1.0),
            (25, "Tea", 2, 2, 20, 2 / 3),
            (25, None, 1, 1, 10, 1 / 3),
            (None, "Tea", 1, 1, 10, 1.0),
        ],
    )


def test_cube_distinguishes_null_values_from_subtotals(run):
    sales = [
        make_sale_row(),
        make_sale_row(),
        make_sale_row("S9", product="P002", amount="5"),
    ]
    cube_df = run(
        "region_category_weather_cube",
        raw_sales=sales,
        raw_weather=[make_weather_row("S1", 4), make_weather_row("S1", 4, 5)],
    )
    known_dimension_rows = [
        (
            grouping_id,
            None if grouping_id & 4 else "North",
            None if grouping_id & 2 else "Drinks",
            None if grouping_id & 1 else "Rain",
            2,
            1,
            2,
            20,
        )
        for grouping_id in range(7)
    ]
    null_dimension_rows = [
        (grouping_id, None, None, None, 1, 1, 1, 5) for grouping_id in range(7)
    ]
    assert_rows_equal(
        cube_df,
        [
            *known_dimension_rows,
            *null_dimension_rows,
            (7, None, None, None, 3, 2, 3, 25),
        ],
    )


def test_top_products_break_ties_by_code_point(run):
    amounts = [
        ("a", "5"),
        ("B", "5"),
        ("c", "9"),
        ("c", "-1"),
        ("d", "4"),
        (None, "99"),
        ("e", None),
    ]
    sales = [make_sale_row(name=name, amount=amount) for name, amount in amounts]
    top_df = run(
        "top_products_by_condition",
        raw_sales=sales,
        raw_weather=[make_weather_row("S1", 4)],
    )
    assert_rows_equal(
        top_df.drop("store_id", "weather_condition"),
        [(1, "c", 8, 2), (2, "B", 5, 1), (3, "a", 5, 1)],
    )


def test_hourly_profile_denominator_includes_store_days_with_no_sales_in_that_hour(run):
    sales = [
        make_sale_row(hour=0),
        make_sale_row(hour=23),
        make_sale_row(day=11, hour=23),
        make_sale_row(day=10),
        make_sale_row(day=18),
    ]
    weather = [
        make_weather_row("S1", 4),
        make_weather_row("S1", 11),
        make_weather_row("S1", 10, condition="Haze"),
    ]
    assert_rows_equal(
        run("hourly_sales_profile", raw_sales=sales, raw_weather=weather),
        [
            (True, 1, 0, 1, 10, 2, 0.5),
            (True, 1, 23, 2, 20, 2, 1.0),
            (False, 7, 12, 1, 10, 1, 1.0),
        ],
    )


def test_wet_day_lift_counts_days_without_product_sales_as_zero(run):
    sales = [
        make_sale_row(day=1, units="6"),
        make_sale_row(day=2, product="X"),
        make_sale_row(day=3, units="2"),
        make_sale_row(day=4, units="50"),
    ]
    weather = make_store_history(
        {1: (0, "Rain"), 2: (0, "Rain"), 3: (0, "Clear"), 4: (0, None)}
    )["raw_weather"]
    assert_rows_equal(
        run("product_wet_day_lift", raw_sales=sales, raw_weather=weather),
        [("P001", 6, 2, 2, 1, 1.5), ("X", 1, 0, 2, 1, None)],
    )


def test_weather_correlation_includes_zero_shares_and_is_null_for_constant_readings(
    run,
):
    sales = [
        make_sale_row(day=1, product="X"),
        make_sale_row(day=2, product="X"),
        make_sale_row(day=2),
        make_sale_row(day=3),
    ]
    weather = make_store_history(dict.fromkeys((1, 2, 3), (0, "Rain")))["raw_weather"]
    assert_rows_equal(
        run("product_weather_correlation", raw_sales=sales, raw_weather=weather),
        [("P001", 3, 2, 1.0, None), ("X", 3, 2, -1.0, None)],
    )


def test_heavy_hitters_include_two_per_thousand_and_exclude_below_one_per_thousand(run):
    sales = (
        [make_sale_row()] * 1995
        + [make_sale_row(name="Hat")] * 4
        + [make_sale_row(name="Rare"), make_sale_row(name=None)]
    )
    assert_rows_equal(
        run(
            "approx_heavy_store_products",
            raw_sales=sales,
            raw_weather=[make_weather_row("S1", 4)],
        ),
        [("Rain", "S1", "Tea", 1995, 2000), ("Rain", "S1", "Hat", 4, 2000)],
    )


def test_sales_left_join_latest_daily_weather_without_fanout(run):
    weather = [
        make_weather_row("S1", 4, hour=9, condition="Clear"),
        make_weather_row("S1", 4, 5),
    ]
    joined_df = run(
        "sales_with_daily_weather",
        raw_sales=[
            make_sale_row(),
            make_sale_row(),
            make_sale_row(None),
            make_sale_row(day=5),
        ],
        raw_weather=weather,
    )
    assert_rows_equal(
        joined_df.select("store_id", "sale_date", "weather_condition"),
        [
            ("S1", march_date(4), "Clear"),
            ("S1", march_date(4), "Clear"),
            (None, march_date(4), None),
            ("S1", march_date(5), None),
        ],
    )


def test_duplicate_file_audit_picks_original_by_earliest_time_then_smallest_key(run):
    files = [
        ("a", march_timestamp(2), "é"),
        ("b", march_timestamp(1), "é"),
        ("C", march_timestamp(1), "é"),
        ("d", march_timestamp(1), "\ufeffé"),
        ("e", march_timestamp(1), ""),
    ]
    audit_values = [
        (2, 3, "C", True),
        (2, 3, "C", True),
        (2, 3, "C", False),
        (5, 1, "d", False),
        (0, 1, "e", False),
    ]
    expected = [
        (key, hashlib.md5(content.encode()).hexdigest(), *values)
        for (key, _, content), values in zip(files, audit_values)
    ]
    assert_rows_equal(run("duplicate_file_audit", lake_files=files), expected)


def test_distinct_stores_uses_exact_string_comparison(run):
    sales = [
        make_sale_row(),
        make_sale_row(),
        make_sale_row("s1"),
        make_sale_row(None),
        make_sale_row(None),
        make_sale_row(folder=5),
    ]
    assert_rows_equal(
        run("distinct_stores", raw_sales=sales),
        [
            (march_date(4), "S1", True),
            (march_date(4), "s1", False),
            (march_date(4), None, False),
            (march_date(5), "S1", True),
        ],
    )


def test_recompute_sales_amount_detects_one_cent_difference(run):
    units_and_amounts = [
        ("2", "5.004"),
        ("2", "5.01"),
        ("-1", "2.50"),
        ("2 pcs", "9"),
        ("2", None),
    ]
    sales = [
        make_sale_row(units=units, amount=amount) for units, amount in units_and_amounts
    ] + [make_sale_row(product="P002"), make_sale_row(product="X")]
    assert_rows_equal(
        run("recompute_sales_amount", raw_sales=sales).select(
            "units_sold", "expected_amount", "difference"
        ),
        [(2, 5, Decimal("0.01")), (-1, Decimal("-2.5"), 5)],
    )


def test_repeated_transactions_compares_raw_strings_within_partition(run):
    duplicates = [make_sale_row(name=None)] * 2
    conflicts = [
        make_sale_row(number="T2"),
        make_sale_row(number="T2"),
        make_sale_row(number="T2", amount="10.0"),
    ]
    sales = [
        *duplicates,
        *conflicts,
        make_sale_row(folder=5),
        make_sale_row(number=None),
        make_sale_row(number=None),
    ]
    assert_rows_equal(
        run("repeated_transactions", raw_sales=sales),
        [(march_date(4), "T1", 2, 1, "COPY"), (march_date(4), "T2", 3, 2, "CONFLICT")],
    )


def test_product_name_variants_covers_all_variant_types(run):
    sales = [
        make_sale_row(name=name) for name in ("Tea", " TEA", " TEA", "Chai", None)
    ] + [make_sale_row(product="X", name="Chai")]
    assert_rows_equal(
        run("product_name_variants", raw_sales=sales).drop("product_id", "master_name"),
        [
            (" TEA", "CASE_OR_SPACE", 2, 20),
            ("Chai", "OTHER", 1, 10),
            (None, "MISSING", 1, 10),
        ],
    )


def test_weather_coverage_gaps_includes_leading_and_trailing_gaps(run):
    weather = [
        make_weather_row("S9", 1),
        make_weather_row("S1", 2),
        make_weather_row("S1", 5),
        make_weather_row("S9", 6),
    ]
    assert_rows_equal(
        run("weather_coverage_gaps", raw_weather=weather),
        [
            ("S1", march_date(1), march_date(1), 1),
            ("S1", march_date(3), march_date(4), 2),
            ("S1", march_date(6), march_date(6), 1),
            ("S2", march_date(1), march_date(6), 6),
        ],
    )


def test_misfiled_weather_audit_covers_all_statuses(run):
    misfiled_rows = [
        make_weather_row("A", 3, 4, hour=17),
        make_weather_row("B", 3, 4, hour=16),
        make_weather_row("C", 6, 4),
        (march_date(4), "D", "{}"),
    ]
    assert_rows_equal(
        run(
            "misfiled_weather_audit",
            raw_weather=[*misfiled_rows, make_weather_row("E", 4, hour=23)],
        ).drop("date_key", "observed_at"),
        [
            ("A", -1, "ZONE"),
            ("B", -1, "STALE"),
            ("C", 2, "BACKFILLED"),
            ("D", None, "NO_TIME"),
        ],
    )


def test_fetch_reliability_classifies_calls_and_groups_unknown_regions(run):
    calls = [
        ("S1", None, None),
        ("S1", 400, "{}"),
        ("S1", 399, "1"),
        ("S2", 200, "{}"),
        ("S2", 200, None),
        ("S9", 200, "<"),
    ]
    responses = [
        (n, store, march_date(4), march_timestamp(4), status, body)
        for n, (store, status, body) in enumerate(calls)
    ]
    assert_rows_equal(
        run("fetch_reliability", weather_replies=responses),
        [
            (march_date(4), "North", 3, 1, 1, 0, 1, 1, 1, 0),
            (march_date(4), None, 3, 0, 0, 2, 1, 2, 0, 1),
        ],
    )


def test_stage_row_counts_are_scoped_to_run_date_partitions(run):
    sales = [
        make_sale_row(),
        make_sale_row(),
        make_sale_row(None),
        make_sale_row(folder=5),
        make_sale_row(day=7),
    ]
    assert_rows_equal(
        run(
            "stage_row_counts",
            raw_sales=sales,
            raw_weather=[
                make_weather_row("S1", 4),
                make_weather_row("S1", 5),
                (march_date(6), "S1", "?"),
            ],
        ),
        [
            (march_date(4), 1, 3, 2, 1),
            (march_date(5), 1, 1, 0, 1),
            (march_date(6), 1, 0, 0, 0),
            (march_date(7), 0, 1, 0, 1),
        ],
    )


def test_unmatched_sales_audit_covers_all_outcomes(run):
    cases = [
        (None, None),
        ("S1", None),
        ("S1", 1),
        ("S2", 1),
        ("S1", 2),
        ("S1", 3),
        ("S1", 4),
    ]
    sales = [
        make_sale_row(store, day, amount=str(n), folder=9)
        for n, (store, day) in enumerate(cases)
    ]
    outcomes = [
        "NULL_STORE",
        "BAD_DATE",
        "MATCHED",
        "STORE_WITHOUT_WEATHER",
        "NO_DOCUMENT",
        "NO_TIME",
        "OTHER_DAY",
    ]
    assert_rows_equal(
        run(
            "unmatched_sales_audit",
            raw_sales=sales,
            raw_weather=[(march_date(3), "S1", "{}"), make_weather_row("S1", 1, 4)],
        ),
        [(march_date(9), outcome, 1, n) for n, outcome in enumerate(outcomes)],
    )


def test_join_fanout_overstates_revenue_once_per_extra_observation(run):
    weather = [
        make_weather_row("S1", 4, partition_day, condition=condition)
        for partition_day, condition in [(3, "Rain"), (4, "rain"), (6, None)]
    ]
    sales = [make_sale_row(), make_sale_row(amount=None), make_sale_row(day=5)]
    assert_rows_equal(
        run(
            "join_fanout_audit",
            raw_sales=sales,
            raw_weather=[*weather, make_weather_row("S1", 5)],
        ),
        [("S1", march_date(4), 2, 3, 6, 2, 10, 20)],
    )


def test_reconciliation_covers_all_statuses(run):
    requests = [("a", 1), ("b", 4), ("b", 4), ("c", 4)]
    messages = [
        (n, name, march_timestamp(9), json.dumps({"date_key": str(march_date(day))}))
        for n, (name, day) in enumerate(requests)
    ]
    facts = [
        make_serving_row(1, 2, 9),
        make_serving_row(2, 5, 9),
        make_serving_row(3, 6, 8),
        make_serving_row(4, 6, 9),
        make_serving_row(5, None, 9),
    ]
    gold_inputs = make_store_history(dict.fromkeys((3, 4, 5, 6), (1, "Rain")))
    assert_rows_equal(
        run(
            "reconcile_gold_and_served",
            ready_messages=messages,
            served_facts=facts,
            **gold_inputs,
        ),
        [
            (march_date(1), 0, None, 0, None, 1, 0, "NO_DATA"),
            (march_date(2), 0, None, 1, 10, 0, 1, "SERVED_ONLY"),
            (march_date(3), 1, 10, 0, None, 0, 0, "UNANNOUNCED"),
            (march_date(4), 1, 10, 0, None, 2, 0, "PENDING"),
            (march_date(5), 1, 10, 1, 10, 0, 1, "MATCH"),
            (march_date(6), 1, 10, 2, 20, 0, 2, "MISMATCH"),
        ],
    )


def test_attach_products_uses_only_product_dimension_attributes(run):
    sales = [
        make_sale_row(product=product, name="Own")
        for product in ("P001", "P001", "P002", "p001", None)
    ]
    tea_row = ("P001", "Tea", "Drinks", Decimal("2.50"), 3.0)
    assert_rows_equal(
        run("attach_products", raw_sales=sales).drop(
            "date_key", "transaction_id", "store_id"
        ),
        [
            tea_row,
            tea_row,
            ("P002", "Hat", None, None, None),
            ("p001", *[None] * 4),
            (None,) * 5,
        ],
    )
