import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows, settings
from tillcast.functions import csv_text, draws, json_text, keys, numbers, times


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Yield a helper asserting that a column function maps each key of ``cases`` to its value, in both ANSI modes."""

    def assert_cases(column_fn, cases, input_type="string"):
        input_df = create_df(
            spark, enumerate(cases), f"place int, value {input_type}"
        ).repartition(1)
        results = [
            result
            for _, result in collect_sorted_rows(
                input_df.select("place", column_fn(F.col("value")))
            )
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def test_parse_int(check):
    valid = {"7": 7, " +07\t": 7, "-2147483648": -(2**31), "0" * 40 + "1": 1}
    check(
        numbers.parse_int,
        valid
        | dict.fromkeys(
            ["2147483648", "2.5", "2.", "2 pcs", "1e3", "", "-", "٣", "\x011", None]
        ),
    )


def test_parse_money(check):
    valid = {
        "12.5": "12.50",
        " -0.005\n": "-0.01",
        "80.255": "80.26",
        ".5": "0.50",
        "5.": "5.00",
        "+1.5E2": "150.00",
    }
    edge_cases = {
        "1e-999999999": "0.00",
        "0e999": "0.00",
        "5e-3": "0.01",
        "9999999999999999.99": "9999999999999999.99",
    }
    invalid = [
        "NaN",
        "Infinity",
        "12,50",
        "1e999999999",
        "9999999999999999.995",
        "1d",
        ".",
        "",
        "٣",
        "1 2",
        None,
    ]
    check(
        numbers.parse_money,
        {text: Decimal(value) for text, value in (valid | edge_cases).items()}
        | dict.fromkeys(invalid),
    )


def test_parse_double(check):
    check(
        numbers.parse_double,
        {"31.5": 31.5, "-1e2": -100.0}
        | dict.fromkeys(["1e999", "NaN", "inf", "0x1p3", "2f", "--"]),
    )


def test_parse_sale_day(check):
    invalid = [
        "20240230 08:00:00",
        "20240105 8:00:00",
        "20240105",
        "20240105 24:00:00",
        "20240105 08:00:60",
        "00000105 08:00:00",
    ]
    misformatted = [
        " 20240105 08:00:00",
        "20240105 08:00:00\n",
        "2024-01-05 08:00:00",
        None,
    ]
    valid = {
        "20240229 23:59:59": date(2024, 2, 29),
        "15821010 00:00:00": date(1582, 10, 10),
    }
    check(times.parse_sale_day, valid | dict.fromkeys(invalid + misformatted))


def test_parse_iso_date(check):
    invalid = [
        "2024-3-5",
        "2024-02-30",
        "2024-03-05 ",
        "2024-03-05T00:00",
        "20240305",
        "",
        None,
    ]
    check(
        times.parse_iso_date, {"2024-03-05": date(2024, 3, 5)} | dict.fromkeys(invalid)
    )


def test_sale_times_round_trip_even_in_dst_gap(check):
    sale_times = ["20240310 02:30:00", "20240101 00:00:00", "20241231 23:59:59"]
    check(
        lambda text: times.format_sale_time(
            times.parse_sale_day(text), times.parse_sale_second(text)
        ),
        {text: text for text in sale_times},
    )


def test_epoch_is_parsed_as_milliseconds_only_above_1e12(check):
    cases = {
        0: 0,
        -5: -5,
        10**12: 10**12,
        10**12 + 1: 10**9,
        1704423600999: 1704423600,
        2**63 - 1: None,
        -(2**63): None,
    }
    check(
        lambda epoch: F.unix_seconds(times.epoch_to_timestamp(epoch)), cases, "bigint"
    )


@pytest.mark.parametrize("zone", ["+07:00", "Asia/Bangkok"])
def test_time_zone_conversions(check, zone):
    check(
        lambda epoch_seconds: times.to_local_date(
            F.timestamp_seconds(epoch_seconds), zone
        ),
        {61199: date(1970, 1, 1), 61200: date(1970, 1, 2), -25201: date(1969, 12, 31)},
        "int",
    )
    check(
        lambda day: times.local_time_to_timestamp(day, F.lit(3600), zone),
        {date(2024, 3, 5): datetime(2024, 3, 4, 18)},
        "date",
    )


def test_only_a_single_complete_json_value_is_valid(check):
    valid = ["{}", "[]", "null", " 5 ", '"text"', '{\n"a": [1]\n}']
    invalid = [
        "",
        " ",
        "404 Not Found",
        "{} {}",
        "1,2",
        '{"a": 1}]',
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
        None,
    ]
    check(
        lambda text: json_text.unwrap_json(
            json_text.parse_wrapped_json(text)
        ).isNotNull(),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_csv_splitting_matches_stdlib(check):
    rng = random.Random(1)
    lines = ["".join(rng.choices('a,,""\\ ', k=rng.randint(1, 9))) for _ in range(400)]
    parsed = {line: list(csv.reader([line + "\n", "next"])) for line in lines}
    check(
        csv_text.quotes_closed,
        {line: len(records) == 2 for line, records in parsed.items()},
    )
    check(
        csv_text.split_fields,
        {line: records[0] for line, records in parsed.items() if len(records) == 2},
    )


def test_split_fields_handles_very_long_quoted_field(check):
    check(
        lambda line: F.length(csv_text.split_fields(line)[1]),
        {'a,"' + 'x""' * 100_000 + '"': 200_000},
    )


def test_csv_quoting_matches_stdlib(check):
    def format_csv_record(value):
        buffer = io.StringIO()
        csv.writer(buffer).writerow([value, "x"])
        return buffer.getvalue().removesuffix("\r\n")

    values = [None, "", " a ", "a,b", 'a"b', "a\rb", "a\nb", "a\\"]
    check(
        lambda value: csv_text.join_fields(value, F.lit("x")),
        {value: format_csv_record(value) for value in values},
    )


def test_routes_file_names_to_raw_zone_keys(check):
    expected_routes = {
        "dim_store.csv": "raw/master/dim_store.csv",
        "dim_product_07.csv": "raw/master/dim_product_07.csv",
        "sales_transaction_data_20240229.csv": "raw/sales/date_key=2024-02-29/sales_data_20240229.csv",
        "sales_transaction_data_20240301_12.csv": "raw/sales/date_key=2024-03-01/sales_data_20240301_12.csv",
    }
    unmatched_names = [
        "dim_store.CSV",
        "dim_store_.csv",
        "old/dim_store.csv",
        "dim_store.csv\n",
        "sales_transaction_data_20240431.csv",
    ]
    check(keys.route, expected_routes | dict.fromkeys(unmatched_names))


def test_long_transaction_ids_are_not_truncated(check):
    check(keys.transaction_id, {1: "TRX0000001", 12345678: "TRX12345678"}, "bigint")


def test_uniform_is_deterministic_given_seed_salt_and_key(check):
    check(lambda key: draws.uniform(key, "store", 42), {"1": 0.7256472032750025})


def test_sample_quantity_is_at_least_one_and_null_on_overflow(check):
    cases = {
        0.0: 1,
        -5.0: 1,
        1e12: None,
        float("inf"): None,
        float("nan"): None,
        None: None,
    }
    check(lambda mean: draws.sample_quantity(mean, F.lit("key"), 42), cases, "double")


def test_samples_follow_expected_distributions(spark):
    key = F.col("id").cast("string")
    quantity = draws.sample_quantity(F.lit(100.0), key, 1)
    second_of_day = draws.sample_business_hours_second(key, 1)
    mean, stddev, min_second, max_second = (
        spark.range(50_000)
        .select(
            F.avg(quantity),
            F.stddev(quantity),
            F.min(second_of_day),
            F.max(second_of_day),
        )
        .first()
    )
    assert (mean, stddev) == pytest.approx((100, 20), abs=0.3)
    assert draws.OPENING_SECOND <= min_second < draws.OPENING_SECOND + 20
    assert draws.CLOSING_SECOND - 20 < max_second < draws.CLOSING_SECOND
