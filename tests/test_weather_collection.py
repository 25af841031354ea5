import io
import json
import urllib.error
import urllib.parse
from datetime import UTC, datetime

import pytest

from tests.support import create_df, march_date, collect_sorted_rows
from tillcast import schemas
from tillcast.plans.silver import flatten_documents

STORES_SCHEMA = "store_id string, latitude double, longitude double"
# Dummy test values: neither the URL nor the API key is real.
URL = "https://weather.invalid/now"
KEY = "not-a-real-key"


def create_replies_df(spark, responses_by_store, day=1):
    calls = [
        (store_id, *response)
        for store_id, responses in responses_by_store.items()
        for response in responses
    ]
    called_at = datetime(2024, 3, day, tzinfo=UTC)
    rows = [
        (reply_id, store_id, march_date(day), called_at, status, body)
        for reply_id, (store_id, status, body) in enumerate(calls)
    ]
    return create_df(spark, reversed(rows), schemas.WEATHER_REPLIES)


@pytest.mark.parametrize(
    "parse, column, expected",
    [
        (flatten_documents, "temp_celsius", 20.0),
    ],
)
def test_parses_duplicate_json_keys_with_default_session_config(
    spark, parse, column, expected
):
    default_session = spark.newSession()
    default_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    schema = (
        f"{schemas.RAW_WEATHER}, http_status int, message_id bigint, request_id string"
    )
    df = create_df(
        default_session,
        [
            (
                march_date(1),
                "S1",
                '{"cod": 1, "main": {"temp": 20}, "cod": 2}',
                200,
                1,
                "a",
            )
        ],
        schema,
    )
    assert collect_sorted_rows(parse(df), column) == [(expected,)]
