"""Small synthetic tables covering edge cases: nulls, ties, duplicates and malformed values."""

import csv
import io
import json
import math
import random
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from tillcast.schemas import SALES_COLUMNS
from tillcast.sources.partitioned import day_range
from tillcast.sources.tables import TABLE_SCHEMAS

SAMPLE_DATES = day_range(date(2024, 2, 27), date(2024, 3, 20))
# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
STORE_IDS = [
    "S1",
    "S10",
    "S2",
    "S3",
    "s1",
    "S1 ",
    "S\N{FULLWIDTH TILDE}",
    "S\N{CLOUD WITH RAIN}",
]
NAMES = [
    "Tea",
    "tea",
    "Tea ",
    'Hat, 7"',
    "back\\slash",
    "\N{FULLWIDTH TILDE}",
    "\N{CLOUD WITH RAIN}",
    "",
    None,
]
UNITS = ["1", "2", " 3 ", "-1", "0", "+4", "2147483647", "2147483648", "2.5", "", None]
AMOUNTS = [
    "10",
    "10.00",
    "20.00",
    "-10.005",
    " 5.555",
    "1e2",
    "0",
    "99999999999999999",
    "NaN",
    "12,50",
    None,
]
WEATHER_CONDITIONS = [
    "Rain",
    "Rain",
    "Drizzle",
    "Clear",
    "Clear",
    "Clouds",
    "rain",
    None,
]
INVALID_WEATHER_BODIES = ["[]", "null", "5", '{"dt": 17', "<html>", '{"cod": "404"}']


def _utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


class _TableBuilder(random.Random):
    """Seeded row generator. Each table is built by the method of the same name."""

    def sale(self, folder: date) -> tuple:
        sale_date = folder - timedelta(days=self.choice([0] * 12 + [1, 9, -1]))
        sale_time = self.choice(
            ["00:00:00", "07:00:00", "12:00:00", "12:00:01", "23:59:59"]
        )
        sold_at = self.choice(
            [f"{sale_date:%Y%m%d} {sale_time}"] * 20
            + [f"{sale_date} {sale_time}", "20240230 10:00:00", None]
        )
        transaction_id = self.choice([f"TRX{self.randint(1, 60):07d}"] * 9 + [None])
        store_id = self.choice([*STORE_IDS, *["S1"] * 4, "S99", None])
        product_id = self.choice(["P1", "P1", "P2", "P3", "P4", "P5", "p1", None])
        return (
            transaction_id,
            store_id,
            sold_at,
            product_id,
            self.choice(NAMES),
            self.choice(UNITS),
            self.choice(AMOUNTS),
        )

    def body(self, folder: date) -> str:
        observed_at = _utc_midnight(folder) + timedelta(
            days=self.choice([0] * 6 + [1, -1]), hours=self.choice([0, 5, 5, 17])
        )
        epoch_seconds = int(observed_at.timestamp())
        condition = self.choice(WEATHER_CONDITIONS)
        payload = {
            "dt": self.choice(
                [epoch_seconds] * 9
                + [epoch_seconds * 1000 + 999, 0, None, str(epoch_seconds)]
            ),
            "main": {
                "temp": self.choice([-0.1, -5, 24.99, 25.0, "31.5", "--", None]),
                "humidity": self.choice([40, 55.9, "70", 90, None]),
            },
            "wind": self.choice([{"speed": 1}, {"speed": 4.5}, {}]),
            "weather": (
                [{"main": condition, "description": "sky"}, {"main": "Mist"}]
                if condition
                else []
            ),
        }
        return self.choice([json.dumps(payload)] * 60 + INVALID_WEATHER_BODIES)

    def sales_file(self, folder: date) -> str:
        columns = list(SALES_COLUMNS)
        header = self.choice(
            [columns] * 5
            + [
                columns[::-1],
                [*columns, "Till"],
                columns[:5],
                [name.upper() for name in columns],
            ]
        )
        records = [
            [*self.sale(folder), "7"][: len(header) - (self.random() < 0.1)]
            for _ in range(self.randint(0, 9))
        ]
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, lineterminator=self.choice(["\n", "\r\n", "\n\n"]), quoting=quoting
        ).writerows([header, *records])
        return self.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"]) + self.choice(
            [buffer.getvalue()] * 8 + [""]
        )

    def raw_sales(self) -> list[tuple]:
        rows = [
            (*self.sale(day), day)
            for day in SAMPLE_DATES
            for _ in range(self.randint(3, 70))
        ]
        return rows + self.sample(rows, 40) + [rows[0]] * 300

    def raw_weather(self) -> list[tuple]:
        return [
            (day, store_id, self.body(day))
            for day in SAMPLE_DATES
            for store_id in [*STORE_IDS, "S98"]
            if store_id != "S3" and self.random() < 0.85
        ]

    def weather_replies(self) -> list[tuple]:
        api_calls = [
            (store_id, day)
            for day in SAMPLE_DATES[-3:]
            for store_id in [*STORE_IDS, "S98"]
            for _ in range(self.randint(0, 6))
        ]
        self.shuffle(api_calls)
        return [
            (
                index,
                store_id,
                day,
                _utc_midnight(day) + timedelta(minutes=self.choice([0, 9.99, 10, 25])),
                self.choice([None, None, None, 200, 200, 399, 400, 429]),
                self.choice([self.body(day)] * 4 + [None, "200 OK"]),
            )
            for index, (store_id, day) in enumerate(api_calls)
        ]

    def dim_store(self) -> list[tuple]:
        coordinates = [
            (9.0, 108.0),
            (9.0, 108.0),
            (9.015, 108.0),
            (9.03, 108.001),
            (None, 108.0),
            (91.0, 108.0),
            (0.0, 179.995),
            (0.0, -179.995),
        ]
        weights = [5.0, 0.0, None, -1.0, math.nan, math.inf, 1.0, 2.0]
        regions = ["North", "north", None, "North"] * 2
        return [
            (store_id, "Town", None, *lat_lon, *rest)
            for store_id, lat_lon, *rest in zip(
                STORE_IDS, coordinates, regions, weights, strict=True
            )
        ]

    def dim_product(self) -> list[tuple]:
        return [
            ("P1", "Tea", Decimal(10), "Drinks", 2.5, 0.5),
            ("P2", "Tea", None, "drinks", None, 0.1),
            ("P3", None, Decimal("9999999999999999.99"), None, math.inf, 0.0),
            ("P4", "Hat", Decimal("-1.25"), "Wear", 0.0, 0.2),
        ]

    def source_files(self) -> list[tuple]:
        files = {
            f"sales_transaction_data_{day:%Y%m%d}_{part}.csv": self.sales_file(day)
            for day in SAMPLE_DATES[-3:]
            for part in range(4)
        }
        files |= {
            "dim_store.csv": "store_id,city,latitude,longitude,Region\nS1,Town,9,108,North\nS2,,x,,\nS7,New,1,2,\n,,,,",
            "dim_store_1.csv": "city,store_id\nNewer,S7",
            "dim_product.csv": "id,name,price,category\nP1,Tea,10,Drinks\nP2,Tea,1,drinks\nP9,,,",
            "sales_transaction_data_20240301.csv": None,
            "sales_transaction_data_20240230.csv": "",
            "_notes.txt": "x",
        }
        return [
            (name, _utc_midnight(SAMPLE_DATES[-1]), content)
            for name, content in files.items()
        ]

    def lake_files(self) -> list[tuple]:
        keys = [
            (day, f"raw/sales/date_key={day}/sales_data_{day:%Y%m%d}_{part}.csv")
            for day in SAMPLE_DATES[-4:-1]
            for part in range(6)
        ]
        files = {key: self.sales_file(day) for day, key in keys} | {
            "raw/master/a.csv": "",
            "raw/master/b.csv": "",
        }
        files["raw/sales/date_key=someday/copies/again.csv"] = files[keys[0][1]]
        return [
            (key, _utc_midnight(self.choice(SAMPLE_DATES[:2])), content)
            for key, content in files.items()
        ]

    def ready_messages(self) -> list[tuple]:
        date_keys = [
            *map(str, SAMPLE_DATES[:8]),
            "2023-01-01",
            "2024-02-30",
            " 2024-03-01",
            20240301,
            None,
            ["2024-03-01"],
        ]
        bodies = [
            json.dumps(
                {
                    "status": self.choice(["READY", 1]),
                    "layer": None,
                    "date_key": date_key,
                }
            )
            for date_key in date_keys
        ]
        sampled_bodies = self.sample(bodies * 2 + INVALID_WEATHER_BODIES, 30)
        return [
            (
                3 * index,
                f"r{self.randint(1, 25)}",
                _utc_midnight(self.choice(SAMPLE_DATES)),
                body,
            )
            for index, body in enumerate(sampled_bodies)
        ]

    def served_facts(self) -> list[tuple]:
        days = [None, date(2024, 1, 1), SAMPLE_DATES[0], SAMPLE_DATES[-1]]
        return [
            (
                7 * index,
                f"uid-{index}",
                _utc_midnight(self.choice(SAMPLE_DATES[:2])),
                "S1",
                None,
                1,
                self.choice([None, Decimal(5)]),
                *[None] * 4,
                self.choice(days),
            )
            for index in range(30)
        ]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    builder = _TableBuilder(seed)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(getattr(builder, name)(), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(create_arrow_table([], schema), folder / f"{name}.parquet")
    return str(folder)
