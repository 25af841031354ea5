"""Build the gold layer by joining sales to weather observations on store and day."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.times import to_local_date
from tillcast.operators.salting import sample_for_skew, salted_join
from tillcast.plans.sales import parse_sales
from tillcast.plans.sales_files import ingest_sales
from tillcast.plans.silver import STORE_DAY_KEYS, select_observations
from tillcast.schemas import SALES_COLUMNS
from tillcast.sources import storage
from tillcast.sources.lake import Lake

log = logging.getLogger(__name__)

SALE_MEASURES = ["product_name", "units_sold", "sales_amount"]
WEATHER_MEASURES = [
    "temperature_celsius",
    "humidity_percent",
    "weather_condition",
    "weather_description",
]
FOLDER_STORE_DAY_KEYS = ["date_key", *STORE_DAY_KEYS]

_FINISHED_RUNS_PATH = "state/finished_gold_runs"


def project_gold(joined: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ten gold columns plus ``extra_cols``. ``sale_date`` keeps the partition date in the data files."""
    day = F.col("day")
    return joined.select(
        "store_id",
        day.alias("date_key"),
        *SALE_MEASURES,
        *WEATHER_MEASURES,
        day.alias("sale_date"),
        *extra_cols
    )


def join_sales_to_weather(
    raw_sales: DataFrame,
    weather: DataFrame,
    keys: Sequence[str] = STORE_DAY_KEYS,
    how: str = "inner",
) -> DataFrame:
    """Parse the raw sales and join them to ``weather``.

    Weather grows with the number of stores and days, so Spark broadcasts it only while it is small. Otherwise the
    sales are shuffled, and skewed store-day keys are salted to spread them across tasks.
    """
    sample = parse_sales(sample_for_skew(raw_sales))
    return salted_join(
        parse_sales(raw_sales), weather, keys, how, sample=sample, deal_by=["sale_date"]
    )


def gold_rows(raw_sales: DataFrame, silver: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return one row per sale and observation with the same store and day, without deduplication.

    Observation dates are computed in the time zone ``zone``; sale dates are already local.
    """
    return project_gold(
        join_sales_to_weather(raw_sales, select_observations(silver, zone))
    )


@dataclass(frozen=True)
class GoldCounts:
    """Input and output row counts of a gold build."""

    weather_rows: int
    sales_rows: int
    gold_rows: int


def write_gold(
    lake: Lake,
    raw_sales: DataFrame,
    silver: DataFrame,
    zone: str = "UTC",
    append: bool = False,
    overwrite_days: Collection[date] = (),
) -> GoldCounts:
    """Join sales to weather and write gold, overwriting the affected partitions unless ``append`` is set.

    When overwriting, partitions in ``overwrite_days`` that receive no rows are cleared.
    """
    gold_df = gold_rows(raw_sales, silver, zone)
    write_result = (
        lake.gold.append(gold_df)
        if append
        else lake.gold.replace(gold_df, overwrite_days)
    )
    # Metrics observed before a shuffle double-count retried tasks; Parquet row counts are exact and cheap.
    counts = GoldCounts(silver.count(), raw_sales.count(), write_result.n_rows)
    log.info("Gold: %s", counts)
    return counts


def read_gold_inputs(
    lake: Lake,
    days: Collection[date] | None,
    zone: str,
    source_partitions: Collection[date | None] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read the ingested sales and silver weather for all gold days, or only for ``days``.

    Rows are selected by event date, regardless of the partition they arrived in. Callers that know which partitions
    hold those rows can pass ``source_partitions`` to limit the scan.
    """
    sales = lake.ingested_sales.read(source_partitions)
    silver = lake.silver_weather.read(source_partitions)
    if days is not None:
        sales = sales.filter(F.col("sale_day").isin(*days))
        silver = silver.filter(to_local_date(F.col("timestamp"), zone).isin(*days))
    return sales.select(*SALES_COLUMNS, "date_key"), silver


def run_gold(
    lake: Lake,
    days: Collection[date] | None = None,
    zone: str = "UTC",
    append: bool = False,
    source_partitions: Collection[date | None] | None = None,
) -> GoldCounts:
    """Build all gold partitions, or ``days``, from ``read_gold_inputs``. Partitions with no rows left are cleared."""
    overwrite_days = lake.gold.days() if days is None else days
    return write_gold(
        lake,
        *read_gold_inputs(lake, days, zone, source_partitions),
        zone,
        append,
        overwrite_days
    )


def observations_by_folder(silver: DataFrame) -> DataFrame:
    """Key observations by ``FOLDER_STORE_DAY_KEYS``, so they join only to sales from the same arrival partition."""
    return select_observations(silver).withColumnRenamed("filed_on", "date_key")


def _pending_runs(lake: Lake, days: Collection[date], force: bool) -> list[date]:
    finished_runs = (
        []
        if force
        else storage.list_matching_paths(
            lake.spark, lake.path(_FINISHED_RUNS_PATH), "*"
        )
    )
    return sorted(set(days) - set(map(date.fromisoformat, finished_runs)))


def write_daily_runs(
    lake: Lake,
    raw_sales: DataFrame,
    silver: DataFrame,
    days: Collection[date],
    force: bool = False,
    days_per_job: int = 92,
) -> list[date]:
    """Run the scheduled gold job for each of ``days``, and return the days that were run.

    Each run reads only its own day's partitions and writes to ``date_key=D/run_date=R``, so it is idempotent and
    can add late sales to another day without overwriting that day. Runs that produced rows are marked as finished
    and skipped unless ``force`` is set. A backfill combines many runs in one job, with the arrival partition as a
    join key.
    """
    pending_days = _pending_runs(lake, days, force)
    for batch in batched(pending_days, days_per_job):
        in_batch = F.col("date_key").isin(*batch)
        joined = join_sales_to_weather(
            raw_sales.filter(in_batch),
            observations_by_folder(silver.filter(in_batch)),
            FOLDER_STORE_DAY_KEYS,
        )
        gold_df = project_gold(
            joined.withColumnRenamed("date_key", "run_date"), "run_date"
        )
        write_result = lake.gold.replace_slices(gold_df, "run_date", batch)
        storage.create_marker_files(
            lake.spark,
            {
                lake.path(_FINISHED_RUNS_PATH, folder.rpartition("=")[2])
                for folder in write_result.folders
            },
        )
        log.info(
            "Runs from %s to %s wrote %d gold rows.",
            batch[0],
            batch[-1],
            write_result.n_rows,
        )
    return pending_days


def run_gold_daily(
    lake: Lake,
    days: Collection[date] | None = None,
    force: bool = False,
    strict: bool = True,
) -> list[date]:
    """Run ``write_daily_runs`` on the landed sales files and silver weather for ``days`` (today by default).

    A sales file with an invalid header fails the run if ``strict`` is set, and is quarantined otherwise.
    """
    days = _pending_runs(lake, [date.today()] if days is None else days, force)
    ingest_sales(lake, days, strict)
    sales = lake.ingested_sales.read(days).select(*SALES_COLUMNS, "date_key")
    return write_daily_runs(lake, sales, lake.silver_weather.read(days), days, force)
