"""The daily fact table, with one row per store and day, and the time series derived from it.

Sales are aggregated before the weather join, so even a skewed store with a third of all sales yields one row
per day. The size of a per-store window partition is therefore bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.keyed import latest_per_key
from tillcast.plans.sales import sales_with_store_and_day
from tillcast.plans.silver import STORE_DAY_KEYS, select_observations

# Condition values, as returned by the weather API, that classify a day as wet.
WET_CONDITIONS = ("Rain", "Drizzle", "Thunderstorm")


def is_wet(condition: Column) -> Column:
    """Return whether ``condition`` is in ``WET_CONDITIONS``, or null if it is null."""
    return condition.isin(*WET_CONDITIONS)


def sales_aggregates() -> list[Column]:
    """Return the ``n_sales``, ``units`` and ``revenue`` aggregate expressions for parsed sales."""
    return [
        F.count("*").alias("n_sales"),
        F.sum("units_sold").alias("units"),
        F.sum("sales_amount").alias("revenue"),
    ]


def get_latest_daily_weather(silver: DataFrame) -> DataFrame:
    """Return the latest observation per store and UTC day, with ``n_observations`` and ``is_wet``."""
    observations = select_observations(silver).drop("weather_description")
    latest_observations = latest_per_key(
        observations,
        STORE_DAY_KEYS,
        ["observed_at", "filed_on"],
        F.count("*").alias("n_observations"),
    )
    wet_flag = is_wet(F.col("weather_condition")).alias("is_wet")
    return latest_observations.select(
        *STORE_DAY_KEYS,
        "n_observations",
        "temperature_celsius",
        "humidity_percent",
        "weather_condition",
        wet_flag
    )


def summarize_store_days(raw_sales: DataFrame, silver: DataFrame) -> DataFrame:
    """Join each store's daily sales totals to that day's weather. Unlike in gold, no sale is double-counted."""
    daily_totals = (
        sales_with_store_and_day(raw_sales)
        .groupBy(*STORE_DAY_KEYS)
        .agg(*sales_aggregates())
    )
    return (
        daily_totals.join(get_latest_daily_weather(silver), STORE_DAY_KEYS, "left")
        .fillna(0, ["n_observations"])
        .withColumnRenamed("day", "sale_date")
    )


def compute_rolling_week(store_days: DataFrame) -> DataFrame:
    """Compute metrics over the seven calendar days ending on each store-day, and the revenue a week earlier."""
    store_window = Window.partitionBy("store_id").orderBy("day_number")
    week_window = store_window.rangeBetween(-6, 0)
    return store_days.withColumn("day_number", F.unix_date("sale_date")).select(
        "store_id",
        "sale_date",
        "revenue",
        F.count("*").over(week_window).alias("days_7d"),
        F.count_if("is_wet").over(week_window).alias("wet_days_7d"),
        F.sum("revenue").over(week_window).alias("revenue_7d"),
        F.avg("temperature_celsius").over(week_window).alias("temperature_7d"),
        F.max("revenue")
        .over(store_window.rangeBetween(-7, -7))
        .alias("revenue_week_before"),
    )


def _next_day_value(column: str) -> Column:
    """Return the store's ``column`` value on the next calendar day, or null if it has no row for that day."""
    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    return F.when(
        F.lead("sale_date").over(store_window) == F.date_add("sale_date", 1),
        F.lead(column).over(store_window),
    )


def compute_weather_change_response(store_days: DataFrame) -> DataFrame:
    """Aggregate the stores' day-over-day changes in sales for each weather condition transition."""
    transitions = store_days.select(
        F.col("weather_condition").alias("from_condition"),
        _next_day_value("weather_condition").alias("to_condition"),
        "n_sales",
        _next_day_value("n_sales").alias("next_sales"),
    )
    return (
        transitions.dropna()
        .groupBy("from_condition", "to_condition")
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum("n_sales").alias("sales_before"),
            F.sum("next_sales").alias("sales_after"),
            F.count_if(F.col("next_sales") > F.col("n_sales")).alias("n_rises"),
            (F.sum("next_sales") / F.sum("n_sales")).alias("sales_ratio"),
        )
    )


def find_wet_spells(store_days: DataFrame) -> DataFrame:
    """Find each store's runs of consecutive wet trading days, with the sales during each run and on the day after."""
    wet_days = store_days.withColumn("next_sales", _next_day_value("n_sales")).filter(
        "is_wet"
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the run.
    run_id = F.date_sub(
        "sale_date",
        F.row_number().over(Window.partitionBy("store_id").orderBy("sale_date")),
    )
    spells = (
        wet_days.withColumn("run", run_id)
        .groupBy("store_id", "run")
        .agg(
            F.min("sale_date").alias("spell_start"),
            F.max("sale_date").alias("spell_end"),
            F.count("*").cast("int").alias("n_days"),
            F.sum("n_sales").alias("n_sales"),
            F.sum("revenue").alias("revenue"),
            F.max_by("next_sales", "sale_date").alias("sales_day_after"),
        )
    )
    return spells.drop("run")


def find_outlier_days(
    store_days: DataFrame, min_peers: int = 7, factor: float = 2.0
) -> DataFrame:
    """Find days whose sales are at least ``factor`` times above or below the store's median for the same ``is_wet`` value."""
    peer_window = Window.partitionBy("store_id", "is_wet")
    with_peer_stats = store_days.filter(F.col("is_wet").isNotNull()).select(
        "store_id",
        "sale_date",
        "is_wet",
        "n_sales",
        F.count("*").over(peer_window).alias("n_peers"),
        F.median("n_sales").over(peer_window).alias("median_sales"),
    )
    n_sales = F.col("n_sales")
    median_sales = F.col("median_sales")
    direction = F.when(n_sales >= factor * median_sales, "HIGH").when(
        n_sales * factor <= median_sales, "LOW"
    )
    return with_peer_stats.filter(
        (F.col("n_peers") >= min_peers) & direction.isNotNull()
    ).withColumn("direction", direction)
