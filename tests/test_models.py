"""Test the models against NumPy reference implementations on dense data, and evaluate them on holdout dates."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    make_weather_row,
    connect_duckdb,
    create_df,
    march_date,
    collect_sorted_rows,
    sale,
    get_sample_data_dir,
)
from tillcast import schemas
from tillcast.analytics.queries import store_day_summary
from tillcast.analytics.store_days import summarize_store_days
from tillcast.models import queries
from tillcast.models.category_regression import fit_category_shares
from tillcast.models.demand import DemandModel, backtest, adjust_for_weather
from tillcast.models.wet_weather import predict_wet_probability
from tillcast.plans.sales import with_product_attributes
from tillcast.plans.silver import flatten_documents
from tillcast.sources.tables import Tables
from tillcast.sql_twins import build_equivalent_sql

HOLDOUT_START = queries.FIRST_HELD_OUT
STORE_DAYS_SCHEMA = (
    "store_id string, sale_date date, weather_condition string, n_sales long"
)


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def store_days(data_dir):
    return (
        connect_duckdb(data_dir)
        .sql(build_equivalent_sql(store_day_summary))
        .to_arrow_table()
        .to_pandas()
    )


def test_adjust_for_weather_removes_synthetic_effect(spark):
    daily_conditions = [
        (march_date(day), "Rain" if day % 2 else "Clear") for day in range(1, 29)
    ]
    rows = [
        (
            f"S{base_sales}",
            day,
            condition,
            base_sales * (1 if condition == "Rain" else 3),
        )
        for base_sales in (1000, 4000)
        for day, condition in daily_conditions
    ]
    adjusted_df = adjust_for_weather(
        create_df(
            spark, [*rows, ("S1000", march_date(30), None, 2000)], STORE_DAYS_SCHEMA
        )
    )
    for store_id, adjusted_sales in collect_sorted_rows(
        adjusted_df, "store_id", "adjusted_sales"
    ):
        assert adjusted_sales == pytest.approx(
            {"S1000": 2000, "S4000": 8000}[store_id], rel=0.01
        )


@pytest.mark.parametrize(
    ("humidities", "conditions", "fit"),
    [
        (
            [70, 90, 60, 85, 75],
            ["Rain", "Rain", "Clear", "Clear", "Rain"],
            (1.0, 0.0, 0.0, 0.0, None),
        ),
        ([70, 90, 60, 85, 75], ["Rain"] * 5, (None,) * 5),
        ([62, 64, 66, 68, 70], ["Rain", "Rain", "Clear", "Clear", "Rain"], (None,) * 5),
    ],
    ids=["constant share", "constant reading", "collinear readings"],
)
def test_degenerate_regressions(spark, humidities, conditions, fit):
    days = range(1, 6)
    weather_rows = [
        make_weather_row(
            "S1",
            day,
            degrees=20 + day / 10,
            humidity=humidities[day - 1],
            condition=conditions[day - 1],
        )
        for day in days
    ]
    sales_df = create_df(spark, [sale("S1", day) for day in days], schemas.RAW_SALES)
    summary_df = summarize_store_days(
        sales_df, flatten_documents(create_df(spark, weather_rows, schemas.RAW_WEATHER))
    )
    products_df = create_df(
        spark, [("P001", "Tea", 10, "Drinks", 1.0, 1.0)], schemas.DIM_PRODUCT
    )
    assert_rows_equal(
        fit_category_shares(sales_df, summary_df, products_df), [("Drinks", 5, *fit)]
    )


def test_saved_model_scores_unseen_stores_and_weather_without_retraining(spark, lake):
    holdout_df = create_df(
        spark,
        [("S1", march_date(20), None, 0), ("new", march_date(21), "Hail", 0)],
        STORE_DAYS_SCHEMA,
    )
    assert_rows_equal(
        backtest(DemandModel(lake), holdout_df, march_date(1)).forecasts.select(
            "baseline_sales", "predicted_sales"
        ),
        [(None, None)] * 2,
    )
    DemandModel(lake).train(
        create_df(
            spark,
            [("S1", march_date(1) + timedelta(days=n), "Rain", 12) for n in range(3)],
            STORE_DAYS_SCHEMA,
        )
    )
    assert_rows_equal(
        DemandModel(lake)
        .predict(holdout_df)
        .select("baseline_sales", "predicted_sales"),
        [(12.0, 12.0)] * 2,
    )


def test_wet_weather_model_beats_base_rate_without_label_leakage(spark, data_dir):
    silver_df = flatten_documents(Tables(spark, data_dir).read("raw_weather"))
    training_df = silver_df.where(
        F.col("weather_main").isNotNull() & (F.col("date_key") < HOLDOUT_START)
    )
    base_rate = training_df.select(
        F.avg(F.col("weather_main").isin("Rain", "Drizzle", "Thunderstorm").cast("int"))
    ).first()[0]
    scored_df = queries.infer_wet_weather(spark, data_dir)
    assert (
        scored_df.where("wet_probability BETWEEN 0 AND 1").count()
        == silver_df.count() - training_df.count()
    )
    labels, probabilities = np.array(
        collect_sorted_rows(scored_df.dropna(), "is_wet", "wet_probability")
    ).T
    assert np.mean((probabilities - labels) ** 2) <= 0.7 * np.mean(
        (base_rate - labels) ** 2
    )

    relabelled_df = silver_df.withColumn(
        "weather_main",
        F.when(F.col("date_key") < HOLDOUT_START, F.col("weather_main")).otherwise(
            "Rain"
        ),
    )
    assert_rows_equal(
        predict_wet_probability(relabelled_df.repartition(3), HOLDOUT_START).drop(
            "is_wet"
        ),
        collect_sorted_rows(scored_df.drop("is_wet")),
    )


@pytest.mark.parametrize(
    ("training", "chance"),
    [([], 0.5), ([make_weather_row("S1", 1)], 1.0)],
    ids=["no labels", "one label"],
)
def test_wet_probability_is_never_null(spark, training, chance):
    silver_df = flatten_documents(
        create_df(spark, [*training, (march_date(2), "S1", "{}")], schemas.RAW_WEATHER)
    )
    assert collect_sorted_rows(predict_wet_probability(silver_df, march_date(18))) == [
        ("S1", march_date(2), None, chance)
    ]


def best_random_restart_cost(profiles, num_restarts):
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(profiles, 4, replace=False)
        for _ in range(50):
            squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    profiles[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segmentation_cost_is_close_to_kmeans_with_random_restarts(spark, size):
    counts = connect_duckdb(get_sample_data_dir(size)).sql(
        "SELECT store_id, category, count(*) AS n FROM raw_sales JOIN dim_store USING (store_id)"
        " JOIN dim_product ON id = product_id WHERE category IS NOT NULL GROUP BY ALL"
    )
    category_counts = (
        counts.df()
        .pivot(index="store_id", columns="category", values="n")
        .fillna(0)
        .sort_index()
    )
    profiles = category_counts.div(category_counts.sum(axis=1), axis=0).to_numpy()
    store_ids, n_sales, segments, distances = map(
        np.array,
        zip(
            *collect_sorted_rows(
                queries.segment_stores(spark, get_sample_data_dir(size))
            ),
            strict=True,
        ),
    )
    assert (list(store_ids), list(n_sales), set(segments)) == (
        list(category_counts.index),
        list(category_counts.sum(axis=1)),
        {0, 1, 2, 3},
    )
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids[segments], axis=1), abs=1e-9
    )
    assert (distances**2).sum() <= 1.1 * best_random_restart_cost(profiles, 10)
