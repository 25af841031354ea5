"""Test the generic operators against brute-force references on small edge-case inputs."""

import math
import random
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    create_df,
    march_date,
    collect_sorted_rows,
    settings,
)
from tillcast.operators.asof import asof_join
from tillcast.operators.columns import (
    ColumnMismatchError,
    lowercase_columns,
    require_columns,
    union_all,
)
from tillcast.operators.components import connected_components
from tillcast.operators.factors import fit_factors
from tillcast.operators.gaps import find_missing_ranges
from tillcast.operators.keyed import top_n_per_key
from tillcast.operators.kmeans import kmeans
from tillcast.operators.numbering import (
    NumberedDays,
    with_row_number,
    with_ordered_row_number,
    with_running_total,
)
from tillcast.operators.salting import salted_join
from tillcast.operators.sampling import assign_weighted, with_normalized_weight
from tillcast.operators.spatial import (
    find_nearest_within_radius,
    sum_weight_within_radius,
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs span multiple tasks, as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize(
    ("names", "missing", "extra"),
    [
        (["a"], ["b"], []),
        (["a", "b", "c"], [], ["c"]),
        (["a", "B"], ["b"], ["B"]),
        (["b", "a"], [], []),
    ],
)
def test_require_columns_reports_missing_and_extra_columns(
    spark, names, missing, extra
):
    with pytest.raises(ColumnMismatchError) as exc_info:
        require_columns(
            spark.range(1).select(*(F.lit(1).alias(name) for name in names)), ["a", "b"]
        )
    assert (exc_info.value.missing, exc_info.value.extra) == (missing, extra)


def test_lowercase_columns_and_union_by_name(spark):
    left_df = create_df(spark, [(1, 2)], "A int, b int")
    right_df = create_df(spark, [(3,), (3,)], "b int")
    assert_rows_equal(
        union_all(lowercase_columns(left_df), right_df), [(1, 2), (None, 3), (None, 3)]
    )
    with pytest.raises(ValueError, match="collide"):
        lowercase_columns(left_df.toDF("a", "A"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [0] * 300 + [None] * 100 + [99] * 100 + list(range(50))
    left_df = create_df(
        spark, [(key, i) for i, key in enumerate(keys)], "key int, id int"
    ).repartition(6)
    right_df = create_df(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (77, "e")],
        "key int, value string",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(
            salted_join(left_df, right_df, ["key"], how, sample=left_df),
            collect_sorted_rows(left_df.join(right_df, "key", how)),
        )


@pytest.mark.parametrize("fraction", [0.0, 0.3, 1.0])
def test_top_n_per_key_is_independent_of_sample_fraction(spark, fraction):
    rng = random.Random(10)
    rows = [
        (key, rng.choice([None, *range(cardinality)]), rng.randint(0, 3))
        for key, cardinality in enumerate([0, 2, 50])
        for _ in range(60)
    ]
    rows += [(3, None, 0), (3, 7, 0)]
    groups = (
        sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (row[1] is None, row),
        )
        for key in range(4)
    )
    top_df = top_n_per_key(
        create_df(spark, rows, "key int, a int, b int"),
        "place",
        "key",
        ["a", "b"],
        5,
        fraction,
    )
    assert_rows_equal(
        top_df,
        [(*row, rank) for group in groups for rank, row in enumerate(group[:5], 1)],
    )


def test_ordered_row_number_handles_many_duplicate_rows(spark):
    values = [5] * 400 + list(range(600))
    random.Random(1).shuffle(values)
    df = create_df(spark, zip(values), "value int").repartition(7)
    assert_rows_equal(
        with_ordered_row_number(df, "place", ["value"]),
        zip(sorted(values), range(1, 1001)),
    )


def test_row_number_skips_empty_partitions(spark):
    ids = [*range(30, 40), *range(85, 100)]
    numbered_df = with_row_number(
        spark.range(0, 100, numPartitions=6).filter(F.col("id").isin(ids)), "place"
    )
    assert_rows_equal(numbered_df, zip(ids, range(1, 26)))
    assert with_row_number(spark.range(0), "place").isEmpty()


def test_running_total(spark):
    totals_df = with_running_total(
        spark.range(200).repartition(5).withColumn("value", F.col("id") % 7),
        "total",
        "value",
        "id",
    )
    assert_rows_equal(
        totals_df.drop("value"),
        enumerate(accumulate(number % 7 for number in range(200))),
    )


def test_finds_missing_ranges_within_and_between_blocks(spark):
    numbers = [
        -(2**63),
        -3,
        0,
        1,
        5,
        2**16 - 1,
        2**16,
        2**17 + 1,
        2**32,
        2**48 - 1,
        2**48 + 1,
        2**63 - 1,
    ]
    df = create_df(
        spark,
        [*(("a", number) for number in numbers * 2), ("a", None), ("b", 3)],
        "key string, number long",
    )
    assert_rows_equal(
        find_missing_ranges(df, "number", ["key"]),
        [("a", a + 1, b - 1) for a, b in pairwise(numbers) if a + 1 < b],
    )


def test_normalization_ignores_invalid_weights_and_does_not_overflow(spark):
    weights = [1.5e308, 0.5e308, 0.0, -1.0, None, math.inf, math.nan]
    normalized_df = with_normalized_weight(
        create_df(spark, enumerate(weights), "id int, weight double"), "weight", "share"
    )
    assert_rows_equal(
        normalized_df.drop("weight"), enumerate([0.75, 0.25, 0.0, 0.0, 0.0, 0.0, 0.0])
    )
    assert_rows_equal(
        with_normalized_weight(
            create_df(spark, [(0.0,), (None,)], "weight double"), "weight", "share"
        ),
        [(0.0, None), (None, None)],
    )


def test_weighted_sampling_handles_skewed_weights(spark):
    rng = random.Random(2)
    weights = [rng.choice([0.0, 1e-9, 0.3, 1.0]) for _ in range(9000)] + [6000.0]
    cdf = list(accumulate(weight / sum(weights) for weight in weights))
    draws = [0.0, 1 - 2**-33] + [rng.random() for _ in range(2000)]
    choices_df = create_df(spark, enumerate(weights), "id int, weight double")
    assigned_df = assign_weighted(
        create_df(spark, zip(draws), "draw double"),
        "chosen",
        F.col("draw"),
        choices_df,
        "id",
        "weight",
    )
    assert_rows_equal(assigned_df, [(draw, bisect_right(cdf, draw)) for draw in draws])
    assert_rows_equal(
        assign_weighted(
            spark.range(1),
            "chosen",
            F.lit(0.5),
            choices_df.filter("weight = 0"),
            "id",
            "weight",
        ),
        [(0, None)],
    )


def test_asof_join(spark):
    rng = random.Random(3)
    readings = [
        (rng.choice("ab"), rng.randint(-60, 60), tiebreaker) for tiebreaker in range(30)
    ] + [("a", None, 99)]
    events = [
        (key, event_ts)
        for key in ("a", "b", "c", None)
        for event_ts in (*range(-70, 80), None)
    ]

    def find_latest_reading(key, event_ts):
        candidates = [
            (ts, tiebreaker)
            for k, ts, tiebreaker in readings
            if k == key and None not in (ts, event_ts) and 0 <= event_ts - ts <= 10
        ]
        return max(candidates, default=(None, None))[1]

    joined_df = asof_join(
        create_df(spark, events, "key string, second int").withColumn(
            "happened", F.timestamp_seconds("second")
        ),
        create_df(spark, readings, "key string, at int, tie int").withColumn(
            "at", F.timestamp_seconds("at")
        ),
        key="key",
        event_time="happened",
        reading_time="at",
        tie_break="tie",
        max_age_seconds=10,
    )
    assert_rows_equal(
        joined_df.select("key", "second", "tie"),
        [(*event, find_latest_reading(*event)) for event in events],
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(4).sample(range(200), 200)
    edges = [*pairwise(chain), *((400, leaf) for leaf in range(300, 350)), (500, 500)]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in (*range(301, 350), 400)
    ]
    assert_rows_equal(
        connected_components(create_df(spark, edges, "a int, b int"), "a", "b"),
        expected,
    )


def reference_haversine_km(a, b):
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(end - start) / 2) for start, end in zip(a, b, strict=True)
    )
    return (
        2
        * 6371
        * math.asin(
            math.sqrt(
                min(
                    1,
                    sin_half_dlat**2
                    + math.cos(math.radians(a[0]))
                    * math.cos(math.radians(b[0]))
                    * sin_half_dlon**2,
                )
            )
        )
    )


def generate_coordinates(seed):
    """Generate a cluster with a dense centre, points near the antimeridian and North Pole, and one outlier."""
    rng = random.Random(seed)
    cluster_points = [
        (rng.gauss(9, stddev), rng.gauss(108, stddev))
        for stddev in (0.02, 0.001)
        for _ in range(80)
    ]
    antimeridian_points = [
        (rng.gauss(0, 0.01), (rng.gauss(180, 0.02) + 180) % 360 - 180)
        for _ in range(20)
    ]
    polar_points = [
        (90 - rng.random() * 0.03, rng.uniform(-180, 180)) for _ in range(20)
    ]
    return [*cluster_points, *antimeridian_points, *polar_points, (-40.0, float(seed))]


@pytest.mark.parametrize("leaf_spots", [3, 1000])
def test_sum_weight_within_radius(spark, leaf_spots):
    point_weights = {
        point: 1 + i % 3 for i, point in enumerate(generate_coordinates(5))
    }
    points_df = create_df(
        spark,
        [(*point, weight) for point, weight in point_weights.items()],
        "latitude double, longitude double, n long",
    )
    totals_df = (
        sum_weight_within_radius(points_df, "n", 2.0, leaf_spots)
        .groupBy("latitude", "longitude")
        .sum("n")
    )
    assert_rows_equal(
        totals_df,
        [
            (
                *point,
                sum(
                    n
                    for other, n in point_weights.items()
                    if reference_haversine_km(point, other) <= 2
                ),
            )
            for point in point_weights
        ],
    )


@pytest.mark.parametrize("leaf_spots", [3, 1000])
def test_find_nearest_within_radius(spark, leaf_spots):
    probes = [(i % 2, *point) for i, point in enumerate(generate_coordinates(6))]
    targets = [(i % 2, *point, i) for i, point in enumerate(generate_coordinates(7))]
    schema = "day int, latitude double, longitude double"
    nearest_df = find_nearest_within_radius(
        create_df(spark, probes, schema),
        create_df(spark, targets, f"{schema}, id int"),
        "id",
        2.0,
        ["day"],
        leaf_spots,
    )
    expected_nearest = [
        (
            *probe,
            *min(
                (reference_haversine_km(probe[1:], t[1:3]), t[3])
                for t in targets
                if t[0] == probe[0]
            ),
        )
        for probe in probes
    ]
    assert_rows_equal(nearest_df, [row for row in expected_nearest if row[3] <= 2])


@pytest.mark.parametrize("max_broadcast", [1000, 0], ids=["broadcast", "shuffled"])
def test_fit_factors_matches_reference_implementation(spark, max_broadcast):
    rng = random.Random(8)
    rows = [
        (*(rng.choice(levels) for levels in ("abcde", "xyz", "pq")), rng.randint(1, 50))
        for _ in range(120)
    ]
    factors = defaultdict(lambda: 1.0)
    for col_index in [0, 1, 2] * 3:
        for level in {row[col_index] for row in rows}:
            level_rows = [row for row in rows if row[col_index] == level]
            factors[level] = sum(row[3] for row in level_rows) / sum(
                math.prod(factors[name] for name in row[:3] if name != level)
                for row in level_rows
            )
    factor_cols = ["shop", "day", "sky"]
    level_counts = Counter(pair for row in rows for pair in zip(factor_cols, row))
    fitted_df = fit_factors(
        create_df(spark, rows, "shop string, day string, sky string, n int"),
        "n",
        "shop",
        factor_cols[1:],
        3,
        max_broadcast=max_broadcast,
    )
    assert_rows_equal(
        fitted_df,
        [
            (column, level, count, factors[level])
            for (column, level), count in level_counts.items()
        ],
    )


def test_kmeans_finds_imbalanced_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(9)
    true_labels = np.repeat(np.arange(3), [500, 80, 6])
    points = np.array([[0, 0], [5, 0], [0, 30]])[true_labels] + rng.normal(
        0, 0.3, (len(true_labels), 2)
    )
    df = create_df(spark, enumerate(points.tolist()), "id int, point array<double>")
    result = collect_sorted_rows(
        kmeans(df.repartition(5), "point", 3), "id", "cluster", "distance"
    )
    _, labels, distances = map(np.array, zip(*result, strict=True))
    assert len(set(zip(true_labels, labels, strict=True))) == len(set(labels)) == 3
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(3)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[labels], axis=1)
    )
    assert_rows_equal(kmeans(df.coalesce(1), "point", 3).drop("point"), result)


def test_kmeans_on_many_distinct_points_matches_best_of_ten_reference_restarts(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(0, 2, (7, 3))[rng.integers(7, size=5000)] + rng.normal(
        0, 0.5, (5000, 3)
    )

    def compute_reference_cost():
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(50):
            labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == cluster].mean(axis=0) for cluster in range(4)]
            )
        return ((points - centroids[labels]) ** 2).sum()

    distances = collect_sorted_rows(
        kmeans(
            create_df(spark, zip(points.tolist()), "point array<double>"), "point", 4
        ),
        "distance",
    )
    assert np.square(distances).sum() <= 1.01 * min(
        compute_reference_cost() for _ in range(10)
    )


def test_daily_row_numbering_preserves_input_partitions(spark):
    df = spark.range(0, 100, numPartitions=5).withColumn(
        "date_key", F.date_add(F.lit(march_date(1)), (F.col("id") % 30 > 9).cast("int"))
    )
    numbered_days = NumberedDays.write(df)
    assert numbered_days.sizes(march_date(1)) == {0: 10, 1: 10, 3: 10, 4: 10}
    for day, n_rows in [(march_date(1), 40), (march_date(2), 60)]:
        assert collect_sorted_rows(numbered_days.read(day, "number"), "number") == [
            (n + 1,) for n in range(n_rows)
        ]


def test_daily_row_numbering_splits_oversized_partition_without_gaps(
    spark, monkeypatch
):
    monkeypatch.setattr("tillcast.operators.numbering._ROWS_PER_SORT", 30)
    day = F.date_add(F.lit(march_date(1)), (F.col("id") % 10 == 0).cast("int"))
    numbered_days = NumberedDays.write(
        spark.range(0, 100, numPartitions=1).select("id", day.alias("date_key"))
    )
    assert (numbered_days.sizes(march_date(1)), numbered_days.sizes(march_date(2))) == (
        {0: 30, 1: 30, 2: 30},
        {3: 10},
    )
    assert collect_sorted_rows(
        numbered_days.read(march_date(1), "number"), "number"
    ) == [(n + 1,) for n in range(90)]
    assert collect_sorted_rows(numbered_days.placed, "id") == [(n,) for n in range(100)]


@pytest.mark.parametrize("points", [[], [[1.0]] * 3, [[1.0], [1.0], [2.0]]])
def test_kmeans_caps_cluster_count_at_distinct_point_count(spark, points):
    result = collect_sorted_rows(
        kmeans(create_df(spark, zip(points), "point array<double>"), "point", 4),
        "cluster",
        "distance",
    )
    assert sorted(set(result)) == [
        (cluster, 0.0) for cluster in range(len({point[0] for point in points}))
    ]
