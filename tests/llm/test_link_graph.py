import random
from itertools import pairwise

import pytest

from tests.llm.support import reference_connected_components
from tests.support import assert_rows_equal, create_df, settings
from tillcast.llm.link_graph import compute_components


@pytest.mark.parametrize("links_per_task", [1_000_000, 100])
def test_components_match_reference_with_one_or_many_partitions(spark, links_per_task):
    rng = random.Random(0)
    chain_edges = pairwise(rng.sample(range(-200, 0), 200))
    star_edges = [(node, 5000) for node in range(4000, 4200)]
    edges = [
        *chain_edges,
        *star_edges,
        *((rng.randrange(900), rng.randrange(900)) for _ in range(500)),
        (7000, 7000),
    ]
    expected_roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        components_df = compute_components(
            create_df(spark, edges, "id long, root long").repartition(4), links_per_task
        )
    assert_rows_equal(
        components_df,
        [(node, root) for node, root in expected_roots.items() if node != root],
    )
