import pytest
from pyspark.sql import functions as F
from pyspark.sql.udf import UserDefinedFunction

from tests.support import assert_matches_sql, collect_sorted_rows, get_sample_data_dir
from tillcast.llm import queries
from tillcast.llm.corpus import sample_by_hash
from tillcast.sql_twins import build_equivalent_sql


@pytest.mark.parametrize("query", [queries.benchmark_overlap, queries.url_verdicts])
def test_query_matches_equivalent_sql(spark, query):
    assert_matches_sql(
        query(spark, get_sample_data_dir("sf0.01")),
        build_equivalent_sql(query),
        get_sample_data_dir("sf0.01"),
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.secrets_by_ownership,
        queries.benchmark_overlap,
        queries.personal_data_spans,
        queries.url_verdicts,
    ],
)
def test_query_uses_no_python_udfs(spark, monkeypatch, query):
    monkeypatch.setattr(
        UserDefinedFunction,
        "__init__",
        lambda *_, **__: pytest.fail("A Python function was planned."),
    )
    assert query(spark, get_sample_data_dir("sf0.001")).columns


def test_hash_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    df = spark.range(5000)
    expected = collect_sorted_rows(
        df.orderBy(F.pmod(F.xxhash64("id"), F.lit(1 << 62))).limit(40)
    )
    assert (
        collect_sorted_rows(sample_by_hash(df, 40, "id"))
        == collect_sorted_rows(sample_by_hash(df.repartition(3), 40, "id"))
        == expected
    )
