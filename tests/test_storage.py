"""Tests for lake tables: which partitions a write affects, and recovery from interrupted writes."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    create_df,
    march_date,
    collect_sorted_rows,
    write_files,
)
from tillcast import schemas
from tillcast.scratch import materialize, create_scratch_dir, scratch_scope
from tillcast.sources import storage
from tillcast.sources.editions import VersionedTable
from tillcast.sources.lake import Lake
from tillcast.sources.partitioned import PartitionedTable

SCHEMA = "date_key date, id int, version int"


@pytest.fixture
def table(lake):
    return lake.table("table", SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(
        spark,
        [(march_date(day) if day else None, *rest) for day, *rest in values],
        SCHEMA,
    )


def test_replace_overwrites_only_written_partitions_and_clears_those_in_scope(
    table, rows
):
    table.replace(rows((1, 1, 1), (2, 1, 1), (3, 1, 1), (None, 1, 1)))
    write_result = table.replace(
        rows((2, 5, 2), (2, 6, 2)), scope=[march_date(2), march_date(3), march_date(4)]
    )
    assert (write_result.n_rows, write_result.folders) == (2, {"date_key=2024-03-02"})
    assert_rows_equal(
        table.read(),
        [
            (march_date(1), 1, 1),
            (march_date(2), 5, 2),
            (march_date(2), 6, 2),
            (None, 1, 1),
        ],
    )
    assert table.replace(rows()).n_rows == 0


def test_append_keeps_duplicates_and_read_prunes_partitions(table, rows):
    assert table.read().isEmpty()
    for _ in range(2):
        table.append(rows((1, 1, 1), (2, 2, 2)))
    assert_rows_equal(
        table.read([march_date(2), march_date(9)]), [(march_date(2), 2, 2)] * 2
    )
    assert all(
        "2024-03-02" in path for path in table.read([march_date(2)]).inputFiles()
    )


def test_replace_slices_overwrites_slice_across_partitions(table, rows):
    table.replace_slices(rows((1, 1, 1), (2, 1, 1), (1, 2, 2)), "version", [1, 2])
    table.replace_slices(rows((1, 9, 1)), "version", [1])
    assert_rows_equal(table.read(), [(march_date(1), 9, 1), (march_date(1), 2, 2)])


def test_merge_keeps_latest_version_and_rewrites_only_affected_partitions(table, rows):
    table.merge(
        rows((1, 1, 5), (1, 2, 5), (1, 3, 5), (2, 1, 5)),
        ["date_key", "id"],
        ["version"],
    )
    mtimes_before = get_file_mtimes(f"{table.root}/date_key=2024-03-02")
    table.merge(rows((1, 1, 6), (1, 2, 4), (1, 4, 1)), ["date_key", "id"], ["version"])
    assert_rows_equal(
        table.read([march_date(1)]).drop("date_key"), [(1, 6), (2, 5), (3, 5), (4, 1)]
    )
    assert get_file_mtimes(f"{table.root}/date_key=2024-03-02") == mtimes_before


def test_merge_interrupted_after_clearing_partition_loses_no_data(
    table, rows, monkeypatch
):
    table.replace(rows((1, 1, 1), (1, 2, 1)))

    def clear_partition_and_fail(self, redo):
        self.replace(rows(), scope=[march_date(1)])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_apply", clear_partition_and_fail)
        table.merge(rows((1, 2, 2)), ["date_key", "id"])
    table.merge(rows((1, 3, 3)), ["date_key", "id"])
    table.merge(rows((2, 1, 4)), ["date_key", "id"])
    assert_rows_equal(table.read().drop("date_key"), [(1, 1), (2, 2), (3, 3), (1, 4)])


def test_uncommitted_version_is_ignored(spark, tmp_path, rows):
    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert versioned_table.read().isEmpty()
    versioned_table.publish(rows((1, 1, 1)))
    # Simulate the partial output of an interrupted writer.
    write_files(tmp_path, {"edition-00000002/part-0.parquet": "half a file"})
    versioned_table.publish(versioned_table.read().union(rows((1, 2, 2))))
    assert collect_sorted_rows(versioned_table.read(), "id") == [(1,), (2,)]


# Synthetic test data: bodies that are truncated, empty or mimic the packed layout's envelope.
EDGE_CASE_BODIES = [
    '{"a":  1}',
    '{\r\n "a": 1\n}\n',
    '{"a": "ฝน',
    "null",
    '{"x":1,"document":2}',
    ' "\\n" ',
]
EDGE_CASE_STORE_IDS = ["S1", "s1", "S1 ", "a/../b", "50%+:=", ',"document":']


@pytest.mark.parametrize("packed", [False, True], ids=["loose", "packed"])
def test_raw_weather_zone_round_trips_documents(spark, lake, packed):
    zone = Lake(spark, lake.root, packed).raw_weather
    documents = [
        (march_date(1), *pair)
        for pair in zip(EDGE_CASE_STORE_IDS, EDGE_CASE_BODIES, strict=True)
    ]
    zone.put(
        create_df(
            spark,
            [(march_date(1), "S1", "old"), (march_date(2), "S1", "{}")],
            schemas.RAW_WEATHER,
        )
    )
    zone.put(create_df(spark, documents, schemas.RAW_WEATHER))
    assert_rows_equal(zone.read([march_date(1)]), documents)
    assert zone.days() == [march_date(1), march_date(2)]


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope():
        inner_dir = create_scratch_dir(spark, "inner")
        assert storage.exists(spark, inner_dir)
    assert not storage.exists(spark, inner_dir)
    assert outer_df.count() == 3


def test_create_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster_session, "anything")
