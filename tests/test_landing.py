import hashlib
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, settings, write_files
from tillcast.sources import files

FIRST = "sales_transaction_data_20240301.csv"
SECOND = "sales_transaction_data_20240302.csv"
FIRST_SALES_KEY = "raw/sales/date_key=2024-03-01/sales_data_20240301.csv"
# Synthetic payload: several megabytes of non-text data.
BINARY_CONTENT = b"\xef\xbb\xbf" + bytes(range(256)) * 10_000


@pytest.fixture
def source(tmp_path):
    return write_files(
        tmp_path / "in",
        {
            "dim_store.csv": "same",
            "dim_product.csv": "new!",
            FIRST: BINARY_CONTENT,
            SECOND: "",
            "notes.txt": "x",
        },
    )


def overwrite_preserving_metadata(path, content):
    """Overwrite a file with same-size content and restore its timestamps, so only reading it reveals the change."""
    original_stat = os.stat(path)
    Path(path).write_text(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_listing_is_distributed_and_task_count_scales_with_input_size(spark, tmp_path):
    root = write_files(
        tmp_path, {f"day/store{n}/file": "x" * 100_000 for n in range(60)}
    )
    listing_df = files.list_files(spark, root)
    assert (
        listing_df.count() == 60
        and listing_df.select(F.input_file_name()).distinct().count() > 1
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "140000"}):
        assert files.estimate_num_tasks(listing_df, F.col("size_bytes")) >= 50


def test_batch_by_size_yields_bounded_batches():
    batch_sizes = [
        len(batch)
        for batch in files._batch_by_size({"name": "x" * 1000} for _ in range(20_000))
    ]
    assert sum(batch_sizes) == 20_000 and max(batch_sizes) < 5000


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="points outside"):
        files.write_files(
            create_df(spark, [("../escaped", "x")], "name string, content string"),
            str(tmp_path / "inside"),
        )
