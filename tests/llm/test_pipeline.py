"""Tests for the corpus pipeline. The insults and the address in the test documents are synthetic."""

import zlib

import pytest
from tests.llm.support import create_documents_df, prose
from tests.support import create_df
from tillcast.llm.queries import train_toxicity_model

PASSAGE = prose(900, 12)
CLEAN_TEXTS = {n: prose(n, 60, 300) for n in range(200)}
TOXIC_TEXTS = {
    n: f"{prose(n, 30, 300)} grobnik vexwit {prose(-n, 30, 300)} grobnik"
    for n in range(200, 240)
}


def write_tables(spark, output_dir, document_rows, label_rows, benchmark_rows):
    create_documents_df(spark, document_rows).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_df(spark, label_rows, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    create_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_labels = [
        (doc_id, int(doc_id in TOXIC_TEXTS))
        for doc_id in range(240)
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    data_dir = write_tables(spark, tmp_path, [], held_out_labels, [])
    model = train_toxicity_model(
        spark, create_documents_df(spark, (CLEAN_TEXTS | TOXIC_TEXTS).items()), data_dir
    )
    assert (len(model.lexicon.tokens), model.intercept, model.slope) == (0, 0, 0)
