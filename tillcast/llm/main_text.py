"""Extract the main text of web pages by labelling their leaf blocks with a linear-chain CRF and Viterbi decoding."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import Batches, Columns, map_arrow_batches, slice_batches
from tillcast.llm.block_features import (
    PageOutline,
    extract_block_features,
    infer_block_labels,
)
from tillcast.llm.chain_crf import ChainCrf, LabelledSequences
from tillcast.llm.corpus import sample_by_hash, null_to_empty
from tillcast.llm.html_blocks import ParsedPage
from tillcast.llm.page_layouts import layout_page

_EXAMPLES_SCHEMA = "labels array<boolean>, features array<array<string>>"


def _build_training_examples(sources: Iterable[str]) -> Columns:
    outlines = (PageOutline(ParsedPage(source)) for source in sources)
    examples = [
        (labels, extract_block_features(outline))
        for outline in outlines
        if (labels := infer_block_labels(outline))
    ]
    return {
        "labels": [labels for labels, _ in examples],
        "features": [features for _, features in examples],
    }


def _to_labelled_sequences(examples: pa.Table) -> LabelledSequences:
    block_features = pc.list_flatten(examples["features"]).combine_chunks()
    encoded_features = block_features.flatten().dictionary_encode()
    return LabelledSequences(
        lengths=pc.list_value_length(examples["labels"]).to_numpy(),
        labels=pc.list_flatten(examples["labels"]).to_numpy(),
        items=block_features.value_parent_indices().to_numpy(),
        features=encoded_features.indices.to_numpy().astype(np.int64),
        names=encoded_features.dictionary.to_pylist(),
    )


def fit_extractor(
    pages: DataFrame, max_pages: int = 500, n_layouts: int = 1200
) -> ChainCrf:
    """Train the CRF on a sample of up to ``max_pages`` crawled pages and on ``n_layouts`` synthetic pages.

    Sampled pages are used only if ``infer_block_labels`` can label their ``html``. Features are extracted on the
    executors, and only those of the training pages are collected to the driver. With no training pages, the model
    extracts no text.
    """

    def featurize_crawl(batches: Batches) -> Iterator[Columns]:
        return (
            _build_training_examples(batch["html"].to_pylist())
            for batch in slice_batches(batches, "html")
        )

    def featurize_layouts(batches: Batches) -> Iterator[Columns]:
        return (
            _build_training_examples(map(layout_page, batch["id"].to_pylist()))
            for batch in batches
        )

    sample = sample_by_hash(
        pages.select("page_id", null_to_empty("html").alias("html")),
        max_pages,
        "page_id",
        "html",
    )
    layout_examples = map_arrow_batches(
        pages.sparkSession.range(n_layouts), featurize_layouts, _EXAMPLES_SCHEMA
    )
    return ChainCrf.fit(
        _to_labelled_sequences(
            map_arrow_batches(sample, featurize_crawl, _EXAMPLES_SCHEMA)
            .union(layout_examples)
            .toArrow()
        )
    )


def extract_page_text(source: str, model: ChainCrf) -> str:
    """Return the blocks of a page that the model labels as main text, in document order and joined by spaces."""
    page = ParsedPage(source)
    labels = model.decode(extract_block_features(PageOutline(page)))
    return " ".join(
        block.text
        for block, is_main in zip(page.blocks, labels, strict=True)
        if is_main
    )


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` extracted from its full ``html``.

    Character references are decoded, and whitespace within a block is collapsed to a single space. A null or empty
    page, or one without main text, gives an empty string. There is one output row per input row, even for null or
    duplicate ids and URLs, and empty input gives empty output. Other columns are ignored.
    """

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(source.as_py(), model) for source in sources),
            pa.string(),
            size=len(sources),
        )

    return pages.select("page_id", "url", extract(null_to_empty("html")).alias("text"))
