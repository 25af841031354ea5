"""Synthetic corpora and brute-force reference implementations for the corpus operator tests."""

import random
import zlib
from collections.abc import Iterable, Sequence
from functools import cache
from string import ascii_lowercase

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import create_df, get_sample_data_dir
from tillcast.llm.tokenizing import tokenizer_path

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id key group kind start end rank spans score words window position width shingle n_words digest bands bitmap "
    "weight root kept component_id n_rows row shard draw tie length offset sequence_id token_ids toxic verdict owner "
    "repository host path rule vector copies n_links passages"
).split()


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs, with null metadata and ``CONFLICTING_COLUMNS`` added."""
    padded_rows = [(doc_id, text, None, None, None) for doc_id, text in rows]
    return add_conflicting_columns(
        create_df(
            spark,
            padded_rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        )
    )


def make_edge_case_rows(
    text: str, first_id: int = 9000
) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty and blank text, plus duplicate and null-ID rows built from ``text``."""
    blank_rows = [(first_id, None), (first_id + 1, ""), (first_id + 2, " \n\t")]
    return [
        *blank_rows,
        (first_id + 3, text),
        (first_id + 3, text),
        (None, text),
        (None, text + " more"),
        (None, None),
    ]


def generate_random_words(seed: int, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Sample words uniformly from a fixed synthetic vocabulary."""
    return random.Random(seed).choices(_build_vocabulary()[:vocab_size], k=n_words)


@cache
def _build_vocabulary() -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(ascii_lowercase + "éñ", k=rng.randint(3, 12)))
        for _ in range(5000)
    ]


def prose(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(generate_random_words(seed, n_words, vocab_size))


def generate_fuzz_texts(
    fragments: Sequence[str], n_texts: int, n_fragments: int = 14
) -> list[str]:
    """Generate texts by concatenating random fragments, to exercise adjacent and overlapping patterns."""
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=n_fragments)) for _ in range(n_texts)]


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{get_sample_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return {node: find_root(node) for node in parents}


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(tokenizer_name: str, text: str | None) -> list[int]:
    """Encode ``text`` directly with the tokenizer and append the EOS token ID."""
    return [
        *_tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids,
        1,
    ]


def token_ids_to_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def token_ids_crc32(ids: Sequence[int]) -> int:
    return zlib.crc32(token_ids_to_bytes(ids))
