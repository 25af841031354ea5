"""Detect benchmark passages in a corpus with a prefix-filtered set join (Chaudhuri et al. 2006, Xiao et al. 2008).

Each window of a benchmark item is a set of word shingles with their positions. A passage that contains ``needed`` of
the window's ``n`` shingles must contain at least one of any ``n - needed + 1`` of them, so only that many are joined,
choosing the rarest in the corpus. The corpus is scanned in place: only counts and verified matches are shuffled. No
Python runs on the executors.
"""

import math
import operator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.corpus import document_join_key, null_to_empty
from tillcast.operators.salting import salted_join
from tillcast.scratch import materialize

SHINGLE_WORDS = 3
# Listed individually: Java regexes use a lookup table for single characters, but a much slower call chain for ranges.
_SEPARATOR_CHARS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
# Matches runs of digits, letters and non-ASCII characters.
_WORD_PATTERN = f"[^{_SEPARATOR_CHARS}]+"


def _split_words() -> Column:
    return F.regexp_extract_all(
        F.translate(null_to_empty("text"), ascii_uppercase, ascii_lowercase),
        F.lit(_WORD_PATTERN),
        0,
    )


def _hash_shingle(words_col: str, start_col: str) -> Column:
    """Hash ``width`` consecutive words, starting at the position in ``start_col``."""
    return F.xxhash64(
        *(
            F.when(F.col("width") > n, F.get(words_col, F.col(start_col) + n))
            for n in range(SHINGLE_WORDS)
        )
    )


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return a row per ``item_id`` and distinct sliding ``window`` of words. A shorter item forms a single window."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _split_words().alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.lit(1), F.size("words") - window_words + 1)
    )
    exploded = items.withColumn("start", F.explode(starts))
    return exploded.select(
        "item_id", F.slice("words", "start", window_words).alias("window")
    ).distinct()


def _build_window_shingles(windows: DataFrame, containment: float) -> DataFrame:
    with_sizes = windows.withColumn(
        "width", F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    )
    with_sizes = with_sizes.withColumn(
        "n_shingles", F.size("window") - F.col("width") + 1
    )
    with_sizes = with_sizes.withColumn(
        "needed", F.ceil(F.round(F.col("n_shingles") * containment, 9))
    )
    exploded = with_sizes.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("n_shingles") - 1))
    )
    return exploded.withColumn("shingle", _hash_shingle("window", "offset"))


def _build_corpus_shingles(documents: DataFrame, widths: list[int]) -> DataFrame:
    """Return a row per position and shingle width. Under codegen these rows share ``words`` without copying it."""
    tokenized = documents.select(
        document_join_key(documents).alias("key"), _split_words().alias("words")
    )
    exploded = tokenized.withColumn(
        "position",
        F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))),
    )
    exploded = exploded.withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
    return exploded.select(
        "key", "words", "position", _hash_shingle("words", "position").alias("shingle")
    )


def _select_prefix_shingles(shingles: DataFrame, corpus: DataFrame) -> DataFrame:
    """Select each window's ``n_shingles - needed + 1`` rarest shingles, then drop those absent from the corpus."""
    distinct_shingles = F.broadcast(shingles.select("shingle").distinct())
    frequencies = (
        corpus.join(distinct_shingles, "shingle", "left_semi")
        .groupBy("shingle")
        .count()
    )
    by_rarity = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "shingle", "offset"
    )
    ranked = shingles.join(frequencies, "shingle", "left").withColumn(
        "rarity", F.row_number().over(by_rarity)
    )
    return ranked.filter(
        (F.col("rarity") <= F.col("n_shingles") - F.col("needed") + 1)
        & (F.col("count") > 0)
    )


def _match_windows(
    corpus: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Return the document ``key``, benchmark ``window`` and passage ``start`` of each verified match."""
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    n_words = F.size("words")
    long_enough = n_words >= length
    in_bounds = start.between(0, n_words - length)
    candidates = corpus.join(F.broadcast(prefixes), "shingle").filter(
        long_enough & in_bounds
    )

    def shingle_matches_at(offset: int) -> Column:
        is_equal = F.slice("words", start + offset + 1, "width") == F.slice(
            "window", offset + 1, "width"
        )
        return F.when(
            in_bounds & (F.col("n_shingles") > offset), is_equal.cast("int")
        ).otherwise(0)

    overlap = reduce(
        operator.add,
        map(shingle_matches_at, range(max(1, window_words - SHINGLE_WORDS + 1))),
    )
    return candidates.filter(overlap >= F.col("needed")).select(
        "key", "window", start.alias("start")
    )


def _find_occurrences(
    documents: DataFrame,
    windows: DataFrame,
    window_words: int,
    containment: float,
    block_windows: int,
) -> DataFrame:
    if not 0 < containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1.")
    width = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    n_windows, widths = windows.agg(F.count("*"), F.collect_set(width)).first()
    corpus = _build_corpus_shingles(documents, sorted(widths))
    n_blocks = max(1, math.ceil(n_windows / block_windows))

    def search_block(block_id: int) -> DataFrame:
        block = (
            windows.filter(F.pmod(F.xxhash64("window"), F.lit(n_blocks)) == block_id)
            .select("window")
            .distinct()
        )
        prefixes = materialize(
            _select_prefix_shingles(_build_window_shingles(block, containment), corpus),
            "window-prefixes",
        )
        return materialize(
            _match_windows(corpus, prefixes, window_words), "window-hits"
        )

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    block_windows: int = 500_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions) and matched ``item_ids``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A passage matches if at least
    the fraction ``containment`` of a window's shingles appear at the same offsets; 1 requires a word-for-word match.
    Windows are broadcast in blocks of about ``block_windows``, so a larger benchmark takes more passes over the corpus.

    A document or item with null or empty text has no words and no matches. ``item_ids`` are distinct and sorted as
    strings; an item with a null id contributes to ``hit_words`` but is not listed. There is one output row per input
    row, even for null or duplicate ids, and empty input gives empty output. An empty benchmark matches nothing. Other
    columns are ignored.
    """
    windows = materialize(
        build_benchmark_windows(benchmark, window_words), "item-windows"
    )
    matches = _find_occurrences(
        documents, windows, window_words, containment, block_windows
    )

    positions = F.explode(F.sequence("start", F.col("start") + F.size("window") - 1))
    items = salted_join(
        matches.select("key", "window").distinct(), windows, ["window"], deal_by=["key"]
    )
    hit_rows = matches.select("key", positions.alias("word")).unionByName(
        items.drop("window"), allowMissingColumns=True
    )
    aggregations = F.collect_set("word").alias("hit_words"), F.collect_set(
        "item_id"
    ).alias("item_ids")
    hits = hit_rows.groupBy("key").agg(*aggregations)

    n_words = F.regexp_count(null_to_empty("text"), F.lit(_WORD_PATTERN)).cast("long")
    word_counts = documents.select(
        "doc_id", document_join_key(documents).alias("key"), n_words.alias("n_words")
    )
    sorted_arrays = (
        F.sort_array(F.coalesce(name, F.array())).alias(name)
        for name in ("hit_words", "item_ids")
    )
    return word_counts.join(hits, "key", "left").select(
        "doc_id", "n_words", *sorted_arrays
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    block_windows: int = 500_000,
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, preserving all columns and duplicate rows."""
    windows = materialize(
        build_benchmark_windows(benchmark, window_words), "item-windows"
    )
    matches = _find_occurrences(
        documents, windows, window_words, containment, block_windows
    )
    contaminated_keys = materialize(matches.select("key").distinct(), "contaminated")
    return documents.join(
        contaminated_keys,
        document_join_key(documents) == contaminated_keys["key"],
        "left_anti",
    )
