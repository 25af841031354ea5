"""Detect toxic passages as maximal-scoring segments of token log-odds, and derive a document score from them.

A single scan finds every maximal segment, so a short passage is detected regardless of document length. An
extreme-value distribution fitted on non-toxic documents gives each segment's surprisal for a text of that length.
The surprisal of the significant segments is summed and calibrated to a probability with logistic regression.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import (
    Batches,
    Columns,
    batch_to_columns,
    map_arrow_batches,
    find_run_offsets,
    slice_batches,
)
from tillcast.llm.corpus import sample_by_hash, null_to_empty, select_id_and_text
from tillcast.llm.odd_sketches import compute_minhashes
from tillcast.llm.segments import ExtremeValues, find_maximal_segments
from tillcast.llm.toxic_lexicon import Lexicon, fit_lexicon, split_words
from tillcast.llm.words import Words
from tillcast.operators.salting import salted_join
from tillcast.scratch import materialize

_SCORE_SCHEMA = "score double, passages array<struct<start: long, end: long, score: double, p_value: double>>"
_DEDUP_BANDS = 8
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class _Segments:
    """Maximal segments of a batch, as parallel arrays of text index, first and last word index, and score."""

    texts: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    scores: np.ndarray

    @classmethod
    def search(
        cls, words: Words, lexicon: Lexicon, leave_out_labels: np.ndarray | None = None
    ) -> "_Segments":
        scores = lexicon.score(words, leave_out_labels)
        scored_indices, rows = np.flatnonzero(scores), []
        text_indices = np.searchsorted(words.bounds, scored_indices, "right") - 1
        for start, end in pairwise(find_run_offsets(text_indices)):
            word_indices = scored_indices[start:end]
            segments = find_maximal_segments(
                word_indices.tolist(), scores[word_indices].tolist(), lexicon.drift
            )
            rows += [(text_indices[start], *segment) for segment in segments]
        *index_columns, scores = np.array(rows, float).reshape(-1, 4).T
        return cls(
            *(column.astype(np.int64) for column in index_columns), scores.copy()
        )


def _evidence(
    null_dist: ExtremeValues,
    alpha: float,
    text_indices: np.ndarray,
    scores: np.ndarray,
    n_words: np.ndarray,
) -> np.ndarray:
    """Return ``log1p`` of the total surprisal of each text's significant segments."""
    is_significant = null_dist.p_values(scores, n_words[text_indices]) <= alpha
    surprisal = (
        np.maximum(null_dist.surprise(scores, n_words[text_indices]), 0)
        * is_significant
    )
    return np.log1p(np.bincount(text_indices, surprisal, len(n_words)))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic_regression(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a ridge logistic regression with Newton's method and return its intercept and slope.

    The slope is constrained to be non-negative: a small sample can wrongly imply that toxic passages lower toxicity.
    """
    features = np.stack((np.ones_like(evidence), evidence), axis=1)
    weights = np.zeros(2)
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(2)
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probs) - _RIDGE_PENALTY * weights
        )
    if weights[1] < 0:
        return fit_logistic_regression(np.zeros_like(evidence), labels)
    return float(weights[0]), float(weights[1])


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores, null distribution (``chance``), significance level (``alpha``) and logistic coefficients."""

    lexicon: Lexicon
    chance: ExtremeValues
    alpha: float
    intercept: float
    slope: float

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``score`` and significant ``passages`` of each text. Texts must not be null."""
        words = split_words(texts)
        segments = _Segments.search(words, self.lexicon)
        n_words = np.diff(words.bounds)
        evidence = _evidence(
            self.chance, self.alpha, segments.texts, segments.scores, n_words
        )
        p_values = self.chance.p_values(segments.scores, n_words[segments.texts])

        is_significant = p_values <= self.alpha
        text_indices = segments.texts[is_significant]
        first_words = segments.firsts[is_significant]
        last_words = segments.lasts[is_significant]
        spans = np.stack(
            (
                words.starts[first_words],
                words.starts[last_words] + words.lengths[last_words],
            )
        )
        for start, end in pairwise(find_run_offsets(text_indices)):
            spans[:, start:end] = words.code_points(
                text_indices[start], spans[:, start:end]
            )
        fields = {
            "start": spans[0],
            "end": spans[1],
            "score": segments.scores[is_significant],
            "p_value": p_values[is_significant],
        }
        flat_passages = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        passages = pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), flat_passages
        )
        score = _sigmoid(self.intercept + self.slope * evidence)
        return pa.StructArray.from_arrays([score, passages], ["score", "passages"])


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates with MinHash LSH; otherwise every rare word in a much-duplicated text would look toxic."""

    def add_lsh_bands(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            minhashes = compute_minhashes(
                *split_words(batch["text"]).shingles(3), 2 * _DEDUP_BANDS
            )
            band_keys = (
                (minhashes[:, ::2] << 32 | minhashes[:, 1::2]).ravel().view(np.int64)
            )
            bands = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * _DEDUP_BANDS, band_keys
            )
            yield {**batch_to_columns(batch), "bands": bands}

    schema = "doc_id long, text string, toxic int, bands array<long>"
    banded = materialize(map_arrow_batches(examples, add_lsh_bands, schema), "examples")
    members = banded.select("doc_id", "toxic", F.explode("bands").alias("band"))
    buckets = members.groupBy("band", "toxic").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    joined = salted_join(
        members, materialize(buckets.filter("size > 1"), "families"), ["band", "toxic"]
    )
    duplicate_ids = materialize(
        joined.filter("doc_id > first").select("doc_id").distinct(), "copied-examples"
    )
    return banded.drop("bands").join(F.broadcast(duplicate_ids), "doc_id", "left_anti")


def _leave_one_out_segments(examples: DataFrame, lexicon: Lexicon) -> pa.Table:
    """Collect each example's label, word count and segment scores, leaving that example out of the lexicon."""

    def score_segments(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            words = split_words(batch["text"])
            segments = _Segments.search(words, lexicon, batch["toxic"].to_numpy())
            scores = pa.ListArray.from_arrays(
                np.searchsorted(segments.texts, np.arange(len(batch) + 1)),
                segments.scores,
            )
            yield {
                **batch_to_columns(batch),
                "n_words": np.diff(words.bounds),
                "scores": scores,
            }

    scored = map_arrow_batches(
        examples,
        score_segments,
        "doc_id long, toxic int, n_words long, scores array<double>",
    )
    return scored.toArrow().sort_by("doc_id").combine_chunks()


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_tokens: int = 50_000,
    alpha: float = 0.05,
) -> ToxicityModel:
    """Fit a model on the full text of the documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    At most ``max_examples`` labels are sampled, which bounds both id broadcasts and the rows collected for
    calibration (one per example). Null ids and other label values are ignored, and an id with conflicting labels
    is treated as toxic. With no examples, the model scores every text 0.5.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).filter(F.col("toxic").isin(0, 1))
    doc_labels = (
        valid_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sample = sample_by_hash(doc_labels, max_examples, "doc_id")
    examples = _deduplicate_examples(
        select_id_and_text(documents).join(F.broadcast(sample), "doc_id")
    )
    lexicon = fit_lexicon(examples, max_tokens)

    scored = _leave_one_out_segments(examples, lexicon)
    toxic = scored["toxic"].to_numpy()
    n_words = scored["n_words"].to_numpy()
    text_indices, scores = (
        func(scored["scores"]).to_numpy()
        for func in (pc.list_parent_indices, pc.list_flatten)
    )
    null_dist = ExtremeValues.fit(
        scores[toxic[text_indices] == 0], int(n_words[toxic == 0].sum())
    )
    return ToxicityModel(
        lexicon,
        null_dist,
        alpha,
        *fit_logistic_regression(
            _evidence(null_dist, alpha, text_indices, scores, n_words), toxic
        ),
    )


def _toxicity_column(model: ToxicityModel) -> Column:
    @F.arrow_udf(_SCORE_SCHEMA)
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays([model.judge(batch["text"]) for batch in batches])

    return score_texts(null_to_empty("text"))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1 for its full ``text``, and its significant ``passages``.

    Each passage has ``start`` and ``end`` offsets in code points, a ``score`` and a ``p_value``. Scores depend only
    on the text, so identical texts get the same score. A null or empty text scores the same as any text without
    passages. The output has one row per input row, including rows with null or duplicate ids, so empty input gives
    empty output. Other columns are ignored.
    """
    return documents.select("doc_id", _toxicity_column(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, preserving all columns and duplicates."""
    return documents.filter(_toxicity_column(model)["score"] < threshold)
