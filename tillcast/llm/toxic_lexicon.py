"""Token log-odds of toxic versus clean text with Dirichlet priors (based on Monroe, Colaresi and Quinn, 2008).

The class distribution of the documents containing a token is modeled with a mixture of two Dirichlet priors. Nearly all
tokens are neutral, with a strong prior centered on the corpus class distribution. A few are toxicity markers, with a
weak prior skewed toward toxic. The neutral prior's strength and the fraction of markers are estimated from the counts.
A token's score is its posterior log-odds as a marker, weighted by the probability that it is one. Word prefixes (stems)
are also counted as tokens, so that unseen variants of a known insult still get a score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import (
    Batches,
    Columns,
    map_arrow_batches,
    offsets_to_row_indices,
    find_run_offsets,
    slice_batches,
)
from tillcast.llm.words import PUNCTUATION_SPLIT_TABLE, Words
from tillcast.scratch import materialize

STEM_BYTES = (4, 6)
MARKER_PRIOR = (3.0, 0.5)
NEUTRAL_PRIOR_STRENGTHS = (3.0, 10.0, 30.0, 100.0, 300.0, 1000.0)
MARKER_SHARES = (0.0001, 0.0003, 0.001, 0.003, 0.01)

_MIN_SCORE = 0.5
_MIN_DRIFT = 0.01
# Tokens use only the upper bits of a hash, leaving the lower bits free to pack the text's row index.
_TEXT_INDEX_BITS = 14
_FILTER_SLOTS = 1 << 20


def split_words(texts: pa.Array) -> Words:
    """Lowercase texts one code point at a time and split them into words."""
    return Words.split(pc.utf8_lower(texts), PUNCTUATION_SPLIT_TABLE)


def _words_and_stems(words: Words) -> list[np.ndarray]:
    """Return the token hashes of the whole words, followed by one array per stem length."""
    return [
        hashes >> _TEXT_INDEX_BITS
        for hashes in (words.hashes(), *map(words.stems, STEM_BYTES))
    ]


def _log_rising_factorial(start: float, n_factors: np.ndarray) -> np.ndarray:
    return np.vectorize(math.lgamma, otypes=[float])(start + n_factors) - math.lgamma(
        start
    )


@dataclass(frozen=True)
class Priors:
    """Mixture hyperparameters: the mean and strength of the neutral prior, and the fraction of tokens that are markers."""

    toxic_share: float
    neutral_strength: float
    marker_share: float

    @classmethod
    def fit(
        cls,
        toxic_share: float,
        n_toxic: np.ndarray,
        n_clean: np.ndarray,
        n_tokens: np.ndarray,
    ) -> "Priors":
        """Grid-search the maximum likelihood priors, given ``n_tokens`` tokens for each pair of document counts."""
        candidates = (
            cls(toxic_share, *params)
            for params in product(NEUTRAL_PRIOR_STRENGTHS, MARKER_SHARES)
        )
        return max(
            candidates,
            key=lambda priors: n_tokens
            @ np.logaddexp(*priors._log_likelihoods(n_toxic, n_clean)),
        )

    def _log_likelihoods(
        self, n_toxic: np.ndarray, n_clean: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the joint log-likelihoods of the counts with the neutral and marker components, respectively."""

        def log_joint(
            weight: float, alpha_toxic: float, alpha_clean: float
        ) -> np.ndarray:
            log_norm = _log_rising_factorial(
                alpha_toxic + alpha_clean, n_toxic + n_clean
            )
            return (
                math.log(weight)
                + _log_rising_factorial(alpha_toxic, n_toxic)
                + _log_rising_factorial(alpha_clean, n_clean)
                - log_norm
            )

        neutral_prior = (
            self.neutral_strength * self.toxic_share,
            self.neutral_strength * (1 - self.toxic_share),
        )
        return log_joint(1 - self.marker_share, *neutral_prior), log_joint(
            self.marker_share, *MARKER_PRIOR
        )

    def log_odds(self, n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
        """Score tokens from their toxic and clean document counts. Scores below ``_MIN_SCORE`` are set to 0."""
        log_neutral, log_marker = self._log_likelihoods(n_toxic, n_clean)
        odds_ratio = (
            (n_toxic + MARKER_PRIOR[0])
            / (n_clean + MARKER_PRIOR[1])
            * (1 - self.toxic_share)
            / self.toxic_share
        )
        scores = np.exp(log_marker - np.logaddexp(log_marker, log_neutral)) * np.log(
            odds_ratio
        )
        return np.where(scores >= _MIN_SCORE, scores, 0)


@dataclass(frozen=True)
class Lexicon:
    """Sorted ``tokens`` and their ``scores``, with ``drift`` as the negative default score for all other words.

    ``scores`` has three rows: with one clean document held out, with one toxic document held out, and using all
    documents. Indexing by a training document's label therefore gives its leave-one-out scores.
    """

    tokens: np.ndarray
    scores: np.ndarray
    drift: float

    @cached_property
    def _may_be_known(self) -> np.ndarray:
        return (
            np.bincount(
                (self.tokens % _FILTER_SLOTS).astype(np.int64), minlength=_FILTER_SLOTS
            )
            > 0
        )

    def score(
        self, words: Words, training_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the maximum score over each word and its stems, or 0 if none is in the lexicon."""
        score_rows = (
            np.full(len(words.starts), -1)
            if training_labels is None
            else training_labels[offsets_to_row_indices(words.bounds)]
        )
        max_scores = np.zeros(len(words.starts))
        for tokens in _words_and_stems(words):
            candidates = np.flatnonzero(
                self._may_be_known[(tokens & (_FILTER_SLOTS - 1)).view(np.int64)]
            )
            positions = np.minimum(
                np.searchsorted(self.tokens, tokens[candidates]), len(self.tokens) - 1
            )
            token_scores = self.scores[score_rows[candidates], positions] * (
                self.tokens[positions] == tokens[candidates]
            )
            max_scores[candidates] = np.maximum(max_scores[candidates], token_scores)
        return max_scores


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    chunks = slice_batches(batches, "text", 4 << 20)
    for batch in (
        chunk.slice(start, 1 << _TEXT_INDEX_BITS)
        for chunk in chunks
        for start in range(0, len(chunk), 1 << _TEXT_INDEX_BITS)
    ):
        words = split_words(batch["text"])
        labels = batch["toxic"].to_numpy().astype(np.int64)
        for token_type, tokens in enumerate(_words_and_stems(words)):
            packed_pairs = np.sort(
                tokens << _TEXT_INDEX_BITS
                | offsets_to_row_indices(words.bounds).view(np.uint64)
            )
            tokens, text_indices = np.divmod(
                packed_pairs[find_run_offsets(packed_pairs)[:-1]],
                np.uint64(1 << _TEXT_INDEX_BITS),
            )
            offsets = find_run_offsets(tokens)
            n_toxic = np.add.reduceat(labels[text_indices], offsets[:-1])
            is_word = np.full(len(n_toxic), token_type == 0)
            yield {
                "token": tokens[offsets[:-1]],
                "is_word": is_word,
                "toxic": n_toxic,
                "clean": np.diff(offsets) - n_toxic,
            }


def fit_lexicon(examples: DataFrame, max_tokens: int) -> Lexicon:
    """Fit a lexicon from the ``text`` column and the ``toxic`` label (0 or 1).

    Only the ``max_tokens`` most toxic tokens and the ``max_tokens`` most frequent count pairs are collected to the driver.
    """
    schema = "token long, is_word boolean, toxic long, clean long"
    partial_counts = map_arrow_batches(
        examples.select("text", "toxic"), _count_tokens, schema
    )
    sum_aggs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("toxic", "clean")
    ]
    counts = materialize(
        partial_counts.groupBy("token", "is_word").agg(*sum_aggs), "token-counts"
    )
    total_toxic, total_clean = counts.filter("is_word").agg(*sum_aggs).first()
    toxic_share = (total_toxic + 1) / (total_toxic + total_clean + 2)
    histogram = counts.filter("is_word").groupBy("toxic", "clean").count()
    top_count_pairs = histogram.orderBy(F.desc("count"), "toxic", "clean").limit(
        max_tokens
    )
    priors = Priors.fit(
        toxic_share,
        *(column.to_numpy() for column in top_count_pairs.toArrow().columns)
    )

    n_documents = F.col("toxic") + F.col("clean")
    toxic_residual = (F.col("toxic") - n_documents * toxic_share) / F.sqrt(n_documents)
    top_tokens = (
        counts.filter((toxic_residual > 0) & (F.col("toxic") > 1))
        .orderBy(toxic_residual.desc(), "token")
        .limit(max_tokens)
    )
    tokens, is_word, n_toxic, n_clean = (
        column.to_numpy() for column in top_tokens.toArrow().sort_by("token").columns
    )
    count_variants = (
        (n_toxic, np.maximum(n_clean - 1, 0)),
        (n_toxic - 1, n_clean),
        (n_toxic, n_clean),
    )
    scores = np.array([priors.log_odds(*variant) for variant in count_variants])
    # Markers hold this share of the probability mass in toxic text, so other words are correspondingly likelier in clean text.
    marker_mass = n_toxic[is_word & (scores[-1] > 0)].sum() / (total_toxic + 1)
    has_score = scores.any(axis=0)
    return Lexicon(
        tokens[has_score].view(np.uint64),
        scores[:, has_score],
        min(math.log1p(-marker_mass), -_MIN_DRIFT),
    )
