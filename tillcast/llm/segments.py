"""Find all maximal scoring segments (Ruzzo and Tompa, 1999) and estimate their significance (Karlin and Altschul)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def find_maximal_segments(
    positions: Sequence[int], scores: Sequence[float], background_score: float
) -> list[tuple[int, int, float]]:
    """Return the first position, last position and score of every maximal segment, in linear time.

    The sequence is sparse: positive ``scores`` at ascending ``positions``, and a negative ``background_score`` elsewhere.
    """
    # Each entry: first and last position, prefix sums before and after it, and the index of the nearest earlier
    # segment with a lower starting prefix sum.
    segments: list[tuple[int, int, float, float, int]] = []
    positive_sum = 0.0
    for i, (position, score) in enumerate(zip(positions, scores)):
        first, start_sum = position, positive_sum + background_score * (position - i)
        end_sum, positive_sum, prev_index = (
            start_sum + score,
            positive_sum + score,
            len(segments) - 1,
        )
        while True:
            while prev_index >= 0 and segments[prev_index][2] >= start_sum:
                prev_index = segments[prev_index][4]
            if prev_index < 0 or segments[prev_index][3] >= end_sum:
                break
            first, _, start_sum, _, earlier_index = segments[prev_index]
            del segments[prev_index:]
            prev_index = earlier_index
        segments.append((first, position, start_sum, end_sum, prev_index))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in segments
    ]


@dataclass(frozen=True)
class ExtremeValues:
    """Null model in which ``n`` tokens have an expected ``rate * n * exp(-decay * s)`` segments scoring at least ``s``.

    The segment count is Poisson distributed, so the maximum score follows a Gumbel distribution.
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_tokens: int) -> "ExtremeValues":
        """Fit to all segment scores in ``n_tokens`` of background text, with add-one smoothing in case there are none."""
        return cls(
            (len(scores) + 1) / (n_tokens + 1),
            (len(scores) + 1) / (float(scores.sum()) + 1),
        )

    def surprise(self, scores: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        """Return the negative log E-value (expected number of chance segments) for each score and text length."""
        return self.decay * scores - np.log(self.rate * n_tokens)

    def p_values(self, scores: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        """Return the probability that background text of each length contains a segment scoring at least as high."""
        return -np.expm1(-np.exp(-self.surprise(scores, n_tokens)))
