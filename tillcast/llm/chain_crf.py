"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from tillcast.llm.batches import concat_ranges

# Training splits sequences into chunks of this length to vectorize across them. Decoding uses whole sequences.
_MAX_CHUNK_ITEMS = 48
_STEPS, _STEP_SIZE, _RIDGE = 80, 0.3, 0.05


@dataclass(frozen=True)
class LabelledSequences:
    """Concatenated labelled sequences with sparse features. Item ``items[i]`` has feature ``names[features[i]]``."""

    lengths: np.ndarray
    labels: np.ndarray
    items: np.ndarray
    features: np.ndarray
    names: Sequence[str]


def compute_posteriors(
    emissions: np.ndarray, transitions: np.ndarray, timesteps: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward, returning each item's probability of label 1 and the expected transition counts.

    ``timesteps`` holds the indices of the second item of every sequence, then the third, and so on. Messages are
    represented as odds of label 1.
    """
    odds = np.exp(np.clip(emissions, -100, 100))
    factors = np.exp(transitions)
    forward, backward = odds.copy(), odds.copy()
    for indices in timesteps:
        alpha = forward[indices - 1]
        forward[indices] *= (factors[0, 1] + alpha * factors[1, 1]) / (
            factors[0, 0] + alpha * factors[1, 0]
        )
    expected_counts = np.zeros((2, 2))
    for indices in reversed(timesteps):
        alpha = forward[indices - 1]
        beta = backward[indices]
        ones = np.ones(len(indices))
        backward[indices - 1] *= (factors[1, 0] + beta * factors[1, 1]) / (
            factors[0, 0] + beta * factors[0, 1]
        )
        pair_scores = factors[:, :, None] * np.array(
            [[ones, beta], [alpha, alpha * beta]]
        )
        expected_counts += (pair_scores / pair_scores.sum(axis=(0, 1))).sum(axis=2)
    marginal_odds = forward * backward / odds
    return marginal_odds / (1 + marginal_odds), expected_counts


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF with feature ``weights`` for label 1. ``transitions[a][b]`` scores label ``b`` after label ``a``."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, sequences: LabelledSequences) -> "ChainCrf":
        """Maximize the L2-regularized conditional log-likelihood with full-batch Adam."""
        labels = sequences.labels.astype(np.int64)
        n_features = len(sequences.names)
        positions = (
            concat_ranges(np.zeros_like(sequences.lengths), sequences.lengths)
            % _MAX_CHUNK_ITEMS
        )
        timesteps = [np.flatnonzero(positions == t) for t in range(1, _MAX_CHUNK_ITEMS)]
        successors = np.flatnonzero(positions)
        observed_counts = np.bincount(
            2 * labels[successors - 1] + labels[successors], minlength=4
        )

        weights, moment_1, moment_2 = np.zeros((3, n_features + 4))
        for step in range(1, _STEPS + 1):
            emissions = np.bincount(
                sequences.items, weights[sequences.features], len(labels)
            )
            marginals, expected_counts = compute_posteriors(
                emissions, weights[-4:].reshape(2, 2), timesteps
            )
            feature_gradient = np.bincount(
                sequences.features, (labels - marginals)[sequences.items], n_features
            )
            gradient = (
                np.concatenate(
                    (feature_gradient, observed_counts - expected_counts.ravel())
                )
                - _RIDGE * weights
            )
            moment_1 = 0.8 * moment_1 + 0.2 * gradient
            moment_2 = 0.9 * moment_2 + 0.1 * gradient**2
            direction = (
                moment_1
                / (1 - 0.8**step)
                / (np.sqrt(moment_2 / (1 - 0.9**step)) + 1e-8)
            )
            weights += _STEP_SIZE * min(1, 2 * (1 - step / _STEPS)) * direction
        return cls(
            dict(zip(sequences.names, weights.tolist())),
            weights[-4:].reshape(2, 2).tolist(),
        )

    def decode(self, sequence: Sequence[Sequence[str]]) -> list[bool]:
        """Return the most likely labels for a sequence of feature lists using Viterbi. Ties resolve to label 0."""
        (stay_0, enter), (leave, stay_1) = self.transitions
        best_0, best_1, backpointers = 0.0, 0.0, []
        for position, features in enumerate(sequence):
            if position:
                backpointers.append(
                    (best_1 + leave > best_0 + stay_0, best_1 + stay_1 > best_0 + enter)
                )
                best_0, best_1 = max(best_0 + stay_0, best_1 + leave), max(
                    best_0 + enter, best_1 + stay_1
                )
            best_1 += sum(self.weights.get(feature, 0.0) for feature in features)
        labels = [best_1 > best_0] if sequence else []
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]
