"""MinHash signatures, LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, WWW 2014).

Each MinHash sample flips one bit of a short bitmap. Samples shared by two sets cancel in the XOR of their bitmaps,
so its popcount depends only on their differences and the estimate is most accurate for highly similar sets.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from tillcast.llm.words import mix64


def compute_minhashes(
    hashes: np.ndarray, offsets: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return an ``n_samples``-long MinHash signature per row of a ragged hash array, or zeros for an empty row."""
    values = (hashes >> 32).astype(np.uint32) | 1
    non_empty = np.diff(offsets) > 0
    samples = np.zeros((n_samples, len(non_empty)), np.uint64)
    starts = offsets[:-1][non_empty]
    permuted = np.empty_like(values)
    for sample, multiplier in zip(
        samples,
        mix64(np.arange(1, n_samples + 1, dtype=np.uint64)).astype(np.uint32) | 1,
    ):
        sample[non_empty] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return samples.T


@dataclass(frozen=True)
class Sketcher:
    """Builds LSH bands and odd sketches for finding sets with a Jaccard similarity of at least ``threshold``.

    For a pair exactly at the threshold, the bands and the sketches each have a false negative rate of at most
    roughly ``miss_rate``. The rate is far lower for more similar pairs.
    """

    threshold: float
    n_samples: int = 256
    n_bits: int = 512
    miss_rate: float = 1e-5

    @property
    def band_rows(self) -> int:
        """The largest number of rows per band that satisfies ``miss_rate``, which minimizes false positives."""
        band_sizes = range(1, self.n_samples + 1)
        valid_sizes = (
            rows
            for rows in band_sizes
            if (1 - self.threshold**rows) ** (self.n_samples // rows) <= self.miss_rate
        )
        return max(valid_sizes, default=1)

    @property
    def least_estimate(self) -> float:
        """The lower confidence bound on the estimate for a pair at the threshold, given sampling error and bit collisions."""
        expected_flips = 2 * self.n_samples * (1 - self.threshold)
        load = 4 * expected_flips / self.n_bits
        sketch_variance = (
            self.n_bits * (math.expm1(load) - load) / (4 * self.n_samples) ** 2
        )
        sampling_variance = self.threshold * (1 - self.threshold) / self.n_samples
        return self.threshold + NormalDist().inv_cdf(self.miss_rate / 10) * math.sqrt(
            sampling_variance + sketch_variance
        )

    def sketch(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH band keys and the bitmap for each row of a ragged hash array, as rows of 64-bit integers."""
        n_sets, rows = len(offsets) - 1, self.band_rows
        sample_hashes = mix64(
            compute_minhashes(hashes, offsets, self.n_samples)
            | np.arange(self.n_samples, dtype=np.uint64) << 32
        )
        band_keys = (
            sample_hashes[:, : self.n_samples // rows * rows]
            .reshape(n_sets, -1, rows)
            .sum(axis=2)
        )
        bit_indices = (sample_hashes % self.n_bits).astype(
            np.int64
        ) + self.n_bits * np.arange(n_sets)[:, None]
        parities = np.zeros(n_sets * self.n_bits, np.uint8)
        np.bitwise_xor.at(parities, bit_indices.ravel(), np.uint8(1))
        return band_keys.view(np.int64), np.packbits(parities).view(np.uint64).reshape(
            n_sets, -1
        )

    def estimate(self, bitmap: np.ndarray, other_bitmaps: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of one set to others from the Hamming distance between their bitmaps."""
        hamming_distance = np.bitwise_count(other_bitmaps ^ bitmap).sum(axis=-1)
        parity_bias = np.maximum(
            1 - 2 * hamming_distance / self.n_bits, 1 / self.n_bits
        )
        return np.maximum(
            1 + self.n_bits / (4 * self.n_samples) * np.log(parity_bias), 0
        )
