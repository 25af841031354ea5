"""Vectorized tokenization and 64-bit word and shingle hashing for text batches, with no per-word Python objects."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillcast.llm.batches import lengths_to_offsets, bytes_of, concat_ranges

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Byte translation tables that lowercase ASCII letters and map word delimiters to spaces.
WHITESPACE_SPLIT_TABLE = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of ``data``. Text ``i`` starts at ``origins[i]``, with words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, table: bytes) -> "Words":
        """Tokenize texts using one of the translation tables above. Texts must not be null."""
        text_bytes, text_offsets = bytes_of(texts)
        data = (
            np.insert(text_bytes, text_offsets[1:], _SPACE).tobytes().translate(table)
            + b" " * 8
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != _SPACE, prepend=False)
        )
        starts = boundaries[::2].copy()
        origins = text_offsets + np.arange(len(text_offsets))
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            origins,
            np.searchsorted(starts, origins),
        )

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a hash of each full word."""
        word_hashes = (
            mix64(self._load(self.starts, self.lengths))
            + self.lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra_chunks)
        extra_chunks = self._load(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        np.add.at(
            word_hashes,
            word_indices,
            mix64(extra_chunks + offsets.view(np.uint64) * _HASH_MULTIPLIER),
        )
        return word_hashes

    def stems(self, n_bytes: int) -> np.ndarray:
        """Return a hash of the first ``n_bytes`` (at most 7) bytes of each word."""
        return mix64(
            self._load(self.starts, np.minimum(self.lengths, n_bytes)) << 8
            | np.uint64(n_bytes)
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``width``-word shingle hashes and their per-text offsets. A shorter non-empty text is one shingle."""
        n_words = np.diff(self.bounds)
        counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
        # Zero-pad each text so that a short text's shingle does not extend into the next text.
        padded = np.insert(self.hashes(), np.repeat(self.bounds[1:], width), 0)
        rolling = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            rolling = mix64(rolling + padded[offset : offset + len(rolling)])
        return rolling[
            concat_ranges(self.bounds[:-1] + width * np.arange(len(counts)), counts)
        ], lengths_to_offsets(counts)

    def code_points(self, text_index: int, positions: np.ndarray) -> np.ndarray:
        """Convert byte ``positions`` in ``data`` to code point offsets from the start of the given text."""
        text_bytes = np.frombuffer(self.data, np.uint8)[
            self.origins[text_index] : self.origins[text_index + 1]
        ]
        offsets = positions - self.origins[text_index]
        return offsets - np.searchsorted(
            np.flatnonzero(text_bytes & 0xC0 == 0x80), offsets
        )
