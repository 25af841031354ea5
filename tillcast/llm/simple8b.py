"""Simple-8b word-aligned encoding (Anh and Moffat, 2010) of unsigned 32-bit ids, with escapes for outliers.

The top four bits of each 64-bit word select the count and bit width of the ids packed into the other sixty. An
all-ones slot is an escape: its id is the next entry in a separate array, so one outlier does not force wide slots on
its neighbors. Each block starts on a new word, which allows vectorized encoding across blocks and independent
decoding of any block range.
"""

from dataclasses import dataclass

import numpy as np

from tillcast.llm.batches import lengths_to_offsets

IDS_PER_BLOCK = 1024
# Ids per word and bits per id for each of the sixteen selectors.
SELECTOR_COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
SELECTOR_BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
# Narrower slots have too few values to reserve an escape marker, and the widest slot fits any id.
_ESCAPE_BIT_WIDTHS = range(8, 32)


@dataclass(frozen=True)
class PackedIds:
    """``n_ids`` ids encoded as ``words`` and ``escapes``. ``offsets`` holds each block's start in both, then their ends."""

    n_ids: int
    offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def _sliding_window_sums(flags: np.ndarray, window_size: int) -> np.ndarray:
    """Sum every window of ``window_size`` consecutive flags, in a logarithmic number of passes."""
    if window_size == 1:
        return flags
    half_size = window_size // 2
    half_sums = _sliding_window_sums(flags, half_size)
    sums = half_sums[:-half_size] + half_sums[half_size:]
    return sums[:-1] + flags[window_size - 1 :] if window_size % 2 else sums


def _choose_selectors(
    padded_ids: np.ndarray, n_ids: int, escape_bits: int
) -> np.ndarray:
    """Choose the selector with the fewest bits per id for a word starting at each position, allowing at most one escape."""
    options = [
        (s, n)
        for s, width in enumerate(SELECTOR_BIT_WIDTHS)
        for n in range(1 + (width in _ESCAPE_BIT_WIDTHS))
    ]
    options.sort(
        key=lambda option: (
            (64 + escape_bits * option[1]) / SELECTOR_COUNTS[option[0]],
            option[1],
        ),
        reverse=True,
    )
    best_options = np.full(
        n_ids, options.index((len(SELECTOR_BIT_WIDTHS) - 1, 0)), np.uint8
    )
    for selector, (count, width) in enumerate(
        zip(SELECTOR_COUNTS[:-1], SELECTOR_BIT_WIDTHS)
    ):
        can_escape = width in _ESCAPE_BIT_WIDTHS
        overflow_counts = _sliding_window_sums(
            (padded_ids >= (1 << width) - can_escape).view(np.uint8), count
        )[:n_ids]
        for n_escapes in range(1 + can_escape):
            np.maximum(
                best_options,
                (overflow_counts == n_escapes)
                * np.uint8(options.index((selector, n_escapes))),
                out=best_options,
            )
    return np.array([selector for selector, _ in options], np.uint8)[best_options]


def _find_word_starts(ids_per_word: np.ndarray) -> np.ndarray:
    """Find each word's start position, advancing all blocks in lockstep. A block's last word may overlap the next block."""
    is_start = np.zeros(len(ids_per_word), bool)
    positions = np.arange(0, len(ids_per_word), IDS_PER_BLOCK)
    block_ends = np.minimum(positions + IDS_PER_BLOCK, len(ids_per_word))
    while len(positions):
        is_start[positions] = True
        positions = positions + ids_per_word[positions]
        positions, block_ends = (
            positions[positions < block_ends],
            block_ends[positions < block_ends],
        )
    return np.flatnonzero(is_start)


def encode(ids: np.ndarray) -> PackedIds:
    """Pack unsigned 32-bit ids."""
    escape_dtype = np.dtype("<u2" if ids.max(initial=0) <= 0xFFFF else "<u4")
    padded_ids = np.concatenate((ids, np.zeros(max(SELECTOR_COUNTS), np.uint32)))
    selectors = _choose_selectors(padded_ids, len(ids), 8 * escape_dtype.itemsize)
    word_starts = _find_word_starts(np.array(SELECTOR_COUNTS, np.uint8)[selectors])
    selectors = selectors[word_starts]

    words = selectors.astype("<u8") << 60
    escaped_ids = np.zeros(len(word_starts), escape_dtype)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        width = SELECTOR_BIT_WIDTHS[selector]
        slots = np.arange(SELECTOR_COUNTS[selector])[:, None]
        slot_mask = np.uint64((1 << width) - 1)
        values = padded_ids[word_starts[word_indices] + slots]
        words[word_indices] |= np.bitwise_or.reduce(
            np.minimum(values, slot_mask) << (slots * width).astype(np.uint64)
        )
        if width in _ESCAPE_BIT_WIDTHS:
            max_values = values.max(axis=0)
            escaped_ids[word_indices] = np.where(max_values >= slot_mask, max_values, 0)

    escape_word_indices = np.flatnonzero(escaped_ids)
    word_offsets = np.searchsorted(
        word_starts, np.arange(0, len(ids) + IDS_PER_BLOCK, IDS_PER_BLOCK)
    )
    offsets = np.stack(
        (word_offsets, np.searchsorted(escape_word_indices, word_offsets)), axis=1
    )
    return PackedIds(
        len(ids), offsets.astype("<u4"), words, escaped_ids[escape_word_indices]
    )


def decode(packed: PackedIds, start: int = 0, end: int | None = None) -> np.ndarray:
    """Decode the ids in ``[start, end)``, or all ids by default. Only the blocks covering that range are unpacked."""
    end = packed.n_ids if end is None else min(end, packed.n_ids)
    if start >= end:
        return np.zeros(0, "<u4")
    offsets = packed.offsets[start // IDS_PER_BLOCK : (end - 1) // IDS_PER_BLOCK + 2]
    words = packed.words[offsets[0, 0] : offsets[-1, 0]]
    selectors = (words >> 60).astype(np.uint8)
    value_offsets = lengths_to_offsets(np.array(SELECTOR_COUNTS)[selectors])

    values = np.zeros(value_offsets[-1], "<u4")
    is_escape = np.zeros(value_offsets[-1], bool)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        width = SELECTOR_BIT_WIDTHS[selector]
        slots = np.arange(SELECTOR_COUNTS[selector])[:, None]
        slot_mask = np.uint64((1 << width) - 1)
        positions = value_offsets[word_indices] + slots
        unpacked = words[word_indices] >> (slots * width).astype(np.uint64) & slot_mask
        values[positions] = unpacked
        if width in _ESCAPE_BIT_WIDTHS:
            is_escape[positions[unpacked == slot_mask]] = True
    values[is_escape] = packed.escapes[offsets[0, 1] : offsets[-1, 1]]

    blocks = [
        values[block_start : block_start + IDS_PER_BLOCK]
        for block_start in value_offsets[offsets[:-1, 0] - offsets[0, 0]]
    ]
    return np.concatenate(blocks)[start % IDS_PER_BLOCK :][: end - start]
