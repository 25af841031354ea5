"""Tokenize full texts with a per-worker cache, so that repeated words are not tokenized again.

BPE tokenizers pre-tokenize a text into words and never merge across word boundaries. A text can therefore be split
into pieces at guaranteed boundaries, and its token ids assembled from the cached ids of those pieces.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillcast.llm.batches import (
    lengths_to_offsets,
    bytes_of,
    release_memory,
    slice_batches,
    to_binary_array,
)
from tillcast.llm.byte_pairs import PlainWords

_CACHE_SCHEMA = pa.schema({"piece": pa.binary(), "ids": pa.binary()})
_PIECES_PER_CALL = 256
# Cannot occur inside a piece, because texts are always split between a letter and a period.
_SEPARATOR = "\x00a.\x00"
_PROBE_TEXTS = [
    "It's one,  two.\n\n Three\t'll 45 é. Ünd \u00a0 \u3000x ΟΣ.Α a\r\n",
    " , .",
    "a b",
    "end ",
]


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _byte_mask(bytes(byte for byte in range(128) if chr(byte).isalpha()))
# Covers the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_END_UNICODE_SPACE = _byte_mask(b"\x80\x81\x9a\xa0\xc2")


def _safe_split_offsets(data: np.ndarray) -> np.ndarray:
    """Return a mask of split points: a space or newline after a visible character, or a comma or period after an ASCII letter."""
    is_split = (data == ord(" ")) | (data == ord("\n"))
    is_split[1:] &= data[:-1] > ord(" ")
    after_multibyte = np.flatnonzero(is_split[2:] & (data[1:-1] > 0x7F)) + 2
    is_split[after_multibyte] = ~_MAY_END_UNICODE_SPACE[data[after_multibyte - 2]]
    punctuation_indices = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_split[punctuation_indices] = _IS_LETTER[data[punctuation_indices - 1]]
    return is_split


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe boundaries, returning the pieces and the per-text offsets."""
    data, text_offsets = bytes_of(texts)
    is_boundary = np.append(_safe_split_offsets(data), True)
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, piece_offsets).cast(pa.binary()), np.searchsorted(
        piece_offsets, text_offsets
    )


def _dictionary_encode_pieces(
    text_chunks: Sequence[pa.Array],
) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the distinct pieces across all chunks, and each chunk's dictionary indices and per-text offsets."""
    pieces, offsets = zip(*map(_split_into_pieces, text_chunks), strict=True)
    encoded = pa.chunked_array(pieces).dictionary_encode().chunks
    indices = np.concatenate(
        [np.zeros(0, np.int32), *(chunk.indices.to_numpy() for chunk in encoded)]
    )
    indices_by_chunk = np.split(
        indices, np.cumsum([len(chunk) for chunk in pieces[:-1]], dtype=np.int64)
    )
    return encoded[0].dictionary if encoded else pieces[0], list(
        zip(indices_by_chunk, offsets, strict=True)
    )


def _load(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class CachingEncoder:
    """Tokenizer with a bounded piece cache. Falls back to encoding whole texts if splitting changes the token ids."""

    def __init__(self, definition: str, memo_bytes: int = 64 << 20):
        # Disable tokenizer parallelism, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = _load(definition)
        self._memo = _CACHE_SCHEMA.empty_table()
        self._memo_bytes = memo_bytes
        probes = _PROBE_TEXTS + [
            f"a {token.content} b"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        expected = self._whole(pa.array(probes))
        self._encode_plain = self._way_for_plain_words()
        self._tokenizer.add_special_tokens([_SEPARATOR])
        self.cuts_texts = next(self._by_pieces([pa.array(probes)])) == expected
        if not self.cuts_texts:
            self._tokenizer = _load(definition)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids(text).tobytes() for text in texts.to_pylist()], pa.large_binary()
        )

    def _separated(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-piece offsets from one tokenizer call, as call overhead exceeds the cost of a word."""
        ids = self._ids(_SEPARATOR.join([*pieces.to_numpy(zero_copy_only=False), ""]))
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))

    def _way_for_plain_words(
        self,
    ) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Select the encoder for plain words. ``PlainWords`` or an end-of-word suffix avoids the need for separators."""
        if plain_encoder := PlainWords.like(self._tokenizer):
            return plain_encoder.encode
        if not (suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None)):
            return self._separated
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        is_word_end = np.array([(token or "").endswith(suffix) for token in tokens])

        def encode_with_word_suffix(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids = self._ids(
                " ".join(
                    pc.ascii_ltrim_whitespace(words).to_numpy(zero_copy_only=False)
                )
            )
            ends = np.flatnonzero(is_word_end[ids]) + 1
            return (
                (ids, np.append(0, ends))
                if len(ends) == len(words)
                else self._separated(words)
            )

        return encode_with_word_suffix

    def _learn(self, pieces: pa.Array) -> pa.Array:
        """Tokenize uncached pieces and return their token ids in input order."""
        texts, encoded = pieces.cast(pa.string()), []
        is_plain = PlainWords.accepts(texts)
        for encode, subset in (
            (self._separated, texts.filter(~is_plain)),
            (self._encode_plain, texts.filter(is_plain)),
        ):
            for start in range(0, len(subset), _PIECES_PER_CALL):
                encoded.append(
                    to_binary_array(*encode(subset[start : start + _PIECES_PER_CALL]))
                )
        positions = (
            np.where(
                is_plain, np.cumsum(is_plain) + (~is_plain).sum(), np.cumsum(~is_plain)
            )
            - 1
        )
        return (
            pa.chunked_array(encoded, pa.large_binary())
            .combine_chunks()
            .take(positions)
            .cast(pa.binary())
        )

    def _look_up(self, distinct_pieces: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pieces' token ids in arbitrary order and each piece's position in that array, caching any misses."""
        if self._memo.nbytes > self._memo_bytes:
            # Evict the newer half of the cache, since frequent pieces tend to be seen early.
            self._memo = self._memo.take(np.arange(len(self._memo) // 2))
        matches = pc.index_in(self._memo["piece"], distinct_pieces)
        hits = matches.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_pieces)), hits)
        cached_ids = self._memo["ids"].filter(matches.is_valid())
        new_ids = self._learn(distinct_pieces.take(misses))
        if len(new_ids):
            self._memo = pa.concat_tables(
                [
                    self._memo,
                    pa.table(
                        [distinct_pieces.take(misses), new_ids], schema=_CACHE_SCHEMA
                    ),
                ]
            )
        positions = np.empty(len(distinct_pieces), np.int32)
        positions[np.concatenate((hits, misses))] = np.arange(len(distinct_pieces))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]), positions

    def _by_pieces(self, text_chunks: Sequence[pa.Array]) -> Iterator[pa.Array]:
        """Yield the token ids of each chunk of texts. Chunks share one cache lookup but are otherwise processed in turn."""
        distinct_pieces, indexed_chunks = _dictionary_encode_pieces(text_chunks)
        release_memory()
        ids_by_piece, positions = self._look_up(distinct_pieces)
        for indices, text_offsets in indexed_chunks:
            ids, piece_offsets = bytes_of(ids_by_piece.take(positions[indices]))
            yield to_binary_array(ids, piece_offsets[text_offsets])

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more non-null texts, appending ``eos_id`` to each. Return the token ids and per-text offsets."""
        text_chunks = [
            batch["text"]
            for batch in slice_batches([pa.record_batch({"text": texts})], "text")
        ]
        ids, lengths = [], []
        for data, offsets in map(
            bytes_of,
            (
                self._by_pieces(text_chunks)
                if self.cuts_texts
                else map(self._whole, text_chunks)
            ),
        ):
            ids.append(np.insert(data.view("<u4"), offsets[1:] // 4, eos_id))
            lengths.append(np.diff(offsets) // 4 + 1)
        release_memory()
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], CachingEncoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their worker's ``CachingEncoder``.

    Workers retain broadcast values between tasks, so storing the encoder in one preserves its cache too.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> CachingEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder
