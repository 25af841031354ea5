"""Fast path for encoding plain words with byte-level BPE tokenizers that tiktoken provably reproduces.

tiktoken merges any adjacent pair that forms a token, lowest id first. This is equivalent to applying the merge list
if ids increase in merge order and every token encodes to itself. Both conditions are checked here.
"""

import json
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tillcast.llm.batches import lengths_to_offsets

# Latin letters with at most one leading space or line feed. These split the same way in every Unicode version.
_PLAIN_WORD_PATTERN = r"\A[ \n]?[A-Za-zÀ-ÖØ-öø-ſ]+\z"
# A byte-level vocabulary maps these bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class PlainWords:
    """A tiktoken-backed encoder that matches the original tokenizer on the pieces that it ``accepts``."""

    def __init__(self, ranks: dict[bytes, int]):
        self._encoding = tiktoken.Encoding(
            "words", pat_str=r"\n|[^\n]+", mergeable_ranks=ranks, special_tokens={}
        )

    @classmethod
    def like(cls, tokenizer: Tokenizer) -> "PlainWords | None":
        """Build an encoder equivalent to ``tokenizer``, or return None if equivalence cannot be guaranteed."""
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = (
            pre_tokenizer.items()
            >= {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
        )
        has_affixes = model.get("continuing_subword_prefix") or model.get(
            "end_of_word_suffix"
        )
        if (
            not is_byte_level
            or model["type"] != "BPE"
            or has_affixes
            or config["normalizer"]
        ):
            return None
        if any(
            f"a{token['content'].strip()}".isalpha() for token in config["added_tokens"]
        ):
            return None

        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
            enumerate(non_printable, 0x100)
        )
        vocab = model["vocab"]
        merged_tokens = ["".join(pair) for pair in model["merges"]]
        tokens = [*map(chr, byte_decoder), *merged_tokens]
        if any(
            vocab[previous] >= vocab[current]
            for previous, current in pairwise(merged_tokens)
        ):
            return None
        if any(
            [part.value for part in tokenizer.model.tokenize(token)] != [token]
            for token in tokens
        ):
            return None
        return cls(
            {
                token.translate(byte_decoder).encode("latin-1"): vocab[token]
                for token in tokens
            }
        )

    @staticmethod
    def accepts(pieces: pa.Array) -> np.ndarray:
        """Return a boolean mask of the pieces that are plain words."""
        return pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words, returning the flattened token ids and the offsets of each word."""
        encoded = list(
            map(self._encoding.encode_ordinary, words.to_numpy(zero_copy_only=False))
        )
        return np.fromiter(chain.from_iterable(encoded), "<u4"), lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64)
        )
