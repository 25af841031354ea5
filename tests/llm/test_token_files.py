import json
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    token_ids_to_bytes,
    token_ids_crc32,
    create_documents_df,
    generate_fuzz_texts,
    make_edge_case_rows,
    reference_token_ids,
    prose,
    read_sample_rows,
)
from tests.support import assert_rows_equal, collect_sorted_rows, get_sample_data_dir
from tillcast.llm import simple8b
from tillcast.llm.byte_pairs import PlainWords
from tillcast.llm.queries import (
    FILE_TOKENIZER,
    PACKING_TOKENIZER,
    token_file_round_trip,
)
from tillcast.llm.token_files import (
    pack_frame,
    read_token_files,
    unpack_frame,
    write_token_files,
)
from tillcast.llm.tokenizing import CachingEncoder, tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *"aZ7.,' \n\t\r\x00\x1c\x85\xa0é中😀Σİ\u0301\u1680\u180e\u2003\u2028\u205f\u3000",
    "'s",
    "'ll",
    "  ",
    "\x00a.\x00",
]
TEXTS = [
    "",
    " ",
    "x" * 20_000,
    *generate_fuzz_texts(
        [*EDGE_CASE_FRAGMENTS, "word", " word", "<|endoftext|>"], 3000
    ),
]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts), 1)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [FILE_TOKENIZER, PACKING_TOKENIZER])
def test_caching_encoder_matches_reference_even_when_cache_overflows(name):
    encoder = CachingEncoder(Path(tokenizer_path(name)).read_text(), memo_bytes=50_000)
    assert encoder.cuts_texts
    for texts in (
        TEXTS[:1],
        TEXTS[:1500],
        TEXTS[1000:],
        TEXTS,
        generate_fuzz_texts([*"aeİıſßÉŉ \n"], 300),
    ):
        assert encode_texts(encoder, texts) == [
            reference_token_ids(name, text) for text in texts
        ]


def test_plain_word_fast_path_applies_only_when_equivalent_to_tokenizer():
    tokenizer_config = json.loads(Path(tokenizer_path(PACKING_TOKENIZER)).read_text())
    fast_encoder = PlainWords.like(Tokenizer.from_str(json.dumps(tokenizer_config)))
    words = [
        prefix + word
        for word in generate_fuzz_texts([*"aeinorstÉßñŁ", "tion", "the"], 2000, 6)
        for prefix in ("", " ", "\n")
    ]
    ids, offsets = fast_encoder.encode(pa.array(words))
    assert (
        fast_encoder.accepts(pa.array(words)).all()
        and not fast_encoder.accepts(pa.array(["  a", "a×b", "a\n", "it's"])).any()
    )
    assert [[*ids[start:end], 1] for start, end in pairwise(offsets)] == [
        reference_token_ids(PACKING_TOKENIZER, w) for w in words
    ]
    tokenizer_config["model"]["merges"].reverse()
    assert PlainWords.like(Tokenizer.from_str(json.dumps(tokenizer_config))) is None
    assert PlainWords.like(Tokenizer.from_file(tokenizer_path(FILE_TOKENIZER))) is None


def test_encoder_falls_back_to_whole_texts_when_splitting_is_unsupported():
    tokenizer_config = json.loads(Path(tokenizer_path(PACKING_TOKENIZER)).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = CachingEncoder(json.dumps(tokenizer_config))
    tokenizer = Tokenizer.from_str(json.dumps(tokenizer_config))
    assert not encoder.cuts_texts
    assert encode_texts(encoder, TEXTS[:300]) == [
        [*tokenizer.encode(text).ids, 1] for text in TEXTS[:300]
    ]


def test_simple8b_round_trips_all_selectors_and_decodes_arbitrary_ranges():
    rng = np.random.default_rng(0)
    runs = [
        rng.integers(1 << bits, size=rng.integers(1, 700))
        for bits in [0, 0, 0, *range(33)] * 3
    ]
    boundary_values = [
        (1 << bits) + offset for bits in range(2, 32) for offset in (-2, -1, 0)
    ]
    ids = np.concatenate([*runs, boundary_values, [0xFFFFFFFF], [0] * 130, [5]]).astype(
        np.uint32
    )
    packed = simple8b.encode(ids)
    assert set(packed.words >> 60) == set(range(16)) and len(packed.escapes)
    assert (simple8b.decode(packed) == ids).all()
    for start, end in np.sort(rng.integers(len(ids), size=(50, 2))):
        assert simple8b.decode(packed, start, end).tolist() == ids[start:end].tolist()


@pytest.mark.parametrize("n_ids", [0, 1, 1023, 1024, 1025, 2048])
@pytest.mark.parametrize("limit", [1, 300, 50_000])
def test_simple8b_round_trips_at_block_boundaries(n_ids, limit):
    ids = np.random.default_rng(n_ids).integers(limit, size=n_ids).astype(np.uint32)
    assert simple8b.decode(simple8b.encode(ids)).tolist() == ids.tolist()


def test_simple8b_escapes_outlier_instead_of_increasing_bit_width():
    packed = simple8b.encode(
        np.array([200, 201, 202, 40_000, 203, 204, 205], np.uint32)
    )
    assert packed.words.tolist() == [
        0x90_CD_CC_CB_FF_CA_C9_C8
    ] and packed.escapes.tolist() == [40_000]


def test_unpack_frame_rejects_corrupt_frames():
    frame = pack_frame(pa.array([7]), np.arange(50, dtype=np.uint32), np.array([0, 50]))
    # Simulate corruption: a truncated frame, an overwritten byte and an empty frame.
    for corrupt_frame in (frame[:-9], frame[:60] + b"\xff" + frame[61:], b""):
        with pytest.raises(ValueError, match="damaged"):
            unpack_frame(corrupt_frame)


def test_edge_case_rows_round_trip_in_order_across_multiple_frames(spark, tmp_path):
    rows = [
        *((70 - n, prose(n, 7 * n)) for n in range(100)),
        (200, prose(1, 100_000)),
        *make_edge_case_rows("Twice é"),
    ]
    output_path = str(tmp_path / "the corpus")
    tokenizer_file = tokenizer_path(FILE_TOKENIZER)
    write_token_files(
        create_documents_df(spark, rows),
        output_path,
        tokenizer_file,
        1,
        frame_text_bytes=4000,
    )
    tokens_df = read_token_files(spark, output_path)
    assert_rows_equal(
        tokens_df.select("doc_id", "token_ids"),
        [
            (doc_id, token_ids_to_bytes(reference_token_ids(FILE_TOKENIZER, text)))
            for doc_id, text in rows
        ],
    )
    starts, lengths, doc_ids = zip(
        *collect_sorted_rows(tokens_df, "start", "n_tokens", "doc_id")
    )
    assert starts == tuple(accumulate(lengths[:-1], initial=0))
    assert list(doc_ids) == [None] * 3 + sorted(doc_ids[3:])
    assert len(list(Path(output_path).glob("part-*.s8b"))) > 1
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, rows), output_path, tokenizer_file, 1
        )


def test_handles_empty_input(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []), str(tmp_path), tokenizer_path(FILE_TOKENIZER), 1
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_round_trip_matches_reference_tokenizer_on_sample_data(spark):
    token_ids_by_doc = {
        doc_id: reference_token_ids(FILE_TOKENIZER, text)
        for doc_id, text in sorted(read_sample_rows("documents", "doc_id", "text"))
    }
    starts = accumulate(map(len, token_ids_by_doc.values()), initial=0)
    expected = [
        (
            doc_id,
            start,
            len(token_ids_by_doc[doc_id]),
            token_ids_crc32(token_ids_by_doc[doc_id]),
        )
        for doc_id, start in zip(token_ids_by_doc, starts)
    ]
    assert_rows_equal(
        token_file_round_trip(spark, get_sample_data_dir("sf0.01")), expected
    )
