"""Tests for PII detection and masking. All addresses and numbers are synthetic or issuer-published test values."""

import hashlib
import re

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    generate_fuzz_texts,
    make_edge_case_rows,
    read_sample_rows,
)
from tests.support import assert_rows_equal, collect_sorted_rows, get_sample_data_dir
from tillcast.llm.personal_data import find_pii, mask_pii
from tillcast.llm.queries import personal_data_spans
from tillcast.llm.spans import format_spans


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(text):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (regex, is_valid)) in enumerate(REFERENCE_RECOGNIZERS.items())
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    )
    return ",".join(span for *_, span in matches)


def get_formatted_spans(spark, rows):
    pii_df = find_pii(create_documents_df(spark, rows))
    return pii_df.select("doc_id", format_spans(pii_df.spans))


def test_spans_match_reference_regexes_on_fuzzed_text(spark):
    fragments = [
        "a@b.c",
        "_d",
        "@",
        ".",
        "-",
        " ",
        "  ",
        "+",
        "(",
        "é",
        "😀",
        "\n",
        "1.2",
        ".255",
        ".256",
        ".0007",
        "+49 30",
    ]
    texts = generate_fuzz_texts(
        [
            *fragments,
            "4111 1111 1111 1111",
            "378282246310005",
            "12345",
            "10.0.0.1",
            "x",
            "0",
        ],
        1500,
    )
    assert all(
        any(kind in plain_spans(text) for text in texts)
        for kind in REFERENCE_RECOGNIZERS
    )
    assert_rows_equal(
        get_formatted_spans(spark, enumerate(texts)), enumerate(map(plain_spans, texts))
    )


def test_additional_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": "iban:4:31",
        "pay GB83 WEST 1234 5698 7654 32 now": "",
        "SSN: 078-05-1120": "ssn:5:16",
        "part 078-05-1120": "",
        "SSN: 666-05-1120": "",
        "routing 111000025": "routing:8:17",
        "routing 111000026": "",
        "order 111000025 at the bank": "",
        "(202) 555-0143 is my phone": "local_phone:0:14",
        "202 555 0143": "",
        "call +1 (202) 555-0143": "phone:5:22",
    }
    assert_rows_equal(
        get_formatted_spans(spark, enumerate(cases)), enumerate(cases.values())
    )


def test_context_adjusts_score_without_dropping_mandatory_pii_types(spark):
    texts = [
        "at 10.1.2.3",
        "server 10.1.2.3",
        "version 10.1.2.3",
        "server " + "x " * 30 + "10.1.2.3",
    ]
    pii_df = find_pii(create_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(pii_df, "doc_id", "spans.score") == [
        (0, [0.6]),
        (1, [0.9]),
        (2, [0.3]),
        (3, [0.6]),
    ]


def test_handles_edge_case_rows_and_long_repetitive_text(spark):
    repetitive_texts = [
        "a" * 300_000,
        "1 " * 150_000,
        "x@" + "b." * 100_000,
        "+1" + "(" * 300_000,
        "1" * 300_000,
    ]
    repeated_emails = "é a@b.co " * 20_000
    rows = [*make_edge_case_rows("to a@b.co"), (5, repeated_emails)]
    expected = [(doc_id, plain_spans(text)) for doc_id, text in rows]
    expected += enumerate(["", "", "email:0:200001", "", ""])
    assert_rows_equal(
        get_formatted_spans(spark, [*rows, *enumerate(repetitive_texts)]), expected
    )


def test_masking_changes_only_pii_spans(spark):
    cases = {
        "😀 a@b.co, \ufeffthen 10.0.0.1\ufeff!": "😀 <EMAIL>, \ufeffthen <IP>\ufeff!",
        "x@10.0.0.1.org4111111111111111": "<EMAIL>",
        "4111111111111111+4930123456": "<CARD><PHONE>",
        "\ufeffnothing 12 here": "\ufeffnothing 12 here",
        "": "",
        None: None,
    }
    documents_df = create_documents_df(spark, enumerate(cases))
    masked_df = mask_pii(documents_df, length_column="n_chars")
    assert masked_df.dtypes == documents_df.dtypes
    expected_lengths = [
        None if before == after else len(after) for before, after in cases.items()
    ]
    assert collect_sorted_rows(masked_df, "doc_id", "text", "n_chars") == list(
        zip(range(len(cases)), cases.values(), expected_lengths)
    )
    assert set(collect_sorted_rows(masked_df, *CONFLICTING_COLUMNS)) == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }


def test_handles_empty_input(spark):
    assert (
        find_pii(create_documents_df(spark, [])).collect()
        == mask_pii(create_documents_df(spark, [])).collect()
        == []
    )


def test_pii_report_matches_reference_on_sample_data(spark):
    spans_by_doc_id = {
        doc_id: plain_spans(text)
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    }
    expected = [
        (
            doc_id,
            *(spans.count(kind) for kind in REFERENCE_RECOGNIZERS),
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )
        for doc_id, spans in spans_by_doc_id.items()
    ]
    assert_rows_equal(
        personal_data_spans(spark, get_sample_data_dir("sf0.01")).drop("top_score"),
        expected,
    )
