"""Detect and mask PII in text: regexes find candidate spans, validators check them and context keywords adjust scores.

Everything is a row-level column expression, so there is no shuffle and no Python runs on the executors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.checksums import (
    extract_digits,
    passes_luhn,
    passes_mod97,
    passes_routing_check,
)
from tillcast.llm.corpus import null_to_empty
from tillcast.llm.spans import bind_once, find_matches, mask_spans

CONTEXT_WEIGHT = 0.3


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    A ``regex`` match that passes the ``confirms`` validator gets the base ``score``. A nearby ``supporting`` keyword
    adds ``CONTEXT_WEIGHT`` and an ``opposing`` keyword subtracts it. A ``mandatory`` kind is reported at any score.
    ``needs`` is a character class used as a prefilter: texts that do not match it are skipped.
    """

    kind: str
    regex: str
    score: float
    supporting: Sequence[str]
    opposing: Sequence[str] = (
        "order",
        "invoice",
        "isbn",
        "serial",
        "tracking",
        "version",
    )
    confirms: Callable[[Column], Column] | None = None
    mandatory: bool = False
    needs: str = "[0-9]"


def _is_ipv4_address(text: Column) -> Column:
    return F.forall(
        F.split(text, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_card_number(text: Column) -> Column:
    return bind_once(
        extract_digits(text),
        lambda digits: F.length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_phone_number(text: Column) -> Column:
    return F.length(extract_digits(text)).between(9, 15)


def _is_valid_ssn(text: Column) -> Column:
    return ~text.rlike("^(?:000|666|9)|-00-|0000$")


_PHONE_KEYWORDS = ("phone", "telephone", "tel", "call", "mobile", "fax")
_BANK_KEYWORDS = ("iban", "routing", "aba", "account", "bank", "transfer")

# Possessive quantifiers and lookbehinds keep Java regex matching linear and avoid stack overflows on very long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.7,
        supporting=("email", "mail", "contact", "write"),
        opposing=("example", "sample"),
        mandatory=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=0.6,
        supporting=("ip", "address", "host", "server", "client"),
        confirms=_is_ipv4_address,
        mandatory=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.7,
        supporting=("card", "credit", "debit", "visa", "mastercard", "payment"),
        confirms=_is_card_number,
        mandatory=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.6,
        supporting=_PHONE_KEYWORDS,
        confirms=_is_phone_number,
        mandatory=True,
    ),
    Recognizer(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        score=0.8,
        supporting=_BANK_KEYWORDS,
        opposing=("example", "sample"),
        confirms=passes_mod97,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.4,
        supporting=("ssn", "social security", "taxpayer"),
        confirms=_is_valid_ssn,
    ),
    Recognizer(
        "routing",
        r"(?<!\w)[0-9]{9}(?!\w)",
        score=0.3,
        supporting=_BANK_KEYWORDS,
        confirms=passes_routing_check,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        score=0.3,
        supporting=_PHONE_KEYWORDS,
    ),
)


def _contains_keyword(context: Column, keywords: Sequence[str]) -> Column:
    return (
        context.rlike(rf"(?i)\b(?:{'|'.join(keywords)})\b").cast("int")
        if keywords
        else F.lit(0)
    )


def _apply_recognizer(
    text: Column, recognizer: Recognizer, rank: int, min_score: float
) -> Column:
    def score_match(match: Column) -> Column:
        adjustment = _contains_keyword(
            match.context, recognizer.supporting
        ) - _contains_keyword(match.context, recognizer.opposing)
        score = F.round(
            F.greatest(
                F.lit(0.0),
                F.least(F.lit(1.0), recognizer.score + CONTEXT_WEIGHT * adjustment),
            ),
            6,
        )
        return F.struct(
            match.start.alias("start"),
            F.lit(rank).alias("rank"),
            match.end.alias("end"),
            F.lit(recognizer.kind).alias("kind"),
            score.alias("score"),
        )

    matches = find_matches(text, recognizer.regex)
    if recognizer.confirms:
        matches = F.filter(matches, lambda match: recognizer.confirms(match.text))
    spans = F.transform(matches, score_match)
    return (
        spans
        if recognizer.mandatory
        else F.filter(spans, lambda span: span.score >= min_score)
    )


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return the PII spans (``start``, ``end``, ``kind``, ``score``) in a text, sorted by start and recognizer ``rank``."""
    prefilters = sorted({recognizer.needs for recognizer in recognizers})

    def run_recognizers(prefilter_hits: Column) -> Column:
        spans_by_kind = (
            F.when(
                prefilter_hits[prefilters.index(recognizer.needs)],
                _apply_recognizer(text, recognizer, rank, min_score),
            )
            for rank, recognizer in enumerate(recognizers)
        )
        return F.sort_array(
            F.concat(*(spans.otherwise(F.array()) for spans in spans_by_kind))
        )

    return bind_once(F.array(*map(text.rlike, prefilters)), run_recognizers)


def find_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` found in its full ``text``.

    Null or empty text has no spans. There is one output row per input row, even for null or duplicate ids, so empty
    input gives empty output. Spans of different kinds may overlap; ties on start are broken by recognizer order.
    Other columns are ignored.
    """
    return documents.select(
        "doc_id",
        detect_pii_spans(null_to_empty("text"), recognizers, min_score).alias("spans"),
    )


def mask_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    length_column: str | None = None,
) -> DataFrame:
    """Replace PII spans in ``text`` with masks such as ``<EMAIL>`` and ``<CARD>``, keeping all rows and columns.

    Rows without spans, including those with null or empty text, are unchanged. Overlapping spans get the first
    span's mask. If ``length_column`` exists, it is updated to the new length in code points for modified rows.
    """
    # A name longer than every existing column name cannot collide with one.
    masked_column = "_" * (1 + max(map(len, documents.columns)))
    spans = detect_pii_spans(null_to_empty("text"), recognizers, min_score)
    masked_df = documents.withColumn(
        masked_column, mask_spans(F.col("text").cast("string"), spans)
    )
    updates = {"text": masked_df[masked_column]}
    if length_column in documents.columns:
        is_changed = masked_df[masked_column] != masked_df["text"]
        updates[length_column] = F.when(
            is_changed, F.length(masked_df[masked_column])
        ).otherwise(masked_df[length_column])
    return masked_df.withColumns(updates).drop(masked_column)
