"""Column expressions for finding, formatting and masking regex matches.

Offsets are zero-based code point positions with exclusive ends. All expressions are row-level, need no shuffle and
run in near-linear time in the text length, regardless of the number of matches.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
_UTF32_BOM = b"\x00\x00\xfe\xff"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it at each use in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of non-negative integers with a Hillis-Steele scan, doubling the stride each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    return bind_once(
        values,
        lambda items: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int")),
            items,
            scan_step,
        ),
    )


def find_matches(text: Column, regex: str) -> Column:
    """Return the leftmost non-overlapping matches of ``regex``, which must not match the empty string.

    Each match has ``start``, ``end``, ``text`` and ``context``. The context is up to ``CONTEXT_CHARS`` characters on
    each side, truncated at adjacent matches.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            context_parts = F.right(gaps[i], F.lit(CONTEXT_CHARS)), F.left(
                gaps[i + 1], F.lit(CONTEXT_CHARS)
            )
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("text"),
                F.concat_ws(" ", *context_parts).alias("context"),
            )

        end_deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(_prefix_scan(end_deltas, operator.add), build_match)

    def locate_if_nonempty(matches: Column) -> Column:
        spans = bind_once(
            F.split(text, regex), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(regex), 0), locate_if_nonempty)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``<KIND>``. ``spans`` must be sorted by start.

    Overlapping spans are merged and use the first span's mask.
    """

    def apply_masks(spans: Column, utf32_text: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so offsets can be computed directly; UTF-8 would need a scan from the start.
            return F.decode(
                F.concat(
                    F.lit(_UTF32_BOM),
                    F.substring(utf32_text, start * 4 + 1, (end - start) * 4),
                ),
                "UTF-32",
            )

        def build_masked_chunk(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            mask = F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))
            return F.when(
                span.start >= prev_end, F.concat(slice_text(prev_end, span.start), mask)
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, build_masked_chunk), ""), suffix
        )

    def mask_if_nonempty(spans: Column) -> Column:
        ends = _prefix_scan(F.transform(spans, lambda span: span.end), F.greatest)
        masked = bind_once(
            F.encode(text, "UTF-32"),
            lambda utf32_text: bind_once(
                ends, lambda max_ends: apply_masks(spans, utf32_text, max_ends)
            ),
        )
        return F.when(F.size(spans) > 0, masked).otherwise(text)

    return bind_once(spans, mask_if_nonempty)
