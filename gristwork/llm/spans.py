"""Column expressions that find and replace text spans in near-linear time.

Positions are zero-based code point offsets, and ends are exclusive.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so that lambdas do not re-evaluate it for each element."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array of non-negative numbers, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of the leftmost non-overlapping matches, which must not be empty."""

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = when(
            size(matches) > 0, prefix_scan(end_deltas, lambda left, right: left + right)
        ).otherwise(array())
        return zip_with(matches, ends, build_span)

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def to_fixed_width(text: Column) -> Column:
    """Encode the text as UTF-32, so that ``slice_fixed_width`` can index into it without scanning from the start."""
    return encode(make_valid_utf8(text), "UTF-32")


def slice_fixed_width(encoded: Column, start: Column, end: Column) -> Column:
    """Return a substring of a text encoded by ``to_fixed_width``; empty if ``end`` is before ``start``."""
    byte_slice = substring(encoded, 4 * start + 1, 4 * greatest(end - start, lit(0)))
    return decode(concat(lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")


def running_max_ends(spans: Column) -> Column:
    """For spans sorted by start, return the maximum end preceding each span, followed by the overall maximum."""
    return concat(array(lit(0)), prefix_scan(spans["end"], greatest))


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Spans must be sorted by start; overlaps are replaced only once."""

    def rebuild_text(encoded: Column, max_ends: Column) -> Column:
        def render_span(span: Column, i: Column) -> Column:
            preceding_text = slice_fixed_width(encoded, max_ends[i], span["start"])
            return when(
                span["end"] > max_ends[i], concat(preceding_text, span["replacement"])
            )

        trailing_text = slice_fixed_width(
            encoded, element_at(max_ends, -1), length(encoded)
        )
        return concat(array_join(transform(spans, render_span), ""), trailing_text)

    replaced = let(
        to_fixed_width(text),
        lambda encoded: let(
            running_max_ends(spans), lambda max_ends: rebuild_text(encoded, max_ends)
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
