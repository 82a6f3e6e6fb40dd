"""Detect PII using regexes and validators: e-mail addresses, IP addresses, card numbers and phone numbers.

The patterns avoid backtracking and never restart inside a run of characters, so a long run of letters or digits is
matched in linear time without growing the stack.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from gristwork.llm.spans import find_match_spans

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
EMAIL_LOCAL_CHARACTER = "[A-Za-z0-9._%+-]"


@dataclass(frozen=True)
class IdentifierDetector:
    """Detects matches of ``pattern`` that pass ``is_valid``. Texts that fail the cheap ``clue`` prefilter have none."""

    kind: str
    pattern: str
    clue: Callable[[Column], Column]
    is_valid: Callable[[Column], Column] = isnotnull
    # Normalises different spellings of the same entity to one value.
    normal_form: Callable[[Column], Column] = lower

    def spans(self, text: Column, rank: int) -> Column:
        """Return the valid matches in ``text`` as spans that sort by start position, then by ``rank``."""

        def to_span(match: Column) -> Column:
            return make_span(
                match,
                rank,
                self.kind,
                self.normal_form(match["value"]),
                lit(f"[{self.kind.upper()}]"),
            )

        return transform(
            F.filter(
                find_match_spans(text, self.pattern),
                lambda match: self.is_valid(match["value"]),
            ),
            to_span,
        )


def make_span(
    match: Column, rank: int, kind: str, value: Column, replacement: Column
) -> Column:
    """Build a struct describing a span of text and its replacement."""
    fields = {"start": match["start"], "rank": rank, "end": match["end"], "kind": kind}
    fields |= {"value": value, "replacement": replacement}
    return struct(*(lit(field).alias(name) for name, field in fields.items()))


def find_identifier_spans(
    text: Column, detectors: Sequence[IdentifierDetector], first_rank: int = 0
) -> Column:
    """Return the spans found by ``detectors``, sorted by start position, then detector order. Null text has none."""
    span_arrays = (
        when(
            prefilter(text),
            concat(*(detector.spans(text, rank) for rank, detector in group)),
        ).otherwise(array())
        for prefilter, group in groupby(
            enumerate(detectors, first_rank), lambda ranked: ranked[1].clue
        )
    )
    return sort_array(concat(*span_arrays))


def named_entity_detector(names: Iterable[str]) -> IdentifierDetector:
    """Build a case-insensitive, whole-word detector for the given names or phrases, for entities with no pattern."""
    alternation = (
        f"(?iu:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})"
    )
    return IdentifierDetector(
        "entity", f"(?<!{TERM_CHARACTER}){alternation}(?!{TERM_CHARACTER})", isnotnull
    )


def _has_at_sign(text: Column) -> Column:
    return text.contains("@")


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    luhn_sum = aggregate(
        transform(reversed_digits, apply_luhn_weight),
        lit(0),
        lambda acc, digit: acc + digit,
    )
    return when(
        length(_extract_digits(value)).between(14, 19), luhn_sum % 10 == 0
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


IDENTIFIER_DETECTORS = (
    IdentifierDetector(
        "email",
        rf"(?:\G|(?<!{EMAIL_LOCAL_CHARACTER})){EMAIL_LOCAL_CHARACTER}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _has_at_sign,
    ),
    IdentifierDetector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_digit,
        _is_ipv4_address,
    ),
    IdentifierDetector(
        "card", r"[0-9](?:[ -]?[0-9])++", _has_digit, _is_card_number, _extract_digits
    ),
    IdentifierDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _has_digit,
        _is_phone_number,
        _extract_digits,
    ),
)
# Fallbacks for a card or phone number next to other digits, where the patterns above over-match and fail validation.
EMBEDDED_NUMBER_DETECTORS = (
    IdentifierDetector(
        "number",
        r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
        _has_digit,
        _is_card_number,
    ),
    IdentifierDetector(
        "number", r"\+[0-9](?:[ ().-]{0,3}[0-9]){9,14}?(?![0-9])", _has_digit
    ),
)
