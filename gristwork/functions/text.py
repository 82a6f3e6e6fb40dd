"""Cleaning and testing of free text."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    lower,
    regexp_replace,
    translate,
    try_element_at,
    upper,
    when,
)

from gristwork.functions.sql import literal

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The category that source systems write where they have no value.
UNKNOWN = "UNKNOWN"
# English and Portuguese words that set a flag.
TRUTHY_STRINGS = ("true", "verdadeiro", "sim", "yes", "y")

_BASE_LETTERS = {
    letter: base
    for letter in map(chr, (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def strip_whitespace(text: Column | str) -> Column:
    """The text without outer white space of any kind; ``trim`` removes only blanks."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def strip_accents(text: Column | str) -> Column:
    """The text with Latin letters reduced to their base letter."""
    plain = translate(text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values()))
    return regexp_replace(plain, r"\p{M}", "")


def is_unknown(text: Column | str) -> Column:
    """Whether the text is the missing-value marker, in any case and padding."""
    return upper(strip_whitespace(text)) == UNKNOWN


def text_flag(text: Column | str) -> Column:
    """1 for a yes-word or a non-zero integer; 0 for anything else, null included."""
    pattern = rf"\A({'|'.join(TRUTHY_STRINGS)}|[+-]?0*[1-9][0-9]*)\z"
    return (
        when(lower(strip_accents(strip_whitespace(text))).rlike(pattern), 1)
        .otherwise(0)
        .cast("long")
    )


def number_flag(number: Column) -> Column:
    """1 for true or a number whose whole part is not zero; 0 for anything else, null included."""
    return when(F.abs(number.cast("double")) >= 1, 1).otherwise(0).cast("long")


def lookup_code(text: Column | str, codes: Mapping[str, float]) -> Column:
    """The code listed for the exact text; null where none is."""
    if not codes:
        return lit(None).cast("double")
    table = expr(
        f"map_from_arrays({literal(codes.keys())}, {literal(map(float, codes.values()))})"
    )
    return try_element_at(table, text)
