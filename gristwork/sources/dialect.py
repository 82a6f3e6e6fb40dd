"""Spark expressions for parsing and formatting CSV records."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    nvl,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


@dataclass(frozen=True)
class Dialect:
    """The field separator and decimal mark of a CSV file."""

    separator: str = ","
    decimal_mark: str = "."

    def __post_init__(self) -> None:
        for char in (self.separator, self.decimal_mark):
            if len(char) != 1 or char in '"\r\n':
                raise ValueError(
                    f"A separator or decimal mark is one character, and no quote or line break: {char!r}"
                )

    def split(self, line: Column) -> Column:
        """Split a line into unquoted fields, or return null if it has an unterminated quote."""

        def unquote(field: Column) -> Column:
            content = regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1")
            return when(
                field.startswith('"'), replace(content, lit('""'), lit('"'))
            ).otherwise(field)

        terminated_line = concat(line, lit(self.separator))
        fields = regexp_extract_all(
            terminated_line, lit(rf"\G({self._field}){self._separator}"), 1
        )
        fast_path = when(~line.contains('"'), F.split(line, re.escape(self.separator)))
        return fast_path.when(~self.is_open(line), transform(fields, unquote))

    def is_open(self, line: Column) -> Column:
        """Return whether ``line`` ends inside a quoted field, assuming it begins at the start of a record."""
        terminated_line = concat(line, lit(self.separator))
        return line.contains('"') & ~terminated_line.rlike(
            rf"\A(?:{self._field}{self._separator})*+\z"
        )

    def joined(self, values: Iterable[Column]) -> Column:
        """Join strings into a record, quoting only those with a separator, quote or line break. Nulls become empty."""

        def format_field(value: Column) -> Column:
            quoted_value = concat(
                lit('"'), replace(value, lit('"'), lit('""')), lit('"')
            )
            return when(
                value.rlike(rf'[{self._separator}"\r\n]'), quoted_value
            ).otherwise(nvl(value, lit("")))

        return concat_ws(self.separator, *map(format_field, values))

    @property
    def _separator(self) -> str:
        return rf"\x{{{ord(self.separator):x}}}"

    @property
    def _field(self) -> str:
        return rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{self._separator}]*+'
