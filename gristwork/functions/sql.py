"""Safe pieces of SQL text.

An expression repeated over dozens of columns is built much faster as text than call by call.
"""

from __future__ import annotations

import math
import numbers
import re
from typing import Any


def quoted(name: str) -> str:
    """A column name as an identifier, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Any) -> str:
    """A null, boolean, number, text or nested sequence of these as a SQL constant."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, numbers.Integral):
        return f"({value}L)"
    if isinstance(value, numbers.Number):
        return (
            f"({float(value)!r}D)"
            if math.isfinite(value)
            else f"DOUBLE('{float(value)}')"
        )
    if isinstance(value, str):
        # The brace is escaped so that "${...}" is not taken for a variable.
        return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"
    return f"array({', '.join(map(literal, value))})"
