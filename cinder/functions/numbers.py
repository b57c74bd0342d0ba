"""Reading numbers out of text columns without raising on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# Optional sign followed by ASCII digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1

# Leading or trailing white space.
EDGE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def _col(c: str | Column) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def strip_space(col: str | Column) -> Column:
    """Remove white space (not only spaces) at both ends."""
    return F.regexp_replace(_col(col), EDGE_SPACE, "")


def decimal_number(col: str | Column, strip: bool = True) -> Column:
    """The value of decimal text as a double; null for anything that is not a number.

    ``'35'``, ``' 35'``, ``'35.0'`` and ``'-1'`` read as numbers; ``'n/a'``, ``''``,
    ``'NaN'`` and ``'1e3'`` do not.
    """
    text = strip_space(col) if strip else _col(col)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def int32_token(col: str | Column) -> Column:
    """The value of an integer token in the 32-bit signed range, else null.

    Accepts an optional ``+`` or ``-`` and leading zeros; rejects fractions,
    letters, non-ASCII digits and values outside the range.
    """
    token = _col(col)
    value = F.when(token.rlike(INTEGER_TEXT), token.try_cast("bigint"))
    return F.when(value.between(INT32_MIN, INT32_MAX), value)


def decimal_number_sql(col: str) -> str:
    """The ``decimal_number`` rule as DuckDB SQL text, for reference queries."""
    stripped = f"regexp_replace({col}, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')"
    return (f"(CASE WHEN regexp_matches({stripped}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') "
            f"THEN TRY_CAST({stripped} AS DOUBLE) END)")
