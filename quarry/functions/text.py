"""Parsing of text fields exactly as landed from files and APIs.

All parsers are built-in Spark expressions so they stay inside whole-stage
code generation; none of them raises on bad input (ANSI mode included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole-number text: digits only, no sign.
DIGITS = r"^[0-9]+$"
# An integer with an optional sign.
SIGNED_DIGITS = r"^[+-]?[0-9]+$"
# A decimal number: optional sign, digits with an optional fraction, or a
# bare fraction, then an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Exact type used to add up decimal texts: sums do not depend on the order in
# which partitions are combined, so ties are real ties.  It takes values below
# EXACT_BELOW, so that sums of very many rows still fit.
EXACT_DECIMAL = "decimal(38,9)"
EXACT_BELOW = 1e15


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove U+0020 spaces at both ends; tabs and other blanks stay."""
    return F.btrim(col_of(c), F.lit(" "))


def digits_to_int(c: str | Column) -> Column:
    """Trimmed digit-only text as int, else null (overflow gives null)."""
    t = trim_spaces(c)
    return F.when(t.rlike(DIGITS), t.try_cast("int"))


def signed_to_long(c: str | Column) -> Column:
    """Optional sign and digits as bigint, else null.  Not trimmed."""
    t = col_of(c)
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("bigint"))


def decimal_to_double(c: str | Column, trim: bool = True) -> Column:
    """Decimal text (sign, digits, fraction, exponent) as double, else null."""
    t = trim_spaces(c) if trim else col_of(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def decimal_to_exact(c: str | Column, trim: bool = True) -> Column:
    """Decimal text as an exact decimal, for order-independent sums.

    Null where that type would round the number or cannot hold it.
    """
    t = trim_spaces(c) if trim else col_of(c)
    value, exact = decimal_to_double(c, trim), t.try_cast(EXACT_DECIMAL)
    return F.when((F.abs(value) < EXACT_BELOW) & (exact.cast("double") == value), exact)


def unreadable(raw: str | Column, parsed: Column) -> Column:
    """True when trimmed text is non-empty yet did not parse."""
    t = trim_spaces(raw)
    return t.isNotNull() & (t != F.lit("")) & parsed.isNull()


def null_if_marker(c: str | Column, markers: list[str] | tuple[str, ...]) -> Column:
    """Null when the text equals one of the null markers."""
    col = col_of(c)
    if not markers:
        return col
    return F.when(~col.isin(*markers), col)
