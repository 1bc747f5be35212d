"""Text cell expressions: blanks, missing-value tokens, digit checks and keys.

Every function returns a Spark ``Column`` built from built-in SQL functions, so
it runs inside whole-stage codegen with no Python in the row path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that the typed readers treat as missing.
DEFAULT_NULL_TOKENS = ("", "NA")

# Whole-cell match of one or more ASCII digits. \A and \z anchor the whole
# text: "$" would also match before a trailing newline.
ASCII_DIGITS = r"\A[0-9]+\z"

# Leading or trailing white space of any kind, Unicode spaces included.
EDGE_WHITESPACE = r"(?U)\A\s+|\s+\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for NULL or the empty string; spaces and 'NA' are not blank."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def null_tokens(c: str | Column, tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> Column:
    """NULL when the whole cell equals one of ``tokens``, else the cell."""
    c = col_of(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def is_ascii_digits(c: str | Column) -> Column:
    return col_of(c).rlike(ASCII_DIGITS)


def digits_to_long(c: str | Column) -> Column:
    """The number when the text is ASCII digits only and fits a bigint, else NULL."""
    c = col_of(c)
    return F.when(is_ascii_digits(c), c.try_cast("bigint"))


def digits_to_int(c: str | Column) -> Column:
    """The number when the text is ASCII digits only and fits an int, else NULL."""
    c = col_of(c)
    return F.when(is_ascii_digits(c), c.try_cast("int"))


def strip_whitespace(c: str | Column) -> Column:
    """Strips white space of any kind from both ends (``trim`` only strips spaces)."""
    return F.regexp_replace(col_of(c), EDGE_WHITESPACE, "")


def concat_key(*cols: str | Column, sep: str = "|") -> Column:
    """Joins the parts with ``sep``; NULL when any part is NULL ('' is ordinary text).

    ``concat_ws`` would skip NULL parts, which is not wanted for a key.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(col_of(c))
    return F.concat(*parts)
