"""Inspection date parsing.

Dates arrive as text, normally ``YYYY-MM-DD`` and sometimes ``DD.MM.YYYY``.
Only real calendar dates in one of the two layouts parse; everything else is
NULL. The layout is checked with an anchored pattern first, because the
datetime parser alone would accept one-digit months and days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadworthy.functions.text import col_of

ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DOTTED_DATE = r"\A[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"


def parse_inspection_date(c: str | Column) -> Column:
    """DATE for a real date written YYYY-MM-DD or DD.MM.YYYY, else NULL."""
    c = col_of(c)
    return (
        F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(DOTTED_DATE), F.try_to_date(c, "dd.MM.yyyy"))
    )


def month_text(d: str | Column) -> Column:
    """YYYY-MM of a DATE column (NULL stays NULL)."""
    return F.date_format(col_of(d), "yyyy-MM")


def month_index(month: str | Column) -> Column:
    """Whole months since year 0 for a YYYY-MM text, for month arithmetic."""
    m = col_of(month)
    return F.substring(m, 1, 4).try_cast("int") * 12 + F.substring(m, 6, 2).try_cast("int")
