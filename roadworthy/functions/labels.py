"""Verdict flags and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadworthy.functions.text import col_of

# The verdict text that means the vehicle passed.
PASS_VALUE = "KORRAS"


def fail_flag(verdict: str | Column, pass_value: str = PASS_VALUE) -> Column:
    """True unless the verdict is exactly the pass value; NULL for a NULL verdict.

    Near-misses such as 'korras' or ' KORRAS' count as failures.
    """
    return col_of(verdict) != F.lit(pass_value)


def percent_label(c: str | Column, decimals: int = 1) -> Column:
    """0.123 -> '12.3%'; rounds half to even, NULL stays NULL.

    ``format_string`` alone rounds half up, so the value is rounded first.
    """
    c = col_of(c)
    return F.when(
        c.isNotNull(),
        F.format_string(f"%.{decimals}f%%", F.bround(c * F.lit(100.0), decimals)),
    )


def rank_tag(prefix: str, c: str | Column) -> Column:
    """'T' and 3 -> 'T3'."""
    return F.concat(F.lit(prefix), col_of(c).cast("string"))
