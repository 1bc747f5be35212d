"""Row-level cleaning operators and the recipe runner.

A recipe is an ordered list of plain steps applied with ``DataFrame.transform``:

* ``("add_column", name, expression, index)``: inserts a computed column at a
  0-based position; ``expression`` is a Spark SQL string or a Column;
* ``("drop_column", name)``;
* ``("mass_edit", column, edits)``: ``edits`` is one step's effective edits
  (see ``roadworthy.operators.edits.step_edits``);
* ``("remove_blank_rows", column)``: removes rows whose cell is NULL or ''.

Every step is narrow (the edit joins are broadcast lookups), so a whole
recipe runs in one stage with no shuffle, and Catalyst removes a column that a
later step drops before anything reads it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadworthy.functions.text import is_blank, strip_whitespace
from roadworthy.operators.edits import mass_edit


def add_column(df: DataFrame, name: str, expr: str | Column, index: int | None = None) -> DataFrame:
    """Inserts ``expr`` as ``name`` at 0-based ``index`` (end when None)."""
    value = F.expr(expr) if isinstance(expr, str) else expr
    cols = [F.col(c) for c in df.columns if c != name]
    pos = len(cols) if index is None else max(0, min(index, len(cols)))
    cols.insert(pos, value.alias(name))
    return df.select(*cols)


def drop_column(df: DataFrame, name: str) -> DataFrame:
    return df.drop(name)


def remove_blank_rows(df: DataFrame, column: str) -> DataFrame:
    """Keeps rows whose ``column`` is neither NULL nor ''; spaces and 'NA' stay."""
    return df.where(~is_blank(column))


def project(df: DataFrame, columns: Sequence[str] | dict[str, str]) -> DataFrame:
    """Selects and orders columns; a dict maps old names to new ones."""
    if isinstance(columns, dict):
        return df.select([F.col(k).alias(v) for k, v in columns.items()])
    return df.select(*columns)


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values of ``columns``; NULLs compare equal. Partial aggregation runs map-side."""
    return df.select(*columns).distinct()


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drops rows with a NULL in any of ``columns``."""
    return df.dropna(subset=list(columns))


def apply_recipe(df: DataFrame, steps: Sequence[tuple]) -> DataFrame:
    """Runs the recipe steps in order."""
    for step in steps:
        kind, *args = step
        if kind == "add_column":
            df = add_column(df, *args)
        elif kind == "drop_column":
            df = drop_column(df, *args)
        elif kind == "mass_edit":
            column, edits = args
            df = mass_edit(df, column, edits)
        elif kind == "remove_blank_rows":
            df = remove_blank_rows(df, *args)
        else:
            raise ValueError(f"unknown recipe step {kind!r}")
    return df


def explode_codes(
    df: DataFrame,
    column: str,
    keep: Sequence[str],
    sep: str = ";",
    pos_col: str = "pos",
    code_col: str = "fault_code",
) -> DataFrame:
    """One row per piece of a ``sep``-joined list, white space stripped.

    Empty pieces are kept (a trailing separator gives a last '' code) and the
    1-based list position is kept in ``pos_col``. NULL lists give no rows.
    ``sep`` is a literal string.
    """
    pieces = F.split(F.col(column), re.escape(sep), -1)
    exploded = df.select(*keep, F.posexplode(pieces).alias("_pos", "_piece"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias(pos_col),
        strip_whitespace("_piece").alias(code_col),
    )
