"""Mass edits: whole-cell replacement of spelling variants by canonical values.

An edit list is a table ``(edit_id, step, column_name, from_value, to_value)``.
Within one step a cell whose whole text equals a ``from_value`` becomes its
``to_value``, at most once; when a step lists a ``from_value`` twice the
smallest ``edit_id`` wins. NULL and '' cells are never edited.

Applying a step is a left join of the rows with the step's edits on the cell
value. The edit list is a hand-made table that does not grow with the data;
the planner broadcasts it by its file size (or AQE does so at run time), so
the join is a map-side hash lookup with no shuffle of the rows, and a hot
value costs nothing extra. Were an edit list ever too large to broadcast, the
same plan runs as a shuffle join whose hot keys AQE's skew handling splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def step_edits(edits: DataFrame, step: int, column: str) -> DataFrame:
    """The effective edits of one step: one row per from_value, smallest edit_id winning."""
    return (
        edits.where((F.col("step") == step) & (F.col("column_name") == column) & (F.col("from_value") != ""))
        .groupBy("from_value")
        .agg(
            F.min("edit_id").alias("edit_id"),
            F.min_by("to_value", "edit_id").alias("to_value"),
        )
    )


def mass_edit(df: DataFrame, column: str, edits: DataFrame, out_col: str | None = None) -> DataFrame:
    """Replaces whole-cell matches of ``column`` using one step's effective edits.

    ``edits`` has ``from_value`` and ``to_value`` and one row per ``from_value``
    (see ``step_edits``). The result replaces ``column`` in place, or is added
    as ``out_col``. Values matching no edit stay byte for byte.
    """
    target = out_col or column
    e = edits.select(F.col("from_value").alias("_from"), F.col("to_value").alias("_to"))
    joined = df.join(e, df[column] == e["_from"], "left")
    edited = F.when(F.col("_from").isNotNull(), F.col("_to")).otherwise(F.col(column))
    if target in df.columns:
        cols = [edited.alias(c) if c == target else F.col(c) for c in df.columns]
    else:
        cols = [F.col(c) for c in df.columns] + [edited.alias(target)]
    return joined.select(*cols)


def apply_steps(df: DataFrame, edits: DataFrame, steps: list[tuple[int, str]]) -> DataFrame:
    """Applies edit steps in order, each ``(step, column)``."""
    for step, column in steps:
        df = mass_edit(df, column, step_edits(edits, step, column))
    return df
