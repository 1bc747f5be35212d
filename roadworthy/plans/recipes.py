"""Cleaning recipes kept as files.

A recipe is a JSON file with one step to a line, in any order:

    {"step": 1, "operation": "column-addition", "column_name": "make_model", "expression": "make || '|' || model"}
    {"step": 2, "operation": "mass-edit", "column_name": "make", "edits": [{"from_value": "Volvoo", "to_value": "Volvo"}]}
    {"step": 3, "operation": "column-removal", "column_name": "make_model"}
    {"step": 4, "operation": "row-removal", "column_name": "model"}

Expressions are Spark SQL. An edit replaces cells whose whole text equals ``from_value``; if a step
lists a text twice, the first edit holds. Row removal drops rows where the column is NULL or ''.

Steps run as one narrow plan. What each step does is counted while the rows are written, so
the report takes no further pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadworthy.operators.cleaning import add_column, drop_column, remove_blank_rows
from roadworthy.operators.edits import mass_edit, step_edits
from roadworthy.session import work_dir
from roadworthy.sources.tables import write_table

RECIPE_SCHEMA = (
    "step int, operation string, column_name string, expression string, "
    "edits array<struct<from_value: string, to_value: string>>"
)
REPORT_SCHEMA = "step int, operation string, column_name string, cells_changed bigint, rows_removed bigint, rows_left bigint"
BEFORE = "_before_edit"


def edits_of(recipe: DataFrame) -> DataFrame:
    """The recipe's edits as an edit list; within a step they are numbered as they are listed."""
    listed = recipe.select("step", "column_name", F.posexplode("edits").alias("edit_id", "_edit"))
    return listed.select("edit_id", "step", "column_name", "_edit.from_value", "_edit.to_value")


def apply_stored_recipe(spark: SparkSession, rows: DataFrame, recipe_path: str, out: str | None = None) -> DataFrame:
    """Runs the recipe file over ``rows`` and writes the result to ``out``, a new folder.

    Returns one row per step: step, operation, column_name, cells_changed (cells whose text a mass edit changed),
    rows_removed and rows_left.
    """
    recipe = spark.read.schema(RECIPE_SCHEMA).option("mode", "FAILFAST").json(recipe_path)
    edits = edits_of(recipe)
    steps = recipe.drop("edits").orderBy("step").collect()
    start = Observation()
    df = rows.observe(start, F.count(F.lit(1)).alias("rows"))
    seen = []
    for step in steps:
        changed = F.lit(0).cast("bigint")
        if step.operation == "column-addition":
            df = add_column(df, step.column_name, step.expression)
        elif step.operation == "column-removal":
            df = drop_column(df, step.column_name)
        elif step.operation == "row-removal":
            df = remove_blank_rows(df, step.column_name)
        elif step.operation == "mass-edit":
            df = df.withColumn(BEFORE, F.col(step.column_name))
            df = mass_edit(df, step.column_name, step_edits(edits, step.step, step.column_name))
            changed = F.count_if(~F.col(BEFORE).eqNullSafe(F.col(step.column_name)))
        else:
            raise ValueError(f"step {step.step} has the unknown operation {step.operation!r}")
        seen.append(Observation())
        df = df.observe(seen[-1], F.count(F.lit(1)).alias("rows"), F.coalesce(changed, F.lit(0)).alias("changed")).drop(BEFORE)
    write_table(df, out or work_dir(spark, "tables", "recipe", fresh=True), "errorifexists")

    report, left = [], start.get["rows"]
    for step, found in zip(steps, seen):
        counts = found.get
        report.append((step.step, step.operation, step.column_name, counts["changed"], left - counts["rows"], counts["rows"]))
        left = counts["rows"]
    return spark.createDataFrame(report, REPORT_SCHEMA)
