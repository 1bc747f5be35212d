"""Cleaning jobs: the recipe and its single steps, raw-row checks, de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.functions.dates import parse_inspection_date
from roadworthy.functions.text import concat_key, is_ascii_digits, is_blank
from roadworthy.operators.cleaning import remove_blank_rows as drop_blank
from roadworthy.operators.edits import mass_edit, step_edits
from roadworthy.plans.inputs import edit_list, raw_rows
from roadworthy.plans.inputs import clean as clean_frame
from roadworthy.plans.sql import CLEANED_ROWS_CTE, date_sql
from roadworthy.schema import RAW_COLUMNS
from roadworthy.session import work_dir
from roadworthy.sources.tables import write_table


def _write_and_read(spark: SparkSession, df: DataFrame, out: str) -> DataFrame:
    write_table(df, out)
    return spark.read.parquet(out)


def clean_inspections(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Cleans every raw row with the edit list and writes the cleaned table.

    make gets the step-2 then step-3 edits, model the step-5 edits; make_model
    is added; rows with a blank model, then a blank body type, are removed.
    Returns the written table.
    """
    out = out or work_dir(spark, "tables", "cleaned", fresh=True)
    return _write_and_read(spark, clean_frame(raw_rows(spark, folder), edit_list(spark, folder)), out)


def apply_make_edits(spark: SparkSession, folder: str) -> DataFrame:
    """make_raw and the make after the step-2 and step-3 edits, per raw row."""
    edits = edit_list(spark, folder)
    df = raw_rows(spark, folder).select("src_file", "line_no", F.col("make").alias("make_raw"))
    df = mass_edit(df, "make_raw", step_edits(edits, 2, "make"), out_col="make")
    return mass_edit(df, "make", step_edits(edits, 3, "make"))


def apply_model_edits(spark: SparkSession, folder: str) -> DataFrame:
    """model_raw and the model after the step-5 edits, per raw row, whatever the make."""
    edits = edit_list(spark, folder)
    df = raw_rows(spark, folder).select("src_file", "line_no", F.col("model").alias("model_raw"))
    return mass_edit(df, "model_raw", step_edits(edits, 5, "model"), out_col="model")


def make_model_key(spark: SparkSession, folder: str) -> DataFrame:
    """The make|model key of every raw row, without edits."""
    return raw_rows(spark, folder).select(
        "src_file", "line_no", "make", "model", concat_key("make", "model").alias("make_model")
    )


def remove_blank_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with a non-blank model and a non-blank body type, unedited."""
    return drop_blank(drop_blank(raw_rows(spark, folder), "model"), "body_type")


def one_copy_each(raw: DataFrame) -> DataFrame:
    """Distinct raw rows. Nearly all come once, so they are shuffled by line before any are compared.

    Combining them where they are read would fill memory with rows that have no copy there.
    """
    return raw.repartition("src_file", "line_no").distinct()


def drop_repeated_deliveries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One copy of each (src_file, line_no) line, written as a table.

    Copies of a line are identical, so any copy is kept; lines entered twice
    under new line numbers are different lines and all stay.
    """
    out = out or work_dir(spark, "tables", "deduplicated", fresh=True)
    return _write_and_read(spark, one_copy_each(raw_rows(spark, folder)), out)


# Quarantine checks: reason -> condition under which a cell fails.
def _checks() -> list[tuple[str, F.Column]]:
    def digits_check(c: str) -> F.Column:
        return ~is_blank(c) & ~is_ascii_digits(c)

    return [
        ("vehicle_id", digits_check("vehicle_id")),
        ("employee_id", digits_check("employee_id")),
        ("first_reg_year", digits_check("first_reg_year")),
        ("inspection_date", ~is_blank("inspection_date") & parse_inspection_date("inspection_date").isNull()),
        ("station_code", is_blank("station_code")),
        ("verdict", is_blank("verdict")),
    ]


def failed_checks(raw: DataFrame) -> DataFrame:
    """One row per raw row and failed check: src_file, line_no, reason, value."""
    items = [
        F.when(cond, F.struct(F.lit(reason).alias("reason"), F.col(reason).alias("value")))
        for reason, cond in _checks()
    ]
    flagged = raw.select("src_file", "line_no", F.filter(F.array(*items), lambda x: x.isNotNull()).alias("_f"))
    return flagged.select("src_file", "line_no", F.explode("_f").alias("_c")).select(
        "src_file", "line_no", "_c.reason", "_c.value"
    )


def passed_checks(raw: DataFrame) -> DataFrame:
    """Raw rows failing no check, unchanged."""
    any_fail = None
    for _, cond in _checks():
        c = F.coalesce(cond, F.lit(False))
        any_fail = c if any_fail is None else any_fail | c
    return raw.where(~any_fail).select(*RAW_COLUMNS)


def validate_raw_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes failed checks to a quarantine table and rows failing none to a valid table.

    ``out`` is the folder of the two tables (``quarantine`` and ``valid``);
    returns the quarantine table.
    """
    out = out or work_dir(spark, "tables", "validation", fresh=True)
    raw = raw_rows(spark, folder)
    write_table(passed_checks(raw), f"{out}/valid")
    return _write_and_read(spark, failed_checks(raw), f"{out}/quarantine")


# ------------------------------------------ SQL stating each result (DuckDB)

CLEAN_INSPECTIONS_SQL = f"WITH {CLEANED_ROWS_CTE} SELECT * FROM cleaned"

APPLY_MAKE_EDITS_SQL = f"""WITH {CLEANED_ROWS_CTE},
m AS (SELECT r.src_file, r.line_no, r.make AS make_raw,
             CASE WHEN e.from_value IS NOT NULL THEN e.to_value ELSE r.make END AS m2
      FROM inspection_rows r LEFT JOIN edits_2 e ON r.make = e.from_value)
SELECT m.src_file, m.line_no, m.make_raw, CASE WHEN e.from_value IS NOT NULL THEN e.to_value ELSE m.m2 END AS make
FROM m LEFT JOIN edits_3 e ON m.m2 = e.from_value"""

APPLY_MODEL_EDITS_SQL = f"""WITH {CLEANED_ROWS_CTE}
SELECT r.src_file, r.line_no, r.model AS model_raw, CASE WHEN e.from_value IS NOT NULL THEN e.to_value ELSE r.model END AS model
FROM inspection_rows r LEFT JOIN edits_5 e ON r.model = e.from_value"""

MAKE_MODEL_KEY_SQL = """SELECT src_file, line_no, make, model, make || '|' || model AS make_model FROM inspection_rows"""

REMOVE_BLANK_ROWS_SQL = """SELECT * FROM inspection_rows
WHERE model IS NOT NULL AND model <> '' AND body_type IS NOT NULL AND body_type <> ''"""

DROP_REPEATED_DELIVERIES_SQL = """SELECT DISTINCT * FROM inspection_rows"""


def _digit_check_sql(c: str) -> str:
    return f"SELECT src_file, line_no, '{c}' AS reason, {c} AS value FROM inspection_rows WHERE {c} <> '' AND NOT regexp_full_match({c}, '[0-9]+')"


VALIDATE_RAW_ROWS_SQL = f"""{_digit_check_sql('vehicle_id')}
UNION ALL {_digit_check_sql('employee_id')}
UNION ALL {_digit_check_sql('first_reg_year')}
UNION ALL SELECT src_file, line_no, 'inspection_date', inspection_date FROM inspection_rows
          WHERE inspection_date <> '' AND {date_sql('inspection_date')} IS NULL
UNION ALL SELECT src_file, line_no, 'station_code', station_code FROM inspection_rows WHERE station_code IS NULL OR station_code = ''
UNION ALL SELECT src_file, line_no, 'verdict', verdict FROM inspection_rows WHERE verdict IS NULL OR verdict = ''"""
