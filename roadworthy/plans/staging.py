"""Typed cleaned rows and numbered staging rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.functions.dates import parse_inspection_date
from roadworthy.functions.text import digits_to_int, digits_to_long
from roadworthy.plans.inputs import by_lines, cleaned_rows, number_rows, typed_rows, with_null_tokens
from roadworthy.plans.sql import DATE_SQL, REPORT_ROWS_CTE, STAGING_ROWS_CTE
from roadworthy.session import work_dir
from roadworthy.sources.tables import write_table


def typed_cleaned(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with typed columns.

    '' and 'NA' become NULL; employee_id and vehicle_id become bigint and
    first_reg_year int when the text is ASCII digits only and fits;
    inspection_date becomes a DATE when it is a real date in one of the two
    layouts. Other columns stay text.
    """
    df = with_null_tokens(cleaned)
    typed = {
        "employee_id": digits_to_long("employee_id"),
        "vehicle_id": digits_to_long("vehicle_id"),
        "first_reg_year": digits_to_int("first_reg_year"),
        "inspection_date": parse_inspection_date("inspection_date"),
    }
    return df.select([typed[c].alias(c) if c in typed else F.col(c) for c in df.columns])


def read_typed_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows read into typed columns, one output row per row."""
    return typed_cleaned(cleaned_rows(spark, folder))


READ_TYPED_CLEANED_SQL = f"""WITH {REPORT_ROWS_CTE}
SELECT src_file, line_no, station_name, station_code,
       CASE WHEN regexp_full_match(employee_id, '[0-9]+') THEN TRY_CAST(employee_id AS BIGINT) END AS employee_id,
       CASE WHEN regexp_full_match(vehicle_id, '[0-9]+') THEN TRY_CAST(vehicle_id AS BIGINT) END AS vehicle_id,
       {DATE_SQL.format(c='inspection_date')} AS inspection_date,
       inspection_type, verdict, make, model,
       CASE WHEN regexp_full_match(first_reg_year, '[0-9]+') THEN TRY_CAST(first_reg_year AS INTEGER) END AS first_reg_year,
       category, body_type, faults, make_model
FROM report"""


def add_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows: cleaned rows typed and numbered 1..N in input order, stored for the table builds."""
    path = work_dir(spark, "staging", fresh=True)
    write_table(number_rows(by_lines(typed_rows(spark, folder))), path)
    return spark.read.parquet(path)


ADD_ROW_IDS_SQL = f"""WITH {STAGING_ROWS_CTE}
SELECT * FROM staging"""
