"""SQL fragments that state what the jobs compute, for checking them with DuckDB.

The views ``inspection_rows``, ``value_edits``, ``category_labels`` and
``vehicle_registry`` name the input tables. ``CLEANED_ROWS_CTE`` states the
cleaning recipe; ``REPORT_ROWS_CTE`` adds the missing-value tokens and
``STAGING_ROWS_CTE`` the typed, numbered staging rows. Query constants beside
each job start with ``WITH`` one of these.
"""

from __future__ import annotations

from roadworthy.schema import CLEANED_COLUMNS, CLEANED_TEXT_COLUMNS


def _edits(step: int, column: str) -> str:
    return (
        "SELECT from_value, arg_min(to_value, edit_id) AS to_value FROM value_edits "
        f"WHERE step = {step} AND column_name = '{column}' AND from_value <> '' GROUP BY from_value"
    )


def _token_list(columns: list[str]) -> str:
    return ", ".join(
        f"CASE WHEN {c} IN ('', 'NA') THEN NULL ELSE {c} END AS {c}" if c in CLEANED_TEXT_COLUMNS else c
        for c in columns
    )


CLEANED_ROWS_CTE = f"""
edits_2 AS ({_edits(2, 'make')}),
edits_3 AS ({_edits(3, 'make')}),
edits_5 AS ({_edits(5, 'model')}),
after_2 AS (SELECT r.* REPLACE (CASE WHEN e.from_value IS NOT NULL THEN e.to_value ELSE r.make END AS make)
            FROM inspection_rows r LEFT JOIN edits_2 e ON r.make = e.from_value),
after_3 AS (SELECT r.* REPLACE (CASE WHEN e.from_value IS NOT NULL THEN e.to_value ELSE r.make END AS make)
            FROM after_2 r LEFT JOIN edits_3 e ON r.make = e.from_value),
after_5 AS (SELECT r.* REPLACE (CASE WHEN e.from_value IS NOT NULL THEN e.to_value ELSE r.model END AS model)
            FROM after_3 r LEFT JOIN edits_5 e ON r.model = e.from_value),
cleaned AS (SELECT *, make || '|' || model AS make_model FROM after_5
            WHERE model IS NOT NULL AND model <> '' AND body_type IS NOT NULL AND body_type <> '')
"""

REPORT_ROWS_CTE = (
    CLEANED_ROWS_CTE
    + f""",
report AS (SELECT {_token_list(CLEANED_COLUMNS)} FROM cleaned)
"""
)

STAGING_ROWS_CTE = (
    REPORT_ROWS_CTE
    + """,
staging AS (
  SELECT CAST(row_number() OVER (ORDER BY src_file, line_no) AS BIGINT) AS row_id,
         src_file, line_no, station_name, station_code,
         CASE WHEN regexp_full_match(employee_id, '[0-9]+') THEN TRY_CAST(employee_id AS BIGINT) END AS employee_id,
         CASE WHEN regexp_full_match(vehicle_id, '[0-9]+') THEN TRY_CAST(vehicle_id AS BIGINT) END AS vehicle_id,
         inspection_date, inspection_type, verdict, make, model,
         CASE WHEN regexp_full_match(first_reg_year, '[0-9]+') THEN TRY_CAST(first_reg_year AS INTEGER) END AS first_reg_year,
         category, body_type, faults, make_model
  FROM report)
"""
)

# A real date written YYYY-MM-DD or DD.MM.YYYY, as a DATE, else NULL.
DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
    "WHEN regexp_full_match({c}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') THEN CAST(try_strptime({c}, '%d.%m.%Y') AS DATE) END"
)


def date_sql(column: str) -> str:
    return DATE_SQL.format(c=column)
