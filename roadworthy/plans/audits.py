"""Data-quality audits of the raw rows, the edit list and the staging rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadworthy.functions.dates import month_index, month_text, parse_inspection_date
from roadworthy.functions.labels import PASS_VALUE
from roadworthy.functions.text import strip_whitespace
from roadworthy.operators.edits import mass_edit, step_edits
from roadworthy.plans.inputs import cleaned_rows, edit_list, ordered_rows, raw_rows
from roadworthy.plans.sql import CLEANED_ROWS_CTE, STAGING_ROWS_CTE, date_sql
from roadworthy.schema import RAW_COLUMNS, VEHICLE_ATTRIBUTES

# Recipe steps that edit a column, and the column each edits.
EDIT_STEPS = {2: "make", 3: "make", 5: "model"}


# -------------------------------------------------------------- edit list

def edit_list_check_of(edits: DataFrame) -> DataFrame:
    """One row per edit and problem found in the edit list."""
    e = edits.select("edit_id", "step", "column_name", "from_value", "to_value")
    same_source = e.groupBy("step", "from_value").agg(
        F.count(F.lit(1)).alias("_copies"), F.count_distinct("to_value").alias("_targets")
    )
    flagged = e.join(same_source, ["step", "from_value"])
    later = e.where(F.col("from_value") != F.col("to_value")).select(
        F.col("step").alias("_ls"), F.col("column_name").alias("_lc"), F.col("from_value").alias("_lf")
    )
    chained = (
        e.where(F.col("from_value") != F.col("to_value"))
        .join(later, (F.col("to_value") == F.col("_lf")) & (F.col("column_name") == F.col("_lc")) & (F.col("_ls") > F.col("step")), "left_semi")
        .select("edit_id")
        .withColumn("_chained", F.lit(True))
    )
    flagged = flagged.join(chained, "edit_id", "left")
    expected_column = F.when(F.col("step").isin(2, 3), F.lit("make")).when(F.col("step") == 5, F.lit("model"))
    issues = F.array(
        F.when(F.col("from_value") == F.col("to_value"), F.lit("identity")),
        F.when(F.col("_copies") > 1, F.lit("repeated_source")),
        F.when(F.col("_targets") > 1, F.lit("conflict")),
        F.when(F.col("_chained"), F.lit("chained")),
        F.when(
            expected_column.isNull() | (F.col("column_name") != expected_column), F.lit("bad_step")
        ),
    )
    return flagged.select(
        "edit_id", "step", "column_name", "from_value", "to_value",
        F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"),
    )


def edit_list_check(spark: SparkSession, folder: str) -> DataFrame:
    """Identity edits, repeated sources, conflicts, chains and wrong steps of the edit list."""
    return edit_list_check_of(edit_list(spark, folder))


EDIT_LIST_CHECK_SQL = """WITH g AS (SELECT step, from_value, count(*) AS copies, count(DISTINCT to_value) AS targets
           FROM value_edits GROUP BY ALL),
e AS (SELECT v.*, g.copies, g.targets,
             EXISTS (SELECT 1 FROM value_edits l WHERE l.step > v.step AND l.column_name = v.column_name
                     AND l.from_value = v.to_value AND l.from_value <> l.to_value) AND v.from_value <> v.to_value AS chained
      FROM value_edits v JOIN g ON v.step = g.step AND v.from_value = g.from_value)
SELECT edit_id, step, column_name, from_value, to_value, issue FROM (
  SELECT *, 'identity' AS issue FROM e WHERE from_value = to_value
  UNION ALL SELECT *, 'repeated_source' FROM e WHERE copies > 1
  UNION ALL SELECT *, 'conflict' FROM e WHERE targets > 1
  UNION ALL SELECT *, 'chained' FROM e WHERE chained
  UNION ALL SELECT *, 'bad_step' FROM e WHERE NOT ((step IN (2, 3) AND column_name = 'make') OR (step = 5 AND column_name = 'model')))"""


def edit_usage_counts_of(raw: DataFrame, edits: DataFrame) -> DataFrame:
    """Rows each edit applies to and changes, counted on the raw rows before removals.

    The rows are reduced to (value, count) pairs first, so each step's lookup
    runs on distinct values only.
    """
    makes = raw.groupBy(F.col("make").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    models = raw.groupBy(F.col("model").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    after2 = mass_edit(makes, "_v", step_edits(edits, 2, "make")).groupBy("_v").agg(F.sum("_n").alias("_n"))
    entering = {2: makes, 3: after2, 5: models}
    applied = None
    for step, column in EDIT_STEPS.items():
        winners = step_edits(edits, step, column).select("edit_id", "from_value")
        hits = winners.join(entering[step], winners["from_value"] == F.col("_v")).select(
            "edit_id", F.col("_n").alias("rows_applied")
        )
        applied = hits if applied is None else applied.unionByName(hits)
    out = edits.join(applied, "edit_id", "left").withColumn(
        "rows_applied", F.coalesce(F.col("rows_applied"), F.lit(0)).cast("bigint")
    )
    return out.select(
        "edit_id", "step", "column_name", "from_value", "to_value", "rows_applied",
        F.when(F.col("from_value") != F.col("to_value"), F.col("rows_applied")).otherwise(F.lit(0)).cast("bigint").alias("rows_changed"),
    )


def edit_usage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many raw rows each edit applies to and changes."""
    return edit_usage_counts_of(raw_rows(spark, folder), edit_list(spark, folder))


EDIT_USAGE_COUNTS_SQL = f"""WITH {CLEANED_ROWS_CTE},
w AS (SELECT step, from_value, min(edit_id) AS edit_id FROM value_edits
      WHERE from_value <> '' AND ((step IN (2, 3) AND column_name = 'make') OR (step = 5 AND column_name = 'model'))
      GROUP BY step, from_value),
hits AS (SELECT w.edit_id, count(*) AS n FROM w JOIN inspection_rows r ON w.step = 2 AND r.make = w.from_value GROUP BY 1
         UNION ALL SELECT w.edit_id, count(*) FROM w JOIN after_2 r ON w.step = 3 AND r.make = w.from_value GROUP BY 1
         UNION ALL SELECT w.edit_id, count(*) FROM w JOIN inspection_rows r ON w.step = 5 AND r.model = w.from_value GROUP BY 1)
SELECT v.edit_id, v.step, v.column_name, v.from_value, v.to_value, CAST(coalesce(h.n, 0) AS BIGINT) AS rows_applied,
       CAST(CASE WHEN v.from_value <> v.to_value THEN coalesce(h.n, 0) ELSE 0 END AS BIGINT) AS rows_changed
FROM value_edits v LEFT JOIN hits h ON v.edit_id = h.edit_id"""


# ---------------------------------------------------------------- raw rows

def verdict_value_audit_of(raw: DataFrame, pass_value: str = PASS_VALUE) -> DataFrame:
    counts = raw.groupBy("verdict").agg(F.count(F.lit(1)).alias("rows"))
    v = F.col("verdict")
    outcome = (
        F.when(v.isNull() | v.isin("", "NA"), F.lit("unknown"))
        .when(v == F.lit(pass_value), F.lit("pass"))
        .otherwise(F.lit("fail"))
    )
    near = (outcome == "fail") & (F.upper(strip_whitespace(v)) == F.lit(pass_value))
    return counts.select("verdict", "rows", outcome.alias("outcome"), F.coalesce(near, F.lit(False)).alias("near_pass"))


def verdict_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw verdict text with its count and how the failure rule reads it."""
    return verdict_value_audit_of(raw_rows(spark, folder))


VERDICT_VALUE_AUDIT_SQL = """SELECT verdict, CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN verdict IS NULL OR verdict IN ('', 'NA') THEN 'unknown' WHEN verdict = 'KORRAS' THEN 'pass' ELSE 'fail' END AS outcome,
       coalesce(verdict IS NOT NULL AND verdict NOT IN ('', 'NA', 'KORRAS')
                AND upper(regexp_replace(verdict, '^[\\s\\x{0B}\\x{85}\\p{Z}]+|[\\s\\x{0B}\\x{85}\\p{Z}]+$', '', 'g')) = 'KORRAS', false) AS near_pass
FROM inspection_rows GROUP BY verdict"""


def delivery_month(src: str = "src_file"):
    m = F.regexp_extract(F.col(src), r"intake/([^/]*)/", 1)
    return F.when(m != "", m)


def delivery_lag_counts_of(raw: DataFrame) -> DataFrame:
    df = raw.select(
        delivery_month().alias("delivery_month"),
        month_text(parse_inspection_date("inspection_date")).alias("inspection_month"),
    )
    counts = df.groupBy("delivery_month", "inspection_month").agg(F.count(F.lit(1)).alias("rows"))
    lag = (month_index("delivery_month") - month_index("inspection_month")).cast("int")
    return counts.withColumn("lag_months", lag)


def delivery_lag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows by delivery month and inspection month, with the lag in months."""
    return delivery_lag_counts_of(raw_rows(spark, folder))


DELIVERY_LAG_COUNTS_SQL = f"""WITH d AS (SELECT regexp_extract(src_file, 'intake/([^/]*)/', 1) AS delivery_month,
                  strftime({date_sql('inspection_date')}, '%Y-%m') AS inspection_month FROM inspection_rows)
SELECT delivery_month, inspection_month, CAST(count(*) AS BIGINT) AS rows,
       CAST((CAST(left(delivery_month, 4) AS INTEGER) * 12 + CAST(right(delivery_month, 2) AS INTEGER))
          - (CAST(left(inspection_month, 4) AS INTEGER) * 12 + CAST(right(inspection_month, 2) AS INTEGER)) AS INTEGER) AS lag_months
FROM d GROUP BY 1, 2"""


def repeated_rows_report_of(raw: DataFrame) -> DataFrame:
    """Lines are compared by digests of their content, so that only these are shuffled; copies of a line are identical."""
    content = [c for c in RAW_COLUMNS if c not in ("src_file", "line_no")]
    # Each cell with its length before it, so that no two contents give the same text.
    cells = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in content]
    digest = F.unhex(F.sha2(F.concat(*cells), 256)).alias("_content")
    lines = raw.select("src_file", "line_no", digest).groupBy("src_file", "line_no", "_content").agg(F.count(F.lit(1)).alias("_copies"))
    contents = lines.groupBy("src_file", "_content").agg(F.count(F.lit(1)).alias("_lines"), F.sum("_copies").alias("_rows"))
    return contents.groupBy("src_file").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_lines").alias("lines"),
        F.sum(F.col("_rows") - F.col("_lines")).alias("resent_rows"),
        F.sum(F.col("_lines") - 1).alias("double_entries"),
    )


def repeated_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: rows, distinct lines, resent rows and double-entered lines."""
    return repeated_rows_report_of(raw_rows(spark, folder))


REPEATED_ROWS_REPORT_SQL = """WITH l AS (SELECT DISTINCT * FROM inspection_rows),
g AS (SELECT src_file, count(*) - 1 AS extra FROM l
      GROUP BY src_file, station_name, station_code, employee_id, vehicle_id, inspection_date, inspection_type,
               verdict, make, model, first_reg_year, category, body_type, faults),
r AS (SELECT src_file, count(*) AS rows, count(DISTINCT line_no) AS lines FROM inspection_rows GROUP BY 1)
SELECT r.src_file, CAST(r.rows AS BIGINT) AS rows, CAST(r.lines AS BIGINT) AS lines, CAST(r.rows - r.lines AS BIGINT) AS resent_rows,
       CAST((SELECT sum(extra) FROM g WHERE g.src_file = r.src_file) AS BIGINT) AS double_entries
FROM r"""


# ------------------------------------------------------------- conflicts

def station_name_conflicts_of(cleaned: DataFrame) -> DataFrame:
    per = cleaned.where(F.col("station_code").isNotNull()).groupBy("station_code").agg(
        F.array_sort(F.collect_set("station_name")).alias("names"), F.count(F.lit(1)).alias("n_rows")
    )
    return per.where(F.size("names") >= 2).select(
        "station_code", F.size("names").cast("bigint").alias("n_names"), "names", "n_rows"
    )


def station_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Station codes written under two or more names."""
    return station_name_conflicts_of(cleaned_rows(spark, folder))


STATION_NAME_CONFLICTS_SQL = f"""WITH {CLEANED_ROWS_CTE},
s AS (SELECT station_code, list_sort(list_distinct(list(station_name))) AS names, CAST(count(*) AS BIGINT) AS n_rows
      FROM cleaned WHERE station_code IS NOT NULL GROUP BY 1)
SELECT station_code, CAST(len(names) AS BIGINT) AS n_names, names, n_rows FROM s WHERE len(names) >= 2"""


def vehicle_attribute_conflicts_of(staging: DataFrame) -> DataFrame:
    """Vehicles whose rows disagree on an attribute (NULL counts as a value).

    Rows that agree on all attributes are counted together, and only vehicles with
    several such groups have their attributes compared one by one.
    """
    rows = staging.where(F.col("vehicle_id").isNotNull())
    alike = rows.groupBy("vehicle_id", *VEHICLE_ATTRIBUTES).agg(F.min("row_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    vehicle = Window.partitionBy("vehicle_id")
    groups = alike.withColumns({"_groups": F.count(F.lit(1)).over(vehicle), "n_rows": F.sum("_n").over(vehicle)}).where("_groups > 1")
    cells = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in VEHICLE_ATTRIBUTES])
    long = groups.select("vehicle_id", "n_rows", "_first", F.inline(cells))
    values = long.groupBy("vehicle_id", "n_rows", "attribute", "value").agg(F.min("_first").alias("_first"))
    per = values.groupBy("vehicle_id", "n_rows", "attribute").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min_by(F.struct("value"), F.col("_first")).alias("_fv"),
    )
    return per.where(F.col("n_values") >= 2).select(
        "vehicle_id", "attribute", "n_values", F.col("_fv.value").alias("first_value"), "n_rows"
    )


def vehicle_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle and attribute with several values: value count, first value and row count."""
    return vehicle_attribute_conflicts_of(ordered_rows(spark, folder))


VEHICLE_ATTRIBUTE_CONFLICTS_SQL = f"""WITH {STAGING_ROWS_CTE},
l AS (SELECT vehicle_id, row_id, 'make' AS attribute, make AS value FROM staging WHERE vehicle_id IS NOT NULL
      UNION ALL SELECT vehicle_id, row_id, 'model', model FROM staging WHERE vehicle_id IS NOT NULL
      UNION ALL SELECT vehicle_id, row_id, 'first_reg_year', CAST(first_reg_year AS VARCHAR) FROM staging WHERE vehicle_id IS NOT NULL
      UNION ALL SELECT vehicle_id, row_id, 'category', category FROM staging WHERE vehicle_id IS NOT NULL
      UNION ALL SELECT vehicle_id, row_id, 'body_type', body_type FROM staging WHERE vehicle_id IS NOT NULL),
g AS (SELECT vehicle_id, attribute, count(DISTINCT coalesce(value, chr(1) || 'null')) AS n_values,
             arg_min(struct_pack(value), row_id) AS fv, count(*) AS n_rows
      FROM l GROUP BY 1, 2)
SELECT vehicle_id, attribute, CAST(n_values AS BIGINT) AS n_values, fv.value AS first_value, CAST(n_rows AS BIGINT) AS n_rows
FROM g WHERE n_values >= 2"""
