"""Real inspections, merged from the delivered lines that report them, and what follows from their order.

Stations enter lines twice and send files twice. The vehicle register numbers each inspection and says which
lines report it. Merging by that number counts an inspection once, however often it was delivered, and keeps a retest
apart from the failure before it, even on the same day with the same inspector.

Copies of a line are reduced first, then lines of the same inspection; both groups are a few rows each. Counts of what
came earlier run over one row per day and group, so a category with most of all inspections is no heavier than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadworthy.functions.dates import parse_inspection_date
from roadworthy.functions.labels import PASS_VALUE, fail_flag
from roadworthy.functions.text import strip_whitespace
from roadworthy.plans.analysis import strip_sql, vehicle_age
from roadworthy.plans.inputs import LINES, by_lines, line_bucket, number_rows, typed_rows
from roadworthy.plans.sql import STAGING_ROWS_CTE, date_sql
from roadworthy.session import work_dir
from roadworthy.sources.tables import read_table, write_and_read

LINE = ["src_file", "line_no"]
MERGED = ["station_code", "employee_id", "vehicle_id", "inspection_date", "inspection_type", "verdict", "category"]
COLUMNS = [*MERGED, "fault_codes"]


def merge_lines(staging: DataFrame, numbers: DataFrame, first_row: Sequence[str] = (), columns: Sequence[str] = COLUMNS) -> DataFrame:
    """One row per inspection: first_row_id, inspection_no, lines, and ``columns``: merged columns and fault_codes.

    Each merged column comes from the first row where it isn't NULL; the columns ``first_row`` all come
    from the very first row. Lines without a number are inspections of their own.
    """
    merged_columns = [c for c in MERGED if c in columns]
    codes = F.transform(F.split("faults", ";", -1), lambda piece: strip_whitespace(piece))
    codes = F.coalesce(F.array_remove(F.array_distinct(codes), ""), F.array().cast("array<string>")).alias("codes")
    fault_codes = F.array_sort(F.array_distinct(F.flatten(F.collect_list("row.codes")))).alias("fault_codes")
    with_codes = "fault_codes" in columns
    rows = staging.withColumn(LINES, F.col(LINES) if LINES in staging.columns else line_bucket()).select(
        *LINE,
        LINES,
        F.struct(
            "row_id",
            *[parse_inspection_date(c).alias(c) if c == "inspection_date" else F.col(c) for c in merged_columns],
            *[F.col(c).alias(f"first_{c}") for c in first_row],
            *[codes] * with_codes,
        ).alias("row"),
    )
    # Copies of a line share its bucket, so where rows are stored by these, no shuffle brings copies together.
    lines = rows.groupBy(*LINE, LINES).agg(F.min("row").alias("row"))
    numbered = numbers.groupBy(*LINE).agg(F.min("inspection_no").alias("inspection_no"))
    unnumbered = [F.when(F.col("inspection_no").isNull(), F.col(c)).alias(f"_{c}") for c in LINE]
    inspection = ["inspection_no", *[f"_{c}" for c in LINE]]
    first_filled = lambda c: F.min(F.when(F.col(f"row.{c}").isNotNull(), F.struct("row.row_id", f"row.{c}")))[c]
    merged = (
        lines.join(numbered, LINE, "left")
        .select("inspection_no", *unnumbered, "row")
        # Few inspections have several lines, so rows are smaller to shuffle than the values to choose from.
        .repartition(*inspection)
        .groupBy(*inspection)
        .agg(
            F.min("row.row_id").alias("first_row_id"),
            F.count(F.lit(1)).alias("lines"),
            *[first_filled(c).alias(c) for c in merged_columns],
            *[fault_codes] * with_codes,
            *[F.min(F.struct("row.row_id", f"row.first_{c}"))[f"first_{c}"].alias(c) for c in first_row],
        )
    )
    return merged.select("first_row_id", "inspection_no", "lines", *columns, *first_row)


def merged_inspections(spark: SparkSession, folder: str, first_row: Sequence[str] = (), columns: Sequence[str] = COLUMNS) -> DataFrame:
    cells = ["faults" if c == "fault_codes" else c for c in columns]
    rows = number_rows(by_lines(typed_rows(spark, folder).select(*LINE, *cells, *first_row)), keep_lines=True)
    return merge_lines(rows, read_table(spark, folder, "inspection_numbers"), first_row, columns)


def consolidate_inspections(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merges delivered lines into one record per real inspection and writes these as a table."""
    return write_and_read(merged_inspections(spark, folder), out or work_dir(spark, "tables", "merged", fresh=True))


_FIRST_SQL = ", ".join(f"arg_min({c}, row_id) FILTER ({c} IS NOT NULL) AS {c}" for c in MERGED)
_MERGED_CTE = f"""{STAGING_ROWS_CTE},
numbers AS (SELECT src_file, line_no, min(inspection_no) AS inspection_no FROM inspection_numbers GROUP BY ALL),
dated AS (SELECT s.* REPLACE ({date_sql('s.inspection_date')} AS inspection_date), inspection_no,
                 list_filter(list_transform(string_split(coalesce(s.faults, ''), ';'), lambda x: {strip_sql('x')}), lambda x: x <> '') AS codes
          FROM staging s LEFT JOIN numbers n ON s.src_file = n.src_file AND s.line_no = n.line_no),
merged AS (SELECT min(row_id) AS first_row_id, inspection_no, count(DISTINCT (src_file, line_no)) AS lines, {_FIRST_SQL},
                  list_sort(list_distinct(flatten(list(codes)))) AS fault_codes
           FROM dated GROUP BY inspection_no, CASE WHEN inspection_no IS NULL THEN (src_file, line_no) END)"""
CONSOLIDATE_INSPECTIONS_SQL = f"WITH {_MERGED_CTE} SELECT * FROM merged"


def vehicle_order() -> list[F.Column]:
    """A vehicle's inspections in time: by date, then number, those without one last, then first row."""
    return [F.col("inspection_date"), F.col("inspection_no").asc_nulls_last(), F.col("first_row_id")]


def placed_in_time(inspections: DataFrame) -> DataFrame:
    return inspections.where(F.col("vehicle_id").isNotNull() & F.col("inspection_date").isNotNull())


def retest_pass_rates_by_category_of(inspections: DataFrame, within_days: int = 30) -> DataFrame:
    by_vehicle = Window.partitionBy("vehicle_id").orderBy(*vehicle_order())
    following = F.lead(F.struct("inspection_date", "verdict")).over(by_vehicle)
    failed = placed_in_time(inspections).withColumn("_next", following).where(fail_flag("verdict"))
    retested = F.datediff("_next.inspection_date", "inspection_date") <= within_days
    passed = retested & (F.col("_next.verdict") == PASS_VALUE)
    judged = F.count_if(retested & F.col("_next.verdict").isNotNull())
    return failed.groupBy("category", "inspection_type").agg(
        F.count(F.lit(1)).alias("failed"),
        F.count_if(retested).alias("retested"),
        F.count_if(passed).alias("passed"),
        F.try_divide(F.count_if(passed), judged).alias("pass_share"),
    )


def retest_pass_rates_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Which failures are soon mended: retest pass shares by vehicle category and inspection type."""
    return retest_pass_rates_by_category_of(merged_inspections(spark, folder))


_ORDER_SQL = "PARTITION BY vehicle_id ORDER BY inspection_date, inspection_no NULLS LAST, first_row_id"
_IN_TIME_SQL = "FROM merged WHERE vehicle_id IS NOT NULL AND inspection_date IS NOT NULL"
RETEST_PASS_RATES_BY_CATEGORY_SQL = f"""WITH {_MERGED_CTE},
o AS (SELECT *, lead(inspection_date) OVER w - inspection_date <= 30 AS soon, lead(verdict) OVER w AS following
      {_IN_TIME_SQL} WINDOW w AS ({_ORDER_SQL}))
SELECT category, inspection_type, count(*) AS failed, count(*) FILTER (soon) AS retested,
       count(*) FILTER (soon AND following = 'KORRAS') AS passed,
       count(*) FILTER (soon AND following = 'KORRAS') / nullif(count(following) FILTER (soon), 0) AS pass_share
FROM o WHERE verdict <> 'KORRAS' GROUP BY ALL"""


def failure_episodes_of(inspections: DataFrame) -> DataFrame:
    """Between two passes of a vehicle lies one episode at most: from its first failure there to the closing pass."""
    by_vehicle = Window.partitionBy("vehicle_id").orderBy(*vehicle_order())
    passed = F.col("verdict") == PASS_VALUE
    stretch = F.count_if(passed).over(by_vehicle.rowsBetween(Window.unboundedPreceding, -1))
    placed = placed_in_time(inspections).withColumn("_stretch", F.coalesce(stretch, F.lit(0)))
    failures = F.count_if(fail_flag("verdict")).over(Window.partitionBy("vehicle_id", "_stretch").orderBy(*vehicle_order()))
    codes = F.flatten(F.collect_list("fault_codes"))
    repeated = F.filter(F.array_distinct("_codes"), lambda c: F.size(F.filter("_codes", lambda x: x == c)) > 1)
    return (
        placed.withColumn("_failures", failures)
        .where("_failures > 0")
        .groupBy("vehicle_id", "_stretch")
        .agg(
            F.min("inspection_date").alias("failed_on"),
            F.max(F.when(passed, F.col("inspection_date"))).alias("passed_on"),
            F.count(F.lit(1)).alias("inspections"),
            F.count_distinct("station_code").alias("stations"),
            codes.alias("_codes"),
        )
        .select(
            "vehicle_id",
            F.row_number().over(Window.partitionBy("vehicle_id").orderBy("_stretch")).alias("episode"),
            "failed_on",
            "passed_on",
            F.datediff("passed_on", "failed_on").alias("days"),
            "inspections",
            "stations",
            F.array_sort(repeated).alias("repeated_codes"),
        )
    )


def failure_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed vehicle's way through its retests until it passes, with the faults that came back."""
    return failure_episodes_of(merged_inspections(spark, folder))


FAILURE_EPISODES_SQL = f"""WITH {_MERGED_CTE},
a AS (SELECT *, coalesce(count(*) FILTER (verdict = 'KORRAS') OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stretch
      {_IN_TIME_SQL} WINDOW w AS ({_ORDER_SQL})),
b AS (SELECT *, count(*) FILTER (verdict <> 'KORRAS') OVER ({_ORDER_SQL.replace('vehicle_id ORDER', 'vehicle_id, stretch ORDER')}) AS failures FROM a),
c AS (SELECT vehicle_id, stretch, unnest(fault_codes) AS code FROM b WHERE failures > 0),
d AS (SELECT vehicle_id, stretch, list(code ORDER BY code) AS codes FROM (SELECT * FROM c GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL),
e AS (SELECT vehicle_id, stretch, min(inspection_date) AS failed_on, max(inspection_date) FILTER (verdict = 'KORRAS') AS passed_on,
             count(*) AS inspections, count(DISTINCT station_code) AS stations
      FROM b WHERE failures > 0 GROUP BY ALL)
SELECT vehicle_id, row_number() OVER (PARTITION BY vehicle_id ORDER BY stretch) AS episode, failed_on, passed_on,
       passed_on - failed_on AS days, inspections, stations, coalesce(codes, []) AS repeated_codes
FROM e LEFT JOIN d USING (vehicle_id, stretch)"""


def vehicle_year_end_status_of(inspections: DataFrame, registry: DataFrame) -> DataFrame:
    """The last inspection with a verdict decides; one without a date counts as earlier than the others."""
    order = ["inspection_date", F.col("inspection_no").isNull().alias("_unnumbered"), "inspection_no", "first_row_id"]
    last = F.max(F.when(F.col("verdict").isNotNull(), F.struct(*order, "verdict", "station_code")))
    inspected = inspections.where("vehicle_id is not null").groupBy("vehicle_id").agg(last.alias("_last"), F.lit(True).alias("_inspected"))
    known = registry.select("vehicle_id", F.lit(True).alias("registered"))
    status = (
        F.when(F.col("_inspected").isNull(), "not inspected")
        .when(F.col("_last").isNull(), "unknown")
        .when(F.col("_last.verdict") == PASS_VALUE, "passed")
        .otherwise("failed")
    )
    return known.join(inspected, "vehicle_id", "full").select(
        "vehicle_id",
        F.coalesce("registered", F.lit(False)).alias("registered"),
        status.alias("status"),
        F.col("_last.inspection_date").alias("decided_on"),
        F.col("_last.station_code").alias("station_code"),
    )


def vehicle_year_end_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each known vehicle ended the year passed, failed or not inspected."""
    return vehicle_year_end_status_of(merged_inspections(spark, folder), read_table(spark, folder, "vehicle_registry"))


VEHICLE_YEAR_END_STATUS_SQL = f"""WITH {_MERGED_CTE},
d AS (SELECT vehicle_id, verdict, inspection_date, station_code, row_number() OVER (PARTITION BY vehicle_id ORDER BY verdict IS NULL,
             inspection_date DESC NULLS LAST, inspection_no DESC NULLS FIRST, first_row_id DESC) AS place
      FROM merged WHERE vehicle_id IS NOT NULL)
SELECT vehicle_id, r.vehicle_id IS NOT NULL AS registered,
       CASE WHEN d.vehicle_id IS NULL THEN 'not inspected' WHEN verdict IS NULL THEN 'unknown'
            WHEN verdict = 'KORRAS' THEN 'passed' ELSE 'failed' END AS status,
       CASE WHEN verdict IS NOT NULL THEN inspection_date END AS decided_on,
       CASE WHEN verdict IS NOT NULL THEN station_code END AS station_code
FROM vehicle_registry r FULL JOIN (FROM d WHERE place = 1) d USING (vehicle_id)"""


def earlier_counts(inspections: DataFrame, group: str) -> DataFrame:
    """Per ``group`` and day with inspections: how many came on earlier days, how many of these failed or have a verdict."""
    daily = inspections.where(F.col(group).isNotNull()).groupBy(group, "inspection_date").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("failed").alias("_failed"), F.count("failed").alias("_judged")
    )
    earlier = Window.partitionBy(group).orderBy("inspection_date").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        group,
        "inspection_date",
        *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"{group}_{c}") for c in ("n", "failed", "judged")],
        F.max("inspection_date").over(earlier).alias(f"{group}_last"),
    )


def prior_risk_features_of(inspections: DataFrame) -> DataFrame:
    """``inspections`` as merged, with make_model and first_reg_year of their first rows."""
    df = inspections.where("inspection_date is not null").withColumn("failed", fail_flag("verdict"))
    out = df
    # The model goes first, as its text then needs no second shuffle.
    for group in ("make_model", "vehicle_id", "station_code", "category"):
        out = out.join(earlier_counts(df, group), [group, "inspection_date"], "left")
    rate = lambda group: F.try_divide(F.col(f"{group}_failed"), F.col(f"{group}_judged"))
    return out.select(
        "first_row_id",
        "inspection_date",
        "failed",
        vehicle_age(F.col("first_reg_year").cast("string")).alias("age"),
        F.col("vehicle_id_n").alias("earlier_inspections"),
        F.col("vehicle_id_failed").alias("earlier_failures"),
        F.datediff("inspection_date", "vehicle_id_last").alias("days_since_last"),
        rate("station_code").alias("station_rate"),
        rate("category").alias("category_rate"),
        rate("make_model").alias("make_model_rate"),
    )


def prior_risk_features(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """What was known of each inspection's vehicle, station, category and model before its day; written as a table."""
    merged = work_dir(spark, "merged", fresh=True)
    columns = ["station_code", "vehicle_id", "inspection_date", "verdict", "category"]
    inspections = write_and_read(merged_inspections(spark, folder, ["make_model", "first_reg_year"], columns), merged)
    return write_and_read(prior_risk_features_of(inspections), out or work_dir(spark, "tables", "risk_features", fresh=True))


def _earlier_sql(group: str, what: str) -> str:
    return f"(SELECT {what} FROM i e WHERE e.{group} = i.{group} AND e.inspection_date < i.inspection_date)"


PRIOR_RISK_FEATURES_SQL = f"""WITH {_MERGED_CTE},
i AS (SELECT m.*, s.make_model, CASE WHEN s.first_reg_year BETWEEN 1900 AND 2023 THEN 2023 - s.first_reg_year END AS age,
             m.verdict <> 'KORRAS' AS failed
      FROM merged m JOIN staging s ON s.row_id = m.first_row_id WHERE m.inspection_date IS NOT NULL)
SELECT first_row_id, inspection_date, failed, age,
       CASE WHEN vehicle_id IS NOT NULL THEN {_earlier_sql('vehicle_id', 'count(*)')} END AS earlier_inspections,
       CASE WHEN vehicle_id IS NOT NULL THEN {_earlier_sql('vehicle_id', 'count(*) FILTER (failed)')} END AS earlier_failures,
       inspection_date - {_earlier_sql('vehicle_id', 'max(inspection_date)')} AS days_since_last,
       {_earlier_sql('station_code', 'avg(failed::INT)')} AS station_rate, {_earlier_sql('category', 'avg(failed::INT)')} AS category_rate,
       {_earlier_sql('make_model', 'avg(failed::INT)')} AS make_model_rate
FROM i"""
