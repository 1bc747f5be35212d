"""Inspection analyses beyond the report: volumes over time, vehicles, faults, inspectors.

All of them aggregate the cleaned (or staging) rows with map-side partial
aggregation, so a hot station, category or make never lands whole in one
task. Per-row work (fault lists, dates) stays in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadworthy.functions.dates import month_text, parse_inspection_date
from roadworthy.functions.labels import PASS_VALUE, fail_flag
from roadworthy.functions.text import digits_to_int, strip_whitespace
from roadworthy.operators.aggregates import failure_counts
from roadworthy.operators.cleaning import explode_codes
from roadworthy.plans.inputs import cleaned_rows, report_rows, staging_rows, typed_rows
from roadworthy.plans.sql import CLEANED_ROWS_CTE, REPORT_ROWS_CTE, STAGING_ROWS_CTE, date_sql

# The inspection year; vehicle age is counted against it.
INSPECTION_YEAR = 2023
FIRST_YEAR = 1900


def inspection_month(c: str = "inspection_date"):
    return month_text(parse_inspection_date(c))


def monthly_station_volume_of(rows: DataFrame) -> DataFrame:
    df = rows.withColumn("inspection_month", inspection_month())
    return failure_counts(df, ["station_code", "inspection_month"]).select(
        "station_code", "inspection_month", "n_reviews", "n_failed", "n_passed", "n_unknown"
    )


def monthly_station_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Inspections, failures and passes per station and inspection month."""
    return monthly_station_volume_of(report_rows(spark, folder))


_FAIL_COUNTS_SQL = """CAST(count(*) AS BIGINT) AS n_reviews,
       CAST(count(*) FILTER (WHERE verdict <> 'KORRAS') AS BIGINT) AS n_failed"""
_FAIL_RATE_SQL = "count(*) FILTER (WHERE verdict <> 'KORRAS') / NULLIF(count(verdict), 0) AS fail_rate"

MONTHLY_STATION_VOLUME_SQL = f"""WITH {REPORT_ROWS_CTE}
SELECT station_code, strftime({date_sql('inspection_date')}, '%Y-%m') AS inspection_month, {_FAIL_COUNTS_SQL},
       CAST(count(*) FILTER (WHERE verdict = 'KORRAS') AS BIGINT) AS n_passed,
       CAST(count(*) FILTER (WHERE verdict IS NULL) AS BIGINT) AS n_unknown
FROM report GROUP BY 1, 2"""


def vehicle_age(year_col: str = "first_reg_year"):
    """INSPECTION_YEAR - year for an ASCII-digit year from 1900 to INSPECTION_YEAR, else NULL."""
    y = digits_to_int(year_col)
    return F.when(y.between(FIRST_YEAR, INSPECTION_YEAR), F.lit(INSPECTION_YEAR) - y).cast("int")


def fail_rate_by_vehicle_age_of(rows: DataFrame) -> DataFrame:
    df = rows.withColumn("age", vehicle_age())
    return failure_counts(df, ["age"]).select("age", "n_reviews", "n_failed", "fail_rate")


def fail_rate_by_vehicle_age(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate by vehicle age at inspection."""
    return fail_rate_by_vehicle_age_of(report_rows(spark, folder))


AGE_SQL = (
    "CASE WHEN regexp_full_match(first_reg_year, '[0-9]+') AND TRY_CAST(first_reg_year AS INTEGER) BETWEEN 1900 AND 2023 "
    "THEN CAST(2023 - TRY_CAST(first_reg_year AS INTEGER) AS INTEGER) END"
)

FAIL_RATE_BY_VEHICLE_AGE_SQL = f"""WITH {REPORT_ROWS_CTE}
SELECT {AGE_SQL} AS age, {_FAIL_COUNTS_SQL}, {_FAIL_RATE_SQL} FROM report GROUP BY 1"""


def make_model_failure_rates_of(rows: DataFrame) -> DataFrame:
    return failure_counts(rows, ["make_model"]).select("make_model", "n_reviews", "n_failed", "fail_rate")


def make_model_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate and volume per cleaned make and model."""
    return make_model_failure_rates_of(report_rows(spark, folder))


MAKE_MODEL_FAILURE_RATES_SQL = f"""WITH {REPORT_ROWS_CTE}
SELECT make_model, {_FAIL_COUNTS_SQL}, {_FAIL_RATE_SQL} FROM report GROUP BY 1"""


def inspection_type_outcomes_of(rows: DataFrame) -> DataFrame:
    return failure_counts(rows, ["inspection_type"]).select("inspection_type", "n_reviews", "n_failed", "fail_rate")


def inspection_type_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate per inspection type."""
    return inspection_type_outcomes_of(report_rows(spark, folder))


INSPECTION_TYPE_OUTCOMES_SQL = f"""WITH {REPORT_ROWS_CTE}
SELECT inspection_type, {_FAIL_COUNTS_SQL}, {_FAIL_RATE_SQL} FROM report GROUP BY 1"""


def daily_station_volume_of(rows: DataFrame) -> DataFrame:
    df = rows.withColumn("inspection_day", parse_inspection_date("inspection_date"))
    return df.groupBy("station_code", "inspection_day").agg(F.count(F.lit(1)).alias("rows"))


def daily_station_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Inspections per station per calendar day."""
    return daily_station_volume_of(report_rows(spark, folder))


DAILY_STATION_VOLUME_SQL = f"""WITH {REPORT_ROWS_CTE}
SELECT station_code, {date_sql('inspection_date')} AS inspection_day, CAST(count(*) AS BIGINT) AS rows FROM report GROUP BY 1, 2"""


# ----------------------------------------------------------------- faults

def explode_fault_codes_of(cleaned: DataFrame) -> DataFrame:
    return explode_codes(cleaned.where(F.col("faults").isNotNull()), "faults", ["src_file", "line_no"])


def explode_fault_codes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fault code of each cleaned row: position kept, white space stripped, '' kept."""
    return explode_fault_codes_of(cleaned_rows(spark, folder))


def strip_sql(column: str) -> str:
    """White space of any kind stripped from both ends."""
    return _STRIP.format(x=column)


_STRIP = "regexp_replace({x}, '^[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+|[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+$', '', 'g')"

EXPLODE_FAULT_CODES_SQL = f"""WITH {CLEANED_ROWS_CTE},
pieces AS (SELECT src_file, line_no, string_split(faults, ';') AS parts FROM cleaned WHERE faults IS NOT NULL)
SELECT src_file, line_no, CAST(p AS INTEGER) AS pos, {_STRIP.format(x='parts[p]')} AS fault_code
FROM pieces, LATERAL (SELECT unnest(generate_series(1, len(parts))) AS p)"""


def _row_codes(rows: DataFrame) -> DataFrame:
    """Per row: the stripped pieces of its fault list and its fail flag."""
    pieces = F.transform(F.split(F.col("faults"), ";", -1), lambda p: strip_whitespace(p))
    return rows.where(F.col("faults").isNotNull()).select(pieces.alias("_codes"), fail_flag("verdict").alias("_fail"))


def fault_code_frequency_of(rows: DataFrame) -> DataFrame:
    coded = _row_codes(rows).select("_codes", "_fail", F.posexplode("_codes").alias("_pos", "fault_code"))
    # A piece is a row's first holding of its code when no earlier piece has it.
    first = F.array_position(F.col("_codes"), F.col("fault_code")) == F.col("_pos") + 1
    return (
        coded.where(F.col("fault_code") != "")
        .groupBy("fault_code")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_if(first).alias("rows"),
            F.count_if(first & F.coalesce(F.col("_fail"), F.lit(False))).alias("failed_rows"),
        )
    )


def fault_code_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per fault code: occurrences, rows holding it, and failed rows holding it."""
    return fault_code_frequency_of(report_rows(spark, folder))


_TOKENS_CTE = f"""{REPORT_ROWS_CTE},
numbered AS (SELECT row_number() OVER () AS rid, faults, verdict FROM report WHERE faults IS NOT NULL),
pieces AS (SELECT rid, verdict, string_split(faults, ';') AS parts FROM numbered),
tokens AS (SELECT rid, verdict, {_STRIP.format(x='parts[p]')} AS code
           FROM pieces, LATERAL (SELECT unnest(generate_series(1, len(parts))) AS p))"""

FAULT_CODE_FREQUENCY_SQL = f"""WITH {_TOKENS_CTE}
SELECT code AS fault_code, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT rid) AS BIGINT) AS rows,
       CAST(count(DISTINCT rid) FILTER (WHERE verdict <> 'KORRAS') AS BIGINT) AS failed_rows
FROM tokens WHERE code <> '' GROUP BY code"""


def fault_pair_counts_of(rows: DataFrame) -> DataFrame:
    """Rows holding each unordered pair of distinct codes.

    Rows with the same set of codes are combined first, so pairs are generated
    once per distinct code set (weighted by its row count), not once per row.
    """
    codes = F.array_sort(F.array_distinct(F.filter(F.col("_codes"), lambda c: c != "")))
    sets = _row_codes(rows).select(codes.alias("_set")).where(F.size("_set") >= 2)
    weighted = sets.groupBy("_set").agg(F.count(F.lit(1)).alias("_w"))
    n = F.size("_set")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.slice("_set", i + 1, n - i),
                lambda b: F.struct(F.element_at("_set", i).alias("code_a"), b.alias("code_b")),
            ),
        )
    )
    exploded = weighted.select("_w", F.explode(pairs).alias("_p"))
    return exploded.groupBy(F.col("_p.code_a").alias("code_a"), F.col("_p.code_b").alias("code_b")).agg(
        F.sum("_w").cast("bigint").alias("rows")
    )


def fault_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows hold each pair of distinct fault codes together."""
    return fault_pair_counts_of(report_rows(spark, folder))


FAULT_PAIR_COUNTS_SQL = f"""WITH {_TOKENS_CTE},
d AS (SELECT DISTINCT rid, code FROM tokens WHERE code <> '')
SELECT a.code AS code_a, b.code AS code_b, CAST(count(*) AS BIGINT) AS rows
FROM d a JOIN d b ON a.rid = b.rid AND a.code < b.code GROUP BY 1, 2"""


# ------------------------------------------------------------- inspectors

def employee_failure_rates_of(staging: DataFrame) -> DataFrame:
    rows = staging.where(F.col("station_code").isNotNull() & F.col("employee_id").isNotNull())
    rates = failure_counts(rows, ["station_code", "employee_id"])
    station_total = F.sum("n_reviews").over(Window.partitionBy("station_code"))
    return rates.select(
        "station_code",
        "employee_id",
        "n_reviews",
        "n_failed",
        "fail_rate",
        (F.col("n_reviews") / station_total).alias("station_share"),
    )


def employee_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate per inspector and station, with the inspector's share of the station's work."""
    return employee_failure_rates_of(typed_rows(spark, folder))


EMPLOYEE_FAILURE_RATES_SQL = f"""WITH {STAGING_ROWS_CTE},
r AS (SELECT station_code, employee_id, {_FAIL_COUNTS_SQL}, {_FAIL_RATE_SQL}
      FROM staging WHERE station_code IS NOT NULL AND employee_id IS NOT NULL GROUP BY 1, 2)
SELECT *, n_reviews / sum(n_reviews) OVER (PARTITION BY station_code) AS station_share FROM r"""


def multi_station_employees_of(staging: DataFrame) -> DataFrame:
    per = staging.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.array_sort(F.collect_set("station_code")).alias("station_codes"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per.where(F.size("station_codes") >= 2).select(
        "employee_id", F.size("station_codes").cast("bigint").alias("n_stations"), "station_codes", "rows"
    )


def multi_station_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Inspectors seen at two or more stations, with those stations."""
    return multi_station_employees_of(typed_rows(spark, folder))


MULTI_STATION_EMPLOYEES_SQL = f"""WITH {STAGING_ROWS_CTE},
e AS (SELECT employee_id, list_sort(list_distinct(list(station_code))) AS station_codes, CAST(count(*) AS BIGINT) AS rows
      FROM staging WHERE employee_id IS NOT NULL GROUP BY 1)
SELECT employee_id, CAST(len(station_codes) AS BIGINT) AS n_stations, station_codes, rows FROM e WHERE len(station_codes) >= 2"""


# --------------------------------------------------------------- vehicles

def vehicle_inspection_counts_of(staging: DataFrame) -> DataFrame:
    per = staging.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("k"))
    return per.groupBy("k").agg(F.count(F.lit(1)).alias("vehicles"))


def vehicle_inspection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of inspection rows per vehicle."""
    return vehicle_inspection_counts_of(typed_rows(spark, folder))


VEHICLE_INSPECTION_COUNTS_SQL = f"""WITH {STAGING_ROWS_CTE},
v AS (SELECT vehicle_id, count(*) AS k FROM staging WHERE vehicle_id IS NOT NULL GROUP BY 1)
SELECT CAST(k AS BIGINT) AS k, CAST(count(*) AS BIGINT) AS vehicles FROM v GROUP BY k"""


def vehicle_inspection_history_of(staging: DataFrame) -> DataFrame:
    d = parse_inspection_date("inspection_date")
    item = F.struct(
        d.isNull().alias("_undated"),
        d.alias("_d"),
        F.col("row_id"),
        F.col("inspection_date"),
        F.col("station_code"),
        F.col("verdict"),
        F.col("inspection_type"),
    )
    per = staging.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(fail_flag("verdict"), F.lit(False))).alias("n_failed"),
        F.array_sort(F.collect_list(item)).alias("_h"),
    )
    history = F.transform(
        "_h",
        lambda h: F.struct(
            h["row_id"].alias("row_id"),
            h["inspection_date"].alias("inspection_date"),
            h["station_code"].alias("station_code"),
            h["verdict"].alias("verdict"),
            h["inspection_type"].alias("inspection_type"),
        ),
    )
    return per.select("vehicle_id", "n_rows", "n_failed", history.alias("history"))


def vehicle_inspection_history(spark: SparkSession, folder: str) -> DataFrame:
    """One record per vehicle with its inspections in date order."""
    return vehicle_inspection_history_of(staging_rows(spark, folder))


VEHICLE_INSPECTION_HISTORY_SQL = f"""WITH {STAGING_ROWS_CTE}
SELECT vehicle_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE verdict <> 'KORRAS') AS BIGINT) AS n_failed,
       list(struct_pack(row_id, inspection_date, station_code, verdict, inspection_type)
            ORDER BY {date_sql('inspection_date')} ASC NULLS LAST, row_id) AS history
FROM staging WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id"""


def retest_outcomes_of(staging: DataFrame, pass_value: str = PASS_VALUE) -> DataFrame:
    """For each failed row, the vehicle's next row by (date, row_id).

    Rows are first ordered within (vehicle, day); only the first row of each
    vehicle-day goes into the per-vehicle window, so no window partition is
    larger than a vehicle's number of inspection days.
    """
    base = (
        staging.where(F.col("vehicle_id").isNotNull())
        .withColumn("_d", parse_inspection_date("inspection_date"))
        .where(F.col("_d").isNotNull())
        .select("row_id", "vehicle_id", "_d", "verdict", "inspection_type", "station_code")
    )
    info = F.struct("row_id", "_d", "verdict", "inspection_type", "station_code")
    same_day = Window.partitionBy("vehicle_id", "_d").orderBy("row_id")
    rows = base.withColumn("_next", F.lead(info).over(same_day))
    firsts = base.groupBy("vehicle_id", "_d").agg(F.min_by(info, F.col("row_id")).alias("_first"))
    by_day = Window.partitionBy("vehicle_id").orderBy("_d")
    next_day = firsts.select("vehicle_id", "_d", F.lead("_first").over(by_day).alias("_next_day"))
    failed = rows.where(F.col("verdict").isNotNull() & (F.col("verdict") != F.lit(pass_value)))
    joined = failed.join(next_day, ["vehicle_id", "_d"], "left")
    nxt = F.coalesce(F.col("_next"), F.col("_next_day"))
    return joined.select(
        "row_id",
        "vehicle_id",
        F.col("_d").alias("fail_date"),
        nxt["row_id"].alias("next_row_id"),
        F.datediff(nxt["_d"], F.col("_d")).alias("days_to_next"),
        nxt["verdict"].alias("next_verdict"),
        nxt["inspection_type"].alias("next_type"),
        F.when(nxt.isNotNull(), F.col("station_code").eqNullSafe(nxt["station_code"])).alias("same_station"),
    )


def retest_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Days to the next inspection of each failed row's vehicle, its verdict, type and station."""
    return retest_outcomes_of(staging_rows(spark, folder))


RETEST_OUTCOMES_SQL = f"""WITH {STAGING_ROWS_CTE},
b AS (SELECT row_id, vehicle_id, {date_sql('inspection_date')} AS d, verdict, inspection_type, station_code
      FROM staging WHERE vehicle_id IS NOT NULL),
o AS (SELECT *, lead(row_id) OVER w AS n_row, lead(d) OVER w AS n_d, lead(verdict) OVER w AS n_verdict,
             lead(inspection_type) OVER w AS n_type, lead(station_code) OVER w AS n_station, lead(row_id IS NOT NULL) OVER w AS has_next
      FROM b WHERE d IS NOT NULL WINDOW w AS (PARTITION BY vehicle_id ORDER BY d, row_id))
SELECT row_id, vehicle_id, d AS fail_date, n_row AS next_row_id, CAST(n_d - d AS INTEGER) AS days_to_next,
       n_verdict AS next_verdict, n_type AS next_type,
       CASE WHEN has_next THEN station_code IS NOT DISTINCT FROM n_station END AS same_station
FROM o WHERE verdict IS NOT NULL AND verdict <> 'KORRAS'"""


def case_mix_adjusted_rates_of(rows: DataFrame) -> DataFrame:
    """Observed failures against failures expected from national category rates."""
    known = rows.withColumn("_fail", fail_flag("verdict")).where(F.col("_fail").isNotNull())
    cells = known.groupBy("station_code", "category").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_fail").alias("_failed")
    )
    national = cells.groupBy("category").agg((F.sum("_failed") / F.sum("_n")).alias("_r"))
    nat = national.select(F.col("category").alias("_c"), "_r")
    joined = cells.join(nat, cells["category"].eqNullSafe(nat["_c"]))
    per = joined.groupBy("station_code").agg(
        F.sum("_n").cast("bigint").alias("n"),
        F.sum("_failed").cast("bigint").alias("observed"),
        F.sum(F.col("_n") * F.col("_r")).alias("expected"),
    )
    return per.withColumn(
        "ratio", F.when(F.col("expected") != 0, F.col("observed") / F.col("expected"))
    )


def case_mix_adjusted_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Station strictness adjusted for the category mix it inspects."""
    return case_mix_adjusted_rates_of(report_rows(spark, folder))


CASE_MIX_ADJUSTED_RATES_SQL = f"""WITH {REPORT_ROWS_CTE},
k AS (SELECT station_code, category, (verdict <> 'KORRAS') AS fail FROM report WHERE verdict IS NOT NULL),
nat AS (SELECT category, avg(CAST(fail AS INTEGER)) AS r FROM k GROUP BY category),
per AS (SELECT k.station_code, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE k.fail) AS BIGINT) AS observed,
               sum(nat.r) AS expected
        FROM k JOIN nat ON k.category IS NOT DISTINCT FROM nat.category GROUP BY k.station_code)
SELECT *, CASE WHEN expected <> 0 THEN observed / expected END AS ratio FROM per"""


def retest_pass_rates_of(staging: DataFrame, within_days: int = 30, pass_value: str = PASS_VALUE) -> DataFrame:
    """Per station of the failed row: failed rows, those followed by another
    inspection within ``within_days`` days, those whose next inspection in
    that time passed, and the pass share of the failed rows."""
    retests = retest_outcomes_of(staging, pass_value)
    stations = staging.select("row_id", "station_code")
    soon = F.col("days_to_next") <= F.lit(within_days)
    per = retests.join(stations, "row_id").groupBy("station_code").agg(
        F.count(F.lit(1)).alias("failed_rows"),
        F.count_if(soon).alias("retested"),
        F.count_if(soon & (F.col("next_verdict") == F.lit(pass_value))).alias("passed"),
    )
    return per.withColumn("pass_rate", F.col("passed") / F.col("failed_rows"))


def retest_pass_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often a failed vehicle is retested and passes within 30 days, per station."""
    return retest_pass_rates_of(staging_rows(spark, folder))


RETEST_PASS_RATES_SQL = f"""WITH o AS ({RETEST_OUTCOMES_SQL}),
s AS (WITH {STAGING_ROWS_CTE} SELECT row_id, station_code FROM staging)
SELECT s.station_code, CAST(count(*) AS BIGINT) AS failed_rows,
       CAST(count(*) FILTER (WHERE o.days_to_next <= 30) AS BIGINT) AS retested,
       CAST(count(*) FILTER (WHERE o.days_to_next <= 30 AND o.next_verdict = 'KORRAS') AS BIGINT) AS passed,
       count(*) FILTER (WHERE o.days_to_next <= 30 AND o.next_verdict = 'KORRAS') / count(*) AS pass_rate
FROM o JOIN s ON o.row_id = s.row_id GROUP BY s.station_code"""
