"""Fair comparisons: inspectors, models, faults and stations set against what their vehicles lead to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadworthy.functions.labels import fail_flag
from roadworthy.functions.text import strip_whitespace
from roadworthy.operators.aggregates import min_support
from roadworthy.plans.analysis import AGE_SQL, strip_sql, vehicle_age
from roadworthy.plans.inputs import report_rows, typed_rows
from roadworthy.plans.report import STATION_FAILURE_RATES_SQL, SUPPORT, station_failure_rates_of
from roadworthy.plans.sql import REPORT_ROWS_CTE, STAGING_ROWS_CTE

WEAK_POINTS = 5


def strictness_load_correlation_of(rates: DataFrame, threshold: int = SUPPORT) -> DataFrame:
    """One row: stations with enough inspections, and how their failure rates go with their volumes.

    ``pearson`` compares the values, ``spearman`` their ranks, equal values sharing the mean of theirs. Both are NULL
    where one side doesn't vary.
    """

    def mean_rank(c: str) -> F.Column:
        return F.rank().over(Window.orderBy(c)) + (F.count(F.lit(1)).over(Window.partitionBy(c)) - 1) / 2

    stations = min_support(rates, "n_reviews", threshold).where("fail_rate is not null")
    ranked = stations.select("n_reviews", "fail_rate", mean_rank("n_reviews").alias("_load"), mean_rank("fail_rate").alias("_strict"))
    varies = (F.min("n_reviews") < F.max("n_reviews")) & (F.min("fail_rate") < F.max("fail_rate"))
    # corr() itself divides by zero where a side doesn't vary.
    together = lambda x, y: F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))
    return ranked.agg(
        F.count(F.lit(1)).alias("stations"),
        together("n_reviews", "fail_rate").alias("pearson"),
        together("_load", "_strict").alias("spearman"),
    )


def strictness_load_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether stations' strictness depends on their load."""
    return strictness_load_correlation_of(station_failure_rates_of(report_rows(spark, folder)))


STRICTNESS_LOAD_CORRELATION_SQL = f"""WITH s AS (
  SELECT n_reviews, fail_rate, rank() OVER (ORDER BY n_reviews) + (count(*) OVER (PARTITION BY n_reviews) - 1) / 2 AS a,
         rank() OVER (ORDER BY fail_rate) + (count(*) OVER (PARTITION BY fail_rate) - 1) / 2 AS b
  FROM ({STATION_FAILURE_RATES_SQL}) WHERE n_reviews > 1000 AND fail_rate IS NOT NULL)
SELECT count(*) AS stations, CASE WHEN count(DISTINCT n_reviews) > 1 AND count(DISTINCT fail_rate) > 1 THEN corr(n_reviews, fail_rate) END AS pearson,
       CASE WHEN count(DISTINCT n_reviews) > 1 AND count(DISTINCT fail_rate) > 1 THEN corr(a, b) END AS spearman FROM s"""


def inspector_case_mix_rates_of(staging: DataFrame) -> DataFrame:
    """Observed failures of each inspector against those expected from the national rate of each category and age."""
    mix = ["category", "age"]
    judged = staging.withColumns({"_fail": fail_flag("verdict"), "age": vehicle_age(F.col("first_reg_year").cast("string"))}).where("_fail is not null")
    cells = judged.groupBy("employee_id", *mix).agg(F.count(F.lit(1)).alias("n"), F.count_if("_fail").alias("failed"))
    national = cells.groupBy(*[F.col(c).alias(f"_{c}") for c in mix]).agg((F.sum("failed") / F.sum("n")).alias("_rate"))
    same = cells["category"].eqNullSafe(national["_category"]) & cells["age"].eqNullSafe(national["_age"])
    country = cells.agg((F.sum("failed") / F.sum("n")).alias("_country"))
    return (
        cells.join(national, same)
        .groupBy("employee_id")
        .agg(F.sum("n").alias("n"), F.sum("failed").alias("observed"), F.sum(F.col("n") * F.col("_rate")).alias("expected"))
        .withColumn("ratio", F.try_divide("observed", "expected"))
        .crossJoin(F.broadcast(country))
        .select("employee_id", "n", "observed", "expected", "ratio", (F.col("ratio") * F.col("_country")).alias("adjusted_rate"))
    )


def inspector_case_mix_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Inspector failure rates adjusted for the vehicle categories and ages each inspector sees."""
    return inspector_case_mix_rates_of(typed_rows(spark, folder))


_STAGING_AGE_SQL = "CASE WHEN first_reg_year BETWEEN 1900 AND 2023 THEN 2023 - first_reg_year END"
INSPECTOR_CASE_MIX_RATES_SQL = f"""WITH {STAGING_ROWS_CTE},
k AS (SELECT employee_id, (verdict <> 'KORRAS')::INT AS fail, avg((verdict <> 'KORRAS')::INT) OVER (PARTITION BY category, {_STAGING_AGE_SQL}) AS rate,
             avg((verdict <> 'KORRAS')::INT) OVER () AS country FROM staging WHERE verdict IS NOT NULL)
SELECT employee_id, count(*) AS n, sum(fail) AS observed, sum(rate) AS expected, sum(fail) / nullif(sum(rate), 0) AS ratio,
       sum(fail) / nullif(sum(rate), 0) * any_value(country) AS adjusted_rate FROM k GROUP BY 1"""


def distinct_codes() -> F.Column:
    """The different fault codes of a row, without empty ones; none for a NULL list."""
    codes = F.transform(F.split("faults", ";", -1), lambda piece: strip_whitespace(piece))
    return F.coalesce(F.array_remove(F.array_distinct(codes), ""), F.array().cast("array<string>"))


def fault_codes_by_vehicle_age_of(rows: DataFrame, band_years: int = 5) -> DataFrame:
    """How common each code is in an age band, and its lift: above 1 where it is commoner than among all vehicles."""
    age = vehicle_age()
    banded = rows.select((age - age % band_years).alias("age_from"), distinct_codes().alias("codes"))
    # Counted by set of codes first: most rows have none or a common one.
    sets = banded.groupBy("age_from", "codes").agg(F.count(F.lit(1)).alias("_n"))
    bands = sets.groupBy(F.col("age_from").alias("_band")).agg(F.sum("_n").alias("band_rows"))
    found = sets.select("age_from", "_n", F.explode("codes").alias("fault_code")).groupBy("age_from", "fault_code").agg(F.sum("_n").alias("rows"))
    overall = found.groupBy("fault_code").agg(F.sum("rows").alias("_everywhere"))
    every = bands.agg(F.sum("band_rows").alias("_all"))
    share = F.col("rows") / F.col("band_rows")
    return (
        found.join(bands, found["age_from"].eqNullSafe(bands["_band"]))
        .join(overall, "fault_code")
        .crossJoin(F.broadcast(every))
        .select(
            "age_from", "fault_code", "rows", "band_rows", share.alias("share"), (share / (F.col("_everywhere") / F.col("_all"))).alias("lift")
        )
    )


def fault_codes_by_vehicle_age(spark: SparkSession, folder: str) -> DataFrame:
    """Fault code frequencies per vehicle age band, to tell wear faults from others."""
    return fault_codes_by_vehicle_age_of(report_rows(spark, folder))


_CODES_SQL = f"list_distinct(list_filter(list_transform(string_split(coalesce(faults, ''), ';'), lambda x: {strip_sql('x')}), lambda x: x <> ''))"
FAULT_CODES_BY_VEHICLE_AGE_SQL = f"""WITH {REPORT_ROWS_CTE},
b AS (SELECT {AGE_SQL} // 5 * 5 AS age_from, {_CODES_SQL} AS codes FROM report),
n AS (SELECT age_from, count(*) AS band_rows FROM b GROUP BY 1),
c AS (SELECT age_from, fault_code, count(*) AS rows FROM (SELECT age_from, unnest(codes) AS fault_code FROM b) GROUP BY ALL)
SELECT c.age_from, fault_code, rows, band_rows, rows / band_rows AS share,
       rows / band_rows / (sum(rows) OVER (PARTITION BY fault_code) / (SELECT count(*) FROM b)) AS lift
FROM c JOIN n ON c.age_from IS NOT DISTINCT FROM n.age_from"""


def model_reliability_guide_of(staging: DataFrame, threshold: int = SUPPORT) -> DataFrame:
    """Each common make and model against vehicles of the same age, with the faults it has most in excess of these."""
    judged = staging.select(
        "make_model",
        F.coalesce(vehicle_age(F.col("first_reg_year").cast("string")), F.lit(-1)).alias("age"),
        fail_flag("verdict").alias("_fail"),
        distinct_codes().alias("codes"),
    ).where("_fail is not null")
    sets = judged.groupBy("make_model", "age", "codes").agg(F.count(F.lit(1)).alias("n"), F.count_if("_fail").alias("failed"))
    cells = sets.groupBy("make_model", "age").agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"))
    ages = cells.groupBy("age").agg(F.sum("n").alias("_all"), (F.sum("failed") / F.sum("n")).alias("_rate"))
    common = cells.where("make_model is not null").join(ages, "age")
    guide = min_support(
        common.groupBy("make_model").agg(
            F.sum("n").alias("n"), F.sum("failed").alias("observed"), F.sum(F.col("n") * F.col("_rate")).alias("expected")
        ),
        "n",
        threshold,
    )
    coded = sets.select("make_model", "age", "n", F.explode("codes").alias("code"))
    # How often vehicles of an age have a code, whatever their model.
    usual = coded.groupBy("age", "code").agg(F.sum("n").alias("_coded"))
    own = coded.join(guide.select("make_model"), "make_model", "left_semi").groupBy("make_model", "code").agg(F.sum("n").alias("_own"))
    excess = (
        own.join(common.select("make_model", "age", "n", "_all"), "make_model")
        .join(usual, ["age", "code"])
        .groupBy("make_model", "code")
        .agg(F.round(F.first("_own") - F.sum(F.col("n") * F.col("_coded") / F.col("_all")), 6).alias("excess"))
        .where("excess > 0")
    )
    weak = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("excess")).alias("x"), "code"))), 1, WEAK_POINTS)
    weak = excess.groupBy("make_model").agg(F.transform(weak, lambda x: x["code"]).alias("weak_points"))
    return guide.join(weak, "make_model", "left").select(
        "make_model",
        "n",
        "observed",
        "expected",
        F.try_divide("observed", "expected").alias("ratio"),
        F.coalesce("weak_points", F.array().cast("array<string>")).alias("weak_points"),
    )


def model_reliability_guide(spark: SparkSession, folder: str) -> DataFrame:
    """How often each make and model fails against vehicles of the same age, and its weak points."""
    return model_reliability_guide_of(typed_rows(spark, folder))


MODEL_RELIABILITY_GUIDE_SQL = f"""WITH {STAGING_ROWS_CTE},
k AS (SELECT make_model, coalesce({_STAGING_AGE_SQL}, -1) AS age, (verdict <> 'KORRAS')::INT AS fail, {_CODES_SQL} AS codes
      FROM staging WHERE verdict IS NOT NULL),
a AS (SELECT age, count(*) AS n, avg(fail) AS rate FROM k GROUP BY 1),
g AS (SELECT make_model, count(*) AS n, sum(fail) AS observed, sum(rate) AS expected FROM k JOIN a USING (age)
      WHERE make_model IS NOT NULL GROUP BY 1 HAVING count(*) > 1000),
c AS (SELECT make_model, age, unnest(codes) AS code FROM k),
s AS (SELECT age, code, count(*) / any_value(a.n) AS share FROM c JOIN a USING (age) GROUP BY ALL),
o AS (SELECT make_model, code, count(*) AS own FROM c SEMI JOIN g USING (make_model) GROUP BY ALL),
x AS (SELECT make_model, code, round(any_value(own) - sum(m.n * share), 6) AS excess
      FROM o JOIN (SELECT make_model, age, count(*) AS n FROM k GROUP BY ALL) m USING (make_model) JOIN s USING (age, code) GROUP BY ALL),
w AS (SELECT make_model, list(code ORDER BY excess DESC, code)[:5] AS weak_points FROM x WHERE excess > 0 GROUP BY 1)
SELECT make_model, n, observed, expected, observed / nullif(expected, 0) AS ratio, coalesce(weak_points, []) AS weak_points
FROM g LEFT JOIN w USING (make_model)"""
