"""The inspection report: volumes, category shares, concentration, strictness.

Every table reads the cleaned rows with '' and 'NA' as NULL (the report reads
the cleaned rows, not the loaded tables, so repeats count). Each job is a
``*_of`` function of those rows plus a ``(spark, folder)`` entry point.
Station-level steps (ranks, running sums, Gini) run on one row per station
after the rows are aggregated, never on the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadworthy.functions.labels import percent_label, rank_tag
from roadworthy.operators.aggregates import (
    column_quantiles,
    failure_counts,
    gini,
    group_counts,
    histogram,
    label_lookup,
    min_support,
    rank_rows,
    share_of_total,
)
from roadworthy.plans.inputs import cleaned_rows, report_rows
from roadworthy.plans.sql import CLEANED_ROWS_CTE, REPORT_ROWS_CTE
from roadworthy.plans.staging import typed_cleaned
from roadworthy.sources.tables import read_table

SUPPORT = 1000
FOLD_BELOW = 0.02
OTHER_CATEGORY = "Muud"
TOP_K = 5


def _nulls_last_asc(c: str):
    return F.col(c).asc_nulls_last()


# ---------------------------------------------------------------- volumes

def station_counts_of(rows: DataFrame) -> DataFrame:
    counts = group_counts(rows, ["station_code"], "n_reviews")
    return rank_rows(counts, [F.col("n_reviews").desc(), _nulls_last_asc("station_code")]).select(
        "station_code", "n_reviews", "rank"
    )


def station_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Inspections per station, ranked by volume (ties by code, NULL last)."""
    return station_counts_of(report_rows(spark, folder))


STATION_COUNTS_SQL = f"""WITH {REPORT_ROWS_CTE}
SELECT station_code, CAST(count(*) AS BIGINT) AS n_reviews,
       CAST(row_number() OVER (ORDER BY count(*) DESC, station_code ASC NULLS LAST) AS INTEGER) AS rank
FROM report GROUP BY station_code"""


def station_category_counts_of(rows: DataFrame) -> DataFrame:
    return group_counts(rows, ["station_code", "category"], "n")


def station_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Inspections per station and vehicle category."""
    return station_category_counts_of(report_rows(spark, folder))


STATION_CATEGORY_COUNTS_SQL = f"""WITH {REPORT_ROWS_CTE}
SELECT station_code, category, CAST(count(*) AS BIGINT) AS n FROM report GROUP BY station_code, category"""


def category_share_of(rows: DataFrame, labels: DataFrame, fold_below: float = FOLD_BELOW, other: str = OTHER_CATEGORY) -> DataFrame:
    """Category shares with small categories folded into ``other``."""
    first = share_of_total(group_counts(rows, ["category"], "n"))
    folded = first.select(
        F.when(F.col("share") < F.lit(fold_below), F.lit(other)).otherwise(F.col("category")).alias("category"), "n"
    )
    regrouped = share_of_total(folded.groupBy("category").agg(F.sum("n").alias("n")))
    ranked = rank_rows(regrouped, [F.col("share").desc(), _nulls_last_asc("category")], "position")
    labelled = label_lookup(ranked, "category", labels)
    return labelled.select(
        "category", F.col("n").cast("bigint").alias("n"), "share", "position", "label", percent_label("share").alias("percent")
    )


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of inspections per category, categories under 2% folded into 'Muud'."""
    return category_share_of(report_rows(spark, folder), read_table(spark, folder, "category_labels"))


CATEGORY_SHARE_SQL = f"""WITH {REPORT_ROWS_CTE},
first AS (SELECT category, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM report GROUP BY category),
folded AS (SELECT CASE WHEN share < 0.02 THEN 'Muud' ELSE category END AS category, sum(n) AS n FROM first GROUP BY 1),
shared AS (SELECT category, n, n / sum(n) OVER () AS share FROM folded)
SELECT s.category, CAST(s.n AS BIGINT) AS n, s.share,
       CAST(row_number() OVER (ORDER BY s.share DESC, s.category ASC NULLS LAST) AS INTEGER) AS position,
       coalesce(l.label, s.category) AS label,
       printf('%.1f%%', round_even(s.share * 100, 1)) AS percent
FROM shared s LEFT JOIN category_labels l ON s.category = l.code"""


# ---------------------------------------------------------- concentration

def pareto_curve_of(rows: DataFrame) -> DataFrame:
    counts = group_counts(rows, ["station_code"], "n")
    order = [F.col("n").desc(), _nulls_last_asc("station_code")]
    w = Window.orderBy(*order)
    totals = Window.partitionBy()
    return counts.select(
        "station_code",
        "n",
        F.row_number().over(w).cast("int").alias("rank"),
        (F.col("n") / F.sum("n").over(totals)).alias("share"),
        (F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) / F.sum("n").over(totals)).alias(
            "cum_share"
        ),
        (F.row_number().over(w) / F.count(F.lit(1)).over(totals)).alias("point_share"),
    )


def pareto_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Stations by volume with rank, share, cumulative share and point share."""
    return pareto_curve_of(report_rows(spark, folder))


PARETO_CURVE_SQL = f"""WITH {REPORT_ROWS_CTE},
c AS (SELECT station_code, count(*) AS n FROM report GROUP BY station_code)
SELECT station_code, CAST(n AS BIGINT) AS n,
       CAST(row_number() OVER w AS INTEGER) AS rank,
       n / sum(n) OVER () AS share,
       sum(n) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(n) OVER () AS cum_share,
       row_number() OVER w / count(*) OVER () AS point_share
FROM c WINDOW w AS (ORDER BY n DESC, station_code ASC NULLS LAST)"""


def pareto_cutoff_of(curve: DataFrame, at: float = 0.20) -> DataFrame:
    picked = curve.where(F.col("point_share") <= F.lit(at)).orderBy(F.col("rank").desc()).limit(1)
    label = F.concat(F.format_string("%.0f", F.bround(F.col("cum_share") * 100, 0)), F.lit("%"))
    return picked.select(*curve.columns, label.alias("label"))


def pareto_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """The curve point at 20% of stations: the share of the busiest fifth."""
    return pareto_cutoff_of(pareto_curve(spark, folder))


PARETO_CUTOFF_SQL = f"""WITH p AS ({PARETO_CURVE_SQL})
SELECT *, printf('%.0f', round_even(cum_share * 100, 0)) || '%' AS label
FROM p WHERE point_share <= 0.20 ORDER BY rank DESC LIMIT 1"""


def station_load_gini_of(rows: DataFrame) -> DataFrame:
    return gini(group_counts(rows, ["station_code"], "n"), "n")


def station_load_gini(spark: SparkSession, folder: str) -> DataFrame:
    """Gini coefficient of inspection volume over all stations."""
    return station_load_gini_of(report_rows(spark, folder))


STATION_LOAD_GINI_SQL = f"""WITH {REPORT_ROWS_CTE},
c AS (SELECT count(*) AS x FROM report GROUP BY station_code),
r AS (SELECT x, row_number() OVER (ORDER BY x) AS i FROM c)
SELECT (2.0 * sum(i * x) / sum(x) - (count(*) + 1)) / count(*) AS gini,
       CAST(count(*) AS BIGINT) AS stations, CAST(sum(x) AS BIGINT) AS rows FROM r"""


# ------------------------------------------------------------ strictness

def station_failure_rates_of(rows: DataFrame) -> DataFrame:
    return failure_counts(rows, ["station_code"]).select("station_code", "fail_rate", "n_reviews", "n_failed")


def station_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate, volume and failures of every station."""
    return station_failure_rates_of(report_rows(spark, folder))


STATION_FAILURE_RATES_SQL = f"""WITH {REPORT_ROWS_CTE}
SELECT station_code,
       count(*) FILTER (WHERE verdict <> 'KORRAS') / NULLIF(count(verdict), 0) AS fail_rate,
       CAST(count(*) AS BIGINT) AS n_reviews,
       CAST(count(*) FILTER (WHERE verdict <> 'KORRAS') AS BIGINT) AS n_failed
FROM report GROUP BY station_code"""

_SUPPORTED_SQL = f"""WITH s AS (SELECT * FROM ({STATION_FAILURE_RATES_SQL}) WHERE n_reviews > 1000)"""


def supported_stations(rates: DataFrame, threshold: int = SUPPORT) -> DataFrame:
    return min_support(rates, "n_reviews", threshold)


def fail_rate_mean_median_of(rates: DataFrame, threshold: int = SUPPORT) -> DataFrame:
    x = supported_stations(rates, threshold).where(F.col("fail_rate").isNotNull())
    return x.agg(
        F.avg("fail_rate").alias("mean_rate"),
        F.median("fail_rate").cast("double").alias("median_rate"),
        F.count(F.lit(1)).alias("stations"),
    )


def fail_rate_mean_median(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean and exact median of supported stations' failure rates."""
    return fail_rate_mean_median_of(station_failure_rates(spark, folder))


FAIL_RATE_MEAN_MEDIAN_SQL = f"""{_SUPPORTED_SQL}
SELECT avg(fail_rate) AS mean_rate, median(fail_rate) AS median_rate, CAST(count(fail_rate) AS BIGINT) AS stations
FROM s WHERE fail_rate IS NOT NULL"""


def fail_rate_histogram_of(rates: DataFrame, bins: int = 30, threshold: int = SUPPORT) -> DataFrame:
    return histogram(supported_stations(rates, threshold), "fail_rate", bins)


def fail_rate_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Supported stations per failure-rate bin, 30 equal bins, empty bins included."""
    return fail_rate_histogram_of(station_failure_rates(spark, folder))


FAIL_RATE_HISTOGRAM_SQL = f"""{_SUPPORTED_SQL},
x AS (SELECT fail_rate AS x FROM s WHERE fail_rate IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 29.0 AS w FROM x HAVING count(*) > 0),
binned AS (SELECT CASE WHEN b.w = 0 THEN 0 ELSE CAST(ceil((x.x - b.lo) / b.w - 0.5) AS INTEGER) END AS bin FROM x, b),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(30))
SELECT g.bin, b.lo + (g.bin - 0.5) * b.w AS lower, b.lo + (g.bin + 0.5) * b.w AS upper,
       CAST((SELECT count(*) FROM binned WHERE binned.bin = g.bin) AS BIGINT) AS stations
FROM g, b"""


def main_category_of(rows: DataFrame) -> DataFrame:
    counts = group_counts(rows, ["station_code", "category"], "n")
    per_station = Window.partitionBy("station_code")
    best = Window.partitionBy("station_code").orderBy(F.col("n").desc(), _nulls_last_asc("category"))
    return (
        counts.withColumn("station_rows", F.sum("n").over(per_station))
        .withColumn("_r", F.row_number().over(best))
        .where(F.col("_r") == 1)
        .select("station_code", "category", "n", F.col("station_rows").cast("bigint").alias("station_rows"))
    )


def main_category(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent category of each station (ties to the smallest code, NULL last)."""
    return main_category_of(report_rows(spark, folder))


MAIN_CATEGORY_SQL = f"""WITH {REPORT_ROWS_CTE},
c AS (SELECT station_code, category, count(*) AS n FROM report GROUP BY station_code, category),
r AS (SELECT *, sum(n) OVER (PARTITION BY station_code) AS station_rows,
             row_number() OVER (PARTITION BY station_code ORDER BY n DESC, category ASC NULLS LAST) AS rn FROM c)
SELECT station_code, category, CAST(n AS BIGINT) AS n, CAST(station_rows AS BIGINT) AS station_rows FROM r WHERE rn = 1"""


def _extremes(rows: DataFrame, rates: DataFrame, mains: DataFrame, strictest: bool, k: int, threshold: int) -> DataFrame:
    rate_order = F.col("fail_rate").desc_nulls_last() if strictest else F.col("fail_rate").asc_nulls_last()
    order = [rate_order, _nulls_last_asc("station_code")]
    top = supported_stations(rates, threshold).orderBy(*order).limit(k)
    top = top.withColumn("id", F.row_number().over(Window.orderBy(*order)).cast("int"))
    top = top.withColumn("tag", rank_tag("T" if strictest else "B", "id"))
    names = rows.select("station_code", "station_name").distinct()
    m = mains.select(F.col("station_code").alias("_mc"), F.col("category"))
    n = names.select(F.col("station_code").alias("_nc"), "station_name")
    out = top.join(n, top["station_code"].eqNullSafe(n["_nc"]), "left").join(
        m, top["station_code"].eqNullSafe(m["_mc"]), "left"
    )
    return out.select("id", "tag", "station_code", "station_name", "category", "fail_rate", "n_reviews")


def strictest_stations_of(rows: DataFrame, k: int = TOP_K, threshold: int = SUPPORT) -> DataFrame:
    return _extremes(rows, station_failure_rates_of(rows), main_category_of(rows), True, k, threshold)


def most_lenient_stations_of(rows: DataFrame, k: int = TOP_K, threshold: int = SUPPORT) -> DataFrame:
    return _extremes(rows, station_failure_rates_of(rows), main_category_of(rows), False, k, threshold)


def strictest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The five supported stations failing most often, tagged T1..T5, with names and main category."""
    return strictest_stations_of(report_rows(spark, folder))


def most_lenient_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The five supported stations failing least often, tagged B1..B5, with names and main category."""
    return most_lenient_stations_of(report_rows(spark, folder))


def _extremes_sql(strictest: bool) -> str:
    direction = "DESC" if strictest else "ASC"
    prefix = "T" if strictest else "B"
    return f"""WITH {REPORT_ROWS_CTE},
rates AS (SELECT station_code, count(*) FILTER (WHERE verdict <> 'KORRAS') / NULLIF(count(verdict), 0) AS fail_rate,
                 count(*) AS n_reviews FROM report GROUP BY station_code),
top AS (SELECT *, row_number() OVER (ORDER BY fail_rate {direction} NULLS LAST, station_code ASC NULLS LAST) AS id
        FROM rates WHERE n_reviews > 1000 ORDER BY id LIMIT 5),
c AS (SELECT station_code, category, count(*) AS n FROM report GROUP BY station_code, category),
m AS (SELECT station_code, category FROM
        (SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY n DESC, category ASC NULLS LAST) AS rn FROM c) WHERE rn = 1),
names AS (SELECT DISTINCT station_code, station_name FROM report)
SELECT CAST(t.id AS INTEGER) AS id, '{prefix}' || CAST(t.id AS VARCHAR) AS tag, t.station_code, n.station_name, m.category,
       t.fail_rate, CAST(t.n_reviews AS BIGINT) AS n_reviews
FROM top t LEFT JOIN names n ON t.station_code IS NOT DISTINCT FROM n.station_code
LEFT JOIN m ON t.station_code IS NOT DISTINCT FROM m.station_code"""


STRICTEST_STATIONS_SQL = _extremes_sql(True)
MOST_LENIENT_STATIONS_SQL = _extremes_sql(False)


def station_strictness_of(rows: DataFrame, k: int = TOP_K, threshold: int = SUPPORT) -> DataFrame:
    rates = station_failure_rates_of(rows)
    mains = main_category_of(rows)
    supported = supported_stations(rates, threshold)
    mean = fail_rate_mean_median_of(rates, threshold).select("mean_rate")
    tops = _extremes(rows, rates, mains, True, k, threshold).select(F.col("station_code").alias("_tc"), F.col("tag").alias("top_tag")).distinct()
    bottoms = _extremes(rows, rates, mains, False, k, threshold).select(F.col("station_code").alias("_bc"), F.col("tag").alias("bottom_tag")).distinct()
    m = mains.select(F.col("station_code").alias("_mc"), "category")
    out = (
        supported.join(m, supported["station_code"].eqNullSafe(m["_mc"]), "left")
        .join(tops, supported["station_code"].eqNullSafe(tops["_tc"]), "left")
        .join(bottoms, supported["station_code"].eqNullSafe(bottoms["_bc"]), "left")
        .crossJoin(F.broadcast(mean))
    )
    return out.select("station_code", "n_reviews", "fail_rate", "category", "top_tag", "bottom_tag", "mean_rate")


def station_strictness(spark: SparkSession, folder: str) -> DataFrame:
    """Per supported station: volume, failure rate, main category, extreme tags, overall mean."""
    return station_strictness_of(report_rows(spark, folder))


def category_failure_rates_of(rows: DataFrame, threshold: int = SUPPORT) -> DataFrame:
    rates = min_support(failure_counts(rows, ["category"]), "n_reviews", threshold)
    ranked = rank_rows(rates, [F.col("fail_rate").desc_nulls_last(), _nulls_last_asc("category")], "position")
    return ranked.select("category", "fail_rate", "n_reviews", "n_failed", "position", percent_label("fail_rate").alias("percent"))


def category_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate per category with more than 1000 inspections, most failing first."""
    return category_failure_rates_of(report_rows(spark, folder))


CATEGORY_FAILURE_RATES_SQL = f"""WITH {REPORT_ROWS_CTE},
r AS (SELECT category, count(*) FILTER (WHERE verdict <> 'KORRAS') / NULLIF(count(verdict), 0) AS fail_rate,
             CAST(count(*) AS BIGINT) AS n_reviews,
             CAST(count(*) FILTER (WHERE verdict <> 'KORRAS') AS BIGINT) AS n_failed
      FROM report GROUP BY category HAVING count(*) > 1000)
SELECT *, CAST(row_number() OVER (ORDER BY fail_rate DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS position,
       CASE WHEN fail_rate IS NOT NULL THEN printf('%.1f%%', round_even(fail_rate * 100, 1)) END AS percent
FROM r"""


# ------------------------------------------------------------ profiling

def column_profile_of(typed: DataFrame) -> DataFrame:
    """Per column: rows, nulls; for bigint and int columns min, quartiles, mean, max.

    One pass gives all but the quartiles, which take a few counting passes over the numeric columns alone.
    """
    numeric = [f.name for f in typed.schema.fields if f.dataType.simpleString() in ("bigint", "int")]
    measures = [F.struct(F.min(c), F.max(c), F.count(c), F.avg(c)).alias(f"of_{c}") for c in numeric]
    found = typed.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"filled_{c}") for c in typed.columns], *measures).first()
    ends = {c: tuple(found[f"of_{c}"])[:3] for c in numeric}
    quartiles = {r[0]: r[1:] for r in column_quantiles(typed, ends, [0.25, 0.5, 0.75])}
    rows = []
    for position, c in enumerate(typed.columns, start=1):
        low, high, filled, mean = found[f"of_{c}"] if c in quartiles else (None, None, 0, None)
        q1, median, q3 = quartiles.get(c, (None, None, None))
        number = lambda x: None if x is None else float(x)
        rows.append((position, c, found["rows"], found["rows"] - found[f"filled_{c}"], number(low), q1, median, mean, q3, number(high)))
    schema = "position int, column_name string, rows bigint, nulls bigint, min double, q1 double, median double, mean double, q3 double, max double"
    return typed.sparkSession.createDataFrame(rows, schema)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of every column of the typed cleaned rows."""
    return column_profile_of(typed_cleaned(cleaned_rows(spark, folder)))


def describe_schema_of(typed: DataFrame) -> DataFrame:
    spark = typed.sparkSession
    fields = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(typed.schema.fields, start=1)]
    meta = spark.createDataFrame(fields, "position int, column_name string, data_type string")
    return meta.crossJoin(typed.agg(F.count(F.lit(1)).alias("rows")))


def describe_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column names, positions and types of the typed cleaned rows, with the row count."""
    return describe_schema_of(typed_cleaned(cleaned_rows(spark, folder)))


def preview_rows_of(cleaned: DataFrame, n: int = 6) -> DataFrame:
    order = [F.col("src_file").asc(), F.col("line_no").asc()]
    first = cleaned.orderBy(*order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("preview_no"), *cleaned.columns)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first six cleaned rows in input order."""
    return preview_rows_of(cleaned_rows(spark, folder))


# ------------------------------------------ SQL stating each result (DuckDB)

STATION_STRICTNESS_SQL = f"""WITH {REPORT_ROWS_CTE},
rates AS (SELECT station_code, count(*) FILTER (WHERE verdict <> 'KORRAS') / NULLIF(count(verdict), 0) AS fail_rate,
                 CAST(count(*) AS BIGINT) AS n_reviews FROM report GROUP BY station_code),
sup AS (SELECT * FROM rates WHERE n_reviews > 1000),
top AS (SELECT station_code, 'T' || CAST(row_number() OVER (ORDER BY fail_rate DESC NULLS LAST, station_code ASC NULLS LAST) AS VARCHAR) AS tag,
               row_number() OVER (ORDER BY fail_rate DESC NULLS LAST, station_code ASC NULLS LAST) AS id FROM sup),
bot AS (SELECT station_code, 'B' || CAST(row_number() OVER (ORDER BY fail_rate ASC NULLS LAST, station_code ASC NULLS LAST) AS VARCHAR) AS tag,
               row_number() OVER (ORDER BY fail_rate ASC NULLS LAST, station_code ASC NULLS LAST) AS id FROM sup),
c AS (SELECT station_code, category, count(*) AS n FROM report GROUP BY station_code, category),
m AS (SELECT station_code, category FROM
        (SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY n DESC, category ASC NULLS LAST) AS rn FROM c) WHERE rn = 1),
mean AS (SELECT avg(fail_rate) AS mean_rate FROM sup)
SELECT s.station_code, s.n_reviews, s.fail_rate, m.category,
       (SELECT tag FROM top WHERE top.station_code IS NOT DISTINCT FROM s.station_code AND top.id <= 5) AS top_tag,
       (SELECT tag FROM bot WHERE bot.station_code IS NOT DISTINCT FROM s.station_code AND bot.id <= 5) AS bottom_tag,
       mean.mean_rate
FROM sup s LEFT JOIN m ON s.station_code IS NOT DISTINCT FROM m.station_code CROSS JOIN mean"""

PREVIEW_ROWS_SQL = f"""WITH {CLEANED_ROWS_CTE},
p AS (SELECT * FROM cleaned ORDER BY src_file, line_no LIMIT 6)
SELECT CAST(row_number() OVER (ORDER BY src_file, line_no) AS INTEGER) AS preview_no, * FROM p"""


def _typed_columns() -> list[tuple[str, str]]:
    from roadworthy.schema import CLEANED_COLUMNS

    types = {"line_no": "bigint", "employee_id": "bigint", "vehicle_id": "bigint", "first_reg_year": "int", "inspection_date": "date"}
    return [(c, types.get(c, "string")) for c in CLEANED_COLUMNS]


def _profile_sql() -> str:
    from roadworthy.plans.staging import READ_TYPED_CLEANED_SQL

    parts = []
    for i, (c, t) in enumerate(_typed_columns(), start=1):
        if t in ("bigint", "int"):
            stats = (
                f"CAST(min({c}) AS DOUBLE), quantile_cont({c}, 0.25), quantile_cont({c}, 0.5), avg({c}), "
                f"quantile_cont({c}, 0.75), CAST(max({c}) AS DOUBLE)"
            )
        else:
            stats = ", ".join(["CAST(NULL AS DOUBLE)"] * 6)
        parts.append(
            f"SELECT {i} AS position, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, {stats} FROM typed"
        )
    return f"WITH typed AS ({READ_TYPED_CLEANED_SQL})\n" + "\nUNION ALL ".join(parts)


def _describe_sql() -> str:
    from roadworthy.plans.staging import READ_TYPED_CLEANED_SQL

    values = ", ".join(f"({i}, '{c}', '{t}')" for i, (c, t) in enumerate(_typed_columns(), start=1))
    return (
        f"WITH typed AS ({READ_TYPED_CLEANED_SQL}), meta(position, column_name, data_type) AS (VALUES {values})\n"
        "SELECT CAST(position AS INTEGER) AS position, column_name, data_type, (SELECT CAST(count(*) AS BIGINT) FROM typed) AS rows FROM meta"
    )


COLUMN_PROFILE_SQL = _profile_sql()
DESCRIBE_SCHEMA_SQL = _describe_sql()
