"""Streaming jobs run over the inspection rows of a folder.

Each job streams the ``inspection_rows`` files of ``folder``, keeps its checkpoint and output under ``out`` (by default a
folder under the shared checkpoint root named by the job and its input) and
returns the published result. Running a job again on the same folder resumes
it: only files that arrived since its last batch are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadworthy.plans.inputs import edit_list
from roadworthy.plans.cleaning import CLEAN_INSPECTIONS_SQL
from roadworthy.plans.registry import UPSERT_VEHICLE_REGISTRY_SQL
from roadworthy.plans.sql import REPORT_ROWS_CTE, date_sql
from roadworthy.session import work_dir
from roadworthy.sources.tables import path_key, read_table
from roadworthy.streaming.arrivals import (
    DEFAULT_LOAD_TIME,
    arrivals,
    clean_arrivals,
    monthly_fail_rates_stream,
    station_counts_stream,
    vehicle_upsert_stream,
)

ROWS_PATTERN = "inspection_rows*.parquet"


def _base(spark: SparkSession, name: str, out: str | None, folder: str) -> str:
    """The job's folder: ``out``, or one named by the job and the source path under the shared root.

    So a rerun resumes from the same checkpoint, also after more files have arrived.
    """
    return out or work_dir(spark, "streams", name, path_key(folder))


def stream_clean_arrivals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Cleans rows as their files arrive, appending to the cleaned table exactly once."""
    base = _base(spark, "clean_arrivals", out, folder)
    stream = arrivals(spark, folder, ROWS_PATTERN)
    return clean_arrivals(spark, stream, edit_list(spark, folder), f"{base}/cleaned", f"{base}/checkpoint")


def stream_station_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Running per-station inspection, failure and unknown-verdict counts."""
    base = _base(spark, "station_counts", out, folder)
    stream = arrivals(spark, folder, ROWS_PATTERN)
    return station_counts_stream(spark, stream, edit_list(spark, folder), f"{base}/counts", f"{base}/checkpoint")


def stream_monthly_fail_rates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Running failure rates per inspection month, late rows included."""
    base = _base(spark, "monthly_fail_rates", out, folder)
    stream = arrivals(spark, folder, ROWS_PATTERN)
    return monthly_fail_rates_stream(spark, stream, edit_list(spark, folder), f"{base}/rates", f"{base}/checkpoint")


def stream_vehicle_upsert(
    spark: SparkSession, folder: str, out: str | None = None, load_time: str = DEFAULT_LOAD_TIME
) -> DataFrame:
    """The stored registry plus vehicles first seen in arriving rows, first row winning."""
    base = _base(spark, "vehicle_upsert", out, folder)
    stream = arrivals(spark, folder, ROWS_PATTERN)
    registry = read_table(spark, folder, "vehicle_registry")
    return vehicle_upsert_stream(
        spark, stream, edit_list(spark, folder), registry, f"{base}/log", f"{base}/checkpoint", load_time
    )


# ------------------------------------------ SQL stating each result (DuckDB)

STREAM_STATION_COUNTS_SQL = f"""WITH {REPORT_ROWS_CTE}
SELECT station_code, CAST(count(*) AS BIGINT) AS n_reviews,
       CAST(count(*) FILTER (WHERE verdict <> 'KORRAS') AS BIGINT) AS n_failed,
       CAST(count(*) FILTER (WHERE verdict IS NULL) AS BIGINT) AS n_unknown
FROM report GROUP BY station_code"""

STREAM_MONTHLY_FAIL_RATES_SQL = f"""WITH {REPORT_ROWS_CTE}
SELECT strftime({date_sql('inspection_date')}, '%Y-%m') AS inspection_month, CAST(count(*) AS BIGINT) AS n_reviews,
       CAST(count(*) FILTER (WHERE verdict <> 'KORRAS') AS BIGINT) AS n_failed,
       count(*) FILTER (WHERE verdict <> 'KORRAS') / NULLIF(count(verdict), 0) AS fail_rate
FROM report GROUP BY 1"""

# The stream results equal the batch jobs over the whole table.
STREAM_CLEAN_ARRIVALS_SQL = CLEAN_INSPECTIONS_SQL
STREAM_VEHICLE_UPSERT_SQL = UPSERT_VEHICLE_REGISTRY_SQL
