"""Whole jobs: the stored report, and the clean-load-report batch run.

Both write into a ``TableStore`` folder. Every table is written next to a
completion marker keyed by a digest of the input files, so a rerun after a
stop skips the tables that are complete for the same input and replaces the
rest, and a finished run can be repeated without changing anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadworthy.operators.aggregates import counted_groups
from roadworthy.plans import report
from roadworthy.plans.inputs import cleaned_rows, type_staging, with_null_tokens
from roadworthy.plans.normalize import load_tables, write_staging
from roadworthy.plans.staging import typed_cleaned
from roadworthy.schema import TABLE_NAMES
from roadworthy.session import work_dir
from roadworthy.sources.tables import TableStore, input_token, path_key, read_table, table_path

REPORT_TABLES = [
    "station_counts",
    "category_share",
    "pareto_curve",
    "pareto_cutoff",
    "station_load_gini",
    "station_failure_rates",
    "fail_rate_mean_median",
    "fail_rate_histogram",
    "main_category",
    "station_strictness",
    "strictest_stations",
    "most_lenient_stations",
    "category_failure_rates",
    "column_profile",
    "describe_schema",
    "preview_rows",
]


def station_groups(cleaned: DataFrame) -> DataFrame:
    """The cleaned rows counted by station and category: all that the report's station and category tables need."""
    return counted_groups(with_null_tokens(cleaned), ["station_code", "station_name", "category"])


def report_tables(cleaned: DataFrame, rows: DataFrame, labels: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Builders of every report table from one cleaned table and its ``station_groups``, so all tables agree."""
    typed = typed_cleaned(cleaned)
    rates = report.station_failure_rates_of(rows)
    return {
        "station_counts": lambda: report.station_counts_of(rows),
        "category_share": lambda: report.category_share_of(rows, labels),
        "pareto_curve": lambda: report.pareto_curve_of(rows),
        "pareto_cutoff": lambda: report.pareto_cutoff_of(report.pareto_curve_of(rows)),
        "station_load_gini": lambda: report.station_load_gini_of(rows),
        "station_failure_rates": lambda: rates,
        "fail_rate_mean_median": lambda: report.fail_rate_mean_median_of(rates),
        "fail_rate_histogram": lambda: report.fail_rate_histogram_of(rates),
        "main_category": lambda: report.main_category_of(rows),
        "station_strictness": lambda: report.station_strictness_of(rows),
        "strictest_stations": lambda: report.strictest_stations_of(rows),
        "most_lenient_stations": lambda: report.most_lenient_stations_of(rows),
        "category_failure_rates": lambda: report.category_failure_rates_of(rows),
        "column_profile": lambda: report.column_profile_of(typed),
        "describe_schema": lambda: report.describe_schema_of(typed),
        "preview_rows": lambda: report.preview_rows_of(cleaned),
    }


def _token(spark: SparkSession, folder: str, tables: list[str], what: str) -> str:
    return input_token(spark, [table_path(folder, t) for t in tables], what)


def _counts(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def write_report(store: TableStore, cleaned: DataFrame, labels: DataFrame, token: str, replace: bool) -> dict[str, int]:
    """Writes every report table; ``replace`` rewrites tables that are already complete.

    The rows are counted once for all tables of stations and categories.
    """

    def put(df: DataFrame, name: str) -> int:
        return store.write(df, name, token) if replace else store.write_once(df, name, token)[0]

    put(station_groups(cleaned), "station_groups")
    tables = report_tables(cleaned, store.read("station_groups"), labels)
    return {name: put(build(), name) for name, build in tables.items()}


def inspection_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Cleans the raw rows and writes every report table, replacing earlier ones.

    The cleaned rows are written first and every table reads that one table,
    so the tables of a run are consistent with each other. Returns one row
    per written table: table_name, row_count.
    """
    store = TableStore(spark, out or work_dir(spark, "report", path_key(folder)))
    token = _token(spark, folder, ["inspection_rows", "value_edits", "category_labels"], "report")
    store.write(cleaned_rows(spark, folder), "cleaned", token)
    counts = write_report(store, store.read("cleaned"), read_table(spark, folder, "category_labels"), token, replace=True)
    return _counts(spark, [(n, counts[n]) for n in REPORT_TABLES], "table_name string, row_count bigint")


def inspection_batch_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Runs clean, load and report in order, stopping at the first failure.

    A stage whose complete output exists from an earlier run over the same
    input is skipped; a rerun after a stop finishes the remaining stages.
    Load and report both read the written cleaned table. Returns one row per
    table written or kept: stage, table_name, row_count.
    """
    store = TableStore(spark, out or work_dir(spark, "batch", path_key(folder)))
    token = _token(spark, folder, ["inspection_rows", "value_edits", "category_labels"], "batch")
    out_rows: list[tuple] = []

    n, _ = store.write_once(cleaned_rows(spark, folder), "cleaned", token)
    out_rows.append(("clean", "cleaned", n))
    cleaned = store.read("cleaned")

    # No keyed table takes the key of make and model, the longest text of a row.
    staging = write_staging(store, type_staging(cleaned.drop("make_model")), token)
    loaded = load_tables(spark, staging, store, token)
    out_rows += [("load", name, loaded[name]) for name in TABLE_NAMES]

    reported = write_report(store, cleaned, read_table(spark, folder, "category_labels"), token, replace=False)
    out_rows += [("report", name, reported[name]) for name in REPORT_TABLES]
    return _counts(spark, out_rows, "stage string, table_name string, row_count bigint")
