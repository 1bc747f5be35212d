"""Bringing plain delivered files into the tables that all jobs read."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from roadworthy.plans.normalize import load_inspection_tables
from roadworthy.sources.deliveries import CELL_COLUMNS, read_deliveries
from roadworthy.sources.tables import read_table, table_path, write_table

OWN_NAMES = {c: c for c in CELL_COLUMNS}


def ingest_delivery_files(
    spark: SparkSession,
    deliveries: str,
    folder: str,
    headers: Mapping[str, str] | None = None,
    out: str | None = None,
    sep: str = "\t",
) -> DataFrame:
    """Writes the files below ``deliveries`` as the table ``inspection_rows`` of ``folder``, then loads the seven keyed tables.

    ``folder`` holds the edit list and must not have the table yet. ``headers`` maps the names in the files' headers to
    columns; without it, files use our own names. ``out`` takes the keyed tables. Returns the written rows.
    """
    rows = read_deliveries(spark, deliveries, headers or OWN_NAMES, sep)
    write_table(rows, table_path(folder, "inspection_rows"), "errorifexists")
    load_inspection_tables(spark, folder, out)
    return read_table(spark, folder, "inspection_rows")
