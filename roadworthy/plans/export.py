"""Delimited text in and out: reading raw delivery files and exporting cleaned rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadworthy.plans.cleaning import CLEAN_INSPECTIONS_SQL
from roadworthy.plans.inputs import cleaned_rows
from roadworthy.schema import CLEANED_SCHEMA, RAW_SCHEMA
from roadworthy.session import work_dir
from roadworthy.sources.delimited import read_delimited, write_delimited


def read_raw(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Raw inspection rows from headed delimited files: line_no bigint, all else text."""
    return read_delimited(spark, path, RAW_SCHEMA, sep)


def read_typed(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Cleaned rows from headed delimited files, typed: tokens to NULL, ids, years and dates parsed."""
    from roadworthy.plans.staging import typed_cleaned

    return typed_cleaned(read_delimited(spark, path, CLEANED_SCHEMA, sep))


def export_cleaned(spark: SparkSession, cleaned: DataFrame, path: str, sep: str = "\t") -> DataFrame:
    """Writes cleaned rows as headed delimited files, replacing an earlier export; returns them read back."""
    write_delimited(cleaned, path, sep)
    return read_delimited(spark, path, CLEANED_SCHEMA, sep)


def export_cleaned_delimited(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Exports the cleaned rows as tab-separated files and reads them back."""
    path = out or work_dir(spark, "exports", "cleaned_tsv", fresh=True)
    return export_cleaned(spark, cleaned_rows(spark, folder), path)


# The export reads back to exactly the cleaned rows.
EXPORT_CLEANED_DELIMITED_SQL = CLEAN_INSPECTIONS_SQL
