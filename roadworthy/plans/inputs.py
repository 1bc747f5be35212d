"""The shared front of every inspection job: raw rows, cleaned rows, staging rows.

``folder`` is the folder holding the input tables (``inspection_rows``,
``value_edits``, ``category_labels``, ``vehicle_registry``), each one Parquet
table named ``<table>.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadworthy.functions.text import concat_key, digits_to_int, digits_to_long, null_tokens
from roadworthy.operators.cleaning import apply_recipe
from roadworthy.operators.edits import step_edits
from roadworthy.operators.ids import dense_ids
from roadworthy.schema import CLEANED_COLUMNS, CLEANED_TEXT_COLUMNS, RAW_COLUMNS
from roadworthy.session import work_dir
from roadworthy.sources.tables import read_table

# Lines per ordered bucket when numbering rows in (src_file, line_no) order.
LINE_BUCKET = 1 << 16
# Holds the number of a row's bucket in its file, where rows are stored by it.
LINES = "_lines"
# Bits for the line number where a row's place is one number; the file takes those above.
FILE_LINE_BITS = 40


def raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw inspection row, repeats included, all cells as text."""
    return read_table(spark, folder, "inspection_rows").select(*RAW_COLUMNS)


def edit_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "value_edits")


def cleaning_recipe(edits: DataFrame) -> list[tuple]:
    """The eight-step cleaning recipe, with the edit list as input.

    Step 1 builds a make|model column that step 4 removes unread; Catalyst
    prunes it. Model edits ignore the make. Blank rows are removed last, after
    all edits, since an edit could in principle produce a blank.
    """
    return [
        ("add_column", "make_model", concat_key("make", "model"), 11),
        ("mass_edit", "make", step_edits(edits, 2, "make")),
        ("mass_edit", "make", step_edits(edits, 3, "make")),
        ("drop_column", "make_model"),
        ("mass_edit", "model", step_edits(edits, 5, "model")),
        ("add_column", "make_model", concat_key("make", "model"), None),
        ("remove_blank_rows", "model"),
        ("remove_blank_rows", "body_type"),
    ]


def clean(raw: DataFrame, edits: DataFrame) -> DataFrame:
    """Applies the cleaning recipe: one output row per surviving input row."""
    return apply_recipe(raw, cleaning_recipe(edits)).select(*CLEANED_COLUMNS)


def cleaned_rows(spark: SparkSession, folder: str) -> DataFrame:
    return clean(raw_rows(spark, folder), edit_list(spark, folder))


def with_null_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """'' and 'NA' cells of the text columns become NULL."""
    cols = set(columns if columns is not None else CLEANED_TEXT_COLUMNS)
    return df.select([null_tokens(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows as the report reads them: '' and 'NA' as NULL."""
    return with_null_tokens(cleaned_rows(spark, folder))


def type_staging(cleaned: DataFrame) -> DataFrame:
    """Staging types: tokens to NULL, ids to bigint and the year to int when ASCII digits."""
    df = with_null_tokens(cleaned)
    return df.select(
        *[
            digits_to_long(c).alias(c)
            if c in ("employee_id", "vehicle_id")
            else digits_to_int(c).alias(c)
            if c == "first_reg_year"
            else F.col(c)
            for c in df.columns
        ]
    )


def line_bucket() -> Column:
    """The bucket of neighbouring lines that a row belongs to within its file."""
    return F.floor(F.col("line_no") / F.lit(LINE_BUCKET))


def by_lines(df: DataFrame) -> DataFrame:
    """``df`` stored in buckets of neighbouring lines, so that ``number_rows`` shuffles none of its rows.

    For whole rows that are stored anyway: as Parquet they take about a fifth of their size in a shuffle.
    """
    spark = df.sparkSession
    name = f"lines_{uuid.uuid4().hex}"
    bucketed = df.withColumn(LINES, line_bucket())
    files = bucketed.write.format("parquet").options(path=work_dir(spark, "lines", fresh=True), compression="zstd")
    files.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "src_file", LINES).saveAsTable(name)
    stored = spark.table(name)
    # Only the name goes, as the table's files lie in a folder of their own.
    spark.sql(f"DROP TABLE {name}")
    return stored


def number_rows(df: DataFrame, id_col: str = "row_id", start: int | DataFrame = 0, keep_lines: bool = False) -> DataFrame:
    """row_id 1..N in input order (src_file by code point, then line_no).

    With ``keep_lines``, rows of ``by_lines`` keep their bucket, for more steps that need no shuffle.
    """
    lines = F.col(LINES) if LINES in df.columns else line_bucket()
    numbered = dense_ids(df, id_col, order_by=["src_file", "line_no"], buckets=[F.col("src_file"), lines], start=start)
    return numbered if keep_lines else numbered.drop(LINES)


def typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned and typed rows without row_id, for what doesn't depend on their order: numbering shuffles every row."""
    return type_staging(cleaned_rows(spark, folder))


def place_rows(df: DataFrame, files: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """``df`` with a row_id that only orders its rows like the numbers of ``number_rows``: copies of a line share one.

    It holds the place of the row's file among ``files``, which may repeat, and the line number, so no row is shuffled
    for it. ``start`` is one row with a row_id of earlier files, which all ids exceed.
    """
    place = F.row_number().over(Window.orderBy("src_file")).cast("bigint")
    files = files.select("src_file").distinct().select("src_file", place.alias("_file"))
    if start is not None:
        files = files.crossJoin(F.broadcast(start.toDF("_start"))).withColumn("_file", F.col("_file") + F.shiftright("_start", FILE_LINE_BITS))
    row_id = F.shiftleft("_file", FILE_LINE_BITS) + F.col("line_no")
    return df.join(F.broadcast(files), "src_file").select(row_id.alias("row_id"), *df.columns)


def ordered_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned and typed rows in the order of ``staging_rows``, without its shuffle (see ``place_rows``)."""
    return place_rows(typed_rows(spark, folder), raw_rows(spark, folder))


def staging_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, typed and numbered rows: the start of every load."""
    return number_rows(type_staging(cleaned_rows(spark, folder)))
