"""Intermediate tables in the shared folder of the session.

Writing a table and reading it back cuts the lineage: a lost executor costs the
current step, not everything before it, and a table that several steps read is
computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.session import work_dir
from roadworthy.sources.tables import delete_folder

# Folders that this process has written, oldest first.
written: list[str] = []


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and reads it back."""
    spark = df.sparkSession
    path = work_dir(spark, "corpus", label, fresh=True)
    written.append(path)
    # Whole texts are among what is stored: zstd takes about a third less disk for them than Parquet's default.
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def delete_written(paths: list[str], docs: DataFrame) -> list[str]:
    """Deletes those of the folders, written by this process, that ``docs`` doesn't read; returns the others."""
    files = docs.inputFiles()
    read = [path for path in paths if any(path.rpartition("/")[2] in file for file in files)]
    for path in set(paths).intersection(written).difference(read):
        delete_folder(docs.sparkSession, path)
        written.remove(path)
    return read


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_corpus_row``, a name that tables must leave to this function: a distinct number for each row in the order of the scan; unchanged if it has one.

    The numbers are written with the rows. Spark may split a later scan of the same files otherwise, as
    executors come and go, and would then number the rows anew.
    """
    return docs if "_corpus_row" in docs.columns else stored(docs.withColumn("_corpus_row", F.monotonically_increasing_id()), "numbered")


def in_fold(doc_id, parts: int, part: int):
    """Whether crc32 of the id's text leaves ``part`` when divided by ``parts``; a null id counts as ''."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % parts == part
