"""Parquet tables: reading inputs, writing outputs, and restartable writes.

A ``TableStore`` is a folder of Parquet tables in versions. Each write goes to a
new version folder; once that is complete, a small marker names it, with the
input token the table was built from and its row count. Readers take the latest
version that has a marker, so they never see a partly written table, a stopped
write leaves the last good version in force, and frames read earlier stay
readable. A rerun skips tables that are complete for the same input. Old versions
are kept; whoever owns the folder decides when to delete them.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER_FOLDER = "_markers"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Writes (or replaces) a small text file through the cluster's file system."""
    fs, p = _hadoop_path(spark, path)
    stream = fs.create(p, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None when it does not exist."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder with its contents. Only for folders that the caller has written itself."""
    fs, p = _hadoop_path(spark, path)
    fs.delete(p, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    fs, p = _hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def path_below(spark: SparkSession, folder: str, file: Column) -> Column:
    """The part of a scanned file's address below ``folder``, still encoded as in the address."""
    fs, p = _hadoop_path(spark, folder)
    scheme = r"^[^/:]+:/+"  # local addresses are written with one slash or three
    top = re.sub(scheme, "", str(fs.getFileStatus(p).getPath().toUri().toString())).rstrip("/")
    return F.substring(F.regexp_replace(file, scheme, ""), len(top) + 2, 1 << 30)


def path_key(path: str) -> str:
    """A short name for a path, the same in every run."""
    return hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:16]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Writes a table as Parquet, replacing (``overwrite``) or adding to (``append``) what is there, or only where nothing is (``errorifexists``)."""
    # zstd takes about a third less disk than Parquet's default.
    w = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to a new folder and reads it back, which cuts its lineage and computes it once."""
    write_table(df, path, "errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that Spark knows to be empty, so joins and unions with it cost nothing."""
    return spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]).where(F.lit(False))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Gives a table exactly the declared columns, order and types."""
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def input_token(spark: SparkSession, paths: Iterable[str], params: object = None) -> str:
    """A digest of the input files (path, size, modification time) and job parameters.

    Only file metadata is read: the binary file source skips file content when
    the content column is not selected. The per-file hashes are combined by
    an order-independent aggregate (XOR and count), so a listing of millions
    of files is digested on the executors and one row reaches the driver.
    """
    parts = []
    for p in paths:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(p)
            .select(F.xxhash64("path", "length", "modificationTime").alias("_h"))
        )
        row = files.agg(F.bit_xor("_h").alias("x"), F.count(F.lit(1)).alias("n")).first()
        parts.append((p, row["x"], row["n"]))
    blob = json.dumps({"inputs": parts, "params": params}, sort_keys=True, default=str)
    return hashlib.sha256(blob.encode()).hexdigest()


class TableStore:
    """A folder of versioned Parquet tables with completion markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _markers(self, name: str) -> str:
        return f"{self.root}/{MARKER_FOLDER}/{name}"

    def marker(self, name: str) -> dict | None:
        """Token, row count and version of the latest complete write."""
        for file in reversed(list_names(self.spark, self._markers(name))):
            text = read_small_file(self.spark, f"{self._markers(name)}/{file}")
            # A stop while the marker was written leaves it without its closing brace.
            if text and text.endswith("}"):
                return json.loads(text)
        return None

    def is_complete(self, name: str, token: str) -> bool:
        m = self.marker(name)
        return bool(m and m["token"] == token)

    def new_version(self, name: str) -> str:
        """The version after all that were ever begun; zero-padded, so names sort by age."""
        begun = [int(v[1:]) for v in list_names(self.spark, f"{self.root}/{name}") if v[1:].isdigit()]
        return f"v{max(begun, default=0) + 1:09d}"

    def path(self, name: str, version: str | None = None) -> str:
        """The folder of a version, by default the latest complete one."""
        if version is None:
            m = self.marker(name)
            if m is None:
                raise FileNotFoundError(f"{self.root} has no complete table {name}")
            version = m["version"]
        return f"{self.root}/{name}/{version}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, df: DataFrame, name: str, token: str, partition_by: list[str] | None = None) -> int:
        """Writes ``df`` as the new version of table ``name``, complete for ``token``; returns its row count."""
        version = self.new_version(name)
        path = self.path(name, version)
        write_table(df, path, "errorifexists", partition_by)
        n = self.spark.read.parquet(path).count()
        body = json.dumps({"token": token, "row_count": n, "version": version})
        write_small_file(self.spark, f"{self._markers(name)}/{version}.json", body)
        return n

    def write_once(
        self, df: DataFrame, name: str, token: str, partition_by: list[str] | None = None
    ) -> tuple[int, bool]:
        """Writes ``name`` unless it is already complete for ``token``; returns (rows, written)."""
        m = self.marker(name)
        if m and m["token"] == token:
            return m["row_count"], False
        return self.write(df, name, token, partition_by), True
