"""Sets of tables that readers see change together.

A table is made of parts, each a Parquet folder that never changes. A release names the parts of every table in one
small file, so readers see all tables of a run or none. A run adds parts, and writes anew only parts that lose rows;
what a stopped run wrote is never named, so never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadworthy.operators.ids import matching_rows
from roadworthy.sources.tables import delete_folder, list_names, no_rows, read_small_file, write_and_read, write_small_file

# Per table: its parts, with their numbers of rows.
Parts = dict[str, dict[str, int]]


class Releases:
    """The tables under one folder, as the last complete release names them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        # Folders written through this object.
        self.written: set[str] = set()

    def latest(self) -> Parts:
        for file in reversed(list_names(self.spark, f"{self.root}/_releases")):
            text = read_small_file(self.spark, f"{self.root}/_releases/{file}")
            # A stop while the file was written leaves it without its last line break.
            if text and text.endswith("\n"):
                return json.loads(text)
        return {}

    def path(self, name: str, part: str) -> str:
        return f"{self.root}/{name}/{part}"

    def read_parts(self, name: str, parts: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
        """The rows of some parts; without parts, no rows of the given schema."""
        if not parts and schema is not None:
            return no_rows(self.spark, schema)
        rows = self.spark.read.parquet(*[self.path(name, part) for part in parts])
        return rows if schema is None else rows.select(*schema.fieldNames())

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        return self.read_parts(name, list(self.latest().get(name, {})), schema)

    def draft(self) -> Draft:
        return Draft(self)

    def unused(self) -> list[str]:
        """Folders that the last release doesn't name: replaced parts, and what stopped runs left."""
        tables = self.latest()
        names = [name for name in list_names(self.spark, self.root) if not name.startswith("_")]
        return [self.path(n, part) for n in names for part in list_names(self.spark, f"{self.root}/{n}") if part not in tables.get(n, {})]

    def drop_unused(self) -> list[str]:
        """Deletes the unused folders that were written through this object; returns the others, for their owner to delete.

        Frames that were read from an earlier release can't be used afterwards.
        """
        unused = self.unused()
        for path in self.written.intersection(unused):
            delete_folder(self.spark, path)
            self.written.remove(path)
        return self.unused()


class Draft:
    """The next release in the making: the last one, with parts added and rows taken out. Readers see it once published."""

    def __init__(self, releases: Releases):
        self.releases = releases
        self.last = releases.latest()
        self.next = {name: dict(parts) for name, parts in self.last.items()}

    def others(self, name: str, part: str, schema: T.StructType) -> DataFrame:
        """The table in the last release, without what this draft, ``part``, adds."""
        return self.releases.read_parts(name, list(self.last.get(name, {})), schema)

    def read(self, name: str) -> DataFrame:
        return self.releases.read_parts(name, list(self.next[name]))

    def put(self, df: DataFrame, name: str, part: str = "") -> DataFrame:
        """Adds rows to a table; returns them as written."""
        own = uuid.uuid4().hex
        path = self.releases.path(name, own)
        self.releases.written.add(path)
        rows = write_and_read(df, path)
        parts, n = self.next.setdefault(name, {}), rows.count()
        # A table needs one part to have columns; further empty ones aren't named.
        if n or not parts:
            parts[own] = n
        return rows

    def write(self, df: DataFrame, name: str, token: str = "") -> int:
        """Replaces a table; returns its number of rows."""
        self.next[name] = {}
        self.put(df, name)
        return self.count(name)

    def remove(self, name: str, gone: DataFrame, keys: Sequence[str]) -> None:
        """Takes out the rows whose keys are in ``gone``, NULL equal to NULL. Parts without such rows stay as they are."""
        part = F.regexp_extract("_metadata.file_path", r"/([0-9a-f]{32})/[^/]*$", 1).alias("_part")
        hit = matching_rows(self.read(name).select(*keys, part), gone, keys, "left_semi").select("_part").distinct()
        parts = [row["_part"] for row in hit.collect()]
        if parts:
            rows = self.releases.read_parts(name, parts)
            self.next[name] = {p: n for p, n in self.next[name].items() if p not in parts}
            self.put(matching_rows(rows, gone, keys, "left_anti"), name)

    def count(self, name: str) -> int:
        return sum(self.next.get(name, {}).values())

    def publish(self) -> None:
        number = len(list_names(self.releases.spark, f"{self.releases.root}/_releases")) + 1
        write_small_file(self.releases.spark, f"{self.releases.root}/_releases/{number:09d}.json", json.dumps(self.next) + "\n")
