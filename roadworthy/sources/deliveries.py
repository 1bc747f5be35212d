"""Plain delivered text files, read in parts of any size, with each record's place in its file.

Large files are split among tasks, so no task sees where its part begins: how many records precede it, or
whether it starts inside a quoted cell that holds line breaks. Both follow from counts of each part. The number
of double quotes before a line is even outside quoted cells and odd inside them, as quotes within a
cell are doubled. So each part counts its records for either case; running sums over
the small table of parts then tell which case holds and which record number comes next.

Columns come by the names in each file's header, whose order may differ from file to file.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadworthy.schema import RAW_COLUMNS
from roadworthy.session import work_dir
from roadworthy.sources.delimited import EMPTY_SENTINEL
from roadworthy.sources.tables import path_below, write_and_read

CELL_COLUMNS = [c for c in RAW_COLUMNS if c not in ("src_file", "line_no")]
BYTE_ORDER_MARK = "\ufeff"


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file, part, at, line): each line of each file below ``folder``; ``part`` is the byte where its split starts.

    ``at`` orders the lines of a part. All comes from one scan, as another could split the files elsewhere.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )


def count_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with the counts of each line within its part, which a task reads in order, so nothing is shuffled.

    ``quotes`` are the line's own; ``odd`` is 1 if an odd number of quotes comes before it in the part. ``if_outside`` and
    ``if_inside`` count the records begun so far if the part starts outside a quoted cell, or inside one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, before = None, (0, 0, 0)
        for batch in batches:
            files, parts, texts = (batch.column(c) for c in ("file", "part", "line"))
            quotes = pc.count_substring(texts, '"').to_numpy(zero_copy_only=False).astype("i8")
            filled = ~pc.is_in(texts, pa.array(["", "\r"], texts.type)).to_numpy(zero_copy_only=False)
            changes = pc.or_(pc.not_equal(files[1:], files[:-1]), pc.not_equal(parts[1:], parts[:-1]))
            starts = [0, *(np.flatnonzero(changes.to_numpy(zero_copy_only=False)) + 1).tolist()] if len(batch) else []
            counts = np.zeros((3, len(batch)), "i8")
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                if place != (place := (files[start].as_py(), parts[start].as_py())):
                    before = (0, 0, 0)
                own = quotes[start:end]
                odd = (before[0] + np.cumsum(own) - own) % 2
                outside = before[1] + np.cumsum((odd == 0) & filled[start:end])
                inside = before[2] + np.cumsum((odd == 1) & filled[start:end])
                counts[:, start:end] = odd, outside, inside
                before = ((odd[-1] + own[-1]) % 2, outside[-1], inside[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, (quotes, *counts))], names=counted.names)

    counted = T.StructType([*lines.schema.fields, *[T.StructField(c, T.LongType()) for c in ("quotes", "odd", "if_outside", "if_inside")]])
    return lines.mapInArrow(count, counted)


def number_records(lines: DataFrame, path: str) -> DataFrame:
    """(file, line_no, record) of each record; ``path`` is a new folder for the lines with their counts.

    Blank lines outside quoted cells are no records. A file whose last quoted cell is never closed stops the job.
    The table of parts is stored as well: by its size Spark knows that it can be sent to the lines.
    """
    filled = ~F.col("line").isin("", "\r")
    counted = write_and_read(count_lines(lines), f"{path}/lines")

    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        counted.groupBy("file", "part")
        .agg(F.sum("quotes").alias("_quotes"), F.max("if_outside").alias("_outside"), F.max("if_inside").alias("_inside"))
        .withColumn("inside", F.coalesce(F.sum("_quotes").over(earlier), F.lit(0)) % 2)
        .withColumn("_starts", F.when(F.col("inside") == 0, F.col("_outside")).otherwise(F.col("_inside")))
        .withColumn("earlier", F.coalesce(F.sum("_starts").over(earlier), F.lit(0)))
    )
    parts = write_and_read(parts, f"{path}/parts")
    unclosed = parts.groupBy("file").agg((F.sum("_quotes") % 2).alias("odd")).where("odd = 1").limit(3).collect()
    if unclosed:
        raise ValueError(f"files with a quoted cell that never ends: {[r['file'] for r in unclosed]}")

    placed = (
        counted.join(parts.select("file", "part", "inside", "earlier"), ["file", "part"])
        .withColumn("within", F.col("odd") != F.col("inside"))
        .withColumn("line_no", F.col("earlier") + F.when(F.col("inside") == 0, F.col("if_outside")).otherwise(F.col("if_inside")))
    )
    whole = placed.where(~F.col("within") & (F.col("quotes") % 2 == 0) & filled).select("file", "line_no", F.col("line").alias("record"))
    # Only records with line breaks inside their cells have to be put together.
    pieces = F.array_sort(F.collect_list(F.struct("part", "at", "line")))
    joined = (
        placed.where(F.col("within") | (F.col("quotes") % 2 == 1))
        .groupBy("file", "line_no")
        .agg(F.array_join(F.transform(pieces, lambda x: x["line"]), "\n").alias("record"))
    )
    record = F.regexp_replace("record", r"\r\z", "")
    return whole.union(joined).select("file", "line_no", record.alias("record"))


def split_cells(record: str, width: int, sep: str) -> F.Column:
    """The first ``width`` cells of a record as an array: NULL for an empty cell, '' for an empty quoted one."""
    options = {
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "emptyValue": EMPTY_SENTINEL,
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    cells = F.from_csv(record, ", ".join(f"c{i} string" for i in range(width)), options)
    text = lambda c: F.when(c == EMPTY_SENTINEL, F.lit("")).otherwise(c)
    # The lambda's argument is parsed once, however many of its fields are used.
    return F.transform(F.array(cells), lambda row: F.array(*[text(row[f"c{i}"]) for i in range(width)]))[0]


def unescaped(path: F.Column) -> F.Column:
    """Characters written as % and two hexadecimal digits, in place of these."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_deliveries(spark: SparkSession, folder: str, headers: Mapping[str, str], sep: str = "\t") -> DataFrame:
    """Raw inspection rows from the delivered files below ``folder``, one for each record after the header.

    ``headers`` maps the names that headers use to our columns; several names may mean the same
    column. A column that a file lacks is NULL there. A file stops the job if its header has an unknown name or
    one column twice, or if a record has more cells than the header. ``src_file`` is the file's path below
    ``folder``, with %-escapes resolved; ``line_no`` counts records, the header being 1.
    """
    work = work_dir(spark, "deliveries", fresh=True)
    records = number_records(scan_lines(spark, folder), work)
    heads = write_and_read(records.where("line_no = 1").select("file", "record"), f"{work}/heads")
    seps = F.length("record") - F.length(F.replace("record", F.lit(sep), F.lit("")))
    width = 2 + (heads.agg(F.max(seps)).first()[0] or 0)
    known = F.create_map(*[F.lit(x) for pair in headers.items() for x in pair])
    names = F.filter(split_cells("record", width, sep), lambda name: name.isNotNull())
    heads = heads.select(
        "file", F.transform(names, lambda name: F.try_element_at(known, F.replace(name, F.lit(BYTE_ORDER_MARK), F.lit("")))).alias("columns")
    )
    wrong = heads.where(F.exists("columns", lambda c: c.isNull()) | (F.size(F.array_distinct("columns")) < F.size("columns")))
    wrong = [r["file"] for r in wrong.limit(3).collect()]
    if wrong:
        raise ValueError(f"files whose headers have unknown or repeated columns: {wrong}")

    # What holds for a whole file is settled once, in a small table that Spark can send to the records.
    files = heads.select(
        "file",
        # Once as file addresses are written, once for what the deliverer escaped.
        unescaped(unescaped(path_below(spark, folder, F.col("file")))).alias("src_file"),
        F.size("columns").alias("width"),
        *[(F.array_position("columns", c).cast("int") - 1).alias(f"_{c}") for c in CELL_COLUMNS],
    )
    cells = records.where("line_no > 1").select("file", "line_no", split_cells("record", width, sep).alias("cells"))
    too_many = F.concat(F.lit("more cells than in the header: "), "file", F.lit(" record "), F.col("line_no").cast("string"))
    return cells.join(write_and_read(files, f"{work}/files"), "file").select(
        F.when(F.get("cells", "width").isNotNull(), F.raise_error(too_many)).otherwise(F.col("src_file")).alias("src_file"),
        F.col("line_no").cast("bigint").alias("line_no"),
        *[F.get("cells", f"_{c}").alias(c) for c in CELL_COLUMNS],
    )
