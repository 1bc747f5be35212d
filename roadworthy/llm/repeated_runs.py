"""Line deduplication: runs of lines that occurred earlier in the corpus are deleted.

From every line on, the shortest stretch of lines with ``RUN_WORDS`` words is a window, and its
smallest line hash marks a place in the text. Neighbouring windows mostly share their mark, so marks
are few; yet wherever a run of that many words is repeated, both places have the same mark. Marks are
matched over the corpus first. From each mark found twice, the match is extended both ways: over the
windows around it whose whole content is found again. What such windows cover is a repeated run.

The first occurrence of each window stays whole, and every other line of a repeated run is deleted. So each
repeated stretch of ``RUN_WORDS`` words is still there in one piece, also where runs overlap: of texts ``X a``, ``X a b`` and
``a b``, the second keeps ``b`` and as much of ``a`` before it as a window holds, and the third nothing.

Only hashes of lines are shuffled to find runs, and no two texts are compared: a passage found in a
third of all texts is counted in each task before the shuffle.

Order is that of the rows in the first scan. Lines without words are left
alone and don't interrupt a run. Lines compare as written, apart from white space at their ends. Null
texts stay null. Repeated rows are copies: the first keeps its text. Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadworthy.llm.quality_ratio import let
from roadworthy.llm.storage import numbered, stored
from roadworthy.sources.tables import read_table

RUN_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"


def hashed_lines(docs: DataFrame, text_col: str) -> DataFrame:
    """(_corpus_row, lines): for each line with a word its place among all lines, its hash and its number of words."""
    parts = F.transform(
        F.split(text_col, "\n"),
        lambda line, i: F.struct(
            i.alias("at"), F.xxhash64(F.trim(line)).alias("hash"), F.regexp_count(line, F.lit(WORD)).alias("words")
        ),
    )
    return docs.select("_corpus_row", F.filter(parts, lambda x: x["words"] > 0).alias("lines"))


def with_windows(lines: DataFrame) -> DataFrame:
    """(_corpus_row, windows): each window's first and last line, its mark (line hash and place) and a hash of its content."""
    start = F.struct(
        F.lit(0).alias("words"),
        F.lit(0).alias("last"),
        F.lit(0).cast("bigint").alias("content"),
        F.struct(F.lit((1 << 63) - 1).alias("hash"), F.lit(0).alias("at")).alias("mark"),
    )

    def window(all_lines, line, i):
        w = F.aggregate(
            # Each line has a word at least, so the window ends within this slice.
            F.slice(all_lines, i + 1, RUN_WORDS),
            start,
            lambda w, line: F.when(w["words"] >= RUN_WORDS, w).otherwise(
                F.struct(
                    (w["words"] + line["words"]).alias("words"),
                    line["at"].alias("last"),
                    F.xxhash64(w["content"], line["hash"]).alias("content"),
                    F.least(w["mark"], F.struct(line["hash"].alias("hash"), line["at"].alias("at"))).alias("mark"),
                )
            ),
        )
        return let(w, lambda w: F.struct(line["at"].alias("first"), *[w[c].alias(c) for c in ("last", "mark", "content", "words")]))

    windows = let(F.col("lines"), lambda x: F.transform(x, lambda line, i: window(x, line, i)))
    return lines.select("_corpus_row", F.filter(windows, lambda w: w["words"] >= RUN_WORDS).alias("windows")).where(F.size("windows") > 0)


def repeated_windows(rows: DataFrame, text_col: str) -> DataFrame:
    """(_corpus_row, first, last, stays) of each window found twice or more; ``stays`` is true at its first occurrence."""
    texts = stored(with_windows(hashed_lines(rows, text_col)), "windows")
    marks = texts.select("_corpus_row", F.explode(F.array_distinct("windows.mark")).alias("mark")).select("_corpus_row", "mark.hash")
    twice = stored(marks.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "marks")
    windows = texts.select("_corpus_row", F.inline("windows"))
    around = windows.join(twice, F.col("mark.hash") == F.col("hash"), "left_semi").select("_corpus_row", "first", "last", "content")
    around = stored(around, "matches")
    place = F.struct("_corpus_row", "first")
    found = around.groupBy("content").agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    found = stored(found.select("content", "earliest"), "repeated")
    return around.join(found, "content").select("_corpus_row", "first", "last", (place == F.col("earliest")).alias("stays"))


def repeated_runs(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """(_corpus_row, later, kept): lines, counted from 0, that repeated windows cover, and those that first occurrences cover.

    Both are arrays of (first, last). Only texts with later occurrences have a row.
    """
    order = Window.partitionBy("_corpus_row", "stays").orderBy("first")
    # Windows start and end in the same order, so one that doesn't touch the one before it starts a new run.
    begins = F.coalesce(F.col("first") > F.lag("last").over(order) + 1, F.lit(True))
    runs = (
        repeated_windows(rows, text_col)
        .withColumn("begins", begins)
        .withColumn("run", F.count_if("begins").over(order))
        .groupBy("_corpus_row", "stays", "run")
        .agg(F.struct(F.min("first").alias("first"), F.max("last").alias("last")).alias("lines"))
    )
    of = lambda stays: F.collect_list(F.when(F.col("stays") == stays, F.col("lines")))
    return runs.groupBy("_corpus_row").agg(of(False).alias("later"), of(True).alias("kept")).where(F.size("later") > 0)


def delete_repeated_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with repeated runs taken out of the text, and ``deleted_lines``, the number of lines with words deleted."""
    rows = numbered(docs)
    runs = stored(repeated_runs(rows, text_col).select("_corpus_row", F.struct("later", "kept").alias("_runs")), "runs")
    covers = lambda runs, i: F.exists(runs, lambda r: i.between(r["first"], r["last"]))
    split = F.split(text_col, "\n")
    kept = F.filter(split, lambda line, i: ~(covers("_runs.later", i) & ~covers("_runs.kept", i) & line.rlike(WORD)))
    cut = F.when(F.col("_runs").isNull(), F.struct(F.col(text_col).alias("text"), F.lit(0).alias("n"))).otherwise(
        let(kept, lambda k: F.struct(F.array_join(k, "\n").alias("text"), (F.size(split) - F.size(k)).alias("n")))
    )
    # The runs grow with the corpus, so the join is one that holds neither side in memory.
    joined = rows.join(runs.hint("merge"), "_corpus_row", "left").withColumn("_cut", cut)
    return joined.withColumn(text_col, F.col("_cut.text")).withColumn("deleted_lines", F.col("_cut.n")).drop("_corpus_row", "_runs", "_cut")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document, or itself, already has."""
    return delete_repeated_runs(read_table(spark, folder, "documents").select("doc_id", "text"))
