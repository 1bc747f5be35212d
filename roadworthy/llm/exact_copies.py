"""Exact deduplication by naming: every text gets an integer that only equal texts share.

Texts are cut into blocks of ``BLOCK_BYTES``. Blocks at the same position are
sorted together by content, and each distinct one is named by the smallest row
number that has it there. Neighbouring names are then paired, and the pairs named in
the same way, until one name is left for each text. Names stand for contents, not for
hashes of them, so two different texts can't meet, whatever their number.

Each content is reduced to one row per task before it is shuffled, so that a block
found in a third of all texts is no hot spot; joining the names back is an ordinary
join, whose large partitions Spark splits. Full contents move only in the first step.

Texts are equal when identical after lower-casing A-Z. Null counts as empty, and empty
texts are copies of each other. The copy with the largest id stays; of rows that share that
id too, the one read first.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.llm.quality_ratio import let
from roadworthy.llm.storage import numbered, stored
from roadworthy.sources.tables import read_table

BLOCK_BYTES = 4096


def normalised(text):
    """Lower-cases A-Z and nothing else; null becomes ''."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def name_contents(blocks: DataFrame, content: list[str]) -> DataFrame:
    """Replaces the ``content`` columns by ``name``, the smallest ``_corpus_row`` with that content at that ``_place``."""
    key = ["_place", *content]
    names = blocks.groupBy(*key).agg(F.min("_corpus_row").alias("name"))
    return blocks.join(names, key).drop(*content)


def name_texts(rows: DataFrame, text_col: str) -> DataFrame:
    """(_corpus_row, _blocks, name) for rows with a distinct ``_corpus_row``: equal texts have equal _blocks and name."""
    cut = lambda text: F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.length(text) / BLOCK_BYTES).cast("int") - 1, F.lit(0))),
        lambda i: F.substring(text, i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)),
    )
    blocks = rows.select("_corpus_row", let(F.encode(text_col, "UTF-8"), cut).alias("_cut"))
    blocks = blocks.select("_corpus_row", F.size("_cut").alias("_blocks"), F.posexplode("_cut").alias("_place", "_content"))
    named = stored(name_contents(blocks, ["_content"]), "block-names")
    longest = named.agg(F.max("_blocks")).first()[0] or 0
    done, width = named.where("_blocks = 1"), 1
    while width < longest:
        pairs = (
            named.where(F.col("_blocks") > width)
            .groupBy("_corpus_row", "_blocks", F.floor(F.col("_place") / 2).cast("int").alias("_place"))
            .agg(F.min_by("name", "_place").alias("_left"), F.max_by("name", "_place").alias("_right"), F.count("*").alias("_n"))
        )
        # A last block without a partner is told apart from a pair of equal ones by _n.
        named = stored(name_contents(pairs, ["_left", "_right", "_n"]), "pair-names")
        width *= 2
        done = done.unionByName(named.where(F.col("_blocks") <= width))
    return done.select("_corpus_row", "_blocks", "name")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: _corpus_row, the id, keep_id, group_size, kept and text_sha256."""
    rows = numbered(docs).select("_corpus_row", F.col(id_col).alias("_id"), normalised(F.col(text_col)).alias("_text"))
    named = stored(name_texts(rows, "_text"), "text-names")
    digests = rows.select("_corpus_row", "_id", F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256"))
    named = named.join(digests, "_corpus_row")
    first = F.struct(F.col("_id"), (-F.col("_corpus_row")).alias("r"))
    groups = named.groupBy("_blocks", "name").agg(F.max(first).alias("_keep"), F.count(F.lit(1)).alias("group_size"))
    return named.join(groups, ["_blocks", "name"]).select(
        "_corpus_row",
        F.col("_id").alias(id_col),
        F.col("_keep._id").alias("keep_id"),
        "group_size",
        (F.col("_corpus_row") == -F.col("_keep.r")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    rows = numbered(docs)
    kept = find_copies(rows, id_col, text_col).where("kept").select("_corpus_row")
    return rows.join(kept, "_corpus_row", "left_semi").drop("_corpus_row")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return find_copies(read_table(spark, folder, "documents").select("doc_id", "text")).drop("_corpus_row")


EXACT_COPIES_SQL = """
WITH t AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm
    FROM documents
)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(norm) AS text_sha256
FROM t
WINDOW w AS (PARTITION BY norm)
"""
