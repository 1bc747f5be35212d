"""Near-duplicate groups: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Each text gets a weighted minwise signature (see ``shingles``), in which a shingle
   counts for more the more often it occurs, and the signature is cut into bands. Texts
   with the same shingles become one node, so copies cost nothing further on.
2. Texts that share a band meet in a bucket. Each is compared with the bucket's first
   text only, on their actual shingles, and the links found are joined into groups.
   This settles nearly all buckets with work in proportion to their size.
3. Buckets that still hold several groups may hide links between members that
   both differ from the first. Each such bucket picks another text, and the members of
   other groups are compared with that one. As buckets pick differently, a text on the rim of
   a large group meets several of its members, again at a cost in proportion to the buckets.
4. What buckets still hold several groups of is joined exactly: two sets this similar
   always share one of their rarest fifth of shingles, so only texts of different
   groups that share such a rare shingle are compared. A passage that thousands of documents
   quote is common among them, and brings no pairs.

With ``BANDS`` bands of ``BAND_ROWS`` rows, a pair at 0.8 misses every bucket with a probability
of 0.00007. Groups are connected: members may be less similar to each other than to a
text between them.

A text of one to four words has one shingle. Texts without words, null ones included, are
alone in their groups. Repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadworthy.llm.batches import map_texts
from roadworthy.llm.components import connected_components
from roadworthy.llm.shingles import mix, signatures, text_shingles
from roadworthy.llm.storage import numbered, stored
from roadworthy.sources.tables import read_table

SIMILARITY = 0.8
BANDS = 24
BAND_ROWS = 5


def sign_texts(rows: DataFrame) -> DataFrame:
    """Per (_corpus_row, _text): the number of shingles, a 128-bit digest of their set, and the band hashes."""

    def prepare():
        def sign(texts: list[str]) -> list[list]:
            owner, shingles, counts = text_shingles([t.encode() for t in texts])
            found = signatures(owner, shingles, 1 + np.log2(counts), len(texts), BANDS * BAND_ROWS)
            bands = np.zeros((len(texts), BANDS), "u8") + np.arange(1, BANDS + 1, dtype="u8")
            for i in range(BAND_ROWS):
                bands = mix(bands * np.uint64(31) + found[:, i::BAND_ROWS])
            sizes = np.bincount(owner, minlength=len(texts))
            ends = np.cumsum(sizes)
            digests = []
            for values in (shingles, mix(shingles + np.uint64(1))):
                sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(values)])
                digests.append((sums[ends] - sums[ends - sizes]).view("i8"))
            return [sizes, *digests, list(bands.view("i8"))]

        return sign

    return map_texts(rows, "_text", "size bigint, digest1 bigint, digest2 bigint, bands array<bigint>", prepare)


def shingle_sets(rows: DataFrame) -> DataFrame:
    """(node, shingles): the sorted distinct shingle hashes of each (_corpus_row, _text), as packed 64-bit numbers."""

    def prepare():
        def sets(texts: list[str]) -> list[list]:
            owner, shingles, _ = text_shingles([t.encode() for t in texts])
            cuts = np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1]
            return [[part.tobytes() for part in np.split(shingles, cuts)]]

        return sets

    return map_texts(rows, "_text", "shingles binary", prepare).withColumnRenamed("_corpus_row", "node")


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose shingle sets have at least the wanted Jaccard similarity."""
    own = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = pairs.join(own("b"), "b").join(own("a"), "a")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b")):
                x, y = np.frombuffer(x.as_buffer(), "u8"), np.frombuffer(y.as_buffer(), "u8")
                if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
                    close.append(False)
                    continue
                shared = len(np.intersect1d(x, y, assume_unique=True))
                close.append(shared >= SIMILARITY * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return both.select("a", "b", "of_a", "of_b").mapInArrow(compare, "a bigint, b bigint")


def rare_shingle_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of different groups among ``members`` (node, component) that may be similar enough.

    Exact: of two sets with Jaccard similarity s, each has a share of at least s in the other, so
    they must meet within the first 1 - s of their shingles in any common order. The order here
    is from rare to common.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, component, packed in zip(*(batch.column(c) for c in ("node", "component", "shingles"))):
                shingles = np.frombuffer(packed.as_buffer(), "i8")
                fixed = [np.full(len(shingles), v, "i8") for v in (node.as_py(), component.as_py(), len(shingles))]
                yield pa.RecordBatch.from_arrays([*map(pa.array, fixed), pa.array(shingles)], ["node", "component", "size", "shingle"])

    schema = "node bigint, component bigint, size bigint, shingle bigint"
    entries = stored(members.join(sets, "node").select("node", "component", "shingles").mapInArrow(unpack, schema), "entries")
    # Only shingles found in different groups can bring a pair; the others still take their place in the order.
    spread = entries.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("found"), (F.min("component") < F.max("component")).alias("between")
    )
    place = F.row_number().over(Window.partitionBy("node").orderBy("found", "shingle"))
    first = stored(
        entries.join(spread, "shingle")
        .withColumn("place", place)
        .where((F.col("place") <= F.col("size") - F.ceil(SIMILARITY * F.col("size")) + 1) & F.col("between"))
        .select("shingle", "node", "component", "size", "place"),
        "rare",
    )
    other = first.select("shingle", *[F.col(c).alias(f"_{c}") for c in ("node", "component", "size", "place")])
    # At the first shingle that two sets share, what is left of both bounds what they can have in common.
    left = F.least(F.col("size") - F.col("place"), F.col("_size") - F.col("_place")) + 1
    enough = (1 + SIMILARITY) * left >= SIMILARITY * (F.col("size") + F.col("_size")) - 1e-6
    return (
        first.join(other, "shingle")
        .where((F.col("component") < F.col("_component")) & enough)
        .select(F.col("node").alias("a"), F.col("_node").alias("b"))
        .distinct()
    )


def open_members(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """(band, node, component) of the buckets whose members are in several groups."""
    known = buckets.join(groups, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    several = known.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    return known.join(several.select("band"), "band", "left_semi")


def second_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of a text that each bucket picks in its own way and the bucket's members in other groups."""
    picked = members.groupBy("band").agg(F.min_by(F.struct("node", "component"), F.xxhash64("node", "band")).alias("pick"))
    other = members.join(picked, "band").where(F.col("component") != F.col("pick.component"))
    return other.select(F.least("node", "pick.node").alias("a"), F.greatest("node", "pick.node").alias("b")).distinct()


def find_near_copies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(_corpus_row, group) for each row of ``docs``: group is the smallest row number among its near copies."""
    rows = numbered(docs).select("_corpus_row", F.coalesce(text_col, F.lit("")).alias("_text"))
    signed = stored(sign_texts(rows), "signatures")
    same = ["size", "digest1", "digest2"]
    named = signed.where("size > 0").groupBy(*same).agg(F.min("_corpus_row").alias("node"))
    nodes = stored(signed.select("_corpus_row", *same).join(named, same, "left").select("_corpus_row", F.coalesce("node", "_corpus_row").alias("node")), "nodes")

    banded = signed.where("size > 0").join(nodes.where("_corpus_row = node").select("_corpus_row"), "_corpus_row", "left_semi")
    banded = stored(banded.select(F.col("_corpus_row").alias("node"), F.explode("bands").alias("band")), "bands")
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = stored(banded.join(shared.select("band", "first"), "band"), "buckets")

    met = buckets.select(F.col("node").alias("_corpus_row")).distinct()
    sets = stored(shingle_sets(rows.join(met, "_corpus_row", "left_semi")), "shingle-sets")
    pairs = buckets.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(similar_pairs(pairs, sets), "links")
    groups = connected_components(links)

    second = stored(similar_pairs(second_pairs(stored(open_members(buckets, groups), "open")), sets), "links")
    if not second.isEmpty():
        links = links.union(second)
        groups = connected_components(links)

    members = open_members(buckets, groups).select("node", "component").distinct()
    more = stored(similar_pairs(rare_shingle_pairs(members, sets), sets), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    return nodes.join(groups, "node", "left").select("_corpus_row", F.coalesce("component", "node").alias("group"))


def keep_one_of_each(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the first row of each group of near copies."""
    rows = numbered(docs)
    kept = find_near_copies(rows, text_col).where("_corpus_row = group").select("_corpus_row")
    return rows.join(kept, "_corpus_row", "left_semi").drop("_corpus_row")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies, named by one member's doc_id, and the group's size."""
    docs = numbered(read_table(spark, folder, "documents").select("doc_id", "text"))
    grouped = stored(find_near_copies(docs).join(docs.select("_corpus_row", "doc_id"), "_corpus_row"), "grouped")
    named = grouped.groupBy("group").agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return grouped.join(named, "group").select("doc_id", "group_id", "group_size")
