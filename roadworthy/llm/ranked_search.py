"""Ranked search: the best documents for each item of a query table, with exact scores.

A document's score for an item sums an impact for each of the item's terms: the term's weight, which falls with the
number of documents that have it, times how much of the document it makes up. Search follows the scheme of
reading without random access:

1. Texts are read once. Of each, only its length and the terms that some item asks for are kept.
2. Each task takes its documents in shards. In a shard, every term has a list of documents by falling impact.
3. The lists of an item are read from the top, all at the same pace. What was read of a document is the least it can
   score; adding the last impact read in each list where it hasn't come up gives the most. Documents that
   can't reach the best ones any more are left out of the further reading. It ends when every document still in
   the running has its final score, so ranks and ties are settled as well.
4. The best of each shard are ranked together.

The items are the query side: they are taken in blocks of about ``BLOCK_BYTES`` of text, each against all documents.

Null texts have no terms. Documents without an id count for the weights, but are not returned. Repeated rows
are ranked each by itself, as are repeated items. Equal scores go by ascending id.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from roadworthy.llm.batches import map_texts
from roadworthy.llm.storage import stored
from roadworthy.llm.terms import ENGLISH_LETTERS, ascii_except, splitter, terms_of
from roadworthy.sources.tables import read_table

BEST = 20
BLOCK_BYTES = 8 << 20
# Entries of a shard's lists, and documents times terms of an item, are at most about these.
SHARD_ENTRIES = 1 << 22
SHARD_CELLS = 1 << 26
FIRST_READ = 256
# Percent of a text's weight that depends on its length against the mean.
LENGTH_PERCENT = 25
SATURATION = 12
TERM_CHARACTERS = ENGLISH_LETTERS + b"0123456789"


def count_asked_terms(docs: DataFrame, numbers: dict[bytes, int], text_col: str) -> DataFrame:
    """``docs`` with the number of terms, and the numbers and occurrences of the asked ones, in place of the text."""

    def prepare():
        table = splitter(ascii_except(TERM_CHARACTERS))

        def count(texts: list[str]) -> list[list]:
            lengths, terms, found = [], [], []
            for text in texts:
                counts: Counter = Counter()
                for part in terms_of(text, table):
                    counts.update(part)
                asked = [(numbers[t], n) for t, n in counts.items() if t in numbers]
                lengths.append(counts.total())
                terms.append([t for t, _ in asked])
                found.append([n for _, n in asked])
            return [lengths, terms, found]

        return count

    return map_texts(docs, text_col, "length bigint, terms array<int>, found array<bigint>", prepare)


def best_in_lists(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores of the ``BEST`` and all that tie with them, by sorted reads only.

    ``lists`` hold (documents, impacts) by falling impact, documents being numbers below ``documents``. Only scores
    from ``floor`` on are wanted.
    """
    least = np.zeros(documents, "i8")
    seen = np.zeros((documents, len(lists)), bool)
    running = np.ones(documents, bool)
    next_most = np.array([impacts[0] if len(impacts) else 0 for _, impacts in lists])
    depth, step = 0, FIRST_READ
    while True:
        for i, (docs, impacts) in enumerate(lists):
            if next_most[i]:
                read, values = docs[depth : depth + step], impacts[depth : depth + step]
                wanted = running[read]
                read, values = read[wanted], values[wanted]
                least[read] += values
                seen[read, i] = True
                next_most[i] = impacts[depth + step - 1] if depth + step < len(impacts) else 0
        depth, step = depth + step, 2 * step
        known = np.flatnonzero(running & (least > 0))
        most = least[known] + next_most.sum() - seen[known] @ next_most
        enough = floor
        if len(known) >= BEST:
            enough = max(floor, int(np.partition(least[known], -BEST)[-BEST]))
        able = most >= enough
        if next_most.sum() < max(enough, 1):  # no document that hasn't come up yet can get in
            running[:] = False
            running[known[able]] = True
            if (most[able] == least[known[able]]).all():
                return known[able], least[known[able]]


def best_of_shard(shard: dict[str, np.ndarray], items: list[Counter], weights: np.ndarray, floors: list[int]) -> Iterator[list]:
    """For each item the (score, id) of its best documents in the shard."""
    base = 1000 * shard["found"] + SATURATION * shard["norms"][shard["docs"]]
    impacts = weights[shard["terms"]] * (10**9 * shard["found"] // base)
    order = np.lexsort((-impacts, shard["terms"]))
    docs, impacts = shard["docs"][order], impacts[order]
    ends = np.cumsum(np.bincount(shard["terms"], minlength=len(weights)))
    starts = np.concatenate([[0], ends])
    for item, floor in zip(items, floors):
        lists = [(docs[starts[t] : ends[t]], n * impacts[starts[t] : ends[t]]) for t, n in item.items() if ends[t] > starts[t]]
        found, scores = best_in_lists(lists, len(shard["ids"]), floor)
        yield list(zip((-scores).tolist(), shard["ids"][found].tolist()))


def search_block(docs: DataFrame, items: list[tuple], text_col: str = "text") -> DataFrame:
    """(_item, _id, score): ``items`` are (number, text); more rows than the best of each item are returned."""
    table = splitter(ascii_except(TERM_CHARACTERS))
    counted = [Counter(t for part in terms_of(text or "", table) for t in part) for _, text in items]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*counted)))}
    wanted = [Counter({numbers[t]: n for t, n in item.items()}) for item in counted]
    kept = stored(count_asked_terms(docs, numbers, text_col), "asked-terms")

    total = kept.agg(F.count_if(F.col("length") > 0).alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("length")).first()
    having = np.zeros(len(numbers), "i8")
    # One row for each term of the block.
    for row in kept.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        having[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total.n + 2) / (2 * n + 1))) for n in having.tolist()], "i8")
    longest = max([1, *map(len, wanted)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in items]
        waiting, entries, rows = [], 0, 0

        def search() -> None:
            shard = pa.Table.from_batches(waiting).combine_chunks()
            # Documents are numbered by id, so of equal scores the smaller number wins.
            shard = shard.take(pa.compute.sort_indices(shard.column("_id")))
            column = lambda name: shard.column(name).combine_chunks()
            sizes = pa.compute.list_value_length(column("terms")).to_numpy()
            lengths = column("length").to_pylist()
            norms = [100 - LENGTH_PERCENT + LENGTH_PERCENT * n * total.n // total.length for n in lengths]
            arrays = {
                "ids": np.array(column("_id").to_pylist()),
                "norms": np.array(norms),
                "docs": np.repeat(np.arange(len(sizes)), sizes),
                "terms": column("terms").flatten().to_numpy(),
                "found": column("found").flatten().to_numpy(),
            }
            floors = [-b[BEST - 1][0] if len(b) >= BEST else 0 for b in best]
            for i, found in enumerate(best_of_shard(arrays, wanted, weights, floors)):
                best[i] = heapq.nsmallest(BEST, best[i] + found)

        for batch in batches:
            waiting.append(batch)
            entries += len(batch.column("terms").flatten())
            rows += len(batch)
            if entries > SHARD_ENTRIES or rows * longest > SHARD_CELLS:
                search()
                waiting, entries, rows = [], 0, 0
        if rows:
            search()
        found = [(items[i][0], id_, -score) for i, b in enumerate(best) for score, id_ in b]
        columns = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["_item", "_id", "score"])

    id_type = kept.schema["_id"].dataType
    types = [pa.int64(), to_arrow_type(id_type), pa.int64()]
    asked = kept.where("size(terms) > 0 and _id is not null")
    return asked.mapInArrow(run, f"_item bigint, _id {id_type.simpleString()}, score bigint")


def search(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The best documents of each item, ranked from 1: item id, rank, document id and score."""
    docs = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    numbered = items.select(F.monotonically_increasing_id().alias("_item"), F.col(item_col).alias("_item_id"), F.col(text_col).alias("_text"))
    numbered = stored(numbered, "items")
    size = numbered.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = None
    for block in range(blocks):
        rows = numbered.where(F.pmod(F.xxhash64("_item"), F.lit(blocks)) == block).select("_item", "_text").collect()
        best = stored(search_block(docs, [tuple(r) for r in rows], "_text"), "best")
        found = best if found is None else found.union(best)
    rank = F.row_number().over(Window.partitionBy("_item").orderBy(F.desc("score"), "_id"))
    ranked = found.where("score > 0").withColumn("rank", rank).where(F.col("rank") <= BEST)
    return ranked.join(numbered, "_item").select(F.col("_item_id").alias(item_col), "rank", F.col("_id").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that are most like each benchmark passage."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
