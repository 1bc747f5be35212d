"""Packing tokenised documents into sequences of fixed length, with little room left over.

Documents are cut into pieces of at most one sequence; only pieces that are full
sequences or the last of their document arise, so no shorter document is cut. The
pieces are dealt to groups of about ``GROUP_ITEMS``, and each group packs its own by
best fit, largest first. Sequences that are nearly full are finished. The others go
on as items of their own: several groups' leftovers meet in one group of the next
level, which packs them again, up to a single group. Each level holds only the
few sequences that the level below could not fill.

Only lengths travel between tasks, never tokens. A null or empty text is the end
token alone. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.llm.batches import map_texts
from roadworthy.llm.byte_pairs import read_vocabulary
from roadworthy.llm.storage import stored
from roadworthy.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
GROUP_ITEMS = 16_384
GROUPS_MERGED = 8
# Sequences with fewer free tokens than this are finished where they are.
NEARLY_FULL = 16
REMEMBERED_WORDS = 500_000


class WordIds(dict):
    """Remembered token ids, as bytes, of stretches between spaces.

    The vocabulary drops white space and treats what lies between on its own, so a text's
    ids are those of its stretches in a row.
    """

    def __init__(self, specification: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks are the unit of parallel work
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(specification)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*split).difference(self))
        if len(self) + len(new) > REMEMBERED_WORDS:
            self.clear()
            new = list(set().union(*split))
        for word, encoding in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False)):
            self[word] = np.array(encoding.ids, "<u4").tobytes()
        return [b"".join(map(self.__getitem__, words)) for words in split]


def cut_documents(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """One row per piece: the other columns of ``docs``, piece, start, length and ids_crc32, which replace columns of these names."""

    def prepare():
        words = WordIds(vocabulary)
        end, step = END_OF_DOCUMENT.to_bytes(4, "little"), 4 * SEQUENCE_TOKENS

        def cut(texts: list[str]) -> list[list]:
            pieces = [[(ids + end)[i : i + step] for i in range(0, len(ids) + 4, step)] for ids in words.encode(texts)]
            return [[[len(p) // 4 for p in row] for row in pieces], [[zlib.crc32(p) for p in row] for row in pieces]]

        return cut

    kept = [c for c in docs.columns if c not in (text_col, "piece", "start", "length", "ids_crc32")]
    cut = map_texts(docs, text_col, "_lengths array<bigint>, _sums array<bigint>", prepare)
    return cut.select(*kept, F.posexplode(F.arrays_zip("_lengths", "_sums")).alias("piece", "_p")).select(
        *kept,
        "piece",
        (F.col("piece").cast("bigint") * SEQUENCE_TOKENS).alias("start"),
        F.col("_p._lengths").alias("length"),
        F.col("_p._sums").alias("ids_crc32"),
    )


def best_fit(sizes: np.ndarray, room: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Packs sizes, given from large to small: for each the position of its bin's first item, and its offset there."""
    bins, offsets = np.empty(len(sizes), "i8"), np.empty(len(sizes), "i8")
    free_bins: list[list[int]] = [[] for _ in range(room + 1)]
    some = 0  # bit f is set if a bin has f free tokens
    for i, size in enumerate(sizes.tolist()):
        fitting = some >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            bin_ = free_bins[free].pop()
            if not free_bins[free]:
                some ^= 1 << free
        else:
            free, bin_ = room, i
        bins[i], offsets[i] = bin_, room - free
        free_bins[free - size].append(bin_)
        some |= 1 << (free - size)
    return bins, offsets


def pack_group(items: pd.DataFrame) -> pd.DataFrame:
    """(item, size, part) to (item, sequence_id, place, filled, part): sequences are named by their first item."""
    items = items.sort_values(["size", "item"], ascending=[False, True], ignore_index=True)
    bins, places = best_fit(items["size"].to_numpy())
    names = items["item"].to_numpy()
    filled = np.bincount(bins, items["size"], minlength=len(items)).astype("i8")
    return pd.DataFrame(
        {"item": names, "sequence_id": names[bins], "place": places, "filled": filled[bins], "part": items["part"]}
    )


def pack_items(items: DataFrame) -> DataFrame:
    """(item, size) to (item, sequence_id, place); items are distinct numbers, sizes at most one sequence."""
    groups = max(1, -(-items.count() // GROUP_ITEMS))
    left = items.select("item", "size", F.pmod(F.xxhash64("item"), F.lit(groups)).alias("part"))
    placed = None
    while True:
        packed = stored(
            left.groupBy("part").applyInPandas(
                pack_group, "item bigint, sequence_id bigint, place bigint, filled bigint, part bigint"
            ),
            "packed",
        )
        level = packed.select("item", "sequence_id", "place")
        if placed is None:
            placed = level
        else:
            above = level.toDF("_item", "_sequence", "_place")
            placed = placed.join(above, F.col("sequence_id") == F.col("_item"), "left").select(
                "item",
                F.coalesce("_sequence", "sequence_id").alias("sequence_id"),
                (F.col("place") + F.coalesce("_place", F.lit(0))).alias("place"),
            )
        if groups == 1:
            return placed
        groups = -(-groups // GROUPS_MERGED)
        left = packed.where((F.col("item") == F.col("sequence_id")) & (F.col("filled") <= SEQUENCE_TOKENS - NEARLY_FULL))
        left = left.select("item", F.col("filled").alias("size"), F.floor(F.col("part") / GROUPS_MERGED).alias("part"))


def pack_documents(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """One row per piece of each document: its place in the sequences, next to the other columns of ``docs``."""
    pieces = cut_documents(docs.drop("sequence_id", "offset"), vocabulary, text_col).withColumn("_item", F.monotonically_increasing_id())
    pieces = stored(pieces, "pieces")
    placed = pack_items(pieces.select(F.col("_item").alias("item"), F.col("length").alias("size")))
    placed = placed.select(F.col("item").alias("_item"), "sequence_id", F.col("place").alias("offset"))
    return pieces.join(placed, "_item").drop("_item")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, tokenised and packed into sequences of 4096 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pack_documents(docs, read_vocabulary("word_bpe_49k.json"))
