"""Byte-level BPE: texts to token ids and back, with the results of the tokenizers library.

A text is cut into words by the usual pattern of byte-level vocabularies. Each new
word is merged in a contiguous array: its parts, and for each neighbouring pair of
parts the rank of their merge. The smallest rank is looked up again and again,
the boundary inside that pair is deleted, and the ranks of the two neighbouring pairs
are refreshed. Scanning is fastest for short words but quadratic, so words beyond
``LONG_WORD`` bytes take the same merges from a heap. Words repeat, so each task
remembers the ids of recent ones. Letters and digits are those of the Unicode version
of the ``regex`` library.

Null texts count as empty: no ids. Added tokens written out in a text are recognised
as the library does. Documents stay in their partition; nothing is shuffled.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import struct

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from roadworthy.llm.batches import map_texts
from roadworthy.sources.tables import read_table

WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_WORD = 100
REMEMBERED_WORDS = 500_000
NO_MERGE = 1 << 60
SPACES = re.compile(r"\s\s").search


def printable_bytes() -> dict[str, int]:
    """The characters by which vocabulary files write bytes: printable Latin-1 ones stand for themselves."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs(dict):
    """Encoder and decoder of one vocabulary file; as a dict, the remembered words and their ids as bytes."""

    def __init__(self, specification: str):
        super().__init__()
        spec = json.loads(specification)
        table = printable_bytes()
        ids = spec["model"]["vocab"]
        self.first = [0] * 256
        for char, byte in table.items():
            self.first[byte] = ids[char]
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in spec["model"]["merges"]]
        self.ranks = {a << 32 | b: rank for rank, (a, b, _) in enumerate(merges)}
        self.merged = [whole for _, _, whole in merges]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(table[c] for c in token) for token, i in ids.items()}
        self.bytes_of |= {i: content.encode() for content, i in self.added.items()}
        self.words = regex.compile(WORD).findall
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None

    def __missing__(self, chunk: str) -> bytes:
        """The ids of a space and what follows it up to the next, which may be several words."""
        words = self.words(chunk)
        if len(words) > 1:
            packed = b"".join(map(self.__getitem__, words))
        else:
            data = chunk.encode()
            parts = self.merge(data) if len(data) <= LONG_WORD else self.merge_long(data)
            packed = struct.pack(f"<{len(parts)}I", *parts)
        if len(chunk) <= LONG_WORD and "\n" not in chunk:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[chunk] = packed
        return packed

    def merge(self, word: bytes) -> list[int]:
        """Ids of a short word's parts after all merges; each part's id tells its extent."""
        rank_of, first = self.ranks.get, self.first
        parts = [first[b] for b in word]
        ranks = [rank_of(a << 32 | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NO_MERGE:
            i = ranks.index(least)
            parts[i] = part = self.merged[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] << 32 | part, NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank_of(part << 32 | parts[i + 1], NO_MERGE)
        return parts

    def merge_long(self, word: bytes) -> list[int]:
        """The same for a word of any length: linked parts, and their pairs in a heap by (rank, place)."""
        n = len(word)
        parts: list[int | None] = [self.first[b] for b in word]
        after, before = list(range(1, n + 1)), list(range(-1, n))
        heap: list[tuple[int, int, int, int]] = []

        def offer(a: int) -> None:
            if a >= 0 and (b := after[a]) < n:
                rank = self.ranks.get(parts[a] << 32 | parts[b])
                if rank is not None:
                    heapq.heappush(heap, (rank, a, parts[a], parts[b]))

        for place in range(n - 1):
            offer(place)
        while heap:
            rank, a, left, right = heapq.heappop(heap)
            if parts[a] != left or (b := after[a]) >= n or parts[b] != right:
                continue
            parts[a], parts[b] = self.merged[rank], None
            after[a] = after[b]
            before[after[b]] = a
            offer(before[a])
            offer(a)
        return [p for p in parts if p is not None]

    def encode_plain(self, text: str) -> bytes:
        if not text:
            return b""
        if SPACES(text) or text[0].isspace() or text[-1].isspace():
            return b"".join(map(self.__getitem__, self.words(text)))
        # No word crosses a single space between two other characters, so texts are looked up by such stretches.
        head, *rest = text.split(" ")
        return self[head] + b"".join([self[" " + chunk] for chunk in rest])

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not self.added_pattern or not self.added_pattern.search(text):
            return self.encode_plain(text)
        return b"".join(
            self.added[part].to_bytes(4, "little") if part in self.added else self.encode_plain(part)
            for part in self.added_pattern.split(text)
        )

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, tokens)).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (bytes: little-endian unsigned 32-bit) in place of the text."""

    def prepare():
        pairs = BytePairs(vocabulary)
        return lambda texts: [[pairs.encode(t) for t in texts]]

    return map_texts(docs, text_col, "token_ids binary", prepare)


def round_trip_digests(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with the number and SHA-256 of its ids, and the SHA-256 of what they decode to."""

    def prepare():
        pairs = BytePairs(vocabulary)

        def digest(texts: list[str]) -> list[list]:
            rows = []
            for text in texts:
                ids = pairs.encode(text)
                decoded = pairs.decode(ids).encode()
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            return [list(column) for column in zip(*rows)]

        return digest

    return map_texts(docs, text_col, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", prepare)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded with the 50,000-token byte-level vocabulary."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return round_trip_digests(docs, read_vocabulary("byte_bpe_50k.json"))
