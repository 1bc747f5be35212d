"""Groups of texts whose 64-bit similarity fingerprints differ in few bits, over any chain of such links.

A text's fingerprint has a bit set where more than half of the hashes of its three-word
shingles have it set. All fingerprints within ``MAX_BITS`` of each other are found by a generalised
pigeonhole search:

1. Bits that tend to agree are put into groups of eight. From the values found in each
   group follows how far two fingerprints of this corpus are apart there.
2. Dynamic programming joins the groups into partitions and gives each a threshold. If the
   thresholds, each plus one, add up to ``MAX_BITS`` + 1, two fingerprints that are close enough are
   within the threshold in one partition at least. Of all such choices it takes the one with the fewest
   probes and expected candidates for this many fingerprints, so the search stays near linear as they grow.
3. Each fingerprint probes every partition for all values within its threshold. Those that meet
   are compared in full.

Texts with equal fingerprints are one node. A dense group, such as thousands of slightly edited
copies, would still meet in all pairs; so what meets at a value is first compared with one
fingerprint there, and then only with those that this has not yet brought into the same component.

Tables with a row per fingerprint are merged, not broadcast, so that the memory of Spark's driver doesn't grow with them.

A text of one or two words has one shingle with all of them. Texts without words, null and
empty ones included, have fingerprint zero and are linked like any other. Repeated rows are linked
with each other. Rows without an id take part; a component of such rows alone has a null id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.llm.batches import map_texts
from roadworthy.llm.components import connected_components
from roadworthy.llm.storage import stored
from roadworthy.llm.terms import SPACES, splitter, terms_of
from roadworthy.sources.tables import read_table

BITS = 64
MAX_BITS = 3
GROUP_BITS = 8
SHINGLE_WORDS = 3
HASH_SEED = 42
# A candidate pair is shuffled, compared and deduplicated; it weighs as much as this many probes.
CANDIDATE_COST = 100


def fingerprint(text: str, table: bytes) -> int:
    """The fingerprint as a signed 64-bit number."""
    ones, shingles, before = np.zeros(BITS, "i8"), 0, []
    for words in terms_of(text, table):
        words = before + words
        before = words[1 - SHINGLE_WORDS :]
        if len(words) >= SHINGLE_WORDS:
            hashes = shingle_hashes(words, SHINGLE_WORDS)
            ones += bits_of(hashes).sum(0, dtype="i8")
            shingles += len(hashes)
    if before and not shingles:
        ones, shingles = bits_of(shingle_hashes(before, len(before)))[0], 1
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<i8")[0])


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of every run of ``size`` words, joined by spaces."""
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends])[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist())], "<u8")


def bits_of(numbers: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones for each number, lowest bit first."""
    return np.unpackbits(numbers.view("u1").reshape(-1, 8), axis=1, bitorder="little")


def fingerprint_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint`` (bigint) in place of the text."""

    def prepare():
        table = splitter(SPACES)
        return lambda texts: [[fingerprint(text, table) for text in texts]]

    return map_texts(docs, text_col, "fingerprint bigint", prepare)


def count_over(prints: DataFrame, size: int, count: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``count`` over all fingerprints: it gets the bits of some and returns ``size`` numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, "i8")
        for batch in batches:
            total += count(bits_of(np.ascontiguousarray(batch.column(0).to_numpy())))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["at", "n"])

    sums = prints.select("fingerprint").mapInArrow(run, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n"))
    found = np.zeros(size, "i8")
    for row in sums.collect():
        found[row["at"]] = row["n"]
    return found


def correlated_groups(both: np.ndarray, n: int) -> np.ndarray:
    """Groups of ``GROUP_BITS`` bits that go together, from how many fingerprints have each two bits set."""
    share = both / n
    varies = share - np.outer(share.diagonal(), share.diagonal())
    spread = np.sqrt(np.maximum(varies.diagonal(), 1e-12))
    related = np.abs(varies) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, groups = set(range(BITS)), []
    while free:
        left = sorted(free)
        group = [max(left, key=lambda bit: related[bit, left].max())]
        while len(group) < GROUP_BITS:
            group.append(max(free.difference(group), key=lambda bit: (related[bit, group].sum(), -bit)))
        groups.append(group)
        free.difference_update(group)
    return np.array(groups)


def group_distances(values: np.ndarray) -> np.ndarray:
    """For each group, the share of all pairs that are 0, 1, ... bits apart there; ``values`` counts each group's values."""
    each = np.arange(1 << GROUP_BITS)
    apart = np.bitwise_count(each[:, None] ^ each)
    shares = values / values.sum(1, keepdims=True)
    return np.array([np.bincount(apart.ravel(), np.outer(s, s).ravel(), GROUP_BITS + 1) for s in shares])


def choose_partitions(distances: np.ndarray, n: int) -> list[tuple[int, int, int]]:
    """(first group, group after the last, threshold) of each partition that is probed, by least expected cost.

    Groups are gone through in order. For each number of groups and each sum of thresholds, only the
    cheapest way to get there is kept.
    """
    best: dict[tuple[int, int], tuple[float, list]] = {(0, 0): (0.0, [])}
    for end in range(1, len(distances) + 1):
        for start in range(end):
            near = reduce(np.convolve, distances[start:end])
            width = (end - start) * GROUP_BITS
            for threshold in range(-1, MAX_BITS):
                probes = sum(comb(width, bits) for bits in range(threshold + 1))
                cost = n * probes + CANDIDATE_COST * n * n / 2 * near[: threshold + 1].sum()
                for spent in range(MAX_BITS + 1 - threshold):
                    if (start, spent) in best:
                        before, partitions = best[start, spent]
                        new = partitions + [(start, end, threshold)] if probes else partitions
                        key = (end, spent + threshold + 1)
                        best[key] = min(best.get(key, (np.inf, [])), (before + cost, new))
    return best[len(distances), MAX_BITS + 1][1]


def plan_probes(prints: DataFrame) -> list[tuple[int, list[int]]]:
    """For each partition its bits as a mask, and what to flip in them to get all values within its threshold."""
    together = count_over(prints, BITS * BITS, lambda bits: (bits.T.astype("f8") @ bits).astype("i8").ravel())
    together = together.reshape(BITS, BITS)
    n = prints.count()
    groups = correlated_groups(together, n)
    size, places = 1 << GROUP_BITS, 1 << np.arange(GROUP_BITS)

    def group_values(bits: np.ndarray) -> np.ndarray:
        values = bits[:, groups] @ places + size * np.arange(len(groups))
        return np.bincount(values.ravel(), minlength=size * len(groups))

    values = count_over(prints, size * len(groups), group_values).reshape(len(groups), size)
    signed = lambda bits: int(np.array([sum(1 << int(b) for b in bits)], "u8").view("i8")[0])
    return [
        (signed(own := groups[start:end].ravel()), [signed(f) for k in range(threshold + 1) for f in combinations(own, k)])
        for start, end, threshold in choose_partitions(group_distances(values), n)
    ]


def close(a: str | Column, b: str | Column) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MAX_BITS


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """(node, component) of the distinct fingerprints in ``prints`` that are close to another one."""
    key = ["part", "value"]
    plan = plan_probes(prints)
    at = lambda part, mask: F.struct(F.lit(part).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value"))
    own = prints.select("fingerprint", F.explode(F.array(*[at(i, mask) for i, (mask, _) in enumerate(plan)])).alias("_at"))
    # The smallest fingerprint that has each value speaks for it.
    spoken = own.groupBy("_at.part", "_at.value").agg(F.min("fingerprint").alias("first"), F.count(F.lit(1)).alias("n"))
    fingerprint = F.col("fingerprint")

    def near_values(part: int, mask: int, flips: list[int]) -> Column:
        value = lambda flip: fingerprint.bitwiseAND(F.lit(mask)).bitwiseXOR(flip).alias("value")
        entry = lambda flip: F.struct(F.lit(part).alias("part"), value(flip), (flip == 0).alias("member"))
        return F.transform(F.lit(flips).cast("array<bigint>"), entry)

    probes = prints.select("fingerprint", F.inline(F.concat(*[near_values(i, *found) for i, found in enumerate(plan)])))
    met = stored(probes.join(stored(spoken, "probed-values").hint("merge"), key).where("not member or n > 1"), "probes-met")
    links = met.where((F.col("fingerprint") != F.col("first")) & close("fingerprint", "first"))
    links = stored(links.select(F.col("first").alias("a"), F.col("fingerprint").alias("b")).distinct(), "links")
    groups = connected_components(links)

    several = met.where("n > 1").join(groups.hint("merge"), F.col("fingerprint") == F.col("node"), "left")
    several = several.select(*key, "member", "first", "fingerprint", F.coalesce("component", "fingerprint").alias("component"))
    mixed = several.groupBy(*key).agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    several = stored(several.join(mixed.select(*key).hint("merge"), key, "left_semi"), "mixed-values")
    members = several.where("member and fingerprint != first").select(*key, F.col("fingerprint").alias("other"), F.col("component").alias("_component"))
    more = several.join(members.hint("merge"), key).where((F.col("component") != F.col("_component")) & close("fingerprint", "other"))
    more = stored(more.select(F.col("fingerprint").alias("a"), F.col("other").alias("b")).distinct(), "links")
    return groups if more.isEmpty() else connected_components(links.union(more))


def find_linked_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, its fingerprint in hex, and component_id, the smallest id it is linked with."""
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    rows = stored(fingerprint_texts(texts, "_text"), "fingerprints")
    nodes = stored(rows.groupBy("fingerprint").agg(F.min("_id").alias("_smallest")), "distinct-fingerprints")
    if not nodes.isEmpty():
        linked = nodes.join(link_fingerprints(nodes).hint("merge"), F.col("fingerprint") == F.col("node"), "left")
        linked = linked.select("fingerprint", "_smallest", F.coalesce("component", "fingerprint").alias("component"))
        named = linked.groupBy("component").agg(F.min("_smallest").alias("_smallest"))
        # Stored, so that Spark can split the join where many texts share a fingerprint.
        nodes = stored(linked.drop("_smallest").join(named.hint("merge"), "component").drop("component"), "named-fingerprints")
    return rows.join(nodes.hint("merge"), "fingerprint").select(
        F.col("_id").alias(id_col),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("_smallest").alias("component_id"),
    )


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and component."""
    return find_linked_texts(read_table(spark, folder, "documents"))
