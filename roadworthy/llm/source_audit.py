"""Audit of how the sources of each language differ in the words they use.

1. In each language, terms found in at least ``MIN_DOCUMENTS`` documents are kept.
2. The sorted kept terms are built into minimal acyclic transducers, ``SLICE_TERMS`` terms to each, which
   take little memory and give every term its ordinal in the sorted list.
3. All texts are streamed through the transducers to count the kept terms of each source. Tasks
   get those of ``PASS_TERMS`` terms at once; a larger vocabulary takes another pass over the texts.
4. A term's share in a source, or in the whole language, is p = 1 + floor(10^9 (count + 1) / (all kept + terms kept)).
   By how much p is from another share q is floor((p - q)^2 / q). Sources are ranked by the sum of that over all
   kept terms, and the terms that are commoner in a source than in its language by their own; equal terms
   go by ordinal.

Tasks add up counts before anything is shuffled, so a source with a third of all texts adds no more rows than others.
The result has a row for each two sources of a language, so tasks may hold a number for each source of a language.

Null texts, languages and sources count as ''. A repeated row counts as a document of its own. Terms are
runs of letters a-z in either case and characters beyond ASCII; only A-Z is lower-cased.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadworthy.llm.batches import slices
from roadworthy.llm.storage import stored
from roadworthy.llm.terms import ENGLISH_LETTERS, ascii_except, splitter, terms_of
from roadworthy.llm.transducers import Transducer
from roadworthy.sources.tables import read_table

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SLICE_TERMS = 1 << 16
PASS_TERMS = 1 << 20
# Distinct terms that a task counts before it hands the counts on.
COUNTED_TERMS = 1 << 19
# Neighbouring terms whose shares are compared in one go.
CHUNK_TERMS = 1 << 12
SHARE = 10**9
COUNTS = "lang string, source string, ordinal bigint, n bigint"


def count_terms(docs: DataFrame, keys: list[str], once: bool, schema: str, report: Callable) -> DataFrame:
    """Counts the terms of (lang, source, text) by ``keys``, once for each text or all of them.

    ``report`` turns a key and its counted terms into columns; rows of the same term can come from several tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = splitter(ascii_except(ENGLISH_LETTERS))
        counts: defaultdict[tuple, Counter] = defaultdict(Counter)

        def handed_on() -> Iterator[pa.RecordBatch]:
            for key, counted in counts.items():
                columns = report(key, counted)
                same = [pa.array([k] * len(columns[0]), pa.string()) for k in key]
                yield pa.RecordBatch.from_arrays([*same, *columns], names)
            counts.clear()

        for batch in batches:
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                for text, *key in zip(*(part.column(c).to_pylist() for c in ("text", *keys))):
                    counted = counts[tuple(key)]
                    if once:
                        counted.update(set().union(*terms_of(text, table)))
                    else:
                        for terms in terms_of(text, table):
                            counted.update(terms)
                if sum(map(len, counts.values())) > COUNTED_TERMS:
                    yield from handed_on()
        yield from handed_on()

    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select("text", *keys).mapInArrow(run, schema)


def kept_terms(docs: DataFrame) -> DataFrame:
    """(lang, term) of the terms that enough documents of the language have."""

    def report(key: tuple, counted: Counter) -> list[pa.Array]:
        return [pa.array(list(counted), pa.binary()), pa.array(list(counted.values()), pa.int64())]

    found = count_terms(docs, ["lang"], True, "lang string, term binary, n bigint", report)
    return found.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_DOCUMENTS).select("lang", "term")


def build_transducers(kept: DataFrame) -> DataFrame:
    """(lang, first, terms, transducer) of each slice of the sorted terms, ``first`` being its smallest term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, terms = None, []

        def built() -> Iterator[pa.RecordBatch]:
            if terms:
                row = {"lang": lang, "first": terms[0], "terms": len(terms), "transducer": Transducer(terms).packed()}
                yield pa.RecordBatch.from_pylist([row], types)
                terms.clear()

        for batch in batches:
            for of, term in zip(batch.column("lang").to_pylist(), batch.column("term").to_pylist()):
                if of != lang or len(terms) == SLICE_TERMS:
                    yield from built()
                lang = of
                terms.append(term)
        yield from built()

    types = pa.schema([("lang", pa.string()), ("first", pa.binary()), ("terms", pa.int64()), ("transducer", pa.binary())])
    ordered = kept.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
    return ordered.mapInArrow(run, "lang string, first binary, terms bigint, transducer binary")


def passes(built: DataFrame) -> Iterator[dict[str, list[tuple[bytes, int, bytes]]]]:
    """The slices of each pass, by language: (first term, ordinal of that term, transducer), in order."""
    # One row for each slice, without its transducer.
    known = sorted((r.lang, r.first, r.terms) for r in built.select("lang", "first", "terms").collect())
    before, at, ordinals = 0, [], {}
    next_ordinal: Counter = Counter()
    for lang, first, terms in known:
        ordinals[lang, first] = next_ordinal[lang]
        next_ordinal[lang] += terms
        at.append((before // PASS_TERMS, lang, first))
        before += terms
    for number in sorted({n for n, _, _ in at}):
        own = [(lang, first) for n, lang, first in at if n == number]
        key = F.struct("lang", "first")
        bound = lambda x: F.struct(F.lit(x[0]).alias("lang"), F.lit(bytes(x[1])).alias("first"))
        found: dict[str, list] = defaultdict(list)
        for row in built.where(key.between(bound(own[0]), bound(own[-1]))).collect():
            found[row.lang].append((bytes(row.first), ordinals[row.lang, row.first], bytes(row.transducer)))
        yield {lang: sorted(parts) for lang, parts in found.items()}


def recount(docs: DataFrame, parts: dict[str, list[tuple[bytes, int, bytes]]]) -> DataFrame:
    """(lang, source, ordinal, n): occurrences of the terms that the transducers know."""
    ready: dict[tuple, Transducer] = {}

    def report(key: tuple, counted: Counter) -> list[pa.Array]:
        own = parts.get(key[0], [])
        firsts, found = [first for first, _, _ in own], []
        for term, n in counted.items():
            i = bisect_right(firsts, term) - 1
            if i >= 0:
                if (key[0], i) not in ready:
                    ready[key[0], i] = Transducer.unpack(own[i][2])
                place = ready[key[0], i].ordinal(term)
                if place is not None:
                    found.append((own[i][1] + place, n))
        return [pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], []))]

    counted = count_terms(docs, ["lang", "source"], False, COUNTS, report)
    return counted.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


def name_terms(rows: DataFrame, parts: dict[str, list[tuple[bytes, int, bytes]]]) -> DataFrame:
    """(lang, ordinal, item) for those of the (lang, ordinal) rows whose terms the transducers know."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: dict[tuple, Transducer] = {}
        for batch in batches:
            found = []
            for lang, ordinal in zip(*(batch.column(c).to_pylist() for c in ("lang", "ordinal"))):
                own = parts.get(lang, [])
                i = bisect_right([start for _, start, _ in own], ordinal) - 1
                if i >= 0:
                    if (lang, i) not in ready:
                        ready[lang, i] = Transducer.unpack(own[i][2])
                    if ordinal - own[i][1] < ready[lang, i].size:
                        found.append((lang, ordinal, ready[lang, i].term(ordinal - own[i][1]).decode()))
            columns = zip(*found) if found else ([], [], [])
            types = (pa.string(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "ordinal", "item"])

    return rows.mapInArrow(run, "lang string, ordinal bigint, item string")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 (count + 1) / total), by long division, as the product can pass 64 bits."""
    left, value = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        left = left * 1000
        value = value * 1000 + left // totals
        left = left % totals
    return value + 1


def compare_sources(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): for each two sources of a language the summed differences over all kept terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, terms, own, entries in zip(*(batch.column(c) for c in ("lang", "terms", "groups", "entries"))):
                names = own.values.field("source")
                ordinals, rows = np.unique(entries.values.field("ordinal").to_numpy(), return_inverse=True)
                table = np.zeros((len(ordinals), len(names)), "i8")
                places = pa.compute.index_in(entries.values.field("source"), names).to_numpy()
                table[rows, places] = entries.values.field("n").to_numpy()
                p = shares(table, own.values.field("total").to_numpy() + terms.as_py())
                for i, name in enumerate(names.to_pylist()):
                    apart = p[:, i : i + 1] - p
                    same = [pa.array([value] * len(names)) for value in (lang.as_py(), name)]
                    values = pa.array((apart * apart // p).sum(0))
                    yield pa.RecordBatch.from_arrays([*same, names, values], ["lang", "source", "item", "value"])

    entry = F.struct("source", "ordinal", "n")
    chunks = counts.groupBy("lang", F.floor(F.col("ordinal") / CHUNK_TERMS).alias("chunk")).agg(F.collect_list(entry).alias("entries"))
    by_lang = groups.groupBy("lang", "terms").agg(F.collect_list(F.struct("source", "total")).alias("groups"))
    made = chunks.join(by_lang, "lang").select("lang", "terms", "groups", "entries")
    sums = made.mapInArrow(run, "lang string, source string, item string, value bigint")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    # Languages without kept terms have their pairs as well.
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    return pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])


def telling_terms(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, value, ordinal) of the terms that are commoner in a source than in its language."""
    share = lambda n, total: f"1 + (cast({SHARE} as decimal(10)) * ({n} + 1)) div ({total} + terms)"
    everywhere = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("all_n"))
    in_lang = groups.groupBy("lang").agg(F.sum("total").alias("all_total"))
    return (
        counts.join(everywhere, ["lang", "ordinal"])
        .join(groups.join(in_lang, "lang"), ["lang", "source"])
        .withColumns({"p": F.expr(share("n", "total")), "q": F.expr(share("all_n", "all_total"))})
        .where("p > q")
        .select("lang", "source", F.expr("((p - q) * (p - q)) div q").alias("value"), "ordinal")
    )


def audit_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(lang, source, part, item, value, rank): part 'pair' ranks all other sources, part 'term' the most telling terms."""
    named = {"lang": lang_col, "source": source_col, "text": text_col}
    docs = docs.select([F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in named.items()])
    built = stored(build_transducers(kept_terms(docs)), "transducers")
    counts = docs.sparkSession.createDataFrame([], COUNTS)
    for parts in passes(built):
        counts = counts.union(stored(recount(docs, parts), "term-counts"))

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    groups = groups.join(built.groupBy("lang").agg(F.sum("terms").alias("terms")), "lang", "left")
    groups = stored(groups.fillna(0, ["total", "terms"]), "groups")

    rank = lambda tie: F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), tie))
    pairs = compare_sources(counts, groups).withColumn("rank", rank("item"))
    terms = stored(telling_terms(counts, groups).withColumn("rank", rank("ordinal")).where(F.col("rank") <= TOP_TERMS), "telling-terms")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    result = pairs.withColumn("part", F.lit("pair")).select(*columns)
    for parts in passes(built):
        named = name_terms(terms.select("lang", "ordinal").distinct(), parts)
        result = result.union(terms.withColumn("part", F.lit("term")).join(named, ["lang", "ordinal"]).select(*columns))
    return result


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from each other, and the terms that set each apart."""
    return audit_sources(read_table(spark, folder, "documents"))
