"""Linked fingerprints, the source audit and ranked search against brute force, on texts made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from roadworthy.llm import fingerprints, ranked_search, source_audit, terms, transducers

SCHEMA = "doc_id bigint, text string, lang string, source string, part string, value int, terms string, component string"


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def linked(rows: list[tuple]) -> dict:
    """(fingerprint, component) for each (id, text), comparing all pairs."""
    prints = {}
    for id_, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[id_] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    groups = {id_: {id_} for id_ in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 3 and groups[a] is not groups[b]:
                joined = groups[a] | groups[b]
                groups |= dict.fromkeys(joined, joined)
    return {id_: (f"{p:016x}", min(groups[id_])) for id_, p in prints.items()}


def audited(rows: list[tuple]) -> set:
    """The audit's result for (text, lang, source) rows, from its definition."""
    rows = [[x or "" for x in row] for row in rows]
    found = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text)) for text, _, _ in rows]
    having, counts, everywhere = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for words, (_, lang, _) in zip(found, rows):
        having[lang].update(set(words))
    for words, (_, lang, source) in zip(found, rows):
        kept = Counter(w for w in words if having[lang][w] >= 3)
        counts[lang, source].update(kept)
        everywhere[lang].update(kept)
    result = set()
    for (lang, source), own in counts.items():
        terms_kept = sorted((w for w, n in having[lang].items() if n >= 3), key=str.encode)
        share = lambda c, w: 1 + 10**9 * (c[w] + 1) // (c.total() + len(terms_kept))
        apart = lambda p, q: (p - q) ** 2 // q
        pairs = [
            (sum(apart(share(own, w), share(other, w)) for w in terms_kept), item)
            for (other_lang, item), other in counts.items()
            if other_lang == lang and item != source
        ]
        telling = [(share(own, w), share(everywhere[lang], w), w) for w in terms_kept if own[w]]
        telling = [(apart(p, q), w) for p, q, w in telling if p > q]
        for part, values in (("pair", pairs), ("term", telling)):
            ordered = sorted(values, key=lambda x: (-x[0], x[1].encode()))
            result |= {(lang, source, part, w, v, i + 1) for i, (v, w) in enumerate(ordered) if part == "pair" or i < 200}
    return result


def ranked(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    """(item, rank, id, score) of the twenty best documents of each item, scoring all of them."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    counts = [(id_, Counter(split(text))) for id_, text in docs]
    n, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    result = []
    for item, text in items:
        scores = []
        for id_, c in counts:
            if id_ is not None and c:
                m = 75 + 25 * c.total() * n // length
                weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1)))
                scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in split(text)), id_))
        best = sorted(s for s in scores if s[0] < 0)[:20]
        result += [(item, i + 1, id_, -s) for i, (s, id_) in enumerate(best)]
    return result


def texts(seed: int, n: int) -> list[str | None]:
    draw = random.Random(seed)
    words = ["Ab", "ab", "é", "É", "kilo", "lima-4", "mike", "n0v", "x_y", "ōsaka", "oscar", "papa", "\u00a0", "zulu's"]
    made = [" ".join(draw.choices(words, range(1, 15), k=draw.randint(0, 60))) for _ in range(n)]
    base = draw.choices(words, k=400)
    for _ in range(n // 4):  # slightly edited copies
        copy = list(base)
        copy[draw.randrange(400)] = "edited"
        made.append(" ".join(copy))
    return [None, "", " \n\t", "one", "one two", "ONE two", "y" * 3000, *made, *made[:5]]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    return [(i, t, draw.choice(["a", "b", None, ""]), draw.choice(["s", "t", "ü", None])) for i, t in enumerate(texts(3, 120))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame([(*row, "x", 1, "y", "z") for row in rows], SCHEMA).repartition(5)


def test_linked_fingerprints(docs, rows):
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprints.find_linked_texts(docs).collect()}
    assert found == linked([row[:2] for row in rows])


def test_every_choice_of_partitions_covers_three_bits():
    draw = np.random.default_rng(1)
    for n in (1, 1000, 10**6, 10**9, 10**12):
        distances = draw.dirichlet(np.ones(9), 8)
        chosen = fingerprints.choose_partitions(distances, n)
        assert sum(threshold + 1 for _, _, threshold in chosen) == 4
        assert all(a[1] <= b[0] for a, b in zip(chosen, chosen[1:]))


def test_transducer_gives_places():
    words = sorted({t.encode() for text in texts(4, 50) for t in (text or "").split(" ") if t} | {b"a", b"ab", b"abc", b"b", b"bc"})
    made = transducers.Transducer.unpack(transducers.Transducer(words).packed())
    assert [made.ordinal(w) for w in words] == list(range(len(words))) and made.size == len(words)
    assert [made.term(i) for i in range(made.size)] == words
    assert made.ordinal(b"") is None and made.ordinal(b"abcd") is None and made.ordinal(b"kil") is None
    shared = transducers.Transducer(sorted(a + b"ing" for a in (b"do", b"go", b"see", b"sew")))
    assert len(shared.accepts) == 8
    assert transducers.Transducer([]).ordinal(b"a") is None


@pytest.mark.parametrize("small", [False, True])
def test_source_audit(docs, rows, small, monkeypatch):
    if small:  # several transducers, passes, chunks and hand-overs
        for name, value in {"SLICE_TERMS": 2, "PASS_TERMS": 5, "CHUNK_TERMS": 3, "COUNTED_TERMS": 4}.items():
            monkeypatch.setattr(source_audit, name, value)
    found = [tuple(r) for r in source_audit.audit_sources(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == audited([row[1:4] for row in rows])


def test_shares_beyond_64_bits():
    counts, total = np.array([0, 10**12, 3 * 10**14]), np.array([4 * 10**14 + 7] * 3)
    assert source_audit.shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // int(t) for c, t in zip(counts, total)]


@pytest.mark.parametrize("small", [False, True])
def test_ranked_search(spark, docs, rows, small, monkeypatch):
    if small:
        for name, value in {"SHARD_ENTRIES": 40, "FIRST_READ": 1, "BLOCK_BYTES": 60}.items():
            monkeypatch.setattr(ranked_search, name, value)
    items = [(1, "papa oscar N0V n0v"), (2, None), (3, "nothing here"), (4, rows[40][1]), (5, "ab"), (6, "edited é kilo Kilo")]
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    found = sorted(tuple(r) for r in ranked_search.search(docs, asked).collect())
    assert found == ranked([row[:2] for row in rows], items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert fingerprints.find_linked_texts(none).isEmpty()
    assert source_audit.audit_sources(none).isEmpty()
    assert ranked_search.search(none, items).isEmpty() and ranked_search.search(none, items.limit(0)).isEmpty()


def test_terms_of_long_texts(monkeypatch):
    monkeypatch.setattr(terms, "STRETCH_BYTES", 7)
    text = "One two\tthree " * 20 + "y" * 50
    found = list(terms.terms_of(text, terms.splitter(terms.SPACES)))
    assert len(found) > 10 and [w.decode() for part in found for w in part] == lower(text).split()
    whole = fingerprints.fingerprint(text, terms.splitter(terms.SPACES))
    monkeypatch.setattr(terms, "STRETCH_BYTES", 1 << 20)
    assert fingerprints.fingerprint(text, terms.splitter(terms.SPACES)) == whole


def test_fingerprints_are_not_broadcast(spark):
    # Texts made up for the test.
    docs = spark.createDataFrame([(i, f"one two three four {i % 3}") for i in range(9)], "doc_id bigint, text string")
    found = fingerprints.find_linked_texts(docs)
    assert found.count() == 9
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
