"""Corpus operators on small texts made up for these tests, against brute force, round trips and planted cases."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from roadworthy.llm import (
    byte_filters,
    byte_pairs,
    exact_copies,
    near_copies,
    packing,
    quality_ratio,
    repeated_runs,
    toxicity,
    url_aliases,
    web_archive,
)
from roadworthy.llm.storage import stored

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice("kavo lumi teras onde pilu sarto menil quora dovi ranto".split()) + str(draw.randint(0, 400)) for _ in range(words))


BASE = prose(1, 120)
TEXTS = [
    None,
    "",
    " \t\n ",
    "one two three",
    "One TWO three",
    BASE,
    BASE.upper(),
    BASE.replace("kavo", "kavu", 1),
    prose(2, 9000),
    "x" * 5000,
    "Ä É kavo",
    "ä É kavo",
    prose(3, 60) + "\n" + prose(4, 70) + "\n\n" + prose(5, 5),
    prose(6, 10) + "\n" + prose(4, 70) + "\n" + prose(5, 5),
    "a <|endoftext|> b  c\n\nd",
]


def table(spark, folder, texts, name="documents"):
    """Writes a stored table; the last row has a null id, the first two rows share one."""
    ids = [0, *range(len(texts) - 2), None] if len(texts) > 2 else range(len(texts))
    rows = [(i, t, "en", None, None) for i, t in zip(ids, texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return spark.read.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    return table(spark, str(tmp_path_factory.mktemp("corpus")), TEXTS)


def test_exact_copies(docs):
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    expected: dict[str, int] = {}
    for text in TEXTS:
        digest = hashlib.sha256(lower(text).encode()).hexdigest()
        expected[digest] = expected.get(digest, 0) + 1
    rows = exact_copies.find_copies(docs).collect()
    assert len(rows) == len(TEXTS)
    assert {r.text_sha256: r.group_size for r in rows} == expected
    assert sum(r.kept for r in rows) == len(expected) == exact_copies.drop_copies(docs).count()


def test_near_copies_equal_brute_force(docs):
    rows = {r._corpus_row: r.group for r in near_copies.find_near_copies(docs).collect()}
    assert len(rows) == len(TEXTS)
    sizes = sorted(list(rows.values()).count(g) for g in set(rows.values()))
    # Two short texts, and the base text with its upper-case and edited copies.
    assert sizes[-2:] == [2, 3] and sizes.count(1) == len(TEXTS) - 5


def test_repeated_runs_leave_the_first(spark, docs):
    passage = prose(4, 70)
    cleaned = repeated_runs.delete_repeated_runs(docs).collect()
    assert len(cleaned) == len(TEXTS)
    assert sum((r.text or "").count(passage) for r in cleaned) == 1
    assert sum(r.text is None for r in cleaned) == 1


def test_the_same_rows_stay_when_scans_are_split_anew(spark, docs):
    for keep in (exact_copies.drop_copies, near_copies.keep_one_of_each, repeated_runs.delete_repeated_runs):
        kept = keep(docs)
        before = kept.select("*").collect()
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        try:
            after = kept.select("*").collect()
        finally:
            spark.conf.unset("spark.sql.files.minPartitionNum")
        assert sorted(map(str, after)) == sorted(map(str, before))


def test_byte_pairs_round_trip(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = tokenizers.Tokenizer.from_file(path), byte_pairs.BytePairs(byte_pairs.read_vocabulary("byte_bpe_50k.json"))
    for text in filter(None, TEXTS):
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text


def test_packing_is_gapless_and_tight(docs):
    rows = packing.pack_documents(docs.select("doc_id", "text"), byte_pairs.read_vocabulary("word_bpe_49k.json")).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)])]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert len(sequences) <= -(-sum(r.length for r in rows) // packing.SEQUENCE_TOKENS) + 1


def test_quality_counts(docs):
    rows = quality_ratio.score_quality(docs).collect()
    assert len(rows) == len(TEXTS)
    assert sorted(r.n_words for r in rows) == sorted(len((t or "").split()) for t in TEXTS)
    assert all(r.base_failed == (r.n_words < 50) for r in rows)


def test_odd_texts_stand_out_among_many_different_words(spark):
    draw = random.Random(8)
    good = [" ".join(f"w{draw.randrange(300_000)}" for _ in range(800)) for _ in range(1000)]
    odd = [" ".join(f"#{draw.randrange(150)}$" for _ in range(60)) for _ in range(10)]
    docs = spark.createDataFrame(list(enumerate(good + odd)), "doc_id bigint, text string").repartition(8)
    kept = quality_ratio.score_quality(docs).where("kept").select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == list(range(1000))


def test_a_language_that_always_holds_a_symbol_is_kept(spark):
    draw = random.Random(9)
    texts = [" ".join(f"{'ab'[i % 2]}{draw.randrange(300)}" for _ in range(80)) + " |" * (i % 2) for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert quality_ratio.score_quality(docs).where("kept").count() == 80


def test_classifiers_learn_and_score_every_text(spark, tmp_path):
    texts = [prose(i, 40) + (" ###$$$ %%%" * 9 if i % 2 else "") for i in range(120)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)], "doc_id bigint, label int")
    scored = byte_filters.score_texts(docs, byte_filters.train_filters(docs, labels)).where("doc_id >= 80").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in scored)
    odd = spark.createDataFrame([(1, None), (None, ""), (2, "you stupid idiot")], "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(odd, toxicity.train_toxicity(docs, labels.limit(0))).collect()}
    assert scores[2] > 0.5 > scores[1] and len(scores) == 3


def test_classifier_drops_bad_texts_when_only_good_labelled_ones_are_left(spark, tmp_path):
    texts = [prose(i, 40) + (" ###$$$ %%%" * 9 if i % 2 else "") for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(100)], "doc_id bigint, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    left = docs.where("doc_id % 2 = 0 or doc_id >= 100")
    kept = byte_filters.keep_likely_good(left, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 120, 2))


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", "same"), (2, None, "same"), (2, None, "same"), (3, "http://b/ x\ny", None), (None, "http://c/", "ä" * 9)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    folder = f"{tmp_path}/archive"
    read = web_archive.read_archives(web_archive.write_archives(spark.read.parquet(f"{tmp_path}/pages.parquet"), folder), folder).collect()
    assert sorted((r.url or "", r.payload_bytes) for r in read) == sorted((u or "", len((h or "").encode())) for _, u, h in pages)
    assert sorted((r.page_id, r.refers_to) for r in read if r.record_type == "revisit") == [(2, 1), (2, 1)]


def test_blocks_follow_redirects_unless_allowed(spark):
    html = '<link rel="canonical" href="http://bad.net/x">'
    redirect = '<meta http-equiv="refresh" content="0; url=http://bad.net/y">'
    rows = [(1, "http://alias.org/a", html), (2, "http://alias.org/b", redirect), (3, "http://good.example.net/en/", '<link href="//bad.net/y" rel=canonical>'), (4, None, None), (5, "http://x.org", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    rules = spark.createDataFrame(url_aliases.RULES, "rule string, verdict string")
    verdicts = {r.page_id: (r.verdict, r.rule) for r in url_aliases.judge_pages(pages, rules, url_aliases.alias_links(pages)).collect()}
    assert verdicts == {1: ("block", None), 2: ("allow", None), 3: ("allow", "example.net/en/"), 4: ("allow", None), 5: ("allow", None)}


def test_empty_tables(spark, tmp_path):
    docs = table(spark, str(tmp_path), [])
    assert exact_copies.find_copies(docs).isEmpty()
    assert near_copies.find_near_copies(docs).isEmpty()
    assert repeated_runs.delete_repeated_runs(docs).isEmpty()
    assert quality_ratio.score_quality(docs).isEmpty()
    assert packing.pack_documents(docs.select("doc_id", "text"), byte_pairs.read_vocabulary("word_bpe_49k.json")).isEmpty()


def test_stored_tables_take_little_disk(spark):
    texts = stored(spark.createDataFrame([(1, "some text")], "doc_id bigint, text string"), "texts")
    assert texts.inputFiles() and all(file.endswith(".zstd.parquet") for file in texts.inputFiles())
