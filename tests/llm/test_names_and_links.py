"""Links between pages in every form, and tables whose columns have names that the operators use; all made up for these tests."""

from __future__ import annotations

from urllib.parse import urljoin

from pyspark.sql import functions as F

from roadworthy.llm import byte_pairs, exact_copies, packing, repeated_runs, url_aliases


def test_relative_links_resolve(spark):
    pages = ["http://a.org", "http://a.org/", "http://a.org/x/y.html", "http://a.org/x/y/?q=1", "http://a.org/x#top"]
    targets = ["p1", "../p1", "../../../p1", "./p/", "p/..", "/r/./s", "//b.org/t", "?id=3", "http://c.org/v", "https://c.org"]
    df = spark.createDataFrame([(p, t) for p in pages for t in targets], "url string, target string")
    full = url_aliases.resolved(F.col("target"), F.col("url"))
    for row in df.select("url", "target", url_aliases.address_of(full).alias("found")).collect():
        page = row.url + "/" if row.url.count("/") == 2 else row.url
        host, _, rest = urljoin(page, row.target).split("://")[1].partition("/")
        assert row.found == f"{host}/{rest}", row
    other = spark.createDataFrame([("http://a.org", "mailto:x@a.org")], "url string, target string")
    assert other.select(url_aliases.resolved(F.col("target"), F.col("url"))).first()[0] is None


def test_block_reaches_alias_by_relative_link(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "http://bad.test/x/a", ""), (2, "http://good.test", link.format("http://bad.test/x/b/")), (3, "http://bad.test/x/b/", link.format("../a"))]
    pages = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    rules = spark.createDataFrame([("bad.test/x/a", "block")], "rule string, verdict string")
    found = url_aliases.judge_pages(pages, rules, url_aliases.alias_links(pages)).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "block"}


def test_clashing_column_names(spark):
    names = ["_row", "runs", "start", "piece", "length", "offset", "sequence_id", "score"]
    run = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(i, t, *[7] * 8) for i, t in enumerate(["a", "A", run, "b\n" + run])], ", ".join(["doc_id bigint, text string", *[f"{n} int" for n in names]]))
    assert sorted(r.doc_id for r in exact_copies.drop_copies(docs).collect()) == [1, 2, 3]
    cut = repeated_runs.delete_repeated_runs(docs.coalesce(1))
    assert {r.doc_id: r.text for r in cut.collect()}[3] == "b" and set(names) < set(cut.columns)
    packed = packing.pack_documents(docs, byte_pairs.read_vocabulary("word_bpe_49k.json"))
    assert packed.count() == 4 and len(set(packed.columns)) == len(packed.columns)
    assert packed.agg(F.sum("length")).first()[0] > 120
