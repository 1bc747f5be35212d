"""Archives of the same pages hold the same bytes; all pages are made up for this test."""

from __future__ import annotations

import pathlib

from roadworthy.llm import web_archive


def test_same_pages_give_same_files_however_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "SHARD_PAGES", 7)
    monkeypatch.setattr(web_archive, "FILE_BYTES", 1500)
    # Ids in two far clusters, so that ranges of equal width would put half of the pages in one shard.
    ids = [None, *range(-3, 30), *range(1 << 50, (1 << 50) + 30)]
    pages = spark.createDataFrame([(i, f"http://a/{i}", f"page {(i or 0) % 20}") for i in ids], "page_id bigint, url string, html string")
    found = []
    for run, parts in enumerate((1, 5)):
        folder = tmp_path / str(run)
        manifest = web_archive.write_archives(pages.repartition(parts), str(folder))
        found.append({f.name: f.read_bytes() for f in pathlib.Path(folder).iterdir()})
        records = web_archive.read_archives(manifest, str(folder)).collect()
        assert sorted(r.page_id or 0 for r in records) == sorted(i or 0 for i in ids)
        assert manifest.groupBy(manifest.file.substr(1, 12)).sum("records").agg({"sum(records)": "max"}).first()[0] == 7
    assert found[0] == found[1]
    assert len({name[:12] for name in found[0]}) == 10
