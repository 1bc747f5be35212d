"""The stages in a row, on texts made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_one_of_each_copy(spark, tmp_path):
    draw = random.Random(3)
    texts = [" ".join(f"w{draw.randrange(4000)}" for _ in range(90)) for _ in range(60)]
    near = texts[1].rsplit(" ", 1)[0] + " other"
    rows = [*enumerate([*texts, texts[0].upper(), near, "too short", None])]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1) for i in range(50)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in packed}
    assert len(ids) == 60 and set(range(2, 60)) <= ids
    assert len(ids & {0, 60}) == 1 and len(ids & {1, 61}) == 1


def test_a_stage_spares_tables_that_its_documents_still_read(spark, tmp_path):
    texts = [(i, " ".join(f"w{i}x{j}" for j in range(60))) for i in range(8)] + [(8, "x y"), (9, None)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    unwritten = corpus_pipeline.exact_dedup(spark, docs, str(tmp_path))
    assert corpus_pipeline.near_dedup(spark, unwritten, str(tmp_path)).count() == 10
