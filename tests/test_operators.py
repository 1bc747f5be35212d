"""Operator properties: dense ids, quantiles, keys, histogram, edits."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadworthy.functions.keys import bigram_key, fingerprint_key
from roadworthy.functions.text import strip_whitespace
from roadworthy.operators.aggregates import exact_quantiles, gini, grouped_quantiles, histogram
from roadworthy.operators.edits import mass_edit, step_edits
from roadworthy.operators.ids import dense_ids, insert_or_ignore, numeric_buckets


def test_dense_ids_ignore_partitioning(spark):
    rows = [(f"f{i % 7}", i // 7) for i in range(500)] + [("f1", 3)] * 3
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "src_file string, line_no bigint")
    results = []
    for parts in (1, 5, 13):
        out = dense_ids(df.repartition(parts), "id", ["src_file", "line_no"], [F.col("src_file"), F.floor(F.col("line_no") / 4)])
        results.append(sorted((r.src_file, r.line_no, r.id) for r in out.collect()))
    assert results[0] == results[1] == results[2]
    ids = [r[2] for r in results[0]]
    assert sorted(ids) == list(range(1, len(rows) + 1))
    ordered = sorted(results[0], key=lambda r: (r[0], r[1]))
    assert [r[2] for r in ordered] == sorted(ids)


def test_dense_ids_start_and_small_buckets(spark):
    df = spark.createDataFrame([(i,) for i in range(100)], "k bigint")
    out = dense_ids(df, "id", ["k"], numeric_buckets("k", size=8), start=40)
    assert sorted((r.k, r.id) for r in out.collect()) == [(i, i + 41) for i in range(100)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60))
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    got = exact_quantiles(df, "x", [0.25, 0.5, 0.75], bucket_size=4).first()
    want = np.quantile(np.array(values, dtype=float), [0.25, 0.5, 0.75], method="linear")
    assert [got.q0, got.q1, got.q2] == pytest.approx(list(want))


def test_grouped_quantiles_skewed_group(spark):
    rows = [("hot", i % 97) for i in range(3000)] + [("cold", 5), ("cold", 9)]
    out = {r.g: (r.q0, r.q1) for r in grouped_quantiles(spark.createDataFrame(rows, "g string, x bigint"), "g", "x", [0.5, 0.9], bucket_size=8).collect()}
    hot = np.array([i % 97 for i in range(3000)], dtype=float)
    assert out["hot"] == pytest.approx(tuple(np.quantile(hot, [0.5, 0.9])))
    assert out["cold"] == pytest.approx((7.0, 8.6))


def test_gini_and_histogram(spark):
    equal = spark.createDataFrame([(5,), (5,), (5,)], "n bigint")
    assert gini(equal, "n").first().gini == pytest.approx(0.0)
    rates = spark.createDataFrame([(0.1,), (0.2,), (0.2,), (0.4,), (None,)], "r double")
    bins = histogram(rates, "r", 30).orderBy("bin").collect()
    assert len(bins) == 30 and sum(b.stations for b in bins) == 4
    assert bins[0].stations == 1 and bins[29].stations == 1
    const = histogram(spark.createDataFrame([(0.3,), (0.3,)], "r double"), "r", 30).collect()
    assert [b.stations for b in const if b.bin == 0] == [2]


def test_keys(spark):
    values = ["Grün  hill, 7", "7 HILL grun", "up-down", "UPDOWN", "up down", "z", "-"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    found = {r.v: (r.f, r.b) for r in df.select("v", fingerprint_key(F.col("v")).alias("f"), bigram_key(F.col("v")).alias("b")).collect()}
    words, bigrams = ({v: keys[i] for v, keys in found.items()} for i in (0, 1))
    # Case, accents, punctuation, spaces and the order of words don't count.
    assert words["Grün  hill, 7"] == words["7 HILL grun"] == "7 grun hill"
    assert words["up-down"] == words["UPDOWN"] == "updown"
    # Only the bigram key sees through a space inside a word.
    assert words["up down"] != words["UPDOWN"] and bigrams["up down"] == bigrams["UPDOWN"]
    assert found["z"] == ("z", "z") and found["-"] == ("", "")


def test_strip_whitespace_unicode(spark):
    df = spark.createDataFrame([("  F1\t",), (" ",), ("F 2",)], "s string")
    assert [r[0] for r in df.select(strip_whitespace("s")).collect()] == ["F1", "", "F 2"]


def test_mass_edit_is_single_pass_and_exact(spark):
    edits = spark.createDataFrame(
        [(1, 2, "make", "A", "B"), (2, 2, "make", "B", "C"), (3, 2, "make", "x", "y"), (4, 2, "make", "x", "z"), (5, 2, "make", "", "E")],
        "edit_id bigint, step int, column_name string, from_value string, to_value string",
    )
    df = spark.createDataFrame([("A",), ("B",), ("x",), ("a",), ("",), (None,)], "make string")
    out = [r.make for r in mass_edit(df, "make", step_edits(edits, 2, "make")).collect()]
    assert sorted(out, key=str) == sorted(["B", "C", "y", "a", "", None], key=str)


def test_shares_and_cumulative_share_close_at_one(spark, sf0001):
    from roadworthy.plans import report
    from roadworthy.plans.inputs import report_rows

    rows = report_rows(spark, sf0001)
    shares = report.category_share_of(rows, spark.createDataFrame([], "code string, label string")).collect()
    assert sum(r.share for r in shares) == pytest.approx(1.0)
    curve = report.pareto_curve_of(rows).orderBy("rank").collect()
    assert curve[-1].cum_share == pytest.approx(1.0) and curve[-1].point_share == pytest.approx(1.0)
    assert sum(r.n for r in curve) == rows.count()


def test_insert_or_ignore_takes_the_first_of_repeated_keys(spark):
    schema = "k string, at int, v string"
    stored = spark.createDataFrame([("a", 9, "stored"), (None, 9, "stored")], schema)
    incoming = spark.createDataFrame([("a", 1, "x"), ("b", 3, "late"), ("b", 2, None), (None, 1, "y"), ("c", 5, "z")], schema)
    got = insert_or_ignore(stored, incoming, ["k"], order_by=["at"]).collect()
    assert sorted(map(tuple, got), key=str) == sorted([("a", 9, "stored"), (None, 9, "stored"), ("b", 2, None), ("c", 5, "z")], key=str)
