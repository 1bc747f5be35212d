"""Delivered text files and stored recipes, with files written for these tests."""

from __future__ import annotations

import json
import os
import random

import pytest
import support

from roadworthy.operators.aggregates import column_quantiles
from roadworthy.plans import comparisons, deliveries, history, jobs, recipes, report
from roadworthy.sources.deliveries import CELL_COLUMNS, read_deliveries
from roadworthy.sources.tables import TableStore, read_table

HEADERS = {f"The {c}": c for c in CELL_COLUMNS} | {"Marque": "make"}
CELLS = [None, "", "plain", "tab\there", 'a "quoted" word', "two\nlines", "three\n\n\nlines", "return\r\nkept", " edge ", '"', "õ"]


def deliver(folder: str, name: str, header: list[str], records: list[list], end: str = "\n", start: str = "") -> None:
    """A delivered file: cells with separators, quotes, line breaks or edge spaces are quoted, as are empty ones."""

    def cell(value: str | None) -> str:
        if value is None:
            return ""
        plain = value and value == value.strip() and not set(value) & set('\t"\n\r')
        return value if plain else '"' + value.replace('"', '""') + '"'

    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(start + end.join("\t".join(map(cell, r)) for r in [header, *records]) + end)


@pytest.fixture()
def small_splits(spark):
    """Has files read in parts of a few records."""
    settings = {"spark.sql.files.maxPartitionBytes": "700b", "spark.sql.files.openCostInBytes": "1b"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_records_across_splits(spark, scratch, small_splits):
    draw = random.Random(7)
    expected = []
    for name, end, start in (("2023-01/a.csv", "\n", ""), ("2023-01/b%3A c+d.csv", "\r\n", "\ufeff"), ("e.csv", "\n", "")):
        columns = draw.sample(CELL_COLUMNS, 13)
        records = [[draw.choice(CELLS) for _ in columns[:-1]] + [f"last {i}"] for i in range(150)]
        deliver(scratch, name, ["The " + c for c in columns], records, end, start)
        for i, record in enumerate(records):
            by_column = dict(zip(columns, record))
            expected.append((name.replace("%3A", ":"), i + 2, *[by_column[c] for c in CELL_COLUMNS]))
    found = read_deliveries(spark, scratch, HEADERS)
    assert spark.read.option("recursiveFileLookup", "true").text(scratch).rdd.getNumPartitions() > 20
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_records_meet_their_file_without_a_shuffle(spark, scratch):
    draw = random.Random(3)
    deliver(scratch, "a.csv", ["The make"], [[f"{draw.getrandbits(256):x}"] for _ in range(4000)])
    key, before = "spark.sql.autoBroadcastJoinThreshold", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set(key, "40kb")  # the lines take more, what is known of a file less
    try:
        plan = read_deliveries(spark, scratch, HEADERS)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_missing_columns_and_blank_lines(spark, scratch):
    deliver(scratch, "a.csv", ["Marque", "The model"], [["x", "y"], ["z", None]])
    with open(os.path.join(scratch, "a.csv"), "a") as file:
        file.write("\n\nonly make\n")
    rows = read_deliveries(spark, scratch, HEADERS).orderBy("line_no").collect()
    assert [(r.line_no, r.make, r.model, r.verdict) for r in rows] == [(2, "x", "y", None), (3, "z", None, None), (4, "only make", None, None)]


@pytest.mark.parametrize(
    "header,record,message",
    [
        (["The make", "Colour"], ["a", "b"], "unknown or repeated"),
        (["The make", "Marque"], ["a", "b"], "unknown or repeated"),
        (["The make"], ["a", "b"], "more cells"),
    ],
)
def test_files_that_do_not_fit_stop_the_job(spark, scratch, header, record, message):
    deliver(scratch, "a.csv", header, [record])
    with pytest.raises(Exception, match=message):
        read_deliveries(spark, scratch, HEADERS).collect()


def test_unclosed_cell_stops_the_job(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w") as file:
        file.write('The make\n"never closed\nb\n')
    with pytest.raises(ValueError, match="never ends"):
        read_deliveries(spark, scratch, HEADERS)


def test_ingested_files_fill_the_seven_tables(spark, scratch, sf0001):
    cells = {c: "1" for c in CELL_COLUMNS} | {"inspection_date": "2023-05-01", "faults": "a;b"}
    deliver(f"{scratch}/in", "2023-05/a.csv", CELL_COLUMNS, [list(cells.values())] * 3)
    read_table(spark, sf0001, "value_edits").write.parquet(f"{scratch}/out/value_edits.parquet")
    rows = deliveries.ingest_delivery_files(spark, f"{scratch}/in", f"{scratch}/out", out=f"{scratch}/tables")
    assert rows.count() == 3
    store = TableStore(spark, f"{scratch}/tables")
    assert [store.read(t).count() for t in ("vehicles", "inspections", "faults", "inspection_faults")] == [1, 1, 2, 2]
    with pytest.raises(Exception, match="(?i)exists"):
        deliveries.ingest_delivery_files(spark, f"{scratch}/in", f"{scratch}/out", out=f"{scratch}/tables")


def test_recipe_file_decides(spark, scratch):
    rows = spark.createDataFrame([("a", "x"), ("b", None), ("b", ""), (None, "y"), ("a", "z")], "make string, model string")
    steps = [
        {"step": 3, "operation": "row-removal", "column_name": "model"},
        {"step": 1, "operation": "mass-edit", "column_name": "make", "edits": [{"from_value": "a", "to_value": "b"}, {"from_value": "b", "to_value": "b"}, {"from_value": "a", "to_value": "c"}]},
        {"step": 2, "operation": "column-addition", "column_name": "both", "expression": "make || model"},
        {"step": 4, "operation": "column-removal", "column_name": "model"},
    ]

    def run(steps: list[dict], name: str):
        with open(f"{scratch}/{name}.json", "w") as file:
            file.write("\n".join(map(json.dumps, steps)))
        made = recipes.apply_stored_recipe(spark, rows, f"{scratch}/{name}.json", f"{scratch}/{name}")
        return sorted(map(tuple, made.collect())), spark.read.parquet(f"{scratch}/{name}")

    found, table = run(steps, "first")
    assert [x[3:] for x in found] == [(2, 0, 5), (0, 0, 5), (0, 2, 3), (0, 0, 3)]
    assert table.columns == ["make", "both"]
    assert sorted(map(tuple, table.collect()), key=str) == sorted([("b", "bx"), (None, None), ("b", "bz")], key=str)
    found, table = run(steps[:1], "second")
    assert found == [(3, "row-removal", "model", 0, 2, 3)] and table.columns == ["make", "model"]
    with pytest.raises(ValueError, match="unknown operation"):
        run([{"step": 1, "operation": "shuffle", "column_name": "make"}], "third")


def test_report_tables_equal_single_jobs(spark, scratch, sf001):
    jobs.inspection_report(spark, sf001, scratch)
    store = TableStore(spark, scratch)
    for name in jobs.REPORT_TABLES:
        assert support.spark_rows(store.read(name)) == support.duck_rows(support.duck(sf001), getattr(report, f"{name.upper()}_SQL")), name


def test_quantiles_by_counting(spark):
    draw = random.Random(2)
    columns = {"wide": [draw.randrange(-(10**15), 10**15) for _ in range(200)], "tied": [5] * 150 + [9] * 50, "none": [None] * 200}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} bigint" for c in columns))
    ends = {c: (min(v, default=None), max(v, default=None), len(v)) for c, v in ((c, [x for x in v if x is not None]) for c, v in columns.items())}
    found = {row[0]: row[1:] for row in column_quantiles(df, ends, [0, 0.25, 0.755, 1], cells=7)}
    assert set(found) == {"wide", "tied"}
    for c, values in found.items():
        ordered = sorted(columns[c])
        for q, value in zip([0, 0.25, 0.755, 1], values):
            below = int(199 * q)
            above = min(below + 1, 199)
            assert value == pytest.approx(ordered[below] + (ordered[above] - ordered[below]) * (199 * q - below))


def test_correlation_shares_ranks_and_needs_variation(spark):
    rates = lambda rows: comparisons.strictness_load_correlation_of(spark.createDataFrame(rows, "station_code string, n_reviews bigint, fail_rate double"), 10).first()
    found = rates([("a", 20, 0.1), ("b", 20, 0.2), ("c", 90, 0.4), ("d", 5, 0.9), ("e", 30, None)])
    assert found.stations == 3 and found.spearman == pytest.approx(0.8660254) and 0 < found.pearson < 1
    assert tuple(rates([("a", 20, 0.1), ("b", 30, 0.1)])) == (2, None, None) and tuple(rates([("a", 5, 0.1)])) == (0, None, None)


def test_station_register_keeps_its_rows(spark, scratch):
    schema = "row_id bigint, station_code string, station_name string"
    first = history.station_names_of(spark.createDataFrame([(2, "a", "late"), (1, "a", None), (3, None, "x")], schema))
    assert [tuple(r) for r in first.collect()] == [("a", None)]
