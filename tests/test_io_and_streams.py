"""Text round trips, restartable loads and streams that resume from their checkpoint."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import support
from roadworthy.plans import jobs, normalize, streams
from roadworthy.plans.inputs import clean, edit_list, raw_rows
from roadworthy.schema import CLEANED_SCHEMA, RAW_SCHEMA
from roadworthy.sources.delimited import read_delimited, write_delimited
from roadworthy.sources.tables import TableStore
from roadworthy.streaming.arrivals import arrivals, clean_arrivals, vehicle_upsert_stream


def test_delimited_round_trip_keeps_every_cell(spark, scratch):
    # Cells made up for the test: quotes, tabs, line breaks, edge spaces, accents, '' and NULL.
    rows = [
        ("intake/2023-01/a.csv", 2, 'q"x', "a\tb", "line\nbreak", " edge ", "", None, "NA", "ÄÖÜ", "4,0", "4.0", " KORRAS", "\r\n", "F1;"),
        ("intake/2023-01/a.csv", 3, None, "", '""', "x", "y", "z", "w", "v", "u", "t", "s", "r", "q"),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    path = os.path.join(scratch, "tsv")
    write_delimited(df, path)
    back = read_delimited(spark, path, RAW_SCHEMA)
    assert support.spark_rows(back) == support.spark_rows(df)
    written = "".join(r.value for r in spark.read.option("wholetext", True).text(path).collect())
    assert '\t" edge "\t""\t\tNA\t' in written and '\t" KORRAS"\t' in written


def test_export_matches_cleaned_rows(spark, sf0001, scratch):
    from roadworthy.plans.export import export_cleaned

    cleaned = clean(raw_rows(spark, sf0001), edit_list(spark, sf0001))
    back = export_cleaned(spark, cleaned, os.path.join(scratch, "export"))
    assert back.schema == CLEANED_SCHEMA
    assert support.spark_rows(back) == support.spark_rows(cleaned)


def test_load_rerun_after_stop_is_identical(spark, sf0001, scratch):
    done = os.path.join(scratch, "done")
    first = normalize.load_inspection_tables(spark, sf0001, done).collect()
    stopped = os.path.join(scratch, "stopped")
    normalize.load_inspection_tables(spark, sf0001, stopped, tables=["vehicles", "stations", "employees"])
    store = TableStore(spark, stopped)
    # An unfinished write: leftover files without a marker.
    spark.range(3).write.parquet(store.path("inspections", store.new_version("inspections")))
    with pytest.raises(FileNotFoundError):
        store.read("inspections")
    again = normalize.load_inspection_tables(spark, sf0001, stopped).collect()
    assert sorted(again) == sorted(first)
    ref = TableStore(spark, done)
    for name in ["vehicles", "stations", "station_employees", "inspections", "inspection_faults"]:
        assert store.read(name).exceptAll(ref.read(name)).count() == 0
        assert ref.read(name).exceptAll(store.read(name)).count() == 0


def test_stopped_rewrite_leaves_the_last_version(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "versions"))
    store.write(spark.range(3), "t", "a")
    before = store.read("t")
    spark.range(9).write.parquet(store.path("t", store.new_version("t")))
    assert store.read("t").count() == 3 and store.is_complete("t", "a")
    assert store.write_once(spark.range(5), "t", "b") == (5, True)
    assert store.write_once(spark.range(7), "t", "b") == (5, False)
    assert (store.read("t").count(), before.count()) == (5, 3)


def test_batch_run_skips_complete_stages(spark, sf0001, scratch):
    out = os.path.join(scratch, "batch")
    first = jobs.inspection_batch_run(spark, sf0001, out).collect()
    second = jobs.inspection_batch_run(spark, sf0001, out).collect()
    assert first == second
    assert {r.stage for r in first} == {"clean", "load", "report"}
    clean_rows = [r.row_count for r in first if r.stage == "clean"][0]
    assert clean_rows == clean(raw_rows(spark, sf0001), edit_list(spark, sf0001)).count()


def test_clean_stream_resumes_without_loss_or_repeat(spark, sf0001):
    """Monthly delivery files arrive latest first; the job stops twice and resumes."""
    from roadworthy.plans.audits import delivery_month

    src = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    edits = edit_list(spark, sf0001)
    raw = raw_rows(spark, sf0001).withColumn("_m", delivery_month())
    months = [r._m for r in raw.select("_m").distinct().orderBy(F.col("_m").desc()).collect()]
    assert len(months) > 3
    for i, m in enumerate(months):
        raw.where(F.col("_m") == m).drop("_m").coalesce(1).write.parquet(os.path.join(src, f"insp_{m}.parquet"))
        if i in (1, 2, len(months) - 1):
            stream = arrivals(spark, src, "insp_*.parquet", files_per_batch=2)
            result = clean_arrivals(spark, stream, edits, os.path.join(out, "cleaned"), os.path.join(out, "ck"))
    want = clean(raw_rows(spark, sf0001), edits)
    assert support.spark_rows(result) == support.spark_rows(want)


def test_vehicle_upsert_stream_earlier_row_arriving_late_wins(spark, sf0001):
    src = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    edits = edit_list(spark, sf0001)
    # Rows made up for the test: vehicle 1 appears first in a file that arrives second.
    base = ("S", "TP1", "7", "1", "2023-05-01", "PERIODIC", "KORRAS")
    late = [("intake/2023-05/b.csv", 2, *base, "LATER", "M", "2001", "M1", "VAN", None)]
    early = [("intake/2023-01/a.csv", 2, *base, "FIRST", "M", "2000", "M1", "SEDAN", None)]
    registry = spark.createDataFrame(
        [(9, "R", "R", 1990, "M1", "BOX", None)],
        "vehicle_id bigint, make string, model string, first_reg_year int, category string, body_type string, stored_at timestamp",
    )
    for name, rows in (("a_late.parquet", late), ("b_early.parquet", early)):
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(os.path.join(src, name))
        stream = arrivals(spark, src, "*.parquet", files_per_batch=1)
        merged = vehicle_upsert_stream(spark, stream, edits, registry, os.path.join(out, "log"), os.path.join(out, "ck"))
    got = {r.vehicle_id: (r.make, r.first_reg_year) for r in merged.collect()}
    assert got == {9: ("R", 1990), 1: ("FIRST", 2000)}


def test_stream_queries_equal_batch(spark, sf0001):
    con = support.duck(sf0001)
    got = support.spark_rows(streams.stream_station_counts(spark, sf0001))
    assert got == support.duck_rows(con, streams.STREAM_STATION_COUNTS_SQL)


def test_read_typed_from_text(spark, sf0001, scratch):
    from roadworthy.plans.export import export_cleaned, read_typed
    from roadworthy.plans.staging import typed_cleaned

    cleaned = clean(raw_rows(spark, sf0001), edit_list(spark, sf0001))
    path = os.path.join(scratch, "typed")
    export_cleaned(spark, cleaned, path)
    assert support.spark_rows(read_typed(spark, path)) == support.spark_rows(typed_cleaned(cleaned))


def test_incremental_months_equal_full_load(spark, sf0001, scratch):
    """Same tables as one full load; pair and fact ids may differ only by natural key order.

    A station code that gains a second name in a later month pairs earlier rows
    with the new station, so an appending load numbers those pairs later than a
    full load does; the tables agree on every natural key.
    """
    from roadworthy.plans.incremental import MonthStore, incremental_month_load

    inc = incremental_month_load(spark, sf0001, os.path.join(scratch, "months")).collect()
    full = normalize.load_inspection_tables(spark, sf0001, os.path.join(scratch, "full")).collect()
    assert sorted(inc) == sorted(full)
    months, ref = MonthStore(spark, os.path.join(scratch, "months")), TableStore(spark, os.path.join(scratch, "full"))

    def same(a, b):
        return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

    for name in ["vehicles", "stations", "employees", "faults"]:
        assert same(months.read(name), ref.read(name)), name

    def natural(read):
        se = read("station_employees")
        insp = read("inspections").join(se, "station_employee_id")
        bridge = read("inspection_faults").join(insp, "inspection_id")
        keys = ["employee_id", "station_id", "vehicle_id", "verdict", "inspection_date", "inspection_type"]
        return se.select("employee_id", "station_id"), insp.select(*keys), bridge.select("fault_id", *keys)

    for a, b in zip(natural(months.read), natural(ref.read)):
        assert same(a, b)
    for name, col in [("station_employees", "station_employee_id"), ("inspections", "inspection_id")]:
        ids = sorted(r[0] for r in months.read(name).select(col).collect())
        assert ids == list(range(1, len(ids) + 1))
    again = incremental_month_load(spark, sf0001, os.path.join(scratch, "months")).collect()
    assert sorted(again) == sorted(inc)


def test_command_line_load(spark, sf0001, scratch, capsys):
    from roadworthy.__main__ import main

    main(["load", sf0001, os.path.join(scratch, "cli"), "--master", "local[2]"])
    printed = capsys.readouterr().out
    for name in ("vehicles", "stations", "inspection_faults"):
        assert name in printed
    assert TableStore(spark, os.path.join(scratch, "cli")).read("stations").count() > 0


def test_long_tables_are_written_as_several_headed_files(spark, scratch):
    rows = [(f"a{i}", i, *[f"x{i}"] * 13) for i in range(7)]
    df = spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1)
    path = os.path.join(scratch, "tsv")
    write_delimited(df, path, file_rows=3)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 3
    assert support.spark_rows(read_delimited(spark, path, RAW_SCHEMA)) == support.spark_rows(df)
