"""The monthly load over deliveries that arrive out of order; all rows are made up for this test."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadworthy.plans.incremental import MonthStore, incremental_month_load, load_month
from roadworthy.schema import RAW_SCHEMA


def deliver(spark, folder, name, vehicles):
    rows = [
        (name, i + 2, "North", f"N{v % 3}", str(v % 4), str(v), "2023-01-05", "PERIODIC", "KORRAS", "MAKE", "MODEL", "2001", "M1", "VAN", "F1;F2")
        for i, v in enumerate(vehicles)
    ]
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/inspection_rows.parquet")


def test_late_months_and_files_without_month_continue_the_ids(spark, scratch):
    edits = "edit_id bigint, step int, column_name string, from_value string, to_value string"
    spark.createDataFrame([], edits).write.parquet(f"{scratch}/value_edits.parquet")
    out = f"{scratch}/tables"
    deliver(spark, scratch, "intake/2023-03/a.csv", range(0, 6))
    incremental_month_load(spark, scratch, out)
    deliver(spark, scratch, "intake/2023-02/b.csv", range(4, 10))
    deliver(spark, scratch, "c.csv", range(9, 12))
    counts = {r.table_name: r.row_count for r in incremental_month_load(spark, scratch, out).collect()}
    assert counts["vehicles"] == counts["inspections"] == 12
    deliver(spark, scratch, "d.csv", range(11, 15))
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in incremental_month_load(spark, scratch, out).collect()}
        assert counts["vehicles"] == counts["inspections"] == 15
    assert spark.read.parquet(f"{out}/staging").count() == 19
    for table, key in (("inspections", "inspection_id"), ("station_employees", "station_employee_id"), ("staging", "row_id")):
        stored = spark.read.parquet(f"{out}/{table}")
        assert stored.count() == stored.select(key).distinct().count()


def test_a_month_without_returning_vehicles_leaves_earlier_rows_alone(spark, scratch):
    store, read = MonthStore(spark, f"{scratch}/tables"), {}
    put = store.put

    def watched(df, name, month):
        read[name] = df.inputFiles()
        return put(df, name, month)

    store.put = watched
    cells = ("PERIODIC", "KORRAS", "MAKE", "MODEL", "2001", "M1", "VAN", "F1;F2")
    for month, code, vehicle in (("2023-01", "N1", "5"), ("2023-02", "N2", "6")):
        row = (f"{month}/a.csv", 2, "North", code, "1", vehicle, f"{month}-05", *cells)
        load_month(store, spark.createDataFrame([row], RAW_SCHEMA).withColumn("make_model", F.lit("MAKE|MODEL")), month)
        store.mark_loaded(month)
    for name in ("station_employees", "inspections", "inspection_faults"):
        assert not [file for file in read[name] if "/staging/load_month=2023-01/" in file]
    assert spark.read.parquet(f"{store.root}/inspection_faults").count() == 4
