"""Month-by-month loading into the seven keyed tables.

Deliveries are loaded one delivery month at a time, in ascending order, into
the tables earlier months left. Each stored table is partitioned by
``load_month``; a month writes only its own partition (overwriting it), so a
rerun of a half-loaded month replaces that month's partial output and never
touches earlier months. A small marker file per month records months that
are complete, and a rerun skips them.

New keys, pairs and combinations are appended with ids continuing after the
largest stored id, in order of their first staging row. The row ids of staging
rows only order them (see ``place_rows``), and they continue too: input order
(src_file, then line_no) runs month by month, because every file name starts
with its delivery month.

Earlier rows are revisited only where a new month can change what they link
to: rows whose station code gains a second name, and rows matching a new
inspection on (station employee, vehicle, date). Of the stored inspections only
those on dates of the new rows are shuffled, and of the stored links only those
of vehicles that return on the same date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.operators.cleaning import explode_codes
from roadworthy.operators.ids import dense_ids, matching_rows, numeric_buckets
from roadworthy.plans.audits import delivery_month
from roadworthy.plans.inputs import cleaned_rows, place_rows, type_staging
from roadworthy.plans.normalize import (
    INSPECTION_KEY,
    employees_of,
    fault_tokens_of,
    vehicles_of,
)
from roadworthy.schema import TABLE_NAMES, TABLE_SCHEMAS
from roadworthy.session import work_dir
from roadworthy.sources.releases import Draft
from roadworthy.sources.tables import TableStore, conform, input_token, list_names, no_rows, path_key, read_small_file, table_path, write_and_read, write_small_file

MONTH = "load_month"
# Stands for the month of files whose names don't tell one. Such files may arrive at any time, so this group
# is never complete: each load adds what is new in it as a part of its own.
UNDATED = "undated"


class MonthStore:
    """Tables partitioned by load month under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _done(self, month: str) -> str:
        return f"{self.root}/_months/{month}.done"

    def is_loaded(self, month: str) -> bool:
        return read_small_file(self.spark, self._done(month)) is not None

    def mark_loaded(self, month: str) -> None:
        write_small_file(self.spark, self._done(month), month)

    def loaded(self) -> list[str]:
        return [n.removesuffix(".done") for n in list_names(self.spark, f"{self.root}/_months") if n.endswith(".done")]

    def others(self, name: str, month: str, schema) -> DataFrame:
        """Rows of ``name`` stored by all completed months but ``month``, later ones included.

        What a stopped load left of an unfinished month is not read.
        """
        paths = [f"{self.root}/{name}/{MONTH}={m}" for m in self.loaded() if m != month]
        if not paths:
            return no_rows(self.spark, schema)
        return self.spark.read.parquet(*paths).select(*schema.fieldNames())

    def put(self, df: DataFrame, name: str, month: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/{MONTH}={month}")
        return self.spark.read.parquet(f"{self.root}/{name}/{MONTH}={month}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}").drop(MONTH)


def _max_id(df: DataFrame, col: str) -> DataFrame:
    """One row: the largest stored id, 0 when none (computed inside the job that uses it)."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("bigint").alias("_max"))


def _resolve(rows: DataFrame, stations: DataFrame, station_employees: DataFrame, extra: list[str]) -> DataFrame:
    """Rows with their station employee ids (one row per station of their code)."""
    codes = stations.where(F.col("station_code").isNotNull()).select("station_id", "station_code")
    se = station_employees.select("station_employee_id", "employee_id", "station_id")
    return (
        rows.where(F.col("employee_id").isNotNull() & F.col("station_code").isNotNull())
        .select("row_id", "employee_id", "station_code", *extra)
        .join(codes, "station_code")
        .join(se, ["employee_id", "station_id"])
    )


def load_month(store: MonthStore, month_rows: DataFrame, month: str) -> None:
    """Appends one delivery month's new keys to the stored tables."""
    staging = load_keys(store, month_rows, month)
    schema = TABLE_SCHEMAS["vehicles"]
    known = store.others("vehicles", month, schema).select("vehicle_id")
    store.put(conform(vehicles_of(staging).join(known, "vehicle_id", "left_anti"), schema), "vehicles", month)


def load_keys(store: MonthStore | Draft, month_rows: DataFrame, month: str) -> DataFrame:
    """Appends the new keys of one month, or of any other set of new files, to all tables but the vehicles.

    Returns the staging rows that it stored.
    """
    schemas = dict(TABLE_SCHEMAS)
    small = lambda df: write_and_read(df, work_dir(df.sparkSession, "monthly_keys", fresh=True))
    typed = type_staging(month_rows)
    staging_schema = place_rows(typed, typed).schema
    prev = {name: store.others(name, month, schemas[name]) for name in TABLE_NAMES if name != "vehicles"}
    prev_staging = store.others("staging", month, staging_schema)

    new_staging = store.put(place_rows(typed, month_rows, _max_id(prev_staging, "row_id")), "staging", month)
    new_staging = new_staging.select(*staging_schema.fieldNames())

    # employees: ids seen for the first time
    store.put(conform(employees_of(new_staging).join(prev["employees"], "employee_id", "left_anti"), schemas["employees"]), "employees", month)

    # stations: (name, code) pairs seen for the first time
    st_first = new_staging.groupBy("station_name", "station_code").agg(F.min("row_id").alias("_first"))
    st_new = dense_ids(
        matching_rows(st_first, prev["stations"], ["station_name", "station_code"], "left_anti"),
        "station_id", ["_first"], numeric_buckets("_first"), start=_max_id(prev["stations"], "station_id"),
    )
    new_stations = store.put(conform(st_new, schemas["stations"]), "stations", month)
    stations = prev["stations"].unionByName(new_stations)

    # rows that can form new pairs: this month's, and earlier rows of stored codes with a further station
    renamed = small(new_stations.join(prev["stations"].select("station_code"), "station_code", "left_semi").select("station_code").distinct())
    candidates = new_staging
    if not renamed.isEmpty():
        candidates = new_staging.unionByName(prev_staging.join(renamed, "station_code", "left_semi"))
    codes = stations.where(F.col("station_code").isNotNull()).select("station_id", "station_code")

    pairs = (
        candidates.where(F.col("employee_id").isNotNull() & F.col("station_code").isNotNull())
        .groupBy("employee_id", "station_code").agg(F.min("row_id").alias("_first"))
        .join(codes, "station_code")
        .groupBy("employee_id", "station_id").agg(F.min("_first").alias("_first"))
    )
    se_new = dense_ids(
        pairs.join(prev["station_employees"].select("employee_id", "station_id"), ["employee_id", "station_id"], "left_anti"),
        "station_employee_id", ["_first", "station_id"], numeric_buckets("_first"),
        start=_max_id(prev["station_employees"], "station_employee_id"),
    )
    new_se = store.put(conform(se_new, schemas["station_employees"]), "station_employees", month)
    station_employees = prev["station_employees"].unionByName(new_se)

    # Only stored inspections of the same vehicle and date can equal a new one or match a new row. Most fall out by
    # their date alone, before any is shuffled.
    visit = ["vehicle_id", "inspection_date"]
    dates = small(candidates.select("inspection_date").distinct())
    on_dates = matching_rows(prev["inspections"], dates, ["inspection_date"], "left_semi")
    stored_inspections = small(matching_rows(on_dates, candidates, visit, "left_semi"))
    combos = (
        _resolve(candidates, stations, station_employees, INSPECTION_KEY)
        .groupBy("station_employee_id", *INSPECTION_KEY).agg(F.min("row_id").alias("_first"))
    )
    insp_new = dense_ids(
        matching_rows(combos, stored_inspections, ["station_employee_id", *INSPECTION_KEY], "left_anti"),
        "inspection_id", ["_first", "station_employee_id"], numeric_buckets("_first"),
        start=_max_id(prev["inspections"], "inspection_id"),
    )
    new_inspections = store.put(conform(insp_new, schemas["inspections"]), "inspections", month)

    # faults: codes seen for the first time, in order of first appearance
    new_tokens = fault_tokens_of(new_staging)
    f_first = new_tokens.groupBy("fault_code").agg(F.min(F.struct("row_id", "pos")).alias("_f"))
    f_new = dense_ids(
        f_first.join(prev["faults"].select("fault_code"), "fault_code", "left_anti"),
        "fault_id", [F.col("_f.row_id"), F.col("_f.pos")], numeric_buckets(F.col("_f.row_id")),
        start=_max_id(prev["faults"], "fault_id"),
    )
    faults = prev["faults"].unionByName(store.put(conform(f_new, schemas["faults"]), "faults", month))

    # links: this month's rows to any inspection, earlier rows to this month's inspections
    keys = ["station_employee_id", *visit]
    faulty = lambda rows: _resolve(rows.where(F.col("faults").isNotNull()), stations, station_employees, [*visit, "faults"])
    linked = lambda rows, to: faulty(rows).join(to.select("inspection_id", *keys), keys).select("row_id", "faults", "inspection_id")
    links = linked(new_staging, stored_inspections.unionByName(new_inspections))
    # Earlier rows have a stored inspection, but for those that a further station of their code pairs anew.
    shared = new_inspections.join(stored_inspections, keys, "left_semi").select(*visit)
    if not renamed.isEmpty():
        paired = prev_staging.join(renamed, "station_code", "left_semi")
        shared = shared.unionByName(new_inspections.join(paired, visit, "left_semi").select(*visit))
    shared = small(shared.distinct())
    if not shared.isEmpty():
        links = links.unionByName(linked(prev_staging.join(shared, visit, "left_semi"), new_inspections))
    pairs_if = (
        explode_codes(links, "faults", ["row_id", "inspection_id"]).join(faults, "fault_code")
        .groupBy("fault_id", "inspection_id").agg(F.min(F.struct("row_id", "pos")).alias("_f"))
    )
    if not stored_inspections.isEmpty():
        known = prev["inspection_faults"].join(stored_inspections, "inspection_id", "left_semi").select("fault_id", "inspection_id")
        pairs_if = pairs_if.join(known, ["fault_id", "inspection_id"], "left_anti")
    if_new = dense_ids(
        pairs_if, "inspection_fault_id", [F.col("_f.row_id"), F.col("_f.pos"), F.col("inspection_id")],
        numeric_buckets(F.col("_f.row_id")), start=_max_id(prev["inspection_faults"], "inspection_fault_id"),
    )
    store.put(conform(if_new, schemas["inspection_faults"]), "inspection_faults", month)
    return new_staging


def new_undated(store: MonthStore, rows: DataFrame) -> tuple[str, DataFrame]:
    """The next part of the undated group: its name, and those of ``rows`` that no earlier part holds."""
    parts = [m for m in store.loaded() if m.startswith(UNDATED)]
    if not parts:
        return UNDATED, rows
    key = ["src_file", "line_no"]
    known = store.spark.read.parquet(*[f"{store.root}/staging/{MONTH}={m}" for m in parts]).select(*key)
    return f"{UNDATED}-{len(parts) + 1}", matching_rows(rows, known, key, "left_anti")


def incremental_month_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Loads the cleaned rows delivery month by delivery month; returns table row counts.

    The rows are cleaned once and written partitioned by delivery month, so
    each month reads only its own partition.
    """
    token = input_token(spark, [table_path(folder, "inspection_rows"), table_path(folder, "value_edits")], "months")
    # Without an explicit folder the load lives in one named by the source path and the
    # edit list, so a rerun skips the months already loaded, also when more have arrived.
    source = path_key(folder) + input_token(spark, [table_path(folder, "value_edits")])[:16]
    root = out or work_dir(spark, "monthly_tables", source)
    if (read_small_file(spark, f"{root}/_source") or source) != source:
        raise ValueError(f"{root} holds tables loaded from another folder or with another edit list")
    write_small_file(spark, f"{root}/_source", source)
    store = MonthStore(spark, root)
    by_month = TableStore(spark, root)
    cleaned = cleaned_rows(spark, folder).withColumn(MONTH, F.coalesce(delivery_month(), F.lit(UNDATED)))
    by_month.write_once(cleaned, "_cleaned", token, partition_by=[MONTH])
    stored = by_month.read("_cleaned")
    months = [r[MONTH] for r in stored.select(MONTH).distinct().orderBy(MONTH).collect()]
    for month in months:
        if store.is_loaded(month) and month != UNDATED:
            continue
        rows = stored.where(F.col(MONTH) == month).drop(MONTH)
        if month == UNDATED:
            month, rows = new_undated(store, rows)
            if rows.isEmpty():
                continue
        load_month(store, rows, month)
        store.mark_loaded(month)
    counts = [(name, store.read(name).count()) for name in TABLE_NAMES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
