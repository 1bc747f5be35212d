"""Keeping the cleaned, keyed and report tables up to date with the delivered files, in both directions.

``update_tables`` adds the files that arrived since its last run, whatever their month; ``withdraw_files`` takes
files back out. Both change the tables of one ``Releases`` folder, so readers see all tables of a run at once. The
work follows the files that come or go: stored rows are read where they share a key with them, and only parts that
lose rows are written anew.

Besides the keyed tables, a release holds ``files`` (what is loaded), ``cleaned``, ``staging`` and, if category labels are
given, the report tables. Each vehicle is stored with the file and line that its attributes come from. Stored ids
never change; withdrawing leaves gaps, and ids above the largest that stays may be given out again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.operators.cleaning import explode_codes
from roadworthy.operators.ids import matching_rows
from roadworthy.plans.incremental import load_keys
from roadworthy.plans.inputs import clean, edit_list, raw_rows
from roadworthy.plans.jobs import REPORT_TABLES, write_report
from roadworthy.plans.normalize import INSPECTION_KEY, NORMALIZED_CTE
from roadworthy.schema import TABLE_NAMES, TABLE_SCHEMAS, VEHICLE_ATTRIBUTES
from roadworthy.session import work_dir
from roadworthy.sources.releases import Draft, Releases
from roadworthy.sources.tables import write_and_read

PLACE = ["src_file", "line_no"]
STORED_TABLES = ["cleaned", *TABLE_NAMES]


def first_attributes(rows: DataFrame) -> DataFrame:
    """Each vehicle with the attributes of its first row in input order, and that row's file and line."""
    firsts = rows.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id")
    first = firsts.agg(F.min(F.struct(*PLACE, *VEHICLE_ATTRIBUTES)).alias("_a"))
    return first.select("vehicle_id", *[F.col(f"_a.{c}").alias(c) for c in [*VEHICLE_ATTRIBUTES, *PLACE]])


def step(df: DataFrame) -> DataFrame:
    """Writes what several later steps read."""
    return write_and_read(df, work_dir(df.sparkSession, "updates", fresh=True))


def refresh_report(draft: Draft, labels: DataFrame | None) -> None:
    """Builds the report tables from the draft's cleaned rows; without labels, takes them out, as they no longer hold."""
    for name in [*REPORT_TABLES, "station_groups"]:
        draft.next.pop(name, None)
    if labels is not None:
        write_report(draft, draft.read("cleaned"), labels, "", replace=True)


def update_tables(releases: Releases, rows: DataFrame, edits: DataFrame, labels: DataFrame | None = None) -> bool:
    """Loads those files of the raw ``rows`` that no earlier run loaded; returns whether there were any.

    Only their rows are cleaned, with the edits as they are now. A vehicle takes over the attributes of an earlier
    row that arrives later. Lines added to a file that is already loaded are not looked for.
    """
    draft = releases.draft()
    files = rows.select("src_file").distinct()
    new = draft.put(files.join(draft.others("files", "", files.schema), "src_file", "left_anti"), "files")
    if new.isEmpty():
        return False
    cleaned = draft.put(clean(rows.join(new, "src_file", "left_semi"), edits), "cleaned")
    # No keyed table takes the key of make and model, the longest text of a row.
    firsts = first_attributes(load_keys(draft, cleaned.drop("make_model"), ""))

    stored = draft.others("vehicles", "", firsts.schema).join(firsts.select("vehicle_id"), "vehicle_id", "left_semi")
    first = first_attributes(stored.unionByName(firsts)).join(new, "src_file", "left_semi").select(*firsts.columns)
    first = step(first)
    if "vehicles" in draft.next:
        draft.remove("vehicles", first, ["vehicle_id"])
    draft.put(first, "vehicles")
    refresh_report(draft, labels)
    draft.publish()
    return True


def on_dates_of(few: DataFrame, rows: DataFrame) -> DataFrame:
    """Those of ``rows`` on a date of ``few``. Most rows fall out by their date alone, before any is shuffled."""
    return matching_rows(rows, step(few.select("inspection_date").distinct()), ["inspection_date"], "left_semi")


def lost_keys(gone: DataFrame, rest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys of withdrawn rows that no remaining row holds, NULL equal to NULL."""
    touched = step(gone.select(*keys).distinct())
    if "inspection_date" in keys:
        rest = on_dates_of(touched, rest)
    held = matching_rows(rest.select(*keys), touched, keys, "left_semi").distinct()
    return step(matching_rows(touched, held, keys, "left_anti"))


def withdraw_files(releases: Releases, files: Sequence[str], labels: DataFrame | None = None) -> DataFrame:
    """Takes the rows of ``files`` out of all tables, with every key, pair and link that only they supported.

    Files that were never loaded change nothing. A withdrawn file that is delivered again is loaded anew. Returns one
    row per table: table_name, removed_rows, changed_rows (vehicles that now take other attributes from a later row), row_count.
    """
    spark = releases.spark
    draft = releases.draft()
    # Stored, so that Spark knows its size and sends it to the rows.
    named = step(spark.createDataFrame([(f,) for f in set(files)], "src_file string"))
    stored = {name: draft.read(name) for name in [*TABLE_NAMES, "staging"]}
    gone = step(stored["staging"].join(named, "src_file", "left_semi"))
    rest = stored["staging"].join(named, "src_file", "left_anti")

    # Which keys have lost their last row
    pair = ["employee_id", "station_code"]
    link = [*pair, "vehicle_id", "inspection_date", "fault_code"]
    usable = F.col("employee_id").isNotNull() & F.col("station_code").isNotNull()
    codes = lambda rows: explode_codes(rows.where(F.col("faults").isNotNull()), "faults", link[:-1])
    stations = lost_keys(gone, rest, ["station_name", "station_code"])
    pairs = lost_keys(gone.where(usable), rest, pair)
    combinations = lost_keys(gone.where(usable), rest, [*pair, *INSPECTION_KEY])
    links = lost_keys(codes(gone.where(usable)), codes(rest), link)

    # The stored rows that stood for them; a pair also goes with its station, an inspection with its pair
    staff = stored["station_employees"].join(stored["stations"], "station_id")
    lost_staff = matching_rows(staff, stations, ["station_name", "station_code"], "left_semi").unionByName(
        staff.join(pairs, pair, "left_semi")
    )
    lost_staff = step(lost_staff.select("station_employee_id").distinct())
    staff = staff.select("station_employee_id", *pair)
    inspections = on_dates_of(gone, stored["inspections"])
    lost_inspections = stored["inspections"].join(lost_staff, "station_employee_id", "left_semi").unionByName(
        matching_rows(inspections, combinations.join(staff, pair), ["station_employee_id", *INSPECTION_KEY], "left_semi")
    )
    lost_inspections = step(lost_inspections.select("inspection_id").distinct())
    unlinked = (
        links.join(staff, pair)
        .join(inspections, ["station_employee_id", "vehicle_id", "inspection_date"])
        .join(stored["faults"], "fault_code")
        .select("fault_id", "inspection_id")
    )
    unlinked = unlinked.unionByName(stored["inspection_faults"].join(lost_inspections, "inspection_id", "left_semi").drop("inspection_fault_id"))
    unlinked = step(unlinked.distinct())

    # Vehicles that took their attributes from a withdrawn row look for their next one.
    open_vehicles = step(stored["vehicles"].join(named, "src_file", "left_semi"))
    firsts = first_attributes(rest.join(open_vehicles.select("vehicle_id"), "vehicle_id", "left_semi"))
    firsts = step(firsts)
    changed = matching_rows(firsts, open_vehicles, ["vehicle_id", *VEHICLE_ATTRIBUTES], "left_anti").count()

    draft.remove("vehicles", open_vehicles, ["vehicle_id"])
    draft.put(firsts, "vehicles")
    draft.remove("stations", stations, ["station_name", "station_code"])
    draft.remove("employees", lost_keys(gone, rest, ["employee_id"]), ["employee_id"])
    draft.remove("station_employees", lost_staff, ["station_employee_id"])
    draft.remove("inspections", lost_inspections, ["inspection_id"])
    draft.remove("faults", lost_keys(codes(gone), codes(rest), ["fault_code"]), ["fault_code"])
    draft.remove("inspection_faults", unlinked, ["fault_id", "inspection_id"])
    for name in ("cleaned", "staging", "files"):
        draft.remove(name, named, ["src_file"])
    if draft.next != draft.last:
        refresh_report(draft, labels)
        draft.publish()
    before = lambda name: sum(draft.last[name].values())
    counts = [(n, before(n) - draft.count(n), changed if n == "vehicles" else 0, draft.count(n)) for n in STORED_TABLES]
    return spark.createDataFrame(counts, "table_name string, removed_rows bigint, changed_rows bigint, row_count bigint")


def withdraw_delivery_files(spark: SparkSession, folder: str, files: Sequence[str] | None = None, out: str | None = None) -> DataFrame:
    """Brings the tables under ``out`` up to date with all delivered files, then withdraws ``files``, by default the first by name."""
    releases = Releases(spark, out or work_dir(spark, "withdrawal", fresh=True))
    rows = raw_rows(spark, folder)
    update_tables(releases, rows, edit_list(spark, folder))
    if files is None:
        first = rows.agg(F.min("src_file")).first()[0]
        files = [] if first is None else [first]
    return withdraw_files(releases, files)


# ------------------------------------------ SQL stating each result (DuckDB)

def loaded_tables_sql(condition: str) -> str:
    """The loaded tables of the files that meet a condition, with their row counts and the attributes of the vehicles."""
    return f"""(WITH inspection_rows AS (SELECT * FROM main.inspection_rows WHERE {condition}), {NORMALIZED_CTE},
vehicles AS (SELECT vehicle_id, arg_min(struct_pack(make, model, first_reg_year, category, body_type), row_id) AS a
             FROM staging WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id)
SELECT 'cleaned' AS table_name, count(*) AS n, NULL AS v FROM cleaned
UNION ALL SELECT 'vehicles', count(*), map_from_entries(list((vehicle_id, a))) FROM vehicles
UNION ALL SELECT 'stations', count(*), NULL FROM stations
UNION ALL SELECT 'employees', count(DISTINCT employee_id), NULL FROM staging
UNION ALL SELECT 'station_employees', count(*), NULL FROM station_employees
UNION ALL SELECT 'inspections', count(*), NULL FROM inspections
UNION ALL SELECT 'faults', count(*), NULL FROM faults
UNION ALL SELECT 'inspection_faults', count(*), NULL FROM inspection_faults)"""


WITHDRAW_DELIVERY_FILES_SQL = f"""WITH before AS {loaded_tables_sql("true")},
after AS {loaded_tables_sql("src_file > (SELECT min(src_file) FROM main.inspection_rows)")}
SELECT table_name, b.n - a.n AS removed_rows,
       coalesce(len(list_filter(map_entries(a.v), lambda e: e.value IS DISTINCT FROM b.v[e.key])), 0) AS changed_rows, a.n AS row_count
FROM before b JOIN after a USING (table_name)"""
