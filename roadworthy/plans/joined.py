"""The seven loaded tables read together: one wide row per inspection, and an account of where each cleaned row went."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.functions.dates import parse_inspection_date
from roadworthy.plans.normalize import INSPECTION_KEY, NORMALIZED_CTE, load_inspection_tables, row_map_of
from roadworthy.plans.sql import date_sql
from roadworthy.schema import TABLE_NAMES, VEHICLE_ATTRIBUTES
from roadworthy.session import work_dir
from roadworthy.sources.tables import TableStore, path_key, write_and_read


def loaded_tables(spark: SparkSession, folder: str, tables: str | None = None) -> dict[str, DataFrame]:
    """The seven tables and their staging rows, loaded from ``folder`` unless ``tables`` has them complete already."""
    root = tables or work_dir(spark, "inspection_tables", path_key(folder))
    load_inspection_tables(spark, folder, root)
    store = TableStore(spark, root)
    return {name: store.read(name) for name in ["staging", *TABLE_NAMES]}


def inspection_wide_table_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Every inspection once, with its station, inspector, vehicle and fault codes.

    Fault lists are built before the join, one per inspection; vehicles and faults may be missing.
    """
    faults = (
        tables["inspection_faults"]
        .join(tables["faults"].where("fault_code != ''"), "fault_id")
        .groupBy("inspection_id")
        .agg(F.array_sort(F.collect_set("fault_code")).alias("fault_codes"))
    )
    # Stations and their employees are few, so these joins shuffle nothing; vehicles come after the faults, as they make the rows wide.
    return (
        tables["inspections"]
        .join(faults, "inspection_id", "left")
        .join(tables["vehicles"], "vehicle_id", "left")
        .join(tables["station_employees"], "station_employee_id", "left")
        .join(tables["stations"], "station_id", "left")
        .select(
            "inspection_id",
            parse_inspection_date("inspection_date").alias("inspection_date"),
            "inspection_type",
            "verdict",
            "station_code",
            "station_name",
            "employee_id",
            "vehicle_id",
            *VEHICLE_ATTRIBUTES,
            F.coalesce("fault_codes", F.array().cast("array<string>")).alias("fault_codes"),
        )
    )


def inspection_wide_table(spark: SparkSession, folder: str, tables: str | None = None, out: str | None = None) -> DataFrame:
    """Joins the loaded tables back into one row per inspection and writes these as a table."""
    wide = inspection_wide_table_of(loaded_tables(spark, folder, tables))
    return write_and_read(wide, out or work_dir(spark, "tables", "wide", fresh=True))


INSPECTION_WIDE_TABLE_SQL = f"""WITH {NORMALIZED_CTE},
vehicles AS (SELECT * FROM staging WHERE vehicle_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY row_id) = 1),
codes AS (SELECT inspection_id, list(DISTINCT fault_code ORDER BY fault_code) AS fault_codes
          FROM inspection_faults JOIN faults USING (fault_id) WHERE fault_code <> '' GROUP BY 1)
SELECT inspection_id, {date_sql('i.inspection_date')} AS inspection_date, i.inspection_type, i.verdict, s.station_code, s.station_name,
       e.employee_id, i.vehicle_id, {', '.join(f'v.{c}' for c in VEHICLE_ATTRIBUTES)}, coalesce(fault_codes, []) AS fault_codes
FROM inspections i LEFT JOIN station_employees e USING (station_employee_id) LEFT JOIN stations s USING (station_id)
LEFT JOIN vehicles v ON v.vehicle_id = i.vehicle_id LEFT JOIN codes USING (inspection_id)"""


def load_reconciliation_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Per station code: rows - dropped_rows - merged_rows + extra_inspections = inspections.

    The inspections are counted in their table, all else in the staging rows, so a load that lost or doubled rows
    breaks the equation.
    """
    staging, stations, employees = (tables[t] for t in ("staging", "stations", "station_employees"))
    usable = F.col("station_code").isNotNull() & F.col("employee_id").isNotNull()
    rows = staging.groupBy("station_code").agg(F.count(F.lit(1)).alias("rows"), F.count_if(~usable).alias("dropped_rows"))
    distinct = staging.where(usable).groupBy("station_code", "employee_id", *INSPECTION_KEY).agg(F.count(F.lit(1)).alias("_n"))
    merged = distinct.groupBy("station_code").agg(F.sum(F.col("_n") - 1).alias("merged_rows"), F.count(F.lit(1)).alias("_combinations"))
    names = stations.groupBy("station_code").agg((F.count(F.lit(1)) - 1).alias("_more_names"))
    counted = tables["inspections"].join(employees.join(stations, "station_id"), "station_employee_id")
    counted = counted.groupBy("station_code").agg(F.count(F.lit(1)).alias("inspections"))
    faulty = staging.where("faults is not null")
    linked = row_map_of(faulty, stations, employees, tables["inspections"]).select("row_id")
    lost = faulty.select("row_id", "station_code").join(linked, "row_id", "left_anti")
    lost = lost.groupBy("station_code").agg(F.count(F.lit(1)).alias("lost_fault_rows"))
    out = rows
    for part in (merged, names, counted, lost):
        part = part.withColumnRenamed("station_code", "_code")
        out = out.join(part, out["station_code"].eqNullSafe(part["_code"]), "left").drop("_code")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return out.select(
        "station_code",
        "rows",
        "dropped_rows",
        number(F.col("merged_rows")).alias("merged_rows"),
        number(F.col("_combinations") * F.col("_more_names")).alias("extra_inspections"),
        number(F.col("inspections")).alias("inspections"),
        number(F.col("lost_fault_rows")).alias("lost_fault_rows"),
    )


def load_reconciliation(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Accounts per station for every cleaned row in the loaded tables."""
    return load_reconciliation_of(loaded_tables(spark, folder, tables))


LOAD_RECONCILIATION_SQL = f"""WITH {NORMALIZED_CTE},
a AS (SELECT station_code, count(*) AS rows, count(*) FILTER (station_code IS NULL OR employee_id IS NULL) AS dropped_rows,
             count(DISTINCT CASE WHEN station_code IS NOT NULL AND employee_id IS NOT NULL THEN
                            struct_pack(a := employee_id, b := vehicle_id, c := verdict, d := inspection_date, e := inspection_type) END) AS combinations,
             count(*) FILTER (faults IS NOT NULL AND row_id NOT IN (SELECT row_id FROM row_map)) AS lost_fault_rows
      FROM staging GROUP BY station_code),
b AS (SELECT station_code, count(*) AS inspections
      FROM inspections JOIN station_employees USING (station_employee_id) JOIN stations USING (station_id) GROUP BY 1)
SELECT a.station_code, rows, dropped_rows, rows - dropped_rows - combinations AS merged_rows,
       coalesce(inspections, 0) - combinations AS extra_inspections, coalesce(inspections, 0) AS inspections, lost_fault_rows
FROM a LEFT JOIN b ON a.station_code = b.station_code"""
