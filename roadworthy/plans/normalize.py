"""Normalisation: flat staging rows into seven keyed tables.

    vehicles(vehicle_id, make, model, first_reg_year, category, body_type)
    stations(station_id, station_name, station_code)
    employees(employee_id)
    station_employees(station_employee_id, employee_id, station_id)
    inspections(inspection_id, station_employee_id, vehicle_id, verdict, inspection_date, inspection_type)
    faults(fault_id, fault_code)
    inspection_faults(inspection_fault_id, fault_id, inspection_id)

Generated ids are dense from 1 and follow the first staging row (``row_id``)
that holds each key, so they never depend on partitioning. Every build
aggregates before it joins: rows are pre-combined per key map-side, so a busy
station or vehicle never lands whole in one task, and the dimension sides of
the joins are small (the planner or AQE broadcasts them by measured size).

Stations are distinct by (name, code) but joined by code, so a code written
under two names pairs with both stations; rows differing only in faults or
vehicle attributes share one inspection; the row map matches on station
employee, vehicle and date only, so a same-day retest shares its faults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.operators.cleaning import explode_codes
from roadworthy.operators.ids import dense_ids, numeric_buckets, surrogate_keys
from roadworthy.plans.inputs import by_lines, number_rows, staging_rows, typed_rows
from roadworthy.plans.sql import STAGING_ROWS_CTE
from roadworthy.schema import TABLE_NAMES, TABLE_SCHEMAS, VEHICLE_ATTRIBUTES
from roadworthy.session import work_dir
from roadworthy.sources.tables import TableStore, conform, input_token, path_key, table_path, write_and_read


# ------------------------------------------------------------ dimensions

def vehicles_of(staging: DataFrame) -> DataFrame:
    """One row per vehicle id with the attributes of its first staging row, taken together."""
    firsts = (
        staging.where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.min_by(F.struct(*VEHICLE_ATTRIBUTES), F.col("row_id")).alias("_a"))
    )
    return firsts.select("vehicle_id", *[F.col(f"_a.{c}").alias(c) for c in VEHICLE_ATTRIBUTES])


def stations_of(staging: DataFrame) -> DataFrame:
    """One row and id per distinct (station_name, station_code), NULL equal to NULL."""
    keyed = surrogate_keys(staging, ["station_name", "station_code"], "station_id")
    return keyed.select("station_id", "station_name", "station_code")


def employees_of(staging: DataFrame) -> DataFrame:
    return staging.where(F.col("employee_id").isNotNull()).select("employee_id").distinct()


def _station_pairs(staging: DataFrame, stations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Staging rows pre-combined on ``keys`` (holding station_code), joined to stations by code.

    Returns ``keys`` minus station_code, plus station_id and ``_first`` (smallest row_id).
    """
    combined = (
        staging.where(F.col("station_code").isNotNull())
        .groupBy(*keys)
        .agg(F.min("row_id").alias("_first"))
    )
    codes = stations.where(F.col("station_code").isNotNull()).select("station_id", "station_code")
    joined = combined.join(codes, "station_code")
    return joined.drop("station_code")


def station_employees_of(staging: DataFrame, stations: DataFrame) -> DataFrame:
    """One row and id per (employee_id, station_id) seen; ids by first row, then station_id."""
    pairs = _station_pairs(staging.where(F.col("employee_id").isNotNull()), stations, ["employee_id", "station_code"])
    firsts = pairs.groupBy("employee_id", "station_id").agg(F.min("_first").alias("_first"))
    ids = dense_ids(firsts, "station_employee_id", ["_first", "station_id"], numeric_buckets("_first"))
    return ids.select("station_employee_id", "employee_id", "station_id")


INSPECTION_KEY = ["vehicle_id", "verdict", "inspection_date", "inspection_type"]


def inspections_of(staging: DataFrame, stations: DataFrame, station_employees: DataFrame) -> DataFrame:
    """One row and id per distinct (station employee, vehicle, verdict, date, type)."""
    rows = staging.where(F.col("employee_id").isNotNull())
    pairs = _station_pairs(rows, stations, ["employee_id", "station_code", *INSPECTION_KEY])
    se = station_employees.select("station_employee_id", "employee_id", "station_id")
    # A station has one code, so these pairs are already one per station employee and key.
    combos = pairs.join(se, ["employee_id", "station_id"]).select("station_employee_id", *INSPECTION_KEY, "_first")
    ids = dense_ids(combos, "inspection_id", ["_first", "station_employee_id"], numeric_buckets("_first"))
    return ids.select("inspection_id", "station_employee_id", *INSPECTION_KEY)


def row_map_of(
    staging: DataFrame,
    stations: DataFrame,
    station_employees: DataFrame,
    inspections: DataFrame,
    match_on: Sequence[str] = (),
) -> DataFrame:
    """(row_id, inspection_id) for each staging row and each inspection it belongs to.

    Matches on station employee, vehicle and date (plain equality, so NULL
    matches nothing), plus any of verdict and type named in ``match_on``.
    """
    keys = ["vehicle_id", "inspection_date", *match_on]
    rows = staging.where(F.col("employee_id").isNotNull() & F.col("station_code").isNotNull()).select(
        "row_id", "employee_id", "station_code", *keys
    )
    codes = stations.where(F.col("station_code").isNotNull()).select("station_id", "station_code")
    se = station_employees.select("station_employee_id", "employee_id", "station_id")
    resolved = rows.join(codes, "station_code").join(se, ["employee_id", "station_id"])
    insp = inspections.select("inspection_id", "station_employee_id", *keys)
    # Each inspection has one station employee, so (row_id, inspection_id) is unique.
    return resolved.join(insp, ["station_employee_id", *keys]).select("row_id", "inspection_id")


def fault_tokens_of(staging: DataFrame) -> DataFrame:
    """(row_id, pos, fault_code) for every piece of every fault list."""
    return explode_codes(staging.where(F.col("faults").isNotNull()), "faults", ["row_id"])


def faults_of(tokens: DataFrame) -> DataFrame:
    """One row and id per distinct fault code in order of first appearance by (row_id, pos)."""
    firsts = tokens.groupBy("fault_code").agg(F.min(F.struct("row_id", "pos")).alias("_f"))
    ids = dense_ids(firsts, "fault_id", [F.col("_f.row_id"), F.col("_f.pos")], numeric_buckets(F.col("_f.row_id")))
    return ids.select("fault_id", "fault_code")


def inspection_faults_of(tokens: DataFrame, row_map: DataFrame, faults: DataFrame) -> DataFrame:
    """One row and id per distinct (fault_id, inspection_id); codes of unmapped rows drop out."""
    coded = tokens.join(faults, "fault_code").select("row_id", "pos", "fault_id")
    linked = coded.join(row_map, "row_id")
    firsts = linked.groupBy("fault_id", "inspection_id").agg(F.min(F.struct("row_id", "pos")).alias("_f"))
    ids = dense_ids(
        firsts,
        "inspection_fault_id",
        [F.col("_f.row_id"), F.col("_f.pos"), F.col("inspection_id")],
        numeric_buckets(F.col("_f.row_id")),
    )
    return ids.select("inspection_fault_id", "fault_id", "inspection_id")


# ------------------------------------------------------ (spark, folder) jobs

def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once, in the session's shared folder."""
    return write_and_read(df, work_dir(df.sparkSession, "builds", label, fresh=True))


def build_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle dimension: the first staging row's attributes per vehicle id."""
    return conform(vehicles_of(staging_rows(spark, folder)), TABLE_SCHEMAS["vehicles"])


def build_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Station dimension: a dense id per distinct (name, code)."""
    return conform(stations_of(staging_rows(spark, folder)), TABLE_SCHEMAS["stations"])


def build_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Employee dimension: distinct employee ids."""
    return conform(employees_of(staging_rows(spark, folder)), TABLE_SCHEMAS["employees"])


class _Dimensions:
    """Staging rows and the tables built from them, each materialised once.

    A standalone build needs several of the tables that precede it, and
    each is read by more than one later step; writing each to the shared
    folder computes it once and keeps the lineage short. Of the staging rows
    it takes only the columns that these tables are built from.
    """

    def __init__(self, spark: SparkSession, folder: str, *more: str):
        columns = ["station_name", "station_code", "employee_id", *INSPECTION_KEY, *more]
        rows = by_lines(typed_rows(spark, folder).select("src_file", "line_no", *columns))
        self.staging = _stored(number_rows(rows).select("row_id", *columns), "staging")
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = _stored(build(), name)
        return self._cache[name]

    def stations(self) -> DataFrame:
        return self._get("stations", lambda: stations_of(self.staging))

    def station_employees(self) -> DataFrame:
        return self._get("station_employees", lambda: station_employees_of(self.staging, self.stations()))

    def inspections(self) -> DataFrame:
        return self._get("inspections", lambda: inspections_of(self.staging, self.stations(), self.station_employees()))


def build_station_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Employee-station bridge with dense ids."""
    d = _Dimensions(spark, folder)
    return conform(station_employees_of(d.staging, d.stations()), TABLE_SCHEMAS["station_employees"])


def build_inspections(spark: SparkSession, folder: str) -> DataFrame:
    """Inspection facts with dense ids."""
    d = _Dimensions(spark, folder)
    return conform(inspections_of(d.staging, d.stations(), d.station_employees()), TABLE_SCHEMAS["inspections"])


def map_rows_to_inspections(spark: SparkSession, folder: str) -> DataFrame:
    """Staging row to inspection links, matched on station employee, vehicle and date."""
    d = _Dimensions(spark, folder)
    return row_map_of(d.staging, d.stations(), d.station_employees(), d.inspections())


def build_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Fault code dimension in order of first appearance."""
    return conform(faults_of(fault_tokens_of(staging_rows(spark, folder))), TABLE_SCHEMAS["faults"])


def build_inspection_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Inspection-fault bridge with dense ids."""
    d = _Dimensions(spark, folder, "faults")
    tokens = fault_tokens_of(d.staging)
    row_map = row_map_of(d.staging.where("faults is not null"), d.stations(), d.station_employees(), d.inspections())
    return conform(inspection_faults_of(tokens, row_map, _stored(faults_of(tokens), "faults")), TABLE_SCHEMAS["inspection_faults"])


def write_staging(store: TableStore, typed: DataFrame, token: str) -> DataFrame:
    """Numbers typed rows and writes them as the table ``staging``, unless it is complete for ``token``."""
    if not store.is_complete("staging", token):
        store.write(number_rows(by_lines(typed)), "staging", token)
    return store.read("staging")


def load_tables(
    spark: SparkSession,
    staging: DataFrame,
    store: TableStore,
    token: str,
    tables: Sequence[str] = TABLE_NAMES,
) -> dict[str, int]:
    """Builds and writes the seven tables from written staging rows; returns row counts.

    Each table is written once per input token and read back for the builds
    that depend on it, so complete tables of an earlier, stopped run are kept
    and partial ones are replaced. Only the tables in ``tables`` are written.
    """
    counts: dict[str, int] = {}

    def put(name: str, build) -> DataFrame:
        if name in tables:
            counts[name], _ = store.write_once(conform(build(), TABLE_SCHEMAS[name]), name, token)
            return store.read(name)
        return conform(build(), TABLE_SCHEMAS[name])

    put("vehicles", lambda: vehicles_of(staging))
    stations = put("stations", lambda: stations_of(staging))
    put("employees", lambda: employees_of(staging))
    se = put("station_employees", lambda: station_employees_of(staging, stations))
    inspections = put("inspections", lambda: inspections_of(staging, stations, se))
    tokens = fault_tokens_of(staging)
    faults = put("faults", lambda: faults_of(tokens))
    if "inspection_faults" in tables:
        row_map = row_map_of(staging.where("faults is not null"), stations, se, inspections)
        put("inspection_faults", lambda: inspection_faults_of(tokens, row_map, faults))
    return counts


def load_inspection_tables(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    tables: Sequence[str] = TABLE_NAMES,
) -> DataFrame:
    """Cleans, numbers and loads the raw rows into the seven tables under ``out``.

    A run replaces earlier contents for new input; rerunning after a stop
    completes the missing tables and leaves complete ones as they are.
    Returns one row per written table: table_name, row_count.
    """
    store = TableStore(spark, out or work_dir(spark, "inspection_tables", path_key(folder)))
    token = input_token(
        spark, [table_path(folder, "inspection_rows"), table_path(folder, "value_edits")], "load"
    )
    staging = write_staging(store, typed_rows(spark, folder), token)
    counts = load_tables(spark, staging, store, token, tables)
    return spark.createDataFrame(
        [(name, counts[name]) for name in TABLE_NAMES if name in counts], "table_name string, row_count bigint"
    )


RELATIONS = [
    ("station_employees", "employee_id", "employees", "employee_id"),
    ("station_employees", "station_id", "stations", "station_id"),
    ("inspections", "station_employee_id", "station_employees", "station_employee_id"),
    ("inspections", "vehicle_id", "vehicles", "vehicle_id"),
    ("inspection_faults", "fault_id", "faults", "fault_id"),
    ("inspection_faults", "inspection_id", "inspections", "inspection_id"),
]


def orphan_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key: child rows, NULLs, and non-NULL values without a parent row."""
    parts = []
    for child, col, parent, key in RELATIONS:
        c = tables[child].select(F.col(col).alias("_v"))
        p = tables[parent].select(F.col(key).alias("_v")).distinct()
        orphans = c.where(F.col("_v").isNotNull()).join(p, "_v", "left_anti").agg(F.count(F.lit(1)).alias("orphans"))
        stats = c.agg(F.count(F.lit(1)).alias("child_rows"), (F.count(F.lit(1)) - F.count("_v")).alias("nulls"))
        parts.append(
            stats.crossJoin(orphans).select(
                F.lit(f"{child}.{col}").alias("relation"), "child_rows", F.col("nulls").cast("bigint"), "orphans"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_key_check(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Loads the seven tables and counts foreign key values without a parent row."""
    root = out or work_dir(spark, "inspection_tables", path_key(folder))
    load_inspection_tables(spark, folder, root).collect()
    store = TableStore(spark, root)
    return orphan_counts({name: store.read(name) for name in TABLE_NAMES})


# ------------------------------------------ SQL stating each result (DuckDB)

NORMALIZED_CTE = f"""{STAGING_ROWS_CTE},
st_first AS (SELECT station_name, station_code, min(row_id) AS f FROM staging GROUP BY station_name, station_code),
stations AS (SELECT CAST(row_number() OVER (ORDER BY f) AS BIGINT) AS station_id, station_name, station_code FROM st_first),
se_first AS (SELECT s.employee_id, st.station_id, min(s.row_id) AS f FROM staging s JOIN stations st ON s.station_code = st.station_code
             WHERE s.employee_id IS NOT NULL GROUP BY s.employee_id, st.station_id),
station_employees AS (SELECT CAST(row_number() OVER (ORDER BY f, station_id) AS BIGINT) AS station_employee_id, employee_id, station_id FROM se_first),
resolved AS (SELECT s.row_id, se.station_employee_id, s.vehicle_id, s.verdict, s.inspection_date, s.inspection_type
             FROM staging s JOIN stations st ON s.station_code = st.station_code
             JOIN station_employees se ON se.employee_id = s.employee_id AND se.station_id = st.station_id),
insp_first AS (SELECT station_employee_id, vehicle_id, verdict, inspection_date, inspection_type, min(row_id) AS f
               FROM resolved GROUP BY ALL),
inspections AS (SELECT CAST(row_number() OVER (ORDER BY f, station_employee_id) AS BIGINT) AS inspection_id,
                station_employee_id, vehicle_id, verdict, inspection_date, inspection_type FROM insp_first),
row_map AS (SELECT DISTINCT r.row_id, i.inspection_id FROM resolved r JOIN inspections i
            ON r.station_employee_id = i.station_employee_id AND r.vehicle_id = i.vehicle_id AND r.inspection_date = i.inspection_date),
pieces AS (SELECT row_id, string_split(faults, ';') AS parts FROM staging WHERE faults IS NOT NULL),
tokens AS (SELECT row_id, CAST(p AS INTEGER) AS pos,
                  regexp_replace(parts[p], '^[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+|[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+$', '', 'g') AS fault_code
           FROM pieces, LATERAL (SELECT unnest(generate_series(1, len(parts))) AS p)),
fault_first AS (SELECT fault_code, arg_min(row_id, (row_id, pos)) AS r, arg_min(pos, (row_id, pos)) AS p FROM tokens GROUP BY fault_code),
faults AS (SELECT CAST(row_number() OVER (ORDER BY r, p) AS BIGINT) AS fault_id, fault_code FROM fault_first),
if_first AS (SELECT f.fault_id, m.inspection_id, min((t.row_id, t.pos)) AS k
             FROM tokens t JOIN faults f ON t.fault_code = f.fault_code JOIN row_map m ON m.row_id = t.row_id GROUP BY ALL),
inspection_faults AS (SELECT CAST(row_number() OVER (ORDER BY k, inspection_id) AS BIGINT) AS inspection_fault_id, fault_id, inspection_id FROM if_first)
"""

BUILD_VEHICLES_SQL = f"""WITH {STAGING_ROWS_CTE},
v AS (SELECT vehicle_id, arg_min(struct_pack(make, model, first_reg_year, category, body_type), row_id) AS a
      FROM staging WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id)
SELECT vehicle_id, a.make, a.model, a.first_reg_year, a.category, a.body_type FROM v"""

BUILD_STATIONS_SQL = f"WITH {NORMALIZED_CTE} SELECT * FROM stations"
BUILD_EMPLOYEES_SQL = f"WITH {STAGING_ROWS_CTE} SELECT DISTINCT employee_id FROM staging WHERE employee_id IS NOT NULL"
BUILD_STATION_EMPLOYEES_SQL = f"WITH {NORMALIZED_CTE} SELECT * FROM station_employees"
BUILD_INSPECTIONS_SQL = f"WITH {NORMALIZED_CTE} SELECT * FROM inspections"
MAP_ROWS_TO_INSPECTIONS_SQL = f"WITH {NORMALIZED_CTE} SELECT * FROM row_map"
BUILD_FAULTS_SQL = f"WITH {NORMALIZED_CTE} SELECT * FROM faults"
BUILD_INSPECTION_FAULTS_SQL = f"WITH {NORMALIZED_CTE} SELECT * FROM inspection_faults"
