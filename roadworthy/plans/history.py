"""What is known of vehicles and stations over time: dated attribute versions, and a register with one name per code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadworthy.functions.dates import parse_inspection_date
from roadworthy.operators.ids import insert_or_ignore
from roadworthy.plans.inputs import ordered_rows, staging_rows
from roadworthy.plans.sql import STAGING_ROWS_CTE, date_sql
from roadworthy.schema import VEHICLE_ATTRIBUTES
from roadworthy.session import work_dir
from roadworthy.sources.tables import TableStore, input_token, path_key, read_table, table_path


def vehicle_attribute_history_of(registry: DataFrame, staging: DataFrame) -> DataFrame:
    """One row per vehicle and version, valid from its first day until the next version's.

    A vehicle is seen when the registry stored it and at each inspection; of one day only the last sight counts.
    A missing attribute is no change: the value known before is carried on.
    """
    attributes = F.struct(*VEHICLE_ATTRIBUTES).alias("seen")
    stored = registry.select("vehicle_id", F.to_date("stored_at").alias("day"), F.lit(0).cast("bigint").alias("place"), attributes)
    inspected = staging.select("vehicle_id", parse_inspection_date("inspection_date").alias("day"), F.col("row_id").alias("place"), attributes)
    days = (
        stored.union(inspected)
        .where("vehicle_id is not null and day is not null")
        .groupBy("vehicle_id", "day")
        .agg(F.max_by("seen", "place").alias("seen"))
    )
    by_day = Window.partitionBy("vehicle_id").orderBy("day")
    carried = days.select(
        "vehicle_id", "day", F.struct(*[F.last(f"seen.{c}", ignorenulls=True).over(by_day).alias(c) for c in VEHICLE_ATTRIBUTES]).alias("known")
    )
    before = carried.withColumn("before", F.lag("known").over(by_day))
    return before.where(~F.col("known").eqNullSafe(F.col("before"))).select(
        "vehicle_id",
        F.row_number().over(by_day).alias("version"),
        *[F.col(f"known.{c}") for c in VEHICLE_ATTRIBUTES],
        F.col("day").alias("valid_from"),
        F.lead("day").over(by_day).alias("valid_to"),
    )


def vehicle_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's attributes as dated versions, from the stored registry through the year's inspections."""
    return vehicle_attribute_history_of(read_table(spark, folder, "vehicle_registry"), staging_rows(spark, folder))


_KEPT_SQL = ", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in VEHICLE_ATTRIBUTES)
_SAME_SQL = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in VEHICLE_ATTRIBUTES)
VEHICLE_ATTRIBUTE_HISTORY_SQL = f"""WITH {STAGING_ROWS_CTE},
seen AS (SELECT vehicle_id, CAST(stored_at AS DATE) AS day, 0 AS place, {', '.join(VEHICLE_ATTRIBUTES)} FROM vehicle_registry
         UNION ALL SELECT vehicle_id, {date_sql('inspection_date')}, row_id, {', '.join(VEHICLE_ATTRIBUTES)} FROM staging),
days AS (SELECT * FROM seen WHERE vehicle_id IS NOT NULL AND day IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY vehicle_id, day ORDER BY place DESC) = 1),
kept AS (SELECT vehicle_id, day, {_KEPT_SQL} FROM days WINDOW w AS (PARTITION BY vehicle_id ORDER BY day)),
new AS (SELECT *, row_number() OVER w = 1 OR NOT ({_SAME_SQL}) AS starts FROM kept WINDOW w AS (PARTITION BY vehicle_id ORDER BY day))
SELECT vehicle_id, row_number() OVER w AS version, {', '.join(VEHICLE_ATTRIBUTES)}, day AS valid_from, lead(day) OVER w AS valid_to
FROM new WHERE starts WINDOW w AS (PARTITION BY vehicle_id ORDER BY day)"""


def station_names_of(staging: DataFrame) -> DataFrame:
    """(station_code, station_name): of each code the name on its first row, also if that is NULL."""
    # By code and name first: that keeps two small keys and a number in memory, where a smallest struct sorts all rows.
    names = staging.where("station_code is not null").groupBy("station_code", "station_name").agg(F.min("row_id").alias("row_id"))
    first = F.min(F.struct("row_id", "station_name"))["station_name"]
    return names.groupBy("station_code").agg(first.alias("station_name"))


def station_register(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Adds the station codes that the stored register lacks, with one name each; returns the register.

    Stored rows never change, whatever names come later. Without ``out``, the register lives in a folder named by
    the input, so the next run finds it.
    """
    store = TableStore(spark, out or work_dir(spark, "station_register", path_key(folder)))
    token = input_token(spark, [table_path(folder, t) for t in ("inspection_rows", "value_edits")], "station register")
    if not store.is_complete("stations", token):
        seen = station_names_of(ordered_rows(spark, folder))
        store.write(insert_or_ignore(store.read("stations"), seen, ["station_code"]) if store.marker("stations") else seen, "stations", token)
    return store.read("stations")


STATION_REGISTER_SQL = f"""WITH {STAGING_ROWS_CTE}
SELECT station_code, station_name FROM staging WHERE station_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY row_id) = 1"""
