"""Adding newly seen vehicles to a stored vehicle registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.operators.ids import insert_or_ignore
from roadworthy.plans.inputs import staging_rows
from roadworthy.plans.normalize import BUILD_VEHICLES_SQL, vehicles_of
from roadworthy.schema import VEHICLE_ATTRIBUTES
from roadworthy.session import work_dir
from roadworthy.sources.tables import TableStore, input_token, path_key, read_table, table_path
from roadworthy.streaming.arrivals import DEFAULT_LOAD_TIME

REGISTRY_COLUMNS = ["vehicle_id", *VEHICLE_ATTRIBUTES, "stored_at"]


def upsert_registry_of(registry: DataFrame, incoming: DataFrame, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Every stored row unchanged plus the incoming vehicles the registry lacks.

    Incoming attributes never overwrite stored ones; added rows get
    ``stored_at = load_time``. A shuffle join on vehicle_id, both sides unique.
    """
    new = incoming.select("vehicle_id", *VEHICLE_ATTRIBUTES, F.lit(load_time).cast("timestamp").alias("stored_at"))
    return insert_or_ignore(registry.select(*REGISTRY_COLUMNS), new, ["vehicle_id"])


def upsert_vehicle_registry(
    spark: SparkSession, folder: str, out: str | None = None, load_time: str = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Writes the registry merged with the vehicles of the cleaned rows and returns it.

    The merged table is written next to a completion marker; readers take it
    only once the marker says complete, so a stopped write is never used.
    """
    store = TableStore(spark, out or work_dir(spark, "registry", path_key(folder)))
    token = input_token(
        spark,
        [table_path(folder, t) for t in ("inspection_rows", "value_edits", "vehicle_registry")],
        {"load_time": load_time},
    )
    merged = upsert_registry_of(read_table(spark, folder, "vehicle_registry"), vehicles_of(staging_rows(spark, folder)), load_time)
    store.write_once(merged, "vehicle_registry", token)
    return store.read("vehicle_registry")


UPSERT_VEHICLE_REGISTRY_SQL = f"""WITH v AS ({BUILD_VEHICLES_SQL})
SELECT vehicle_id, make, model, first_reg_year, category, body_type, stored_at FROM vehicle_registry
UNION ALL
SELECT vehicle_id, make, model, first_reg_year, category, body_type, TIMESTAMPTZ '2024-01-15 00:00:00+00' AS stored_at
FROM v WHERE vehicle_id NOT IN (SELECT vehicle_id FROM vehicle_registry)"""
