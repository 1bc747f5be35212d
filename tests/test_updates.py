"""Updates with files that arrive late, and their withdrawal; all rows are made up for this test."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadworthy.plans.normalize import orphan_counts
from roadworthy.plans.updates import update_tables, withdraw_files
from roadworthy.schema import RAW_SCHEMA, TABLE_NAMES, TABLE_SCHEMAS
from roadworthy.sources.releases import Draft, Releases

# Station W4 has two names. Vehicle 11 is written with two models; 12 has a retest on one day.
ROWS = [
    ("01.txt", 2, "West", "W4", "7", "11", "2024-01-09", "PERIODIC", "OK", "ZETOR", "EARLY", "1999", "T", "TRACTOR", "501; 502"),
    ("01.txt", 3, "Hill", "H1", "8", "13", "2024-01-09", "PERIODIC", "REPAIR", "ZETOR", "ONLY", "1998", "T", "TRACTOR", "777"),
    ("02.txt", 2, "West", "W4", "7", "11", "2024-02-09", "RETEST", "OK", "ZETOR", "LATE", "1999", "T", "TRACTOR", None),
    ("02.txt", 3, "West", "W4", "7", "12", "2024-02-09", "PERIODIC", "REPAIR", "URSUS", "C", None, "T", "TRACTOR", "502;"),
    ("03.txt", 2, "West Gate", "W4", "9", "12", "2024-02-09", "RETEST", "OK", "URSUS", "C", "NA", "T", "TRACTOR", "503"),
    ("03.txt", 3, None, None, "7", None, None, "RETEST", "OK", "URSUS", "C", "NA", "T", "TRACTOR", "504"),
    ("03.txt", 3, None, None, "7", None, None, "RETEST", "OK", "URSUS", "C", "NA", "T", "TRACTOR", "504"),
]
EDITS = "edit_id bigint, step int, column_name string, from_value string, to_value string"


def natural_rows(releases: Releases) -> dict[str, list]:
    """Every table with its generated ids replaced by the keys they stand for."""
    t = {name: releases.read(name) for name in [*TABLE_NAMES, "cleaned"]}
    t["station_employees"] = t["station_employees"].join(t["stations"], "station_id").drop("station_id")
    t["inspections"] = t["inspections"].join(t["station_employees"], "station_employee_id").drop("station_employee_id")
    t["inspection_faults"] = t["inspection_faults"].join(t["faults"], "fault_id").join(t["inspections"], "inspection_id")
    own = {"station_id", "station_employee_id", "inspection_id", "fault_id", "inspection_fault_id"}
    return {name: sorted(map(repr, df.select(*sorted(set(df.columns) - own)).collect())) for name, df in t.items()}


def test_late_files_and_their_withdrawal(spark, scratch):
    rows, edits = spark.createDataFrame(ROWS, RAW_SCHEMA), spark.createDataFrame([], EDITS)
    late, whole = Releases(spark, f"{scratch}/late"), Releases(spark, f"{scratch}/whole")
    assert update_tables(late, rows.where("src_file > '01.txt'"), edits)
    without_first = natural_rows(late)
    ids = {r.inspection_id: r for r in late.read("inspections").collect()}

    assert update_tables(late, rows, edits)
    assert update_tables(whole, rows, edits)
    assert natural_rows(late) == natural_rows(whole)
    assert late.read("vehicles").where("vehicle_id = 11").first().model == "EARLY"
    assert ids.items() <= {r.inspection_id: r for r in late.read("inspections").collect()}.items()
    release = late.latest()
    assert not update_tables(late, rows, edits)
    assert late.latest() == release

    assert {r.removed_rows for r in withdraw_files(late, ["never.txt"]).collect()} == {0}
    assert late.latest() == release
    changes = {r.table_name: r for r in withdraw_files(late, ["01.txt"]).collect()}
    assert natural_rows(late) == without_first
    assert (changes["vehicles"].removed_rows, changes["vehicles"].changed_rows) == (1, 1)
    assert all(r.removed_rows + r.row_count == sum(release[name].values()) for name, r in changes.items())
    assert orphan_counts({name: late.read(name) for name in TABLE_NAMES}).agg(F.sum("orphans")).first()[0] == 0

    assert late.unused()
    assert late.drop_unused() == []
    assert natural_rows(late) == without_first


def test_the_first_load_joins_nothing_with_empty_tables(spark, scratch):
    stored = Releases(spark, scratch).draft().others("employees", "", TABLE_SCHEMAS["employees"])
    new = spark.range(5).toDF("employee_id").join(stored, "employee_id", "left_anti")
    assert stored.schema.simpleString() == TABLE_SCHEMAS["employees"].simpleString() and new.count() == 5
    assert "Join" not in new._jdf.queryExecution().optimizedPlan().toString()


def test_withdrawn_names_are_sent_to_the_rows(spark, scratch, monkeypatch):
    releases, sizes, remove = Releases(spark, scratch), {}, Draft.remove

    def watch(self, name, gone, keys):
        sizes[name] = gone._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        remove(self, name, gone, keys)

    monkeypatch.setattr(Draft, "remove", watch)
    update_tables(releases, spark.createDataFrame(ROWS, RAW_SCHEMA), spark.createDataFrame([], EDITS))
    withdraw_files(releases, ["01.txt"])
    assert sizes["cleaned"] < 10_000 and sizes["staging"] < 10_000
