"""Rules that turn on single cells and rows, each shown on rows made up for it."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from roadworthy.plans import inputs, normalize, report
from roadworthy.schema import RAW_SCHEMA

EDITS = "edit_id int, step int, column_name string, from_value string, to_value string"


def raw(spark, rows: list[dict]):
    """Raw rows of one file, in order; cells not given are the same on all."""
    same = {"make": "oak", "model": "leaf", "body_type": "BOX", "inspection_type": "PERIODIC"}
    cells = [{"src_file": "intake/2023-04/a.csv", "line_no": i + 2, **same, **row} for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(c.get(f) for f in RAW_SCHEMA.fieldNames()) for c in cells], RAW_SCHEMA)


def cleaned(spark, rows: list[dict], edits: list[tuple]):
    found = inputs.clean(raw(spark, rows), spark.createDataFrame(edits, EDITS)).collect()
    return [(r.make, r.model, r.make_model) for r in sorted(found, key=lambda r: r.line_no)]


def test_a_step_changes_a_cell_once_and_a_later_step_again(spark):
    edits = [(1, 2, "make", "red", "green"), (2, 2, "make", "green", "blue"), (3, 3, "make", "blue", "white")]
    found = cleaned(spark, [{"make": "red"}, {"make": "green"}, {"make": "blue"}], edits)
    assert [make for make, _, _ in found] == ["green", "white", "white"]


def test_only_whole_equal_cells_are_edited(spark):
    same = ["Red", "red ", "redred", "réd", "", None]
    assert [make for make, _, _ in cleaned(spark, [{"make": m} for m in same], [(1, 2, "make", "red", "x"), (2, 2, "make", "", "x")])] == same


def test_smallest_edit_id_wins(spark):
    edits = [(9, 5, "model", "reed", "nine"), (4, 5, "model", "reed", "four"), (7, 5, "model", "reed", "seven")]
    assert cleaned(spark, [{"model": "reed"}], edits) == [("oak", "four", "oak|four")]


def test_rows_left_blank_are_removed(spark):
    rows = [{"model": "moss"}, {"model": None}, {"model": " "}, {"body_type": ""}, {"body_type": "NA"}, {"make": None}]
    assert cleaned(spark, rows, [(1, 5, "model", "moss", "")]) == [("oak", " ", "oak| "), ("oak", "leaf", "oak|leaf"), (None, "leaf", None)]


NORTH = {"station_name": "North", "station_code": "N", "employee_id": "11", "vehicle_id": "501", "inspection_date": "2023-04-03", "category": "M1"}
VISITS = [
    NORTH | {"verdict": "FAILED", "first_reg_year": "2012", "faults": "b; a"},
    NORTH | {"verdict": "KORRAS", "inspection_type": "REPEAT"},  # the retest, on the same day
    NORTH | {"verdict": "FAILED", "first_reg_year": "2013", "faults": "a;"},  # the first visit again, with other faults
    {"station_name": "South", "station_code": "S", "employee_id": "12", "vehicle_id": "502", "inspection_date": "2023-04-04", "verdict": "KORRAS", "category": "N1"},
    # The same code under another name; without a date the fault belongs to no inspection.
    {"station_name": "South Gate", "station_code": "S", "employee_id": "11", "vehicle_id": "503", "category": "M1", "faults": "c"},
    {"station_name": "West", "station_code": "W", "vehicle_id": "504", "inspection_date": "2023-04-05", "verdict": "FAILED", "category": "O1", "faults": "d"},
]


def test_seven_tables(spark):
    staging = inputs.number_rows(inputs.type_staging(inputs.clean(raw(spark, VISITS), spark.createDataFrame([], EDITS))))
    stations = normalize.stations_of(staging)
    employed = normalize.station_employees_of(staging, stations)
    inspections = normalize.inspections_of(staging, stations, employed)
    row_map = normalize.row_map_of(staging, stations, employed, inspections)
    tokens = normalize.fault_tokens_of(staging)
    faults = normalize.faults_of(tokens)
    links = normalize.inspection_faults_of(tokens, row_map, faults)

    vehicles = {r.vehicle_id: r.first_reg_year for r in normalize.vehicles_of(staging).collect()}
    assert vehicles == {501: 2012, 502: None, 503: None, 504: None}
    assert [r.station_name for r in stations.orderBy("station_id").collect()] == ["North", "South", "South Gate", "West"]
    assert sorted(r.employee_id for r in normalize.employees_of(staging).collect()) == [11, 12]
    # Both inspectors of code S belong to both of its names.
    pairs = employed.join(stations, "station_id").select("employee_id", "station_name").collect()
    assert sorted(map(tuple, pairs)) == [(11, "North"), (11, "South"), (11, "South Gate"), (12, "South"), (12, "South Gate")]
    per_vehicle = {r.vehicle_id: r["count"] for r in inspections.groupBy("vehicle_id").count().collect()}
    assert per_vehicle == {501: 2, 502: 2, 503: 2}
    assert {r.row_id: r["count"] for r in row_map.groupBy("row_id").count().collect()} == {1: 2, 2: 2, 3: 2, 4: 2}
    assert [r.fault_code for r in faults.orderBy("fault_id").collect()] == ["b", "a", "", "c", "d"]
    linked = links.join(faults, "fault_id").join(inspections, "inspection_id").select("fault_code", "verdict").collect()
    assert sorted(map(tuple, linked)) == [(code, verdict) for code in ("", "a", "b") for verdict in ("FAILED", "KORRAS")]
    for df, col in ((stations, "station_id"), (employed, "station_employee_id"), (inspections, "inspection_id"), (links, "inspection_fault_id")):
        ids = sorted(r[0] for r in df.select(col).collect())
        assert ids == list(range(1, len(ids) + 1))


@pytest.fixture(scope="module")
def visits(spark):
    return inputs.with_null_tokens(inputs.clean(raw(spark, VISITS), spark.createDataFrame([], EDITS)))


def test_report_numbers(visits):
    rows = visits
    rates = {r.station_code: r for r in report.station_failure_rates_of(rows).collect()}
    assert (rates["N"].n_reviews, Fraction(rates["N"].fail_rate).limit_denominator(100)) == (3, Fraction(2, 3))
    assert (rates["S"].n_reviews, rates["S"].fail_rate) == (2, 0.0)
    assert (rates["W"].n_reviews, rates["W"].fail_rate) == (1, 1.0)
    mm = report.fail_rate_mean_median_of(report.station_failure_rates_of(rows), threshold=0).first()
    assert mm.mean_rate == pytest.approx(5 / 9) and mm.median_rate == pytest.approx(2 / 3) and mm.stations == 3
    curve = report.pareto_curve_of(rows).orderBy("rank").collect()
    assert [pytest.approx(r.cum_share) for r in curve] == [0.5, 5 / 6, 1.0]
    assert report.pareto_cutoff_of(report.pareto_curve_of(rows)).count() == 0
    assert report.station_load_gini_of(rows).first().gini == pytest.approx(2 / 9)
    mains = {r.station_code: r.category for r in report.main_category_of(rows).collect()}
    assert mains == {"N": "M1", "S": "M1", "W": "O1"}


def test_extremes_with_low_threshold(visits):
    rows = visits
    top = report.strictest_stations_of(rows, threshold=0).orderBy("id", "station_name").collect()
    assert [(r.tag, r.station_code) for r in top] == [("T1", "W"), ("T2", "N"), ("T3", "S"), ("T3", "S")]
    assert {r.station_name for r in top if r.station_code == "S"} == {"South", "South Gate"}
    low = report.most_lenient_stations_of(rows, threshold=0).orderBy("id").collect()
    assert low[0].tag == "B1" and low[0].station_code == "S"


def test_empty_input(visits):
    empty = visits.limit(0)
    assert report.station_counts_of(empty).count() == 0
    assert report.fail_rate_histogram_of(report.station_failure_rates_of(empty)).count() == 0
    mm = report.fail_rate_mean_median_of(report.station_failure_rates_of(empty)).first()
    assert mm.stations == 0 and mm.mean_rate is None and mm.median_rate is None
    assert report.station_load_gini_of(empty).first().stations == 0


def test_strictness_with_low_threshold(visits):
    found = {r.station_code: r for r in report.station_strictness_of(visits, k=1, threshold=1).collect()}
    assert set(found) == {"N", "S"}
    assert (found["N"].top_tag, found["N"].bottom_tag, found["N"].category) == ("T1", None, "M1")
    assert (found["S"].top_tag, found["S"].bottom_tag, found["S"].fail_rate) == (None, "B1", 0.0)
    assert found["N"].mean_rate == found["S"].mean_rate == pytest.approx(1 / 3)
