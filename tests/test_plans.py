"""Plan shape: no Python in the row path, no shuffle of rows while cleaning, pushed filters."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from roadworthy.operators import aggregates
from roadworthy.plans import analysis, audits, cleaning, comparisons, history, inputs, jobs, joined, merged, normalize, report


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cleaning_is_narrow_with_pushed_filter(spark, sf0001):
    plan = _plan(inputs.cleaned_rows(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PushedFilters: [IsNotNull(body_type), Not(EqualTo(body_type,))]" in plan
    # Only the small edit list is exchanged; the row scan feeds joins directly.
    scan_section = plan.split("(1) Scan parquet")[1].split("\n(")[0]
    assert "inspection_rows" in scan_section


def test_no_python_in_row_paths(spark, sf0001):
    frames = [
        inputs.staging_rows(spark, sf0001),
        report.station_strictness(spark, sf0001),
        analysis.fault_pair_counts(spark, sf0001),
        analysis.retest_outcomes(spark, sf0001),
        normalize.build_inspections(spark, sf0001),
    ]
    for df in frames:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_column_pruning_reaches_scan(spark, sf0001):
    plan = _plan(report.station_counts(spark, sf0001))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line and "station_code" in line]
    assert read_schema and "faults" not in read_schema[0] and "vehicle_id" not in read_schema[0]


def test_single_partition_steps_only_see_aggregated_rows(spark, sf0001):
    """Global orderings (id offsets, station ranks, totals) run after an aggregate, never on rows."""
    frames = [
        inputs.staging_rows(spark, sf0001),
        normalize.build_inspections(spark, sf0001),
        analysis.retest_outcomes(spark, sf0001),
        report.pareto_curve(spark, sf0001),
        report.station_strictness(spark, sf0001),
        report.column_profile(spark, sf0001),
    ]
    for df in frames:
        buf = io.StringIO()
        with redirect_stdout(buf):
            df.explain()
        lines = buf.getvalue().splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                assert "Aggregate" in lines[i + 1], lines[i + 1]


def test_rows_are_numbered_only_where_numbers_matter(spark, sf0001):
    for df in (
        audits.vehicle_attribute_conflicts(spark, sf0001),
        comparisons.model_reliability_guide(spark, sf0001),
        comparisons.inspector_case_mix_rates(spark, sf0001),
        history.station_names_of(inputs.ordered_rows(spark, sf0001)),
    ):
        assert "_bucket0" not in _plan(df)


def test_ordered_rows_stand_in_the_order_of_their_numbers(spark, sf0001):
    lines = lambda df: [tuple(r) for r in df.orderBy("row_id").select("src_file", "line_no").collect()]
    assert lines(inputs.ordered_rows(spark, sf0001)) == lines(inputs.staging_rows(spark, sf0001))


def test_station_names_are_combined_before_the_first_is_taken(spark, sf0001):
    plan = _plan(history.station_names_of(inputs.ordered_rows(spark, sf0001)))
    assert "partial_min(row_id" in plan


def test_repeated_rows_are_counted_in_one_scan(spark, sf0001):
    plan = audits.repeated_rows_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_lines_are_compared_after_the_shuffle(spark, sf0001):
    plan = cleaning.one_copy_each(inputs.raw_rows(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Aggregate") < plan.index("Exchange")


def test_builds_store_only_the_columns_they_need(spark, sf0001):
    assert not {"make", "model", "make_model", "src_file", "faults"} & set(normalize._Dimensions(spark, sf0001).staging.columns)


@pytest.mark.parametrize("module, run", [(normalize, normalize.load_inspection_tables), (joined, joined.load_reconciliation)])
def test_only_rows_with_faults_are_linked_to_inspections(spark, sf0001, scratch, monkeypatch, module, run):
    linked, row_map_of = [], module.row_map_of
    monkeypatch.setattr(module, "row_map_of", lambda staging, *tables: linked.append(staging) or row_map_of(staging, *tables))
    run(spark, sf0001, scratch)
    assert linked and all(staging.where("faults is null").isEmpty() for staging in linked)


def test_rows_stored_by_lines_are_numbered_without_a_shuffle(spark, sf0001):
    numbered = inputs.number_rows(inputs.by_lines(inputs.typed_rows(spark, sf0001)))
    assert "Exchange hashpartitioning(_bucket0" in inputs.staging_rows(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(_bucket0" not in numbered._jdf.queryExecution().executedPlan().toString()
    assert numbered.columns == inputs.staging_rows(spark, sf0001).columns
    assert numbered.exceptAll(inputs.staging_rows(spark, sf0001)).isEmpty()
    assert numbered.count() == inputs.staging_rows(spark, sf0001).count()


def test_wide_rows_are_not_shuffled_for_their_stations(spark, sf0001, scratch):
    wide = joined.inspection_wide_table_of(joined.loaded_tables(spark, sf0001, scratch))
    assert "hashpartitioning(station_employee_id" not in wide._jdf.queryExecution().executedPlan().toString()


def test_risk_features_merge_only_the_columns_they_need(spark, sf0001, monkeypatch):
    stored, write_and_read = [], merged.write_and_read
    monkeypatch.setattr(merged, "write_and_read", lambda df, path: stored.append(df) or write_and_read(df, path))
    merged.prior_risk_features(spark, sf0001)
    assert not {"fault_codes", "employee_id", "inspection_type"} & set(stored[0].columns)


def test_batch_run_loads_without_the_key_of_make_and_model(spark, sf0001, scratch, monkeypatch):
    class Loaded(Exception):
        pass

    def load(store, typed, token):
        raise Loaded(typed.columns)

    monkeypatch.setattr(jobs, "write_staging", load)
    with pytest.raises(Loaded) as loaded:
        jobs.inspection_batch_run(spark, sf0001, scratch)
    assert "faults" in loaded.value.args[0] and "make_model" not in loaded.value.args[0]


def test_quantile_passes_count_plain_cells(spark):
    seen = []

    class Watched:
        def select(self, *columns):
            seen.append(str(columns))
            return rows.select(*columns)

    rows = spark.range(10_001).select((F.col("id") - 5).alias("a"), F.when(F.col("id") % 2 == 0, F.col("id")).alias("b"))
    found = aggregates.column_quantiles(Watched(), {"a": (-5, 9_995, 10_001), "b": (0, 10_000, 5_001)}, [0.25, 0.5])
    assert found == [("a", 2_495.0, 4_995.0), ("b", 2_500.0, 5_000.0)]
    # Structs and lambdas for each cell took more than twice the time.
    assert seen and not any("lambda" in columns.lower() or "struct" in columns.lower() for columns in seen)
