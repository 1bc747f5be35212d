"""Every job with a SQL statement of its result returns what that SQL states, as a multiset.

The SQL constants sit beside the jobs (``<NAME>_SQL`` next to ``name``) and
run in DuckDB over the same input tables.
"""

from __future__ import annotations

import importlib
import os

import pytest
import support

MODULES = [
    "cleaning",
    "staging",
    "normalize",
    "report",
    "analysis",
    "audits",
    "variants",
    "registry",
    "streams",
    "export",
    "merged",
    "history",
    "joined",
    "comparisons",
    "updates",
]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"roadworthy.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if callable(fn):
                    out.append((m, name[:-4].lower(), name))
    return out


PAIRS = _pairs()

# The odd tables (nulls, repeats, repeated keys) for the jobs whose semantics
# turn most on such rows.
ODD_CHECKED = {
    "clean_inspections",
    "validate_raw_rows",
    "add_row_ids",
    "build_vehicles",
    "build_stations",
    "build_inspections",
    "build_faults",
    "build_inspection_faults",
    "station_failure_rates",
    "main_category",
    "category_share",
    "fault_code_frequency",
    "retest_outcomes",
    "vehicle_attribute_conflicts",
    "fingerprint_clusters_make",
    "export_cleaned_delimited",
    "consolidate_inspections",
    "failure_episodes",
    "vehicle_attribute_history",
    "load_reconciliation",
}


def test_every_job_with_sql_is_found():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("module,query,const", PAIRS, ids=[p[1] for p in PAIRS])
def test_matches_stated_sql_small(spark, sf0001, module, query, const):
    mod = importlib.import_module(f"roadworthy.plans.{module}")
    got = support.spark_rows(getattr(mod, query)(spark, sf0001))
    want = support.duck_rows(support.duck(sf0001), getattr(mod, const))
    support.assert_same_rows(got, want, query)


ODD = [p for p in PAIRS if p[1] in ODD_CHECKED]


@pytest.mark.parametrize("module,query,const", ODD, ids=[p[1] for p in ODD])
def test_matches_stated_sql_odd_rows(spark, module, query, const):
    folder = support.sf_folder("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    mod = importlib.import_module(f"roadworthy.plans.{module}")
    got = support.spark_rows(getattr(mod, query)(spark, folder))
    want = support.duck_rows(support.duck(folder), getattr(mod, const))
    support.assert_same_rows(got, want, query)
