"""Every query that has reference SQL matches it, row for row, on the sf0.01 tables."""

import math
import os

import duckdb
import pytest

from wardhouse import jobs
from wardhouse.plans.sql import BESIDE_RAW_EXPORT, OVER_RAW_EXPORT, load, reference_sql

TABLES = ["discharges", "wh_hospital", "wh_patient", "wh_clinical", "wh_payment", "wh_admission", "wh_encounter"]
STORED = [
    "staging_clean", "staging_business_keys", "staging_load_audit", "fact_layout_write",
    "check_row_counts", "check_null_foreign_keys", "check_duplicate_keys", "check_distinct_encounters",
    "check_measure_stats", "check_top_combinations", "check_constraints",
    "regional_market_leaders", "regional_cost_bands", "regional_cost_quartiles", "regional_market_share",
    "severity_benchmark", "diagnosis_financial_ranking", "surgical_vs_medical", "payer_concentration",
    "payer_cost_variance", "facility_payer_mix", "demographic_outcomes", "severity_adjusted_equity",
    "admission_source_outcomes", "mortality_by_condition", "facility_quality_scorecard", "snf_transfer_rates",
    "cost_outliers", "encounter_cube", "facility_case_mix_scorecard", "severity_cost_drivers", "repeated_discharges",
]
NAMES = STORED + sorted(OVER_RAW_EXPORT) + sorted(BESIDE_RAW_EXPORT)
# Their sums of doubles depend on the order of rows in the last digits.
SUMS_OF_DOUBLES = {"facility_case_mix_scorecard", "severity_cost_drivers", "cost_outliers"}


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t)}.parquet')")
    return con


def _norm(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, duck, tables, name):
    df = getattr(jobs, name)(spark, tables)
    got = sorted((_norm(r) for r in df.collect()), key=repr)
    rel = duck.execute(reference_sql(name))
    cols = [d[0] for d in rel.description]
    want = sorted((_norm(r) for r in rel.fetchall()), key=repr)
    assert df.columns == cols
    if name in SUMS_OF_DOUBLES:
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert [x for x in g if isinstance(x, float)] == pytest.approx([x for x in w if isinstance(x, float)], rel=1e-9)
            assert [x for x in g if not isinstance(x, float)] == [x for x in w if not isinstance(x, float)]
    else:
        assert got == want


def test_sql_files_load():
    assert "WITH" in load("raw_warehouse")
