"""The jobs that stack every report or check as JSON rows carry exactly their results, in order."""

import json
import os

from wardhouse import jobs
from wardhouse.plans import checks, reports


def _stacked(df, label):
    out = {}
    for r in df.orderBy(label, "position").collect():
        out.setdefault(r[label], []).append(json.loads(r.row))
    return out


def _as_json(df):
    return [json.loads(r) for r in df.toJSON().collect()]


def test_analysis_reports(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    stacked = _stacked(jobs.analysis_reports(spark, tables), "report")
    assert set(stacked) == set(reports.REPORTS)
    wh = jobs.stored(spark, tables)
    for name in ["regional_market_leaders", "severity_benchmark", "payer_concentration", "admission_source_outcomes"]:
        assert stacked[name] == _as_json(reports.REPORTS[name](wh)), name


def test_warehouse_validation(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    stacked = _stacked(jobs.warehouse_validation(spark, tables), "check")
    assert set(stacked) == {
        "row_counts", "null_foreign_keys", "duplicate_keys", "distinct_encounters", "measure_stats", "top_combinations",
    }
    wh = jobs.stored(spark, tables)
    assert stacked["duplicate_keys"] == _as_json(checks.check_duplicate_keys(wh))
    assert stacked["distinct_encounters"] == _as_json(checks.check_distinct_encounters(wh.fact))
