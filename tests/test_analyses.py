"""The further analyses on hand-built warehouses and against plain computations."""

import os
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardhouse import jobs
from wardhouse.plans import analyses
from wardhouse.plans.warehouse import Warehouse, derive_warehouse
from wardhouse.sources.schema import WAREHOUSE_SCHEMAS

from .conftest import raw_frame


def built(spark, rows):
    wh = derive_warehouse(raw_frame(spark, rows))
    return Warehouse.from_names(wh.by_name() | {"fact_hospital_encounter": wh.fact})


def dense_regression(rows):
    """Least squares over one 0/1 column for each label, standard errors from the pseudo-inverse."""
    names = sorted({(k, str(v)) for r in rows for k, v in enumerate(r[:-1])})
    x = np.array([[1.0] + [str(r[k]) == v for k, v in names] for r in rows], dtype=float)
    y = np.array([r[-1] for r in rows], dtype=float)
    inverse = np.linalg.pinv(x.T @ x, rcond=1e-10, hermitian=True)
    effect = inverse @ x.T @ y
    spread = float(((y - x @ effect) ** 2).sum()) / (len(y) - np.linalg.matrix_rank(x))
    out = {}
    for k, (factor, value) in enumerate(names, 1):
        if factor == 0 and value != "White":
            c = np.zeros(len(effect))
            c[k], c[1 + names.index((0, "White"))] = 1, -1
            out[value] = (float(c @ effect), float(np.sqrt(spread * (c @ inverse @ c))))
    return out


def test_regression_equals_a_dense_solution(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    wh = jobs.stored(spark, tables)
    rows = wh.fact.where("has_complete_data and length_of_stay is not null").join(wh.patient, "patient_id").join(wh.clinical, "clinical_id")
    rows = [tuple(r) for r in rows.where("race is not null").select("race", "severity_label", "apr_drg_code", "age_group", "gender", "length_of_stay").collect()]
    expected = dense_regression(rows)
    found = {r.race: r for r in jobs.race_stay_regression(spark, tables).collect()}
    assert set(found) == set(expected) and len(found) > 2
    for race, (days, error) in expected.items():
        assert found[race].total_cases == sum(r[0] == race for r in rows)
        assert found[race].extra_days == pytest.approx(days, rel=1e-6, abs=1e-8)
        assert found[race].std_error == pytest.approx(error, rel=1e-6)


def test_regression_says_what_the_data_leave_open(spark):
    rows = [{"race": "White", "length_of_stay": str(2 + k % 3)} for k in range(9)] + [{"race": "Other", "length_of_stay": str(4 + k % 3)} for k in range(9)]
    apart = [{"race": "Apart", "apr_drg_code": "999", "gender": None}] * 3  # shares no DRG with the rest
    found = {r.race: r for r in analyses.race_stay_regression(built(spark, rows + apart)).collect()}
    assert found["Other"].extra_days == pytest.approx(2) and found["Apart"].extra_days is None
    assert analyses.race_stay_regression(built(spark, apart)).count() == 0
    assert analyses.race_stay_regression(built(spark, [])).count() == 0


def test_outliers_of_equal_costs_and_of_a_large_group(spark):
    draw = random.Random(2)
    costs = [round(draw.lognormvariate(8, 1.2), 2) for _ in range(2000)] + [5000.0] * 1500
    rows = [{"total_costs": f"${c:,.2f}"} for c in costs] + [{"apr_drg_code": "7", "total_costs": "9.00"}] * 120
    rows += [{"apr_drg_code": "8", "total_costs": str(10 ** (k % 7))} for k in range(99)]  # too few
    found = analyses.cost_outliers(built(spark, rows)).collect()
    low, middle, high = np.percentile(costs, [25, 50, 75])
    limit = high + 3 * (high - low)
    assert sorted(float(r.total_costs) for r in found) == sorted(c for c in costs if c > limit) and len(found) > 20
    assert {r.apr_drg_code for r in found} == {"101"}
    assert found[0].median_cost == pytest.approx(middle) and found[0].cost_limit == pytest.approx(limit)


def test_cost_gap_is_split_without_rest(spark):
    severe = [{"apr_severity_of_illness_code": "4", "length_of_stay": "4", "total_costs": "400"}] * 100
    mild = [{"apr_severity_of_illness_code": "1", "length_of_stay": "2", "total_costs": "240"}] * 100
    r = analyses.severity_cost_drivers(built(spark, severe + mild)).first()
    assert (r.high_cases, r.low_cases, r.cost_gap, r.stay_effect, r.daily_cost_effect) == (100, 100, 160, 220, -60)
    assert analyses.severity_cost_drivers(built(spark, severe + mild[1:])).count() == 0


def test_expected_deaths_add_up(spark, data_dir):
    wh = jobs.stored(spark, os.path.join(data_dir, "sf0.01"))
    total = analyses.facility_case_mix_scorecard(wh, min_cases=0).agg(F.sum("observed_deaths"), F.sum("expected_deaths")).first()
    assert total[0] > 0 and total[1] == pytest.approx(total[0])


def test_subtotals_are_told_from_missing_labels(spark, scratch):
    wh = built(spark, [{}, {"payment_typology_1": None}, {"discharge_year": "2021", "payment_typology_1": None}])
    rows = analyses.encounter_cube(wh).collect()
    total = [r for r in rows if r.all_regions and r.all_years and r.all_payers and r.all_severities]
    assert [(r.total_cases, r.total_days, r.total_costs) for r in total] == [(3, 9, Decimal("300.00"))]
    payers = {r.payer_category: r.total_cases for r in rows if r.all_regions and r.all_years and not r.all_payers and r.all_severities}
    assert payers == {"Medicare": 1, None: 2}
    empty = {n: spark.createDataFrame([], s) for n, s in WAREHOUSE_SCHEMAS.items()}
    assert analyses.encounter_cube(Warehouse.from_names(empty)).count() == 0


def test_null_and_empty_text_make_two_records(spark):
    rows = [{"race": None}, {"race": ""}, {"race": None, "gender": ""}, {"race": "", "gender": None}]
    assert analyses.repeated_discharges(raw_frame(spark, rows)).count() == 0
    found = analyses.repeated_discharges(raw_frame(spark, rows + rows[:2] + rows[:1])).collect()
    assert {(r.race, r.copies) for r in found} == {(None, 3), ("", 2)}


def test_builds_replace_what_they_published(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    first = jobs.fact_layout_write(spark, tables)
    again = jobs.fact_layout_write(spark, tables)
    roots = {f.split("/runs/")[0] for df in (first, again) for f in df.inputFiles()}
    assert len(roots) == 1 and first.count() == again.count()
