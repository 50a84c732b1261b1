"""Warehouse build on small hand-built exports, including odd rows."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardhouse.plans import dimensions as D
from wardhouse.plans.fact import fact_with_keys, staging_rejects
from wardhouse.plans.staging import clean_staging, prepare_staging
from wardhouse.plans.warehouse import (
    RUNS,
    build_warehouse,
    committed_run,
    derive_dimensions,
    derive_warehouse,
    scan_warehouse,
    table_counts,
)

from .conftest import raw_frame


def counts(df):
    return {r.table_name: r.total_rows for r in df.collect()}


def test_dimensions_and_fact(spark):
    raw = raw_frame(spark, [
        {},
        {},  # an exact repeat: two fact rows, one dimension row each
        {"age_group": "30-49"},  # other spelling: a second patient row with the same label
        {"payment_typology_1": None},  # no payer: kept with a NULL payment
        {"age_group": None},  # no age: left out
        {"hospital_county": None},  # county filled with 'Unknown'
        {"facility_name": ""},  # unusable name: left out
        {"total_costs": ""},  # missing cost: left out
        {"length_of_stay": "120 +", "emergency_department_indicator": None},
    ])
    stg = prepare_staging(raw)
    dims = derive_dimensions(stg)
    assert dims.hospital.count() == 2
    assert sorted(r.hospital_county for r in dims.hospital.collect()) == ["County A", "Unknown"]
    patients = dims.patient.collect()
    assert len(patients) == 2 and {p.age_group for p in patients} == {"30-49"}
    assert dims.payment.count() == 1
    assert dims.admission.count() == 2
    fact = fact_with_keys(stg, dims).collect()
    assert len(fact) == 6
    assert sum(1 for r in fact if r.payment_key is None) == 1
    assert sorted(r.length_of_stay for r in fact) == [3, 3, 3, 3, 3, 120]
    assert all(r.has_complete_data for r in fact)
    assert {r.cost_per_day for r in fact} == {Decimal("33.33"), Decimal("0.83")}
    rejects = staging_rejects(stg, dims)
    assert rejects.count() == 3
    assert rejects.count() + len(fact) == raw.count()
    assert rejects.columns == raw.columns


def test_clean_staging_keeps_columns(spark):
    raw = raw_frame(spark, [{"total_charges": "$1,234.50", "length_of_stay": "120 +"}])
    row = clean_staging(raw).first()
    assert row.total_charges == Decimal("1234.50") and row.length_of_stay == "120 "
    assert clean_staging(raw).columns == raw.columns


def test_key_collision_fails(spark):
    # DRG '1' with diagnosis '23' and DRG '12' with diagnosis '3' hash the same text.
    raw = raw_frame(spark, [
        {"apr_drg_code": "1", "ccsr_diagnosis_code": "23"},
        {"apr_drg_code": "12", "ccsr_diagnosis_code": "3"},
    ])
    with pytest.raises(D.DuplicateBusinessKeyError):
        derive_dimensions(prepare_staging(raw))


def test_malformed_money_fails_the_build(spark, scratch):
    raw = raw_frame(spark, [{}, {"total_costs": "abc", "facility_name": None}])
    with pytest.raises(Exception):
        build_warehouse(raw, scratch)
    with pytest.raises(FileNotFoundError):
        committed_run(spark, scratch)


def test_non_integer_stay_fails(spark):
    raw = raw_frame(spark, [{"length_of_stay": ""}])
    with pytest.raises(Exception):
        derive_warehouse(raw).fact.collect()


def test_description_is_group_max(spark):
    raw = raw_frame(spark, [
        {"apr_drg_description": "DRG one"},
        {"apr_drg_description": "DRG ONE"},
        {"apr_drg_description": None, "ccsr_diagnosis_description": None},
    ])
    dims = derive_dimensions(prepare_staging(raw))
    row = dims.clinical.first()
    assert dims.clinical.count() == 1
    assert row.apr_drg_description == "DRG one" and row.severity_label == "Low-Moderate Severity"


def test_build_publish_and_rerun(spark, scratch):
    raw = raw_frame(spark, [{}, {}, {"facility_name": "Facility Two", "permanent_facility_id": "2"}])
    wh = build_warehouse(raw, scratch)
    first = counts(table_counts(wh))
    assert first == {
        "dim_hospital": 2, "dim_patient": 1, "dim_clinical": 1, "dim_payment": 1,
        "dim_admission": 1, "fact_hospital_encounter": 3,
    }
    run1 = committed_run(spark, scratch)
    # An interrupted rerun leaves a partial run that readers never see.
    for step in ("staging", "dimensions", "fact_hospital_encounter"):
        build_warehouse(raw, scratch, stop_after=step)
        assert committed_run(spark, scratch) == run1
        assert counts(table_counts(scan_warehouse(spark, scratch))) == first
    build_warehouse(raw, scratch)
    run3 = committed_run(spark, scratch)
    assert run3 > run1
    again = scan_warehouse(spark, scratch)
    assert counts(table_counts(again)) == first
    # Every fact id resolves to a dimension row of the same run.
    fact = again.fact
    for dim, col in [(again.hospital, "hospital_id"), (again.patient, "patient_id"), (again.clinical, "clinical_id")]:
        assert fact.join(dim, col, "left_anti").count() == 0
    assert fact.select("encounter_id").distinct().count() == 3
    # The repeated raw row gives two fact rows but one distinct encounter.
    from wardhouse.plans.checks import check_distinct_encounters

    assert tuple(check_distinct_encounters(fact).first()) == (3, 2)
    assert len(os.listdir(os.path.join(scratch, RUNS))) == 4


def test_fact_layout_round_trip(spark, scratch):
    from wardhouse.plans.warehouse import publish_fact, scan_published_fact

    raw = raw_frame(spark, [{}, {"discharge_year": "2019"}, {"discharge_year": "2019", "total_costs": "5.00"}])
    fact = derive_warehouse(raw).fact.withColumn(
        "discharge_year", F.when(F.col("total_costs") < 10, F.lit(None)).otherwise(F.col("discharge_year"))
    )
    expected = sorted((tuple(r) for r in fact.collect()), key=repr)
    publish_fact(fact, scratch)
    publish_fact(fact, scratch)  # a rewrite replaces the earlier layout, never appends to it
    back = scan_published_fact(spark, scratch)
    assert back.columns == fact.columns
    assert sorted((tuple(r) for r in back.collect()), key=repr) == expected
    run = os.path.join(scratch, RUNS, committed_run(spark, scratch), "fact_hospital_encounter")
    assert any(d.startswith("discharge_year=") for d in os.listdir(run))
    plan = back.where(F.col("discharge_year") == 2019).select("encounter_id")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(discharge_year" in plan


def test_load_audit_lists_unreadable_text(spark):
    from wardhouse.plans.staging import staging_load_audit

    # Made-up broken export text for the test.
    raw = raw_frame(spark, [
        {},
        {"total_costs": "12,34a.00"},
        {"total_costs": "12,34a.00", "length_of_stay": "three"},
        {"total_charges": "$", "discharge_year": "20x1"},
        {"length_of_stay": "120 +", "total_charges": ""},
        {"length_of_stay": None, "total_costs": None},
    ])
    got = sorted(tuple(r) for r in staging_load_audit(raw).collect())
    assert got == [
        ("discharge_year", "20x1", 1),
        ("length_of_stay", "three", 1),
        ("total_costs", "12,34a.00", 2),
    ]


def test_load_audit_is_empty_on_clean_exports(spark, data_dir):
    from wardhouse import jobs

    assert jobs.staging_load_audit(spark, os.path.join(data_dir, "sf0.01")).count() == 0


def test_run_diff(spark, scratch):
    from wardhouse.plans.warehouse import diff_latest_runs

    first = raw_frame(spark, [{}, {"facility_name": "Facility Two", "permanent_facility_id": "2"}])
    second = raw_frame(spark, [{}, {}, {"facility_name": "Facility Three", "permanent_facility_id": "3"},
                               {"payment_typology_1": "Self-Pay"}])
    build_warehouse(first, scratch)
    with pytest.raises(ValueError):
        diff_latest_runs(spark, scratch)
    build_warehouse(second, scratch)
    got = {r.table_name: tuple(r)[1:] for r in diff_latest_runs(spark, scratch).collect()}
    assert got["dim_hospital"] == (2, 2, 1, 1)
    assert got["dim_payment"] == (1, 2, 1, 0)
    assert got["dim_patient"] == (1, 1, 0, 0)
    assert got["fact_hospital_encounter"] == (2, 4, None, None)


def test_colliding_ids_fall_back_to_sequence_ids(spark, monkeypatch):
    from wardhouse.plans import dimensions

    raw = raw_frame(spark, [{}, {"facility_name": "Facility Two"}, {"facility_name": "Facility Three"}])
    # Every key-derived id made equal, as if distinct keys shared their first hex digits.
    monkeypatch.setattr(dimensions, "key_id", lambda key: F.lit(7).cast("bigint"))
    dims = derive_dimensions(prepare_staging(raw))
    hospitals = dims.hospital.collect()
    assert len(hospitals) == 3 and len({r.hospital_id for r in hospitals}) == 3
    fact = fact_with_keys(prepare_staging(raw), dims).collect()
    assert len(fact) == 3


def test_ids_are_stable_across_builds(spark):
    raw = raw_frame(spark, [{}, {"facility_name": "Facility Two"}])
    first = {r.hospital_key: r.hospital_id for r in D.dim_hospital(prepare_staging(raw)).collect()}
    again = {r.hospital_key: r.hospital_id for r in D.dim_hospital(prepare_staging(raw.orderBy(F.rand()))).collect()}
    assert first == again and len(set(first.values())) == 2
