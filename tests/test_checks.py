"""Integrity checks on a deliberately damaged warehouse, where a clean result would prove nothing."""

from decimal import Decimal

from wardhouse.plans import checks
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.schema import (
    DIM_ADMISSION_SCHEMA,
    DIM_CLINICAL_SCHEMA,
    DIM_HOSPITAL_SCHEMA,
    DIM_PATIENT_SCHEMA,
    DIM_PAYMENT_SCHEMA,
    FACT_SCHEMA,
)


def damaged(spark):
    hospitals = [
        (1, "1", "H1", "C", "R", "kA"),
        (1, "1", "H1 copy", "C", "R", "kB"),  # repeated id
        (2, "2", None, "C", "R", "kA"),  # repeated key, NULL name
        (None, "3", "H3", "C", "R", None),  # NULL id, NULL key
    ]
    patients = [(1, "30-49", "F", "W", "E", "p1")]
    clinicals = [(1, "101", "D", "3", "dx", "DRG", "High Severity", "c1")]
    payments = [(1, "Medicare", "Medicare", "y1")]
    admissions = [(1, "Emergency", "Expired", True, "a1"), (2, "Urgent", None, None, "a1")]
    m = Decimal("10.00")
    facts = [
        (1, 1, 1, 1, 1, 1, 2020, 1, m, m, m, False, True),
        (1, 9, 1, 1, 1, 1, 2020, 1, m, m, m, False, True),  # repeated encounter id, unknown hospital
        (3, None, 1, 1, None, 1, 2020, 0, m, None, None, True, False),  # NULL hospital and payer
        (4, 2, 7, 1, 5, 1, None, None, None, None, None, True, False),  # unknown patient and payer
    ]
    return Warehouse(
        hospital=spark.createDataFrame(hospitals, DIM_HOSPITAL_SCHEMA),
        patient=spark.createDataFrame(patients, DIM_PATIENT_SCHEMA),
        clinical=spark.createDataFrame(clinicals, DIM_CLINICAL_SCHEMA),
        payment=spark.createDataFrame(payments, DIM_PAYMENT_SCHEMA),
        admission=spark.createDataFrame(admissions, DIM_ADMISSION_SCHEMA),
        fact=spark.createDataFrame(facts, FACT_SCHEMA),
    )


def test_constraints_detect_planted_faults(spark):
    got = {(r.table_name, r.rule): r.violations for r in checks.check_constraints(damaged(spark)).collect()}
    assert len(got) == 18
    assert got[("wh_hospital", "primary_key")] == 3
    assert got[("wh_hospital", "unique_key")] == 2
    assert got[("wh_hospital", "not_null")] == 1
    assert got[("wh_admission", "unique_key")] == 2
    assert got[("wh_patient", "primary_key")] == 0
    assert got[("wh_encounter", "primary_key")] == 2
    assert got[("wh_encounter", "not_null")] == 1
    assert got[("wh_encounter", "fk_hospital_id")] == 1
    assert got[("wh_encounter", "fk_patient_id")] == 1
    assert got[("wh_encounter", "fk_payment_id")] == 1
    assert got[("wh_encounter", "fk_clinical_id")] == 0


def test_duplicate_keys(spark):
    got = sorted(tuple(r) for r in checks.check_duplicate_keys(damaged(spark)).collect())
    assert got == [("dim_admission", "a1", 2), ("dim_hospital", "kA", 2)]


def test_null_foreign_keys_and_distinct_encounters(spark):
    wh = damaged(spark)
    assert tuple(checks.check_null_foreign_keys(wh.fact).first()) == (1, 0, 0, 1, 0)
    assert tuple(checks.check_distinct_encounters(wh.fact).first()) == (4, 3)


def test_measure_stats(spark):
    row = checks.check_measure_stats(damaged(spark).fact).first()
    assert row.total_rows == 4
    assert row.min_costs == Decimal("10.00") and row.avg_costs == 10.0
    assert row.avg_charges == 10.0


def test_row_counts(spark):
    wh = damaged(spark)
    got = {r.table_name: r.total_rows for r in checks.check_row_counts(wh.hospital, wh.fact).collect()}
    assert got == {"Staging Table": 4, "Fact Table": 4}


def test_top_combinations_skip_unmatched(spark):
    rows = checks.check_top_combinations(damaged(spark)).collect()
    assert [(r.facility_name, r.encounter_count) for r in rows] == [("H1", 1), ("H1 copy", 1)]


def test_empty_fact(spark):
    wh = damaged(spark)
    empty = wh.fact.limit(0)
    assert tuple(checks.check_null_foreign_keys(empty).first()) == (0, 0, 0, 0, 0)
    assert tuple(checks.check_distinct_encounters(empty).first()) == (0, 0)
    row = checks.check_measure_stats(empty).first()
    assert row.total_rows == 0 and row.avg_costs is None and row.min_costs is None
