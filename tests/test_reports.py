"""Reports on small hand-built warehouses, with values computed by hand."""

from decimal import Decimal

from wardhouse.plans import reports as R
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.schema import (
    DIM_ADMISSION_SCHEMA,
    DIM_CLINICAL_SCHEMA,
    DIM_HOSPITAL_SCHEMA,
    DIM_PATIENT_SCHEMA,
    DIM_PAYMENT_SCHEMA,
    FACT_SCHEMA,
)

HOSPITALS = [
    (1, "1", "H1", "C", "R1", "k1"),
    (2, "2", "H2", "C", "R1", "k2"),
    (3, "3", "H3", "C", "R1", "k3"),
    (4, "4", "H4", "C", "R2", "k4"),
    (5, "5", "H5", "C", "R2", "k5"),
]
PATIENTS = [
    (1, "30-49", "F", "White", "E", "p1"),
    (2, "30-49", "F", "White", "E", "p2"),  # same labels, other raw spelling
    (3, "70+", "M", None, "E", "p3"),
]
CLINICALS = [
    (1, "101", "D1", "3", "dx", "DRG A", "High Severity", "c1"),
    (2, "102", "D2", "1", "dx", "DRG B", "Low-Moderate Severity", "c2"),
]
PAYMENTS = [(1, "Medicare", "Medicare", "y1"), (2, "Self-Pay", "Self-Pay", "y2")]
ADMISSIONS = [
    (1, "Emergency", "Expired", True, "a1"),
    (2, "Emergency", "EXPIRED", True, "a2"),
    (3, "Elective", "Home or Self Care", False, "a3"),
    (4, "Elective", "Skilled Nursing Home", False, "a4"),
]


def fact_row(eid, h=1, p=1, c=1, y=1, a=3, los=2, cost="100.00", proc=False):
    cost = Decimal(cost) if cost is not None else None
    per_day = (cost / los).quantize(Decimal("0.01")) if cost is not None and los else None
    return (eid, h, p, c, y, a, 2020, los, cost, cost, per_day, proc, True)


def warehouse(spark, facts, hospitals=HOSPITALS):
    return Warehouse(
        hospital=spark.createDataFrame(hospitals, DIM_HOSPITAL_SCHEMA),
        patient=spark.createDataFrame(PATIENTS, DIM_PATIENT_SCHEMA),
        clinical=spark.createDataFrame(CLINICALS, DIM_CLINICAL_SCHEMA),
        payment=spark.createDataFrame(PAYMENTS, DIM_PAYMENT_SCHEMA),
        admission=spark.createDataFrame(ADMISSIONS, DIM_ADMISSION_SCHEMA),
        fact=spark.createDataFrame(facts, FACT_SCHEMA),
    )


def volumes(counts):
    rows, eid = [], 0
    for h, n in counts.items():
        for _ in range(n):
            eid += 1
            rows.append(fact_row(eid, h=h))
    return rows


def test_market_share_threshold_and_denominator(spark):
    wh = warehouse(spark, volumes({1: 300, 2: 100, 3: 99}))
    got = {r.facility_name: r.market_share_pct for r in R.regional_market_share(wh).collect()}
    assert got == {"H1": 75.0, "H2": 25.0}


def test_dense_rank_ties(spark):
    wh = warehouse(spark, volumes({1: 200, 2: 200, 3: 150}))
    got = [(r.facility_name, r.regional_volume_rank) for r in R.regional_market_leaders(wh).collect()]
    assert got == [("H1", 1), ("H2", 1), ("H3", 2)]


def test_cost_bands(spark):
    hospitals = [(i, str(i), f"H{i}", "C", "R1", f"k{i}") for i in range(1, 6)] + [(6, "6", "Solo", "C", "R2", "k6")]
    facts, eid = [], 0
    for h, cost in [(1, "10.00"), (2, "20.00"), (3, "30.00"), (4, "40.00"), (5, "50.00"), (6, "5.00")]:
        for _ in range(100):
            eid += 1
            facts.append(fact_row(eid, h=h, cost=cost))
    wh = warehouse(spark, facts, hospitals)
    got = [(r.facility_name, r.cost_position) for r in R.regional_cost_bands(wh).collect()]
    assert got == [
        ("H1", "Low Cost"), ("H2", "Low Cost"), ("H3", "Mid Cost"), ("H4", "High Cost"), ("H5", "High Cost"),
        ("Solo", "High Cost"),
    ]
    q = {r.region: (r.facilities, r.p25_cost, r.p75_cost) for r in R.regional_cost_quartiles(wh).collect()}
    assert q == {"R1": (5, 20.0, 40.0), "R2": (1, 5.0, 5.0)}


def test_rounded_spend_ranks(spark):
    # Spend 1,004,000 and 1,001,000 both round to 1.00 million and share rank 1; 900,000 ranks 3.
    clinicals = CLINICALS + [(3, "103", "D3", "1", "dx", "DRG C", "Low-Moderate Severity", "c3")]
    facts = [
        fact_row(1, c=1, cost="1004000.00"),
        fact_row(2, c=2, cost="1001000.00"),
        fact_row(3, c=3, cost="900000.00"),
        fact_row(4, c=3, cost="0.00"),
    ]
    wh = warehouse(spark, facts)
    wh = Warehouse(wh.hospital, wh.patient, spark.createDataFrame(clinicals, DIM_CLINICAL_SCHEMA), wh.payment,
                   wh.admission, wh.fact)
    got = {r.diagnosis: (r.total_spend_millions, r.financial_impact_rank, r.volume_rank)
           for r in R.diagnosis_financial_ranking(wh).collect()}
    assert got == {"DRG A": (1.0, 1, 2), "DRG B": (1.0, 1, 2), "DRG C": (0.9, 3, 1)}


def test_mean_of_ratios(spark):
    facts = [fact_row(1, los=1), fact_row(2, los=4), fact_row(3, los=0)]
    row = R.severity_benchmark(warehouse(spark, facts)).first()
    assert row.avg_daily_intensity == 62.5
    assert row.total_cases == 3 and row.avg_los == 1.7


def test_severity_order(spark):
    facts = [fact_row(1, c=2), fact_row(2, c=1)]
    assert [r.severity_label for r in R.severity_benchmark(warehouse(spark, facts)).collect()] == [
        "High Severity", "Low-Moderate Severity"]


def test_surgical_premium(spark):
    facts = [fact_row(1, cost="100.00"), fact_row(2, cost="250.00", proc=True)]
    got = {r.case_type: r.surgical_cost_premium for r in R.surgical_vs_medical(warehouse(spark, facts)).collect()}
    assert got == {"Medical": 0.0, "Surgical": 150.0}
    only = R.surgical_vs_medical(warehouse(spark, [fact_row(1, proc=True)])).collect()
    assert [(r.case_type, r.surgical_cost_premium) for r in only] == [("Surgical", 0.0)]


def test_payer_benchmark_includes_payerless_rows(spark):
    facts = [fact_row(1, y=1, cost="100.00"), fact_row(2, y=None, cost="300.00")]
    row = R.payer_cost_variance(warehouse(spark, facts)).first()
    assert (row.payer_category, row.avg_cost, row.benchmark, row.pct_variance) == ("Medicare", 100.0, 200.0, -50.0)
    conc = R.payer_concentration(warehouse(spark, facts)).collect()
    assert [(r.payer_category, r.market_share_pct) for r in conc] == [("Medicare", 100.0)]


def test_equity_benchmark(spark):
    facts = [fact_row(i, p=1, los=4) for i in range(100)] + [fact_row(100 + i, p=3, los=2) for i in range(100)]
    rows = R.severity_adjusted_equity(warehouse(spark, facts)).collect()
    assert [(r.race, r.group_avg_los, r.benchmark_los, r.los_variance) for r in rows] == [("White", 4.0, 3.0, 1.0)]


def test_letter_case_of_dispositions(spark):
    facts = [fact_row(1, a=2), fact_row(2, a=3)]
    wh = warehouse(spark, facts)
    assert R.demographic_outcomes(wh).first().mortality_rate_pct == 50.0
    facts_big = [fact_row(i, a=2) for i in range(100)]
    assert R.mortality_by_condition(warehouse(spark, facts_big)).first().mortality_rate_pct == 0.0


def test_same_labels_merge(spark):
    facts = [fact_row(1, p=1), fact_row(2, p=2)]
    rows = R.demographic_outcomes(warehouse(spark, facts)).collect()
    assert [(r.age_group, r.total_cases, r.pct_of_total) for r in rows] == [("30-49", 2, 100.0)]


def test_exact_rates(spark):
    # 23 deaths among 160 rows: 14.375 % rounds to 14.38.
    facts = [fact_row(i, a=1 if i < 23 else 3) for i in range(160)]
    row = R.mortality_by_condition(warehouse(spark, facts)).first()
    assert row.mortality_rate_pct == 14.38


def test_skilled_nursing_home_counts_twice(spark):
    facts = [fact_row(i, a=4) for i in range(500)]
    wh = warehouse(spark, facts)
    assert R.snf_transfer_rates(wh).first().snf_transfer_pct == 100.0
    assert R.admission_source_outcomes(wh).first().home_discharge_rate_pct == 100.0


def test_payer_mix_absent_category_is_zero(spark):
    facts = [fact_row(i, y=1 if i % 4 else 2) for i in range(500)]
    row = R.facility_payer_mix(warehouse(spark, facts)).first()
    assert (row.medicare_pct, row.self_pay_pct, row.private_pct) == (75.0, 25.0, 0.0)


def test_empty_fact(spark):
    wh = warehouse(spark, [])
    for name, report in R.REPORTS.items():
        assert report(wh).count() == 0, name
