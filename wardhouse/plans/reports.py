"""The fifteen warehouse reports, plus the regional quartiles that report 1.2 bands against.

Every report reads complete fact rows, joins them to the dimensions it needs
by id (rows whose id is NULL or unmatched drop out), aggregates, and only then
ranks, shares, benchmarks and sorts.  All means, rates and shares are exact
fractions rounded once, half away from zero (``functions.exact``); rounded
values are returned as doubles, counts and ranks as bigints.  Thresholds and
row limits are keyword arguments whose defaults are the standard report's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.cleaning import HIGH_SEVERITY, LOW_MODERATE_SEVERITY, contains_text
from ..functions.exact import percent, ratio, ratio_of_integers
from ..operators.measures import (
    MONEY_SCALE,
    asc_last,
    band_by_thresholds,
    count_rows,
    count_when,
    dense_rank_within,
    desc_first,
    join_star,
    millions,
    money_mean,
    exact_mean,
    rank_over_all,
    sort_small,
    sum_count,
    to_double,
    top_k,
    with_grand_total,
    with_group_total,
)
from .warehouse import Warehouse

HOME = "Home"
EXPIRED = "Expired"
SKILLED_NURSING = "Skilled Nursing"


def complete_fact(wh: Warehouse) -> DataFrame:
    """Fact rows with complete charges and costs: the input of every report."""
    return wh.fact.where(F.col("has_complete_data"))


def _hospital(wh: Warehouse, *attrs: str):
    return (wh.hospital, "hospital_id", attrs)


def _patient(wh: Warehouse, *attrs: str):
    return (wh.patient, "patient_id", attrs)


def _clinical(wh: Warehouse, *attrs: str):
    return (wh.clinical, "clinical_id", attrs)


def _payment(wh: Warehouse, *attrs: str):
    return (wh.payment, "payment_id", attrs)


def _admission(wh: Warehouse, *attrs: str):
    return (wh.admission, "admission_id", attrs)


def _disposition(text: str, ignore_case: bool = False) -> Column:
    return contains_text(F.col("patient_disposition"), text, ignore_case)


# ---------------------------------------------------------------- 1. markets


def _regional_facility_volumes(wh: Warehouse, min_cases: int) -> DataFrame:
    """Area and facility-name groups of at least ``min_cases`` complete rows."""
    rows = join_star(complete_fact(wh), _hospital(wh, "hospital_service_area", "facility_name"))
    groups = rows.groupBy(F.col("hospital_service_area").alias("region"), "facility_name").agg(
        count_rows().alias("n"),
        *sum_count("total_costs", "cost"),
        *sum_count("length_of_stay", "los"),
    )
    return groups.where(F.col("n") >= min_cases)


def regional_market_leaders(wh: Warehouse, min_cases: int = 100, top: int = 5) -> DataFrame:
    """Report 1.1: per region, the facilities with the largest volume (dense rank ≤ ``top``)."""
    groups = _regional_facility_volumes(wh, min_cases)
    ranked = groups.withColumn("rank", dense_rank_within(["region"], F.col("n").desc()))
    return (
        ranked.where(F.col("rank") <= top)
        .select(
            "region",
            "facility_name",
            F.col("n").alias("total_encounters"),
            to_double(money_mean("cost")).alias("avg_cost_per_case"),
            to_double(exact_mean("los", 1)).alias("avg_los"),
            F.col("rank").alias("regional_volume_rank"),
        )
        .transform(sort_small, asc_last("region"), "regional_volume_rank", asc_last("facility_name"))
    )


def _facility_mean_costs(wh: Warehouse, min_cases: int) -> DataFrame:
    groups = _regional_facility_volumes(wh, min_cases)
    # In cents: both are whole numbers, so groups with the same exact mean get the same double.
    m = (F.col("cost__sum") * 100).cast(T.DoubleType()) / F.col("cost__n").cast(T.DoubleType())
    return groups.withColumn("m", m)


def _with_quartiles(groups: DataFrame, low: float, high: float) -> DataFrame:
    """Adds each region's group count and low and high percentiles of the group means ``m``.

    A window over the aggregated groups keeps it to one scan of the fact.
    """
    region = Window.partitionBy("region")
    q = F.percentile(F.col("m"), F.array(F.lit(low), F.lit(high))).over(region)
    return (
        groups.withColumn("_q", q)
        .withColumn("facilities", F.count(F.lit(1)).over(region))
        .withColumn("p_low", F.col("_q")[0])
        .withColumn("p_high", F.col("_q")[1])
        .drop("_q")
    )


def regional_cost_quartiles(wh: Warehouse, min_cases: int = 100, low: float = 0.25, high: float = 0.75) -> DataFrame:
    """Per region: the number of sizeable facilities and the quartiles of their mean costs.

    Each facility group weighs once; percentiles interpolate linearly between
    ranks and are not rounded.
    """
    quartiles = _with_quartiles(_facility_mean_costs(wh, min_cases), low, high)
    return (
        quartiles.select(
            "region",
            F.col("facilities").cast(T.LongType()).alias("facilities"),
            (F.col("p_low") / 100).alias("p25_cost"),
            (F.col("p_high") / 100).alias("p75_cost"),
        )
        .distinct()
        .transform(sort_small, asc_last("region"))
    )


def regional_cost_bands(wh: Warehouse, min_cases: int = 100, low: float = 0.25, high: float = 0.75) -> DataFrame:
    """Report 1.2: each sizeable facility banded against its region's quartiles of mean cost."""
    banded = _with_quartiles(_facility_mean_costs(wh, min_cases), low, high)
    position = band_by_thresholds(F.col("m"), F.col("p_low"), F.col("p_high"))
    return banded.select(
        "region",
        "facility_name",
        F.col("n").alias("encounters"),
        to_double(money_mean("cost")).alias("avg_cost"),
        position.alias("cost_position"),
        "m",
    ).transform(sort_small, asc_last("region"), asc_last("m"), asc_last("facility_name")).drop("m")


def regional_market_share(wh: Warehouse, min_cases: int = 100, top: int = 10) -> DataFrame:
    """Report 1.3: share of the region's sizeable volume, for the ``top`` dense ranks per region.

    Small facilities are outside the denominator, and the share is taken
    before the rank cut, so shown shares need not sum to 100.
    """
    groups = with_group_total(_regional_facility_volumes(wh, min_cases), ["region"], "n", "region_n")
    ranked = groups.withColumn("rank", dense_rank_within(["region"], F.col("n").desc()))
    return (
        ranked.where(F.col("rank") <= top)
        .select(
            "region",
            "facility_name",
            F.col("n").alias("hospital_volume"),
            to_double(percent(F.col("n"), F.col("region_n"), 2)).alias("market_share_pct"),
            F.col("rank").alias("regional_rank"),
        )
        .transform(sort_small, asc_last("region"), "regional_rank", asc_last("facility_name"))
    )


# ---------------------------------------------------------- 2. clinical operations


# Each stay's summed cents ÷ stay is kept as a whole number of cents over 10 to this power.
DAILY_PLACES = 14


def severity_benchmark(wh: Warehouse) -> DataFrame:
    """Report 2.1: volume, cost, stay, daily cost intensity and procedure rate by severity label.

    Daily intensity is the mean of each row's cost ÷ stay over rows with a
    positive stay and a cost (not total cost over total days).  Rows are
    first aggregated by label and stay: every measure is a sum or a count, so
    that grain rolls up exactly, and the division happens once per stay value
    instead of once per row.  Each quotient is rounded to 16 places of a
    dollar, which is less than one unit off; a mean that lies within that
    error of a half is taken for a half, and rounds away from zero.
    """
    rows = join_star(complete_fact(wh), _clinical(wh, "severity_label"))
    los = F.col("length_of_stay")
    eligible = (los > 0) & F.col("total_costs").isNotNull()
    by_stay = rows.groupBy("severity_label", "length_of_stay").agg(
        count_rows().alias("n"),
        *sum_count("total_costs", "cost"),
        F.count("length_of_stay").alias("stay_rows"),
        F.sum(F.when(eligible, F.col("total_costs"))).alias("daily_cost"),
        count_when(eligible).alias("daily_rows"),
        count_when(F.col("has_procedure")).alias("procedures"),
    )
    cents = (F.col("daily_cost") * 100).cast("decimal(38,0)")
    quotient = ratio_of_integers(cents * F.lit(10**DAILY_PLACES), F.col("length_of_stay"), 0)
    groups = by_stay.groupBy("severity_label").agg(
        F.sum("n").alias("n"),
        F.sum("cost__sum").alias("cost__sum"),
        F.sum("cost__n").alias("cost__n"),
        F.sum(F.col("length_of_stay").cast("long") * F.col("stay_rows")).alias("los__sum"),
        F.sum("stay_rows").alias("los__n"),
        F.sum(quotient).alias("daily__sum"),
        F.count(quotient).alias("daily__parts"),
        F.sum("daily_rows").alias("daily__n"),
        F.sum("procedures").alias("procedures"),
    )
    off = F.when(F.col("daily__sum") < 0, -F.col("daily__parts")).otherwise(F.col("daily__parts"))
    daily = ratio_of_integers(F.col("daily__sum") + off, F.col("daily__n").cast("decimal(18,0)") * F.lit(10 ** (DAILY_PLACES + 2)), 2)
    label_order = (
        F.when(F.col("severity_label") == HIGH_SEVERITY, 0)
        .when(F.col("severity_label") == LOW_MODERATE_SEVERITY, 1)
        .otherwise(2)
    )
    return groups.select(
        "severity_label",
        F.col("n").alias("total_cases"),
        to_double(money_mean("cost")).alias("avg_cost"),
        to_double(exact_mean("los", 1)).alias("avg_los"),
        to_double(daily).alias("avg_daily_intensity"),
        to_double(percent(F.col("procedures"), F.col("n"), 1)).alias("procedure_rate_pct"),
        label_order.alias("_order"),
    ).transform(sort_small, "_order", asc_last("severity_label")).drop("_order")


def diagnosis_financial_ranking(wh: Warehouse, limit: int = 20) -> DataFrame:
    """Report 2.2: DRG and severity groups ranked by rounded total spend and by volume; the top ``limit``."""
    rows = join_star(complete_fact(wh), _clinical(wh, "apr_drg_description", "severity_label"))
    groups = rows.groupBy(
        F.col("apr_drg_description").alias("diagnosis"), F.col("severity_label").alias("severity")
    ).agg(count_rows().alias("n"), *sum_count("total_costs", "cost"))
    measured = groups.select(
        "diagnosis",
        "severity",
        "n",
        money_mean("cost").alias("avg_cost"),
        millions(F.col("cost__sum")).alias("spend"),
    )
    ranked = measured.select(
        "*",
        rank_over_all(desc_first("spend")).alias("financial_impact_rank"),
        rank_over_all(F.col("n").desc()).alias("volume_rank"),
    )
    best = top_k(
        ranked,
        [F.col("financial_impact_rank"), asc_last("diagnosis"), asc_last("severity")],
        limit,
    )
    return best.select(
        "diagnosis",
        "severity",
        F.col("n").alias("total_cases"),
        to_double(F.col("avg_cost")).alias("avg_cost"),
        to_double(F.col("spend")).alias("total_spend_millions"),
        "financial_impact_rank",
        "volume_rank",
    )


def surgical_vs_medical(wh: Warehouse) -> DataFrame:
    """Report 2.3: cases with and without a procedure, and the surgical cost premium.

    The premium is the Surgical row's rounded mean cost minus the Medical
    row's (0.00 on the Medical row, or without a Medical row).
    """
    rows = join_star(complete_fact(wh), _admission(wh, "patient_disposition"))
    groups = rows.groupBy("has_procedure").agg(
        count_rows().alias("n"),
        *sum_count("total_costs", "cost"),
        *sum_count("length_of_stay", "los"),
        count_when(_disposition(HOME)).alias("home"),
    )
    measured = groups.select(
        "has_procedure",
        "n",
        money_mean("cost").alias("avg_cost"),
        exact_mean("los", 1).alias("avg_los"),
        percent(F.col("home"), F.col("n"), 2).alias("home_rate"),
    )
    # At most two aggregated rows: the previous row is the Medical one.
    previous = F.lag("avg_cost").over(Window.orderBy(asc_last("has_procedure")))
    premium = F.coalesce(F.col("avg_cost") - previous, F.lit(0).cast(T.DecimalType(38, 2)))
    return measured.select(
        F.when(F.col("has_procedure"), F.lit("Surgical")).otherwise(F.lit("Medical")).alias("case_type"),
        F.col("n").alias("total_cases"),
        to_double(F.col("avg_cost")).alias("avg_cost"),
        to_double(F.col("avg_los")).alias("avg_los"),
        to_double(F.col("home_rate")).alias("home_discharge_rate"),
        to_double(premium).alias("surgical_cost_premium"),
    )


# ---------------------------------------------------------------- 3. payers


def payer_concentration(wh: Warehouse) -> DataFrame:
    """Report 3.1: volume, share, unit cost and total spend by payer category, largest spend first."""
    rows = join_star(complete_fact(wh), _payment(wh, "payer_category"))
    groups = rows.groupBy("payer_category").agg(count_rows().alias("n"), *sum_count("total_costs", "cost"))
    totals = with_grand_total(groups, "n", "all_n")
    out = totals.select(
        "payer_category",
        F.col("n").alias("total_encounters"),
        to_double(percent(F.col("n"), F.col("all_n"), 2)).alias("market_share_pct"),
        to_double(money_mean("cost")).alias("avg_unit_cost"),
        millions(F.col("cost__sum")).alias("_spend"),
    )
    return out.transform(sort_small, desc_first("_spend"), asc_last("payer_category")).select(
        "payer_category",
        "total_encounters",
        "market_share_pct",
        "avg_unit_cost",
        to_double(F.col("_spend")).alias("total_spend_millions"),
    )


def payer_cost_variance(wh: Warehouse) -> DataFrame:
    """Report 3.2: each payer category's mean cost against the mean of all complete rows.

    The benchmark includes rows without a payer or with an unmatched payer
    id.  One scan serves both: the fact is left-joined to payers, grouped by
    category (NULL for no payer), and the benchmark is rolled up from those
    groups.  The gap 100 × (p − b) ÷ b is one exact fraction of the sums.
    """
    rows = join_star(complete_fact(wh), _payment(wh, "payer_category"), how="left")
    groups = rows.groupBy("payer_category").agg(
        F.sum("total_costs").alias("s"), F.count("total_costs").alias("c")
    )
    everything = Window.partitionBy()
    payers = (
        groups.withColumn("bs", F.sum("s").over(everything))
        .withColumn("bc", F.sum("c").over(everything))
        .where(F.col("payer_category").isNotNull())
    )
    cents = 10**MONEY_SCALE
    s, c, bs, bc = (F.col(x) for x in ("s", "c", "bs", "bc"))
    gap = ratio_of_integers(
        F.lit(100) * (s * F.lit(cents) * bc - bs * F.lit(cents) * c),
        c * bs * F.lit(cents),
        2,
    )
    out = payers.select(
        "payer_category",
        to_double(ratio(s, c, 2, MONEY_SCALE)).alias("avg_cost"),
        to_double(ratio(bs, bc, 2, MONEY_SCALE)).alias("benchmark"),
        gap.alias("_gap"),
    )
    return out.transform(sort_small, desc_first("_gap"), asc_last("payer_category")).select(
        "payer_category", "avg_cost", "benchmark", to_double(F.col("_gap")).alias("pct_variance")
    )


# Payer categories of report 3.3 and their output columns.
PAYER_MIX_COLUMNS = [
    ("Medicare", "medicare_pct"),
    ("Medicaid", "medicaid_pct"),
    ("Private", "private_pct"),
    ("Self-Pay", "self_pay_pct"),
    ("Government", "government_pct"),
    ("Other", "other_pay_pct"),
]


def facility_payer_mix(wh: Warehouse, min_cases: int = 500, limit: int = 20) -> DataFrame:
    """Report 3.3: payer category mix of the ``limit`` largest facility names.

    One conditional count per category, so an absent category is 0.0.
    """
    rows = join_star(complete_fact(wh), _hospital(wh, "facility_name"), _payment(wh, "payer_category"))
    counts = [count_when(F.col("payer_category") == cat).alias(col) for cat, col in PAYER_MIX_COLUMNS]
    groups = rows.groupBy("facility_name").agg(count_rows().alias("n"), *counts).where(F.col("n") >= min_cases)
    best = top_k(groups, [F.col("n").desc(), asc_last("facility_name")], limit)
    return best.select(
        "facility_name",
        F.col("n").alias("total_cases"),
        *[to_double(percent(F.col(col), F.col("n"), 1)).alias(col) for _, col in PAYER_MIX_COLUMNS],
    )


# ---------------------------------------------------------- 4. demographics


def demographic_outcomes(wh: Warehouse) -> DataFrame:
    """Report 4.1: volume, stay, mortality and home discharge by age group and gender.

    Dispositions are matched ignoring letter case here, so 'EXPIRED' is a death.
    """
    rows = join_star(
        complete_fact(wh), _patient(wh, "age_group", "gender"), _admission(wh, "patient_disposition")
    )
    groups = rows.groupBy("age_group", "gender").agg(
        count_rows().alias("n"),
        *sum_count("length_of_stay", "los"),
        count_when(_disposition("expired", ignore_case=True)).alias("deaths"),
        count_when(_disposition("home", ignore_case=True)).alias("home"),
    )
    totals = with_grand_total(groups, "n", "all_n")
    return totals.select(
        "age_group",
        "gender",
        F.col("n").alias("total_cases"),
        to_double(percent(F.col("n"), F.col("all_n"), 2)).alias("pct_of_total"),
        to_double(exact_mean("los", 1)).alias("avg_los"),
        to_double(percent(F.col("deaths"), F.col("n"), 2)).alias("mortality_rate_pct"),
        to_double(percent(F.col("home"), F.col("n"), 2)).alias("home_discharge_pct"),
    ).transform(sort_small, asc_last("age_group"), asc_last("gender"))


def severity_adjusted_equity(wh: Warehouse, min_cases: int = 100) -> DataFrame:
    """Report 4.2: mean stay by race within each severity label against that label's mean stay.

    The benchmark covers every complete row joined to its clinical row, also
    rows of NULL race, small groups and unmatched patient ids.  One scan
    serves both: patients are left-joined, groups keep a matched flag, and
    the benchmark is rolled up from the groups by a window per severity label.
    """
    patients = wh.patient.select("patient_id", "race", F.lit(True).alias("_matched"))
    rows = join_star(complete_fact(wh), _clinical(wh, "severity_label")).join(patients, "patient_id", "left")
    groups = rows.groupBy("severity_label", "race", "_matched").agg(
        count_rows().alias("n"), F.sum("length_of_stay").alias("s"), F.count("length_of_stay").alias("c")
    )
    label = Window.partitionBy("severity_label")
    joined = (
        groups.withColumn("bs", F.sum("s").over(label))
        .withColumn("bc", F.sum("c").over(label))
        .where(F.col("_matched") & F.col("race").isNotNull() & (F.col("n") >= min_cases))
    )
    s, c, bs, bc = (F.col(x) for x in ("s", "c", "bs", "bc"))
    gap = ratio_of_integers(s * bc - bs * c, c * bc, 2)
    out = joined.select(
        "race",
        "severity_label",
        F.col("n").alias("total_cases"),
        to_double(ratio(s, c, 2)).alias("group_avg_los"),
        to_double(ratio(bs, bc, 2)).alias("benchmark_los"),
        gap.alias("_gap"),
    )
    return out.transform(sort_small, asc_last("severity_label"), desc_first("_gap"), asc_last("race")).select(
        "race",
        "severity_label",
        "total_cases",
        "group_avg_los",
        "benchmark_los",
        to_double(F.col("_gap")).alias("los_variance"),
    )


def admission_source_outcomes(wh: Warehouse) -> DataFrame:
    """Report 4.3: volume, share, cost and home-discharge rate by type of admission."""
    rows = join_star(complete_fact(wh), _admission(wh, "type_of_admission", "patient_disposition"))
    groups = rows.groupBy("type_of_admission").agg(
        count_rows().alias("n"),
        *sum_count("total_costs", "cost"),
        count_when(_disposition(HOME)).alias("home"),
    )
    totals = with_grand_total(groups, "n", "all_n")
    out = totals.select(
        "type_of_admission",
        F.col("n").alias("total_cases"),
        to_double(percent(F.col("n"), F.col("all_n"), 1)).alias("pct_of_admissions"),
        to_double(money_mean("cost")).alias("avg_cost"),
        percent(F.col("home"), F.col("n"), 1).alias("_home"),
    )
    return out.transform(sort_small, desc_first("_home"), asc_last("type_of_admission")).select(
        "type_of_admission",
        "total_cases",
        "pct_of_admissions",
        "avg_cost",
        to_double(F.col("_home")).alias("home_discharge_rate_pct"),
    )


# ---------------------------------------------------------- 5. quality and outcomes


def mortality_by_condition(wh: Warehouse, min_cases: int = 100, limit: int = 15) -> DataFrame:
    """Report 5.1: the ``limit`` DRG and severity groups with the highest rounded mortality rate."""
    rows = join_star(
        complete_fact(wh),
        _clinical(wh, "apr_drg_description", "severity_label"),
        _admission(wh, "patient_disposition"),
    )
    groups = rows.groupBy(F.col("apr_drg_description").alias("diagnosis"), "severity_label").agg(
        count_rows().alias("n"),
        *sum_count("total_costs", "cost"),
        count_when(_disposition(EXPIRED)).alias("deaths"),
    ).where(F.col("n") >= min_cases)
    measured = groups.select("*", percent(F.col("deaths"), F.col("n"), 2).alias("_mortality"))
    best = top_k(measured, [desc_first("_mortality"), asc_last("diagnosis"), asc_last("severity_label")], limit)
    return best.select(
        "diagnosis",
        "severity_label",
        F.col("n").alias("total_cases"),
        to_double(F.col("_mortality")).alias("mortality_rate_pct"),
        to_double(money_mean("cost")).alias("avg_cost_per_case"),
    )


def _facility_outcomes(wh: Warehouse, min_cases: int) -> DataFrame:
    rows = join_star(
        complete_fact(wh), _hospital(wh, "facility_name"), _admission(wh, "patient_disposition")
    )
    return rows.groupBy("facility_name").agg(
        count_rows().alias("n"),
        *sum_count("length_of_stay", "los"),
        count_when(_disposition(EXPIRED)).alias("deaths"),
        count_when(_disposition(HOME)).alias("home"),
        count_when(_disposition(SKILLED_NURSING)).alias("snf"),
    ).where(F.col("n") >= min_cases)


def facility_quality_scorecard(wh: Warehouse, min_cases: int = 1000, limit: int = 20) -> DataFrame:
    """Report 5.2: the ``limit`` high-volume facility names with the lowest rounded mortality."""
    groups = _facility_outcomes(wh, min_cases)
    measured = groups.select("*", percent(F.col("deaths"), F.col("n"), 2).alias("_mortality"))
    best = top_k(measured, [asc_last("_mortality"), asc_last("facility_name")], limit)
    return best.select(
        "facility_name",
        F.col("n").alias("total_cases"),
        to_double(F.col("_mortality")).alias("mortality_rate_pct"),
        to_double(percent(F.col("home"), F.col("n"), 2)).alias("home_discharge_rate_pct"),
        to_double(exact_mean("los", 1)).alias("avg_los"),
    )


def snf_transfer_rates(wh: Warehouse, min_cases: int = 500, limit: int = 15) -> DataFrame:
    """Report 5.3: the ``limit`` facility names with the highest rounded share of skilled-nursing discharges."""
    groups = _facility_outcomes(wh, min_cases)
    measured = groups.select("*", percent(F.col("snf"), F.col("n"), 1).alias("_snf"))
    best = top_k(measured, [desc_first("_snf"), asc_last("facility_name")], limit)
    return best.select(
        "facility_name",
        F.col("n").alias("total_cases"),
        to_double(F.col("_snf")).alias("snf_transfer_pct"),
        to_double(exact_mean("los", 1)).alias("avg_los"),
    )


# Report name -> report function, in the standard order.
REPORTS = {
    "regional_market_leaders": regional_market_leaders,
    "regional_cost_bands": regional_cost_bands,
    "regional_market_share": regional_market_share,
    "severity_benchmark": severity_benchmark,
    "diagnosis_financial_ranking": diagnosis_financial_ranking,
    "surgical_vs_medical": surgical_vs_medical,
    "payer_concentration": payer_concentration,
    "payer_cost_variance": payer_cost_variance,
    "facility_payer_mix": facility_payer_mix,
    "demographic_outcomes": demographic_outcomes,
    "severity_adjusted_equity": severity_adjusted_equity,
    "admission_source_outcomes": admission_source_outcomes,
    "mortality_by_condition": mortality_by_condition,
    "facility_quality_scorecard": facility_quality_scorecard,
    "snf_transfer_rates": snf_transfer_rates,
}
