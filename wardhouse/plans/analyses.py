"""Analyses of the stored warehouse that go beyond grouped means.

Each reduces the fact to counts and sums of labels first, with partial
aggregates on the map side, and works on those: a facility, DRG or race with a
third of all rows is one row for each task before any shuffle.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.materialize import broadcast_if_small, materialize
from ..operators.measures import count_rows, count_when, join_star, to_double
from .reports import complete_fact
from .warehouse import Warehouse

# Cents that are told apart only where a percentile may lie: a group has no more different costs in one bin.
BIN_BITS = 16
_QUARTERS = (1, 2, 3)


def cost_outliers(wh: Warehouse, min_cases: int = 100) -> DataFrame:
    """Encounters that cost more than their DRG and severity's third quartile plus three quartile ranges.

    Quartiles are exact, interpolated between ranks, and worked out from counts: first of bins of costs, then of the
    different costs in the few bins that hold a quartile.  So no task ever holds or sorts a group's rows.  The limit is
    compared in whole quarters of a cent; groups under ``min_cases`` rows are left out.
    """
    group = ["apr_drg_code", "severity_label"]
    fact = complete_fact(wh).where("total_costs is not null")
    rows = join_star(fact, (wh.clinical, "clinical_id", group))
    rows = rows.withColumn("cents", (F.col("total_costs") * 100).cast("long")).withColumn("bin", F.shiftright("cents", BIN_BITS))

    up_to = lambda keys, order: Window.partitionBy(*keys).orderBy(order)
    bins = rows.groupBy(*group, "bin").agg(count_rows().alias("n"))
    bins = bins.withColumns({"upto": F.sum("n").over(up_to(group, "bin")), "rows": F.sum("n").over(Window.partitionBy(*group))})
    # Each quartile lies between two neighbouring ranks (from 0), or on the lower one.
    ranks = F.array(*[
        F.struct(F.lit(q).alias("quarter"), F.lit(side).alias("side"), F.least(_below(q) + side, F.col("rows") - 1).alias("place"))
        for q in _QUARTERS for side in (0, 1)
    ])
    wanted = bins.where(F.col("rows") >= min_cases).select("*", F.inline(ranks))
    wanted = wanted.where((F.col("place") < F.col("upto")) & (F.col("place") >= F.col("upto") - F.col("n")))
    wanted = materialize(wanted.select(*group, "bin", "rows", "quarter", "side", (F.col("place") - F.col("upto") + F.col("n")).alias("place")))

    held = broadcast_if_small(wanted.select(*group, "bin").distinct())
    costs = rows.join(held, [*group, "bin"], "left_semi").groupBy(*group, "bin", "cents").agg(count_rows().alias("n"))
    costs = costs.withColumn("upto", F.sum("n").over(up_to([*group, "bin"], "cents")))
    found = wanted.join(costs, [*group, "bin"]).where((F.col("place") < F.col("upto")) & (F.col("place") >= F.col("upto") - F.col("n")))
    at = lambda q, side: F.max(F.when((F.col("quarter") == q) & (F.col("side") == side), F.col("cents")))
    # In quarters of a cent, so that interpolated values are whole numbers.
    part = {q: ((F.col("rows") - 1) * q) % 4 for q in _QUARTERS}
    limits = found.groupBy(*group, "rows").agg(*[at(q, side).alias(f"q{q}{side}") for q in _QUARTERS for side in (0, 1)])
    quartile = {q: F.col(f"q{q}0") * (4 - part[q]) + F.col(f"q{q}1") * part[q] for q in _QUARTERS}
    limits = limits.select(*group, quartile[2].alias("median"), (4 * quartile[3] - 3 * quartile[1]).alias("limit"))
    over = rows.join(broadcast_if_small(materialize(limits)), group).where(F.col("cents") * 4 > F.col("limit"))
    return over.select(
        "encounter_id", *group, "total_costs", (F.col("median") / 400.0).alias("median_cost"), (F.col("limit") / 400.0).alias("cost_limit")
    )


def _below(quarter: int) -> Column:
    """The rank at or below a quartile of ``rows`` values."""
    return F.floor((F.col("rows") - 1) * quarter / F.lit(4)).cast("long")


def encounter_cube(wh: Warehouse) -> DataFrame:
    """Cases, days, charges and costs for every combination of region, year, payer category and severity, and all subtotals.

    The ``all_*`` columns tell a subtotal (true, its label NULL) from a label that is missing.  The fact is read once,
    and only its few combinations of labels are added up again for the subtotals.
    """
    labels = {"region": "regions", "discharge_year": "years", "payer_category": "payers", "severity_label": "severities"}
    rows = join_star(
        complete_fact(wh),
        (wh.hospital.withColumnRenamed("hospital_service_area", "region"), "hospital_id", ["region"]),
        (wh.payment, "payment_id", ["payer_category"]),
        (wh.clinical, "clinical_id", ["severity_label"]),
        how="left",
    )
    sums = {"total_days": "length_of_stay", "total_charges": "total_charges", "total_costs": "total_costs"}
    cells = rows.groupBy(*labels).agg(count_rows().alias("total_cases"), *[F.sum(c).alias(name) for name, c in sums.items()])
    cube = cells.cube(*labels).agg(
        *[(F.grouping(c) == 1).alias(f"all_{many}") for c, many in labels.items()],
        F.sum("total_cases").alias("total_cases"),
        F.sum("total_days").alias("total_days"),
        *[F.sum(c).cast("decimal(25,2)").alias(c) for c in ("total_charges", "total_costs")],
    )
    return cube


def facility_case_mix_scorecard(wh: Warehouse, min_cases: int = 1000) -> DataFrame:
    """Each large facility's deaths, stays and costs against what its mix of DRGs and severities predicts.

    The norms are the means of all facilities' cases of the same DRG and severity.  Over all facilities, expected deaths
    add up to the observed ones.  Only counts and sums of facility and case type are compared, never rows.
    """
    case_type = ["apr_drg_code", "severity_label"]
    rows = join_star(
        complete_fact(wh),
        (wh.hospital, "hospital_id", ["facility_name"]),
        (wh.clinical, "clinical_id", case_type),
        (wh.admission, "admission_id", ["patient_disposition"]),
    )
    cells = rows.groupBy("facility_name", *case_type).agg(
        count_rows().alias("cases"),
        count_when(F.col("patient_disposition").contains("Expired")).alias("deaths"),
        F.count("length_of_stay").alias("stays"),
        F.coalesce(F.sum("length_of_stay"), F.lit(0)).alias("days"),
        F.count("total_costs").alias("priced"),
        F.coalesce(F.sum("total_costs"), F.lit(0)).alias("costs"),
    )
    alike = Window.partitionBy(*case_type)
    expected = lambda total, n: to_double(F.col(n)) * to_double(F.sum(total).over(alike)) / to_double(F.nullif(F.sum(n).over(alike), F.lit(0)))
    cells = cells.select(
        "*", expected("deaths", "cases").alias("e_deaths"), expected("days", "stays").alias("e_days"), expected("costs", "priced").alias("e_costs")
    )
    ratio = lambda seen, norm: to_double(F.sum(seen)) / F.nullif(F.sum(norm), F.lit(0.0))
    return cells.groupBy("facility_name").agg(
        F.sum("cases").alias("total_cases"),
        F.sum("deaths").alias("observed_deaths"),
        F.sum("e_deaths").alias("expected_deaths"),
        ratio("deaths", "e_deaths").alias("mortality_ratio"),
        ratio("days", "e_days").alias("los_ratio"),
        ratio("costs", "e_costs").alias("cost_ratio"),
    ).where(F.col("total_cases") >= min_cases)


def severity_cost_drivers(wh: Warehouse, min_cases: int = 100) -> DataFrame:
    """For each DRG, how much of the cost gap between severe and milder cases comes from longer stays and from dearer days.

    With mean stay L and cost per day D, the gap is L D of severe cases less L D of milder ones.  Each effect changes one
    factor at the mean of the other, so the two add up to the gap.
    """
    fact = complete_fact(wh).where("length_of_stay > 0 and total_costs is not null")
    rows = join_star(fact, (wh.clinical, "clinical_id", ["apr_drg_code", "severity_label"]))
    high = F.col("severity_label") == "High Severity"
    low = F.col("severity_label") == "Low-Moderate Severity"
    totals = rows.where(high | low).groupBy("apr_drg_code").agg(*[
        total.alias(f"{side}_{name}")
        for side, of in (("high", high), ("low", low))
        for name, total in (
            ("cases", count_when(of)),
            ("days", to_double(F.sum(F.when(of, F.col("length_of_stay"))))),
            ("costs", to_double(F.sum(F.when(of, F.col("total_costs"))))),
        )
    ])
    totals = totals.where((F.col("high_cases") >= min_cases) & (F.col("low_cases") >= min_cases))
    stay = {s: F.col(f"{s}_days") / F.col(f"{s}_cases") for s in ("high", "low")}
    daily = {s: F.col(f"{s}_costs") / F.col(f"{s}_days") for s in ("high", "low")}
    return totals.select(
        "apr_drg_code",
        "high_cases",
        "low_cases",
        (F.col("high_costs") / F.col("high_cases") - F.col("low_costs") / F.col("low_cases")).alias("cost_gap"),
        ((stay["high"] - stay["low"]) * (daily["high"] + daily["low"]) / 2).alias("stay_effect"),
        ((daily["high"] - daily["low"]) * (stay["high"] + stay["low"]) / 2).alias("daily_cost_effect"),
    )


def repeated_discharges(raw: DataFrame) -> DataFrame:
    """Export records that occur more than once, with all their columns and ``copies``; NULL and empty text differ.

    Wide records are compared only where a digest of theirs repeats, so nearly all rows are shuffled as one number, and
    that after counting on the map side.
    """
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in raw.columns])
    rows = raw.withColumn("_digest", F.xxhash64(*raw.columns, missing))
    repeated = materialize(rows.groupBy("_digest").agg(count_rows().alias("n")).where("n > 1").select("_digest"))
    candidates = rows.join(broadcast_if_small(repeated), "_digest", "left_semi").drop("_digest")
    return candidates.groupBy(*raw.columns).agg(count_rows().alias("copies")).where("copies > 1")


def race_stay_regression(wh: Warehouse, baseline: str = "White") -> DataFrame:
    """How many days longer each race stays than ``baseline``, other things equal, with standard errors.

    Ordinary least squares of the stay on race, severity, DRG, age group and gender.  With labels only, all that the fit
    needs is how often every two labels meet and the stays' sum for each: the fact is reduced to these counts by Spark,
    and the driver solves a system with one row for each label.  A difference that the data don't determine is NULL.
    """
    factors = ["race", "severity_label", "apr_drg_code", "age_group", "gender"]
    rows = join_star(
        complete_fact(wh).where("length_of_stay is not null"),
        (wh.patient, "patient_id", ["race", "age_group", "gender"]),
        (wh.clinical, "clinical_id", ["severity_label", "apr_drg_code"]),
    ).where("race is not null")
    stay = F.col("length_of_stay").cast("long")
    cells = materialize(rows.groupBy(*factors).agg(
        count_rows().alias("n"), F.sum(stay).alias("days"), F.sum((stay * stay).cast("decimal(20,0)")).alias("squares")
    ))
    label = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in factors])
    pairs = cells.select("n", "days", F.explode(label).alias("a"), label.alias("all")).select("n", "days", "a", F.explode("all").alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("days").alias("days")).collect()  # labels, not rows
    total = cells.agg(F.sum("n").alias("n"), F.sum("days").alias("days"), F.sum("squares").alias("squares")).first()
    spark, schema = wh.fact.sparkSession, "race string, total_cases long, extra_days double, std_error double"
    found = _differences(counts, total, ("race", baseline)) if total["n"] else []
    return spark.createDataFrame(found, schema)


def _differences(counts: list, total, baseline: tuple[str, str]) -> list[tuple]:
    """Each other race's label, rows, effect less the baseline's, and its standard error."""
    place: dict[tuple, int] = {}
    for r in counts:
        place.setdefault(tuple(r["a"]), len(place))
    if baseline not in place:
        return []
    meet, days = np.zeros((len(place), len(place))), np.zeros(len(place))
    for r in counts:
        a, b = place[tuple(r["a"])], place[tuple(r["b"])]
        meet[a, b] = r["n"]
        if a == b:
            days[a] = r["days"]
    rows = np.diag(meet).copy()
    mean = total["days"] / total["n"]
    # Scaled to a diagonal of ones, the system's values are near 0 only where labels depend on each other.
    scale = 1 / np.sqrt(rows)
    values, vectors = np.linalg.eigh(meet * np.outer(scale, scale))
    free = values > 1e-10 * len(place)
    values, vectors = values[free], vectors[:, free]
    moved = scale * (days - mean * rows)  # stays less the overall mean, which the labels' effects take up
    solved = vectors.T @ moved
    left = float(total["squares"]) - total["n"] * mean**2 - float(solved**2 @ (1 / values))
    spare = total["n"] - len(values)
    out = []
    for (factor, value), k in sorted(place.items(), key=str):
        if factor != baseline[0] or value == baseline[1]:
            continue
        contrast = np.zeros(len(place))
        contrast[k], contrast[place[baseline]] = scale[k], -scale[place[baseline]]
        seen = vectors.T @ contrast
        if np.linalg.norm(contrast - vectors @ seen) > 1e-6 * np.linalg.norm(contrast):
            out.append((value, int(rows[k]), None, None))
            continue
        error = math.sqrt(max(left, 0.0) / spare * float(seen**2 @ (1 / values))) if spare > 0 else None
        out.append((value, int(rows[k]), float(seen @ (solved / values)), error))
    return out
