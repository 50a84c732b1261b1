"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds the raw export as ``discharges.parquet`` and a stored
warehouse as ``wh_hospital.parquet``, ``wh_patient.parquet``,
``wh_clinical.parquet``, ``wh_payment.parquet``, ``wh_admission.parquet`` and
``wh_encounter.parquet``.  Every job returns a DataFrame and leaves the action
to the caller; jobs that write tables publish them in place of what they
published before, in the cluster's shared folder (``spark.checkpoint.dir``)
unless given a root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .operators.materialize import DEFAULT_BROADCAST_MAX_ROWS, published_root
from .plans import analyses, checks, reports
from .plans.fact import fact_with_keys
from .plans.fact import staging_rejects as rejects_of
from .plans.releases import fact_by_keys, publish_stored, publish_table, rebuild_dimensions, reload_year
from .plans.staging import clean_staging, prepare_staging
from .plans.staging import staging_business_keys as keys_of
from .plans.staging import staging_load_audit as audit_of
from .plans.warehouse import (
    Warehouse,
    build_warehouse,
    derive_dimensions,
    derive_warehouse,
    publish_dimension,
    publish_fact,
    read_stored_warehouse,
    staged,
    table_counts,
)
from .sources.tables import read_discharges, table_path


def discharges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export as stored: 33 text columns."""
    return read_discharges(spark, table_path(tables_dir, "discharges"))


def stored(spark: SparkSession, tables_dir: str) -> Warehouse:
    return read_stored_warehouse(spark, tables_dir)


# ------------------------------------------------------------ building


def build_from(raw: DataFrame, root: str | None = None, inspect: bool = True) -> DataFrame:
    """Runs the full build of a raw staging table and returns the row count of each written table.

    They replace the ones that ``root`` had.  With ``inspect`` the build then prints its inspection, whole.
    """
    root = root or published_root(raw.sparkSession, "warehouse")
    wh = build_warehouse(raw, root)
    if inspect:
        for title, rows in inspection(wh).items():
            print(title)
            show_all(rows)
    return table_counts(wh)


def inspection(wh: Warehouse) -> dict[str, DataFrame]:
    """After a build: staging and fact row counts, repeated keys and the top five combinations."""
    return {
        "Row counts": checks.check_row_counts(wh.staging, wh.fact),
        "Repeated business keys": checks.check_duplicate_keys(wh),
        "Top combinations": checks.check_top_combinations(wh),
    }


def show_all(df: DataFrame) -> None:
    """Prints every row of a small result."""
    df = df.cache()
    df.show(max(df.count(), 1), truncate=False)
    df.unpersist()


def warehouse_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Full refresh from the raw export: clean, build, check and publish the six tables."""
    return build_from(discharges(spark, tables_dir), root)


def staging_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_staging(discharges(spark, tables_dir))


def staging_business_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys_of(discharges(spark, tables_dir))


def _dimension_build(spark: SparkSession, tables_dir: str, name: str, root: str | None) -> DataFrame:
    root = root or os.path.join(published_root(spark, "dimensions"), name)
    return publish_dimension(discharges(spark, tables_dir), name, root)


def dim_hospital_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The hospital dimension of the raw export (fails on a repeated business key), in place of the one published before."""
    return _dimension_build(spark, tables_dir, "dim_hospital", root)


def dim_patient_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The patient dimension of the raw export (fails on a repeated business key), in place of the one published before."""
    return _dimension_build(spark, tables_dir, "dim_patient", root)


def dim_clinical_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The clinical dimension of the raw export (fails on a repeated business key), in place of the one published before."""
    return _dimension_build(spark, tables_dir, "dim_clinical", root)


def dim_payment_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The payment dimension of the raw export, in place of the one published before."""
    return _dimension_build(spark, tables_dir, "dim_payment", root)


def dim_admission_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The admission dimension of the raw export (fails on a repeated business key), in place of the one published before."""
    return _dimension_build(spark, tables_dir, "dim_admission", root)


def staging_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export text that would fail the build, counted by column and text."""
    return audit_of(discharges(spark, tables_dir))


def fact_encounter_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of the raw export with their business keys, typed measures and flags."""
    stg = staged(discharges(spark, tables_dir))
    return fact_with_keys(stg, derive_dimensions(stg), broadcast_max_rows=DEFAULT_BROADCAST_MAX_ROWS)


def staging_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export rows that the build leaves out of the fact, for audit."""
    raw = discharges(spark, tables_dir)
    return rejects_of(prepare_staging(raw), derive_dimensions(staged(raw)), broadcast_max_rows=DEFAULT_BROADCAST_MAX_ROWS)


def fact_layout_write(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rewrites the stored fact clustered for lookups, publishes it in place of the one ``root`` had and returns it."""
    return publish_fact(stored(spark, tables_dir).fact, root or published_root(spark, "fact-layout"))


def warehouse_year_reload(spark: SparkSession, tables_dir: str, root: str | None = None, year: int = 2022) -> DataFrame:
    """Publishes the stored warehouse, replaces one year by the export's and returns all fact rows by business key."""
    root = root or published_root(spark, "yearly-release")
    publish_stored(stored(spark, tables_dir), root)
    return fact_by_keys(reload_year(discharges(spark, tables_dir), root, year))


def dimension_rebuild(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publishes the stored warehouse, rebuilds its dimensions from the export and returns their keys and use."""
    root = root or published_root(spark, "dimension-rebuild")
    publish_stored(stored(spark, tables_dir), root)
    return rebuild_dimensions(discharges(spark, tables_dir), root)


# ------------------------------------------------------------ raw export to report


def raw_regional_market_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1.1 straight from the raw export."""
    return reports.regional_market_leaders(derive_warehouse(discharges(spark, tables_dir)))


def raw_regional_cost_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1.2 straight from the raw export."""
    return reports.regional_cost_bands(derive_warehouse(discharges(spark, tables_dir)))


def raw_severity_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2.1 straight from the raw export."""
    return reports.severity_benchmark(derive_warehouse(discharges(spark, tables_dir)))


def raw_payer_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3.1 straight from the raw export."""
    return reports.payer_concentration(derive_warehouse(discharges(spark, tables_dir)))


def raw_payer_cost_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3.2 straight from the raw export."""
    return reports.payer_cost_variance(derive_warehouse(discharges(spark, tables_dir)))


def raw_facility_payer_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3.3 straight from the raw export."""
    return reports.facility_payer_mix(derive_warehouse(discharges(spark, tables_dir)))


def raw_demographic_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 4.1 straight from the raw export."""
    return reports.demographic_outcomes(derive_warehouse(discharges(spark, tables_dir)))


def raw_severity_adjusted_equity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 4.2 straight from the raw export."""
    return reports.severity_adjusted_equity(derive_warehouse(discharges(spark, tables_dir)))


def raw_facility_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 5.2 straight from the raw export."""
    return reports.facility_quality_scorecard(derive_warehouse(discharges(spark, tables_dir)))


# ------------------------------------------------------------ stored warehouse reports


def regional_market_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.regional_market_leaders(stored(spark, tables_dir))


def regional_cost_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.regional_cost_bands(stored(spark, tables_dir))


def regional_cost_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.regional_cost_quartiles(stored(spark, tables_dir))


def regional_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.regional_market_share(stored(spark, tables_dir))


def severity_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.severity_benchmark(stored(spark, tables_dir))


def diagnosis_financial_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.diagnosis_financial_ranking(stored(spark, tables_dir))


def surgical_vs_medical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.surgical_vs_medical(stored(spark, tables_dir))


def payer_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payer_concentration(stored(spark, tables_dir))


def payer_cost_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payer_cost_variance(stored(spark, tables_dir))


def facility_payer_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.facility_payer_mix(stored(spark, tables_dir))


def demographic_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.demographic_outcomes(stored(spark, tables_dir))


def severity_adjusted_equity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.severity_adjusted_equity(stored(spark, tables_dir))


def admission_source_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.admission_source_outcomes(stored(spark, tables_dir))


def mortality_by_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mortality_by_condition(stored(spark, tables_dir))


def facility_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.facility_quality_scorecard(stored(spark, tables_dir))


def snf_transfer_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.snf_transfer_rates(stored(spark, tables_dir))


def analysis_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fifteen reports over the stored warehouse, one JSON row per result row.

    Columns: ``report`` (its name), ``position`` (the row's place in the
    report's order) and ``row`` (the row as JSON).
    """
    wh = stored(spark, tables_dir)
    return _as_json_rows({name: fn(wh) for name, fn in reports.REPORTS.items()}, "report")


# ------------------------------------------------------------ further analyses


def cost_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.cost_outliers(stored(spark, tables_dir))


def encounter_cube(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The summary table for dashboards, published in place of the one before."""
    cube = analyses.encounter_cube(stored(spark, tables_dir))
    return publish_table(cube, "encounter_cube", root or published_root(spark, "encounter-cube"))


def facility_case_mix_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.facility_case_mix_scorecard(stored(spark, tables_dir))


def race_stay_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.race_stay_regression(stored(spark, tables_dir))


def severity_cost_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.severity_cost_drivers(stored(spark, tables_dir))


def repeated_discharges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export records that occur more than once."""
    return analyses.repeated_discharges(discharges(spark, tables_dir))


# ------------------------------------------------------------ validation


def check_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_row_counts(discharges(spark, tables_dir), stored(spark, tables_dir).fact)


def check_null_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_null_foreign_keys(stored(spark, tables_dir).fact)


def check_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_duplicate_keys(stored(spark, tables_dir))


def check_distinct_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_distinct_encounters(stored(spark, tables_dir).fact)


def check_measure_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_measure_stats(stored(spark, tables_dir).fact)


def check_top_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_top_combinations(stored(spark, tables_dir))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_constraints(stored(spark, tables_dir))


def warehouse_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six read-only checks of a stored warehouse, one JSON row per result row.

    Columns: ``check`` (its name), ``position`` and ``row`` (the row as JSON).
    """
    raw = discharges(spark, tables_dir)
    wh = stored(spark, tables_dir)
    results = {
        "row_counts": checks.check_row_counts(raw, wh.fact),
        "null_foreign_keys": checks.check_null_foreign_keys(wh.fact),
        "duplicate_keys": checks.check_duplicate_keys(wh),
        "distinct_encounters": checks.check_distinct_encounters(wh.fact),
        "measure_stats": checks.check_measure_stats(wh.fact),
        "top_combinations": checks.check_top_combinations(wh),
    }
    return _as_json_rows(results, "check")


def _as_json_rows(results: dict[str, DataFrame], label: str) -> DataFrame:
    """Stacks differently shaped small results as (label, position, JSON row).

    Positions follow each result's own order; the results are aggregated
    rows, so numbering them in one window per result is cheap.
    """
    parts = []
    for name, df in results.items():
        numbered = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row")).withColumn(
            "position", F.monotonically_increasing_id()
        )
        parts.append(
            numbered.select(
                F.lit(name).alias(label),
                F.row_number().over(Window.orderBy("position")).cast("bigint").alias("position"),
                "row",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
