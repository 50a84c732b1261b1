"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<name>.sql`` file is one query over the raw export ``discharges`` and
the stored warehouse tables ``wh_hospital``, ``wh_patient``, ``wh_clinical``,
``wh_payment``, ``wh_admission`` and ``wh_encounter``.  The statements are
written independently of the Spark code and serve as its test oracle.
Queries over a fresh build from the raw export are composed from
``raw_warehouse.sql``, which defines the warehouse tables as common table
expressions that shadow the stored ones.
"""

from __future__ import annotations

from importlib import resources

# Queries whose reference SQL runs over the warehouse built from the raw export.
OVER_RAW_EXPORT = {
    "warehouse_build": "table_counts",
    "dim_hospital_build": "dim_hospital_build",
    "dim_patient_build": "dim_patient_build",
    "dim_clinical_build": "dim_clinical_build",
    "dim_payment_build": "dim_payment_build",
    "dim_admission_build": "dim_admission_build",
    "fact_encounter_build": "fact_encounter_build",
    "staging_rejects": "staging_rejects",
    "raw_regional_market_leaders": "regional_market_leaders",
    "raw_regional_cost_bands": "regional_cost_bands",
    "raw_severity_benchmark": "severity_benchmark",
    "raw_payer_concentration": "payer_concentration",
    "raw_payer_cost_variance": "payer_cost_variance",
    "raw_facility_payer_mix": "facility_payer_mix",
    "raw_demographic_outcomes": "demographic_outcomes",
    "raw_severity_adjusted_equity": "severity_adjusted_equity",
    "raw_facility_quality_scorecard": "facility_quality_scorecard",
}


# Queries that read the stored warehouse and a build from the raw export: their first part, up to the line
# BUILD_FOLLOWS, sees the stored tables and the rest the built ones.
BESIDE_RAW_EXPORT = {"warehouse_year_reload", "dimension_rebuild"}
BUILD_FOLLOWS = "-- The tables built from the export follow.\n"


def load(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_body(sql: str) -> str:
    """A statement without its comment lines, for composing statements."""
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def over_raw_export(sql: str) -> str:
    """Runs a query written against the stored warehouse over a fresh build from ``discharges``."""
    prefix = sql_body(load("raw_warehouse"))
    body = sql_body(sql)
    if body[:4].upper() == "WITH":
        return f"{prefix},\n{body[4:].lstrip()}"
    return f"{prefix}\n{body}"


def reference_sql(name: str) -> str:
    """The reference SQL of a query, composed over the raw export where the query builds from it."""
    if name in OVER_RAW_EXPORT:
        return over_raw_export(load(OVER_RAW_EXPORT[name]))
    if name in BESIDE_RAW_EXPORT:
        stored, rest = load(name).split(BUILD_FOLLOWS)
        return f"{sql_body(stored)},\n{sql_body(load('raw_warehouse')).split('SELECT hospital_key, patient_key', 1)[0][4:]}\n{rest}"
    return load(name)
