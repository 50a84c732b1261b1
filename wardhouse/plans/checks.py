"""Read-only integrity checks of a warehouse.

Each check returns a small DataFrame; none collects.  The fact-wide checks
are single aggregates (partial map-side, one tiny shuffle); the key checks
group dimension keys, which are small; the fact's not-null and foreign-key
rules share one pass with broadcast lookups of each dimension's ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.measures import (
    asc_last,
    count_rows,
    count_when,
    money_mean,
    sort_small,
    sum_count,
    to_double,
    top_k,
)
from ..sources.tables import STORED_TABLE_FILES
from .dimensions import DIMENSION_IDS, DIMENSION_KEYS
from .warehouse import Warehouse

FOREIGN_KEYS = ["hospital_id", "patient_id", "clinical_id", "payment_id", "admission_id"]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_row_counts(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Two rows: the staging row count ('Staging Table') and the fact's ('Fact Table')."""
    def counted(df: DataFrame, label: str) -> DataFrame:
        return df.agg(count_rows().alias("total_rows")).select(F.lit(label).alias("table_name"), "total_rows")

    return _union([counted(staging, "Staging Table"), counted(fact, "Fact Table")])


def check_null_foreign_keys(fact: DataFrame) -> DataFrame:
    """NULL count of each of the fact's five foreign keys (unmatched ids are not counted)."""
    return fact.agg(*[count_when(F.col(c).isNull()).alias(f"null_{c}") for c in FOREIGN_KEYS])


def check_duplicate_keys(wh: Warehouse) -> DataFrame:
    """Business keys held by more than one row of a dimension, over all five dimensions.

    The key column is named ``hospital_key`` in every row; a NULL key counts as one key.
    """
    dims = wh.dimensions.by_name()
    keys = _union([
        dims[name].select(F.lit(name).alias("table_name"), F.col(key).alias("hospital_key"))
        for name, key in DIMENSION_KEYS.items()
    ])
    counted = keys.groupBy("table_name", "hospital_key").agg(count_rows().alias("count"))
    return counted.where(F.col("count") > 1).transform(sort_small, "table_name", asc_last("hospital_key"))


def check_distinct_encounters(fact: DataFrame) -> DataFrame:
    """Fact rows against distinct (hospital, patient, clinical, admission) id combinations.

    Rows with a NULL id in the combination are not counted as combinations;
    payer and year are ignored, so a smaller count does not mean repeats.
    """
    ids = ["hospital_id", "patient_id", "clinical_id", "admission_id"]
    return fact.agg(
        count_rows().alias("total_fact_rows"),
        F.count_distinct(*[F.col(c) for c in ids]).alias("unique_encounters"),
    )


def check_measure_stats(fact: DataFrame) -> DataFrame:
    """Row count, then minimum, maximum and exact 2-place mean of charges, costs and cost per day."""
    measures = [("total_charges", "charges"), ("total_costs", "costs"), ("cost_per_day", "cost_per_day")]
    aggs = [count_rows().alias("total_rows")]
    for col, name in measures:
        aggs += [F.min(col).alias(f"min_{name}"), F.max(col).alias(f"max_{name}"), *sum_count(col, name)]
    stats = fact.agg(*aggs)
    out = [F.col("total_rows")]
    for _, name in measures:
        out += [f"min_{name}", f"max_{name}", to_double(money_mean(name)).alias(f"avg_{name}")]
    return stats.select(*out)


def check_top_combinations(wh: Warehouse, k: int = 5) -> DataFrame:
    """The ``k`` most frequent facility, age group and DRG description combinations, with mean cost.

    All fact rows count, complete or not, as long as their hospital, patient
    and clinical ids match.  Ties at the cut are broken by the group labels.
    """
    rows = (
        wh.fact.join(wh.hospital.select("hospital_id", "facility_name"), "hospital_id")
        .join(wh.patient.select("patient_id", "age_group"), "patient_id")
        .join(wh.clinical.select("clinical_id", "apr_drg_description"), "clinical_id")
    )
    keys = ["facility_name", "age_group", "apr_drg_description"]
    groups = rows.groupBy(*keys).agg(count_rows().alias("encounter_count"), *sum_count("total_costs", "cost"))
    best = top_k(groups, [F.col("encounter_count").desc(), *[asc_last(c) for c in keys]], k)
    return best.select(*keys, "encounter_count", to_double(money_mean("cost")).alias("avg_cost"))


def _violations(table: str, rule: str, count: DataFrame) -> DataFrame:
    return count.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("v").alias("violations"))


def _key_violations(df: DataFrame, col: str, null_counts: bool) -> DataFrame:
    """Rows whose ``col`` is shared with another row (plus NULL rows when ``null_counts``)."""
    per_value = df.groupBy(col).agg(count_rows().alias("n"))
    shared = F.when(F.col(col).isNull(), F.lit(null_counts)).otherwise(F.col("n") > 1)
    nulls = F.col(col).isNull()
    counted = F.when(nulls & F.lit(null_counts), F.col("n")).when(~nulls & (F.col("n") > 1), F.col("n"))
    return per_value.where(shared).agg(F.coalesce(F.sum(counted), F.lit(0)).cast(T.LongType()).alias("v"))


def check_constraints(wh: Warehouse) -> DataFrame:
    """Violations of the declared primary-key, unique, not-null and foreign-key rules: eighteen rows.

    Tables go by the names that they are stored under.
    Dimensions: 'primary_key' (id NULL or shared) and 'unique_key' (non-NULL
    business key shared); the hospital dimension also 'not_null' on its name.
    Fact: 'primary_key' on encounter_id, 'not_null' on the four required ids,
    and one 'fk_*' rule per id for non-NULL ids without a dimension row.
    """
    dims = wh.dimensions.by_name()
    parts = []
    for name, dim in dims.items():
        parts.append(_violations(STORED_TABLE_FILES[name], "primary_key", _key_violations(dim, DIMENSION_IDS[name], True)))
        parts.append(_violations(STORED_TABLE_FILES[name], "unique_key", _key_violations(dim, DIMENSION_KEYS[name], False)))
        if name == "dim_hospital":
            nulls = dim.agg(count_when(F.col("facility_name").isNull()).alias("v"))
            parts.append(_violations(STORED_TABLE_FILES[name], "not_null", nulls))
    fact = wh.fact
    table = STORED_TABLE_FILES["fact_hospital_encounter"]
    parts.append(_violations(table, "primary_key", _key_violations(fact, "encounter_id", True)))
    parts.append(_fact_reference_violations(fact, dims, table))
    return _union(parts)


def _fact_reference_violations(fact: DataFrame, dims: dict[str, DataFrame], table: str) -> DataFrame:
    """The fact's 'not_null' and five 'fk_*' rules in one pass over the fact.

    Each dimension's distinct ids are looked up with a left join (a broadcast
    for stored dimensions), so a repeated dimension id cannot multiply fact
    rows, and one aggregate counts every rule.
    """
    required = ["hospital_id", "patient_id", "clinical_id", "admission_id"]
    rows = fact.select(*FOREIGN_KEYS)
    for name, id_col in DIMENSION_IDS.items():
        found = dims[name].select(id_col).distinct().withColumn(f"_{id_col}_found", F.lit(True))
        rows = rows.join(found, on=id_col, how="left")
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    rules = [count_when(any_null).alias("not_null")]
    for id_col in DIMENSION_IDS.values():
        orphan = F.col(id_col).isNotNull() & F.col(f"_{id_col}_found").isNull()
        rules.append(count_when(orphan).alias(f"fk_{id_col}"))
    counted = rows.agg(*rules)
    names = ["not_null", *[f"fk_{c}" for c in DIMENSION_IDS.values()]]
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n in names]))
    return counted.select(stacked.alias("r")).select(
        F.lit(table).alias("table_name"), F.col("r.rule").alias("rule"), F.col("r.violations").alias("violations")
    )
