"""The encounter fact: one row per surviving staging row.

A staging row survives when its hospital, patient, clinical and admission keys
each match a dimension row and both money values are present; a missing payer
only leaves ``payment_id`` NULL.  Dimensions are small, so each key lookup is a
broadcast hash join and the fact side is never shuffled: the build is one
map-only pass over staging, however skewed the facilities are.  Lookups match
the text each key hashes (equal texts, equal keys), so no row is MD5-hashed
unless its keys are part of the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..functions.keys import KEY_TEXT
from ..operators.materialize import broadcast_if_small
from ..sources.schema import MONEY
from .dimensions import Dimensions
from .staging import CHARGES, COSTS, STAY_TEXT, business_keys_of_texts, money_present, raw_columns, with_key_texts

# Dimension lookups of the fact: (dimension attribute, key column, id column, join type).
LOOKUPS = [
    ("hospital", "hospital_key", "hospital_id", "inner"),
    ("patient", "patient_key", "patient_id", "inner"),
    ("clinical", "clinical_key", "clinical_id", "inner"),
    ("payment", "payment_key", "payment_id", "left"),
    ("admission", "admission_key", "admission_id", "inner"),
]


def _lookup_side(dims: Dimensions, attr: str, cols: list, broadcast_max_rows: int | None) -> DataFrame:
    side = getattr(dims, attr).select(*cols)
    if broadcast_max_rows is None:
        return side
    known = (dims.row_counts or {}).get(f"dim_{attr}")
    if known is None:
        return broadcast_if_small(side, broadcast_max_rows)
    return F.broadcast(side) if known <= broadcast_max_rows else side


def resolve_keys(stg: DataFrame, dims: Dimensions, broadcast_max_rows: int | None = None) -> DataFrame:
    """Prepared staging rows that survive the key lookups, with their key texts and dimension ids.

    ``dims`` must carry each row's ``key_text`` (as built, before
    ``dimension_table``).  With ``broadcast_max_rows``, each stored dimension
    is broadcast when its row count is within the bound; otherwise the
    planner picks the join.
    """
    rows = with_key_texts(stg.where(money_present(stg)))
    for attr, key, id_col, how in LOOKUPS:
        text = f"{key}_text"
        side = _lookup_side(dims, attr, [F.col(KEY_TEXT).alias(text), id_col], broadcast_max_rows)
        rows = rows.join(side, on=text, how=how)
    return rows


def _measures(rows: DataFrame) -> list:
    stay = C.to_int(F.col(STAY_TEXT))
    return [
        C.to_int(F.col("discharge_year")).alias("discharge_year"),
        stay.alias("length_of_stay"),
        F.col(CHARGES).cast(MONEY).alias("total_charges"),
        F.col(COSTS).cast(MONEY).alias("total_costs"),
        C.cost_per_day(F.col(COSTS), stay).cast(MONEY).alias("cost_per_day"),
        C.flag_procedure(F.col("ccsr_procedure_code")).alias("has_procedure"),
        C.flag_complete_data(F.col(CHARGES), F.col(COSTS)).alias("has_complete_data"),
    ]


def fact_with_keys(stg: DataFrame, dims: Dimensions, broadcast_max_rows: int | None = None) -> DataFrame:
    """Fact rows carrying business keys instead of ids (for audits and comparisons)."""
    rows = resolve_keys(stg, dims, broadcast_max_rows)
    return rows.select(*business_keys_of_texts(), *_measures(rows))


def fact_table(stg: DataFrame, dims: Dimensions, broadcast_max_rows: int | None = None) -> DataFrame:
    """The fact as stored: a unique ``encounter_id``, five dimension ids and the measures."""
    rows = resolve_keys(stg, dims, broadcast_max_rows)
    return rows.select(
        F.monotonically_increasing_id().alias("encounter_id"),
        "hospital_id",
        "patient_id",
        "clinical_id",
        "payment_id",
        "admission_id",
        *_measures(rows),
    )


def staging_rejects(stg: DataFrame, dims: Dimensions, broadcast_max_rows: int | None = None) -> DataFrame:
    """Raw rows that do not become fact rows, with their 33 raw columns unchanged.

    The complement of ``resolve_keys``: a row is rejected when a required key
    matches no dimension row or a money value is missing.  Each lookup is a
    broadcast left join against the dimension's key set, so this is one
    map-only pass over staging.
    """
    rows = with_key_texts(stg)
    matched = []
    for attr, key, _, how in LOOKUPS:
        if how != "inner":
            continue
        flag = f"_{key}_found"
        text = f"{key}_text"
        keys = _lookup_side(dims, attr, [F.col(KEY_TEXT).alias(text), F.lit(True).alias(flag)], broadcast_max_rows)
        rows = rows.join(keys, on=text, how="left")
        matched.append(F.coalesce(F.col(flag), F.lit(False)))
    survives = money_present(rows)
    for m in matched:
        survives = survives & m
    return raw_columns(rows.where(~survives))
