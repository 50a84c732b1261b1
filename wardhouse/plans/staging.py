"""Staging: the raw export's 33 text columns, cleaned once.

``prepare_staging`` adds the cleaned columns that the dimensions and the fact
need (exact money, stay text without '+', the emergency flag), so each row is
cleaned once however many tables read it; ``with_business_keys`` adds the
five business keys where the key lookups need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..functions import keys as K
from ..sources.schema import RAW_COLUMNS

# Derived staging columns added next to the raw text.
CHARGES = "charges_clean"
COSTS = "costs_clean"
STAY_TEXT = "stay_clean"
IS_EMERGENCY = "is_emergency"


def raw_columns(df: DataFrame) -> DataFrame:
    """The 33 raw export columns, in export order."""
    return df.select(*RAW_COLUMNS)


def prepare_staging(raw: DataFrame) -> DataFrame:
    """Raw export rows plus their cleaned money, cleaned stay and emergency flag."""
    return raw.select(
        *raw.columns,
        C.clean_money(F.col("total_charges")).alias(CHARGES),
        C.clean_money(F.col("total_costs")).alias(COSTS),
        C.clean_length_of_stay(F.col("length_of_stay")).alias(STAY_TEXT),
        C.flag_emergency(F.col("emergency_department_indicator")).alias(IS_EMERGENCY),
    )


# Staging columns holding each business key's text, in key order.
KEY_TEXT_COLUMNS = [f"{k}_text" for k in K.KEY_COLUMNS]


def with_key_texts(stg: DataFrame) -> DataFrame:
    """Adds the text each business key hashes, computed from the raw columns of prepared staging."""
    return stg.select(
        "*",
        K.hospital_key_text().alias("hospital_key_text"),
        K.patient_key_text().alias("patient_key_text"),
        K.clinical_key_text().alias("clinical_key_text"),
        K.payment_key_text().alias("payment_key_text"),
        K.admission_key_text(F.col(IS_EMERGENCY)).alias("admission_key_text"),
    )


def business_keys_of_texts() -> list:
    """The five business keys, as MD5 digests of the ``*_key_text`` columns."""
    return [F.md5(F.col(t)).alias(k) for k, t in zip(K.KEY_COLUMNS, KEY_TEXT_COLUMNS)]


def with_business_keys(stg: DataFrame) -> DataFrame:
    """Adds the five business keys, computed from the raw columns of prepared staging."""
    return with_key_texts(stg).select("*", *business_keys_of_texts()).drop(*KEY_TEXT_COLUMNS)


# Raw columns that the dimension builds and the fact read from staging.
DOWNSTREAM_RAW_COLUMNS = [
    *K.HOSPITAL_KEY_PARTS,
    *K.PATIENT_KEY_PARTS,
    *K.CLINICAL_KEY_PARTS,
    "ccsr_diagnosis_description",
    "apr_drg_description",
    K.PAYMENT_KEY_PART,
    "type_of_admission",
    "patient_disposition",
    "emergency_department_indicator",
    "discharge_year",
    "ccsr_procedure_code",
]


def narrow_staging(stg: DataFrame) -> DataFrame:
    """Prepared staging reduced to what the dimensions and the fact read.

    Drops the eleven export columns no table uses (among them free-text
    descriptions of several thousand characters) and the raw money and stay
    text, whose cleaned forms are kept.
    """
    return stg.select(*DOWNSTREAM_RAW_COLUMNS, CHARGES, COSTS, STAY_TEXT, IS_EMERGENCY)


def clean_staging(raw: DataFrame) -> DataFrame:
    """The staging table after cleaning: exact money and stays without '+'.

    All 33 columns keep their order; only ``total_charges``, ``total_costs``
    (now ``decimal(25,6)``) and ``length_of_stay`` change.  Malformed money
    text fails the job.
    """
    replaced = {
        "total_charges": C.clean_money(F.col("total_charges")),
        "total_costs": C.clean_money(F.col("total_costs")),
        "length_of_stay": C.clean_length_of_stay(F.col("length_of_stay")),
    }
    return raw.select(*[replaced.get(c, F.col(c)).alias(c) for c in RAW_COLUMNS])


def staging_business_keys(raw: DataFrame) -> DataFrame:
    """The five business keys of every raw row, repeats kept."""
    return with_business_keys(prepare_staging(raw)).select(*K.KEY_COLUMNS)


def money_present(stg: DataFrame):
    """Both cleaned money values are present.

    Written so that both casts are evaluated on every row: malformed money in
    either column fails the job even when the other one is empty.
    """
    missing = F.col(CHARGES).isNull().cast("int") + F.col(COSTS).isNull().cast("int")
    return missing == 0


def staging_load_audit(raw: DataFrame) -> DataFrame:
    """Export text that the build cannot read, counted by column and text.

    Money text that is not a number after removing '$' and ',' fails the
    build wherever it occurs; stay text (after removing '+') and year text
    that are not integers fail it on rows that reach the fact.  Listing them
    first lets a bad export be fixed at its source.  One pass over the
    export: rows with an unreadable text yield those texts, which are
    counted with a map-side partial aggregate, so the result holds one row
    per distinct bad text.  Columns: ``column_name``, ``bad_text``, ``rows``.
    """
    money = lambda c: F.nullif(F.translate(F.col(c), "$,", ""), F.lit(""))
    readable = {
        "total_charges": money("total_charges").try_cast(C.STAGING_MONEY).isNotNull()
        | money("total_charges").isNull(),
        "total_costs": money("total_costs").try_cast(C.STAGING_MONEY).isNotNull()
        | money("total_costs").isNull(),
        "length_of_stay": F.trim(C.clean_length_of_stay(F.col("length_of_stay"))).try_cast("int").isNotNull(),
        "discharge_year": F.trim(F.col("discharge_year")).try_cast("int").isNotNull(),
    }
    unreadable = {c: F.col(c).isNotNull() & ~ok for c, ok in readable.items()}
    any_bad = F.lit(False)
    for test in unreadable.values():
        any_bad = any_bad | test
    # Clean rows (nearly all) are dropped before anything is exploded.
    texts = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_text"), test.alias("bad"))
        for c, test in unreadable.items()
    ])
    cells = raw.where(any_bad).select(F.explode(texts).alias("t")).select("t.*").where("bad")
    return cells.groupBy("column_name", "bad_text").agg(F.count(F.lit(1)).alias("rows"))
