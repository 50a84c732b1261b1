"""Business keys of the five dimensions.

A key is the lowercase hex MD5 of the row's *raw* export values joined with no
separator, a NULL part adding nothing (so all-NULL parts hash the empty
string).  The payment key is the MD5 of the payer text alone and stays NULL
when the payer is NULL.

Two keys are equal exactly when the joined texts they hash are equal, so the
fact looks rows up by that *key text* and MD5 runs only on the distinct rows
of each dimension, never once per fact row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw export columns hashed into each key, in hashing order.
HOSPITAL_KEY_PARTS = ["permanent_facility_id", "facility_name", "hospital_county", "hospital_service_area"]
PATIENT_KEY_PARTS = ["age_group", "gender", "race", "ethnicity"]
CLINICAL_KEY_PARTS = ["apr_drg_code", "ccsr_diagnosis_code", "apr_severity_of_illness_code"]
PAYMENT_KEY_PART = "payment_typology_1"

KEY_COLUMNS = ["hospital_key", "patient_key", "clinical_key", "payment_key", "admission_key"]

# Column holding a dimension row's key text, used for the fact's lookups.
KEY_TEXT = "key_text"


def md5_of_parts(*parts: Column) -> Column:
    """MD5 of the parts joined with no separator, NULL parts skipped."""
    return F.md5(joined(*parts))


def joined(*parts: Column) -> Column:
    """The parts joined with no separator, NULL parts skipped: the text a key hashes."""
    return F.concat_ws("", *parts)


def flag_text(flag: Column) -> Column:
    """A boolean written the way the key expects: 't', 'f', or NULL for NULL."""
    return F.when(flag, F.lit("t")).when(~flag, F.lit("f"))


def hospital_key() -> Column:
    return md5_of_parts(*[F.col(c) for c in HOSPITAL_KEY_PARTS])


def patient_key() -> Column:
    return md5_of_parts(*[F.col(c) for c in PATIENT_KEY_PARTS])


def clinical_key() -> Column:
    return md5_of_parts(*[F.col(c) for c in CLINICAL_KEY_PARTS])


def payment_key() -> Column:
    return F.md5(F.col(PAYMENT_KEY_PART))


def admission_key(is_emergency: Column) -> Column:
    return md5_of_parts(F.col("type_of_admission"), F.col("patient_disposition"), flag_text(is_emergency))


def hospital_key_text() -> Column:
    return joined(*[F.col(c) for c in HOSPITAL_KEY_PARTS])


def patient_key_text() -> Column:
    return joined(*[F.col(c) for c in PATIENT_KEY_PARTS])


def clinical_key_text() -> Column:
    return joined(*[F.col(c) for c in CLINICAL_KEY_PARTS])


def payment_key_text() -> Column:
    return F.col(PAYMENT_KEY_PART)


def admission_key_text(is_emergency: Column) -> Column:
    return joined(F.col("type_of_admission"), F.col("patient_disposition"), flag_text(is_emergency))
