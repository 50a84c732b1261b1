"""Column rules on hand-written values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardhouse.functions import cleaning as C
from wardhouse.functions import keys as K


def values(spark, col_values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in col_values], f"v {dtype}")
    return [r.out for r in df.select(fn(F.col("v")).alias("out")).collect()]


def test_money(spark):
    got = values(spark, ["$1,234.50", "", None, "12345.67", "$0.00"], C.clean_money)
    assert got == [Decimal("1234.50"), None, None, Decimal("12345.67"), Decimal("0")]


def test_malformed_money_fails(spark):
    with pytest.raises(Exception):
        values(spark, ["abc"], C.clean_money)


def test_open_ended_stay(spark):
    assert values(spark, ["120 +", "7", None], C.clean_length_of_stay) == ["120 ", "7", None]
    assert values(spark, ["120 ", "0"], C.to_int) == [120, 0]


def test_cost_per_day(spark):
    df = spark.createDataFrame(
        [(Decimal("100.00"), 3), (Decimal("100.00"), 0), (Decimal("100.00"), None)], "c decimal(25,6), s int"
    )
    got = [r.x for r in df.select(C.cost_per_day(F.col("c"), F.col("s")).alias("x")).collect()]
    assert got == [Decimal("33.33"), None, None]


def test_fill_unknown_keeps_empty(spark):
    assert values(spark, [None, "", "X"], C.fill_unknown) == ["Unknown", "", "X"]


def test_age_groups(spark):
    raw = ["0 to 17", "0-17", "18 to 29", "30 to 49", "50 to 69", "70 or Older", "70+", "odd"]
    assert values(spark, raw, C.normalize_age_group) == ["0-17", "0-17", "18-29", "30-49", "50-69", "70+", "70+", "odd"]


def test_severity(spark):
    got = values(spark, ["0", "3", "9", None], C.classify_severity)
    assert got == ["Low-Moderate Severity", "High Severity", "Unknown", "Unknown"]


def test_payer_precedence(spark):
    raw = ["Medicare Managed Care", "Managed Care", "PRIVATE", "medicare", "", "Self-Pay", "Department of Corrections"]
    got = values(spark, raw, C.classify_payer)
    assert got == ["Medicare", "Private", "Government", "Other", "Other", "Self-Pay", "Government"]


def test_procedure_flag(spark):
    got = values(spark, [None, "", "nan", "NaN", "N/A", "NAN", "PR1"], C.flag_procedure)
    assert got == [False, False, False, False, False, True, True]


def test_emergency_flag(spark):
    assert values(spark, ["Y", "N", "y", None], C.flag_emergency) == [True, False, False, None]


def test_admission_key_writes_flag_as_t_f(spark):
    import hashlib

    df = spark.createDataFrame(
        [("Urgent", None, "Y"), ("Urgent", None, None), ("Urgent", "Home", "N")],
        "type_of_admission string, patient_disposition string, e string",
    )
    got = [r.k for r in df.select(K.admission_key(C.flag_emergency(F.col("e"))).alias("k")).collect()]
    md5 = lambda s: hashlib.md5(s.encode()).hexdigest()
    assert got == [md5("Urgentt"), md5("Urgent"), md5("UrgentHomef")]


def test_payment_key_null_stays_null(spark):
    df = spark.createDataFrame([(None,), ("",)], "payment_typology_1 string")
    got = [r.k for r in df.select(K.payment_key().alias("k")).collect()]
    assert got[0] is None and got[1] == "d41d8cd98f00b204e9800998ecf8427e"


def test_keys_skip_null_parts(spark):
    import hashlib

    df = spark.createDataFrame(
        [("1", "Name", None, "Area")],
        "permanent_facility_id string, facility_name string, hospital_county string, hospital_service_area string",
    )
    got = df.select(K.hospital_key().alias("k")).first().k
    assert got == hashlib.md5("1NameArea".encode()).hexdigest()


def test_disposition_match(spark):
    raw = ["Expired", "EXPIRED", None, "Skilled Nursing Home"]
    assert values(spark, raw, lambda c: C.contains_text(c, "Expired")) == [True, False, False, False]
    assert values(spark, raw, lambda c: C.contains_text(c, "expired", True)) == [True, True, False, False]
    assert values(spark, raw, lambda c: C.contains_text(c, "Home")) == [False, False, False, True]
