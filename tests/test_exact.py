"""Exact rounding against Python fractions, including ties and negatives."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardhouse.functions.exact import ratio, ratio_of_integers


def expected(n: int, d: int, places: int):
    if d == 0:
        return None
    return _round(Fraction(n, d), places)


def _round(q: Fraction, places: int) -> Decimal:
    scaled = q * 10**places
    sign = -1 if scaled < 0 else 1
    a = abs(scaled)
    whole = a.numerator // a.denominator
    if a - whole >= Fraction(1, 2):
        whole += 1
    return (Decimal(sign * whole) / Decimal(10**places)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(-(10**6), 10**6)),
        min_size=1,
        max_size=40,
    ),
    st.integers(0, 4),
)
def test_ratio_matches_fractions(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(ratio_of_integers(F.col("n"), F.col("d"), places).alias("r")).collect()
    for (n, d), row in zip(pairs, got):
        want = expected(n, d, places)
        assert (row.r is None and want is None) or row.r == want, (n, d, places, row.r, want)


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 2), (-5, 2), (1, 3)], "n long, d long")
    got = [r.r for r in df.select(ratio_of_integers("n", "d", 2).alias("r")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("2.50"), Decimal("-2.50"), Decimal("0.33")]


def test_no_double_rounding(spark):
    # 100.00 over 20,001 rows is 0.0049997..., which must round to 0.00, not 0.01.
    df = spark.createDataFrame([(Decimal("100.00"), 20001)], "s decimal(25,2), c long")
    assert df.select(ratio(F.col("s"), F.col("c"), 2, 2).alias("r")).first().r == Decimal("0.00")


def test_rate_is_exact(spark):
    # 23 of 160 is 14.375 %, which rounds to 14.38 (a double gives 14.37).
    df = spark.createDataFrame([(23, 160)], "h long, n long")
    assert df.select(ratio(F.col("h") * 100, F.col("n"), 2).alias("r")).first().r == Decimal("14.38")


def test_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(5, 0)], "n long, d long")
    assert df.select(ratio_of_integers("n", "d", 2).alias("r")).first().r is None
