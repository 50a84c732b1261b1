"""Exact rounding of fractions, for means, rates, shares and gaps.

Every reported mean or percentage is one fraction of exact integers (money in
cents, days, row counts) rounded once, half away from zero.  Spark's ``avg`` on
decimals keeps only six places and its ``avg`` on integers is a double, so a
value such as 100.00 / 20,001 rows (0.0049997...) would be rounded twice and
come out as 0.01 instead of 0.00.  ``ratio`` avoids that by doing the whole
division in ``decimal(38,0)`` integer arithmetic, with an exact remainder, so
it stays inside Catalyst's generated code and never overflows silently.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT38 = T.DecimalType(38, 0)


def _as_int38(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(_INT38)


def _floor_div(x: Column, y: Column) -> Column:
    """Exact floor of x / y for non-negative integer decimals with y > 0."""
    return _as_int38((x - x % y) / y)


def ratio(num: Column, den: Column, places: int, scale: int = 0) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, exactly.

    ``num`` must be an exact number with at most ``scale`` decimals (a count,
    a sum of days, or a sum of money with ``scale=2``); ``den`` an integer.
    Returns ``decimal(38, places)``, or NULL when either side is NULL or the
    denominator is zero.
    """
    n = _as_int38(num * F.lit(10**scale)) if scale else _as_int38(num)
    d = _as_int38(den) * F.lit(10**scale) if scale else _as_int38(den)
    return ratio_of_integers(n, d, places)


def ratio_of_integers(n: Column, d: Column, places: int) -> Column:
    """Rounds the fraction n / d of two integer-valued columns, half away from zero."""
    n = _as_int38(n)
    d = _as_int38(d)
    negative = (n < 0) != (d < 0)
    an = F.abs(n)
    # A zero denominator gives NULL below; 1 only keeps the arithmetic defined.
    ad = F.when(d == 0, F.lit(1).cast(_INT38)).otherwise(F.abs(d))
    q = _floor_div(an * F.lit(2 * 10**places) + ad, ad * F.lit(2))
    signed = F.when(negative, -q).otherwise(q)
    step = F.lit(Decimal(1).scaleb(-places)) if places else F.lit(1)
    value = signed.cast(T.DecimalType(36, 0)) * step
    return F.when(d != 0, value.cast(T.DecimalType(38, places)))


def mean(total: Column, count: Column, places: int, scale: int = 0) -> Column:
    """Exact mean of non-NULL values from their sum and count."""
    return ratio(total, count, places, scale)


def percent(hits: Column, rows: Column, places: int) -> Column:
    """100 × hits ÷ rows, exact, rounded once."""
    return ratio(hits * F.lit(100), rows, places)
