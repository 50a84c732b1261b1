"""Column rules that clean raw export text and derive warehouse attributes.

All rules are built-in Spark expressions over whole columns, so they compile
into the scan's generated code and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.schema import STAGING_MONEY

UNKNOWN = "Unknown"

# Long age spellings of the export and their short labels.
AGE_GROUP_LABELS = {
    "0 to 17": "0-17",
    "18 to 29": "18-29",
    "30 to 49": "30-49",
    "50 to 69": "50-69",
    "70 or Older": "70+",
}

# Severity of illness codes by label; any other code, or NULL, is "Unknown".
HIGH_SEVERITY_CODES = ["3", "4"]
LOW_MODERATE_SEVERITY_CODES = ["0", "1", "2"]
HIGH_SEVERITY = "High Severity"
LOW_MODERATE_SEVERITY = "Low-Moderate Severity"

# Payer categories: case-sensitive substrings of the primary payer text,
# tried in this order; the first category with a matching substring wins.
PAYER_RULES = [
    ("Medicare", ["Medicare"]),
    ("Medicaid", ["Medicaid"]),
    ("Private", ["Private", "Commercial", "Blue Cross", "Managed Care"]),
    ("Self-Pay", ["Self"]),
    ("Government", ["Federal", "State", "Local", "VA", "Corrections"]),
]
OTHER_PAYER = "Other"

# Procedure codes that mean "no procedure" (exact, case-sensitive text).
NO_PROCEDURE_CODES = ["", "nan", "NaN", "N/A"]


def clean_money(c: Column) -> Column:
    """Money text to an exact decimal: drops every '$' and ',', '' becomes NULL.

    Text that is not a number after cleaning fails the job, in any mode,
    instead of loading a wrong value.
    """
    stripped = F.translate(c, "$,", "")
    return _strict(F.nullif(stripped, F.lit("")), STAGING_MONEY, "amount")


def _strict(text: Column, kind: T.DataType | str, what: str) -> Column:
    """The text as another type; text that can't be read as such is an error whatever the session's settings."""
    unread = F.when(text.isNotNull(), F.raise_error(F.concat(F.lit(f"unreadable {what}: "), text)))
    return F.coalesce(text.try_cast(kind), unread)


def clean_length_of_stay(c: Column) -> Column:
    """Removes every '+', so the open-ended '120 +' becomes '120 ' (space kept)."""
    return F.replace(c, F.lit("+"), F.lit(""))


def to_int(c: Column) -> Column:
    """Integer value of digit text, surrounding spaces ignored; other text fails."""
    return _strict(F.trim(c), "int", "whole number")


def fill_unknown(c: Column) -> Column:
    """NULL becomes 'Unknown'; an empty string stays empty."""
    return F.coalesce(c, F.lit(UNKNOWN))


def normalize_age_group(c: Column) -> Column:
    """Long age spellings to short labels; any other text is kept as it is."""
    mapping = F.create_map(*[F.lit(x) for kv in AGE_GROUP_LABELS.items() for x in kv])
    return F.coalesce(mapping[c], c)


def classify_severity(code: Column) -> Column:
    return (
        F.when(code.isin(HIGH_SEVERITY_CODES), F.lit(HIGH_SEVERITY))
        .when(code.isin(LOW_MODERATE_SEVERITY_CODES), F.lit(LOW_MODERATE_SEVERITY))
        .otherwise(F.lit(UNKNOWN))
    )


def classify_payer(payer: Column) -> Column:
    """Payer category by the ordered substring rules; NULL or no match gives 'Other'."""
    expr = None
    for category, needles in PAYER_RULES:
        test = _contains_any(payer, needles)
        expr = F.when(test, F.lit(category)) if expr is None else expr.when(test, F.lit(category))
    return expr.otherwise(F.lit(OTHER_PAYER))


def _contains_any(c: Column, needles: Sequence[str]) -> Column:
    test = None
    for n in needles:
        t = c.contains(n)
        test = t if test is None else (test | t)
    return F.coalesce(test, F.lit(False))


def flag_emergency(indicator: Column) -> Column:
    """True for exactly 'Y', false for any other text, NULL for NULL."""
    return indicator == F.lit("Y")


def flag_procedure(code: Column) -> Column:
    """False for a NULL code or one of the 'no procedure' texts, else true."""
    return code.isNotNull() & ~code.isin(NO_PROCEDURE_CODES)


def flag_complete_data(charges: Column, costs: Column) -> Column:
    """Charges and costs are both present."""
    return charges.isNotNull() & costs.isNotNull()


def cost_per_day(cost: Column, stay: Column) -> Column:
    """Cost ÷ stay, rounded half away from zero to 2 places; NULL unless stay > 0."""
    return F.when(stay > 0, F.round(cost / stay, 2))


def contains_text(c: Column, text: str, ignore_case: bool = False) -> Column:
    """Substring test that counts NULL as no match."""
    test = F.lower(c).contains(text.lower()) if ignore_case else c.contains(text)
    return F.coalesce(test, F.lit(False))
