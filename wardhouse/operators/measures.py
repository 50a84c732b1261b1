"""Reusable DataFrame operators for the reports: star joins, grouped exact
measures, shares, benchmarks, ranks and top-k.

Reports aggregate first and do everything else on the aggregated rows: the
fact is only ever scanned, joined to broadcast dimensions and partially
aggregated map-side, so the one shuffle of a report carries one row per group
and map task, whatever the skew of the fact.  Windows, including the few
unpartitioned ones, run over those aggregated rows, whose number is bounded by
dimension cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exact import mean, ratio

MONEY_SCALE = 2


def join_star(fact: DataFrame, *dims: tuple[DataFrame, str, Sequence[str]], how: str = "inner") -> DataFrame:
    """Joins the fact to dimensions by id, bringing only the named attributes.

    Each dimension is given as ``(table, id column, attribute columns)``.
    Stored dimensions are tiny Parquet tables, so the planner broadcasts them
    by their file size and falls back to a shuffle join beyond its threshold.
    """
    out = fact
    for dim, id_col, attrs in dims:
        out = out.join(dim.select(id_col, *attrs), on=id_col, how=how)
    return out


def count_rows() -> Column:
    return F.count(F.lit(1))


def count_when(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL counts as false, and an empty group gives 0."""
    return F.count(F.when(cond, F.lit(1)))


def sum_count(col: str, prefix: str | None = None) -> list[Column]:
    """Exact sum and non-NULL count of a column, for an exact mean later."""
    p = prefix or col
    return [F.sum(col).alias(f"{p}__sum"), F.count(col).alias(f"{p}__n")]


def exact_mean(prefix: str, places: int, scale: int = 0) -> Column:
    """Mean from the ``sum_count`` columns, rounded once, half away from zero."""
    return mean(F.col(f"{prefix}__sum"), F.col(f"{prefix}__n"), places, scale)


def money_mean(prefix: str, places: int = 2) -> Column:
    return exact_mean(prefix, places, MONEY_SCALE)


def millions(total: Column, places: int = 2) -> Column:
    """A money total in millions, exact, rounded once."""
    return ratio(total, F.lit(1_000_000), places, MONEY_SCALE)


def with_grand_total(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Attaches the column's total over all rows of an aggregated DataFrame.

    A window over the aggregated rows (one per group, bounded by dimension
    cardinality) reads the fact once; a separate total aggregate joined back
    would prune differently, miss the exchange reuse and scan the fact twice.
    """
    return df.withColumn(alias, F.sum(col).over(Window.partitionBy()))


def with_group_total(df: DataFrame, keys: Sequence[str], col: str, alias: str) -> DataFrame:
    """Attaches the column's total within each partition of ``keys`` of an aggregated DataFrame."""
    return df.withColumn(alias, F.sum(col).over(Window.partitionBy(*keys)))


def band_by_thresholds(value: Column, low: Column, high: Column) -> Column:
    """'High Cost' at or above ``high``, else 'Low Cost' at or below ``low``, else 'Mid Cost'."""
    return (
        F.when(value >= high, F.lit("High Cost"))
        .when(value <= low, F.lit("Low Cost"))
        .otherwise(F.lit("Mid Cost"))
    )


def dense_rank_within(keys: Sequence[str], order: Column) -> Column:
    return F.dense_rank().over(Window.partitionBy(*keys).orderBy(order)).cast(T.LongType())


def rank_over_all(order: Column) -> Column:
    """A rank with gaps over all (aggregated) rows."""
    return F.rank().over(Window.orderBy(order)).cast(T.LongType())


def asc_last(c: str | Column) -> Column:
    """Ascending with NULLs last, the order used for every tie-break."""
    c = F.col(c) if isinstance(c, str) else c
    return c.asc_nulls_last()


def desc_first(c: str | Column) -> Column:
    """Descending with NULLs first."""
    c = F.col(c) if isinstance(c, str) else c
    return c.desc_nulls_first()


def sort_small(df: DataFrame, *order: str | Column) -> DataFrame:
    """Orders an aggregated result in one task.

    Report rows are one per group, bounded by dimension cardinality, so one
    task sorts them; a global ``orderBy`` would add a sampling pass and a
    range shuffle for a handful of rows.  Only finished rows move there: the
    groups are made in tasks of their own, each with its own memory.
    """
    return df.repartition(1).sortWithinPartitions(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of a sort (a distributed top-k, never a full sort)."""
    return df.orderBy(*order).limit(k)


def to_double(c: Column) -> Column:
    return c.cast(T.DoubleType())
