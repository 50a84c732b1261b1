"""Connected components of a link table, worked out by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns ``id`` and ``component``.

    ``links`` has two long columns, ``a`` and ``b``; order, repeats and links
    of an id with itself don't matter, and links with a null are left out.
    Ids without links aren't returned.

    Every round points each id's larger neighbours at the smallest id next to
    it, and then each id's smaller neighbours likewise, until nothing changes
    (a few rounds even for long chains).  The smallest neighbour comes from an
    aggregate that is combined before its shuffle, so an id with very many
    links is no burden, and each round is stored in the shared folder.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    )
    state = _state(edges)
    while state[0]:
        both = edges.unionAll(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        nearest = both.groupBy(F.col("hi").alias("id")).agg(F.least(F.min("lo"), F.first("hi")).alias("least"))
        large = edges.join(nearest, F.col("lo") == F.col("id")).select("hi", F.col("least").alias("lo"))
        large = materialize(large.where("hi <> lo").distinct())
        nearest = large.groupBy(F.col("hi").alias("id")).agg(F.min("lo").alias("least"))
        small = large.join(nearest, F.col("hi") == F.col("id"))
        small = small.select(F.explode(F.array("lo", "hi")).alias("hi"), F.col("least").alias("lo"))
        edges = materialize(small.where("hi <> lo").distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionAll(roots)


def _state(edges: DataFrame) -> tuple[int, int, int]:
    """Numbers that stay the same only while the links do."""
    row = edges.agg(
        F.count("*").alias("n"),
        F.coalesce(F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)")), F.lit(0)).alias("s"),
        F.coalesce(F.bit_xor(F.xxhash64("lo", "hi")), F.lit(0)).alias("x"),
    ).first()
    return row["n"], int(row["s"]), row["x"]
