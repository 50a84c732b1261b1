"""Changing a part of a published warehouse: one year of the fact, or one dimension.

Every change is a new run that is published at once, by its marker.  The run
writes only what changes; its marker points to the tables and fact years of
earlier runs for the rest, so their files are neither read nor copied.  Ids
are never given twice and never change: new rows get ids above all earlier
ones, and a fact row keeps pointing to the same business key.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.materialize import DEFAULT_BROADCAST_MAX_ROWS, broadcast_if_small, materialize, run_concurrently
from ..sources.schema import DIMENSIONS, FACT, WAREHOUSE_SCHEMAS
from ..sources.tables import FACT_LAYOUT_PARTITION, fact_part, layout_partitions, write_fact_layout, write_new
from .dimensions import DIMENSION_BUILDERS, DIMENSION_IDS, DIMENSION_KEYS, Dimensions, dimension_table, fail_on_repeats
from .fact import fact_table
from .warehouse import (
    RUNS,
    Contents,
    Warehouse,
    committed_run,
    derive_dimensions,
    listed_contents,
    new_run_id,
    publish,
    run_folder,
    scan_run,
    scan_warehouse,
    staged,
)

ID_COLUMNS = {FACT: "encounter_id", **DIMENSION_IDS}


def publish_stored(wh: Warehouse, root: str) -> Warehouse:
    """Publishes a warehouse kept elsewhere under ``root``, as it is: ids, repeated keys and dangling ids stay."""
    spark, run_id = wh.fact.sparkSession, new_run_id()
    folder = run_folder(root, run_id)
    run_concurrently({
        name: (lambda n=name, df=dim: write_new(df, os.path.join(folder, n))) for name, dim in wh.dimensions.by_name().items()
    })
    write_fact_layout(wh.fact, os.path.join(folder, FACT), layout_partitions(wh.fact.count(), spark.sparkContext.defaultParallelism))
    publish(spark, root, run_id)
    return scan_run(spark, root, run_id)


def _contents(spark: SparkSession, root: str, run_id: str, wh: Warehouse) -> Contents:
    """Where a run's tables lie and the highest ids in use, whichever way the run was written."""
    listed = listed_contents(spark, root, run_id)
    if listed:
        return listed
    folder = os.path.join(RUNS, run_id)
    years = wh.fact.select(FACT_LAYOUT_PARTITION).distinct().collect()  # one row for each year
    # Ids that fact rows hold count too, even if they name no dimension row: they mustn't start to name one.
    highest = wh.fact.agg(*[F.max(c).alias(c) for c in ID_COLUMNS.values()]).first().asDict()
    for name, dim in wh.dimensions.by_name().items():
        column = DIMENSION_IDS[name]
        highest[column] = max(highest[column] or 0, dim.agg(F.max(column)).first()[0] or 0)
    return Contents(
        {name: os.path.join(folder, name) for name in DIMENSIONS},
        sorted(os.path.join(folder, FACT, fact_part(y[0])) for y in years),
        {c: n or 0 for c, n in highest.items()},
    )


def _with_stored_ids(built: DataFrame, stored: DataFrame, name: str, above: int) -> DataFrame:
    """A built dimension under the ids that its business keys have already; new keys get ids over ``above``.

    ``is_new`` tells them apart.  Of a key stored under several ids, the lowest counts.
    """
    key, id_col = DIMENSION_KEYS[name], DIMENSION_IDS[name]
    known = stored.groupBy(key).agg(F.min(id_col).alias("_known"))
    new_id = F.monotonically_increasing_id() + F.lit(above + 1)
    rows = built.drop(id_col).join(known, key, "left")
    return materialize(rows.select(
        F.coalesce("_known", new_id).alias(id_col), *[c for c in built.columns if c != id_col], F.col("_known").isNull().alias("is_new")
    ))


def _digest(fact: DataFrame) -> tuple:
    """Numbers that are equal for equal rows in any order, encounter ids left out."""
    row = F.xxhash64(*[c for c in WAREHOUSE_SCHEMAS[FACT].fieldNames() if c != ID_COLUMNS[FACT]])
    return tuple(fact.agg(F.count("*"), F.sum(row.cast("decimal(20,0)")), F.sum(F.xxhash64(row).cast("decimal(20,0)"))).first())


def reload_year(
    raw: DataFrame, root: str, year: int, broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS
) -> Warehouse:
    """Replaces one discharge year of the published warehouse by the export's rows of that year.

    The other years' files are carried over as they are, with their encounter ids.  A business key that the new rows
    need and a dimension lacks is added to it, once, as the dimension's builder makes it; all stored dimension rows stay.
    New encounters get unused ids.  If the year's rows are the same already, nothing is published; so loading the same
    export twice changes nothing.  Readers see the warehouse before or after the load.
    """
    spark = raw.sparkSession
    before = committed_run(spark, root)
    wh = scan_run(spark, root, before)
    contents = _contents(spark, root, before, wh)
    highest = dict(contents.highest_ids)

    stg = staged(raw)
    built, stored = derive_dimensions(stg), wh.dimensions.by_name()
    found = run_concurrently({
        name: (lambda n=name, df=dim: _with_stored_ids(df, stored[n], n, highest[DIMENSION_IDS[n]]))
        for name, dim in built.by_name().items()
    })
    lookups = Dimensions(**{n.removeprefix("dim_"): df for n, df in found.items()}, row_counts=built.row_counts)
    of_year = F.trim("discharge_year").try_cast("int") == year
    encounter = ID_COLUMNS[FACT]
    fact = fact_table(stg.where(of_year), lookups, broadcast_max_rows)
    fact = materialize(fact.withColumn(encounter, F.col(encounter) + F.lit(highest[encounter] + 1)))
    if _digest(fact) == _digest(wh.fact.where(F.col(FACT_LAYOUT_PARTITION) == year)):
        return wh

    run_id = new_run_id()
    folder = os.path.join(RUNS, run_id)

    def extend(name: str) -> tuple[str, int]:
        """Where the dimension lies now, and its highest id."""
        id_col = DIMENSION_IDS[name]
        needed = fact.select(id_col).distinct()
        added = materialize(found[name].where("is_new").join(needed, id_col, "left_semi").select(*stored[name].columns))
        top = added.agg(F.max(id_col)).first()[0]
        if top is None:
            return contents.dimensions[name], highest[id_col]
        write_new(stored[name].unionByName(added), os.path.join(root, folder, name))
        return os.path.join(folder, name), top

    extended = run_concurrently({name: (lambda n=name: extend(n)) for name in DIMENSIONS})
    part = fact_part(year)
    parts = [p for p in contents.fact_parts if os.path.basename(p) != part]
    top = fact.agg(F.count("*").alias("n"), F.max(encounter).alias("top")).first()
    if top["n"]:
        write_fact_layout(fact, os.path.join(root, folder, FACT), layout_partitions(top["n"], spark.sparkContext.defaultParallelism))
        parts.append(os.path.join(folder, FACT, part))
    ids = {DIMENSION_IDS[n]: top_id for n, (_, top_id) in extended.items()} | {encounter: max(highest[encounter], top["top"] or 0)}
    publish(spark, root, run_id, Contents({n: path for n, (path, _) in extended.items()}, sorted(parts), ids))
    return scan_run(spark, root, run_id)


def rebuild_dimension(stg: DataFrame, root: str, name: str) -> DataFrame:
    """Replaces one dimension of the published warehouse by what the prepared staging ``stg`` gives.

    Stored rows whose business key the export lacks stay if a fact row points to them; others vanish.  Every key then
    stands once, under the lowest id that it had.  Fact rows that pointed to another of its ids are moved to that one:
    only years with such rows are written anew.  Dimension and fact are published together.  A business key that the
    build gives twice fails the job before that and leaves the earlier tables to readers.

    Returns the dimension with ``in_export``, whether the export has the key.
    """
    spark = stg.sparkSession
    before = committed_run(spark, root)
    wh = scan_run(spark, root, before)
    contents = _contents(spark, root, before, wh)
    key, id_col = DIMENSION_KEYS[name], DIMENSION_IDS[name]
    stored = wh.dimensions.by_name()[name]
    columns = stored.columns

    built = materialize(dimension_table(DIMENSION_BUILDERS[name][0](stg)))
    fail_on_repeats(built, name)
    new = _with_stored_ids(built, stored, name, contents.highest_ids[id_col])
    used = materialize(wh.fact.groupBy(id_col).agg(F.count("*").alias("fact_rows")))
    used_rows = stored.join(used.select(id_col), id_col, "left_semi")
    lowest = stored.groupBy(key).agg(F.min_by(F.struct(*columns), id_col).alias("row")).select("row.*")
    left = lowest.join(new.select(key), key, "left_anti").join(used_rows.select(key), key, "left_semi")
    after = materialize(
        new.select(*columns, F.lit(True).alias("in_export")).unionByName(left.select(*columns, F.lit(False).alias("in_export")))
    )

    run_id = new_run_id()
    folder = os.path.join(RUNS, run_id)
    write_new(after.select(*columns), os.path.join(root, folder, name))
    moved = used_rows.select(F.col(id_col).alias("_from"), key).join(after.select(key, F.col(id_col).alias("_to")), key)
    moved = broadcast_if_small(materialize(moved.where("_from <> _to").select("_from", "_to")))
    parts = _move(wh.fact, moved, id_col, root, folder, contents.fact_parts)
    top = max(contents.highest_ids[id_col], after.agg(F.max(id_col)).first()[0] or 0)
    dimensions = contents.dimensions | {name: os.path.join(folder, name)}
    publish(spark, root, run_id, Contents(dimensions, parts, contents.highest_ids | {id_col: top}))
    return after


def _move(fact: DataFrame, moved: DataFrame, id_col: str, root: str, folder: str, parts: list[str]) -> list[str]:
    """The fact's year folders after its rows follow the ids in ``moved``; years without such rows stay where they are."""
    spark = fact.sparkSession
    hit = fact.join(moved, F.col(id_col) == F.col("_from"), "left_semi")
    years = [r[0] for r in hit.select(FACT_LAYOUT_PARTITION).distinct().collect()]
    if not years:
        return parts
    changed: Column = F.lit(False)
    for year in years:
        changed |= F.col(FACT_LAYOUT_PARTITION).eqNullSafe(F.lit(year))
    rows = fact.where(changed).join(moved, F.col(id_col) == F.col("_from"), "left")
    rows = materialize(rows.withColumn(id_col, F.coalesce("_to", id_col)).select(*fact.columns))
    write_fact_layout(rows, os.path.join(root, folder, FACT), layout_partitions(rows.count(), spark.sparkContext.defaultParallelism))
    names = {fact_part(y) for y in years}
    return sorted([p for p in parts if os.path.basename(p) not in names] + [os.path.join(folder, FACT, n) for n in names])


def rebuild_dimensions(raw: DataFrame, root: str) -> DataFrame:
    """Rebuilds the five dimensions from an export, one after the other: what each holds afterwards.

    Columns: ``table_name``, ``business_key``, ``in_export`` (whether the export gives the key) and ``fact_rows`` (how
    many fact rows point to it).
    """
    stg = staged(raw)
    rebuilt = {name: rebuild_dimension(stg, root, name) for name in DIMENSIONS}
    fact, out = scan_warehouse(raw.sparkSession, root).fact, None
    for name, dim in rebuilt.items():
        id_col = DIMENSION_IDS[name]
        used = fact.groupBy(id_col).agg(F.count("*").alias("fact_rows"))
        rows = dim.join(used, id_col, "left").select(
            F.lit(name).alias("table_name"),
            F.col(DIMENSION_KEYS[name]).alias("business_key"),
            "in_export",
            F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
        )
        out = rows if out is None else out.unionAll(rows)
    return out


def fact_by_keys(wh: Warehouse) -> DataFrame:
    """Every fact row with the business keys that its ids name (NULL if none) in place of its ids."""
    rows = wh.fact
    for name, dim in wh.dimensions.by_name().items():
        rows = rows.join(dim.select(DIMENSION_IDS[name], DIMENSION_KEYS[name]), DIMENSION_IDS[name], "left")
    measures = [c for c in WAREHOUSE_SCHEMAS[FACT].fieldNames() if c not in ID_COLUMNS.values()]
    return rows.select(*DIMENSION_KEYS.values(), *measures)


def publish_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Writes a table as a new run of ``root``, which holds this table only, in place of the one published before."""
    spark, run_id = df.sparkSession, new_run_id()
    path = os.path.join(run_folder(root, run_id), name)
    write_new(df, path)
    publish(spark, root, run_id)
    return spark.read.parquet(path)
