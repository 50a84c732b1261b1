"""Building, publishing and reading the star-schema warehouse.

A build writes every table of one run into its own folder under the
warehouse root (``runs/<run_id>/``) and publishes the run last, by writing a
small commit marker.  Readers resolve the newest committed run, so they only
ever see six tables written together by one complete run.  A stopped build
leaves an uncommitted folder that nothing reads; rerunning simply starts a
new run, so nothing is appended to or mixed with an earlier run's rows.

A run that changes a part of the warehouse (see ``plans.releases``) writes that
part only.  Its marker then lists where everything else lies: tables and years
of the fact that earlier runs wrote.
"""

from __future__ import annotations

import logging
import os
import uuid
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.materialize import DEFAULT_BROADCAST_MAX_ROWS, materialize, run_concurrently
from ..sources.schema import DIMENSIONS, FACT
from ..sources.tables import (
    STORED_TABLE_FILES,
    read_fact_layout,
    read_fact_parts,
    read_table,
    layout_partitions,
    table_path,
    write_fact_layout,
    write_new,
)
from .dimensions import (
    DIMENSION_BUILDERS,
    DIMENSION_KEYS,
    KEY_IDS,
    SEQUENCE_IDS,
    Dimensions,
    check_keys,
    checked_dimension,
    dimension_table,
)
from .fact import fact_table
from .staging import narrow_staging, prepare_staging

log = logging.getLogger(__name__)

RUNS = "runs"
COMMIT_MARKER = "_committed"
STAGING = "staging"
LOOKUPS = "lookups"
DIMENSION_TABLES = "dimensions"


@dataclass(frozen=True)
class Warehouse:
    """The six warehouse tables."""

    hospital: DataFrame
    patient: DataFrame
    clinical: DataFrame
    payment: DataFrame
    admission: DataFrame
    fact: DataFrame
    staging: DataFrame | None = None  # what a build made the tables from

    @property
    def dimensions(self) -> Dimensions:
        return Dimensions(self.hospital, self.patient, self.clinical, self.payment, self.admission)

    def by_name(self) -> dict[str, DataFrame]:
        return {**self.dimensions.by_name(), FACT: self.fact}

    @classmethod
    def from_names(cls, tables: dict[str, DataFrame]) -> Warehouse:
        return cls(
            hospital=tables["dim_hospital"],
            patient=tables["dim_patient"],
            clinical=tables["dim_clinical"],
            payment=tables["dim_payment"],
            admission=tables["dim_admission"],
            fact=tables[FACT],
        )


def table_counts(wh: Warehouse) -> DataFrame:
    """One row per table: ``table_name`` and its ``total_rows``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("total_rows")).select(F.lit(name).alias("table_name"), "total_rows")
        for name, df in wh.by_name().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staged(raw: DataFrame) -> DataFrame:
    """Prepared staging of a raw export, written once: the columns that the dimensions and the fact read.

    The export is read here and nowhere else, whatever its size, so every
    table built from the result shows the same state of it.
    """
    return materialize(narrow_staging(prepare_staging(raw)))


def derive_dimensions(stg: DataFrame) -> Dimensions:
    """Builds, stores and checks the five dimensions of prepared staging.

    The dimensions are written as Parquet tables in the shared folder (as
    concurrent jobs), which fixes their ids and makes their row counts cheap
    for the broadcast check; then their business keys are checked for
    repeats, and a dimension whose key-derived ids collide is rebuilt with
    sequence ids.
    """
    stored = run_concurrently({
        name: (lambda b=builder: materialize(b(stg))) for name, (builder, _) in DIMENSION_BUILDERS.items()
    })
    profiles = check_keys(_dimensions(stored))
    for name, profile in profiles.items():
        if profile.id_collisions:
            stored[name] = materialize(DIMENSION_BUILDERS[name][0](stg, SEQUENCE_IDS))
    return replace(_dimensions(stored), row_counts={n: p.rows for n, p in profiles.items()})


def _dimensions(tables: dict[str, DataFrame]) -> Dimensions:
    return Dimensions(**{name.removeprefix("dim_"): tables[name] for name in DIMENSION_BUILDERS})


def derive_warehouse(raw: DataFrame, broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> Warehouse:
    """The warehouse of a raw export without publishing it.

    Staging and dimensions are stored in the shared folder; the fact stays a
    lazy plan, a map-only pass over staging with broadcast key lookups, so a
    report over it shuffles only its own partial aggregates.
    """
    stg = staged(raw)
    dims = derive_dimensions(stg)
    fact = fact_table(stg, dims, broadcast_max_rows)
    tables = [dimension_table(d) for d in (dims.hospital, dims.patient, dims.clinical, dims.payment, dims.admission)]
    return Warehouse(*tables, fact)


def new_run_id() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_folder(root: str, run_id: str) -> str:
    return os.path.join(root, RUNS, run_id)


def build_warehouse(
    raw: DataFrame,
    root: str,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> Warehouse:
    """Full refresh: cleans the export, builds and checks all six tables and publishes them.

    Steps, each reading the previous step's stored output:

    1. staging: the export columns that tables use, with cleaned money,
       stays and flags, written once to the shared folder (every money value
       is cast here, so malformed text fails the build before any table exists);
    2. the five dimensions (as concurrent jobs), written with their key
       texts as lookups and checked for repeated business keys (a repeat
       fails the build before any table is written), then written as tables;
    3. the fact: one map-only pass over staging that joins each row's key
       texts to the broadcast lookups (no per-row MD5), stored once and
       then written clustered for lookups by year, hospital, clinical id and cost;
    4. the commit marker, which publishes the run.

    ``stop_after`` (``staging``, ``dimensions`` or the fact's name) ends the
    build after that step without publishing, which is what an interruption leaves behind.
    """
    spark = raw.sparkSession
    run_id = run_id or new_run_id()
    folder = run_folder(root, run_id)

    stg = staged(raw)
    if stop_after == STAGING:
        return None

    paths = {name: os.path.join(folder, name) for name in DIMENSION_BUILDERS}
    lookup_paths = {name: os.path.join(folder, LOOKUPS, name) for name in DIMENSION_BUILDERS}

    def write_lookup(name: str, ids: str = KEY_IDS) -> DataFrame:
        # Each dimension with its key texts; writing it fixes the ids.
        path = lookup_paths[name] + ("" if ids == KEY_IDS else f"-{ids}")
        write_new(DIMENSION_BUILDERS[name][0](stg, ids), path)
        return spark.read.parquet(path)

    lookups = run_concurrently({name: (lambda n=name: write_lookup(n)) for name in DIMENSION_BUILDERS})
    profiles = check_keys(_dimensions(lookups))
    for name, profile in profiles.items():
        if profile.id_collisions:
            lookups[name] = write_lookup(name, SEQUENCE_IDS)
    dims = replace(_dimensions(lookups), row_counts={n: p.rows for n, p in profiles.items()})

    # Only checked dimensions become tables.
    run_concurrently({name: (lambda n=name: write_new(dimension_table(lookups[n]), paths[n])) for name in DIMENSION_BUILDERS})
    if stop_after == DIMENSION_TABLES:
        return None

    # Clustering reads its input twice, to find the ranges and to write them: the joins run before it, once.
    fact_path = os.path.join(folder, FACT)
    fact = materialize(fact_table(stg, dims, broadcast_max_rows))
    write_fact_layout(fact, fact_path, layout_partitions(fact.count(), spark.sparkContext.defaultParallelism))
    tables = {name: read_table(spark, paths[name], name) for name in DIMENSION_BUILDERS}
    tables[FACT] = read_fact_layout(spark, fact_path)
    if stop_after == FACT:
        return None

    publish(spark, root, run_id)
    log.info("published warehouse run %s under %s", run_id, root)
    return replace(Warehouse.from_names(tables), staging=stg)


@dataclass(frozen=True)
class Contents:
    """Where a run's tables lie, as folders under the warehouse root.

    ``dimensions`` has a folder for each dimension, ``fact_parts`` the fact's
    year folders.  ``highest_ids`` has the highest id ever given in each id
    column, so that new rows get unused ones without a scan of the fact.
    """

    dimensions: dict[str, str]
    fact_parts: list[str]
    highest_ids: dict[str, int]


_MARKER = (
    "run_id string, committed_at timestamp, dimensions map<string,string>, fact_parts array<string>, highest_ids map<string,bigint>"
)


def publish(spark: SparkSession, root: str, run_id: str, contents: Contents | None = None) -> None:
    """Publishes a run; without ``contents`` its own folder holds all of its tables."""
    marker = spark.range(1).select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("committed_at"))
    if contents:
        listed = spark.createDataFrame(
            [(contents.dimensions, contents.fact_parts, contents.highest_ids)],
            "dimensions map<string,string>, fact_parts array<string>, highest_ids map<string,bigint>",
        )
        marker = marker.crossJoin(listed)  # one row each
    marker.coalesce(1).write.mode("errorifexists").json(os.path.join(run_folder(root, run_id), COMMIT_MARKER))


def listed_contents(spark: SparkSession, root: str, run_id: str) -> Contents | None:
    """What a run's marker lists, or None if all of the run's tables are in its own folder."""
    marker = spark.read.schema(_MARKER).json(os.path.join(run_folder(root, run_id), COMMIT_MARKER)).first()
    if marker["dimensions"] is None:
        return None
    return Contents(dict(marker["dimensions"]), list(marker["fact_parts"] or []), dict(marker["highest_ids"] or {}))


def committed_run(spark: SparkSession, root: str) -> str:
    """The newest published run of a warehouse root."""
    pattern = os.path.join(root, RUNS, "*", COMMIT_MARKER)
    try:
        markers = spark.read.schema("run_id string, committed_at timestamp").json(pattern)
        latest = markers.agg(F.max("run_id").alias("run_id")).first()["run_id"]
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
        latest = None
    if latest is None:
        raise FileNotFoundError(f"no published warehouse run under {root}")
    return latest


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    """All published runs of a warehouse root, oldest first (one small marker row each)."""
    pattern = os.path.join(root, RUNS, "*", COMMIT_MARKER)
    markers = spark.read.schema("run_id string, committed_at timestamp").json(pattern)
    return sorted(r["run_id"] for r in markers.select("run_id").distinct().collect())


def scan_run(spark: SparkSession, root: str, run_id: str) -> Warehouse:
    """Reads the six tables of one published run of a warehouse root."""
    contents = listed_contents(spark, root, run_id)
    if contents:
        tables = {name: read_table(spark, os.path.join(root, path), name) for name, path in contents.dimensions.items()}
        tables[FACT] = read_fact_parts(spark, root, contents.fact_parts)
        return Warehouse.from_names(tables)
    folder = run_folder(root, run_id)
    tables = {name: read_table(spark, os.path.join(folder, name), name) for name in DIMENSIONS}
    tables[FACT] = read_fact_layout(spark, os.path.join(folder, FACT))
    return Warehouse.from_names(tables)


def run_diff(older: Warehouse, newer: Warehouse) -> DataFrame:
    """What a refresh changed, table by table: row counts and business keys added and removed.

    Columns: ``table_name``, ``older_rows``, ``newer_rows``, ``keys_added``,
    ``keys_removed`` (NULL for the fact, which has no business key).  Both
    runs' keys are tagged by side and stacked, counted per key (a partial
    aggregate, so repeated keys cost nothing) and then counted once more;
    the fact is only counted.
    """
    parts = []
    old_tables, new_tables = older.by_name(), newer.by_name()
    for name, key in DIMENSION_KEYS.items():
        stacked = old_tables[name].select(F.col(key).alias("k"), F.lit(True).alias("old")).unionByName(
            new_tables[name].select(F.col(key).alias("k"), F.lit(False).alias("old"))
        )
        per_key = stacked.groupBy("k").agg(
            F.count(F.when(F.col("old"), F.lit(1))).alias("o"),
            F.count(F.when(~F.col("old"), F.lit(1))).alias("n"),
        )
        parts.append(
            per_key.agg(
                F.sum("o").cast("bigint").alias("older_rows"),
                F.sum("n").cast("bigint").alias("newer_rows"),
                F.count(F.when(F.col("o") == 0, F.lit(1))).alias("keys_added"),
                F.count(F.when(F.col("n") == 0, F.lit(1))).alias("keys_removed"),
            ).select(F.lit(name).alias("table_name"), "older_rows", "newer_rows", "keys_added", "keys_removed")
        )
    facts = older.fact.select(F.lit(True).alias("old")).unionByName(newer.fact.select(F.lit(False).alias("old")))
    parts.append(
        facts.agg(
            F.count(F.when(F.col("old"), F.lit(1))).alias("older_rows"),
            F.count(F.when(~F.col("old"), F.lit(1))).alias("newer_rows"),
        ).select(
            F.lit(FACT).alias("table_name"),
            "older_rows",
            "newer_rows",
            F.lit(None).cast("bigint").alias("keys_added"),
            F.lit(None).cast("bigint").alias("keys_removed"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def diff_latest_runs(spark: SparkSession, root: str) -> DataFrame:
    """``run_diff`` of the two newest published runs of a warehouse root."""
    runs = committed_runs(spark, root)
    if len(runs) < 2:
        raise ValueError(f"{root} has {len(runs)} published run(s); a diff needs two")
    return run_diff(scan_run(spark, root, runs[-2]), scan_run(spark, root, runs[-1]))


def scan_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Reads the six tables of the newest published run of a warehouse root."""
    return scan_run(spark, root, committed_run(spark, root))


def publish_fact(fact: DataFrame, root: str, run_id: str | None = None) -> DataFrame:
    """Rewrites a fact in the lookup layout as a new published run of ``root`` and returns it.

    The fact is written under a new run folder and published by its marker,
    so readers of ``root`` switch from the earlier layout to this one at
    once; nothing is appended to or deleted from earlier runs.  ``root``
    holds fact layouts only (not a whole warehouse).
    """
    spark = fact.sparkSession
    run_id = run_id or new_run_id()
    path = os.path.join(run_folder(root, run_id), FACT)
    write_fact_layout(fact, path, layout_partitions(fact.count(), spark.sparkContext.defaultParallelism))
    publish(spark, root, run_id)
    return read_fact_layout(spark, path)


def scan_published_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact of the newest published run of a fact-layout root."""
    return read_fact_layout(spark, os.path.join(run_folder(root, committed_run(spark, root)), FACT))


def read_stored_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Reads a warehouse kept as flat Parquet files (``wh_hospital.parquet``, ...)."""
    return Warehouse.from_names({
        name: read_table(spark, table_path(folder, stem), name) for name, stem in STORED_TABLE_FILES.items()
    })


def publish_dimension(raw: DataFrame, name: str, root: str) -> DataFrame:
    """Builds one dimension of a raw export and publishes it as a new run of ``root``, in place of the earlier one.

    A business key that repeats fails the build before anything is published,
    which leaves the earlier table to readers.  ``root`` holds this dimension only.
    """
    spark = raw.sparkSession
    dim = checked_dimension(prepare_staging(raw), name)
    run_id = new_run_id()
    write_new(dim, os.path.join(run_folder(root, run_id), name))
    publish(spark, root, run_id)
    return scan_published_dimension(spark, name, root)


def scan_published_dimension(spark: SparkSession, name: str, root: str) -> DataFrame:
    """The newest published table of a dimension's root."""
    return read_table(spark, os.path.join(run_folder(root, committed_run(spark, root)), name), name)
