"""Parquet sources and sinks: the raw export, stored warehouses and the fact layout."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schema import FACT_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, WAREHOUSE_SCHEMAS

# Stored warehouse tables in a flat folder of Parquet files: warehouse table -> file stem.
STORED_TABLE_FILES = {
    "dim_hospital": "wh_hospital",
    "dim_patient": "wh_patient",
    "dim_clinical": "wh_clinical",
    "dim_payment": "wh_payment",
    "dim_admission": "wh_admission",
    "fact_hospital_encounter": "wh_encounter",
}

# Columns that make lookups on the stored fact cheap: the folder is partitioned
# by the first, files are sorted by all of them, and the two id columns carry
# Parquet bloom filters for point lookups.
FACT_LAYOUT_PARTITION = "discharge_year"
FACT_LAYOUT_SORT = ["discharge_year", "hospital_id", "clinical_id", "total_costs"]
FACT_BLOOM_FILTER_COLUMNS = ["hospital_id", "clinical_id"]

# Fact rows per written file of the layout: thirteen narrow columns make
# roughly 200-400 MB of Parquet per ten million rows.
LAYOUT_ROWS_PER_FILE = 10_000_000


def layout_partitions(rows: int, slots: int = 1, rows_per_file: int = LAYOUT_ROWS_PER_FILE) -> int:
    """Number of range partitions (and so files) for a fact of ``rows`` rows: one for each task slot at least.

    Range partitions cannot be split at run time, so their number must follow
    the data: a fixed default would give each task hundreds of gigabytes at
    full scale.
    """
    return max(slots, -(-rows // rows_per_file))


def table_path(folder: str, stem: str) -> str:
    return os.path.join(folder, f"{stem}.parquet")


def read_discharges(spark: SparkSession, path: str) -> DataFrame:
    """The raw export stored as Parquet: 33 nullable text columns in export order."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One warehouse table, read with its declared schema and column order."""
    schema = WAREHOUSE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_new(df: DataFrame, path: str) -> None:
    """Writes ``df`` as Parquet to a path that must not exist yet.

    Tables are replaced by publishing a new run (see ``plans.warehouse``),
    never by deleting or overwriting files in place, so a failed write can
    never leave a reader with half a table.
    """
    df.write.mode("errorifexists").parquet(path)


def write_fact_layout(fact: DataFrame, path: str, partitions: int | None = None) -> None:
    """Writes the fact clustered for lookups by year, hospital, clinical id and cost.

    Rows are range-partitioned on the layout columns (so a hot hospital is
    split across tasks by clinical id and cost instead of landing in one
    file), sorted within each task, and written into one folder per year.
    Each Parquet file then covers a narrow slice of the sort columns, so
    filters on year prune folders, and filters on hospital, clinical id or
    cost skip files, row groups and pages by their min/max statistics; the
    id columns also get bloom filters.  The path must not exist yet; a
    stored fact is replaced by publishing a new run (``plans.warehouse``).
    ``partitions`` sets the number of range partitions (see
    ``layout_partitions``); without it the session's shuffle partitions apply.
    """
    ranged = (
        fact.repartitionByRange(partitions, *FACT_LAYOUT_SORT)
        if partitions
        else fact.repartitionByRange(*FACT_LAYOUT_SORT)
    )
    clustered = ranged.sortWithinPartitions(*FACT_LAYOUT_SORT)
    writer = clustered.write.mode("errorifexists").partitionBy(FACT_LAYOUT_PARTITION)
    for c in FACT_BLOOM_FILTER_COLUMNS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)


def read_fact_layout(spark: SparkSession, path: str) -> DataFrame:
    """Reads a fact written by ``write_fact_layout`` back in its declared column order."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_SCHEMA.fieldNames())


def fact_part(year: int | None) -> str:
    """The name of a year's folder within a written fact layout."""
    return f"{FACT_LAYOUT_PARTITION}={'__HIVE_DEFAULT_PARTITION__' if year is None else year}"


def read_fact_parts(spark: SparkSession, root: str, parts: list[str]) -> DataFrame:
    """Reads a fact whose year folders (given relative to ``root``) lie in one or more written layouts.

    Filters on the year still skip whole folders, whichever layout they are in.
    """
    layouts: dict[str, list[str]] = {}
    for part in parts:
        layouts.setdefault(os.path.dirname(part), []).append(os.path.join(root, part))
    fact = spark.createDataFrame([], FACT_SCHEMA)
    for layout, paths in sorted(layouts.items()):
        rows = spark.read.schema(FACT_SCHEMA).option("basePath", os.path.join(root, layout)).parquet(*paths)
        fact = fact.unionAll(rows.select(*FACT_SCHEMA.fieldNames()))
    return fact
