"""The raw CSV export as a staging table of 33 text columns.

Export files are UTF-8, comma separated, with a header line and ``"`` quoting
where a doubled quote stands for one.  Fields bind by position to the declared
text schema whatever the header says; nothing is inferred, typed or trimmed.
A bare empty field is NULL and a quoted empty field is the empty string.  A
line with other than 33 fields fails the load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schema import RAW_SCHEMA

# Null marker that no export field holds: with it, only a bare empty field
# reads as NULL while a quoted empty field stays the empty string.
NULL_MARKER = "\u0001"

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": NULL_MARKER,
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
    # Every line is parsed whole, so that a ragged one fails also where a query reads only some columns.
    "columnPruning": "false",
}


def no_blank_lines(text: DataFrame) -> DataFrame:
    """No rows, but an error for a blank line in ``text`` (``value``), which the CSV reader would pass over."""
    blank = F.col("value").rlike(r"^[\x00-\x20]*$")
    found = text.where(F.when(blank, F.raise_error(F.lit("blank line in an export file"))).otherwise(F.lit(False)))
    return found.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields))


def read_export_csv(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Reads export CSV files (files, folders or globs) into the staging schema.

    A ragged or blank line fails the load, whichever columns a query reads.
    ``multi_line`` allows quoted line breaks at the price of reading each file
    in one task; the export has none, so files split freely by default.
    """
    reader = spark.read.schema(RAW_SCHEMA).options(**CSV_OPTIONS)
    if multi_line:
        reader = reader.option("multiLine", "true")
    paths = list(paths) if not isinstance(paths, str) else paths
    if multi_line:
        return reader.csv(paths)
    return reader.csv(paths).unionAll(no_blank_lines(spark.read.text(paths)))
