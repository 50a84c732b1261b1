"""Loads export CSV files into a staging table as they arrive, each file exactly once.

The batch reader (``sources.export_csv``) loads a fixed set of files.  When
exports keep arriving in a landing folder, this job loads only the files it
has not loaded yet: Spark's file stream source remembers the files it has
seen in the query's checkpoint, and the Parquet file sink records committed
files in its own log, so a stopped or failed run resumes without loading a
file twice or losing one.  Parsing rules are the batch reader's: a declared
33-column text schema bound by position, header skipped, a bare empty field
NULL, a quoted empty field the empty string, and a ragged line fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..sources.export_csv import CSV_OPTIONS, no_blank_lines
from ..sources.schema import RAW_SCHEMA


def export_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the staging rows of every export file in ``landing``."""
    readers = [spark.readStream.schema(RAW_SCHEMA).options(**CSV_OPTIONS), spark.readStream]
    if max_files_per_trigger:
        readers = [r.option("maxFilesPerTrigger", str(max_files_per_trigger)) for r in readers]
    return readers[0].csv(landing).unionAll(no_blank_lines(readers[1].text(landing)))


def load_new_exports(
    spark: SparkSession,
    landing: str,
    staging_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Appends the rows of every not yet loaded export file in ``landing`` to the staging table.

    Runs with an available-now trigger: it processes everything that has
    arrived (in batches of ``max_files_per_trigger`` files when given) and
    stops.  ``checkpoint_path`` must be on shared storage and stay with the
    staging table.  Returns the started query; wait for it with
    ``awaitTermination()``.
    """
    stream = export_file_stream(spark, landing, max_files_per_trigger)
    return (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", staging_path)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def read_loaded_staging(spark: SparkSession, staging_path: str) -> DataFrame:
    """The staging rows committed by ``load_new_exports`` so far."""
    return spark.read.schema(RAW_SCHEMA).parquet(staging_path)
