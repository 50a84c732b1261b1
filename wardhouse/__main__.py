"""Command line: build a warehouse, run reports and checks, load arriving exports.

    python -m wardhouse build --csv 'exports/*.csv' --warehouse /data/warehouse
    python -m wardhouse build --parquet /data/discharges.parquet --warehouse /data/warehouse
    python -m wardhouse report payer_concentration --warehouse /data/warehouse [--out /data/out/payers]
    python -m wardhouse check check_constraints --warehouse /data/warehouse
    python -m wardhouse load-exports --landing /data/landing --staging /data/staging --checkpoint /data/ckpt

The same module runs under ``spark-submit`` (pass this file's path).  Results
are shown, or written as Parquet to a new ``--out`` path.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from wardhouse.plans import checks, reports
from wardhouse.jobs import build_from, show_all
from wardhouse.plans.warehouse import scan_warehouse
from wardhouse.sources.export_csv import read_export_csv
from wardhouse.sources.tables import read_discharges, write_new
from wardhouse.streaming.export_stream import load_new_exports

WAREHOUSE_CHECKS = {
    "check_null_foreign_keys": lambda wh: checks.check_null_foreign_keys(wh.fact),
    "check_duplicate_keys": checks.check_duplicate_keys,
    "check_distinct_encounters": lambda wh: checks.check_distinct_encounters(wh.fact),
    "check_measure_stats": lambda wh: checks.check_measure_stats(wh.fact),
    "check_top_combinations": checks.check_top_combinations,
    "check_constraints": checks.check_constraints,
}


def _emit(df: DataFrame, out: str | None, rows: int | None) -> None:
    if out:
        write_new(df, out)
    elif rows is None:
        show_all(df)
    else:
        df.show(rows, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wardhouse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    build = sub.add_parser("build", help="full refresh of a warehouse from a raw export")
    source = build.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", help="export CSV files (file, folder or glob)")
    source.add_argument("--parquet", help="export stored as Parquet")
    build.add_argument("--warehouse", required=True, help="warehouse root (runs are published under it)")

    report = sub.add_parser("report", help="run one report over the newest published run")
    report.add_argument("name", choices=sorted(reports.REPORTS))
    check = sub.add_parser("check", help="run one integrity check over the newest published run")
    check.add_argument("name", choices=sorted(WAREHOUSE_CHECKS))
    for p in (report, check):
        p.add_argument("--warehouse", required=True)
        p.add_argument("--out", help="write the result as Parquet to this new path instead of showing it")
        p.add_argument("--rows", type=int, help="rows to show (default: all)")

    load = sub.add_parser("load-exports", help="load export files not loaded yet into a staging table")
    load.add_argument("--landing", required=True)
    load.add_argument("--staging", required=True)
    load.add_argument("--checkpoint", required=True)
    load.add_argument("--max-files-per-trigger", type=int)

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    spark = SparkSession.builder.appName(f"wardhouse {args.command}").getOrCreate()

    if args.command == "build":
        raw = read_export_csv(spark, args.csv) if args.csv else read_discharges(spark, args.parquet)
        build_from(raw, args.warehouse).show(truncate=False)
    elif args.command == "report":
        _emit(reports.REPORTS[args.name](scan_warehouse(spark, args.warehouse)), args.out, args.rows)
    elif args.command == "check":
        _emit(WAREHOUSE_CHECKS[args.name](scan_warehouse(spark, args.warehouse)), args.out, args.rows)
    elif args.command == "load-exports":
        load_new_exports(
            spark, args.landing, args.staging, args.checkpoint, args.max_files_per_trigger
        ).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
