"""The command line, run in-process against the test session."""

import os

from wardhouse.__main__ import main
from wardhouse.plans.warehouse import committed_run, scan_warehouse


def test_build_then_report_and_check(spark, data_dir, scratch):
    root = os.path.join(scratch, "wh")
    assert main(["build", "--parquet", os.path.join(data_dir, "sf0.001", "discharges.parquet"), "--warehouse", root]) == 0
    assert committed_run(spark, root)
    out = os.path.join(scratch, "report")
    assert main(["report", "payer_concentration", "--warehouse", root, "--out", out]) == 0
    assert spark.read.parquet(out).count() == scan_warehouse(spark, root).payment.select("payer_category").distinct().count()
    assert main(["check", "check_constraints", "--warehouse", root, "--rows", "3"]) == 0
