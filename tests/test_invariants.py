"""Results that must not depend on input order, partitioning or skew."""

import os

from pyspark.sql import functions as F

from wardhouse import jobs
from wardhouse.plans import reports as R
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.tables import layout_partitions, write_fact_layout


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reports_ignore_order_and_partitioning(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    wh = jobs.stored(spark, tables)
    shuffled = Warehouse(
        wh.hospital, wh.patient, wh.clinical, wh.payment, wh.admission,
        wh.fact.orderBy(F.rand(7)).repartition(7),
    )
    one = Warehouse(wh.hospital, wh.patient, wh.clinical, wh.payment, wh.admission, wh.fact.coalesce(1))
    for name in ["regional_market_share", "severity_benchmark", "payer_cost_variance", "facility_payer_mix"]:
        report = R.REPORTS[name]
        assert rows_of(report(shuffled)) == rows_of(report(wh)) == rows_of(report(one)), name


def test_shares_sum_to_100_within_rounding(spark, data_dir):
    wh = jobs.stored(spark, os.path.join(data_dir, "sf0.01"))
    shares = [r.market_share_pct for r in R.payer_concentration(wh).collect()]
    assert abs(sum(shares) - 100) <= 0.005 * len(shares)
    shares = [r.pct_of_total for r in R.demographic_outcomes(wh).collect()]
    assert abs(sum(shares) - 100) <= 0.005 * len(shares)


def test_layout_partitions_follow_the_rows():
    from wardhouse.sources.tables import layout_partitions

    assert layout_partitions(0) == 1
    assert layout_partitions(10_000_000) == 1
    assert layout_partitions(10_000_001) == 2
    assert layout_partitions(10**12) == 100_000


def test_fact_layout_splits_a_hot_hospital(spark, scratch):
    # Made-up fact rows: hospital 1 holds a third of all rows.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        n = 3000
        fact = spark.range(n).select(
            F.col("id").alias("encounter_id"),
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50 + 2).cast("long").alias("hospital_id"),
            F.lit(1).cast("long").alias("patient_id"),
            (F.col("id") % 97).cast("long").alias("clinical_id"),
            F.lit(None).cast("long").alias("payment_id"),
            F.lit(1).cast("long").alias("admission_id"),
            F.lit(2020).alias("discharge_year"),
            F.lit(3).alias("length_of_stay"),
            (F.col("id") * 7 % 1000).cast("decimal(15,2)").alias("total_charges"),
            (F.col("id") * 7 % 1000).cast("decimal(15,2)").alias("total_costs"),
            F.lit(None).cast("decimal(15,2)").alias("cost_per_day"),
            F.lit(False).alias("has_procedure"),
            F.lit(True).alias("has_complete_data"),
        )
        path = os.path.join(scratch, "fact")
        write_fact_layout(fact, path, layout_partitions(n, rows_per_file=300))
        back = spark.read.parquet(path)
        files = back.where("hospital_id = 1").select(F.input_file_name()).distinct().count()
        assert files > 1
        assert back.count() == n
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
