"""Exact ties, equal groups, strict inputs, and results that follow the stored files."""

import os

import pytest

from wardhouse import jobs
from wardhouse.plans import reports
from wardhouse.plans.dimensions import DuplicateBusinessKeyError
from wardhouse.plans.warehouse import build_warehouse, derive_warehouse, publish_dimension, scan_published_dimension
from wardhouse.sources.export_csv import read_export_csv
from wardhouse.sources.schema import EXPORT_HEADER
from wardhouse.streaming.export_stream import export_file_stream

from .conftest import raw_frame


def test_a_mean_of_exactly_half_a_cent_rounds_up(spark):
    stays = [("3", "1.00"), ("12", "1.00"), ("30", "4.15")]  # 1/3 + 1/12 + 0.415/3 = 0.555, a mean of 0.185
    rows = [{"length_of_stay": days, "total_costs": cost} for days, cost in stays]
    assert reports.severity_benchmark(derive_warehouse(raw_frame(spark, rows))).first().avg_daily_intensity == 0.19


def test_facilities_with_equal_means_share_a_band(spark):
    rows = []
    for k in range(5):
        rows += [{"facility_name": f"F{k}", "permanent_facility_id": str(k), "total_costs": "1000.01"}] * (k + 1)
    bands = reports.regional_cost_bands(derive_warehouse(raw_frame(spark, rows)), min_cases=1).collect()
    assert [r.cost_position for r in bands] == ["High Cost"] * 5


def test_results_follow_an_export_that_is_replaced(spark, scratch):
    path = os.path.join(scratch, "discharges.parquet")
    raw_frame(spark, [{}] * 5).toPandas().to_parquet(path)
    assert jobs.fact_encounter_build(spark, scratch).count() == 5
    raw_frame(spark, [{}] * 2).toPandas().to_parquet(path)
    assert jobs.fact_encounter_build(spark, scratch).count() == 2
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_a_dimension_replaces_the_one_before_unless_it_fails(spark, scratch, monkeypatch):
    publish_dimension(raw_frame(spark, [{}]), "dim_hospital", scratch)
    two = raw_frame(spark, [{}, {"facility_name": "Two", "permanent_facility_id": "2"}])
    assert publish_dimension(two, "dim_hospital", scratch).count() == 2
    # "1" + "Facility" and "" + "1Facility" give one key text.
    clash = raw_frame(spark, [{"permanent_facility_id": "1", "facility_name": "2X"}, {"permanent_facility_id": "12", "facility_name": "X"}])
    with pytest.raises(DuplicateBusinessKeyError):
        publish_dimension(clash, "dim_hospital", scratch)
    assert scan_published_dimension(spark, "dim_hospital", scratch).count() == 2


@pytest.mark.parametrize("column, text", [("total_costs", "abc"), ("length_of_stay", "x"), ("discharge_year", "20x0")])
def test_unreadable_text_fails_in_any_mode(spark, scratch, column, text):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="unreadable"):
            build_warehouse(raw_frame(spark, [{}, {column: text}]), scratch)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("line", ["", "  ", ",".join(["1"] * 32)])
def test_blank_and_ragged_lines_fail_both_readers(spark, scratch, line):
    good = ",".join(["1"] * 33)
    with open(os.path.join(scratch, "a.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join([",".join(EXPORT_HEADER), good, line, good]) + "\n")
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "true")
    with pytest.raises(Exception):
        read_export_csv(spark, scratch).select("facility_name").collect()
    stream = export_file_stream(spark, scratch).select("facility_name").writeStream.format("noop").trigger(availableNow=True)
    with pytest.raises(Exception):
        stream.start().awaitTermination()


def test_a_build_shows_its_inspection(spark, scratch, capfd):
    jobs.build_from(raw_frame(spark, [{}, {}]), scratch)
    shown = capfd.readouterr().out
    assert all(title in shown for title in ("Row counts", "Repeated business keys", "Top combinations"))
    assert "Facility One" in shown


def test_groups_just_below_a_limit_are_left_out(spark):
    rows = [{"facility_name": "A", "permanent_facility_id": "1"}] * 500 + [{"facility_name": "B", "permanent_facility_id": "2"}] * 499
    wh = derive_warehouse(raw_frame(spark, rows))
    assert {r.facility_name for r in reports.regional_cost_bands(wh, min_cases=500).collect()} == {"A"}
