"""Replacing one year or one dimension of a published warehouse, on small hand-built exports."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wardhouse.plans.dimensions import DuplicateBusinessKeyError
from wardhouse.plans.releases import fact_by_keys, publish_stored, rebuild_dimension, rebuild_dimensions, reload_year
from wardhouse.plans.staging import prepare_staging
from wardhouse.plans.warehouse import build_warehouse, committed_run, committed_runs, scan_warehouse

from .conftest import raw_frame

OLD = [{"discharge_year": "2021"}, {"discharge_year": "2021"}, {"discharge_year": "2022", "length_of_stay": "9"}]
NEW = [
    {"discharge_year": "2022", "length_of_stay": "4"},
    {"discharge_year": " 2022 ", "facility_name": "Facility Two", "permanent_facility_id": "2"},
    {"discharge_year": "2021", "facility_name": "Only in 2021", "permanent_facility_id": "3"},
    {"discharge_year": "2022", "facility_name": "No costs", "permanent_facility_id": "4", "total_costs": ""},
]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_year_is_replaced_and_the_rest_is_not_touched(spark, scratch):
    before = build_warehouse(raw_frame(spark, OLD), scratch)
    old_files = set(before.fact.where("discharge_year = 2021").inputFiles())
    kept = rows(before.fact.where("discharge_year = 2021"))
    after = reload_year(raw_frame(spark, NEW), scratch, 2022)
    assert rows(after.fact.where("discharge_year = 2021")) == kept
    assert {f for f in after.fact.inputFiles() if "discharge_year=2021" in f} == {f for f in old_files if "discharge_year=2021" in f}
    assert sorted(r.length_of_stay for r in after.fact.where("discharge_year = 2022").collect()) == [3, 4]
    # Only what the new rows need is added, and the facility that was there keeps its id.
    names = {r.facility_name: r.hospital_id for r in after.hospital.collect()}
    assert set(names) == {"Facility One", "Facility Two"}
    assert names["Facility One"] == before.hospital.first().hospital_id
    assert after.fact.select("encounter_id").distinct().count() == after.fact.count() == 4
    assert fact_by_keys(after).where("hospital_key is null").count() == 0
    # The same export again changes nothing, not even an id.
    run = committed_run(spark, scratch)
    assert rows(reload_year(raw_frame(spark, NEW), scratch, 2022).fact) == rows(after.fact)
    assert committed_run(spark, scratch) == run
    # A year can vanish, and a new one can come.
    assert reload_year(raw_frame(spark, OLD[:2]), scratch, 2022).fact.count() == 2
    assert reload_year(raw_frame(spark, [{"discharge_year": "2023"}]), scratch, 2023).fact.count() == 3


def stored_with_faults(spark, root):
    """A published warehouse with a business key under two ids and a fact row whose id names nothing."""
    wh = build_warehouse(raw_frame(spark, OLD), root + "/build")
    hospital = wh.hospital.withColumn("hospital_id", F.lit(10))
    twice = hospital.unionAll(hospital.withColumn("hospital_id", F.lit(20)))
    order = F.row_number().over(Window.orderBy("discharge_year", "encounter_id"))
    fact = wh.fact.withColumn("hospital_id", F.element_at(F.array(*map(F.lit, (10, 20, 21))), order).cast("long"))
    tables = {name: df for name, df in wh.by_name().items()} | {"dim_hospital": twice.select(*wh.hospital.columns), "fact_hospital_encounter": fact}
    return publish_stored(type(wh).from_names(tables), root)


def test_ids_that_name_nothing_never_start_to(spark, scratch):
    stored_with_faults(spark, scratch)
    after = reload_year(raw_frame(spark, [{"discharge_year": "2023", "facility_name": "New"}, {"discharge_year": "2023"}]), scratch, 2023)
    ids = {r.facility_name: r.hospital_id for r in after.hospital.collect() if r.facility_name == "New"}
    assert ids["New"] > 21
    found = fact_by_keys(after)
    assert found.count() == 5  # the repeated key multiplies nothing
    assert found.where("hospital_key is null").count() == 1


def test_rebuilt_dimensions_keep_the_facts_keys(spark, scratch):
    stored_with_faults(spark, scratch)
    export = raw_frame(spark, [{"facility_name": "Facility Two"}, {"facility_name": "Facility Two", "payment_typology_1": "Self-Pay"}])
    found = {(r.table_name, r.in_export): r.fact_rows for r in rebuild_dimensions(export, scratch).collect()}
    assert found["dim_hospital", False] == 2  # stands once, though both of its ids were used
    assert found["dim_hospital", True] == 0
    wh = scan_warehouse(spark, scratch)
    assert wh.hospital.where("facility_name = 'Facility One'").collect()[0].hospital_id == 10
    assert sorted(r.hospital_id for r in wh.fact.collect()) == [10, 10, 21]
    assert wh.fact.where("hospital_id = 21").join(wh.hospital, "hospital_id").count() == 0


def test_a_repeated_key_leaves_the_earlier_dimension(spark, scratch):
    build_warehouse(raw_frame(spark, OLD), scratch)
    before, runs = rows(scan_warehouse(spark, scratch).hospital), committed_runs(spark, scratch)
    # '1' + 'Facility One' and '1F' + 'acility One' make the same key text.
    clash = raw_frame(spark, [{}, {"permanent_facility_id": "1F", "facility_name": "acility One"}])
    with pytest.raises(DuplicateBusinessKeyError):
        rebuild_dimension(prepare_staging(clash), scratch, "dim_hospital")
    assert committed_runs(spark, scratch) == runs
    assert rows(scan_warehouse(spark, scratch).hospital) == before


def test_an_empty_warehouse_takes_a_year(spark, scratch):
    build_warehouse(raw_frame(spark, []), scratch)
    assert reload_year(raw_frame(spark, OLD), scratch, 2021).fact.count() == 2
