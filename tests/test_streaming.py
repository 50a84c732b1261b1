"""Incremental export loading: each file is loaded once, however often the job runs."""

import os

from wardhouse.sources.schema import EXPORT_HEADER
from wardhouse.streaming.export_stream import load_new_exports, read_loaded_staging


def write_export(folder, name, ids):
    lines = [",".join(EXPORT_HEADER)]
    for i in ids:
        fields = [""] * 33
        fields[3] = str(i)
        fields[4] = f'"Facility ""{i}"", Main"'
        fields[32] = '""'
        lines.append(",".join(fields))
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_each_file_loads_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    staging, checkpoint = os.path.join(scratch, "staging"), os.path.join(scratch, "checkpoint")
    write_export(landing, "a.csv", [1, 2])
    write_export(landing, "b.csv", [3])
    load_new_exports(spark, landing, staging, checkpoint).awaitTermination()
    assert read_loaded_staging(spark, staging).count() == 3
    load_new_exports(spark, landing, staging, checkpoint).awaitTermination()
    assert read_loaded_staging(spark, staging).count() == 3
    write_export(landing, "c.csv", [4, 5])
    load_new_exports(spark, landing, staging, checkpoint, max_files_per_trigger=1).awaitTermination()
    rows = read_loaded_staging(spark, staging).collect()
    assert sorted(r.permanent_facility_id for r in rows) == ["1", "2", "3", "4", "5"]
    row = [r for r in rows if r.permanent_facility_id == "4"][0]
    assert row.facility_name == 'Facility "4", Main'
    assert row.hospital_service_area is None and row.total_costs == ""
