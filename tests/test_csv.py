"""The CSV export reader: NULL against empty text, quoting, and ragged lines."""

import os

import pytest

from wardhouse.sources.export_csv import read_export_csv
from wardhouse.sources.schema import EXPORT_HEADER, RAW_COLUMNS


def write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def record(fields):
    return ",".join(fields)


def test_null_empty_and_quotes(spark, scratch):
    fields = ["x"] * 33
    fields[0] = ""  # bare empty: NULL
    fields[1] = '""'  # quoted empty: empty text
    fields[4] = '"St. Ann ""North"", Unit 2"'  # quotes and a comma inside quotes
    fields[5] = " 70 or Older "  # spaces are kept
    fields[6] = "Ésté"
    path = write(scratch, "a.csv", [record(EXPORT_HEADER), record(fields)])
    rows = read_export_csv(spark, path).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row.hospital_service_area is None
    assert row.hospital_county == ""
    assert row.facility_name == 'St. Ann "North", Unit 2'
    assert row.age_group == " 70 or Older "
    assert row.zip_code_3_digits == "Ésté"
    assert list(rows[0].asDict()) == RAW_COLUMNS


def test_header_is_skipped_and_fields_bind_by_position(spark, scratch):
    header = ["whatever"] * 33
    line = record([str(i) for i in range(33)])
    path = write(scratch, "b.csv", [record(header), line, line])
    rows = read_export_csv(spark, path).collect()
    assert len(rows) == 2
    assert rows[0].total_costs == "32" and rows[0].hospital_service_area == "0"


def test_ragged_line_fails(spark, scratch):
    path = write(scratch, "c.csv", [record(EXPORT_HEADER), record(["1"] * 32)])
    with pytest.raises(Exception):
        read_export_csv(spark, path).select("facility_name").collect()
