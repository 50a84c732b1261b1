"""Archives written and read back, and archives as other tools write them."""

import gzip
import hashlib
import os

import pyarrow as pa
import pytest

from wardhouse.llm.jobs import archive_pages
from wardhouse.llm.warc import read_archives, read_records

BIG = "<p>é same</p>" * 20
PAGES = [(1, "u1", "<p>one</p>"), (2, "u2", BIG), (5, "u5", BIG), (3, "u3\r\nX: y", BIG), (4, None, None), (None, "u", BIG), (6, "u6", "<p>one</p>"), (7, "u", "x" * 300_000)]


def test_round_trip_with_revisits(spark, scratch):
    path = os.path.join(scratch, "archive")
    archive_pages(spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("first", pa_null()), path)
    found = {r.record_id: r for r in read_archives(spark, path).collect()}
    assert len(found) == len(PAGES)
    for i, _, html in PAGES:
        data = (html or "").encode()
        r = found[None if i is None else f"<urn:page:{i}>"]
        again = i in (3, 5)
        assert r.record_type == ("revisit" if again else "response") and r.refers_to == ("<urn:page:2>" if again else None)
        assert r.payload_bytes == len(data) and r.payload_digest == "sha256:" + hashlib.sha256(data).hexdigest()
        assert r.payload == (None if again else data)
    some = read_archives(spark, path, "record_id string, record_type string").where("record_type = 'revisit'")
    assert {r.record_id for r in some.collect()} == {"<urn:page:3>", "<urn:page:5>"}
    assert "Filter (record_type" not in some._jdf.queryExecution().executedPlan().toString()


def pa_null():
    from pyspark.sql import functions as F

    return F.lit(None).cast("string")


RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: http://a\r\n b\r\nContent-Length: 3000\r\n\r\n" + b"x\r\n\r\n" * 600 + b"\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: 19\r\n\r\nHTTP/1.1 200\r\n\r\nabc\r\n\r\n",
]


@pytest.mark.parametrize("data", [b"".join(RECORDS), gzip.compress(b"".join(RECORDS)), b"".join(map(gzip.compress, RECORDS))])
def test_other_tools_archives(data):
    found = list(read_records(pa.BufferReader(data), lambda h: True, True))
    assert [(h["warc-type"], n, p) for h, n, p in found] == [("warcinfo", 5, b"hello"), ("resource", 3000, b"x\r\n\r\n" * 600), ("response", 3, b"abc")]
    only = list(read_records(pa.BufferReader(data), lambda h: h["warc-type"] == "response", False))
    assert [p for _, _, p in only] == [None]
