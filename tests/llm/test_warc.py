"""Archives against an exact round trip of the pages."""

import base64
import datetime as dt
import hashlib
import os

import pytest

from reviewlake.llm import warc

PAGES = [
    (1, "http://a.example/", "<p>é</p>"), (2, "http://b.example/", "<p>é</p>"), (3, None, None), (4, "http://d.example/", ""),
    (5, "http://e.example/\r\nWARC-Type: x", "long " * 50_000), (9, "http://f.example/", "<p>é</p>"),
    (None, "http://g.example/", "<p>é</p>"), (7, "x", "only"), (7, "x", "only"),
]


def test_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    folder = os.path.join(scratch_dir, "archive")
    captured = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    warc.write_archive(pages, folder, captured_at=captured)
    rows = warc.read_records(spark, folder).collect()
    assert sorted((r.page_id or 0, r.url or "", bytes(r.payload)) for r in rows) == sorted(
        (p or 0, u or "", (h or "").encode()) for p, u, h in PAGES)
    for r in rows:
        group = [p for p, _, h in PAGES if (h or "").encode() == bytes(r.payload) and p is not None]
        assert (r.record_type, r.refers_to) == (
            ("response", None) if r.page_id == max(group) else ("revisit", max(group)))
        assert r.payload_digest == base64.b32encode(hashlib.sha1(bytes(r.payload)).digest()).decode()
        body = bytes(r.payload) if r.record_type == "response" else b""
        assert bytes(r.record) == bytes(r.header) + body + b"\r\n\r\n"
        fields, http, _ = bytes(r.header).split(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in fields.split(b"\r\n")[1:])
        assert http.startswith(b"HTTP/1.1 200 OK\r\n") and int(fields[b"Content-Length"]) == len(http) + 4 + len(body)
        assert fields.keys() >= {b"WARC-Record-ID", b"WARC-Type"} and fields[b"WARC-Date"] == b"2026-01-02T01:04:05Z"
        assert (b"WARC-Profile" in fields) == (r.record_type == "revisit")
    assert spark.read.parquet(folder + "/payloads").count() == len({(h or "") for _, _, h in PAGES})


def test_small_payloads_stay_responses(spark, scratch_dir):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archive(pages, scratch_dir + "/archive", smallest_revisit=10)
    assert {r.record_type for r in warc.read_headers(spark, scratch_dir + "/archive").collect()} == {"response"}


def test_damaged_payload_fails(spark, scratch_dir):
    # The digest is made up, so that it can't match the payload.
    rows = spark.createDataFrame([("00", bytearray(b"x"), 1)], "digest string, payload binary, origin long")
    rows.write.parquet(scratch_dir + "/archive/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_payloads(spark, scratch_dir + "/archive").collect()


def test_description_comes_from_rebuilt_records(spark, scratch_dir):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archive(pages, scratch_dir + "/archive")
    records = warc.read_records(spark, scratch_dir + "/archive")
    found = warc.describe_records(records).collect()
    assert sorted(r.payload_bytes for r in found) == sorted(len((h or "").encode()) for _, _, h in PAGES)
    # Records cut short on purpose.
    with pytest.raises(Exception, match="header and payload differ"):
        warc.describe_records(records.withColumn("record", records.header)).collect()


def test_empty_table(spark, scratch_dir):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), scratch_dir + "/archive")
    assert warc.read_records(spark, scratch_dir + "/archive").count() == 0
