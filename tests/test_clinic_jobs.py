"""Jobs that work on whole clinics, against plain Python on sample tables."""

import datetime as dt
import glob
import json
import os
import re

import pytest
from reviewlake.plans import seeds

SAMPLES = pytest.mark.parametrize("sf", ["sf0.01", "odd"])


def rank(values):
    """Greatest first, nulls last, text by code point."""
    return [(v is not None, v.encode() if isinstance(v, str) else v) if v is not None else (False,) for v in values]


def legacy_date(text):
    if not re.fullmatch(r"[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}", text or ""):
        return None
    try:
        return dt.date.fromisoformat(text.replace("/", "-"))
    except ValueError:
        return None


def test_request_files_hold_each_request_once(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.01")
    requests = seeds.serp_request_batches(spark, tables)
    plain = {tuple(r) for r in seeds.serp_request_list(spark, tables).collect()}
    assert {tuple(r)[1:] for r in requests.collect()} == plain
    assert all(r["batch"] == (r["index"] - 1) // 500 + 1 for r in requests.collect())
    written = seeds.write_request_batches(requests, os.path.join(scratch_dir, "batches"))
    files = sorted(glob.glob(os.path.join(scratch_dir, "batches", "*.json")))
    assert sorted(r.path for r in written.collect()) == files
    entries = [e for f in files for e in json.load(open(f, encoding="utf-8"))]
    assert [e["index"] for e in entries] == sorted(i for i, _, _ in plain)
    assert {(e["index"], e["url"], e["facility_id"]) for e in entries} == plain
