"""Refresh targets on the sample tables against a plain-Python reading of the rules."""

import datetime as dt
import json
import os

import pytest

from reviewlake.plans import marts, targets

UTC = dt.timezone.utc


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_refresh_targets_match_python(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    fact = [r.asDict() for r in marts.fact_reviews(spark, tables).collect()]
    dim = {r.facility_id: r.google_map_url for r in marts.dim_facilities(spark, tables).collect()}
    parsed = marts.reviews_parsed(spark, tables).select("facility_id", "extracted_at", "raw_review_json").collect()
    cutoff = dt.date(2026, 12, 21)
    activity = {}
    for r in fact:
        day = r["review_date"] if r["review_date"] is not None else r["extracted_at"].date()
        if day >= cutoff:
            latest, n = activity.get(r["facility_id"], (None, 0))
            activity[r["facility_id"]] = (max(latest, r["extracted_at"]) if latest else r["extracted_at"], n + 1)
    urls = {}
    for r in parsed:
        item = json.loads(r.raw_review_json)
        cand = None
        for path in (("input", "url"), ("url",)):
            v = item
            for p in path:
                v = v.get(p) if isinstance(v, dict) else None
            if isinstance(v, str) and v:
                cand = v
                break
        if cand is not None:
            key = (r.extracted_at, cand.encode())
            if r.facility_id not in urls or key > urls[r.facility_id][0]:
                urls[r.facility_id] = (key, cand)
    rows = []
    for fid, (latest, n) in activity.items():
        url = dim.get(fid) or (urls[fid][1] if fid in urls else None) or (fid if fid.startswith("http") else None)
        if url:
            rows.append((latest, n, fid, url))
    rows.sort(key=lambda t: (-t[0].timestamp(), -t[1], t[2].encode()))
    expected = [(i + 1, fid, url) for i, (_, _, fid, url) in enumerate(rows)]
    got = sorted((r["index"], r.facility_id, r.url) for r in targets.refresh_targets(spark, tables).collect())
    assert got == expected
    batch = sorted((r["index"], r.facility_id, r.url) for r in targets.refresh_target_batch(spark, tables).collect())
    assert batch == expected[:100]
