"""Legacy audits on the sample tables against plain-Python set arithmetic."""

import datetime as dt
import json
import os
import re

import pytest

from reviewlake.operators import audit
from reviewlake.plans import marts
from reviewlake.sources.tables import read_table


def _pair(r):
    return json.dumps({"review_id": r["review_id"], "facility_id": r["facility_id"]},
                      separators=(",", ":"), ensure_ascii=False)


def _report(legacy_keys, mart_keys):
    lset, mset = set(legacy_keys), set(mart_keys)
    miss_m = lset - mset
    miss_l = mset - lset
    return {
        "legacy_row_count": len(legacy_keys), "mart_row_count": len(mart_keys),
        "legacy_distinct_key_count": len(lset - {None}), "mart_distinct_key_count": len(mset - {None}),
        "missing_in_mart_count": len(miss_m), "missing_in_legacy_count": len(miss_l),
        "missing_in_mart_sample": sorted((k for k in miss_m if k is not None), key=lambda s: s.encode())[:20],
        "missing_in_legacy_sample": sorted((k for k in miss_l if k is not None), key=lambda s: s.encode())[:20],
        "has_diff": bool(miss_m or miss_l),
    }


def _legacy_date(text):
    if text is None:
        return None
    for pattern, fmt in ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), (r"[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d")):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


def _legacy_rating(text):
    if text is None or text.strip() == "":
        return None
    try:
        return int(text.strip())
    except ValueError:
        return None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_audits_match_set_arithmetic(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    legacy_df = read_table(spark, tables, "legacy_reviews")
    fact_df = marts.fact_reviews(spark, tables)
    legacy = [r.asDict() for r in legacy_df.collect()]
    fact = [r.asDict() for r in fact_df.collect()]

    ids = audit.audit_compatibility(legacy_df, fact_df, ["review_id"]).collect()[0].asDict()
    assert ids == _report([r["review_id"] for r in legacy], [r["review_id"] for r in fact])
    pairs = audit.audit_compatibility(legacy_df, fact_df, ["review_id", "facility_id"]).collect()[0].asDict()
    assert pairs == _report([_pair(r) for r in legacy], [_pair(r) for r in fact])

    lset, mset = {r["review_id"] for r in legacy}, {r["review_id"] for r in fact}
    diff = {(r.review_id, r.side) for r in audit.key_diff(legacy_df, fact_df).collect()}
    assert diff == {(k, "legacy_only") for k in lset - mset} | {(k, "mart_only") for k in mset - lset}

    by_key = {(r["review_id"], r["facility_id"]): r for r in fact}
    flags = {}
    for r in legacy:
        m = by_key.get((r["review_id"], r["facility_id"]))
        if m is None:
            continue
        f = flags.setdefault((r["review_id"], r["facility_id"]), [False, False, False])
        f[0] |= _legacy_rating(r["rating"]) != m["rating"]
        f[1] |= _legacy_date(r["review_date"]) != m["review_date"]
        f[2] |= r["review_text"] != m["review_text"]
    expected = {k: tuple(v) for k, v in flags.items() if any(v)}
    got = {(r.review_id, r.facility_id): (r.rating_differs, r.date_differs, r.text_differs)
           for r in audit.value_mismatches(legacy_df, fact_df).collect()}
    assert got == expected
