"""History, coverage and profile reports on the sample tables against plain Python."""

import os
from collections import defaultdict

import pytest

from helpers import WHITE_SPACE
from reviewlake.plans import audits, marts, reports, seeds


def _nk(v):
    return (v is not None, v.encode() if isinstance(v, str) else (v if v is not None else 0))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_history_reports_match_python(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    parsed = [r.asDict() for r in marts.reviews_parsed(spark, tables).collect()]

    versions = {}
    for r in parsed:
        k = (r["facility_id"], r["review_id"], r["extracted_at"])
        rank = (r["loaded_at"], _nk(r["rating"]), _nk(r["review_text"]), (r["review_date"] is not None, r["review_date"] or 0))
        if k not in versions or rank > versions[k][0]:
            versions[k] = (rank, r)
    by_key = defaultdict(list)
    for (f, rid, ex), (_, r) in versions.items():
        by_key[(f, rid)].append(r)
    expected = set()
    for key, vs in by_key.items():
        vs.sort(key=lambda r: r["extracted_at"])
        for prev, cur in zip(vs, vs[1:]):
            if prev["rating"] != cur["rating"] or prev["review_text"] != cur["review_text"]:
                expected.add((*key, cur["extracted_at"], prev["rating"], cur["rating"], prev["review_text"], cur["review_text"]))
    assert {tuple(r) for r in reports.review_change_log(spark, tables).collect()} == expected

    ties = set()
    groups = defaultdict(list)
    for r in parsed:
        groups[(r["facility_id"], r["review_id"])].append(r)
    for key, rows in groups.items():
        top = max((r["extracted_at"], r["loaded_at"]) for r in rows)
        tied = [r for r in rows if (r["extracted_at"], r["loaded_at"]) == top]
        n = len({(r["rating"], r["review_text"], r["review_date"]) for r in tied})
        if n > 1:
            ties.add((*key, len(tied), n))
    assert {tuple(r) for r in reports.dedupe_ties(spark, tables).collect()} == ties

    approx = {r.facility_id: r for r in reports.approx_reviews_per_facility(spark, tables).collect()}
    assert set(approx) == set(f for f, _ in groups) | {r["facility_id"] for r in parsed}
    for fid in approx:
        rows = [r for r in parsed if r["facility_id"] == fid]
        n = len({r["review_id"] for r in rows})
        assert approx[fid].staged_rows == len(rows)
        assert abs(approx[fid].approx_review_count - n) <= 0.05 * n + 1

    obs = [r.asDict() for r in marts.facility_observations(spark, tables).collect()]
    fv = {}
    for r in obs:
        k = (r["facility_id"], r["extracted_at"])
        rank = (r["loaded_at"], r["source_run_id"].encode(), r["raw_object_uri"].encode(),
                *[_nk(r[c]) for c in ("facility_type", "facility_name", "address", "google_map_url", "fid")])
        if k not in fv or rank > fv[k][0]:
            fv[k] = (rank, r)
    per_fac = defaultdict(list)
    for (f, _), (_, r) in fv.items():
        per_fac[f].append(r)
    expected = set()
    for f, vs in per_fac.items():
        vs.sort(key=lambda r: r["extracted_at"])
        for p, c in zip(vs, vs[1:]):
            old, new = (p["facility_name"], p["address"], p["google_map_url"]), (c["facility_name"], c["address"], c["google_map_url"])
            if old != new:
                expected.add((f, c["extracted_at"], old[0], new[0], old[1], new[1], old[2], new[2]))
    assert {tuple(r) for r in reports.facility_attribute_history(spark, tables).collect()} == expected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_coverage_and_profiles_match_python(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    fact = [r.asDict() for r in marts.fact_reviews(spark, tables).collect()]
    per_fac = defaultdict(list)
    for r in fact:
        per_fac[r["facility_id"]].append(r)
    seed = [r.asDict() for r in seeds.seed_rows(spark, tables).collect()]
    expected = {}
    for s in seed:
        ids = {v.strip(WHITE_SPACE) for v in (s["facility_id"], s["id"], s["gid"], s["fid"]) if v is not None} - {""}
        rows = [r for i in ids for r in per_fac.get(i, [])]
        dates = [r["review_date"] for r in rows if r["review_date"] is not None]
        expected[s["row_index"]] = (len(rows) > 0, len(rows), max(dates) if dates else None)
    got = {r.row_index: tuple(r)[1:] for r in seeds.seed_coverage(spark, tables).collect()}
    assert got == expected

    legacy = [r.asDict() for r in audits.legacy_reviews(spark, tables).collect()]
    prof = {(r.side, r.key_spec): (r.row_count, r.distinct_key_count) for r in audits.legacy_key_profile(spark, tables).collect()}
    for side, rows in (("legacy", legacy), ("mart", fact)):
        assert prof[(side, "review_id")] == (len(rows), len({r["review_id"] for r in rows} - {None}))
        assert prof[(side, "review_id,facility_id")] == (len(rows), len({(r["review_id"], r["facility_id"]) for r in rows}))
