"""The review staging table against a plain-Python reading of the same rules."""

import datetime as dt
import hashlib
import json
import os
import re

import pytest

from reviewlake.operators import staging
from reviewlake.sources.tables import read_raw

UTC = dt.timezone.utc


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(v)
    return None


def _get(item, path):
    cur = item
    for part in path.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return None
        cur = cur[part]
    return cur


def _first_non_empty(item, fields):
    for f in fields:
        t = _text(_get(item, f))
        if t:
            return t
    return None


def _first_present(item, fields):
    for f in fields:
        t = _text(_get(item, f))
        if t is not None:
            return t
    return None


def _normalized(v):
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, dict):
        return {k: _normalized(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_normalized(x) for x in v]
    return v


def _digest(item):
    text = json.dumps(_normalized(item), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def _date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    y, m, d = (int(x) for x in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _rows(raw_rows):
    out = []
    for r in raw_rows:
        if r.dataset_kind != "reviews" or r.raw_payload is None:
            continue
        text = r.raw_payload[1:] if r.raw_payload.startswith("\ufeff") else r.raw_payload
        try:
            doc = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            continue
        items = doc.get("data") if isinstance(doc, dict) and isinstance(doc.get("data"), list) else (
            doc if isinstance(doc, list) else [])
        for item in items:
            fid = _first_non_empty(item, ["facility_id", "place_id", "fid", "gid", "input.facility_id",
                                          "input.place_id", "input.fid", "input.gid", "input.url", "url"])
            if fid is None:
                continue
            rid = _first_non_empty(item, ["review_id", "review_gid", "id"]) or _digest(item)
            rating = None
            for f in ("rating", "review_rating"):
                t = _text(_get(item, f))
                if t is not None and re.fullmatch(r"[+-]?[0-9]+", t):
                    rating = int(t)
                    break
            date = _date(_text(_get(item, "review_date")))
            for f in ("timestamp", "date"):
                t = _text(_get(item, f))
                date = date or _date(t[:10] if t is not None else None)
            out.append((r.source_run_id, r.raw_object_uri, r.payload_sha256, rid, fid, rating,
                        _first_present(item, ["text", "review_text", "review", "comment"]), date,
                        r.extracted_at, r.loaded_at))
    return out


def _plain_ts(v):
    return v.astimezone(UTC).replace(tzinfo=None) if v.tzinfo else v


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_review_staging_matches_python_rules(spark, data_dir, sf):
    raw = read_raw(spark, os.path.join(data_dir, sf), "raw_reviews")
    expected = sorted(((*t[:8], _plain_ts(t[8]), _plain_ts(t[9])) for t in _rows(raw.collect())), key=repr)
    got = sorted((tuple(r)[:10] for r in staging.parse_reviews(raw).collect()), key=repr)
    assert len(got) == len(expected)
    mismatched = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatched, mismatched[:3]


def _parse(payload):
    if payload is None:
        return None, False
    text = payload[1:] if payload.startswith("\ufeff") else payload
    try:
        return json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c))), True
    except ValueError:
        return None, False


SERP_PATHS = ["response.reviews", "response.place.reviews", "response.organic", "response.results",
              "response.data", "response"]


def _serp_rows(raw_rows):
    out = []
    for r in raw_rows:
        if r.dataset_kind != "serp_relevance":
            continue
        doc, ok = _parse(r.raw_payload)
        if not ok:
            continue
        source, items = "response", []
        for p in SERP_PATHS:
            v = _get(doc, p)
            if isinstance(v, list):
                source, items = p, v
                break
        for pos, item in enumerate(items, start=1):
            fid = None
            for f in ["facility_id", "place_id", "fid", "gid", "request.facility_id", "url", "request.url"]:
                t = _text(_get(doc if f.startswith("request.") else item, f))
                if t:
                    fid = t
                    break
            if fid is None:
                continue
            rid = _first_non_empty(item, ["review_id", "review_gid", "id"]) or _digest(item)
            rating = None
            for f in ("rating", "review_rating"):
                t = _text(_get(item, f))
                if t is not None and re.fullmatch(r"[+-]?[0-9]+", t):
                    rating = int(t)
                    break
            out.append((fid, rid, pos, source,
                        _first_present(item, ["text", "review_text", "review", "snippet", "description"]),
                        _first_present(item, ["author_name", "author", "user.name", "name"]), rating,
                        _text(_get(doc, "request.url")), _text(_get(doc, "request.zone")),
                        _plain_ts(r.extracted_at), _plain_ts(r.loaded_at)))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_serp_staging_matches_python_rules(spark, data_dir, sf):
    raw = read_raw(spark, os.path.join(data_dir, sf), "raw_serp_responses")
    expected = sorted(_serp_rows(raw.collect()), key=repr)
    got = sorted((tuple(r)[:11] for r in staging.parse_serp_ranks(raw).collect()), key=repr)
    assert len(got) == len(expected)
    mismatched = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatched, mismatched[:3]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_dim_matches_python_rules(spark, data_dir, sf):
    from reviewlake.operators import marts

    raw = read_raw(spark, os.path.join(data_dir, sf), "raw_facilities")
    best = {}
    for r in raw.collect():
        if r.dataset_kind != "facilities":
            continue
        doc, ok = _parse(r.raw_payload)
        if not ok:
            continue
        items = doc.get("data") if isinstance(doc, dict) and isinstance(doc.get("data"), list) else (
            doc if isinstance(doc, list) else [])
        for item in items:
            fid = _first_non_empty(item, ["facility_id", "place_id", "fid", "gid", "url"]) or _digest(item)
            attrs = tuple(_first_present(item, fs) for fs in (
                ["facility_type", "category", "type"], ["facility_name", "name", "title"],
                ["address", "full_address"], ["google_map_url", "url", "maps_url"], ["fid", "place_id", "gid"]))
            ex, lo = _plain_ts(r.extracted_at), _plain_ts(r.loaded_at)
            key = (ex, lo, r.source_run_id.encode(), r.raw_object_uri.encode(),
                   *[(a is not None, (a or "").encode()) for a in attrs])
            cur = best.get(fid)
            if cur is None:
                best[fid] = [key, attrs, ex, lo]
            else:
                if key > cur[0]:
                    cur[0], cur[1] = key, attrs
                cur[2], cur[3] = min(cur[2], ex), max(cur[3], lo)
    from reviewlake.operators import staging as st

    got = {r.facility_id: (tuple(r)[1:6], r.first_seen_at, r.updated_at)
           for r in marts.build_dim_facilities(st.facility_observations(raw)).collect()}
    assert got == {k: (v[1], v[2], v[3]) for k, v in best.items()}
