"""Raw-zone plans, loads, replays and consistency against plain-Python readings of the rules."""

import datetime as dt
import hashlib
import json
import os

import pytest

from helpers import WHITE_SPACE
from reviewlake.operators import ingest
from reviewlake.sources.tables import read_table

UTC = dt.timezone.utc
KINDS = {"reviews": "raw_reviews", "facilities": "raw_facilities", "serp_relevance": "raw_serp_responses"}
SUFFIX = ".manifest.json"


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (str, int)):
        return str(v)
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(v)
    return None


def _manifest(content):
    body = content[3:] if content.startswith(b"\xef\xbb\xbf") else content
    try:
        doc = json.loads(body.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return doc if isinstance(doc, dict) else None


def _plan(path, content):
    doc = _manifest(content)
    run = _text(doc.get("source_run_id")) if doc else None
    extracted = None
    if doc and _text(doc.get("extracted_at")):
        try:
            extracted = dt.datetime.fromisoformat(_text(doc["extracted_at"]).replace("Z", "+00:00"))
            extracted = extracted.astimezone(UTC).replace(tzinfo=None) if extracted.tzinfo else extracted
        except ValueError:
            extracted = None
    if doc is None or run is None or extracted is None:
        return (path, run, None if doc is None else (_text(doc.get("dataset_kind")) or "").strip(WHITE_SPACE) or None,
                None, None, None, None, False, "unparsable_manifest")
    kind = _text(doc.get("dataset_kind"))
    kind = kind.strip(WHITE_SPACE) if kind is not None else None
    bucket = (_text(doc.get("bucket")) or "").strip(WHITE_SPACE)
    name = (_text(doc.get("object_name")) or "").strip(WHITE_SPACE)
    uri = (_text(doc.get("gcs_uri")) or None) or (_text(doc.get("raw_object_uri")) or None) or (
        f"gs://{bucket}/{name}" if bucket and name else None) or path[: -len(SUFFIX)]
    accepted = kind in KINDS
    return (path, run, kind, KINDS[kind] if accepted else None, uri, _text(doc.get("sha256")) or "",
            extracted, accepted, None if accepted else "unknown_kind")


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_raw_zone_jobs_match_python_rules(spark, data_dir, sf):
    files = read_table(spark, os.path.join(data_dir, sf), "raw_zone_files")
    listing = {r.path: bytes(r.content) for r in files.collect()}
    plans = {p: _plan(p, c) for p, c in listing.items() if p.endswith(SUFFIX)}

    got = {r.manifest_path: tuple(r) for r in ingest.plan_loads(files).collect()}
    # Unparsable manifests carry no fields beyond the reason.
    strip = lambda t: t if t[-1] != "unparsable_manifest" else (t[0], t[-2], t[-1])
    assert {k: strip(v) for k, v in got.items()} == {k: strip(v) for k, v in plans.items()}

    def payload(content):
        body = content[3:] if content.startswith(b"\xef\xbb\xbf") else content
        return body.decode("utf-8", errors="replace")

    when = dt.datetime(2027, 1, 1, tzinfo=UTC)
    loaded = sorted((r.raw_object_uri, r.raw_table, r.source_run_id, r.payload_sha256, r.raw_payload)
                    for r in ingest.load_from_plans(files, when).collect())
    expected = sorted((p[4], p[3], p[1], p[5], payload(listing[p[4]])) for p in plans.values()
                      if p[7] and p[4] in listing and not p[4].endswith(SUFFIX))
    assert loaded == expected

    replayed = sorted((r.raw_object_uri, r.raw_table, r.payload_sha256)
                      for r in ingest.replay_objects(files, when).collect())
    expected = sorted((o, plans[o + SUFFIX][3], plans[o + SUFFIX][5]) for o in listing
                      if not o.endswith(SUFFIX) and o + SUFFIX in plans and plans[o + SUFFIX][7])
    assert replayed == expected

    paths = {o for o in listing if not o.endswith(SUFFIX)} | {m[: -len(SUFFIX)] for m in listing if m.endswith(SUFFIX)}
    expected = {}
    for o in paths:
        has_o, has_m = o in listing, (o + SUFFIX) in listing
        doc = _manifest(listing[o + SUFFIX]) if has_m else None
        if has_o and doc is not None:
            sha = doc.get("sha256")
            size = _text(doc.get("byte_size"))
            expected[o] = (True, has_m, sha == hashlib.sha256(listing[o]).hexdigest(),
                           size is not None and size.lstrip("-").isdigit() and int(size) == len(listing[o]))
        else:
            expected[o] = (has_o, has_m, None, None)
    got = {r.object_path: tuple(r)[1:] for r in ingest.zone_consistency(files).collect()}
    assert got == expected
