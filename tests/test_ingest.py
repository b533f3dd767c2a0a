"""Drop-folder validation, naming, landing, manifest plans, loads and replays."""

import datetime as dt
import hashlib
import json
import os

import pytest

from pyspark.sql import functions as F

from reviewlake.operators import ingest
from reviewlake.plans.ingest import ingest_files, read_file_listing
from reviewlake.sources import sinks

UTC = dt.timezone.utc
FILE_DDL = "path string, modificationTime timestamp, length bigint, content binary"
WHEN = dt.datetime(2026, 8, 3, 1, 2, 3, tzinfo=UTC)


def _files(spark, entries):
    rows = [(p, WHEN, len(c), bytearray(c)) for p, c in entries]
    return spark.createDataFrame(rows, FILE_DDL)


def _drop(kind, run, name):
    return f"file:/data/incoming/{kind}/{run}/{name}"


# Made-up dropped files for the test; several are deliberately corrupted (cut-off JSON,
# trailing junk, UTF-16 CSV, blank headers).
CASES = [
    (_drop("reviews", "nightly_0412", "a.json"), b'{"reviews": [{"review_id": "r1"}]}', None),
    (_drop("facilities", "second try, Tuesday", "b.CSV"), "\ufefffacility_id,name\nf1,Clinic\n".encode(), None),
    (_drop("serp_relevance", "r", "c.JSON"), b'{"request":{"url":"https://example.com"},"response":{"ok":true}}', None),
    (_drop("review", "r", "d.json"), b"{}", "unknown_kind"),
    (_drop("reviews", "r", "e.txt"), b"{}", "unsupported_suffix"),
    (_drop("reviews", "r", "f.json"), b"", "invalid_json"),
    (_drop("reviews", "r", "g.json"), b'{"a": 1} junk', "invalid_json"),
    (_drop("reviews", "r", "h.json"), b'{"a": ', "invalid_json"),
    (_drop("facilities", "r", "i.csv"), b"\n", "invalid_csv"),
    (_drop("facilities", "r", "j.csv"), b" , \t\nx,y\n", "invalid_csv"),
    (_drop("facilities", "r", "k.csv"), "a,b\n".encode("utf-16"), "invalid_csv"),
    (_drop("reviews", "r", "l.json"), b"\xef\xbb\xbf [1, 2] \n", None),
]
# Made-up values with more than one JSON value, and header lines with and without a filled cell.
MORE_CASES = [
    (_drop("reviews", "r", "m.json"), b"1, 2", "invalid_json"),
    (_drop("reviews", "r", "n.json"), b"1] x", "invalid_json"),
    (_drop("facilities", "r", "o.csv"), b'""""\nx\n', None),
    (_drop("facilities", "r", "p.csv"), b'","\nx\n', None),
    (_drop("facilities", "r", "q.csv"), b'"", " " ,\t," "\nx\n', None),
    (_drop("facilities", "r", "r.csv"), b'"" ," ",\t,"\nx\n', "invalid_csv"),
    (_drop("facilities", "r", "s.csv"), b' "\nx\n', None),
]


def test_validation_reasons(spark):
    got = {r.path: r.reason for r in ingest.validate_files(_files(spark, [(p, c) for p, c, _ in CASES + MORE_CASES])).collect()}
    assert got == {p: reason for p, _, reason in CASES + MORE_CASES}


def test_catalog_names(spark):
    files = _files(spark, [(p, c) for p, c, _ in CASES] + [(_drop("reviews", " -.ラン 7/", "m.json"), b"[]")])
    got = {r.path: r for r in ingest.catalog_objects(files).collect()}
    a = got[CASES[0][0]]
    sha = hashlib.sha256(CASES[0][1]).hexdigest()
    assert a.object_name == f"raw/reviews/2026/08/03/source_run_id=nightly_0412/20260803T010203Z_{sha[:12]}.json"
    assert a.content_type == "application/json" and a.sha256 == sha and a.extracted_at_text == "2026-08-03T01:02:03Z"
    b = got[CASES[1][0]]
    assert "/source_run_id=second-try--Tuesday/" in b.object_name and b.object_name.endswith(".csv")
    assert b.source_run_id == "second try, Tuesday" and b.content_type == "text/csv"
    assert len(got) == 5


def test_land_load_plan_and_replay_round_trip(spark, scratch_dir):
    files = _files(spark, [(p, c) for p, c, _ in CASES])
    zone = os.path.join(scratch_dir, "zone")
    result = ingest_files(files, zone, os.path.join(scratch_dir, "wh"), bucket="bkt")
    loaded = result["loaded"].collect()
    assert len(loaded) == 4 and {r.raw_table for r in loaded} == {"raw_reviews", "raw_facilities", "raw_serp_responses"}
    csv_row = [r for r in loaded if r.raw_table == "raw_facilities"][0]
    assert csv_row.raw_payload == "facility_id,name\nf1,Clinic\n"
    assert result["rejected"].count() == 8
    listing = read_file_listing(spark, zone).withColumn(
        "path", F.regexp_replace("path", "^file:" + zone, "gs://bkt"))
    plans = ingest.plan_loads(listing).collect()
    assert len(plans) == 4 and all(p.accepted for p in plans)
    by_uri = {r.raw_object_uri: r for r in loaded}
    for p in plans:
        assert p.raw_object_uri in by_uri and p.payload_sha256 == by_uri[p.raw_object_uri].payload_sha256
    again = ingest.load_from_plans(listing, dt.datetime(2027, 1, 1, tzinfo=UTC)).collect()
    replay = ingest.replay_objects(listing, dt.datetime(2027, 1, 2, tzinfo=UTC)).collect()
    key = lambda r: (r.raw_object_uri, r.raw_payload, r.payload_sha256, r.source_run_id, r.raw_table)
    assert sorted(map(key, again)) == sorted(map(key, loaded)) == sorted(map(key, replay))
    consistent = ingest.zone_consistency(listing).collect()
    assert all(r.has_object and r.has_manifest and r.sha_matches and r.size_matches for r in consistent)


def test_manifest_plans(spark):
    def manifest(**kw):
        base = {"source_run_id": "run", "dataset_kind": "reviews", "object_name": "raw/x.json",
                "sha256": "h", "extracted_at": "2026-08-03T10:02:03+09:00"}
        base.update(kw)
        return json.dumps({k: v for k, v in base.items() if v is not None}).encode()

    entries = [
        ("gs://b/raw/1.json.manifest.json", manifest(bucket=" bkt ")),
        ("gs://b/raw/2.json.manifest.json", b"\xef\xbb\xbf" + manifest(gcs_uri="gs://g/2", dataset_kind=" facilities ")),
        ("gs://b/raw/3.json.manifest.json", manifest(dataset_kind="serp", sha256=None)),
        ("gs://b/raw/4.json.manifest.json", manifest(source_run_id=None)),
        ("gs://b/raw/5.json.manifest.json", b"[1]"),
        ("gs://b/raw/6.json.manifest.json", manifest(object_name=None)),
    ]
    got = {r.manifest_path.split("/")[-1][0]: r for r in ingest.plan_loads(_files(spark, entries)).collect()}
    assert got["1"].raw_object_uri == "gs://bkt/raw/x.json" and got["1"].raw_table == "raw_reviews"
    assert got["1"].extracted_at == dt.datetime(2026, 8, 3, 1, 2, 3)
    assert got["2"].raw_object_uri == "gs://g/2" and got["2"].raw_table == "raw_facilities"
    assert got["3"].reason == "unknown_kind" and got["3"].payload_sha256 == "" and got["3"].raw_table is None
    assert got["4"].reason == "unparsable_manifest" and got["5"].reason == "unparsable_manifest"
    assert got["6"].raw_object_uri == "gs://b/raw/6.json"


def test_export_paths_and_round_trip(spark, scratch_dir):
    assert sinks.export_destination("spring/eye_clinics.csv") == "exports/spring/eye_clinics"
    assert sinks.export_destination("totals") == "exports/totals"
    for bad in ("../../up.csv", "/abs/olute.csv", "in/../../out"):
        try:
            sinks.export_destination(bad)
            raise AssertionError(bad)
        except ValueError:
            pass
    # Made-up review texts exercising CSV quoting.
    rows = [("r1", "f", 5, 'comma, "quote"\nnewline', None), ("r2", "f", None, "  padded  ", "日本語")]
    df = spark.createDataFrame(rows, "review_id string, facility_id string, rating bigint, review_text string, x string")
    folder = sinks.export_csv(df.repartition(2), scratch_dir, "fact_reviews")
    back = {r.review_id: r for r in sinks.read_csv_export(spark, folder, df.columns).collect()}
    assert back["r1"].review_text == 'comma, "quote"\nnewline' and back["r1"].rating == "5"
    assert back["r2"].review_text == "  padded  " and back["r2"].x == "日本語"
    parts = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert all(open(os.path.join(folder, f), encoding="utf-8").readline().startswith("review_id,") for f in parts)


def _python_reason(path, content):
    import codecs
    import csv
    import json as _json

    rest = path.split("/incoming/", 1)[1].split("/")
    kind = rest[0] if len(rest) > 2 else ""
    name = path.rsplit("/", 1)[1]
    suffix = name.rsplit(".", 1)[1].lower() if "." in name else ""
    if kind not in ("reviews", "facilities", "serp_relevance"):
        return "unknown_kind"
    if suffix not in ("json", "csv"):
        return "unsupported_suffix"
    body = content[3:] if content.startswith(codecs.BOM_UTF8) else content
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_json" if suffix == "json" else "invalid_csv"
    if suffix == "json":
        def strict(token):
            raise ValueError(token)
        try:
            _json.loads(text, parse_constant=strict)
        except ValueError:
            return "invalid_json"
        return None
    lines = text.splitlines()
    if not lines:
        return "invalid_csv"
    header = next(csv.reader(lines[:1]), [])
    return None if any(cell.strip() for cell in header) else "invalid_csv"


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_validation_matches_python_rules_on_drop_folder(spark, data_dir, sf):
    from reviewlake.sources.tables import read_table

    files = read_table(spark, os.path.join(data_dir, sf), "incoming_files")
    got = {r.path: r.reason for r in ingest.validate_files(files).collect()}
    expected = {r.path: _python_reason(r.path, bytes(r.content)) for r in files.select("path", "content").collect()}
    assert got == expected


@pytest.mark.parametrize(("run", "folder"), [
    ("v1.2_x", "v1.2_x"), ("  a/b c ", None), ("a b", "a-b"), ("--.x.--", "x"), ("夜 7", "夜-7"), ("r" * 130, "r" * 120), (" - ", None)])
def test_run_names_in_object_names(spark, run, folder):
    found = ingest.catalog_objects(_files(spark, [(_drop("reviews", run, "n.json"), b"[]")])).collect()
    if "/" in run:
        # The run is the folder under the kind; further folders belong to the file.
        assert "/source_run_id=a/" in found[0].object_name
    else:
        assert [r.object_name.split("/source_run_id=")[1].split("/")[0] for r in found] == ([folder] if folder else [])


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_catalog_covers_the_accepted_files(spark, data_dir, sf):
    from reviewlake.sources.tables import read_table

    files = read_table(spark, os.path.join(data_dir, sf), "incoming_files")
    content = {r.path: bytes(r.content) for r in files.collect()}
    found = ingest.catalog_objects(files).collect()
    assert {r.path for r in found} == {p for p, c in content.items() if _python_reason(p, c) is None}
    for r in found:
        digest = hashlib.sha256(content[r.path]).hexdigest()
        assert r.sha256 == digest and r.byte_size == len(content[r.path])
        stamp = r.extracted_at_text[:19].replace("-", "").replace(":", "")
        assert r.object_name.endswith(f"/{stamp}Z_{digest[:12]}.{r.path.rsplit('.', 1)[1].lower()}")
        assert r.object_name.startswith(f"raw/{r.path.split('/incoming/')[1].split('/')[0]}/{r.extracted_at_text[:10].replace('-', '/')}/")


def test_load_and_replay_jobs_append(spark, data_dir, scratch_dir):
    from reviewlake.plans.ingest import load_raw_zone, replay_raw_zone
    from reviewlake.sources.tables import read_table

    files = read_table(spark, os.path.join(data_dir, "odd"), "raw_zone_files")
    wh = os.path.join(scratch_dir, "wh")
    first = load_raw_zone(files, wh)
    n_loaded = first["loaded"].count()
    again = replay_raw_zone(files, wh)
    n_replayed = again["replayed"].count()
    stored = sum(spark.read.parquet(os.path.join(wh, t)).count()
                 for t in ("raw_reviews", "raw_facilities", "raw_serp_responses") if os.path.exists(os.path.join(wh, t)))
    assert stored == n_loaded + n_replayed
    objects = {r.path for r in files.collect() if not r.path.endswith(".manifest.json")}
    sidecars = {r.path for r in files.collect() if r.path.endswith(".manifest.json")}
    assert {r.object_path for r in again["without_manifest"].collect()} == {o for o in objects if o + ".manifest.json" not in sidecars}
    assert all(r.raw_object_uri not in objects for r in first["missing_objects"].collect())
