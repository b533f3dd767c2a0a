"""Payload flattening: item explode, id resolution, field rules."""

import datetime as dt
import hashlib
import json

from reviewlake.operators import staging

from helpers import raw_df, raw_row


def _items(spark, payloads, kind="reviews"):
    rows = [raw_row(p, kind=kind, uri=f"gs://b/o{i}.json") for i, p in enumerate(payloads)]
    return raw_df(spark, rows)


def test_item_shapes_and_positions(spark):
    # Made-up payloads for the test, some deliberately malformed.
    raw = _items(spark, [
        {"snapshot_id": "s", "data": [{"review_id": "a", "place_id": "p"}, None, "bare"]},
        [{"review_id": "b", "place_id": "p"}],
        {"data": [], "x": 1},
        {"reviews": [{"review_id": "c"}]},
        "review_id,facility_id\nr1,f1\n",
        None,
        '{"data": [{"review_id": "d"}]',          # truncated JSON
        '{"data": [{"review_id": "e"}]} trailing',  # one value plus junk
        "\ufeff" + json.dumps({"data": [{"review_id": "f", "fid": "x"}]}),
    ])
    got = staging.review_items(raw).select("raw_object_uri", "position", "review_id", "is_object").collect()
    by_uri = {}
    for r in got:
        by_uri.setdefault(r.raw_object_uri, []).append((r.position, r.review_id, r.is_object))
    assert sorted(by_uri) == ["gs://b/o0.json", "gs://b/o1.json", "gs://b/o8.json"]
    first = sorted(by_uri["gs://b/o0.json"])
    assert [p for p, _, _ in first] == [1, 2, 3]
    assert first[0][1] == "a" and first[0][2] is True
    assert first[1][2] is False and first[2][2] is False
    # Non-object elements get the digest of their JSON text.
    assert first[1][1] == hashlib.sha256(b"null").hexdigest()
    assert first[2][1] == hashlib.sha256(b'"bare"').hexdigest()


def test_review_field_rules(spark):
    items = [
        {"review_id": "", "review_gid": "g", "input": {"fid": "f"}, "rating": 4.5, "review_rating": "3",
         "text": "", "comment": "x", "review_date": "2026-08-03T10:00:00Z", "date": "2026-07-01 09:00"},
        {"id": "i2", "facility_id": "", "url": "u", "rating": "4.0", "review_rating": "５",
         "review": {"t": 1}, "comment": "c", "timestamp": "2026-8-3T01:00:00Z"},
        {"review_id": "r3", "place_id": "p", "rating": 4.0, "review_date": "2026/08/03"},
        {"review_id": "r4", "place_id": "p", "rating": True, "review_date": "2026-02-30",
         "timestamp": "2026-02-28T00:00:00Z"},
        {"review_id": "r5"},
        {"review_id": "r6", "place_id": " ", "rating": "+5", "text": "  spaced \n"},
        {"review_id": "r7", "place_id": "p", "rating": "5\n", "review_date": "2026-08-03\n"},
    ]
    raw = raw_df(spark, [raw_row({"data": items})])
    got = {r.review_id: r for r in staging.parse_reviews(raw).collect()}
    assert set(got) == {"g", "i2", "r3", "r4", "r6", "r7"}
    assert got["g"].facility_id == "f" and got["g"].rating == 3
    assert got["g"].review_text == "" and got["g"].review_date == dt.date(2026, 7, 1)
    assert got["i2"].facility_id == "u" and got["i2"].rating is None
    assert got["i2"].review_text == "c" and got["i2"].review_date is None
    assert got["r3"].rating == 4 and got["r3"].review_date is None
    assert got["r4"].rating is None and got["r4"].review_date == dt.date(2026, 2, 28)
    assert got["r6"].facility_id == " " and got["r6"].rating == 5
    assert got["r7"].rating is None and got["r7"].review_date is None
    assert got["r6"].review_text == "  spaced \n"
    assert json.loads(got["r3"].raw_review_json)["place_id"] == "p"


def test_digest_is_key_sorted_compact_json(spark):
    item = {"z": 1, "a": {"y": "日本", "b": [1, 2]}, "place_id": "p"}
    raw = raw_df(spark, [raw_row({"data": [item]}), raw_row([item], uri="gs://b/o2.json")])
    ids = {r.review_id for r in staging.parse_reviews(raw).collect()}
    expected = json.dumps(item, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    assert ids == {hashlib.sha256(expected.encode("utf-8")).hexdigest()}


def test_duplicate_keys_take_last_value(spark):
    raw = raw_df(spark, [raw_row('{"data": [{"review_id": "a", "review_id": "b", "place_id": "p"}]}')])
    assert [r.review_id for r in staging.parse_reviews(raw).collect()] == ["b"]


def test_serp_paths_positions_and_authors(spark):
    req = {"url": "https://r", "zone": "z1"}
    payloads = [
        {"request": {**req, "facility_id": "F"}, "response": {"reviews": [], "organic": [{"review_id": "x"}]}},
        {"request": req, "response": {"place": {"reviews": [
            {"review_id": "a", "author": {"id": 1}, "user": {"name": "A"}, "snippet": "s"},
            {"review_id": "b", "place_id": "P", "author": "B", "rating": "4.0"}]}}},
        {"request": {"zone": "z2"}, "response": [{"review_id": "c"}, {"review_id": "d", "url": "U"}]},
        {"request": req, "response": {"error": "x"}},
        {"request": req, "response": None},
    ]
    rows = [raw_row(p, kind="serp_relevance", uri=f"gs://b/s{i}.json") for i, p in enumerate(payloads)]
    got = staging.parse_serp_ranks(raw_df(spark, rows)).collect()
    by_id = {r.review_id: r for r in got}
    assert set(by_id) == {"a", "b", "d"}
    assert by_id["a"].rank_source == "response.place.reviews" and by_id["a"].rank_position == 1
    assert by_id["a"].author_name == "A" and by_id["a"].facility_id == "https://r"
    assert by_id["b"].facility_id == "P" and by_id["b"].rating is None and by_id["b"].author_name == "B"
    assert by_id["d"].rank_source == "response" and by_id["d"].rank_position == 2
    assert by_id["d"].facility_id == "U" and by_id["d"].zone_name == "z2"


def test_facility_observations_keep_empty_strings(spark):
    items = [
        {"place_id": "p", "name": "N", "facility_name": "", "maps_url": "m", "url": "", "category": "c"},
        {"title": "T"},
        "bare",
    ]
    obs = staging.facility_observations(raw_df(spark, [raw_row({"data": items}, kind="facilities")])).collect()
    by_id = {r.facility_id: r for r in obs}
    assert by_id["p"].facility_name == "" and by_id["p"].google_map_url == ""
    assert by_id["p"].facility_type == "c" and by_id["p"].fid == "p"
    assert len(by_id) == 3
