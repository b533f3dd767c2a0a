"""Refresh targets: recency cutoff, URL fallbacks, contiguous ranking."""

import json
import os

import pytest

from reviewlake.sources import sinks
import datetime as dt

from pyspark.sql import functions as F

from reviewlake.operators import targets as T
from reviewlake.operators.ordinals import first_k_with_ordinal, with_ordinal

from helpers import ts

FACT_DDL = ("review_id string, facility_id string, rating bigint, review_text string, "
            "review_date date, extracted_at timestamp, loaded_at timestamp")


def test_recent_reviews_cutoff_inclusive(spark):
    as_of = dt.date(2026, 12, 31)
    rows = [
        ("on_cutoff", "f", 5, "t", dt.date(2026, 12, 21), ts(1, month=1), ts(1, month=1)),
        ("before", "f", 5, "t", dt.date(2026, 12, 20), ts(30), ts(30)),
        ("nodate_recent", "f", 5, "t", None, dt.datetime(2026, 12, 21, 0, 0, tzinfo=dt.timezone.utc), ts(22)),
        ("nodate_old", "f", 5, "t", None, dt.datetime(2026, 12, 20, 23, 59, tzinfo=dt.timezone.utc), ts(22)),
        ("future", "f", 5, "t", dt.date(2027, 3, 1), ts(1), ts(1)),
    ]
    fact = spark.createDataFrame(rows, FACT_DDL)
    got = {r.review_id for r in T.recent_reviews(fact, as_of, 10).collect()}
    assert got == {"on_cutoff", "nodate_recent", "future"}


def test_target_url_fallbacks_and_index(spark):
    activity = spark.createDataFrame([
        ("dim_url", ts(5), 1, None), ("review_url", ts(5), 3, "https://r"), ("http://id", ts(9), 1, None),
        ("none", ts(9), 9, None), ("empty_dim", ts(1), 1, "https://e"),
    ], "facility_id string, latest_review_extracted_at timestamp, recent_review_count bigint, review_url string")
    dim = spark.createDataFrame([("dim_url", "https://d"), ("empty_dim", ""), ("http://id", None)],
                                "facility_id string, google_map_url string")
    resolved = T.resolve_target_urls(activity, dim)
    ranked = T.rank_targets(resolved).orderBy("index").collect()
    assert [(r["index"], r.facility_id, r.url) for r in ranked] == [
        (1, "http://id", "http://id"),
        (2, "review_url", "https://r"),
        (3, "dim_url", "https://d"),
        (4, "empty_dim", "https://e"),
    ]
    top = T.rank_targets(resolved, 2).orderBy("index").collect()
    assert [r.facility_id for r in top] == ["http://id", "review_url"]


def test_ordinal_is_exact_across_partitions(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7919 % 5000).alias("k"))
    got = with_ordinal(df, [F.col("k").desc()], "n", partitions=6).collect()
    assert sorted((r.n, r.k) for r in got) == [(i + 1, 4999 - i) for i in range(5000)]
    top = first_k_with_ordinal(df, [F.col("k").asc()], 5, "n").collect()
    assert sorted((r.n, r.k) for r in top) == [(i + 1, i) for i in range(5)]


def test_latest_review_urls_prefers_newest_then_greatest(spark):
    parsed = spark.createDataFrame([
        ("f", ts(1), '{"input": {"url": "https://old"}}'),
        ("f", ts(2), '{"input": {"url": ""}, "url": "https://b"}'),
        ("f", ts(2), '{"url": "https://a"}'),
        ("g", ts(3), '{"input": {"url": 5}}'),
    ], "facility_id string, extracted_at timestamp, raw_review_json string")
    got = {r.facility_id: r.url for r in T.latest_review_urls(parsed).collect()}
    assert got == {"f": "https://b"}


def test_activity_with_urls_follows_the_latest_version_of_each_review(spark):
    new, old = dt.date(2026, 12, 30), dt.date(2020, 1, 1)
    parsed = spark.createDataFrame([
        # The newest version moves the review out of the window; its older URL still counts for the facility.
        ("moved", "r1", 5, "a", new, ts(1), ts(1), "https://moved"),
        ("moved", "r1", 5, "a", old, ts(2), ts(2), None),
        ("moved", "r2", 1, None, new, ts(1), ts(1), None),
        # Equal times: the greater rating wins, and with it the old date.
        ("tied", "r3", 4, "b", new, ts(3), ts(3), "https://a"),
        ("tied", "r3", 5, "b", old, ts(3), ts(3), "https://b"),
        ("plain", "r4", None, None, new, ts(4), ts(4), None),
        ("plain", "r4", None, None, new, ts(4), ts(4), None),
        ("plain", "r5", None, None, new, ts(5), ts(4), None),
    ], "facility_id string, review_id string, rating bigint, review_text string, review_date date, "
       "extracted_at timestamp, loaded_at timestamp, url string")
    got = T.activity_with_urls(parsed, dt.date(2026, 12, 31), 10)
    assert sorted((r.facility_id, r.latest_review_extracted_at.day, r.recent_review_count, r.review_url)
                  for r in got.collect()) == [("moved", 1, 1, "https://moved"), ("plain", 5, 2, None)]


@pytest.mark.parametrize("n", [0, 1, 99, 256, 257, 3000])
def test_matrix_document_has_one_form_at_any_length(spark, scratch_dir, n):
    rows = [(i, f"clinic {i}", f'u"{i}') for i in range(n, 0, -1)]
    df = spark.createDataFrame(rows, "index bigint, facility_id string, url string")
    out = os.path.join(scratch_dir, "matrix")
    assert sinks.write_matrix_document(df, out) == n
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert json.loads(text) == {"include": [{"index": i, "facility_id": f, "url": u} for i, f, u in reversed(rows)]}
