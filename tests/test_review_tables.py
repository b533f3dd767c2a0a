"""Coverage, the wide dashboard table and daily change sets, against plain Python on sample tables."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import raw_df, raw_row, ts
from reviewlake.operators import staging
from reviewlake.operators.analytics import review_coverage
from reviewlake.operators.changes import daily_review_changes
from reviewlake.plans import loads, marts, reports

SAMPLES = pytest.mark.parametrize("sf", ["sf0.01", "odd"])
VALUES = ("rating", "review_text", "review_date")


def order(r):
    return [(v is not None, v.encode() if isinstance(v, str) else v) if v is not None else (False,)
            for v in (r[c] for c in ("extracted_at", "loaded_at", *VALUES))]


@SAMPLES
def test_change_sets_rebuild_the_review_table(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    versions = defaultdict(list)
    for r in marts.reviews_parsed(spark, tables).select(
            "facility_id", "review_id", "extracted_at", "loaded_at", *VALUES).collect():
        versions[r.facility_id, r.review_id].append(r)
    expected = set()
    for key, rows in versions.items():
        before = None
        for day in sorted({r.loaded_at.date() for r in rows}):
            best = max((r for r in rows if r.loaded_at.date() <= day), key=order)
            after = tuple(best[c] for c in VALUES)
            if after != before:
                expected.add((day, *key, "update" if before else "insert", *after))
            before = after
    changes = loads.published_review_changes(spark, tables).collect()
    assert {tuple(r) for r in changes} == expected and len(changes) == len(expected)
    copy = {}
    for r in sorted(changes, key=lambda r: r.load_date):
        copy[r.facility_id, r.review_id] = tuple(r)[4:]
    assert copy == {(r.facility_id, r.review_id): tuple(r[c] for c in VALUES) for r in marts.fact_reviews(spark, tables).collect()}


def test_late_loads_and_returning_values_change_nothing(spark):
    columns = "facility_id string, review_id string, extracted_at timestamp, loaded_at timestamp, rating bigint, review_text string, review_date date"
    rows = [("f", "r", ts(3), ts(3), 5, "a", None), ("f", "r", ts(1), ts(4), 1, "old", None),
            ("f", "r", ts(5), ts(5, 1), 4, "b", None), ("f", "r", ts(6), ts(5, 2), 5, "a", None), ("f", "r", ts(7), ts(8), None, "a", None)]
    found = daily_review_changes(spark.createDataFrame(rows, columns)).collect()
    assert sorted((r.load_date.day, r.operation, r.rating) for r in found) == [(3, "insert", 5), (8, "update", None)]


@SAMPLES
def test_wide_table(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    fact = {(r.facility_id, r.review_id): r for r in marts.fact_reviews(spark, tables).collect()}
    dim = {r.facility_id: r for r in marts.dim_facilities(spark, tables).collect()}
    ranks = {}
    for r in marts.relevance_ranks(spark, tables).collect():
        place = (-r.extracted_at.timestamp(), r.rank_position, r.rank_source.encode())
        ranks[r.facility_id, r.review_id] = min(ranks.get((r.facility_id, r.review_id), (place, r)), (place, r), key=lambda x: x[0])
    expected = {}
    for key in fact.keys() | ranks.keys():
        review, facility, best = fact.get(key), dim.get(key[0]), ranks.get(key, (None, None))[1]
        values = (review or best)
        expected[key] = (
            *((facility.facility_name, facility.facility_type, facility.address) if facility else (None,) * 3),
            values.rating, values.review_text, review.review_date if review else None, review is not None,
            *((best.rank_position, best.rank_source, best.author_name, best.extracted_at) if best else (None,) * 4))
    found = reports.ranked_review_table(spark, tables).collect()
    assert {(r.facility_id, r.review_id): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)


@SAMPLES
def test_coverage(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    stored = defaultdict(int)
    for r in marts.fact_reviews(spark, tables).collect():
        stored[r.facility_id] += 1
    found = reports.facility_review_coverage(spark, tables).collect()
    assert len({r.facility_id for r in found}) == len(found)
    assert {r.facility_id for r in found} <= {r.facility_id for r in marts.dim_facilities(spark, tables).collect()}
    for r in found:
        assert r.stored_reviews == stored[r.facility_id]
        assert r.coverage == (r.stored_reviews / r.listed_reviews if r.listed_reviews >= 1 else None)


def test_latest_listed_count_is_used(spark):
    raw = raw_df(spark, [
        raw_row([{"facility_id": "a", "reviews_count": 3}, {"facility_id": "a", "reviews_count": "7"}, {"facility_id": "b"},
                 {"facility_id": "c", "reviews_count": 0}], "facilities", extracted=ts(2)),
        raw_row([{"facility_id": "a", "reviews_count": 9}], "facilities", uri="o2", extracted=ts(1)),
        raw_row([{"facility_id": "a", "reviews_count": "many"}], "facilities", uri="o3", extracted=ts(3))])
    observations = staging.facility_observations(raw, [staging.listed_review_count(F.col("item")).alias("listed_reviews")])
    fact = spark.createDataFrame([("a",), ("a",), ("b",)], "facility_id string")
    assert {tuple(r) for r in review_coverage(observations, fact).collect()} == {("a", 7, 2, 2 / 7), ("c", 0, 0, None)}
