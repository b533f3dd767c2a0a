"""Reviews per real clinic against plain Python, on made-up rows and sample tables."""

import os
from collections import defaultdict

import pytest

from helpers import WHITE_SPACE, plain, ts
from reviewlake.operators.aliases import unify_reviews

FACT = ("review_id string, facility_id string, rating bigint, review_text string, review_date date, "
        "extracted_at timestamp, loaded_at timestamp")


def brute(parsed, groups):
    """From all staging rows, each compared with all others of its clinic and review."""
    found = defaultdict(list)
    for r in parsed:
        found[groups.get(r["facility_id"].strip(WHITE_SPACE), r["facility_id"]), r["review_id"]].append(r)

    def order(r):
        values = [r[c] for c in ("extracted_at", "loaded_at", "rating", "review_text", "review_date", "facility_id")]
        return [(v is not None, v.encode() if isinstance(v, str) else v or 0) if v is not None else (False,) for v in values]

    result = set()
    for (clinic, review), rows in found.items():
        best = max(rows, key=order)
        result.add((clinic, review, best["facility_id"], best["rating"], best["review_text"], best["review_date"],
                    best["extracted_at"], best["loaded_at"], len({r["facility_id"] for r in rows})))
    return result


def test_aliases_of_a_clinic_meet(spark):
    rows = [("r1", "place", 3, "old", None, ts(1), ts(1)), ("r1", " 0xa:0xb　", 4, "new", None, ts(2), ts(2)),
            ("r1", "elsewhere", 5, None, None, ts(3), ts(3)), ("r2", "0xa:0xb", None, "", None, ts(1), ts(1)),
            ("r2", "place", None, "", None, ts(1), ts(1))]
    groups = spark.createDataFrame([("place", "0xa:0xb", 2), ("0xa:0xb", "0xa:0xb", 2)], "identifier string, group_id string, group_size int")
    found = {tuple(r) for r in unify_reviews(spark.createDataFrame(rows, FACT), groups).collect()}
    assert found == {plain(x) for x in [
        ("0xa:0xb", "r1", " 0xa:0xb　", 4, "new", None, ts(2), ts(2), 2),
        ("elsewhere", "r1", "elsewhere", 5, None, None, ts(3), ts(3), 1),
        ("0xa:0xb", "r2", "place", None, "", None, ts(1), ts(1), 2)]}
