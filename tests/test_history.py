"""Change history and tie reports compared with brute-force versions."""

import random

from reviewlake.operators import history

from helpers import plain_set, ts

PARSED_DDL = (
    "facility_id string, review_id string, rating bigint, review_text string, review_date date, "
    "extracted_at timestamp, loaded_at timestamp"
)


def _rows(seed=7, n=400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        key = rng.choice(["a", "b", "c", "hot", "hot", "hot"])
        ex = ts(rng.randint(1, 6))
        lo = ts(rng.randint(7, 9))
        rows.append(("f", key, rng.choice([None, 1, 2]), rng.choice([None, "x", "y"]), None, ex, lo))
    return rows


def _version_key(r):
    lo, rating, text = r[6], r[2], r[3]
    return (lo, (rating is not None, rating or 0), (text is not None, (text or "").encode()))


def test_change_log_matches_brute_force(spark):
    rows = _rows()
    versions = {}
    for r in rows:
        k = (r[0], r[1], r[5])
        if k not in versions or _version_key(r) > _version_key(versions[k]):
            versions[k] = r
    expected = set()
    for key in {(r[0], r[1]) for r in rows}:
        seq = sorted((v for k, v in versions.items() if (k[0], k[1]) == key), key=lambda v: v[5])
        for prev, cur in zip(seq, seq[1:]):
            if prev[2] != cur[2] or prev[3] != cur[3]:
                expected.add((key[0], key[1], cur[5], prev[2], cur[2], prev[3], cur[3]))
    df = spark.createDataFrame(rows, PARSED_DDL)
    got = {tuple(r) for r in history.review_change_log(df).collect()}
    assert got == plain_set(expected)


def test_dedupe_ties_matches_brute_force(spark):
    rows = _rows(seed=11)
    expected = set()
    for key in {(r[0], r[1]) for r in rows}:
        mine = [r for r in rows if (r[0], r[1]) == key]
        top = max((r[5], r[6]) for r in mine)
        tied = [r for r in mine if (r[5], r[6]) == top]
        versions = {(r[2], r[3], r[4]) for r in tied}
        if len(versions) > 1:
            expected.add((key[0], key[1], len(tied), len(versions)))
    got = {tuple(r) for r in history.dedupe_ties(spark.createDataFrame(rows, PARSED_DDL)).collect()}
    assert got == expected
