"""Payloads that only look like JSON, ranges of seed lists, and columns that a seed check asks for."""

import pytest
from pyspark.sql import functions as F

from reviewlake.functions.jsonpath import parse_single_json
from reviewlake.functions.text import valid_utf8
from reviewlake.operators import seeds as S

MARK = b"\xef\xbb\xbf"


def test_json_with_anything_around_it_is_refused(spark):
    # Deliberately damaged payloads, made up for the test.
    good = [b'{"a":1}', b' [1, "]"] \n', MARK + b'{"a":1}', b'"x"', b"[]"]
    bad = [b'{"a":1}] junk', b'{"a":1}]', b'{"a":1},2', b'{"a":1} x', MARK * 2 + b'{"a":1}', b"", b" ", b"\xff", None]
    rows = [(bytearray(c) if c is not None else None, c in good) for c in good + bad]
    parsed = parse_single_json(valid_utf8(F.col("content"))).isNotNull().alias("found")
    for row in spark.createDataFrame(rows, "content binary, good boolean").select("good", parsed).collect():
        assert row.found == row.good


def seed(spark, n=9):
    rows = [(i, f"https://maps.example/{i}", "yes") for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "row_index long, google_map_url string, web string")


def test_later_batch_keeps_row_numbers(spark):
    found = S.build_serp_requests(seed(spark), start_row=5, row_limit=3).collect()
    assert sorted((r["index"], r.url) for r in found) == [(i, f"https://maps.example/{i}") for i in (5, 6, 7)]


@pytest.mark.parametrize(("start_row", "row_limit"), [(0, None), (-1, 5), (1, 0), (2, -3)])
def test_ranges_without_rows_are_refused(spark, start_row, row_limit):
    for use in (S.slice_seed, lambda *a: S.build_serp_requests(a[0], start_row=a[1], row_limit=a[2]),
                lambda *a: S.validate_seed_list(a[0], start_row=a[1], row_limit=a[2])):
        with pytest.raises(ValueError, match="at least 1"):
            use(seed(spark), start_row, row_limit)


def test_sequential_modes_need_a_url_column(spark):
    rows = spark.createDataFrame([(1, "0x1a2b:0x3c4d", "yes")], "row_index long, fid string, wanted string")
    errors = {mode: S.validate_seed_list(rows, mode, skip_column="wanted").first().error
              for mode in ("reviews_sequential", "reviews_recent_relevance", "reviews")}
    assert errors["reviews_sequential"] == errors["reviews_recent_relevance"] == "missing_required_column"
    assert errors["reviews"] != "missing_required_column"
