"""Seed lists: hand-written clinics and the requests that must come of them."""

import os

import pytest
from pyspark.sql import functions as F

from reviewlake.operators import seeds as S
from reviewlake.sources.tables import read_table


# Clinics, links and identifiers in this file are made up for the tests.
def _list(spark, **columns):
    names = list(columns)
    rows = [(n, *cells) for n, cells in enumerate(zip(*columns.values(), strict=True), 1)]
    return spark.createDataFrame(rows, "row_index long, " + ", ".join(f"`{n}` string" for n in names))


def _rows(df, order="row_index"):
    return [tuple(r) for r in df.orderBy(order).collect()]


def test_only_flagged_clinics_with_a_link_are_requested(spark):
    seed = _list(spark, place_id=["kita", "minami", None, "nishi", "higashi"],
                 google_map=["https://map.test/kita", "https://map.test/minami", " https://map.test/none ", "", None],
                 web=["○", None, "1", "1", "1"])
    # An empty link falls through to the next known name, which is the flag column itself.
    assert _rows(S.build_review_requests(seed, "reviews_sequential", 7)) == [
        (1, "https://map.test/kita", 7, "kita", None), (3, "https://map.test/none", 7, None, None),
        (4, "1", 7, "nishi", None), (5, "1", 7, "higashi", None)]


def test_fid_stands_in_for_a_missing_link_in_fid_mode_only(spark):
    seed = _list(spark, gid=["g-77", "g-78", "g-79"], facility_fid=["0xfeed:0xbee", "", None], note=["", " 0xCAFE:0xD0 ", "see 0x1:0x2"])
    link = "https://www.google.com/reviews?fid={}&sort=qualityScore&hl=ja&brd_json=1"
    assert _rows(S.build_review_requests(seed, "reviews", skip_column="")) == [
        (1, link.format("0xfeed:0xbee"), 10, "g-77", "0xfeed:0xbee"), (2, link.format("0xCAFE:0xD0"), 10, "g-78", "0xCAFE:0xD0")]
    assert S.build_review_requests(seed, "reviews_sequential", skip_column="").count() == 0


@pytest.mark.parametrize(("address", "query", "encoded"), [
    ("港区", "眼科", "%E6%B8%AF%E5%8C%BA+%E7%9C%BC%E7%A7%91"), ("1-2 (B) & C", "", "1-2+%28B%29+%26+C"), ("~x*", "q+r", "~x%2A+q%2Br")])
def test_search_text_is_encoded(spark, address, query, encoded):
    found = S.build_facility_searches(_list(spark, address=[address]), query, skip_column="")
    assert _rows(found) == [(1, f"https://www.google.com/maps/search/{encoded}/?hl=ja&gl=jp&brd_json=1")]


def test_sliced_search_requests_keep_row_numbers(spark):
    seed = _list(spark, google_map=[f"https://map.test/{c}" for c in "abcdefgh"], web=list("yyyyyy y"))
    found = S.build_serp_requests(seed, start_row=5, row_limit=3)
    assert [(r["index"], r.url[-1]) for r in found.orderBy("index").collect()] == [(5, "e"), (6, "f")]


def test_readiness_by_mode(spark):
    def check(seed, mode, **options):
        return S.validate_seed_list(seed, mode, **options).collect()[0]

    linked = _list(spark, url=["https://map.test/a", "https://map.test/b", ""], web=["x", "", "　"])
    found = check(linked, "reviews")
    assert (found.total_rows, found.selected_rows, found.item_count, found.ok, found.error) == (3, 3, 1, True, None)
    assert check(linked, "reviews", start_row=4).error == "empty_range"
    assert check(linked.drop("web"), "reviews").error == "missing_skip_column"
    by_fid = _list(spark, FID=["0xaa:0xbb"])
    assert check(by_fid, "reviews", skip_column="").ok
    for mode in ("reviews_sequential", "reviews_recent_relevance"):
        assert check(by_fid, mode, skip_column="").error == "missing_required_column"
    assert check(_list(spark, colour=["red"]), "reviews", skip_column="").error == "missing_required_column"


def test_names_flags_and_repeats(spark):
    seed = _list(spark, GoogleMap=["　 ", None], google_map_url=["https://map.test/1", "https://map.test/2"],
                 Web=["x", "x"], memo=["at 0x9:0x8", "0X9:0x8 "], id=["31", " 31"])
    # A cell of white space is a value, and comes out empty; a null cell lets the next name speak.
    assert [(r.url, r.facility_id) for r in S.resolve_seed_columns(seed).orderBy("row_index").collect()] == [
        ("", "31"), ("https://map.test/2", "31")]
    assert {r.row_index: r.fid for r in S.detect_seed_fids(seed).collect()} == {1: None, 2: "0X9:0x8"}
    assert S.filter_seed_rows(seed).count() == 0
    assert [(r.clinic_key, r.row_count, r.row_indexes) for r in S.seed_duplicates(seed).collect()] == [("31", 2, [1, 2])]


def test_batches_cover_the_list(spark):
    seed = _list(spark, url=["https://map.test"] * 23, web=["x" if n % 4 else None for n in range(23)])
    found = S.plan_seed_batches(seed, 10).orderBy("batch").collect()
    assert [tuple(r) for r in found] == [(1, 1, 10, 10, 7), (2, 11, 20, 10, 8), (3, 21, 23, 3, 2)]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_requests_on_sample_lists(spark, data_dir, size):
    seed = read_table(spark, os.path.join(data_dir, size), "seed_rows")
    flagged = S.filter_seed_rows(seed).select("row_index")
    plain, by_fid = S.build_review_requests(seed, "reviews_sequential"), S.build_review_requests(seed, "reviews")
    assert plain.count() > 0 and plain.select("row_index").exceptAll(flagged).count() == 0
    # Looking up FIDs adds requests and changes none.
    assert plain.exceptAll(by_fid).count() == 0
    added = by_fid.exceptAll(plain)
    assert added.filter(~F.col("url").contains(F.col("fid")) | F.col("fid").isNull()).count() == 0
    assert S.build_facility_searches(seed).select("row_index").exceptAll(flagged).count() == 0
    batches = S.plan_seed_batches(seed).agg(F.sum("selected_rows"), F.sum("item_count")).collect()[0]
    assert tuple(batches) == (seed.count(), plain.count())


def test_a_late_slice_is_not_numbered_in_one_task(spark):
    found = S.slice_seed(_list(spark, id=[str(n) for n in range(1, 41)]), start_row=31, row_limit=5)
    assert [r.row_index for r in found.orderBy("row_index").collect()] == [31, 32, 33, 34, 35]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "TakeOrdered" not in plan and "SinglePartition" not in plan
