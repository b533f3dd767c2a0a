"""CSV readers and table creation."""

import os

from reviewlake.operators.seeds import batch_start_row, build_review_requests
from reviewlake.plans.warehouse import ensure_tables
from reviewlake.sources.files import read_legacy_csv, read_seed_csv


def test_seed_csv_bom_newlines_and_order(spark, scratch_dir):
    path = os.path.join(scratch_dir, "seed.csv")
    rows = ['facility_id,GoogleMap,web,memo']
    rows += [f'f{i},https://maps.example/{i},yes,"line one\nline, two"' for i in range(1, 40)]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\ufeff" + "\n".join(rows) + "\n")
    seed = read_seed_csv(spark, path)
    assert seed.columns == ["row_index", "facility_id", "GoogleMap", "web", "memo"]
    got = seed.orderBy("row_index").collect()
    assert [r.row_index for r in got] == list(range(1, 40))
    assert [r.facility_id for r in got] == [f"f{i}" for i in range(1, 40)]
    assert got[0].memo == "line one\nline, two"
    assert build_review_requests(seed).count() == 39


def test_legacy_csv_keeps_leading_zeros(spark, scratch_dir):
    path = os.path.join(scratch_dir, "legacy.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("review_id,facility_id,rating\n007,f1,5\n 8 ,f2,\n")
    got = read_legacy_csv(spark, path).collect()
    assert [(r.review_id, r.rating) for r in got] == [("007", "5"), (" 8 ", None)]


def test_batch_start_row_and_tables(spark, scratch_dir):
    assert batch_start_row(1, 500) == 1 and batch_start_row(3, 500) == 1001
    created = ensure_tables(spark, scratch_dir)
    assert set(created) == {"raw_reviews", "raw_facilities", "raw_serp_responses", "dim_facilities",
                            "fact_reviews", "fact_review_relevance_ranks"}
    assert spark.read.schema("review_id string").parquet(os.path.join(scratch_dir, "fact_reviews")).count() == 0
    assert ensure_tables(spark, scratch_dir) == []
