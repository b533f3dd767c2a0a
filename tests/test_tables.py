"""Whole-table runs over the smallest sample and the odd-rows sample."""

import os

import pytest
from pyspark.sql import functions as F

from reviewlake.plans import audits, marts, reports, seeds, targets


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def _unique(df, keys):
    return df.groupBy(*keys).count().filter(F.col("count") > 1).count() == 0


def test_mart_keys_unique(spark, tables):
    assert _unique(marts.fact_reviews(spark, tables), ["facility_id", "review_id"])
    assert _unique(marts.dim_facilities(spark, tables), ["facility_id"])
    assert _unique(marts.relevance_ranks(spark, tables), ["facility_id", "review_id", "rank_source"])


def test_staging_counts_agree_with_load_report(spark, tables):
    report = reports.run_load_report(spark, tables).agg(F.sum("staged_rows"), F.sum("items")).collect()[0]
    assert report[0] == marts.reviews_parsed(spark, tables).count()
    assert report[1] == marts.review_item_rows(spark, tables).count()
    dropped = reports.dropped_review_items(spark, tables).count()
    assert dropped <= report[1] - report[0]


def test_target_indexes_contiguous(spark, tables):
    idx = sorted(r["index"] for r in targets.refresh_targets(spark, tables).collect())
    assert idx == list(range(1, len(idx) + 1))


def test_audit_counts_agree_with_diff(spark, tables):
    report = audits.audit_review_ids(spark, tables).collect()[0]
    diff = audits.legacy_key_diff(spark, tables).groupBy("side").count().collect()
    counts = {r.side: r["count"] for r in diff}
    assert counts.get("legacy_only", 0) == report.missing_in_mart_count
    assert counts.get("mart_only", 0) == report.missing_in_legacy_count


def test_seed_batches_sum(spark, tables):
    total = seeds.seed_batches(spark, tables).agg(F.sum("item_count")).collect()[0][0]
    assert total == seeds.review_request_list(spark, tables).count()


def test_mart_audited_against_its_own_export_has_no_diff(spark, tables, scratch_dir):
    from reviewlake.operators import audit
    from reviewlake.sources import sinks
    from reviewlake.sources.tables import FACT_REVIEW_COLUMNS

    fact = marts.fact_reviews(spark, tables)
    folder = sinks.export_csv(fact, scratch_dir, "fact_reviews")
    exported = sinks.read_csv_export(spark, folder, FACT_REVIEW_COLUMNS)
    for keys in (["review_id"], ["review_id", "facility_id"]):
        report = audit.audit_compatibility(exported, fact, keys).collect()[0]
        assert report.has_diff is False
        assert report.legacy_row_count == report.mart_row_count
