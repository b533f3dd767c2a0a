"""First load, daily load and compaction of a warehouse, also when a job stops on the way."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import as_set, raw_df, raw_row, ts
from reviewlake.operators import ingest, marts, staging
from reviewlake.operators.changes import table_changes
from reviewlake.plans import loads as L
from reviewlake.plans import marts as M
from reviewlake.plans import warehouse as W
from reviewlake.sources import versions as V
from reviewlake.sources.tables import RAW_COLUMNS, read_table


def small_history(spark):
    items = {"data": [{"review_id": "r1", "place_id": "p", "rating": 4, "review_date": "2026-11-05"},
                      {"review_id": "r2", "place_id": "p"}]}
    names = [{"place_id": "p", "name": "old"}]
    rows = [raw_row(items), raw_row(items, loaded=ts(9)), raw_row(items, loaded=ts(9)), raw_row(None), raw_row(None),
            raw_row(names, "facilities"), raw_row({"request": {"url": "u"}, "response": [{"id": "r1", "place_id": "p"}]}, "serp_relevance")]
    table = F.create_map(*[F.lit(x) for pair in ingest.RAW_TABLE_BY_KIND.items() for x in pair])[F.col("dataset_kind")]
    return raw_df(spark, rows).select(table.alias("raw_table"), *RAW_COLUMNS)


def test_bootstrap_twice_changes_nothing(spark, scratch_dir):
    assert len(W.ensure_tables(spark, scratch_dir)) == 6
    assert all(W.read_stored_table(spark, scratch_dir, t).count() == 0 for t in W.TABLE_SCHEMAS)
    found = as_set(L.bootstrap_warehouse(spark, small_history(spark), scratch_dir))
    day = dt.date(2026, 12, 1)
    assert found == {
        ("raw_reviews", day, 5), ("raw_facilities", day, 1), ("raw_serp_responses", day, 1), ("dim_facilities", None, 1),
        ("fact_reviews", dt.date(2026, 11, 5), 1), ("fact_reviews", None, 1), ("fact_review_relevance_ranks", None, 1)}
    assert W.ensure_tables(spark, scratch_dir) == []
    assert as_set(W.partition_rows(spark, scratch_dir)) == found
    assert os.path.isdir(os.path.join(scratch_dir, "raw_reviews", "extracted_date=2026-12-01"))


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_compaction_keeps_every_mart(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    kept = L.compacted_raw_rows(spark, tables)
    groups = {}
    for row in L._tagged(spark, tables).collect():
        text = row.raw_payload.removeprefix("﻿") if row.raw_payload is not None else None
        order = tuple((v is not None, v.encode() if isinstance(v, str) else v or 0)
                      for v in (row.loaded_at, row.payload_sha256, row.raw_payload))
        key = (row.raw_table, row.source_run_id, row.raw_object_uri, row.source_system, row.extracted_at, row.dataset_kind, text)
        groups[key] = max(groups.get(key, (order, row)), (order, row), key=lambda x: x[0])
    assert sorted(map(repr, kept.collect())) == sorted(repr(row) for _, row in groups.values())
    raw = kept.select(*RAW_COLUMNS)
    assert as_set(marts.dedupe_reviews(staging.parse_reviews(raw))) == as_set(M.fact_reviews(spark, tables))
    assert as_set(marts.build_dim_facilities(staging.facility_observations(raw))) == as_set(M.dim_facilities(spark, tables))
    assert as_set(marts.dedupe_ranks(staging.parse_serp_ranks(raw))) == as_set(M.relevance_ranks(spark, tables))


def test_a_stopped_compaction_loses_no_row(spark, scratch_dir, monkeypatch):
    L.replace_raw_history(spark, small_history(spark), scratch_dir)
    rows = {t: df.count() for t, df in L.raw_history(spark, scratch_dir).items()}

    def stop(*_):
        raise RuntimeError("stopped")

    for step in ((L.W, "ensure_tables"), (L.I, "append_raw_rows"), (L.V, "publish_version")):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
            patch.setattr(*step, stop)
            L.compact_raw_history(spark, scratch_dir)
        assert {t: df.count() for t, df in L.raw_history(spark, scratch_dir).items()} == rows
    assert L.compact_raw_history(spark, scratch_dir).count() == 4
    assert L.raw_history(spark, scratch_dir)["raw_reviews"].count() == 2


def test_a_second_load_of_the_same_files_changes_nothing(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.001")
    L.replace_raw_history(spark, L._tagged(spark, tables), scratch_dir)
    files = read_table(spark, tables, "incoming_files")
    first = {r.table_name: r for r in L.load_day(spark, files, scratch_dir).collect()}
    assert sum(r.added_rows for r in first.values()) > 0
    assert first["fact_reviews"].rows_before == M.fact_reviews(spark, tables).count()
    assert all(r.rows_after == r.rows_before + r.added_rows for r in first.values())
    rejected = ingest.validate_files(files).filter("not accepted").count()
    assert spark.read.parquet(os.path.join(scratch_dir, "rejected")).count() == rejected
    again = L.load_day(spark, files, scratch_dir, loaded_at=dt.datetime(2027, 1, 3, tzinfo=dt.timezone.utc)).collect()
    assert {(r.table_name, r.rows_before, r.added_rows, r.changed_rows) for r in again} == {
        (name, r.rows_after, 0, 0) for name, r in first.items()}


def test_changes_of_keyed_rows(spark):
    before = spark.createDataFrame([(1, "a", 1), (2, None, 1), (3, "c", 1), (4, "gone", 1)], "k int, v string, t int")
    after = spark.createDataFrame([(1, "a", 2), (2, None, 1), (3, None, 1), (5, "", 1)], "k int, v string, t int")
    assert tuple(table_changes(before, after, ["k"], ("t",)).first()) == (4, 4, 1, 1)


def test_versions_count_once_published(spark, scratch_dir):
    assert V.current_version(spark, scratch_dir) is None
    made = [V.new_version(scratch_dir) for _ in range(11)]
    for folder in made:
        V.publish_version(spark, folder)
        assert V.current_version(spark, scratch_dir) == folder
