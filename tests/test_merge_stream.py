"""Upserts equal a rebuild, are idempotent, and streaming survives a restart."""

import os

from pyspark.sql import functions as F

from reviewlake.operators import marts, merge, staging
from reviewlake.sources import sinks
from reviewlake.streaming import marts as SM

from helpers import raw_df, raw_row, ts


def _raw(spark):
    rows = []
    for day in range(1, 9):
        items = [
            {"review_id": f"r{k}", "place_id": f"p{k % 3}", "rating": (k + day) % 5 + 1,
             "text": f"v{day % 3}", "review_date": f"2026-0{1 + (day + k) % 3}-0{1 + k % 2}"}
            for k in range(6)
        ]
        if day == 4:
            items.append({"review_id": "moves", "place_id": "p0", "review_date": "2026-05-05"})
        if day == 6:
            items.append({"review_id": "moves", "place_id": "p0"})
        # Day 7 is loaded late: an old extraction arriving after newer ones.
        extracted = ts(day) if day != 7 else ts(2, 5)
        rows.append(raw_row({"data": items}, uri=f"gs://b/{day}", extracted=extracted, loaded=ts(day, 12)))
    return raw_df(spark, rows)


def test_upsert_equals_rebuild_and_is_idempotent(spark, scratch_dir):
    raw = _raw(spark)
    before, after = merge.split_by_load_time(raw, ts(5))
    path = os.path.join(scratch_dir, "fact_reviews")
    sinks.replace_table(marts.dedupe_reviews(staging.parse_reviews(before)), path, ["review_date"])
    merge.merge_fact_reviews(spark, path, staging.parse_reviews(after))
    stored = merge.read_stored(spark, path, merge.FACT_REVIEWS_STORED)
    rebuilt = marts.dedupe_reviews(staging.parse_reviews(raw))
    cols = rebuilt.columns
    assert stored.select(*cols).exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(stored.select(*cols)).count() == 0
    assert merge.merge_fact_reviews(spark, path, staging.parse_reviews(after)) == 0


def test_dim_upsert_equals_rebuild(spark, scratch_dir):
    rows = [raw_row({"data": [{"place_id": "p", "name": f"n{d}", "address": None if d == 6 else "a"},
                              {"place_id": f"q{d % 2}", "title": "t"}]},
                    kind="facilities", uri=f"gs://b/f{d}", extracted=ts(d), loaded=ts(10 - d))
            for d in range(1, 8)]
    raw = raw_df(spark, rows)
    before, after = merge.split_by_load_time(raw, ts(6))
    path = os.path.join(scratch_dir, "dim")
    sinks.replace_table(merge.dim_with_winners(staging.facility_observations(before)), path)
    merge.merge_dim_facilities(spark, path, staging.facility_observations(after))
    merge.merge_dim_facilities(spark, path, staging.facility_observations(after))
    stored = merge.read_stored(spark, path, merge.DIM_STORED)
    rebuilt = marts.build_dim_facilities(staging.facility_observations(raw))
    assert stored.select(*rebuilt.columns).exceptAll(rebuilt).count() == 0
    assert rebuilt.exceptAll(stored.select(*rebuilt.columns)).count() == 0


def test_stream_restart_gives_batch_result(spark, scratch_dir):
    raw = _raw(spark)
    source = os.path.join(scratch_dir, "source")
    ckpt = os.path.join(scratch_dir, "ckpt")
    table = os.path.join(scratch_dir, "fact")
    loads = sorted({r.loaded_at for r in raw.select("loaded_at").collect()})
    for i, batch in enumerate([loads[:3], loads[3:5], loads[5:]]):
        raw.filter(F.col("loaded_at").isin(batch)).coalesce(1).write.parquet(os.path.join(source, f"b{i}"))
        q = SM.start_fact_review_stream(SM.read_raw_stream(spark, os.path.join(source, "*")), table, ckpt)
        q.awaitTermination()
        q.stop()
    stored = merge.read_stored(spark, table, merge.FACT_REVIEWS_STORED)
    rebuilt = marts.dedupe_reviews(staging.parse_reviews(raw))
    assert stored.select(*rebuilt.columns).exceptAll(rebuilt).count() == 0
    assert rebuilt.exceptAll(stored.select(*rebuilt.columns)).count() == 0


def test_small_batches_are_merged_together(spark, scratch_dir, monkeypatch):
    """The mart is not rewritten for each micro-batch, and what waits is neither lost nor doubled."""
    raw = _raw(spark)
    source, table, ckpt = (os.path.join(scratch_dir, x) for x in ("source", "fact", "ckpt"))
    rewrites, apply = [], merge._apply_rewrite
    monkeypatch.setattr(merge, "_apply_rewrite", lambda *args: (rewrites.append(1), apply(*args)))
    for day in range(1, 9):
        raw.filter(F.col("loaded_at") == F.lit(ts(day, 12))).coalesce(1).write.parquet(os.path.join(source, f"b{day}"))
    q = SM.start_fact_review_stream(SM.read_raw_stream(spark, os.path.join(source, "*")), table, ckpt)
    q.awaitTermination()
    assert 1 <= len(rewrites) <= 4
    rebuilt = marts.dedupe_reviews(staging.parse_reviews(raw))
    columns = rebuilt.columns
    expected = sorted(map(str, rebuilt.collect()))
    assert sorted(map(str, merge.read_stored(spark, table, merge.FACT_REVIEWS_STORED).select(*columns).collect())) == expected
    merge.merge_waiting(spark, table, merge.FACT_REVIEWS_STORED)
    plain = spark.read.schema(merge.FACT_REVIEWS_STORED).parquet(table)
    assert sorted(map(str, plain.select(*columns).collect())) == expected
    assert merge.merge_waiting(spark, table, merge.FACT_REVIEWS_STORED) == 0


def test_file_ingest_stream_over_a_real_drop_folder(spark, scratch_dir):
    import datetime as dt
    import json as _json

    from reviewlake.operators import ingest
    from reviewlake.plans.ingest import read_file_listing
    from reviewlake.streaming import ingest as SI

    drop = os.path.join(scratch_dir, "drop", "incoming")
    loaded_at = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)

    def put(kind, run, name, payload):
        folder = os.path.join(drop, kind, run)
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(payload)

    put("reviews", "run 1", "a.json", _json.dumps({"data": [{"review_id": "r"}]}).encode())
    put("reviews", "run 1", "b.txt", b"x")
    put("facilities", "run-2", "c.csv", b"facility_id,name\nf,N\n")
    pattern = os.path.join(drop, "*", "*", "*")
    out, ckpt, zone = (os.path.join(scratch_dir, x) for x in ("out", "ckpt", "zone"))
    q = SI.start_file_ingest_stream(SI.read_file_stream(spark, pattern), zone, out, ckpt, "bkt", loaded_at)
    q.awaitTermination()
    q.stop()
    put("serp_relevance", "run-2", "d.json", b'{"request": {"url": "u"}, "response": []}')
    put("review", "run-2", "e.json", b"{}")
    q = SI.start_file_ingest_stream(SI.read_file_stream(spark, pattern), zone, out, ckpt, "bkt", loaded_at)
    q.awaitTermination()
    q.stop()
    streamed = SI.read_loaded(spark, out)
    batch = ingest.raw_rows_from_catalog(ingest.catalog_objects(read_file_listing(spark, os.path.dirname(drop))), "bkt", loaded_at)
    assert streamed.count() == 3
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert {r.reason for r in SI.read_rejected(spark, out).collect()} == {"unsupported_suffix", "unknown_kind"}
    assert len([f for _, _, fs in os.walk(zone) for f in fs if f.endswith(".manifest.json")]) == 3
