"""Load-quality reports on built rows, and the rating model on a learnable signal."""

from pyspark.sql import functions as F

from reviewlake.operators import quality

from helpers import raw_df, raw_row, ts


def test_quarantine_reasons(spark):
    # Made-up raw loads for the test, some deliberately broken.
    rows = [
        raw_row(None, uri="gs://b/null"),
        raw_row("review_id,facility_id\nr1,f1\n", uri="gs://b/csv"),
        raw_row('{"data": [1]} x', uri="gs://b/junk"),
        raw_row({"reviews": [{"review_id": "r"}]}, uri="gs://b/envelope"),
        raw_row({"data": []}, uri="gs://b/empty"),
        raw_row({"data": [{"review_id": "r"}]}, uri="gs://b/ok"),
        raw_row({"request": {"url": "u"}, "response": {"reviews": [], "organic": [1]}}, kind="serp_relevance", uri="gs://s/empty"),
        raw_row({"request": {"url": "u"}, "response": {"error": "x"}}, kind="serp_relevance", uri="gs://s/none"),
        raw_row({"request": {"url": "u"}, "response": [{"review_id": "a"}]}, kind="serp_relevance", uri="gs://s/ok"),
    ]
    raw = raw_df(spark, rows)
    tagged = quality.tagged_raw_union({
        "raw_reviews": raw.filter(F.col("dataset_kind") == "reviews"),
        "raw_facilities": raw.limit(0),
        "raw_serp_responses": raw.filter(F.col("dataset_kind") == "serp_relevance"),
    })
    got = {r.raw_object_uri: r.reason for r in quality.payload_quarantine(tagged).collect()}
    assert got == {
        "gs://b/null": "null_payload", "gs://b/csv": "invalid_json", "gs://b/junk": "invalid_json",
        "gs://b/envelope": "no_item_array", "gs://b/empty": "empty_array",
        "gs://s/empty": "empty_array", "gs://s/none": "no_item_array",
    }


def test_zone_quality_counts_each_response_once(spark):
    ok = {"request": {"url": "https://r", "zone": "a"}, "response": {"reviews": [{"review_id": "x"}, {"review_id": "y"}]}}
    no_facility = {"request": {"zone": "a"}, "response": {"results": [{"review_id": "z"}, {"review_id": "w", "url": "U"}]}}
    rows = [
        raw_row(ok, kind="serp_relevance", uri="gs://s/1", loaded=ts(2)),
        raw_row(ok, kind="serp_relevance", uri="gs://s/1", loaded=ts(2)),   # exact double insert
        raw_row(ok, kind="serp_relevance", uri="gs://s/1", loaded=ts(3)),   # a replay is a new response
        raw_row(no_facility, kind="serp_relevance", uri="gs://s/2"),
        raw_row("not json", kind="serp_relevance", uri="gs://s/3"),
    ]
    got = {r.zone_name: (r.responses, r.responses_with_rows, r.staged_rows, r.avg_rows_per_response)
           for r in quality.zone_response_quality(raw_df(spark, rows)).collect()}
    assert got == {"a": (3, 3, 5, 5 / 3), None: (1, 0, 0, 0.0)}


def test_run_load_report(spark):
    rows = [
        raw_row({"data": [{"review_id": "a", "place_id": "p"}, {"review_id": "b"}, "bare"]}, run="r1", uri="gs://b/1"),
        raw_row({"data": [{"review_id": "a", "place_id": "p"}]}, run="r1", uri="gs://b/1", loaded=ts(9)),
        raw_row(None, run="r1", uri="gs://b/2"),
        raw_row({"data": []}, run="r2", uri="gs://b/3"),
    ]
    got = {r.source_run_id: tuple(r)[1:] for r in quality.run_load_report(raw_df(spark, rows)).collect()}
    assert got == {"r1": (3, 2, 1, 4, 2, 2, 1), "r2": (1, 1, 0, 0, 0, 0, 0)}


def test_rating_model_learns_a_real_signal(spark):
    from reviewlake.operators import rating_model as RM

    # Made-up review texts whose wording carries the rating.
    words = {1: "最悪でした awful rude", 2: "不満 slow dirty", 3: "普通 okay average", 4: "良い good clean", 5: "最高 excellent kind"}
    rows = []
    for i in range(600):
        rating = i % 5 + 1
        rows.append((f"r{i}", f"f{i % 7}", rating, f"{words[rating]} visit {i % 13}", None, None, None))
    fact = spark.createDataFrame(rows, "review_id string, facility_id string, rating bigint, review_text string, "
                                       "review_date date, extracted_at timestamp, loaded_at timestamp")
    labelled = RM.labelled_reviews(fact).cache()
    preds = RM.predict_ratings(RM.train_rating_model(labelled), labelled)
    held = preds.filter(F.col("split") == "held_out")
    accuracy = held.agg(F.avg((F.col("rating") == F.col("predicted_rating")).cast("double"))).collect()[0][0]
    assert held.count() > 50 and accuracy > 0.9


def test_length_quantiles_match_brute_force(spark):
    import random

    from reviewlake.operators import analytics

    rng = random.Random(3)
    facts, dims = [], [("hot", "A"), ("f1", "A"), ("f2", None), ("f3", "B")]
    for i in range(3000):
        fid = "hot" if i % 3 else rng.choice(["f1", "f2", "f3", "orphan"])
        text = None if i % 97 == 0 else "字" * rng.randint(1, 60) + ("😀" if i % 5 == 0 else "")
        facts.append((f"r{i}", fid, None, text, None, None, None))
    fact = spark.createDataFrame(facts, "review_id string, facility_id string, rating bigint, review_text string, "
                                        "review_date date, extracted_at timestamp, loaded_at timestamp")
    dim = spark.createDataFrame(dims, "facility_id string, facility_type string")
    got = {r.facility_type: r for r in analytics.approx_review_length_quantiles(fact, dim).collect()}
    types = dict(dims)
    groups = {}
    for _, fid, _, text, *_ in facts:
        if text is not None:
            groups.setdefault(types.get(fid), []).append(len(text))
    assert set(got) == set(groups)
    for t, values in groups.items():
        values.sort()
        assert got[t].review_count == len(values)
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            below = sum(x < v for x in values) / len(values)
            upto = sum(x <= v for x in values) / len(values)
            assert below <= q + 0.01 and upto >= q - 0.01


def test_quarantine_table_written_apart(spark, data_dir, scratch_dir):
    import os

    from reviewlake.plans import reports

    tables = os.path.join(data_dir, "odd")
    path = os.path.join(scratch_dir, "payload_quarantine")
    written = reports.quarantine_payloads(spark, tables, path)
    stored = spark.read.parquet(path)
    expected = reports.payload_quarantine(spark, tables)
    assert written == stored.count() == expected.count()
    assert stored.select(*expected.columns).exceptAll(expected).count() == 0


def test_refresh_counts_equal_written_rows(spark, data_dir):
    import os

    from reviewlake.plans import marts, warehouse

    tables = os.path.join(data_dir, "odd")
    counts = {r.table_name: r.row_count for r in warehouse.refresh_marts(spark, tables).collect()}
    assert counts["fact_reviews"] == marts.fact_reviews(spark, tables).count()
    assert counts["raw_reviews_parsed"] == marts.reviews_parsed(spark, tables).count()
    assert counts["dim_facilities"] == marts.dim_facilities(spark, tables).count()
    assert counts["fact_review_relevance_ranks"] == marts.relevance_ranks(spark, tables).count()
    assert counts["raw_serp_relevance_parsed"] == marts.serp_parsed(spark, tables).count()
