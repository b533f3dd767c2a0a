"""The command front end over the library's jobs."""

import json
import os

import pytest

from reviewlake.__main__ import main


def test_commands_end_to_end(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.001")
    wh = os.path.join(scratch_dir, "wh")
    counts = main(["refresh-marts", "--tables", tables, "--warehouse", wh])
    assert set(counts) == {"raw_reviews_parsed", "raw_serp_relevance_parsed", "fact_reviews",
                           "dim_facilities", "fact_review_relevance_ranks"}
    out = main(["build-targets", "--tables", tables, "--out", os.path.join(scratch_dir, "targets"),
                "--as-of", "2026-12-31", "--row-limit", "100"])
    assert out["targets"] >= 0
    folders = main(["export", "--warehouse", wh, "--out", os.path.join(scratch_dir, "exports")])
    assert set(folders) == {"dim_facilities", "fact_reviews", "fact_review_relevance_ranks"}

    csv = os.path.join(scratch_dir, "legacy.csv")
    with open(csv, "w", encoding="utf-8") as fh:
        fh.write("rid\nnot-a-review\n")
    report = os.path.join(scratch_dir, "audit.json")
    with pytest.raises(SystemExit):
        main(["audit", "--warehouse", wh, "--table", "fact_reviews", "--legacy-csv", csv,
              "--report", report, "--keys", "review_id", "--legacy-keys", "rid"])
    assert json.load(open(report))["missing_in_mart_sample"] == ["not-a-review"]


def test_seed_commands(spark, scratch_dir):
    seed = os.path.join(scratch_dir, "seed.csv")
    with open(seed, "w", encoding="utf-8") as fh:
        fh.write("web,google_map,gid\n,https://map.test/umi,umi\n○,https://map.test/yama,yama\n○,https://map.test/kawa,\n")
    out = os.path.join(scratch_dir, "requests")
    main(["build-requests", "--seed-csv", seed, "--out", out, "--days-back", "21"])
    lines = [json.loads(line) for f in sorted(os.listdir(out)) if f.startswith("part-")
             for line in open(os.path.join(out, f), encoding="utf-8")]
    assert sorted(lines, key=lambda line: line["url"]) == [
        {"url": "https://map.test/kawa", "days_limit": 21}, {"url": "https://map.test/yama", "days_limit": 21, "facility_id": "yama"}]
    report = main(["validate-seeds", "--seed-csv", seed])
    assert report["ok"] and report["item_count"] == 2 and report["total_rows"] == 3


def test_ingest_command(spark, scratch_dir):
    drop = os.path.join(scratch_dir, "incoming")
    os.makedirs(os.path.join(drop, "reviews", "run 1"))
    os.makedirs(os.path.join(drop, "review", "run 1"))
    with open(os.path.join(drop, "reviews", "run 1", "a.json"), "w", encoding="utf-8") as fh:
        fh.write('{"data": [{"review_id": "r", "place_id": "p"}]}')
    with open(os.path.join(drop, "review", "run 1", "b.json"), "w", encoding="utf-8") as fh:
        fh.write("{}")
    result = main(["ingest", "--drop-folder", drop, "--raw-zone", os.path.join(scratch_dir, "zone"),
                   "--warehouse", os.path.join(scratch_dir, "wh"), "--bucket", "bkt",
                   "--loaded-at", "2027-01-01T00:00:00+00:00"])
    assert result["loaded"] == 1 and result["rejected"] == 1
    assert [r.reason for r in spark.read.json(result["rejects"]).collect()] == ["unknown_kind"]
    raw = spark.read.parquet(os.path.join(scratch_dir, "wh", "raw_reviews"))
    assert [r.source_run_id for r in raw.collect()] == ["run 1"]
