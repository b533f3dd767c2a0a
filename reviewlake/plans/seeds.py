"""Seed-list jobs: request lists, checks, batches and coverage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import seed_files as SF
from reviewlake.operators import seeds as S
from reviewlake.plans import marts as M
from reviewlake.plans.warehouse import fresh_warehouse
from reviewlake.session import materialize
from reviewlake.sources.sinks import write_files
from reviewlake.sources.tables import read_table

# The partial run a resumed scrape takes: rows 11 to 510 of the list.
RESUME_START_ROW = 11
RESUME_ROW_LIMIT = 500


def seed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seed_rows")


def review_request_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.build_review_requests(seed_rows(spark, tables_dir), "reviews_sequential")


def fid_review_request_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.build_review_requests(seed_rows(spark, tables_dir), "reviews")


def facility_search_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.build_facility_searches(seed_rows(spark, tables_dir))


def serp_request_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.build_serp_requests(seed_rows(spark, tables_dir))


def seed_list_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.validate_seed_list(seed_rows(spark, tables_dir), "reviews")


def seed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.plan_seed_batches(seed_rows(spark, tables_dir))


def resumed_seed_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.slice_seed(seed_rows(spark, tables_dir), RESUME_START_ROW, RESUME_ROW_LIMIT)


def flagged_seed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.filter_seed_rows(seed_rows(spark, tables_dir))


def resolved_seed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.resolve_seed_columns(seed_rows(spark, tables_dir))


def seed_fids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.detect_seed_fids(seed_rows(spark, tables_dir))


def duplicate_seed_clinics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.seed_duplicates(seed_rows(spark, tables_dir))


def seed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.seed_scrape_coverage(seed_rows(spark, tables_dir), M.fact_reviews(spark, tables_dir))


def write_request_list(requests: DataFrame, out_dir: str) -> None:
    """Write scrape requests as UTF-8 JSON lines, absent optional fields left out."""
    from reviewlake.sources.sinks import write_json_lines

    write_json_lines(requests, out_dir)


def write_file_requests(files: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Turn seed files into request files for one scrape run.

    Each seed file's requests go to a folder ``requests/seed_file=<name>`` of
    ``out_dir`` as UTF-8 JSON lines without null fields, and the files that give none,
    with the reason, to ``unused_files``. Returns both, requests first.
    """
    requests = materialize(SF.seed_file_requests(files))
    # File names repeat across folders, so a part of the path's digest tells them apart.
    name = F.concat_ws("-", F.substring_index("path", "/", -1), F.substring(F.sha2("path", 256), 1, 12))
    items = requests.select(name.alias("seed_file"), "url", "days_limit", "facility_id", "fid", "row_number")
    items.repartition("seed_file").sortWithinPartitions("seed_file", "row_number").drop("row_number").write.partitionBy(
        "seed_file").option("ignoreNullFields", "true").json(os.path.join(out_dir, "requests"))
    SF.files_without_requests(files, requests).write.json(os.path.join(out_dir, "unused_files"))
    return requests, files.sparkSession.read.schema("path string, reason string").json(os.path.join(out_dir, "unused_files"))


def seed_file_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review requests of all seed files in the drop folder, written for one run."""
    files = read_table(spark, tables_dir, "seed_files")
    return write_file_requests(files, fresh_warehouse(spark, "requests"))[0]


def write_request_batches(requests: DataFrame, out_dir: str) -> DataFrame:
    """Write the requests of each ``batch`` to a JSON file of its own, in their order; returns the paths written."""
    # A batch is bounded by its number of seed rows, so its requests fit in one document.
    documents = requests.groupBy("batch").agg(F.to_json(F.sort_array(F.collect_list(
        F.struct("index", "url", "facility_id")))).alias("text"))
    name = F.format_string("batch-%06d.json", "batch")
    return materialize(write_files(documents.select(name.alias("name"), F.encode("text", "UTF-8").alias("content")), out_dir))


def serp_request_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relevance-rank requests of the whole seed list, cut into batches with a file each."""
    requests = materialize(S.with_batch(serp_request_list(spark, tables_dir)))
    write_request_batches(requests, fresh_warehouse(spark, "serp-batches"))
    return requests
