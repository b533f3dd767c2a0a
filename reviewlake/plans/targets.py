"""Refresh-target jobs: which facilities to scrape again, and where."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.fields import DEFAULT_DAYS_BACK
from reviewlake.operators import staging
from reviewlake.operators import targets as T
from reviewlake.plans import marts as M
from reviewlake.plans.warehouse import fresh_warehouse
from reviewlake.session import materialize
from reviewlake.sources import sinks
from reviewlake.sources.tables import read_raw

# Reporting date used when a job is run without one: the end of the scrape window.
DEFAULT_AS_OF = dt.date(2026, 12, 31)
# Number of targets one scrape run takes.
DEFAULT_TARGET_BATCH = 100


def recent_fact_reviews(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
    days_back: int = DEFAULT_DAYS_BACK,
) -> DataFrame:
    """Current reviews that count as recent for refresh planning."""
    return T.recent_reviews(M.fact_reviews(spark, tables_dir), as_of, days_back)


def recent_facility_activity(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
    days_back: int = DEFAULT_DAYS_BACK,
) -> DataFrame:
    """Latest extraction time and recent review count per facility."""
    return T.facility_activity(recent_fact_reviews(spark, tables_dir, as_of, days_back))


def review_scrape_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest map URL per facility recorded by review scrapes."""
    return T.latest_review_urls(M.reviews_parsed(spark, tables_dir))


def target_urls(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
    days_back: int = DEFAULT_DAYS_BACK,
) -> DataFrame:
    """Recently active facilities with the URL to scrape."""
    url = T.scrape_url_of(F.col("item")).alias("url")
    parsed = staging.parse_reviews(read_raw(spark, tables_dir, "raw_reviews"), [url])
    activity = T.activity_with_urls(parsed, as_of, days_back)
    return T.resolve_target_urls(activity, M.dim_facilities(spark, tables_dir))


def refresh_targets(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
    days_back: int = DEFAULT_DAYS_BACK, row_limit: int | None = None,
) -> DataFrame:
    """Ranked (index, facility_id, url) list of facilities to scrape again."""
    return T.rank_targets(target_urls(spark, tables_dir, as_of, days_back), row_limit)


def refresh_target_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 refresh targets: the batch one scrape run takes."""
    return refresh_targets(spark, tables_dir, row_limit=DEFAULT_TARGET_BATCH)


def write_refresh_targets(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of: dt.date = DEFAULT_AS_OF,
    days_back: int = DEFAULT_DAYS_BACK, row_limit: int | None = None,
) -> int:
    """Build the target list and write it as one matrix document, whatever its length."""
    ranked = materialize(refresh_targets(spark, tables_dir, as_of, days_back, row_limit))
    return sinks.write_matrix_document(ranked, out_dir)


def write_request_matrix(ranked: DataFrame, out_dir: str, most: int = T.MATRIX_ENTRIES) -> DataFrame:
    """Write ranked targets as JSON documents ``matrix-000001.json`` and so on, each fit for one job matrix.

    Fails before anything is written if a document would hold too many entries, as
    with targets whose numbers repeat. Returns the documents.
    """
    documents = materialize(T.matrix_documents(ranked, most))
    if not documents.filter(F.col("entry_count") > most).isEmpty():
        raise ValueError(f"a matrix document would hold over {most} entries")
    name = F.format_string("matrix-%06d.json", "matrix_number")
    sinks.write_files(documents.select(name.alias("name"), F.encode("document", "UTF-8").alias("content")), out_dir).count()
    return documents


def refresh_target_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All refresh targets as documents for the CI scraper."""
    return write_request_matrix(refresh_targets(spark, tables_dir), fresh_warehouse(spark, "matrix"))
