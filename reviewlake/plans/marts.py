"""Staging and mart jobs over a folder of raw tables.

Each function takes a session and the folder holding the raw tables and
returns the lazily planned DataFrame of one staging table or mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import marts, staging
from reviewlake.sources.tables import read_raw


def review_item_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of every review payload with its position and resolved ids."""
    items = staging.review_items(read_raw(spark, tables_dir, "raw_reviews"))
    return items.select(
        "raw_object_uri", "loaded_at", "position", "review_id", "id_source",
        "facility_id", "is_object",
    )


def reviews_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review staging table: one row per review item per raw load."""
    return staging.parse_reviews(read_raw(spark, tables_dir, "raw_reviews"))


def fact_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_reviews: the latest version of every review per facility."""
    return marts.dedupe_reviews(reviews_parsed(spark, tables_dir))


def facility_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized facility observations, one per facility payload element."""
    return staging.facility_observations(read_raw(spark, tables_dir, "raw_facilities"))


def dim_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dim_facilities: type 1 facility dimension."""
    return marts.build_dim_facilities(facility_observations(spark, tables_dir))


def serp_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SERP staging table: one row per ranked item per response load."""
    return staging.parse_serp_ranks(read_raw(spark, tables_dir, "raw_serp_responses"))


def relevance_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_review_relevance_ranks: latest rank per review, facility and source."""
    return marts.dedupe_ranks(serp_parsed(spark, tables_dir))


def top_relevance_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relevance ranks within the default rank limit of 10."""
    return marts.limit_ranks(relevance_ranks(spark, tables_dir))
