"""Readers for the stored tables and the column layouts of the raw zone and marts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reviewlake.session import configure

RAW_COLUMNS = [
    "source_run_id", "raw_object_uri", "raw_payload", "source_system",
    "extracted_at", "loaded_at", "payload_sha256", "dataset_kind",
]

RAW_SCHEMA = (
    "source_run_id string not null, raw_object_uri string not null, raw_payload string, "
    "source_system string not null, extracted_at timestamp not null, "
    "loaded_at timestamp not null, payload_sha256 string, dataset_kind string not null"
)

REVIEWS_PARSED_COLUMNS = [
    "source_run_id", "raw_object_uri", "payload_sha256", "review_id", "facility_id",
    "rating", "review_text", "review_date", "extracted_at", "loaded_at", "raw_review_json",
]

SERP_PARSED_COLUMNS = [
    "facility_id", "review_id", "rank_position", "rank_source", "review_text",
    "author_name", "rating", "request_url", "zone_name", "extracted_at", "loaded_at",
    "source_run_id", "raw_object_uri", "payload_sha256", "raw_rank_json",
]

FACT_REVIEW_COLUMNS = [
    "review_id", "facility_id", "rating", "review_text", "review_date",
    "extracted_at", "loaded_at",
]

DIM_FACILITY_COLUMNS = [
    "facility_id", "facility_type", "facility_name", "address", "google_map_url",
    "fid", "first_seen_at", "updated_at",
]

FACT_RANK_COLUMNS = [
    "facility_id", "review_id", "rank_position", "rank_source", "review_text",
    "author_name", "rating", "extracted_at", "loaded_at",
]

# DDL of the tables the warehouse holds, for creating them empty.
TABLE_SCHEMAS = {
    "raw_reviews": RAW_SCHEMA,
    "raw_facilities": RAW_SCHEMA,
    "raw_serp_responses": RAW_SCHEMA,
    "dim_facilities": (
        "facility_id string not null, facility_type string, facility_name string, "
        "address string, google_map_url string, fid string, first_seen_at timestamp, "
        "updated_at timestamp"
    ),
    "fact_reviews": (
        "review_id string not null, facility_id string not null, rating bigint, "
        "review_text string, review_date date, extracted_at timestamp, loaded_at timestamp"
    ),
    "fact_review_relevance_ranks": (
        "facility_id string not null, review_id string, rank_position bigint not null, "
        "rank_source string not null, review_text string, author_name string, "
        "rating bigint, extracted_at timestamp, loaded_at timestamp"
    ),
}

# Date column that partitions a stored table, and the timestamp it is taken from if it isn't a column itself.
TABLE_PARTITIONS = {
    "raw_reviews": ("extracted_date", "extracted_at"),
    "raw_facilities": ("extracted_date", "extracted_at"),
    "raw_serp_responses": ("extracted_date", "extracted_at"),
    "fact_reviews": ("review_date", None),
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<name>.parquet`` (file or folder) in a folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables."""
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str, raw_table: str) -> DataFrame:
    """Read one of the three raw tables with its fixed columns."""
    return read_table(spark, tables_dir, raw_table).select(*RAW_COLUMNS)
