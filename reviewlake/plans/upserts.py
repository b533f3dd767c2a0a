"""Incremental jobs: merge later loads into stored marts instead of rebuilding."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import marts, merge, staging
from reviewlake.plans.warehouse import fresh_warehouse, read_mart
from reviewlake.sources import sinks
from reviewlake.sources.tables import read_raw

# Load time splitting the history into the initial build and the merged batch.
DEFAULT_SPLIT_AT = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def upsert_fact_reviews(
    spark: SparkSession, tables_dir: str, split_at: dt.datetime = DEFAULT_SPLIT_AT
) -> DataFrame:
    """Build fact_reviews from loads before ``split_at``, then merge the later loads."""
    before, after = merge.split_by_load_time(read_raw(spark, tables_dir, "raw_reviews"), split_at)
    path = os.path.join(fresh_warehouse(spark, "upsert"), "fact_reviews")
    sinks.replace_table(marts.dedupe_reviews(staging.parse_reviews(before)), path, ["review_date"],
                        ["facility_id", "review_id"])
    merge.merge_fact_reviews(spark, path, staging.parse_reviews(after))
    return read_mart(spark, os.path.dirname(path), "fact_reviews")


def upsert_dim_facilities(
    spark: SparkSession, tables_dir: str, split_at: dt.datetime = DEFAULT_SPLIT_AT
) -> DataFrame:
    """Build dim_facilities from loads before ``split_at``, then merge the later loads."""
    before, after = merge.split_by_load_time(read_raw(spark, tables_dir, "raw_facilities"), split_at)
    path = os.path.join(fresh_warehouse(spark, "upsert"), "dim_facilities")
    sinks.replace_table(merge.dim_with_winners(staging.facility_observations(before)), path)
    merge.merge_dim_facilities(spark, path, staging.facility_observations(after))
    return read_mart(spark, os.path.dirname(path), "dim_facilities")
