"""Rank history in parts that can be added up.

Counts aren't idempotent, so a history that grows by batches keeps one part for
each batch, named by it. A batch that is processed again replaces its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["facility_id", "review_id", "rank_source"]
PART_SCHEMA = (
    "facility_id string, review_id string, rank_source string, observations bigint, "
    "positions array<bigint>, first_seen_at timestamp, last_seen_at timestamp"
)


def rank_part(serp_parsed: DataFrame) -> DataFrame:
    """Staging rows summed up for each review: observations, distinct positions, first and last time."""
    return serp_parsed.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("observations"), F.collect_set("rank_position").alias("positions"),
        F.min("extracted_at").alias("first_seen_at"), F.max("extracted_at").alias("last_seen_at"))


def merged_parts(parts: DataFrame) -> DataFrame:
    """One part from several. A review has a row in each, so the gathered lists are few and as short as responses."""
    return parts.groupBy(*KEYS).agg(
        F.sum("observations").alias("observations"),
        F.array_distinct(F.flatten(F.collect_list("positions"))).alias("positions"),
        F.min("first_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at"))


def history_of(part: DataFrame) -> DataFrame:
    """The columns of the rank history report."""
    return part.select(
        *KEYS, "observations", F.array_min("positions").alias("best_position"),
        F.array_max("positions").alias("worst_position"), F.size("positions").cast("long").alias("distinct_positions"),
        "first_seen_at", "last_seen_at")
