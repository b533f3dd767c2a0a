"""Build the star-schema marts from staging rows.

Every "latest version per key" rule is one grouped ``max`` over a struct whose
leading fields are the ordering keys. Struct comparison is field by field with
NULL lowest, which is exactly "greatest first, nulls last"; strings compare by
UTF-8 bytes, i.e. by code point. Because ``max`` is an ordinary aggregate Spark
runs it partially before the shuffle, so a hot key (one clinic or one review
seen in a third of all loads) is reduced to one row per map task before it
moves, and the result does not depend on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.fields import DEFAULT_RANK_LIMIT
from reviewlake.sources.tables import (
    DIM_FACILITY_COLUMNS,
    FACT_RANK_COLUMNS,
    FACT_REVIEW_COLUMNS,
)

# Order of review versions: newest extraction, then newest load, then the
# greatest rating, text and date as tie-breakers.
REVIEW_VERSION_ORDER = ["extracted_at", "loaded_at", "rating", "review_text", "review_date"]

# Order of facility observations: newest extraction, newest load, run id, object
# URI, then the attributes in column order.
FACILITY_ATTRIBUTES = ["facility_type", "facility_name", "address", "google_map_url", "fid"]
FACILITY_VERSION_ORDER = [
    "extracted_at", "loaded_at", "source_run_id", "raw_object_uri", *FACILITY_ATTRIBUTES,
]


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], name: str = "_w") -> DataFrame:
    """Keep, per key, the row that is greatest under ``order`` (nulls lowest).

    ``order`` must cover every non-key column that should survive.
    """
    return df.groupBy(*keys).agg(F.max(F.struct(*order)).alias(name)).select(
        *keys, *[F.col(f"{name}.{c}").alias(c) for c in order]
    )


def dedupe_reviews(parsed: DataFrame) -> DataFrame:
    """``fact_reviews``: the latest version of each (facility_id, review_id)."""
    latest = latest_per_key(
        parsed.select("facility_id", "review_id", *REVIEW_VERSION_ORDER),
        ["facility_id", "review_id"],
        REVIEW_VERSION_ORDER,
    )
    return latest.select(*FACT_REVIEW_COLUMNS)


def build_dim_facilities(observations: DataFrame) -> DataFrame:
    """``dim_facilities``: type 1 dimension, one row per facility_id.

    Attributes come whole (NULLs included) from the latest observation;
    ``first_seen_at`` is the earliest extraction and ``updated_at`` the latest
    load over all observations, in the same single aggregate.
    """
    grouped = observations.groupBy("facility_id").agg(
        F.max(F.struct(*FACILITY_VERSION_ORDER)).alias("_w"),
        F.min("extracted_at").alias("first_seen_at"),
        F.max("loaded_at").alias("updated_at"),
    )
    return grouped.select(
        "facility_id",
        *[F.col(f"_w.{c}").alias(c) for c in FACILITY_ATTRIBUTES],
        "first_seen_at",
        "updated_at",
    ).select(*DIM_FACILITY_COLUMNS)


def dedupe_ranks(parsed: DataFrame) -> DataFrame:
    """``fact_review_relevance_ranks``: latest rank per (facility, review, source).

    Ties on extraction and load time go to the smallest position, then the
    greatest text, author and rating. A review missing from the newest response
    keeps its older rank.
    """
    keyed = parsed.select(
        "facility_id", "review_id", "rank_source", "extracted_at", "loaded_at",
        (-F.col("rank_position")).alias("neg_position"),
        "review_text", "author_name", "rating",
    )
    latest = latest_per_key(
        keyed,
        ["facility_id", "review_id", "rank_source"],
        ["extracted_at", "loaded_at", "neg_position", "review_text", "author_name", "rating"],
    )
    return latest.withColumn("rank_position", -F.col("neg_position")).select(*FACT_RANK_COLUMNS)


def limit_ranks(ranks: DataFrame, rank_limit: int = DEFAULT_RANK_LIMIT) -> DataFrame:
    """Rank rows with ``rank_position <= rank_limit``; older ranks may add rows."""
    if rank_limit < 1:
        raise ValueError("rank_limit must be at least 1")
    return ranks.filter(F.col("rank_position") <= rank_limit)
