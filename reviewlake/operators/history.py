"""Change history that the deduplicated marts overwrite.

A "version" is the winning row among those sharing one extraction time; each
version is compared with the previous one of the same key. The previous
version is found through a global ordinal and an equi-join on it, not a
per-key window, so a review or clinic seen in a large share of all loads is
still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.marts import FACILITY_ATTRIBUTES
from reviewlake.operators.ordinals import with_previous


def _differs(a: str, b: str):
    return ~F.col(a).eqNullSafe(F.col(b))


def review_change_log(parsed: DataFrame) -> DataFrame:
    """Each extraction at which a review's rating or text changed."""
    keys = ["facility_id", "review_id"]
    versions = parsed.groupBy(*keys, "extracted_at").agg(
        F.max(F.struct("loaded_at", "rating", "review_text", "review_date")).alias("_w")
    ).select(*keys, "extracted_at", F.col("_w.rating").alias("rating"),
             F.col("_w.review_text").alias("review_text"))
    linked = with_previous(versions, keys, "extracted_at", ["rating", "review_text"])
    changed = linked.filter(
        F.col("has_previous")
        & (_differs("rating", "prev_rating") | _differs("review_text", "prev_review_text"))
    )
    return changed.select(
        *keys,
        F.col("extracted_at").alias("changed_at"),
        F.col("prev_rating").alias("old_rating"),
        F.col("rating").alias("new_rating"),
        F.col("prev_review_text").alias("old_text"),
        F.col("review_text").alias("new_text"),
    )


def facility_attribute_history(observations: DataFrame) -> DataFrame:
    """Each extraction at which a facility's name, address or map URL changed."""
    order = ["loaded_at", "source_run_id", "raw_object_uri", *FACILITY_ATTRIBUTES]
    versions = observations.groupBy("facility_id", "extracted_at").agg(
        F.max(F.struct(*order)).alias("_w")
    ).select(
        "facility_id", "extracted_at",
        F.col("_w.facility_name").alias("name"),
        F.col("_w.address").alias("address"),
        F.col("_w.google_map_url").alias("url"),
    )
    linked = with_previous(versions, ["facility_id"], "extracted_at", ["name", "address", "url"])
    changed = linked.filter(
        F.col("has_previous")
        & (_differs("name", "prev_name") | _differs("address", "prev_address")
           | _differs("url", "prev_url"))
    )
    return changed.select(
        "facility_id",
        F.col("extracted_at").alias("changed_at"),
        F.col("prev_name").alias("old_name"), F.col("name").alias("new_name"),
        F.col("prev_address").alias("old_address"), F.col("address").alias("new_address"),
        F.col("prev_url").alias("old_url"), F.col("url").alias("new_url"),
    )


def dedupe_ties(parsed: DataFrame) -> DataFrame:
    """Reviews whose newest rows tie on extraction and load time but differ in content.

    Three aggregations, each reduced before its shuffle: distinct contents per
    (key, extraction, load), then rows and contents per time pair, then the
    newest time pair per key.
    """
    keys = ["facility_id", "review_id"]
    per_content = parsed.groupBy(
        *keys, "extracted_at", "loaded_at", "rating", "review_text", "review_date"
    ).agg(F.count(F.lit(1)).alias("_rows"))
    per_time = per_content.groupBy(*keys, "extracted_at", "loaded_at").agg(
        F.sum("_rows").alias("tied_rows"), F.count(F.lit(1)).alias("distinct_versions")
    )
    newest = per_time.groupBy(*keys).agg(
        F.max(F.struct("extracted_at", "loaded_at", "tied_rows", "distinct_versions")).alias("_w")
    )
    return newest.select(
        *keys,
        F.col("_w.tied_rows").cast("bigint").alias("tied_rows"),
        F.col("_w.distinct_versions").cast("bigint").alias("distinct_versions"),
    ).filter(F.col("distinct_versions") > 1)
