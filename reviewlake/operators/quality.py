"""Load-quality reports over the raw tables and the item explode.

These find the rows that make deduplication hard or lose data: repeated and
late loads, payloads that yield no items, items without a facility, and
search zones whose responses come back empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import fields as FD
from reviewlake.functions import jsonpath as J
from reviewlake.operators import staging

DAY_SECONDS = 86400


def tagged_raw_union(raw_by_table: dict[str, DataFrame]) -> DataFrame:
    """The raw tables stacked, with ``raw_table`` naming each row's source."""
    parts = [df.withColumn("raw_table", F.lit(name)) for name, df in raw_by_table.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def duplicate_loads(raw: DataFrame) -> DataFrame:
    """Raw objects held by more than one row, with load counts and times.

    Payloads are compared through their SHA-256, so the distinct count never
    shuffles whole payload texts.
    """
    grouped = raw.groupBy("raw_table", "raw_object_uri").agg(
        F.count(F.lit(1)).alias("load_count"),
        F.countDistinct("loaded_at").alias("distinct_load_times"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.countDistinct(F.sha2(F.encode("raw_payload", "UTF-8"), 256)).alias("distinct_payloads"),
    )
    return grouped.filter(F.col("load_count") > 1)


def late_loads(raw: DataFrame) -> DataFrame:
    """Loads that arrived more than a day after extraction, one per load time."""
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("extracted_at")
    late = raw.filter(delay_us > DAY_SECONDS * 1_000_000).select(
        "raw_table", "raw_object_uri", "loaded_at", "source_run_id", "extracted_at",
        F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds"),
    )
    return late.groupBy("raw_table", "raw_object_uri", "loaded_at").agg(
        F.max(F.struct("extracted_at", "source_run_id", "delay_seconds")).alias("_w")
    ).select(
        "raw_table", "raw_object_uri", "loaded_at",
        F.col("_w.source_run_id").alias("source_run_id"),
        F.col("_w.extracted_at").alias("extracted_at"),
        F.col("_w.delay_seconds").alias("delay_seconds"),
    )


def _item_arrays(raw_table: str, doc) -> list:
    if raw_table == "raw_serp_responses":
        return [F.try_variant_get(doc, "$." + p, "array<variant>") for p in FD.SERP_ITEM_ARRAY_PATHS]
    return [staging.item_array(doc)]


def payload_quarantine(raw: DataFrame) -> DataFrame:
    """Raw loads whose payload yields no item, with the first reason that applies."""
    parts = []
    for raw_table in ("raw_reviews", "raw_facilities", "raw_serp_responses"):
        rows = raw.filter(F.col("raw_table") == raw_table).select(
            "raw_table", "raw_object_uri", "loaded_at", "source_run_id", "extracted_at",
            "raw_payload", J.parse_single_json(F.col("raw_payload")).alias("doc"),
        )
        chosen = F.coalesce(*_item_arrays(raw_table, F.col("doc")))
        reason = (
            F.when(F.col("raw_payload").isNull(), F.lit("null_payload"))
            .when(F.col("doc").isNull(), F.lit("invalid_json"))
            .when(chosen.isNull(), F.lit("no_item_array"))
            .when(F.array_size(chosen) == 0, F.lit("empty_array"))
        )
        parts.append(rows.select(
            "raw_table", "raw_object_uri", "loaded_at", "source_run_id", "extracted_at",
            reason.alias("reason"),
        ).filter(F.col("reason").isNotNull()))
    bad = reduce(lambda a, b: a.unionByName(b), parts)
    return bad.groupBy("raw_table", "raw_object_uri", "loaded_at").agg(
        F.max(F.struct("extracted_at", "source_run_id", "reason")).alias("_w")
    ).select(
        "raw_table", "raw_object_uri", "loaded_at",
        F.col("_w.source_run_id").alias("source_run_id"),
        F.col("_w.extracted_at").alias("extracted_at"),
        F.col("_w.reason").alias("reason"),
    )


def dropped_review_items(raw_reviews: DataFrame) -> DataFrame:
    """Review items that parsing drops because no facility resolves."""
    items = staging.review_items(
        raw_reviews, ["source_run_id", "raw_object_uri", "loaded_at"]
    ).filter(F.col("facility_id").isNull())
    reason = F.when(F.col("is_object"), F.lit("no_facility")).otherwise(F.lit("not_an_object"))
    return items.groupBy("raw_object_uri", "loaded_at", "position").agg(
        F.max(F.struct("source_run_id", "review_id", reason.alias("reason"))).alias("_w")
    ).select(
        "raw_object_uri", "loaded_at", "position",
        F.col("_w.source_run_id").alias("source_run_id"),
        F.col("_w.review_id").alias("review_id"),
        F.col("_w.reason").alias("reason"),
    )


def run_load_report(raw_reviews: DataFrame) -> DataFrame:
    """Per scrape run: raw rows, objects, null payloads, items, staged and dropped items."""
    reviews = raw_reviews.filter(F.col("dataset_kind") == "reviews")
    loads = reviews.groupBy("source_run_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.countDistinct("raw_object_uri").alias("distinct_objects"),
        F.count_if(F.col("raw_payload").isNull()).alias("null_payloads"),
    )
    items = staging.review_items(reviews, ["source_run_id"]).groupBy("source_run_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("facility_id").isNotNull()).alias("staged_rows"),
        F.countDistinct("facility_id", "review_id").alias("distinct_reviews"),
    )
    joined = loads.join(items, "source_run_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "source_run_id", "raw_rows", "distinct_objects", "null_payloads",
        F.coalesce("items", zero).alias("items"),
        F.coalesce("staged_rows", zero).alias("staged_rows"),
        (F.coalesce("items", zero) - F.coalesce("staged_rows", zero)).alias("dropped_items"),
        F.coalesce("distinct_reviews", zero).alias("distinct_reviews"),
    )


def zone_response_quality(raw_serp: DataFrame) -> DataFrame:
    """Per search zone: responses, responses with staged rows, rows per response.

    Staged rows are counted per response with a higher-order filter over the
    item array, so duplicate loads of one response count once without an
    explode-and-regroup.
    """
    keep = ["raw_object_uri", "loaded_at"]
    responses = staging.serp_responses(raw_serp, keep)
    doc = F.col("doc")
    request_ids = [
        F.nullif(J.text_at(doc, "$." + f), F.lit(""))
        for f in FD.SERP_FACILITY_ID_FIELDS if f.startswith("request.")
    ]
    has_request_id = F.coalesce(*request_ids).isNotNull()

    def resolves(x):
        item_ids = [
            F.nullif(J.text_at(x, "$." + f), F.lit(""))
            for f in FD.SERP_FACILITY_ID_FIELDS if not f.startswith("request.")
        ]
        return F.coalesce(*item_ids).isNotNull() | has_request_id

    staged = F.coalesce(F.array_size(F.filter(F.col("items"), resolves)), F.lit(0))
    per_load = responses.select(*keep, "zone_name", staged.cast("bigint").alias("staged"))
    per_response = per_load.groupBy(*keep).agg(
        F.max(F.struct("staged", "zone_name")).alias("_w")
    ).select(F.col("_w.zone_name").alias("zone_name"), F.col("_w.staged").alias("staged"))
    return per_response.groupBy("zone_name").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("staged") > 0).alias("responses_with_rows"),
        F.sum("staged").cast("bigint").alias("staged_rows"),
    ).withColumn("avg_rows_per_response", F.col("staged_rows") / F.col("responses"))
