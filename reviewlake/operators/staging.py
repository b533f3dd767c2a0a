"""Flatten raw payloads into staging rows: one row per item per raw load.

Each raw row holds one whole scraped object. The payload is parsed once into a
VARIANT, the item array is exploded with its 1-based position, and the payload
text is dropped right after the explode so later shuffles carry only the
compact item rows. Parsing costs far more than moving the text, so payloads are
first dealt out to all tasks, however few row groups or files hold them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import fields as FD
from reviewlake.functions import jsonpath as J

LINEAGE = ["source_run_id", "raw_object_uri", "payload_sha256", "extracted_at", "loaded_at"]


def parsed_payloads(raw: DataFrame, kind: str, keep: list[str] | None = None) -> DataFrame:
    """Rows of one dataset kind with the payload parsed to a VARIANT ``doc``."""
    keep = keep if keep is not None else LINEAGE
    load = F.xxhash64("raw_object_uri", "loaded_at", "source_run_id")
    rows = raw.filter(F.col("dataset_kind") == kind).select(*keep, "raw_payload", load.alias("_load"))
    tasks = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "_load").select(*keep, J.parse_single_json(F.col("raw_payload")).alias("doc"))


def item_array(doc: Column) -> Column:
    """The top-level ``data`` array, else the root array; NULL for other shapes.

    An empty ``data`` array is still an array, so it wins over the root.
    """
    return F.coalesce(
        F.try_variant_get(doc, "$.data", "array<variant>"),
        F.try_variant_get(doc, "$", "array<variant>"),
    )


def explode_items(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of the item array, with 1-based ``position``."""
    return docs.select(*keep, F.posexplode(item_array(F.col("doc"))).alias("pos", "item")).select(
        *keep, (F.col("pos") + 1).cast("bigint").alias("position"), "item"
    )


def review_items(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every element of every review payload, with resolved ids.

    Columns: the kept lineage columns, ``position``, ``item`` (VARIANT),
    ``review_id``, ``id_source`` (field used, or ``digest``), ``facility_id``
    (NULL when unresolved) and ``is_object``.
    """
    keep = keep if keep is not None else LINEAGE
    items = explode_items(parsed_payloads(raw, "reviews", keep), keep)
    item = F.col("item")
    natural_id, id_field = J.first_non_empty_named(item, FD.REVIEW_ID_FIELDS)
    return items.select(
        *keep,
        "position",
        "item",
        F.coalesce(natural_id, J.element_digest(item)).alias("review_id"),
        F.coalesce(id_field, F.lit("digest")).alias("id_source"),
        J.first_non_empty(item, FD.REVIEW_FACILITY_ID_FIELDS).alias("facility_id"),
        J.is_json_object(item).alias("is_object"),
    )


def rating_of(item: Column) -> Column:
    """First of rating, review_rating whose text is a signed integer."""
    return J.integer_from_texts([J.text_at(item, "$." + f) for f in FD.RATING_FIELDS])


def review_date_of(item: Column) -> Column:
    """review_date taken whole, else the first 10 characters of timestamp, else of date."""
    whole = J.date_from_text(J.text_at(item, "$." + FD.REVIEW_DATE_WHOLE_FIELD))
    prefixes = [
        J.date_from_text(F.substring(J.text_at(item, "$." + f), 1, 10))
        for f in FD.REVIEW_DATE_PREFIX_FIELDS
    ]
    return F.coalesce(whole, *prefixes)


def parse_reviews(raw: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """The review staging table (``raw_reviews_parsed``), duplicates kept.

    Items whose facility cannot be resolved are dropped. ``raw_review_json`` is
    the item as compact JSON with sorted keys. ``extra`` columns are computed
    from the parsed ``item`` and come last.
    """
    items = review_items(raw).filter(F.col("facility_id").isNotNull())
    item = F.col("item")
    return items.select(
        "source_run_id",
        "raw_object_uri",
        "payload_sha256",
        "review_id",
        "facility_id",
        rating_of(item).alias("rating"),
        J.first_present(item, FD.REVIEW_TEXT_FIELDS).alias("review_text"),
        review_date_of(item).alias("review_date"),
        "extracted_at",
        "loaded_at",
        J.element_json(item).alias("raw_review_json"),
        *extra,
    )


def listed_review_count(item: Column) -> Column:
    """How many reviews the map service lists for a facility; NULL unless it is a whole number."""
    return J.integer_from_texts([J.text_at(item, "$." + FD.LISTED_REVIEWS_FIELD)])


def facility_observations(raw: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """One normalized observation per facility item, non-objects included.

    ``extra`` columns are computed from the parsed ``item`` and come last.
    """
    keep = ["source_run_id", "raw_object_uri", "extracted_at", "loaded_at"]
    items = explode_items(parsed_payloads(raw, "facilities", keep), keep)
    item = F.col("item")
    return items.select(
        F.coalesce(
            J.first_non_empty(item, FD.FACILITY_ID_FIELDS), J.element_digest(item)
        ).alias("facility_id"),
        J.first_present(item, FD.FACILITY_TYPE_FIELDS).alias("facility_type"),
        J.first_present(item, FD.FACILITY_NAME_FIELDS).alias("facility_name"),
        J.first_present(item, FD.FACILITY_ADDRESS_FIELDS).alias("address"),
        J.first_present(item, FD.FACILITY_MAP_URL_FIELDS).alias("google_map_url"),
        J.first_present(item, FD.FACILITY_FID_FIELDS).alias("fid"),
        *keep,
        *extra,
    )


def serp_responses(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """SERP loads with request fields and the chosen item array.

    Columns: kept lineage, ``doc``, ``request_url``, ``zone_name``,
    ``request_facility_id``, ``rank_source`` and ``items`` (NULL when no
    candidate path holds an array; ``rank_source`` is then ``response``).
    """
    keep = keep if keep is not None else LINEAGE
    docs = parsed_payloads(raw, "serp_relevance", keep)
    doc = F.col("doc")
    arrays = [
        F.try_variant_get(doc, "$." + p, "array<variant>").alias(f"_arr{i}")
        for i, p in enumerate(FD.SERP_ITEM_ARRAY_PATHS)
    ]
    staged = docs.select(
        *keep,
        "doc",
        J.text_at(doc, "$.request.url").alias("request_url"),
        J.text_at(doc, "$.request.zone").alias("zone_name"),
        *arrays,
    )
    source = F.coalesce(
        *[
            F.when(F.col(f"_arr{i}").isNotNull(), F.lit(p))
            for i, p in enumerate(FD.SERP_ITEM_ARRAY_PATHS)
        ],
        F.lit("response"),
    )
    chosen = F.coalesce(*[F.col(f"_arr{i}") for i in range(len(FD.SERP_ITEM_ARRAY_PATHS))])
    return staged.select(
        *keep, "doc", "request_url", "zone_name", source.alias("rank_source"),
        chosen.alias("items"),
    )


def serp_items(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per ranked item, facility resolved but not yet filtered."""
    keep = keep if keep is not None else LINEAGE
    responses = serp_responses(raw, keep)
    exploded = responses.select(
        *keep, "doc", "request_url", "zone_name", "rank_source",
        F.posexplode("items").alias("pos", "item"),
    )
    item, doc = F.col("item"), F.col("doc")
    facility_candidates = [
        F.nullif(J.text_at(doc if f.startswith("request.") else item, "$." + f), F.lit(""))
        for f in FD.SERP_FACILITY_ID_FIELDS
    ]
    natural_id = J.first_non_empty(item, FD.REVIEW_ID_FIELDS)
    return exploded.select(
        *keep,
        "request_url",
        "zone_name",
        "rank_source",
        (F.col("pos") + 1).cast("bigint").alias("rank_position"),
        "item",
        F.coalesce(*facility_candidates).alias("facility_id"),
        F.coalesce(natural_id, J.element_digest(item)).alias("review_id"),
    )


def parse_serp_ranks(raw: DataFrame) -> DataFrame:
    """The SERP staging table (``raw_serp_relevance_parsed``), duplicates kept.

    Positions are assigned before items without a facility are dropped, so
    the surviving positions may have gaps.
    """
    items = serp_items(raw).filter(F.col("facility_id").isNotNull())
    item = F.col("item")
    return items.select(
        "facility_id",
        "review_id",
        "rank_position",
        "rank_source",
        J.first_present(item, FD.SERP_TEXT_FIELDS).alias("review_text"),
        J.first_present(item, FD.SERP_AUTHOR_FIELDS).alias("author_name"),
        rating_of(item).alias("rating"),
        "request_url",
        "zone_name",
        "extracted_at",
        "loaded_at",
        "source_run_id",
        "raw_object_uri",
        "payload_sha256",
        J.element_json(item).alias("raw_rank_json"),
    )
