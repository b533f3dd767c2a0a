"""Pick facilities due for a new review scrape and the URL to scrape.

Activity is aggregated per facility before any join, so the joins see one row
per facility on every side and cannot skew on a busy clinic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import jsonpath as J
from reviewlake.functions.fields import DEFAULT_DAYS_BACK, REVIEW_URL_FIELDS
from reviewlake.operators.marts import REVIEW_VERSION_ORDER
from reviewlake.operators.ordinals import first_k_with_ordinal, with_ordinal

# Entries that one CI job matrix can take.
MATRIX_ENTRIES = 256


def cutoff_date(as_of: dt.date, days_back: int = DEFAULT_DAYS_BACK) -> dt.date:
    if days_back < 1:
        raise ValueError("days_back must be at least 1")
    return as_of - dt.timedelta(days=days_back)


def is_recent(
    review_date: Column, extracted_at: Column, as_of: dt.date, days_back: int = DEFAULT_DAYS_BACK,
) -> Column:
    """Reviewed on or after the cutoff, or extracted on or after it when the
    review has no date. The cutoff day counts; there is no upper bound.

    The extraction test compares the timestamp with the cutoff's UTC midnight
    rather than wrapping the column in a date function, so it stays a plain
    range predicate that Parquet statistics and partition filters can use.
    """
    cutoff = cutoff_date(as_of, days_back)
    cutoff_ts = dt.datetime(cutoff.year, cutoff.month, cutoff.day, tzinfo=dt.timezone.utc)
    return (review_date >= F.lit(cutoff)) | (review_date.isNull() & (extracted_at >= F.lit(cutoff_ts)))


def recent_reviews(fact: DataFrame, as_of: dt.date, days_back: int = DEFAULT_DAYS_BACK) -> DataFrame:
    """Fact rows that count as recent."""
    return fact.filter(is_recent(F.col("review_date"), F.col("extracted_at"), as_of, days_back))


def facility_activity(recent: DataFrame) -> DataFrame:
    """Per facility: latest extraction time and number of recent reviews."""
    return recent.groupBy("facility_id").agg(
        F.max("extracted_at").alias("latest_review_extracted_at"),
        F.count(F.lit(1)).alias("recent_review_count"),
    )


def scrape_url_of(item: Column) -> Column:
    """The item's ``input.url``, else its ``url``, when it is a non-empty JSON string."""
    return F.coalesce(*[F.nullif(J.string_at(item, "$." + f), F.lit("")) for f in REVIEW_URL_FIELDS])


def latest_review_urls(parsed: DataFrame) -> DataFrame:
    """Per facility, the newest non-empty map URL recorded by review scrapes.

    The newest extraction wins; ties go to the greatest URL.
    """
    candidate = scrape_url_of(F.try_parse_json(F.col("raw_review_json")))
    rows = parsed.select("facility_id", "extracted_at", candidate.alias("url")).filter(
        F.col("url").isNotNull()
    )
    return rows.groupBy("facility_id").agg(
        F.max(F.struct("extracted_at", "url")).alias("_w")
    ).select("facility_id", F.col("_w.url").alias("url"))


def activity_with_urls(
    parsed: DataFrame, as_of: dt.date, days_back: int = DEFAULT_DAYS_BACK,
) -> DataFrame:
    """``facility_activity`` and ``latest_review_urls`` from one pass over the review staging rows.

    ``parsed`` carries each item's scrape URL as ``url``. Versions of a review are
    reduced to the latest one, then reviews to their facility, so the staging
    rows are read once and need not be stored. Facilities without a recent
    review are dropped; ``review_url`` may be NULL.
    """
    seen = F.when(F.col("url").isNotNull(), F.struct("extracted_at", "url"))
    reviews = parsed.groupBy("facility_id", "review_id").agg(
        F.max(F.struct(*REVIEW_VERSION_ORDER)).alias("latest"), F.max(seen).alias("seen")
    )
    extracted_at = F.col("latest.extracted_at")
    recent = is_recent(F.col("latest.review_date"), extracted_at, as_of, days_back)
    return reviews.groupBy("facility_id").agg(
        F.max(F.when(recent, extracted_at)).alias("latest_review_extracted_at"),
        F.count_if(recent).alias("recent_review_count"),
        F.max("seen").alias("seen"),
    ).filter("recent_review_count > 0").select(
        "facility_id", "latest_review_extracted_at", "recent_review_count", F.col("seen.url").alias("review_url")
    )


def resolve_target_urls(activity: DataFrame, dim: DataFrame) -> DataFrame:
    """Recently active facilities (with their ``review_url``) and the URL to scrape.

    The URL is the dimension's map URL, else the latest review URL, else the
    facility id itself when it starts with ``http``. Facilities with none are
    dropped; facilities missing from the dimension are kept.
    """
    joined = activity.join(
        dim.select("facility_id", F.col("google_map_url").alias("_dim_url")), "facility_id", "left"
    )
    url = F.coalesce(
        F.nullif(F.col("_dim_url"), F.lit("")),
        F.nullif(F.col("review_url"), F.lit("")),
        F.when(F.col("facility_id").startswith("http"), F.col("facility_id")),
    )
    return joined.select(
        "facility_id", url.alias("url"), "latest_review_extracted_at", "recent_review_count"
    ).filter(F.col("url").isNotNull())


def target_order() -> list:
    """Newest activity first, then most recent reviews, then facility id."""
    return [
        F.col("latest_review_extracted_at").desc(),
        F.col("recent_review_count").desc(),
        F.col("facility_id").asc(),
    ]


def rank_targets(targets: DataFrame, row_limit: int | None = None) -> DataFrame:
    """Number targets 1, 2, 3, ... newest activity first; optionally only the first k."""
    if row_limit is not None:
        ranked = first_k_with_ordinal(targets, target_order(), row_limit, "index")
    else:
        ranked = with_ordinal(targets, target_order(), "index")
    return ranked.select("index", "facility_id", "url")


def matrix_documents(ranked: DataFrame, most: int = MATRIX_ENTRIES) -> DataFrame:
    """Pack ranked targets into ``{"include": [...]}`` documents of at most ``most`` entries, in order.

    Columns: ``matrix_number`` from 1, ``first_index``, ``last_index``, ``entry_count`` and
    the ``document`` as compact JSON. ``index`` numbers targets from 1 without gaps.
    """
    if most < 1:
        raise ValueError("a document must hold at least one entry")
    number = (F.floor((F.col("index") - 1) / most) + 1).cast("long")
    entry = F.struct("index", F.to_json(F.struct("index", "facility_id", "url")).alias("text"))
    packed = ranked.groupBy(number.alias("matrix_number")).agg(
        F.min("index").alias("first_index"), F.max("index").alias("last_index"), F.count(F.lit(1)).alias("entry_count"),
        F.sort_array(F.collect_list(entry)).alias("entries"))
    text = F.array_join(F.transform("entries", lambda x: x["text"]), ",")
    return packed.select("matrix_number", "first_index", "last_index", "entry_count",
                         F.concat(F.lit('{"include":['), text, F.lit("]}")).alias("document"))
