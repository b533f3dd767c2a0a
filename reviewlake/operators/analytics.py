"""Reports over the marts: ratings, volumes, coverage gaps and estimates.

Every report aggregates the fact rows per facility (or per day, author, type)
first and joins only the per-group results, so joins see unique keys and a busy
clinic is reduced by partial aggregation before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of the distinct-count sketch; well inside a
# 5% tolerance for nearly every group.
APPROX_DISTINCT_RSD = 0.01


def _mean_rating(col: str = "rating"):
    return F.avg(F.col(col)).cast("double")


def facility_rating_summary(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per facility: review counts, mean rating, star histogram, latest date, name."""
    rating = F.col("rating")
    per_facility = fact.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count(rating).alias("rated_count"),
        _mean_rating().alias("avg_rating"),
        *[F.count_if(rating == s).alias(f"stars_{s}") for s in range(1, 6)],
        F.max("review_date").alias("latest_review_date"),
    )
    names = dim.select("facility_id", "facility_name")
    return per_facility.join(names, "facility_id", "left").select(
        "facility_id", "facility_name", "review_count", "rated_count", "avg_rating",
        *[f"stars_{s}" for s in range(1, 6)], "latest_review_date",
    )


def monthly_review_volume(fact: DataFrame) -> DataFrame:
    """Reviews and mean rating per facility and calendar month of the review date."""
    dated = fact.filter(F.col("review_date").isNotNull())
    return dated.groupBy(
        "facility_id", F.trunc("review_date", "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("review_count"), _mean_rating().alias("avg_rating"))


def daily_review_counts(fact: DataFrame) -> DataFrame:
    """Reviews, distinct facilities and mean rating per review date."""
    dated = fact.filter(F.col("review_date").isNotNull())
    return dated.groupBy("review_date").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.countDistinct("facility_id").alias("facility_count"),
        _mean_rating().alias("avg_rating"),
    )


def orphan_facility_reviews(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Facility ids with current reviews but no dimension row, with review counts."""
    counts = fact.groupBy("facility_id").agg(F.count(F.lit(1)).alias("review_count"))
    return counts.join(dim.select("facility_id"), "facility_id", "left_anti")


def facilities_without_reviews(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Dimension facilities with no current review: candidates for a first scrape."""
    reviewed = fact.select("facility_id").distinct()
    return dim.join(reviewed, "facility_id", "left_anti").select(
        "facility_id", "facility_name", "google_map_url", "first_seen_at"
    )


def review_rank_history(serp_parsed: DataFrame) -> DataFrame:
    """How each review's relevance position moved over all observed responses."""
    pos = F.col("rank_position")
    return serp_parsed.groupBy("facility_id", "review_id", "rank_source").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min(pos).alias("best_position"),
        F.max(pos).alias("worst_position"),
        F.countDistinct(pos).alias("distinct_positions"),
        F.min("extracted_at").alias("first_seen_at"),
        F.max("extracted_at").alias("last_seen_at"),
    )


def author_activity(ranks: DataFrame) -> DataFrame:
    """Per author name in relevance results: reviews, facilities, mean rating."""
    named = ranks.filter(F.col("author_name").isNotNull())
    return named.groupBy("author_name").agg(
        F.countDistinct("facility_id", "review_id").alias("review_count"),
        F.countDistinct("facility_id").alias("facility_count"),
        _mean_rating().alias("avg_rating"),
    )


def relevance_rating_gap(limited_ranks: DataFrame, fact: DataFrame) -> DataFrame:
    """Mean rating of a facility's top-ranked reviews against all its reviews."""
    top = limited_ranks.groupBy("facility_id").agg(_mean_rating().alias("top_avg_rating"))
    every = fact.groupBy("facility_id").agg(_mean_rating().alias("all_avg_rating"))
    both = top.join(every, "facility_id").filter(
        F.col("top_avg_rating").isNotNull() & F.col("all_avg_rating").isNotNull()
    )
    return both.select(
        "facility_id", "top_avg_rating", "all_avg_rating",
        (F.col("top_avg_rating") - F.col("all_avg_rating")).alias("gap"),
    )


def approx_reviews_per_facility(parsed: DataFrame) -> DataFrame:
    """Sketch-estimated distinct reviews per facility, with exact staging row counts."""
    return parsed.groupBy("facility_id").agg(
        F.approx_count_distinct("review_id", APPROX_DISTINCT_RSD).cast("double").alias(
            "approx_review_count"
        ),
        F.count(F.lit(1)).alias("staged_rows"),
    )


def approx_review_length_quantiles(
    fact: DataFrame, dim: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """50/90/99th percentiles of review length (code points) per facility type.

    Facts are first reduced to a histogram of (facility, length) counts, so a
    clinic with a third of all reviews contributes at most one row per distinct
    length; only that histogram is joined to the dimension. Per type, the
    quantile is the smallest length whose cumulative share reaches q, read off
    a running sum over the type's distinct lengths (bounded by the longest
    text, not by the number of reviews). The result is exact, so it meets any
    approximation tolerance.
    """
    from pyspark.sql import Window

    lengths = fact.filter(F.col("review_text").isNotNull()).select(
        "facility_id", F.char_length("review_text").alias("text_length")
    )
    histogram = lengths.groupBy("facility_id", "text_length").agg(F.count(F.lit(1)).alias("n"))
    typed = histogram.join(dim.select("facility_id", "facility_type"), "facility_id", "left")
    per_type = typed.groupBy("facility_type", "text_length").agg(F.sum("n").alias("n"))
    running = Window.partitionBy("facility_type").orderBy("text_length").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy("facility_type")
    cumulative = per_type.select(
        "facility_type", "text_length",
        F.sum("n").over(running).alias("cum"), F.sum("n").over(whole).alias("total"),
    )
    names = [f"p{round(q * 100)}" for q in quantiles]
    return cumulative.groupBy("facility_type").agg(
        F.max("total").cast("bigint").alias("review_count"),
        *[
            F.min(F.when(F.col("cum") >= F.lit(q) * F.col("total"), F.col("text_length"))).cast("bigint").alias(name)
            for q, name in zip(quantiles, names)
        ],
    )


def scrape_freshness(review_rows: DataFrame, observations: DataFrame, rank_rows: DataFrame) -> DataFrame:
    """Per facility, the last extraction by each kind of scrape (reviews, facility pages, rankings).

    Each source is reduced to one row per facility before the full outer joins,
    so the joins meet unique keys. A facility absent from a source has NULL there.
    """
    def last(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("facility_id").agg(F.max("extracted_at").alias(name))

    joined = last(review_rows, "last_review_scrape_at").join(
        last(observations, "last_facility_scrape_at"), "facility_id", "full_outer"
    ).join(last(rank_rows, "last_rank_scrape_at"), "facility_id", "full_outer")
    return joined.select(
        "facility_id", "last_review_scrape_at", "last_facility_scrape_at", "last_rank_scrape_at",
        F.greatest("last_review_scrape_at", "last_facility_scrape_at", "last_rank_scrape_at").alias("last_scrape_at"),
    )


def review_coverage(observations: DataFrame, fact: DataFrame) -> DataFrame:
    """Per facility, the reviews that the map service lists beside those stored.

    ``observations`` has ``facility_id``, ``extracted_at`` and ``listed_reviews``. The
    latest count is used, the greatest of those taken at one time; facilities
    without any are left out. ``coverage`` is NULL where no review is listed.
    """
    listed = observations.filter(F.col("listed_reviews").isNotNull()).groupBy("facility_id").agg(
        F.max(F.struct("extracted_at", "listed_reviews"))["listed_reviews"].alias("listed_reviews"))
    stored = fact.groupBy("facility_id").agg(F.count(F.lit(1)).alias("stored_reviews"))
    both = listed.join(stored, "facility_id", "left").withColumn("stored_reviews", F.coalesce("stored_reviews", F.lit(0)))
    share = F.when(F.col("listed_reviews") >= 1, F.col("stored_reviews") / F.col("listed_reviews"))
    return both.select("facility_id", "listed_reviews", "stored_reviews", share.alias("coverage"))


def ranked_review_table(fact: DataFrame, ranks: DataFrame, dim: DataFrame) -> DataFrame:
    """Every review that was scraped or ranked, with its current rank and its facility's attributes.

    The current rank is the latest one, then the best position, then the
    smallest rank source. A review that was never scraped takes rating and text
    from it. All joins meet unique keys, so no review is lost or repeated.
    """
    newest_first = (-F.unix_micros("extracted_at")).alias("newest_first")
    current = ranks.groupBy("facility_id", "review_id").agg(F.min(F.struct(
        newest_first, "rank_position", "rank_source", "author_name", "extracted_at", "rating", "review_text")).alias("rank"))
    scraped = fact.select("facility_id", "review_id", F.struct("rating", "review_text", "review_date").alias("review"))
    both = scraped.join(current, ["facility_id", "review_id"], "full_outer")
    known = F.col("review").isNotNull()
    return both.join(dim.select("facility_id", "facility_name", "facility_type", "address"), "facility_id", "left").select(
        "facility_id", "review_id", "facility_name", "facility_type", "address",
        *[F.when(known, F.col(f"review.{c}")).otherwise(F.col(f"rank.{c}")).alias(c) for c in ("rating", "review_text")],
        "review.review_date", known.alias("scraped"), "rank.rank_position", "rank.rank_source", "rank.author_name",
        F.col("rank.extracted_at").alias("ranked_at"))
