"""Report jobs over the marts, the staging history and the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import analytics as A
from reviewlake.operators import history as H
from reviewlake.operators import quality as Q
from reviewlake.operators import staging
from reviewlake.plans import marts as M
from reviewlake.sources.tables import read_raw

RAW_TABLES = ("raw_reviews", "raw_facilities", "raw_serp_responses")


def all_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three raw tables stacked, tagged with ``raw_table``."""
    return Q.tagged_raw_union({t: read_raw(spark, tables_dir, t) for t in RAW_TABLES})


def facility_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.facility_rating_summary(M.fact_reviews(spark, tables_dir), M.dim_facilities(spark, tables_dir))


def monthly_review_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_review_volume(M.fact_reviews(spark, tables_dir))


def daily_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_review_counts(M.fact_reviews(spark, tables_dir))


def orphan_facility_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.orphan_facility_reviews(M.fact_reviews(spark, tables_dir), M.dim_facilities(spark, tables_dir))


def facilities_without_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.facilities_without_reviews(M.dim_facilities(spark, tables_dir), M.fact_reviews(spark, tables_dir))


def review_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.review_rank_history(M.serp_parsed(spark, tables_dir))


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.author_activity(M.relevance_ranks(spark, tables_dir))


def relevance_rating_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.relevance_rating_gap(M.top_relevance_ranks(spark, tables_dir), M.fact_reviews(spark, tables_dir))


def facility_review_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews listed by the map service beside those stored, per facility."""
    observations = staging.facility_observations(
        read_raw(spark, tables_dir, "raw_facilities"), [staging.listed_review_count(F.col("item")).alias("listed_reviews")])
    return A.review_coverage(observations, M.fact_reviews(spark, tables_dir))


def ranked_review_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three marts in one wide table for dashboards."""
    return A.ranked_review_table(
        M.fact_reviews(spark, tables_dir), M.relevance_ranks(spark, tables_dir), M.dim_facilities(spark, tables_dir))


def approx_reviews_per_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_reviews_per_facility(M.reviews_parsed(spark, tables_dir))


def approx_review_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_review_length_quantiles(M.fact_reviews(spark, tables_dir), M.dim_facilities(spark, tables_dir))


def review_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.review_change_log(M.reviews_parsed(spark, tables_dir))


def facility_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.facility_attribute_history(M.facility_observations(spark, tables_dir))


def dedupe_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.dedupe_ties(M.reviews_parsed(spark, tables_dir))


def duplicate_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_loads(all_raw(spark, tables_dir))


def late_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_loads(all_raw(spark, tables_dir))


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.payload_quarantine(all_raw(spark, tables_dir))


def dropped_review_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.dropped_review_items(read_raw(spark, tables_dir, "raw_reviews"))


def run_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.run_load_report(read_raw(spark, tables_dir, "raw_reviews"))


def zone_response_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.zone_response_quality(read_raw(spark, tables_dir, "raw_serp_responses"))


def review_rating_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the text-to-rating model on current reviews; predictions for every labelled review."""
    from reviewlake.operators import rating_model as RM

    from reviewlake.session import materialize

    # Training reads the labelled rows several times (IDF fit, model fit,
    # scoring); a written copy computes the fact table once without pinning
    # executor memory after the job.
    labelled = materialize(RM.labelled_reviews(M.fact_reviews(spark, tables_dir)))
    model = RM.train_rating_model(labelled)
    return RM.predict_ratings(model, labelled)


def quarantine_payloads(spark: SparkSession, tables_dir: str, quarantine_path: str) -> int:
    """Write the loads whose payload yields no item to their own table, apart from the marts."""
    from reviewlake.sources.sinks import replace_table

    return replace_table(payload_quarantine(spark, tables_dir), quarantine_path, ["raw_table"])


def facility_scrape_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each facility was last scraped for reviews, facility details and relevance ranks."""
    return A.scrape_freshness(
        M.reviews_parsed(spark, tables_dir), M.facility_observations(spark, tables_dir), M.serp_parsed(spark, tables_dir)
    )
