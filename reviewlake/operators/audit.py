"""Reconcile the review mart against a legacy extract.

Both sides are reduced to one row per distinct key with a flag per side (a
single keyed aggregate over the union of the two key sets); every count,
sample and diff is derived from that one table. Samples are the smallest
missing keys, taken with a bounded top-k, so no unbounded list is gathered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.fields import DEFAULT_AUDIT_SAMPLE_LIMIT

AUDIT_COLUMNS = [
    "legacy_row_count", "mart_row_count", "legacy_distinct_key_count",
    "mart_distinct_key_count", "missing_in_mart_count", "missing_in_legacy_count",
    "missing_in_mart_sample", "missing_in_legacy_sample", "has_diff",
]


def composite_key_text(key_columns: list[str]) -> Column:
    """Key as compact JSON ``{"col":value,...}`` in column order; NULL written null."""
    return F.to_json(F.struct(*[F.col(c) for c in key_columns]), {"ignoreNullFields": "false"})


def audit_key(key_columns: list[str]) -> Column:
    """One key column as stored, or several as a JSON object text."""
    if len(key_columns) == 1:
        return F.col(key_columns[0]).cast("string")
    return composite_key_text(key_columns)


def key_presence(legacy: DataFrame, mart: DataFrame, key_columns: list[str]) -> DataFrame:
    """One row per distinct key (NULL included) with ``in_legacy`` and ``in_mart``."""
    sides = legacy.select(audit_key(key_columns).alias("key"), F.lit(True).alias("_l"), F.lit(False).alias("_m")).unionByName(
        mart.select(audit_key(key_columns).alias("key"), F.lit(False).alias("_l"), F.lit(True).alias("_m"))
    )
    return sides.groupBy("key").agg(F.max("_l").alias("in_legacy"), F.max("_m").alias("in_mart"))


def _smallest_keys(keys: DataFrame, limit: int, name: str) -> DataFrame:
    top = keys.select("key").orderBy("key").limit(limit)
    return top.agg(F.sort_array(F.collect_list("key")).alias(name))


def audit_compatibility(
    legacy: DataFrame,
    mart: DataFrame,
    key_columns: list[str],
    sample_limit: int = DEFAULT_AUDIT_SAMPLE_LIMIT,
    legacy_key_columns: list[str] | None = None,
) -> DataFrame:
    """One-row key reconciliation report between a legacy extract and a mart.

    ``key_columns`` name the mart's key; ``legacy_key_columns`` (same length,
    default the same names) name the legacy columns holding it. Legacy keys are
    compared as text under the mart's names, so renamed columns still match.
    Distinct counts skip a NULL single-column key while the missing counts
    include it as one key; samples leave NULL out. ``has_diff`` is true when
    either side misses a key; unequal row counts alone are no difference.
    """
    if sample_limit < 0:
        raise ValueError("sample_limit must not be negative")
    if not key_columns:
        raise ValueError("at least one key column is needed")
    if legacy_key_columns is not None:
        if len(legacy_key_columns) != len(key_columns):
            raise ValueError("legacy and mart key lists must be equally long")
        legacy = legacy.select(*[
            F.col(f"`{src}`").cast("string").alias(dst) for src, dst in zip(legacy_key_columns, key_columns)
        ])
    mart = mart.select(*[F.col(c).cast("string").alias(c) for c in key_columns])
    presence = key_presence(legacy, mart, key_columns)
    counts = presence.agg(
        F.count_if(F.col("in_legacy") & F.col("key").isNotNull()).alias("legacy_distinct_key_count"),
        F.count_if(F.col("in_mart") & F.col("key").isNotNull()).alias("mart_distinct_key_count"),
        F.count_if(F.col("in_legacy") & ~F.col("in_mart")).alias("missing_in_mart_count"),
        F.count_if(F.col("in_mart") & ~F.col("in_legacy")).alias("missing_in_legacy_count"),
    )
    rows = [
        legacy.agg(F.count(F.lit(1)).alias("legacy_row_count")),
        mart.agg(F.count(F.lit(1)).alias("mart_row_count")),
        counts,
    ]
    named = presence.filter(F.col("key").isNotNull())
    if sample_limit > 0:
        rows.append(_smallest_keys(named.filter(F.col("in_legacy") & ~F.col("in_mart")), sample_limit, "missing_in_mart_sample"))
        rows.append(_smallest_keys(named.filter(F.col("in_mart") & ~F.col("in_legacy")), sample_limit, "missing_in_legacy_sample"))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    report = stacked.agg(
        *[F.max(c).alias(c) for c in stacked.columns]
    )
    empty = F.array().cast("array<string>")
    report = report.select(
        F.coalesce("legacy_row_count", F.lit(0)).cast("bigint").alias("legacy_row_count"),
        F.coalesce("mart_row_count", F.lit(0)).cast("bigint").alias("mart_row_count"),
        F.coalesce("legacy_distinct_key_count", F.lit(0)).cast("bigint").alias("legacy_distinct_key_count"),
        F.coalesce("mart_distinct_key_count", F.lit(0)).cast("bigint").alias("mart_distinct_key_count"),
        F.coalesce("missing_in_mart_count", F.lit(0)).cast("bigint").alias("missing_in_mart_count"),
        F.coalesce("missing_in_legacy_count", F.lit(0)).cast("bigint").alias("missing_in_legacy_count"),
        (F.coalesce("missing_in_mart_sample", empty) if sample_limit > 0 else empty).alias("missing_in_mart_sample"),
        (F.coalesce("missing_in_legacy_sample", empty) if sample_limit > 0 else empty).alias("missing_in_legacy_sample"),
    )
    return report.withColumn(
        "has_diff", (F.col("missing_in_mart_count") > 0) | (F.col("missing_in_legacy_count") > 0)
    ).select(*AUDIT_COLUMNS)


def key_profile(legacy: DataFrame, mart: DataFrame) -> DataFrame:
    """Row and distinct-key counts per side for the single and composite review keys."""
    def profile(df: DataFrame, side: str) -> DataFrame:
        counts = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("review_id").alias("single"),
            F.countDistinct(F.struct("review_id", "facility_id")).alias("pair"),
        )
        return counts.select(
            F.lit(side).alias("side"),
            F.explode(F.array(
                F.struct(F.lit("review_id").alias("key_spec"), F.col("single").alias("n")),
                F.struct(F.lit("review_id,facility_id").alias("key_spec"), F.col("pair").alias("n")),
            )).alias("_k"),
            "row_count",
        ).select("side", "_k.key_spec", "row_count", F.col("_k.n").cast("bigint").alias("distinct_key_count"))

    return profile(legacy, "legacy").unionByName(profile(mart, "mart"))


def key_diff(legacy: DataFrame, mart: DataFrame, key_column: str = "review_id") -> DataFrame:
    """Every distinct key present on only one side, with ``side``."""
    presence = key_presence(legacy, mart, [key_column])
    one_side = presence.filter(F.col("in_legacy") != F.col("in_mart"))
    return one_side.select(
        F.col("key").alias(key_column),
        F.when(F.col("in_legacy"), F.lit("legacy_only")).otherwise(F.lit("mart_only")).alias("side"),
    )


def legacy_rating(text: Column) -> Column:
    """Legacy rating text: blank is NULL, otherwise its integer value."""
    trimmed = F.trim(text)
    return F.when(trimmed == "", F.lit(None)).otherwise(trimmed.try_cast("bigint"))


def legacy_date(text: Column) -> Column:
    """Legacy date text in ``YYYY-MM-DD`` or ``YYYY/MM/DD``; anything else is NULL."""
    return F.coalesce(
        F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd")),
        F.when(text.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"), F.try_to_date(text, "yyyy/MM/dd")),
    )


def value_mismatches(legacy: DataFrame, mart: DataFrame) -> DataFrame:
    """Pairs present on both sides where some legacy row disagrees on a value.

    Legacy repeats are collapsed to distinct value combinations before the join
    so a much-repeated key does not multiply the join; the mart side is unique
    per key.
    """
    keys = ["review_id", "facility_id"]
    versions = legacy.select(
        *keys,
        legacy_rating(F.col("rating")).alias("l_rating"),
        legacy_date(F.col("review_date")).alias("l_date"),
        F.col("review_text").alias("l_text"),
    ).distinct()
    joined = versions.join(
        mart.select(*keys, "rating", "review_date", "review_text"), keys, "inner"
    )
    flags = joined.groupBy(*keys).agg(
        F.max(~F.col("l_rating").eqNullSafe(F.col("rating"))).alias("rating_differs"),
        F.max(~F.col("l_date").eqNullSafe(F.col("review_date"))).alias("date_differs"),
        F.max(~F.col("l_text").eqNullSafe(F.col("review_text"))).alias("text_differs"),
    )
    return flags.filter(F.col("rating_differs") | F.col("date_differs") | F.col("text_differs"))
