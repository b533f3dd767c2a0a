"""What differs between two states of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.operators.marts import REVIEW_VERSION_ORDER


def table_changes(before: DataFrame, after: DataFrame, keys: list[str], ignored: tuple[str, ...] = ()) -> DataFrame:
    """One row: ``rows_before, rows_after, added_rows, changed_rows``.

    A key found both times counts as changed if any column but ``ignored`` differs;
    NULL equals NULL. Keys are unique in each state and not NULL.
    """
    content = [c for c in after.columns if c not in keys and c not in ignored]
    sides = [df.select(*keys, F.struct(*content).alias(side)) for df, side in ((before, "_old"), (after, "_new"))]
    joined = sides[0].join(sides[1], keys, "full_outer")
    old, new = F.col("_old"), F.col("_new")
    return joined.agg(
        F.count("_old").alias("rows_before"), F.count("_new").alias("rows_after"),
        F.count_if(old.isNull() & new.isNotNull()).alias("added_rows"),
        F.count_if(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).alias("changed_rows"))


def daily_review_changes(parsed: DataFrame) -> DataFrame:
    """What each day's loads changed in the table of latest reviews.

    ``parsed`` holds every version of every review. A row says that a review is
    new (``insert``) or has another rating, text or date than after the day before
    (``update``). An older version that is loaded late changes nothing. Each
    review is reduced to one version a day before days are compared, so one
    found in most loads makes no more rows than there are days.
    """
    days = parsed.groupBy("facility_id", "review_id", F.to_date("loaded_at").alias("load_date")).agg(
        F.max(F.struct(*REVIEW_VERSION_ORDER)).alias("version"))
    review = Window.partitionBy("facility_id", "review_id").orderBy("load_date")
    latest = F.max("version").over(review.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    values = ["rating", "review_text", "review_date"]
    states = days.withColumn("latest", latest).select(
        "load_date", "facility_id", "review_id", F.struct(*[f"latest.{c}" for c in values]).alias("after"))
    states = states.withColumn("before", F.lag("after").over(review))
    return states.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        "load_date", "facility_id", "review_id",
        F.when(F.col("before").isNull(), "insert").otherwise("update").alias("operation"), "after.*")
