"""Jobs on a warehouse that keeps the whole raw history: first load, daily load, compaction.

``<warehouse>/raw`` holds versions of the raw tables and ``<warehouse>/marts``
versions of the staging tables and marts. A version counts once it is complete.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.fields import RAW_TABLE_BY_KIND
from reviewlake.operators import ingest as IN
from reviewlake.operators.changes import daily_review_changes, table_changes
from reviewlake.plans import ingest as I
from reviewlake.plans import marts as M
from reviewlake.plans import warehouse as W
from reviewlake.session import materialize
from reviewlake.sources import versions as V
from reviewlake.sources.tables import RAW_COLUMNS, read_raw, read_table

RAW_TABLES = tuple(RAW_TABLE_BY_KIND.values())
MART_KEYS = {
    "dim_facilities": ["facility_id"],
    "fact_reviews": ["facility_id", "review_id"],
    "fact_review_relevance_ranks": ["facility_id", "review_id", "rank_source"],
}
# Columns that only tell when a row was loaded.
LOAD_TIMES = ("loaded_at", "updated_at")


def _tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three raw tables of a folder as one, with ``raw_table``."""
    return reduce(DataFrame.unionByName, [
        read_raw(spark, tables_dir, t).select(F.lit(t).alias("raw_table"), *RAW_COLUMNS) for t in RAW_TABLES])


def bootstrap_warehouse(spark: SparkSession, rows: DataFrame, warehouse: str) -> DataFrame:
    """Create the tables of a plain warehouse folder where absent, take in raw rows, and build the marts.

    ``rows`` name their table in ``raw_table``. Returns the rows of each partition.
    """
    W.ensure_tables(spark, warehouse)
    I.append_raw_rows(rows, warehouse)
    W.rebuild_marts(spark, {t: W.read_stored_table(spark, warehouse, t) for t in RAW_TABLES}, warehouse)
    return W.partition_rows(spark, warehouse)


def raw_history(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The raw tables that count, by name."""
    folder = V.current_version(spark, os.path.join(warehouse, "raw"))
    return {t: W.read_stored_table(spark, folder, t).select(*RAW_COLUMNS) for t in RAW_TABLES}


def replace_raw_history(spark: SparkSession, rows: DataFrame, warehouse: str) -> None:
    """Put ``rows`` in place of the raw tables. A job that stops on the way leaves the old ones."""
    folder = V.new_version(os.path.join(warehouse, "raw"))
    W.ensure_tables(spark, folder)
    I.append_raw_rows(rows, folder)
    V.publish_version(spark, folder)


def compact_raw_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Drop repeated loads of the same object from the raw tables; returns the rows that stay."""
    rows = [df.select(F.lit(t).alias("raw_table"), *RAW_COLUMNS) for t, df in raw_history(spark, warehouse).items()]
    replace_raw_history(spark, IN.latest_loads(reduce(DataFrame.unionByName, rows)), warehouse)
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(t).alias("raw_table"), *RAW_COLUMNS) for t, df in raw_history(spark, warehouse).items()])


def publish_marts(spark: SparkSession, warehouse: str) -> str:
    """Build staging tables and marts anew from the raw history and put them in place of the old ones."""
    folder = V.new_version(os.path.join(warehouse, "marts"))
    W.rebuild_marts(spark, raw_history(spark, warehouse), folder)
    V.publish_version(spark, folder)
    return folder


def load_day(
    spark: SparkSession, files: DataFrame, warehouse: str, bucket: str = I.DEFAULT_BUCKET,
    loaded_at: dt.datetime = I.DEFAULT_LOADED_AT,
) -> DataFrame:
    """Load a day's dropped files on top of the raw history, rebuild the marts, and report what changed.

    Accepted files go to ``<warehouse>/zone`` with their manifests, and rejected ones, with the
    reason, to ``<warehouse>/rejected``. Raw rows are appended; earlier ones stay. Returns a
    row for each mart: how many rows it had and has, and how many keys are new or changed.
    """
    before = V.current_version(spark, os.path.join(warehouse, "marts")) or publish_marts(spark, warehouse)
    raw = V.current_version(spark, os.path.join(warehouse, "raw"))
    loaded = I.ingest_files(files, os.path.join(warehouse, "zone"), raw, bucket, loaded_at)
    loaded["rejected"].write.mode("append").parquet(os.path.join(warehouse, "rejected"))
    after = publish_marts(spark, warehouse)
    reports = [
        table_changes(W.read_mart(spark, before, name), W.read_mart(spark, after, name), keys, LOAD_TIMES).select(
            F.lit(name).alias("table_name"), "*")
        for name, keys in MART_KEYS.items()
    ]
    return materialize(reduce(DataFrame.unionByName, reports))


def bootstrapped_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill a new warehouse from the raw tables and show how rows spread over partitions."""
    return bootstrap_warehouse(spark, _tagged(spark, tables_dir), W.fresh_warehouse(spark, "bootstrap"))


def compacted_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw history without repeated loads of the same object."""
    warehouse = W.fresh_warehouse(spark, "compact")
    replace_raw_history(spark, _tagged(spark, tables_dir), warehouse)
    return compact_raw_history(spark, warehouse)


def daily_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the dropped files add to and change in marts built from the raw tables."""
    warehouse = W.fresh_warehouse(spark, "daily")
    replace_raw_history(spark, _tagged(spark, tables_dir), warehouse)
    return load_day(spark, read_table(spark, tables_dir, "incoming_files"), warehouse)


def write_change_sets(changes: DataFrame, out_dir: str) -> DataFrame:
    """Write changes to a folder ``load_date=<day>`` each, which can be read on its own; returns them as written."""
    # The first day may hold most rows, so ranges of reviews are dealt out too.
    changes.repartitionByRange("load_date", "facility_id", "review_id").write.partitionBy("load_date").parquet(out_dir)
    return changes.sparkSession.read.schema(changes.schema).parquet(out_dir).select(*changes.columns)


def published_review_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table as one change set per load day, for copies kept elsewhere."""
    return write_change_sets(daily_review_changes(M.reviews_parsed(spark, tables_dir)),
                             W.fresh_warehouse(spark, "review-changes"))
