"""Warehouse jobs: create tables, rebuild staging and marts, export marts."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import marts, merge, staging
from reviewlake.session import configure, exists, warehouse_root
from reviewlake.sources import sinks
from reviewlake.sources.tables import (
    DIM_FACILITY_COLUMNS,
    FACT_RANK_COLUMNS,
    FACT_REVIEW_COLUMNS,
    REVIEWS_PARSED_COLUMNS,
    SERP_PARSED_COLUMNS,
    TABLE_PARTITIONS,
    TABLE_SCHEMAS,
    read_raw,
)

# Column order of each written table; partition columns are read back last.
TABLE_COLUMNS = {
    "raw_reviews_parsed": REVIEWS_PARSED_COLUMNS,
    "raw_serp_relevance_parsed": SERP_PARSED_COLUMNS,
    "fact_reviews": FACT_REVIEW_COLUMNS,
    "dim_facilities": DIM_FACILITY_COLUMNS,
    "fact_review_relevance_ranks": FACT_RANK_COLUMNS,
}

MART_TABLES = ("dim_facilities", "fact_reviews", "fact_review_relevance_ranks")
# Files under which users of the old system know the marts.
LEGACY_PATHS = {
    "dim_facilities": "results/dental_new.csv",
    "fact_reviews": "results/dental_reviews.csv",
    "fact_review_relevance_ranks": "results/relevance_rank_summary.csv",
}


def stored_schema(name: str) -> str:
    """Columns of a stored table, its partition column last."""
    column, taken_from = TABLE_PARTITIONS.get(name, (None, None))
    if column is None:
        return TABLE_SCHEMAS[name]
    own = [c for c in TABLE_SCHEMAS[name].split(", ") if c.split()[0] != column]
    return ", ".join([*own, f"{column} date"])


def read_stored_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a raw table or mart of a warehouse, its partition column included; it may be empty."""
    return spark.read.schema(stored_schema(name)).parquet(os.path.join(warehouse, name))


def ensure_tables(spark: SparkSession, warehouse: str) -> list[str]:
    """Create the raw and mart tables, empty and with their partitions, where absent; returns those created."""
    configure(spark)
    created = []
    for name in TABLE_SCHEMAS:
        path = os.path.join(warehouse, name)
        if not exists(spark, path):
            column, _ = TABLE_PARTITIONS.get(name, (None, None))
            writer = spark.createDataFrame([], stored_schema(name)).write.mode("ignore")
            (writer.partitionBy(column) if column else writer).parquet(path)
            created.append(name)
    return created


def partition_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows of each table by partition: ``table_name, partition_date, row_count``; partitions without rows are left out."""
    found = []
    for name in TABLE_SCHEMAS:
        column, _ = TABLE_PARTITIONS.get(name, (None, None))
        date = F.col(column) if column else F.lit(None).cast("date")
        found.append(read_stored_table(spark, warehouse, name).groupBy(date.alias("partition_date")).agg(
            F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "partition_date", "row_count"))
    return reduce(DataFrame.unionByName, found)


def rebuild_marts(spark: SparkSession, raw: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Rebuild both staging tables and all three marts from the full raw history.

    Each table is fully replaced. The staging tables are written once and read
    back, so each payload is parsed only once per rebuild. Returns one row per
    written table with the row count observed while writing it.
    """
    configure(spark)
    paths = {n: os.path.join(warehouse, n) for n in (
        "raw_reviews_parsed", "raw_serp_relevance_parsed", *MART_TABLES)}

    counts = {}
    reviews = staging.parse_reviews(raw["raw_reviews"])
    counts["raw_reviews_parsed"] = sinks.replace_table(
        reviews.withColumn("extracted_date", F.to_date("extracted_at")),
        paths["raw_reviews_parsed"], ["extracted_date"], ["facility_id", "review_id"], layout="rebalance",
    )
    serp = staging.parse_serp_ranks(raw["raw_serp_responses"])
    counts["raw_serp_relevance_parsed"] = sinks.replace_table(
        serp.withColumn("extracted_date", F.to_date("extracted_at")),
        paths["raw_serp_relevance_parsed"], ["extracted_date"], ["facility_id", "review_id"], layout="rebalance",
    )
    reviews_back = read_mart(spark, warehouse, "raw_reviews_parsed")
    serp_back = read_mart(spark, warehouse, "raw_serp_relevance_parsed")

    counts["fact_reviews"] = sinks.replace_table(
        marts.dedupe_reviews(reviews_back), paths["fact_reviews"], ["review_date"],
        ["facility_id", "review_id"], not_null=["review_id", "facility_id"],
    )
    counts["dim_facilities"] = sinks.replace_table(
        merge.dim_with_winners(staging.facility_observations(raw["raw_facilities"])),
        paths["dim_facilities"], None, ["facility_type", "facility_id"], not_null=["facility_id"],
    )
    counts["fact_review_relevance_ranks"] = sinks.replace_table(
        marts.dedupe_ranks(serp_back), paths["fact_review_relevance_ranks"], None,
        ["facility_id", "review_id"], not_null=["facility_id", "rank_position", "rank_source"],
    )
    counts = list(counts.items())
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_mart(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a written staging table or mart, without helper partition columns."""
    df = spark.read.parquet(os.path.join(warehouse, name))
    return df.select(*TABLE_COLUMNS[name])


def fresh_warehouse(spark: SparkSession, job: str) -> str:
    """A new folder under the session's warehouse root for one job run."""
    return os.path.join(warehouse_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")


def refresh_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild staging and marts from the raw tables in ``tables_dir``.

    Writes into a fresh folder under the warehouse root; returns the written
    row count of each table.
    """
    raw = {t: read_raw(spark, tables_dir, t) for t in ("raw_reviews", "raw_facilities", "raw_serp_responses")}
    return rebuild_marts(spark, raw, fresh_warehouse(spark, "marts"))


def export_marts(spark: SparkSession, warehouse: str, export_root: str) -> dict[str, str]:
    """Export the three marts as sharded CSV folders ``exports/<table>``."""
    return {
        name: sinks.export_csv(read_mart(spark, warehouse, name), export_root, name)
        for name in MART_TABLES
    }


def export_mart_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and export the marts, then read the fact_reviews export back as text."""
    warehouse = fresh_warehouse(spark, "export")
    raw = {t: read_raw(spark, tables_dir, t) for t in ("raw_reviews", "raw_facilities", "raw_serp_responses")}
    rebuild_marts(spark, raw, warehouse)
    folders = export_marts(spark, warehouse, os.path.join(warehouse, "out"))
    return sinks.read_csv_export(spark, folders["fact_reviews"], FACT_REVIEW_COLUMNS)


def deliver_marts(spark: SparkSession, warehouse: str, root: str, paths: dict[str, str] = LEGACY_PATHS) -> dict[str, str]:
    """Export marts to paths of the old system; returns the pattern of each mart's parts."""
    return {name: sinks.deliver_csv(read_mart(spark, warehouse, name), root, path) for name, path in paths.items()}


def delivered_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the marts, deliver them under their old names, and read the relevance ranks back as text."""
    warehouse = fresh_warehouse(spark, "deliver")
    rebuild_marts(spark, {t: read_raw(spark, tables_dir, t) for t in ("raw_reviews", "raw_facilities", "raw_serp_responses")}, warehouse)
    root = os.path.join(warehouse, "out")
    destination = deliver_marts(spark, warehouse, root)["fact_review_relevance_ranks"]
    columns = ["facility_id", "review_id", "rank_source", "rank_position", "review_text", "author_name", "rating",
               "extracted_at", "loaded_at"]
    found = sinks.read_delivered_csv(spark, root, destination, FACT_RANK_COLUMNS)
    return found.select(F.lit(destination).alias("destination"), *columns)
