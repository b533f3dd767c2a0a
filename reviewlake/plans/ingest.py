"""Ingest jobs: drop folder to raw zone and raw tables, raw-zone loads and replays."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.fields import RAW_TABLE_BY_KIND
from reviewlake.operators import ingest as IN
from reviewlake.session import configure
from reviewlake.sources import sinks
from reviewlake.sources.tables import RAW_COLUMNS, read_table

UTC = dt.timezone.utc
# Landing bucket named in raw object URIs.
DEFAULT_BUCKET = "rvw-raw-landing"
# Load times used when a job is run without one.
DEFAULT_LOADED_AT = dt.datetime(2027, 1, 1, tzinfo=UTC)
DEFAULT_REPLAYED_AT = dt.datetime(2027, 1, 2, tzinfo=UTC)
# Parsing costs far more than reading, so raw tables are cut finely for their readers.
RAW_ROW_GROUP_BYTES = 16 << 20


def read_file_listing(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Binary-file scan of a folder: path, modificationTime, length, content.

    ``recursiveFileLookup`` keeps ``source_run_id=...`` folder names from being
    read as partition columns.
    """
    configure(spark)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


def incoming_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incoming_files")


def raw_zone_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_zone_files")


def validate_incoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject every dropped file, with the reason."""
    return IN.validate_files(incoming_files(spark, tables_dir))


def catalog_incoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-object descriptions (hash, size, type, name) of accepted dropped files."""
    return IN.catalog_objects(incoming_files(spark, tables_dir)).drop("extracted_at", "content")


def incoming_raw_rows(
    spark: SparkSession, tables_dir: str, bucket: str = DEFAULT_BUCKET,
    loaded_at: dt.datetime = DEFAULT_LOADED_AT,
) -> DataFrame:
    """Raw rows the drop folder yields: one per catalogued object."""
    return IN.raw_rows_from_catalog(IN.catalog_objects(incoming_files(spark, tables_dir)), bucket, loaded_at)


def append_raw_rows(rows: DataFrame, warehouse: str) -> None:
    """Append raw rows to the raw table of their kind, partitioned by extraction date.

    The rows are computed once (written to the checkpoint folder) and each raw
    table receives its slice of that copy.
    """
    from reviewlake.session import materialize

    dated = materialize(rows.withColumn("extracted_date", F.to_date("extracted_at")))
    for table in RAW_TABLE_BY_KIND.values():
        part = dated.filter(F.col("raw_table") == table).select(*RAW_COLUMNS, "extracted_date")
        sinks.append_table(part, os.path.join(warehouse, table), ["extracted_date"], RAW_ROW_GROUP_BYTES)


def ingest_files(
    files: DataFrame, raw_zone_root: str, warehouse: str, bucket: str = DEFAULT_BUCKET,
    loaded_at: dt.datetime = DEFAULT_LOADED_AT,
) -> dict[str, DataFrame]:
    """Validate, name, land (object + manifest) and load a set of dropped files.

    Returns the rejected files with reasons and the raw rows appended. The
    catalogue is checkpointed first so landing and loading read one fixed set
    of object names.
    """
    from reviewlake.session import checkpoint_dir

    checkpoint_dir(files.sparkSession)
    rejected = IN.validate_files(files).filter(~F.col("accepted"))
    catalog = IN.catalog_objects(files).checkpoint(eager=True)
    sinks.land_objects(catalog, raw_zone_root).count()
    rows = IN.raw_rows_from_catalog(catalog, bucket, loaded_at)
    append_raw_rows(rows, warehouse)
    return {"rejected": rejected, "loaded": rows}


def plan_raw_zone_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target raw table and object URI of each manifest sidecar, or why it cannot load."""
    return IN.plan_loads(raw_zone_files(spark, tables_dir))


def raw_zone_load_rows(
    spark: SparkSession, tables_dir: str, loaded_at: dt.datetime = DEFAULT_LOADED_AT
) -> DataFrame:
    """Raw rows for every raw-zone object with an accepted manifest."""
    return IN.load_from_plans(raw_zone_files(spark, tables_dir), loaded_at)


def raw_zone_replay_rows(
    spark: SparkSession, tables_dir: str, loaded_at: dt.datetime = DEFAULT_REPLAYED_AT
) -> DataFrame:
    """Raw rows appending every stored object again with its own sidecar."""
    return IN.replay_objects(raw_zone_files(spark, tables_dir), loaded_at)


def raw_zone_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects without manifests, manifests without objects, hash and size checks."""
    return IN.zone_consistency(raw_zone_files(spark, tables_dir))


def load_raw_zone(
    files: DataFrame, warehouse: str, loaded_at: dt.datetime = DEFAULT_LOADED_AT
) -> dict[str, DataFrame]:
    """Append every raw-zone object with an accepted manifest to its raw table.

    Returns the appended rows and the accepted plans whose object is missing.
    """
    rows = IN.load_from_plans(files, loaded_at)
    append_raw_rows(rows, warehouse)
    return {"loaded": rows, "missing_objects": IN.plans_without_object(files)}


def replay_raw_zone(
    files: DataFrame, warehouse: str, loaded_at: dt.datetime = DEFAULT_REPLAYED_AT
) -> dict[str, DataFrame]:
    """Append every stored object again with its own sidecar; earlier rows stay.

    Returns the appended rows and the objects skipped for lack of a manifest.
    """
    rows = IN.replay_objects(files, loaded_at)
    append_raw_rows(rows, warehouse)
    return {"replayed": rows, "without_manifest": IN.objects_without_manifest(files)}


def replay_listed(
    files: DataFrame, entries: DataFrame, warehouse: str, loaded_at: dt.datetime = DEFAULT_REPLAYED_AT
) -> dict[str, DataFrame]:
    """Append listed objects again, with manifests that may lie elsewhere; earlier rows stay.

    Returns the appended rows and the entries left out, with the reason.
    """
    rows = IN.replay_listed_objects(files, entries, loaded_at)
    append_raw_rows(rows, warehouse)
    return {"replayed": rows, "left_out": IN.unusable_entries(files, entries)}
