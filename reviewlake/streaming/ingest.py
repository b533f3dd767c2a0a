"""Ingest dropped files continuously from a watched folder.

Files are read with the ``binaryFile`` streaming source, oldest first. Each
micro-batch is validated, catalogued and landed (object plus sidecar, under
deterministic names) and its raw rows are written to a folder named by the
batch id with overwrite, so a replayed batch rewrites the same output instead
of appending it twice. The loaded raw rows are the union of those folders.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlake.operators import ingest as IN
from reviewlake.session import checkpoint_dir, configure
from reviewlake.sources import sinks

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_file_stream(spark: SparkSession, pattern: str, max_files_per_trigger: int = 4) -> DataFrame:
    """Stream a drop folder as binary files; ``pattern`` may be a glob."""
    configure(spark)
    return (
        spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(pattern)
    )


def start_file_ingest_stream(
    files: DataFrame, raw_zone_root: str, output: str, checkpoint: str, bucket: str,
    loaded_at: dt.datetime, available_now: bool = True,
) -> StreamingQuery:
    """Validate, land and load each micro-batch of dropped files.

    Raw rows go to ``<output>/loaded/batch=<id>``, rejected files with their
    reasons to ``<output>/rejected/batch=<id>``.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        checkpoint_dir(batch.sparkSession)
        batch = batch.checkpoint(eager=True)
        rejected = IN.validate_files(batch).filter(~F.col("accepted"))
        rejected.write.mode("overwrite").parquet(os.path.join(output, "rejected", f"batch={epoch_id}"))
        catalog = IN.catalog_objects(batch).checkpoint(eager=True)
        sinks.land_objects(catalog, raw_zone_root).count()
        rows = IN.raw_rows_from_catalog(catalog, bucket, loaded_at)
        rows.write.mode("overwrite").parquet(os.path.join(output, "loaded", f"batch={epoch_id}"))

    writer = files.writeStream.queryName("incoming_files_ingest").option("checkpointLocation", checkpoint).foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


LOADED_SCHEMA = (
    "raw_table string, source_run_id string, raw_object_uri string, raw_payload string, "
    "source_system string, extracted_at timestamp, loaded_at timestamp, payload_sha256 string, "
    "dataset_kind string"
)
REJECTED_SCHEMA = "path string, dataset_kind string, accepted boolean, reason string"


def read_loaded(spark: SparkSession, output: str) -> DataFrame:
    """All raw rows loaded by the ingest stream so far."""
    columns = [c.split()[0] for c in LOADED_SCHEMA.split(", ")]
    return spark.read.schema(LOADED_SCHEMA).parquet(os.path.join(output, "loaded")).select(*columns)


def read_rejected(spark: SparkSession, output: str) -> DataFrame:
    """All files the ingest stream rejected, with reasons."""
    columns = [c.split()[0] for c in REJECTED_SCHEMA.split(", ")]
    return spark.read.schema(REJECTED_SCHEMA).parquet(os.path.join(output, "rejected")).select(*columns)
