"""Keep the marts current from raw loads arriving as a stream.

Raw rows arrive as Parquet files in a landing folder. Each micro-batch is
parsed like the batch job and added to the stored mart inside ``foreachBatch``:
its rows wait beside the mart until there are enough for the idempotent upsert,
and ``merge.read_stored`` gives both as one. ``merge.merge_waiting`` merges what
waits at once, for readers of the plain files. Source progress lives in the
query's checkpoint; the stored mart is the state. A micro-batch replayed after
a failure or restart adds rows that are already there and changes nothing,
so restarts neither lose nor double rows, and no watermark is needed: a late
load with an older extraction simply loses the ``max``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewlake.operators import marts, merge, staging
from reviewlake.session import configure
from reviewlake.sources.tables import RAW_COLUMNS

RAW_STREAM_SCHEMA = (
    "source_run_id string, raw_object_uri string, raw_payload string, source_system string, "
    "extracted_at timestamp, loaded_at timestamp, payload_sha256 string, dataset_kind string"
)


def read_raw_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream raw rows from Parquet files landing in ``folder`` (oldest file first)."""
    configure(spark)
    return (
        spark.readStream.schema(RAW_STREAM_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
        .select(*RAW_COLUMNS)
    )


def start_batches(
    raw_stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
    available_now: bool, name: str,
) -> StreamingQuery:
    """Hand each micro-batch and its number to ``handle``, now or until the query is stopped."""
    writer = raw_stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_fact_review_stream(
    raw_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert each micro-batch of raw review loads into the stored fact_reviews."""
    spark = raw_stream.sparkSession
    merge.create_empty(spark, table_path, merge.FACT_REVIEWS_STORED, "review_date")
    made: set[str] = set()

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = marts.dedupe_reviews(staging.parse_reviews(batch))
        merge.add_rows(batch.sparkSession, table_path, merge.FACT_REVIEWS_STORED, rows, made)

    return start_batches(raw_stream, checkpoint, handle, available_now, "fact_reviews_upsert")


def start_rank_stream(
    raw_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert each micro-batch of SERP loads into the stored relevance-rank fact."""
    spark = raw_stream.sparkSession
    merge.create_empty(spark, table_path, merge.RANKS_STORED)
    made: set[str] = set()

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = marts.dedupe_ranks(staging.parse_serp_ranks(batch))
        merge.add_rows(batch.sparkSession, table_path, merge.RANKS_STORED, rows, made)

    return start_batches(raw_stream, checkpoint, handle, available_now, "relevance_ranks_upsert")


def start_dim_stream(
    raw_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert each micro-batch of facility loads into the stored dimension."""
    spark = raw_stream.sparkSession
    merge.create_empty(spark, table_path, merge.DIM_STORED)
    made: set[str] = set()

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = merge.dim_with_winners(staging.facility_observations(batch))
        merge.add_rows(batch.sparkSession, table_path, merge.DIM_STORED, rows, made)

    return start_batches(raw_stream, checkpoint, handle, available_now, "dim_facilities_upsert")
