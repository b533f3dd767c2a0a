"""Keep the rank history current from search responses arriving as a stream.

Each micro-batch is summed up by itself and stored under its number, in
``batches/batch=<n>``; earlier responses aren't read again. Every so many batches all
parts are merged into ``merged/upto=<n>``, so a reader merges few. A micro-batch that
runs again after a stop writes the same part to the same place and counts once.
A history belongs to one checkpoint, whose batch numbers it uses. Parts that a merge
has taken in are no longer read and may be removed while no stream runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewlake.operators import rank_history as H
from reviewlake.operators import staging
from reviewlake.streaming.marts import start_batches

# Batches after which their parts are merged.
MERGE_EVERY = 32


def _complete_parts(spark: SparkSession, folder: str) -> dict[int, str]:
    """Wholly written folders ``<name>=<n>`` in ``folder``, by number."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    found = [status.getPath() for status in files.listStatus(path)]
    done = [p for p in found if files.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return {int(p.getName().split("=")[1]): p.toString() for p in done}


def _current_part(spark: SparkSession, history: str) -> DataFrame:
    """The newest merged part with all batches after it, as one part."""
    merged = _complete_parts(spark, os.path.join(history, "merged"))
    newest = max(merged, default=-1)
    later = [p for n, p in _complete_parts(spark, os.path.join(history, "batches")).items() if n > newest]
    paths = later + ([merged[newest]] if merged else [])
    if not paths:
        return spark.createDataFrame([], H.PART_SCHEMA)
    return H.merged_parts(spark.read.schema(H.PART_SCHEMA).parquet(*paths))


def apply_batch(raw: DataFrame, number: int, history: str, merge_every: int = MERGE_EVERY) -> None:
    """Store the part of one micro-batch of raw search responses; doing it again changes nothing."""
    part = H.rank_part(staging.parse_serp_ranks(raw))
    part.write.mode("overwrite").parquet(os.path.join(history, "batches", f"batch={number}"))
    if (number + 1) % merge_every == 0:
        merged = os.path.join(history, "merged", f"upto={number}")
        if number not in _complete_parts(raw.sparkSession, os.path.dirname(merged)):
            _current_part(raw.sparkSession, history).write.mode("overwrite").parquet(merged)


def start_rank_history_stream(
    raw_stream: DataFrame, history: str, checkpoint: str, available_now: bool = True, merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Add each micro-batch of raw search responses to the stored history."""
    return start_batches(raw_stream, checkpoint, lambda batch, number: apply_batch(batch, number, history, merge_every),
                         available_now, "rank_history")


def read_rank_history(spark: SparkSession, history: str) -> DataFrame:
    """The history so far, as the batch report gives it."""
    return H.history_of(_current_part(spark, history))
