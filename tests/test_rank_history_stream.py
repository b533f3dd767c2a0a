"""The streamed rank history equals the batch report, over restarts and repeated batches."""

import os

from helpers import as_set
from reviewlake.operators.analytics import review_rank_history
from reviewlake.operators.staging import parse_serp_ranks
from reviewlake.sources.tables import read_raw
from reviewlake.streaming import rank_history as R
from reviewlake.streaming.marts import read_raw_stream


def test_history_survives_restarts_and_repeated_batches(spark, data_dir, scratch_dir):
    raw = read_raw(spark, os.path.join(data_dir, "sf0.001"), "raw_serp_responses")
    source, history, checkpoint = (os.path.join(scratch_dir, x) for x in ("source", "history", "checkpoint"))
    assert R.read_rank_history(spark, history).count() == 0
    parts = raw.unionByName(raw.limit(5)).randomSplit([1.0] * 5, seed=1)
    for arriving in (parts[:3], parts[3:]):
        for part in arriving:
            part.coalesce(1).write.mode("append").parquet(source)
        query = R.start_rank_history_stream(read_raw_stream(spark, source), history, checkpoint, merge_every=2)
        query.awaitTermination()
    assert len(os.listdir(os.path.join(history, "batches"))) == 5

    expected = as_set(review_rank_history(parse_serp_ranks(spark.read.parquet(source))))
    assert as_set(R.read_rank_history(spark, history)) == expected

    # The last batch, and one already merged, run again as after a stop before they were recorded.
    files = _batches(spark, checkpoint)
    for number in (4, 3):
        R.apply_batch(spark.read.parquet(*files[number]), number, history, merge_every=2)
    assert as_set(R.read_rank_history(spark, history)) == expected


def _batches(spark, checkpoint):
    """Files of each micro-batch, as the stream's checkpoint lists them."""
    folder = os.path.join(checkpoint, "sources", "0")
    found = []
    for name in sorted((n for n in os.listdir(folder) if n.isdigit()), key=int):
        lines = spark.read.text(os.path.join(folder, name)).filter("value like '{%'")
        found.append([r[0] for r in lines.selectExpr("from_json(value, 'path string').path").collect()])
    return found
