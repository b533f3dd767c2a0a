"""Exact, gap-free row numbers over a global order without a one-task window.

A plain ``row_number()`` over an unpartitioned window moves every row into a
single task. Instead the rows are range-partitioned on the order, sorted within
each partition and written to the checkpoint folder so every later pass sees
the same partitions. One small aggregate counts rows per partition (one row per
partition reaches the driver) and each row's number is its partition's offset
plus its place inside the partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.session import checkpoint_dir, materialize

# monotonically_increasing_id() puts the partition index above bit 33 and the
# record number inside the partition below it.
_RECORD_BITS = 33


def with_ordinal(
    df: DataFrame, order: list[Column], name: str = "ordinal", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... following ``order`` (which should be total)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # Start from a written copy so the checkpointed plan is only a scan, the
    # range exchange and a sort, whatever joins produced the input.
    ranged = materialize(df).repartitionByRange(max(1, n), *order).sortWithinPartitions(*order)
    stable = ranged.checkpoint(eager=True)
    tagged = stable.select(
        "*",
        F.spark_partition_id().alias("__ordinal_part"),
        F.monotonically_increasing_id().alias("__ordinal_mid"),
    )
    counts = dict(
        (r["__ordinal_part"], r["n"])
        for r in tagged.groupBy("__ordinal_part").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    parts = stable.rdd.getNumPartitions()
    sizes = [counts.get(p, 0) for p in range(parts)]
    offsets = [0, *accumulate(sizes)][:parts]
    offset_col = F.element_at(
        F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("__ordinal_part") + 1
    )
    local = F.col("__ordinal_mid") - F.shiftleft(F.col("__ordinal_part").cast("bigint"), _RECORD_BITS)
    return tagged.withColumn(name, offset_col + local + 1).drop("__ordinal_part", "__ordinal_mid")


def first_k_with_ordinal(
    df: DataFrame, order: list[Column], k: int, name: str = "ordinal"
) -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1..k.

    ``orderBy().limit()`` plans as a per-task top-k followed by one merge of at
    most ``k`` rows per task, so only the bounded result is numbered in one task.
    """
    if k < 1:
        raise ValueError("limit must be at least 1")
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def with_previous(
    df: DataFrame, keys: list[str], order: str, carry: list[str], prefix: str = "prev_"
) -> DataFrame:
    """Attach, per key, the previous row's ``carry`` columns under ``order``.

    Equivalent to ``lag`` over ``Window.partitionBy(keys).orderBy(order)``, but
    a key holding a large share of all rows is not funnelled into one task: the
    rows are numbered over the global order (range partitioned, so one key may
    span many partitions) and each row is joined to row ``n - 1`` on that unique
    number. ``has_previous`` is false on the first row of each key.
    """
    numbered = with_ordinal(df, [F.col(k) for k in keys] + [F.col(order)], "_n")
    previous = numbered.select(
        (F.col("_n") + 1).alias("_n"),
        *[F.col(k).alias(f"_pk_{i}") for i, k in enumerate(keys)],
        *[F.col(c).alias(prefix + c) for c in carry],
    )
    joined = numbered.join(previous, "_n", "left")
    same_key = F.lit(True)
    for i, k in enumerate(keys):
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"_pk_{i}"))
    same_key = F.coalesce(same_key, F.lit(False))
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(same_key, F.col(prefix + c)).alias(prefix + c) for c in carry],
        same_key.alias("has_previous"),
    )
    return out
