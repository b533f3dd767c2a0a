"""Merge new staging rows into stored marts in place (upsert).

"Latest version per key" is a ``max`` over an ordering struct, which is
associative, commutative and idempotent: merging a batch into the stored
winners gives exactly what a rebuild over all rows gives, and merging the same
batch again changes nothing.

Plain Parquet has no row-level MERGE, so a merge rewrites only the partitions
it touches: the winners of the batch's keys are computed against the stored
rows of those keys, unchanged keys are dropped, and the touched partitions are
rebuilt, materialised to the checkpoint folder, and written with dynamic
partition overwrite. Every other partition is left as it is.

A rewrite is first stored in full beside the mart, in ``<mart>.rewrites``, and marked
ready. A merge that stops while it changes the mart is completed from there by the
next merge, before that reads the mart. One writer at a time is assumed.

Small batches that follow each other would each rewrite most partitions. ``add_rows``
stores them beside the mart instead, in ``<mart>.waiting``, and merges them together once
they weigh as much as the mart, so the work keeps in step with the rows that arrive.
``read_stored`` gives the mart with all that waits. Waiting parts marked ``_merged`` are in
the mart; they are no longer read and may be removed while no stream runs.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import marts
from reviewlake.session import file_system, materialize

# Bookkeeping kept in the stored dimension: the ordering keys of each
# facility's winning observation, so later observations can be compared.
DIM_WINNER_COLUMNS = ["winner_extracted_at", "winner_loaded_at", "winner_source_run_id", "winner_raw_object_uri"]


def _new_rows(merged: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``merged`` with no identical stored row (NULL equal to NULL)."""
    other = stored.select(*[F.col(c).alias(f"_s_{c}") for c in columns])
    cond = None
    for c in columns:
        term = F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        cond = term if cond is None else cond & term
    return merged.join(other, cond, "left_anti")


def _rewrite_partitions(
    spark: SparkSession, table_path: str, stored: DataFrame, keys: list[str],
    changed: DataFrame, partition_column: str | None,
) -> int:
    """Replace the stored rows of changed keys by their new versions.

    Returns the number of changed rows. With a partition column only the
    partitions holding an old or new version of a changed key are rewritten.
    """
    changed = materialize(changed)
    n_changed = changed.count()
    if n_changed == 0:
        return 0
    columns = stored.columns
    kept = stored
    touched = spark.createDataFrame([], "value string")
    if partition_column is not None:
        old_parts = stored.join(changed.select(*keys), keys, "left_semi").select(partition_column)
        parts = old_parts.unionByName(changed.select(partition_column)).distinct()
        values = [r[0] for r in parts.collect()]
        in_touched = F.col(partition_column).isin([v for v in values if v is not None])
        if None in values:
            in_touched = F.coalesce(in_touched, F.lit(False)) | F.col(partition_column).isNull()
        kept = stored.filter(in_touched)
        touched = parts.select(F.col(partition_column).cast("string").alias("value"))
    content = kept.join(changed.select(*keys), keys, "left_anti").unionByName(changed.select(*columns))

    files, folder = _rewrites_folder(spark, table_path)
    rewrite = os.path.join(folder.toString(), uuid.uuid4().hex)
    content.write.parquet(os.path.join(rewrite, "content"))
    touched.write.parquet(os.path.join(rewrite, "touched"))
    _mark(spark, files, rewrite, "ready")
    _apply_rewrite(spark, table_path, rewrite, keys, partition_column)
    _mark(spark, files, rewrite, "applied")
    files.delete(spark._jvm.org.apache.hadoop.fs.Path(rewrite), True)
    return n_changed


def _rewrites_folder(spark: SparkSession, table_path: str):
    """The file system and the folder that hold the rewrites of a stored mart."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(table_path.rstrip("/") + ".rewrites")
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _mark(spark: SparkSession, files, rewrite: str, state: str) -> None:
    files.create(spark._jvm.org.apache.hadoop.fs.Path(rewrite, state), True).close()


def finish_rewrites(spark: SparkSession, table_path: str, keys: list[str], partition_column: str | None) -> None:
    """Complete rewrites of a mart that were ready but not wholly applied when their job stopped."""
    files, folder = _rewrites_folder(spark, table_path)
    if not files.exists(folder):
        return
    path = spark._jvm.org.apache.hadoop.fs.Path
    for status in files.listStatus(folder):
        rewrite = status.getPath().toString()
        if files.exists(path(rewrite, "ready")) and not files.exists(path(rewrite, "applied")):
            _apply_rewrite(spark, table_path, rewrite, keys, partition_column)
            _mark(spark, files, rewrite, "applied")


def _apply_rewrite(
    spark: SparkSession, table_path: str, rewrite: str, keys: list[str], partition_column: str | None
) -> None:
    """Bring the mart to the state a stored rewrite describes; doing it again changes nothing."""
    content = spark.read.parquet(os.path.join(rewrite, "content"))
    if partition_column is None:
        content.write.mode("overwrite").parquet(table_path)
        return
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = content.repartitionByRange(tasks, F.col(partition_column), *[F.col(k) for k in keys])
    (ranged.sortWithinPartitions(partition_column, *keys).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_column).parquet(table_path))
    _clear_left_partitions(spark, table_path, rewrite, content, partition_column)


def _clear_left_partitions(
    spark: SparkSession, table_path: str, rewrite: str, content: DataFrame, partition_column: str
) -> None:
    """Empty the touched partitions that no row is left in; a dynamic overwrite doesn't replace those."""
    filled = content.select(F.col(partition_column).cast("string").alias("value"))
    left = spark.read.parquet(os.path.join(rewrite, "touched")).exceptAll(filled.distinct())
    empty = spark.createDataFrame([], content.drop(partition_column).schema)
    for row in left.collect():
        empty.write.mode("overwrite").parquet(_partition_folder(table_path, partition_column, row.value))


def _partition_folder(table_path: str, column: str, value: str | None) -> str:
    return os.path.join(table_path, f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}")


# Stored layouts; the partition column is read back last.
FACT_REVIEWS_STORED = (
    "review_id string, facility_id string, rating bigint, review_text string, "
    "extracted_at timestamp, loaded_at timestamp, review_date date"
)
RANKS_STORED = (
    "facility_id string, review_id string, rank_position bigint, rank_source string, "
    "review_text string, author_name string, rating bigint, extracted_at timestamp, loaded_at timestamp"
)
DIM_STORED = (
    "facility_id string, facility_type string, facility_name string, address string, "
    "google_map_url string, fid string, first_seen_at timestamp, updated_at timestamp, "
    "winner_extracted_at timestamp, winner_loaded_at timestamp, winner_source_run_id string, "
    "winner_raw_object_uri string"
)


def read_stored(spark: SparkSession, table_path: str, ddl: str) -> DataFrame:
    """Read a stored mart with its fixed layout, rows that wait to be merged included."""
    stored = spark.read.schema(ddl).parquet(table_path)
    waiting = _waiting_parts(spark, table_path)
    if not waiting:
        return stored
    _, _, latest = _MARTS[ddl]
    return latest(stored.unionByName(spark.read.schema(ddl).parquet(*waiting))).select(*stored.columns)


def create_empty(spark: SparkSession, table_path: str, ddl: str, partition_column: str | None = None) -> None:
    """Create an empty stored mart if the folder does not exist yet."""
    if os.path.exists(table_path):
        return
    writer = spark.createDataFrame([], ddl).write.mode("ignore")
    if partition_column:
        writer = writer.partitionBy(partition_column)
    writer.parquet(table_path)


def _merge_rows(spark: SparkSession, table_path: str, ddl: str, batch: DataFrame) -> int:
    """Upsert rows in a mart's stored layout; returns the number of changed rows."""
    keys, partition_column, latest = _MARTS[ddl]
    finish_rewrites(spark, table_path, keys, partition_column)
    stored = spark.read.schema(ddl).parquet(table_path)
    touched = stored.join(batch.select(*keys), keys, "left_semi")
    merged = latest(touched.unionByName(batch.select(*stored.columns)))
    changed = _new_rows(merged.select(*stored.columns), touched, stored.columns)
    return _rewrite_partitions(spark, table_path, stored, keys, changed, partition_column)


def _waiting_parts(spark: SparkSession, table_path: str) -> list[str]:
    """Folders with rows that are not merged into the mart yet."""
    files, folder = file_system(spark, table_path.rstrip("/") + ".waiting")
    if not files.exists(folder):
        return []
    parts = [status.getPath() for status in files.listStatus(folder)]
    return [p.toString() for p in parts if not files.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_merged"))]


def _bytes(spark: SparkSession, path: str) -> int:
    files, folder = file_system(spark, path)
    return files.getContentSummary(folder).getLength()


def add_rows(spark: SparkSession, table_path: str, ddl: str, batch: DataFrame, made: set[str]) -> None:
    """Add rows in a mart's stored layout; adding them again changes nothing that ``read_stored`` gives.

    ``made`` collects the waiting parts of one run, which are removed once they are merged.
    """
    keys, partition_column, _ = _MARTS[ddl]
    finish_rewrites(spark, table_path, keys, partition_column)
    part = os.path.join(table_path.rstrip("/") + ".waiting", uuid.uuid4().hex)
    made.add(os.path.basename(part))
    batch.write.parquet(part)
    if sum(_bytes(spark, p) for p in _waiting_parts(spark, table_path)) >= _bytes(spark, table_path):
        merge_waiting(spark, table_path, ddl, made)


def merge_waiting(spark: SparkSession, table_path: str, ddl: str, made: Collection[str] = ()) -> int:
    """Merge all waiting rows into the mart; returns the number of changed rows."""
    waiting = _waiting_parts(spark, table_path)
    if not waiting:
        return 0
    _, _, latest = _MARTS[ddl]
    changed = _merge_rows(spark, table_path, ddl, latest(spark.read.schema(ddl).parquet(*waiting)))
    files, _ = file_system(spark, table_path)
    for part in waiting:
        _mark(spark, files, part, "_merged")
        if os.path.basename(part) in made:
            files.delete(spark._jvm.org.apache.hadoop.fs.Path(part), True)
    return changed


def merge_fact_reviews(spark: SparkSession, table_path: str, staging_rows: DataFrame) -> int:
    """Upsert review staging rows into a stored fact_reviews (partitioned by review_date)."""
    return _merge_rows(spark, table_path, FACT_REVIEWS_STORED, marts.dedupe_reviews(staging_rows))


def merge_relevance_ranks(spark: SparkSession, table_path: str, staging_rows: DataFrame) -> int:
    """Upsert SERP staging rows into a stored fact_review_relevance_ranks."""
    return _merge_rows(spark, table_path, RANKS_STORED, marts.dedupe_ranks(staging_rows))


def dim_with_winners(observations: DataFrame) -> DataFrame:
    """dim_facilities plus the ordering keys of each facility's winning observation."""
    return _dim_of_observations(
        observations.withColumns({"first_seen_at": F.col("extracted_at"), "updated_at": F.col("loaded_at")}))


def _dim_of_observations(observations: DataFrame) -> DataFrame:
    """The dimension of observations that each carry a time range."""
    grouped = observations.groupBy("facility_id").agg(
        F.max(F.struct(*marts.FACILITY_VERSION_ORDER)).alias("_w"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("updated_at").alias("updated_at"),
    )
    return grouped.select(
        "facility_id",
        *[F.col(f"_w.{c}").alias(c) for c in marts.FACILITY_ATTRIBUTES],
        "first_seen_at", "updated_at",
        F.col("_w.extracted_at").alias("winner_extracted_at"),
        F.col("_w.loaded_at").alias("winner_loaded_at"),
        F.col("_w.source_run_id").alias("winner_source_run_id"),
        F.col("_w.raw_object_uri").alias("winner_raw_object_uri"),
    )


def _latest_dim_rows(dim: DataFrame) -> DataFrame:
    """One row for each facility of several stored dimension rows.

    Each row counts as its winning observation, with that one's ordering keys; first and
    last times ride along so that the merged aggregate keeps the whole range.
    """
    return _dim_of_observations(dim.select(
        "facility_id", *marts.FACILITY_ATTRIBUTES,
        F.col("winner_extracted_at").alias("extracted_at"),
        F.col("winner_loaded_at").alias("loaded_at"),
        F.col("winner_source_run_id").alias("source_run_id"),
        F.col("winner_raw_object_uri").alias("raw_object_uri"),
        "first_seen_at", "updated_at",
    ))


def merge_dim_facilities(spark: SparkSession, table_path: str, observations: DataFrame) -> int:
    """Upsert facility observations into a stored dimension with winner bookkeeping."""
    return _merge_rows(spark, table_path, DIM_STORED, dim_with_winners(observations))


# Of each stored layout: its key, its partition column, and how several rows of a key become one.
_MARTS = {
    FACT_REVIEWS_STORED: (["facility_id", "review_id"], "review_date", marts.dedupe_reviews),
    RANKS_STORED: (["facility_id", "review_id", "rank_source"], None, marts.dedupe_ranks),
    DIM_STORED: (["facility_id"], None, _latest_dim_rows),
}


def split_by_load_time(raw: DataFrame, at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Raw rows loaded before ``at`` and those loaded at or after it."""
    return raw.filter(F.col("loaded_at") < F.lit(at)), raw.filter(F.col("loaded_at") >= F.lit(at))
