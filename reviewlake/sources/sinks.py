"""Writers: table replacement and appends, object landing, CSV and JSON exports."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.session import file_system

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def assert_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the write's tasks if any listed column is NULL (Parquet does not enforce it).

    The check is an expression inside the writing stage, so it costs no extra
    pass over the data.
    """
    if not columns:
        return df
    cond: Column = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    message = "NULL in a NOT NULL column: " + ", ".join(columns)
    return df.filter(F.assert_true(cond, message).isNull())


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    cluster_by: list[str] | None = None,
    not_null: list[str] | None = None,
    layout: str = "range",
) -> int:
    """Fully replace a Parquet table (static overwrite), optionally partitioned.

    ``cluster_by`` sorts rows within each written file so Parquet min/max
    statistics can skip row groups on those keys. How a partitioned table's
    rows reach the writing tasks is chosen by ``layout``:

    - ``range``: range partitioned on (partition columns, cluster keys) into
      ``spark.sql.shuffle.partitions`` tasks. Files hold disjoint key ranges,
      tasks write contiguous runs of partitions, and a partition holding a
      large share of the rows (a backfill day) spans several tasks. The range
      bounds take a sampling pass over the input, so use it when the input is
      cheap to recompute (a shuffle output, a stored table).
    - ``rebalance``: hash on the partition columns with adaptive execution
      coalescing small partitions and splitting oversized ones; no sampling
      pass, for inputs that are expensive to recompute.

    Returns the number of rows written, observed during the write itself.
    """
    from pyspark.sql import Observation

    out = assert_not_null(df, not_null or [])
    if partition_by and layout == "rebalance":
        out = out.hint("rebalance", *partition_by)
    elif partition_by:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        out = out.repartitionByRange(tasks, *[F.col(c) for c in (*partition_by, *(cluster_by or []))])
    if cluster_by:
        out = out.sortWithinPartitions(*(partition_by or []), *cluster_by)
    # Observed last, above the exchange: the range bounds' sampling job runs
    # the plan below it and must not count rows.
    observed = Observation("written")
    out = out.observe(observed, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(observed.get["rows"])


def append_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, row_group_bytes: int | None = None,
) -> None:
    """Append rows to a Parquet table; smaller row groups let more tasks share the reading of a file."""
    writer = df.write.mode("append")
    if row_group_bytes:
        writer = writer.option("parquet.block.size", row_group_bytes)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_destination(name_or_path: str) -> str:
    """Relative export folder ``exports/<stem>`` for a table name or legacy path.

    Absolute paths and paths with ``..`` are refused.
    """
    candidate = name_or_path.strip()
    if not candidate or candidate.startswith("/") or posixpath.isabs(candidate):
        raise ValueError("export destination must be a relative path")
    parts = [p for p in candidate.replace("\\", "/").split("/") if p]
    if any(p == ".." for p in parts) or not parts:
        raise ValueError("export destination must not contain '..'")
    stem = "/".join(parts)
    if stem.lower().endswith(".csv"):
        stem = stem[: -len(".csv")]
    return posixpath.join("exports", stem)


def export_csv(df: DataFrame, root: str, name_or_path: str) -> str:
    """Write a sharded CSV export (one file per task, header in every part).

    Returns the folder written. Strings round-trip exactly: quotes are doubled,
    embedded newlines are quoted, and leading or trailing spaces are kept.
    """
    folder = posixpath.join(root, export_destination(name_or_path))
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)
    return folder


def read_csv_export(spark, folder: str, columns: list[str]) -> DataFrame:
    """Read an export back with every column as a string."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("timestampFormat", "dateFormat")}
    return spark.read.schema(schema).options(**opts).option("multiLine", "true").csv(folder)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as UTF-8 JSON lines; NULL fields are left out of each object."""
    df.write.mode("overwrite").option("ignoreNullFields", "true").json(path)


def write_matrix_document(df: DataFrame, path: str) -> int:
    """Write rows as one ``{"include": [...]}`` JSON document (a CI job matrix), in text parts.

    Joined in the order of their names, the parts in ``path`` form the document,
    so no task holds more than its share. Rows are numbered from 1 without gaps
    by their ``index`` column and keep its order. Returns the entry count.
    """
    n = df.count()
    if not n:
        df.sparkSession.createDataFrame([('{"include":[]}',)], "value string").write.mode("overwrite").text(path)
        return 0
    opening = F.when(F.col("index") == 1, '{"include":[').otherwise(",")
    ending = F.when(F.col("index") == n, "]}").otherwise("")
    ordered = df.repartitionByRange("index").sortWithinPartitions("index")
    ordered.select(F.concat(opening, F.to_json(F.struct(*df.columns)), ending).alias("value")).write.mode(
        "overwrite").text(path)
    return n


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` (binary) byte for byte to the file ``name`` under ``root``.

    Runs on the executors through ``pyarrow.fs`` (local paths, HDFS or object
    stores), so a retried task rewrites the same files with the same bytes.
    Returns one row per file with the ``path`` written.
    """
    root = root.rstrip("/")

    def write_partition(batches: Iterator) -> Iterator:
        import pandas as pd
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root)
        for batch in batches:
            written = []
            for name, content in zip(batch["name"], batch["content"]):
                target = f"{base}/{name}"
                filesystem.create_dir(posixpath.dirname(target), recursive=True)
                with filesystem.open_output_stream(target) as out:
                    out.write(bytes(content))
                written.append(target)
            yield pd.DataFrame({"path": written})

    return files.select("name", "content").mapInPandas(write_partition, "path string")


def land_objects(catalog: DataFrame, root: str) -> DataFrame:
    """Write each catalogued object byte for byte, plus its sidecar manifest.

    Returns one row per object with the path written.
    """
    from reviewlake.operators.ingest import MANIFEST_SUFFIX, manifest_json

    manifest = F.struct(F.concat("object_name", F.lit(MANIFEST_SUFFIX)).alias("name"),
                        F.encode(manifest_json(catalog), "UTF-8").alias("content"))
    both = F.array(F.struct(F.col("object_name").alias("name"), "content"), manifest)
    written = write_files(catalog.select(F.inline(both)), root)
    return written.filter(~F.col("path").endswith(MANIFEST_SUFFIX)).withColumnRenamed("path", "object_path")


def deliver_csv(df: DataFrame, root: str, legacy_path: str) -> str:
    """Export a table in parts named after a path of the old system.

    The parts of ``results/x.csv`` are ``exports/results/x-00000.csv`` and so on under
    ``root``, each with a header. Returns their pattern, ``exports/results/x-*.csv``.
    They are written elsewhere first and get their names once all are complete. Absolute paths and paths
    with ``..`` are refused, and so is a place that holds parts of an earlier export.
    """
    spark = df.sparkSession
    target = export_destination(legacy_path)
    files, pattern = file_system(spark, posixpath.join(root, f"{target}-*.csv"))
    if files.globStatus(pattern):
        raise FileExistsError(f"{pattern} holds an earlier export")
    staged = posixpath.join(root, f"{target}.parts-{uuid.uuid4().hex}")
    df.write.options(**CSV_OPTIONS, quoteAll="true").csv(staged)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    parts = sorted(s.getPath().toString() for s in files.globStatus(hadoop_path(staged, "part-*")))
    for number, part in enumerate(parts):
        if not files.rename(hadoop_path(part), hadoop_path(root, f"{target}-{number:05d}.csv")):
            raise OSError(f"{part} could not be renamed")
    files.delete(hadoop_path(staged), True)
    return f"{target}-*.csv"


def read_delivered_csv(spark, root: str, destination: str, columns: list[str]) -> DataFrame:
    """Read a delivered export back as strings; empty text comes back as NULL."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("timestampFormat", "dateFormat")}
    found = spark.read.schema(", ".join(f"`{c}` string" for c in columns)).options(
        **options, multiLine="true", lineSep="\n").csv(posixpath.join(root, destination))
    return found.select(*[F.nullif(c, F.lit("")).alias(c) for c in columns])
