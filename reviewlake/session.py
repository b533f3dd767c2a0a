"""Session settings the library relies on, and shared storage locations."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job needs: all dates and names are computed in UTC, JSON payloads
# with a repeated key parse (the last value wins) instead of failing, and Python
# workers get rows in batches of few bytes, however long the texts are.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the library's semantics depend on."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting it from the session conf.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``. Only a local-mode session without that setting
    gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    local = tempfile.mkdtemp(prefix="reviewlake-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.reviewlake.warehouse`` wins; otherwise a ``reviewlake`` folder under
    ``spark.sql.warehouse.dir``.
    """
    explicit = spark.conf.get("spark.reviewlake.warehouse", None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base.rstrip("/"), "reviewlake")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path in its form."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark can read."""
    files, found = file_system(spark, path)
    return files.exists(found)


def materialize(df):
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Cuts lineage like ``checkpoint()`` but through the ordinary adaptive write
    path, so later reads see one fixed result even if inputs are rewritten. The
    folder goes when the application ends, as results may be read until then.
    """
    import uuid

    spark = df.sparkSession
    base = checkpoint_dir(spark)
    path = os.path.join(base, "materialized", uuid.uuid4().hex)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
