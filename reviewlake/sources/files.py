"""Readers for CSV inputs: seed lists and legacy extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators.ordinals import with_ordinal
from reviewlake.session import configure

BOM = "\ufeff"

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "enforceSchema": "false",
}


def _strip_header_bom(df: DataFrame) -> DataFrame:
    first = df.columns[0] if df.columns else None
    if first is not None and first.startswith(BOM):
        return df.withColumnRenamed(first, first[len(BOM):])
    return df


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """A seed list: every cell a string, plus ``row_index`` (1-based file order).

    A leading byte-order mark on the header is dropped. Multi-line CSV cannot be
    split inside a file, so files are read whole; rows keep their order within
    each file and files follow path order.
    """
    configure(spark)
    raw = _strip_header_bom(spark.read.options(**CSV_READ_OPTIONS).csv(path))
    cells = raw.columns
    tagged = raw.select(
        *[F.col(f"`{c}`") for c in cells],
        F.input_file_name().alias("_file"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    numbered = with_ordinal(tagged, [F.col("_file").asc(), F.col("_mid").asc()], "row_index")
    return numbered.select("row_index", *[F.col(f"`{c}`") for c in cells])


def read_legacy_csv(spark: SparkSession, path: str) -> DataFrame:
    """A legacy extract with a header row, every column read as a string.

    Reading as strings keeps leading zeros and lets keys compare as stored.
    """
    configure(spark)
    return _strip_header_bom(spark.read.options(**CSV_READ_OPTIONS).csv(path))
