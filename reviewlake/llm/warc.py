"""Content-addressed web archive.

An archive folder holds two tables. ``payloads`` stores the bytes of each
distinct page once, under their SHA-256 digest. ``headers`` stores the exact
header block of every WARC record, HTTP headers included, with the digest of its payload. Joining both
by digest gives the original records back. All of it is DataFrame work: copies
of a page meet in a partially aggregated ``max``, so a page copied into a third
of all records costs one row for each task, and reading joins slim records to
unique digests, which adaptive execution can split.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.session import checkpoint_dir
from reviewlake.sources.tables import read_table

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_LINE = "\r\n"
# Pages come without the headers they were served with, so each record gets the least that a reader needs.
HTTP_HEADERS = f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE * 2}"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(hex_digest: Column) -> Column:
    """Base32 form of a digest given in hexadecimal; its length must be a multiple of 10."""
    # Five hexadecimal digits hold the 20 bits of four letters.
    groups = F.regexp_extract_all(hex_digest, F.lit("(.{5})"), F.lit(1))

    def letters(group: Column) -> Column:
        bits = F.conv(group, 16, 10).cast("int")
        return F.concat(*[
            F.substring(F.lit(_BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)
        ])

    return F.array_join(F.transform(groups, letters), "")


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, smallest_revisit: int = 0, captured_at: dt.datetime | None = None) -> None:
    """Write one WARC record for each row of ``pages`` (page_id, url, html) to a new ``folder``.

    Of the records with equal payloads of at least ``smallest_revisit`` bytes,
    the one with the largest page_id is a response and the others are revisits
    of it; smaller payloads are responses all. Rows that repeat that page_id are
    responses too, and a null page_id counts as smaller than any. A null html is
    an empty payload and a null url an empty one. An empty table gives an empty
    archive. Other columns of ``pages`` are ignored. All records are dated
    ``captured_at``, a time with a zone; by default, now.
    """
    date = (captured_at or dt.datetime.now(dt.UTC)).astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    stored = records.groupBy("digest").agg(
        F.max("page_id").alias("origin"), F.first("payload").alias("payload"))
    stored.write.parquet(os.path.join(folder, "payloads"))
    origins = pages.sparkSession.read.parquet(os.path.join(folder, "payloads")).select(
        "digest", "origin", F.length("payload").alias("size"), base32(F.sha1("payload")).alias("sha1"))
    slim = records.select("page_id", "url", "digest")
    revisit = (F.col("size") >= smallest_revisit) & ~F.col("page_id").eqNullSafe(F.col("origin"))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.coalesce(F.regexp_replace("url", r"[\r\n]", ""), F.lit(""))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("origin")))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", (F.when(revisit, 0).otherwise(F.col("size")) + len(HTTP_HEADERS)).cast("string")),
    ]
    # concat_ws leaves out a null, and with it the field that a response lacks.
    lines = F.concat_ws(_LINE, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])
    headers = slim.join(origins, "digest").select(
        "page_id", "url", "digest", F.concat(lines, F.lit(_LINE * 2 + HTTP_HEADERS)).cast("binary").alias("header"))
    headers.write.parquet(os.path.join(folder, "headers"))


def _field(name: str) -> Column:
    found = F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: ([^\r]*)", 1)
    return F.when(found != "", found)


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Records of an archive without payloads: page_id, url, digest, header, record_type, payload_digest, refers_to."""
    return spark.read.parquet(os.path.join(folder, "headers")).select(
        "page_id", "url", "digest", "header",
        _field("WARC-Type").alias("record_type"),
        F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        F.regexp_extract(_field("WARC-Refers-To"), r"^<urn:page:(-?\d+)>$", 1).try_cast("long").alias("refers_to"),
    )


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct payloads of an archive by digest; one whose bytes don't match its digest fails the job."""
    intact = F.sha2("payload", 256) == F.col("digest")
    return spark.read.parquet(os.path.join(folder, "payloads")).select(
        "digest", F.when(intact, F.col("payload")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")).alias("payload"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Original records: the header fields, the full ``payload`` and ``record``, the WARC record's bytes."""
    joined = read_headers(spark, folder).join(read_payloads(spark, folder), "digest")
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return joined.withColumn("record", F.concat("header", body, F.lit((_LINE * 2).encode())))


def describe_records(records: DataFrame) -> DataFrame:
    """Length and digest of each rebuilt record's payload; one that its header doesn't describe fails the job."""
    response = F.col("record_type") == "response"
    body = F.length("record") - F.length("header") - len(_LINE * 2)
    same = (base32(F.sha1("payload")) == F.col("payload_digest")) & (
        body == F.when(response, F.length("payload")).otherwise(0)) & (
        body + len(HTTP_HEADERS) == _field("Content-Length").cast("int"))
    return records.select(
        "page_id", F.length("payload").cast("long").alias("payload_bytes"),
        F.when(same, F.col("payload_digest")).otherwise(F.raise_error(F.lit("header and payload differ"))).alias(
            "payload_digest"),
        "record_type", "refers_to", "url")


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in the shared folder, rebuild the original records and describe each."""
    folder = os.path.join(checkpoint_dir(spark), f"archive-{uuid.uuid4().hex}")
    write_archive(read_table(spark, tables_dir, "pages"), folder)
    return describe_records(read_records(spark, folder))
