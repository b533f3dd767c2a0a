"""From dropped files to raw rows: validation, naming, manifests, loads, replays.

The input of every step is a binary-file listing with the columns of Spark's
``binaryFile`` source (path, modificationTime, length, content), so the same
code runs over ``spark.read.format("binaryFile")`` scans of a drop folder or of
the raw zone. All checks are JVM-side expressions; joins between objects and
their manifest sidecars are equi-joins on unique paths.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import jsonpath as J
from reviewlake.functions import text as TX
from reviewlake.functions.fields import DATASET_KINDS, RAW_TABLE_BY_KIND, SOURCE_SYSTEM

MANIFEST_SUFFIX = ".manifest.json"
SUPPORTED_SUFFIXES = ("json", "csv")
CONTENT_TYPES = {"json": "application/json", "csv": "text/csv"}
# A line whose cells are all empty or white space, plain or in quotes; a last quote may stay open.
_BLANK_CELL = r'(?:"\s*+"\s*+|"\s*+\z|\s*+)'
BLANK_CSV_LINE = rf"(?U)\A{_BLANK_CELL}(?:,{_BLANK_CELL})*+\z"


def _kind_map(col: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in RAW_TABLE_BY_KIND.items() for x in kv])
    return mapping[col]


def drop_folder_parts(path: Column) -> tuple[Column, Column, Column]:
    """Kind folder, run folder and file suffix of a drop-folder path.

    Kind and run are the two folder names after ``/incoming/``; the suffix is
    the file name after its last dot ('' when there is none).
    """
    kind = F.regexp_extract(path, r"/incoming/([^/]*)/", 1)
    run = F.regexp_extract(path, r"/incoming/[^/]*/([^/]*)/", 1)
    name = F.substring_index(path, "/", -1)
    suffix = F.when(name.contains("."), F.substring_index(name, ".", -1)).otherwise(F.lit(""))
    return kind, run, suffix


def json_payload_ok(content: Column) -> Column:
    """Bytes are UTF-8 (after one optional BOM) holding exactly one JSON value."""
    return F.coalesce(J.parse_single_json(TX.valid_utf8(content)).isNotNull(), F.lit(False))


def csv_header_ok(content: Column) -> Column:
    """UTF-8 text whose first line has at least one non-blank cell."""
    text = TX.utf8_text(content)
    return F.coalesce((F.length(text) > 0) & ~TX.first_line(text).rlike(BLANK_CSV_LINE), F.lit(False))


def reject_reason(path: Column, content: Column) -> Column:
    """First failing check of a dropped file, or NULL when it may enter the raw zone."""
    kind, _run, suffix = drop_folder_parts(path)
    lower = F.lower(suffix)
    return (
        F.when(~kind.isin(*DATASET_KINDS), F.lit("unknown_kind"))
        .when(~lower.isin(*SUPPORTED_SUFFIXES), F.lit("unsupported_suffix"))
        .when((lower == "json") & ~json_payload_ok(content), F.lit("invalid_json"))
        .when((lower == "csv") & ~csv_header_ok(content), F.lit("invalid_csv"))
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Per dropped file: its kind folder, whether it may enter the raw zone, and why not."""
    kind, _run, _suffix = drop_folder_parts(F.col("path"))
    reason = reject_reason(F.col("path"), F.col("content"))
    return files.select(
        "path", kind.alias("dataset_kind"), reason.isNull().alias("accepted"), reason.alias("reason")
    )


def iso_utc_text(ts: Column) -> Column:
    """``yyyy-mm-ddThh:mm:ss``, then ``.ffffff`` when microseconds are not zero, then Z."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) % 1_000_000
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(base, frac, F.lit("Z"))


def catalog_objects(files: DataFrame) -> DataFrame:
    """Describe each accepted file as a raw object with its deterministic name.

    Files whose run id has no safe character are left out. Columns: path,
    source_run_id, dataset_kind, object_name, content_type, sha256, byte_size,
    extracted_at_text, plus ``extracted_at`` and ``content`` for landing.
    """
    kind, run, suffix = drop_folder_parts(F.col("path"))
    ext = F.lower(suffix)
    accepted = files.filter(reject_reason(F.col("path"), F.col("content")).isNull())
    described = accepted.select(
        "path",
        run.alias("source_run_id"),
        kind.alias("dataset_kind"),
        TX.safe_run_id(run).alias("safe_run_id"),
        F.sha2(F.col("content"), 256).alias("sha256"),
        F.length("content").cast("bigint").alias("byte_size"),
        ext.alias("ext"),
        F.col("modificationTime").alias("extracted_at"),
        "content",
    ).filter(F.col("safe_run_id") != "")
    ts = F.col("extracted_at")
    object_name = F.concat(
        F.lit("raw/"), F.col("dataset_kind"), F.lit("/"), F.date_format(ts, "yyyy/MM/dd"),
        F.lit("/source_run_id="), F.col("safe_run_id"), F.lit("/"),
        F.date_format(ts, "yyyyMMdd'T'HHmmss'Z'"), F.lit("_"), F.substring("sha256", 1, 12),
        F.lit("."), F.col("ext"),
    )
    content_type = F.when(F.col("ext") == "json", F.lit(CONTENT_TYPES["json"])).otherwise(
        F.lit(CONTENT_TYPES["csv"])
    )
    return described.select(
        "path", "source_run_id", "dataset_kind", object_name.alias("object_name"),
        content_type.alias("content_type"), "sha256", "byte_size",
        iso_utc_text(ts).alias("extracted_at_text"), "extracted_at", "content",
    )


def manifest_json(catalog: DataFrame) -> Column:
    """The eight-field sidecar manifest of a catalogued object, as JSON text."""
    return F.to_json(F.struct(
        F.col("source_run_id"), F.col("dataset_kind"), F.col("object_name"),
        F.col("content_type"), F.col("sha256"), F.col("byte_size"),
        F.col("extracted_at_text").alias("extracted_at"), F.col("path").alias("source_file"),
    ))


def raw_rows_from_catalog(catalog: DataFrame, bucket: str, loaded_at: dt.datetime) -> DataFrame:
    """Raw rows for catalogued objects, one per object, no deduplication."""
    return catalog.select(
        _kind_map(F.col("dataset_kind")).alias("raw_table"),
        "source_run_id",
        F.concat(F.lit(f"gs://{bucket}/"), F.col("object_name")).alias("raw_object_uri"),
        TX.strip_bom_bytes(F.col("content")).cast("string").alias("raw_payload"),
        F.lit(SOURCE_SYSTEM).alias("source_system"),
        "extracted_at",
        F.lit(loaded_at).alias("loaded_at"),
        F.col("sha256").alias("payload_sha256"),
        "dataset_kind",
    )


def parsed_manifests(files: DataFrame) -> DataFrame:
    """Sidecar rows (``*.manifest.json``) with their JSON parsed (BOM ignored)."""
    sidecars = files.filter(F.col("path").endswith(MANIFEST_SUFFIX))
    doc = J.parse_single_json(TX.valid_utf8(F.col("content")))
    return sidecars.select(
        F.col("path").alias("manifest_path"),
        F.when(J.is_json_object(doc), doc).alias("doc"),
    )


def plan_loads(files: DataFrame, uri_override: Column | None = None) -> DataFrame:
    """Decide, per manifest sidecar, the raw table and object URI, or why not.

    The object URI is the first non-empty of ``uri_override`` (an expression
    over ``manifest_path``, for stores whose manifests name no location),
    ``gcs_uri``, ``raw_object_uri``, ``gs://<bucket>/<object_name>`` (both
    trimmed), else the sidecar path without its suffix. A missing ``sha256``
    becomes ''.
    """
    manifests = parsed_manifests(files)
    doc = F.col("doc")
    run_id = J.text_at(doc, "$.source_run_id")
    kind = TX.utrim(J.text_at(doc, "$.dataset_kind"))
    extracted_text = J.text_at(doc, "$.extracted_at")
    extracted = extracted_text.try_cast("timestamp")
    bucket = TX.utrim(J.text_at(doc, "$.bucket"))
    object_name = TX.utrim(J.text_at(doc, "$.object_name"))
    built = F.when(
        (F.coalesce(bucket, F.lit("")) != "") & (F.coalesce(object_name, F.lit("")) != ""),
        F.concat(F.lit("gs://"), bucket, F.lit("/"), object_name),
    )
    own = F.expr(f"substring(manifest_path, 1, length(manifest_path) - {len(MANIFEST_SUFFIX)})")
    override = F.nullif(uri_override, F.lit("")) if uri_override is not None else F.lit(None).cast("string")
    uri = F.coalesce(
        override,
        F.nullif(J.text_at(doc, "$.gcs_uri"), F.lit("")),
        F.nullif(J.text_at(doc, "$.raw_object_uri"), F.lit("")),
        built,
        own,
    )
    # A manifest is unusable when it is not an object, names no run, or has no
    # readable extraction time.
    unparsable = doc.isNull() | run_id.isNull() | extracted.isNull()
    reason = F.when(unparsable, F.lit("unparsable_manifest")).when(
        ~F.coalesce(kind.isin(*DATASET_KINDS), F.lit(False)), F.lit("unknown_kind")
    )
    planned = manifests.select(
        "manifest_path",
        run_id.alias("source_run_id"),
        kind.alias("dataset_kind"),
        uri.alias("raw_object_uri"),
        F.coalesce(J.text_at(doc, "$.sha256"), F.lit("")).alias("payload_sha256"),
        extracted.alias("extracted_at"),
        reason.alias("reason"),
    )
    return planned.select(
        "manifest_path", "source_run_id", "dataset_kind",
        F.when(F.col("reason").isNull(), _kind_map(F.col("dataset_kind"))).alias("raw_table"),
        "raw_object_uri", "payload_sha256", "extracted_at",
        F.col("reason").isNull().alias("accepted"), "reason",
    )


def _objects(files: DataFrame) -> DataFrame:
    return files.filter(~F.col("path").endswith(MANIFEST_SUFFIX)).select(
        F.col("path").alias("object_path"), "content", "length"
    )


def _raw_rows(joined: DataFrame, loaded_at: dt.datetime, uri: Column, more: list[str] | None = None) -> DataFrame:
    return joined.select(
        "raw_table",
        "source_run_id",
        uri.alias("raw_object_uri"),
        TX.strip_bom_bytes(F.col("content")).cast("string").alias("raw_payload"),
        F.lit(SOURCE_SYSTEM).alias("source_system"),
        "extracted_at",
        F.lit(loaded_at).alias("loaded_at"),
        "payload_sha256",
        "dataset_kind",
        *(more or []),
    )


def load_from_plans(files: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Raw rows for accepted plans whose object URI names a stored object."""
    plans = plan_loads(files).filter("accepted")
    joined = plans.join(_objects(files), plans["raw_object_uri"] == F.col("object_path"))
    return _raw_rows(joined, loaded_at, F.col("raw_object_uri"))


def plans_without_object(files: DataFrame) -> DataFrame:
    """Accepted plans whose object is not in the listing (nothing to load)."""
    plans = plan_loads(files).filter("accepted")
    return plans.join(_objects(files), plans["raw_object_uri"] == F.col("object_path"), "left_anti")


def replay_objects(files: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Raw rows for every stored object whose own sidecar is accepted.

    The object's path is its URI; the hash is not checked. Objects without a
    sidecar are skipped (see :func:`objects_without_manifest`).
    """
    plans = plan_loads(files).filter("accepted").drop("raw_object_uri")
    objects = _objects(files).withColumn(
        "manifest_path", F.concat(F.col("object_path"), F.lit(MANIFEST_SUFFIX))
    )
    joined = objects.join(plans, "manifest_path")
    return _raw_rows(joined, loaded_at, F.col("object_path"))


def objects_without_manifest(files: DataFrame) -> DataFrame:
    """Stored objects that have no sidecar manifest."""
    sidecars = files.filter(F.col("path").endswith(MANIFEST_SUFFIX)).select(
        F.col("path").alias("manifest_path")
    )
    objects = _objects(files).withColumn(
        "manifest_path", F.concat(F.col("object_path"), F.lit(MANIFEST_SUFFIX))
    )
    return objects.join(sidecars, "manifest_path", "left_anti").select("object_path")


def zone_consistency(files: DataFrame) -> DataFrame:
    """Objects vs. sidecars: presence on each side and hash and size agreement."""
    objects = _objects(files).select(
        "object_path", F.sha2(F.col("content"), 256).alias("_sha"), F.col("length").alias("_len")
    )
    manifests = parsed_manifests(files).select(
        F.expr(f"substring(manifest_path, 1, length(manifest_path) - {len(MANIFEST_SUFFIX)})").alias("object_path"),
        "doc",
    )
    joined = objects.withColumn("_o", F.lit(True)).join(
        manifests.withColumn("_m", F.lit(True)), "object_path", "full_outer"
    )
    both = F.col("_o").isNotNull() & F.col("doc").isNotNull()
    sha = J.text_at(F.col("doc"), "$.sha256")
    size = J.text_at(F.col("doc"), "$.byte_size")
    return joined.select(
        "object_path",
        F.col("_o").isNotNull().alias("has_object"),
        F.col("_m").isNotNull().alias("has_manifest"),
        F.when(both, F.coalesce(sha == F.col("_sha"), F.lit(False))).alias("sha_matches"),
        F.when(both, F.coalesce(size.try_cast("bigint") == F.col("_len"), F.lit(False))).alias("size_matches"),
    )


def latest_loads(raw: DataFrame) -> DataFrame:
    """Drop repeated loads: of rows that differ in load time and digest only, the one loaded last stays.

    Payloads are compared without one leading byte-order mark; NULL equals NULL.
    Of equal load times the greatest digest wins, then the greatest payload.
    Marts built from the result are the same, as a later load only renews load times.
    """
    same = [c for c in raw.columns if c not in ("loaded_at", "payload_sha256", "raw_payload")]
    content = F.sha2(J.strip_bom(F.col("raw_payload")), 256)
    latest = F.max(F.struct("loaded_at", "payload_sha256", "raw_payload")).alias("latest")
    found = raw.groupBy(*same, content.alias("_content")).agg(latest)
    return found.select(*[F.col(c if c in same else f"latest.{c}").alias(c) for c in raw.columns])


def _listed_manifests(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Entries with what their manifest says, where there is one."""
    beside = F.concat("path", F.lit(MANIFEST_SUFFIX))
    named = entries.select("path", F.coalesce("manifest_uri", beside).alias("manifest_uri"))
    return named.join(plan_loads(files).drop("raw_object_uri").withColumnRenamed("manifest_path", "manifest_uri"), "manifest_uri", "left")


def replay_listed_objects(files: DataFrame, entries: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Raw rows for listed objects, each with the manifest that its entry names.

    ``entries`` have an object's ``path`` and the ``manifest_uri``; where that is NULL the
    sidecar beside the object counts. ``files`` lists objects and manifests,
    wherever they lie. The object's path is its URI, whatever the manifest says.
    """
    accepted = _listed_manifests(files, entries).filter("accepted")
    joined = accepted.join(_objects(files), F.col("path") == F.col("object_path"))
    return _raw_rows(joined, loaded_at, F.col("object_path"), ["manifest_uri"])


def unusable_entries(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Listed objects that can't be replayed, and why: ``path, manifest_uri, reason``."""
    found = _listed_manifests(files, entries).join(
        _objects(files).select(F.col("object_path").alias("path"), F.lit(True).alias("_stored")), "path", "left")
    reason = F.when(F.col("accepted").isNull(), "missing_manifest").otherwise(F.col("reason"))
    reason = F.coalesce(reason, F.when(F.col("_stored").isNull(), "missing_object"))
    return found.select("path", "manifest_uri", reason.alias("reason")).filter("reason is not null")
