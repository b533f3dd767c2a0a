"""Builders for small raw tables used across tests."""

from __future__ import annotations

import datetime as dt
import json

UTC = dt.timezone.utc
WHITE_SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
RAW_DDL = (
    "source_run_id string, raw_object_uri string, raw_payload string, source_system string, "
    "extracted_at timestamp, loaded_at timestamp, payload_sha256 string, dataset_kind string"
)


def ts(day: int, hour: int = 0, month: int = 12) -> dt.datetime:
    return dt.datetime(2026, month, day, hour, tzinfo=UTC)


def raw_row(payload, kind="reviews", uri="gs://b/raw/o1.json", run="gh-run-1",
            extracted=None, loaded=None):
    text = payload if (payload is None or isinstance(payload, str)) else json.dumps(payload, ensure_ascii=False)
    extracted = extracted or ts(1)
    loaded = loaded or extracted + dt.timedelta(hours=1)
    return (run, uri, text, "brightdata", extracted, loaded, "abc", kind)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_DDL)


def as_set(df, cols=None):
    cols = cols or df.columns
    return {tuple(r[c] for c in cols) for r in df.collect()}


def plain(value):
    """Aware datetimes as naive UTC, the form collected rows take in a UTC session."""
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, tuple):
        return tuple(plain(v) for v in value)
    return value


def plain_set(rows):
    return {plain(tuple(r)) for r in rows}
