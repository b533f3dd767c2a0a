"""String expressions shared by the file and seed readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end, including tabs and the ideographic space.
_LEADING_WS = r"(?U)^\s+"
_TRAILING_WS = r"(?U)\s+$"

# Line boundaries recognised when taking the first line of a text.
LINE_BREAKS = "\r\n\u000b\u000c\u001c\u001d\u001e\u0085\u2028\u2029"

UTF8_BOM_BYTES = bytes([0xEF, 0xBB, 0xBF])

# Longest run id kept in raw-zone object names.
SAFE_RUN_ID_MAX = 120


def utrim(col: Column) -> Column:
    """Trim Unicode white space (tabs, full-width spaces) from both ends."""
    return F.regexp_replace(F.regexp_replace(col, _LEADING_WS, ""), _TRAILING_WS, "")


def is_blank(col: Column) -> Column:
    """True for NULL or text that is empty after Unicode trimming."""
    return F.coalesce(utrim(col) == "", F.lit(True))


def safe_run_id(col: Column) -> Column:
    """Run id usable in object names.

    Trim white space, replace every character that is not a Unicode letter or
    digit or one of ``- _ .`` by ``-``, strip ``- . _`` from both ends and keep
    the first 120 characters. May be empty.
    """
    replaced = F.regexp_replace(utrim(col), r"[^\p{L}\p{N}._-]", "-")
    stripped = F.regexp_replace(replaced, r"^[-._]+|[-._]+$", "")
    return F.substring(stripped, 1, SAFE_RUN_ID_MAX)


def strip_bom_bytes(content: Column) -> Column:
    """Binary content without one leading UTF-8 byte-order mark."""
    return F.when(
        F.substring(content, 1, 3) == F.lit(UTF8_BOM_BYTES),
        F.substring(content, 4, 2**31 - 1),
    ).otherwise(content)


def valid_utf8(content: Column) -> Column:
    """Binary content as text, byte-order marks and all; NULL when not valid UTF-8."""
    text = content.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def utf8_text(content: Column) -> Column:
    """Binary content as text after one optional BOM; NULL when not valid UTF-8."""
    return valid_utf8(strip_bom_bytes(content))


def first_line(text: Column) -> Column:
    """Text before the first line boundary."""
    return F.regexp_extract(text, f"^([^{LINE_BREAKS}]*)", 1)


def form_encode(col: Column) -> Column:
    """``application/x-www-form-urlencoded`` encoding of UTF-8 text.

    Letters, digits and ``_ . - ~`` stay; a space becomes ``+``; every other
    byte becomes ``%XX`` in upper-case hex.
    """
    encoded = F.url_encode(col)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))
