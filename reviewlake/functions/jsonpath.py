"""Column expressions for reading scraped JSON payloads.

Payloads are parsed once into Spark's VARIANT type; every field lookup after
that navigates the binary value on the JVM, inside whole-stage codegen.

Field values follow one rule everywhere: a value counts as text only when it
is a JSON string, number or boolean. Numbers read in their shortest form (the
JSON number ``4.0`` reads ``"4"``); objects, arrays and null count as absent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# Dates accepted as review dates: year, then month and day of one or two digits.
DATE_TEXT_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Ratings: ASCII digits with an optional sign.
INTEGER_TEXT_PATTERN = r"\A[+-]?[0-9]+\z"


def strip_bom(text: Column) -> Column:
    """Remove one leading byte-order mark."""
    return F.when(text.startswith(BOM), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def parse_single_json(text: Column) -> Column:
    """Parse text holding exactly one JSON value into a VARIANT, else NULL.

    One leading byte-order mark is ignored and white space may surround the
    value. The text is parsed once, as the first element of an array whose second
    is the text's own hash. As a text doesn't hold its hash, trailing junk, a
    closing bracket or a second value leave something else in second place.
    """
    from pyspark.sql import SparkSession

    from reviewlake.session import configure

    active = SparkSession.getActiveSession()
    if active is not None:
        configure(active)
    seal = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), strip_bom(text), F.lit(',"'), seal, F.lit('"]')))
    return F.when(
        F.try_variant_get(wrapped, "$[1]", "string") == seal,
        F.try_variant_get(wrapped, "$[0]", "variant"),
    )


def variant_at(value: Column, path: str) -> Column:
    """Sub-value at a JSON path such as ``$.input.url``, as VARIANT."""
    return F.try_variant_get(value, path, "variant")


def scalar_text(value: Column) -> Column:
    """Text of a VARIANT scalar (string, number, boolean); NULL otherwise."""
    kind = F.schema_of_variant(value)
    return F.when(
        ~(kind.startswith("OBJECT") | kind.startswith("ARRAY")),
        F.try_variant_get(value, "$", "string"),
    )


def string_at(value: Column, path: str) -> Column:
    """The JSON string at ``path``; every other kind of value gives NULL."""
    sub = variant_at(value, path)
    return F.when(F.schema_of_variant(sub) == "STRING", F.try_variant_get(sub, "$", "string"))


def text_at(value: Column, path: str) -> Column:
    """Text of the scalar at ``path``; objects, arrays, null and absence give NULL."""
    return scalar_text(variant_at(value, path))


def _as_path(field: str) -> str:
    return field if field.startswith("$") else "$." + field


def first_present(value: Column, fields: Sequence[str]) -> Column:
    """First field whose value counts as text; the empty string wins."""
    return F.coalesce(*[text_at(value, _as_path(f)) for f in fields])


def first_non_empty(value: Column, fields: Sequence[str]) -> Column:
    """First field whose text is not empty (white space counts as content)."""
    return F.coalesce(*[F.nullif(text_at(value, _as_path(f)), F.lit("")) for f in fields])


def first_non_empty_named(value: Column, fields: Sequence[str]) -> tuple[Column, Column]:
    """Like :func:`first_non_empty`, also returning the winning field's name."""
    texts = [F.nullif(text_at(value, _as_path(f)), F.lit("")) for f in fields]
    names = [F.when(t.isNotNull(), F.lit(f)) for t, f in zip(texts, fields)]
    return F.coalesce(*texts), F.coalesce(*names)


def element_json(value: Column) -> Column:
    """Compact JSON text of a VARIANT with keys sorted (by UTF-16 unit) at every level."""
    return F.coalesce(F.to_json(value), F.lit("null"))


def element_digest(value: Column) -> Column:
    """Lowercase hex SHA-256 of :func:`element_json`, the fallback item id."""
    return F.sha2(F.encode(element_json(value), "UTF-8"), 256)


def is_json_object(value: Column) -> Column:
    """True when the VARIANT is a JSON object; NULL values give false."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def integer_from_texts(texts: Sequence[Column]) -> Column:
    """First text that is a signed ASCII integer, as bigint; fractions fall through."""
    return F.coalesce(
        *[
            F.when(t.rlike(INTEGER_TEXT_PATTERN), t.try_cast("bigint"))
            for t in texts
        ]
    )


def date_from_text(text: Column) -> Column:
    """A ``YYYY-M-D`` text (one- or two-digit month and day) as a date, else NULL."""
    return F.when(text.rlike(DATE_TEXT_PATTERN), text.try_cast("date"))
