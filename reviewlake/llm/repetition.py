"""Quality rules on repetition: how much of a text lies in repeated word runs and lines.

Web text that repeats itself (menus, spam, templates) harms a language model.
For each run length the operator hashes all word runs of a text with a rolling
hash, finds those that occurred earlier in it, and measures the share of word
characters these repeats cover, as in the rules of Rae et al. (2021), "Scaling Language
Models". Every text is measured whole, alone, in the task that read it: there
is no shuffle, and no source or group of copies can make a task heavier.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import text as T
from reviewlake.sources.tables import read_table

# Largest share of word characters that may lie in repeated runs of so many
# words: the limits of the paper above.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# Largest share of lines, and of word characters, in lines that came before.
LINE_LIMIT = 0.30
LINE_CHARS_LIMIT = 0.20

# Below so many words, or with over so many percent of the words in repeated
# 5-word runs, a text fails whatever else it holds.
MIN_WORDS = 10
REPEAT_WORDS = 5
MAX_REPEAT_PERCENT = 20

_SYMBOLS = b"#*$%&|<>"


def _measure(rows, data, offsets, key):
    n = len(rows)
    starts, ends, owner = T.spans(data, offsets, T.ASCII_SPACE)
    span_hash = T.SpanHash(data)
    # Code points up to each byte: all bytes but UTF-8 continuation bytes start one.
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    chars = points[ends] - points[starts]
    words = span_hash(starts, ends)
    salt = T.mixed(np.arange(1, n + 1, dtype=np.uint64))
    word_chars = T.per_row(owner, n, chars)
    share = np.maximum(word_chars, 1)

    symbol = np.isin(data, np.frombuffer(_SYMBOLS, np.uint8))
    symbol_rows = np.searchsorted(offsets, np.flatnonzero(symbol), "right") - 1

    line_starts, line_ends, line_owner = T.spans(data, offsets, b"\n")
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_owner = (x[with_word] for x in (line_starts, line_ends, line_owner))
    _, earliest = np.unique(span_hash(line_starts, line_ends) ^ salt[line_owner], return_index=True)
    later = np.ones(len(line_starts), bool)
    later[earliest] = False
    line_chars = points[line_ends] - points[line_starts]

    columns = {
        "n_words": T.per_row(owner, n),
        "word_chars": word_chars,
        "n_symbols": T.per_row(symbol_rows, n),
        "n_dup_lines": T.per_row(line_owner[later], n),
        "n_lines": T.per_row(line_owner, n),
        "dup_line_chars": T.per_row(line_owner[later], n, line_chars[later]) / share,
    }
    for length in RUN_LIMITS:
        runs, first = T.window_hashes(words, owner, length)
        twice, again = T.repeated(runs ^ salt[owner[first]])
        if length == REPEAT_WORDS:
            columns["n_repeat_words"] = T.per_row(owner[T.covered(first[twice], length, len(words))], n)
        inside = T.covered(first[again], length, len(words))
        columns[f"dup_{length}_chars"] = T.per_row(owner[inside], n, chars[inside]) / share
    return pa.RecordBatch.from_arrays(
        [rows.column(key), *(pa.array(v) for v in columns.values())], [key, *columns]
    )


def repetition_measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure repetition in every text of ``docs``.

    Words are runs of anything but ASCII white space. Returns one row per input
    row: ``key``; the counts ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal
    to an earlier line) and ``n_repeat_words`` (words in 5-word runs found twice
    or more, first included); and the shares of word characters inside lines and
    runs that occurred before (``dup_line_chars``, ``dup_5_chars`` to ``dup_10_chars``).
    A null or empty text has 0 everywhere. Repeated rows and keys, null keys and
    an empty table are fine; other columns of ``docs`` are not returned.
    """
    schema = T.keyed_schema(docs, key, ", ".join([
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_lines long",
        "dup_line_chars double, n_repeat_words long", *(f"dup_{k}_chars double" for k in RUN_LIMITS),
    ]))
    return T.map_blocks(docs.select(key, text), text, schema, lambda r, d, o: _measure(r, d, o, key))


def repetition_verdict(measures: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the rows of :func:`repetition_measures`.

    ``base_failed``: under 10 words, or over 20 % of the words in repeated
    5-word runs. ``kept``: not so, and within every limit on repeated characters.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    within = (F.col("n_dup_lines") <= LINE_LIMIT * F.col("n_lines")) & (F.col("dup_line_chars") <= LINE_CHARS_LIMIT)
    for length, limit in RUN_LIMITS.items():
        within &= F.col(f"dup_{length}_chars") <= limit
    return measures.withColumn("base_failed", failed).withColumn("kept", ~failed & within)


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    found = repetition_verdict(repetition_measures(read_table(spark, tables_dir, "documents")))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *(c for c in found.columns if c not in first))
