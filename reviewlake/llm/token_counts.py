"""Token counts of the sections of a text.

Counting tokens section by section gives wrong sums, as a tokenizer may join
characters across a border. Here each whole text is encoded once, every token is
mapped back to the characters it covers, and these spans are joined to the
sections by place. A token that crosses a border counts for one section only, by
a stated rule, so the counts of a text add up to its tokens.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reviewlake.llm import text as T
from reviewlake.llm.bpe import Encoder, Vocabulary, default_vocabulary
from reviewlake.sources.tables import read_table


def section_tokens(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text",
                   rule: str = "first") -> DataFrame:
    """Count the tokens of each line of every whole text.

    Returns a row for each section: ``key``, ``section`` (from 1), ``start`` and
    ``end`` (code points in the text; a line holds its line break) and
    ``n_tokens``. By ``rule``, a token that covers several sections counts for the
    ``first`` or the ``last`` of them. A text that is null or empty has one empty
    section. Repeated rows and keys give repeated sections. Other columns of
    ``docs`` are not returned.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"unknown rule {rule!r}")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]):
        encoder, content = Encoder(shared.value), shared.value.content
        sizes = np.zeros(max(content) + 1, np.int64)
        sizes[list(content)] = list(map(len, content.values()))
        for rows, data, offsets in T.blocks(batches, text):
            ends, whole = offsets.tolist(), data.tobytes()
            encoded = encoder.encode([whole[a:b].decode() for a, b in zip(ends, ends[1:], strict=False)])
            spans = np.cumsum(sizes[np.frombuffer(b"".join(encoded), "<u4")])
            places = np.r_[0, spans[:-1]] if rule == "first" and len(spans) else spans - 1
            breaks = np.flatnonzero(data == 10) + 1
            breaks = breaks[~np.isin(breaks, offsets)]
            # Sections in text order; a text without characters begins where the next one does, and comes first.
            owner = np.r_[np.arange(len(rows)), np.searchsorted(offsets, breaks, "right") - 1]
            order = np.argsort(owner, kind="stable")
            owner, starts = owner[order], np.r_[offsets[:-1], breaks][order]
            found = np.searchsorted(starts, places, "right") - 1
            points = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
            stops = np.r_[starts[1:], len(data)]
            first = np.searchsorted(owner, owner)
            yield pa.RecordBatch.from_arrays(
                [rows.column(key).take(pa.array(owner)), pa.array(np.arange(len(owner)) - first + 1),
                 pa.array(points[starts] - points[offsets[owner]]), pa.array(points[stops] - points[offsets[owner]]),
                 pa.array(np.bincount(found, minlength=len(starts)))],
                [key, "section", "start", "end", "n_tokens"])

    columns = "section long, start long, end long, n_tokens long"
    return docs.select(key, text).mapInArrow(run, T.keyed_schema(docs, key, columns))


def document_section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(read_table(spark, tables_dir, "documents"), default_vocabulary())
