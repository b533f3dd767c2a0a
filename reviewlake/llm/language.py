"""Language identification with unigram models over a public piece vocabulary.

Each language is a probability for every piece of a fixed subword vocabulary. A
word's probability is the sum over all ways to cut it into pieces, found by the
forward algorithm, so no single segmentation has to be right; a text is judged
by all its words.

Learning takes one pass over all labelled texts: each task finds the expected
count of every piece under a uniform start, and only these counts, at most the
vocabulary's size for each language, leave the task. Texts are judged where they
are read. Distinct words are worked out once in a task and remembered.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import text as T
from reviewlake.sources.tables import read_table

UNKNOWN_LANGUAGE = "und"

# Longer runs of letters are judged in parts of so many bytes. No part is then less likely than
# STRAY_BYTE ** (WORD_BYTES + 1), 1e-259, which a float still holds. Signs of 2, 3 or 4 bytes stay whole.
WORD_BYTES = 36
# Distinct words a task remembers before it starts afresh; this bounds memory only.
REMEMBERED_WORDS = 150_000
# Words whose cuts are worked out at once, and bytes of text whose words are looked up at once; these bound memory only.
WORDS_AT_ONCE = 4_000
TEXT_AT_ONCE = 500_000
# Added to each piece's count, so that a piece unseen in a language doesn't rule it out.
SMOOTHING = 0.5
# Probability of a byte that no piece covers, the same in every language.
STRAY_BYTE = 1e-7

# Words are runs of letters and of anything beyond ASCII.
_BETWEEN = bytes(b for b in range(128) if not chr(b).isalpha())
# Marks the beginning of a word in the vocabulary; a blank stands for it here.
_WORD_START = "▁"


def load_pieces(path: str) -> list[bytes]:
    """Text pieces of a SentencePiece vocabulary, each word start as a blank."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return [model.id_to_piece(i).replace(_WORD_START, " ").encode() for i in plain]


def default_pieces() -> list[bytes]:
    """The 32,000-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@dataclass
class LanguageModel:
    """``chances[piece, language]``: probability of each piece; the last row is for bytes that no piece covers."""

    pieces: list[bytes]
    languages: list[str]
    chances: np.ndarray


class _Cuts:
    """All ways to cut some words into pieces."""

    def __init__(self, tree: T.PrefixTree, stray: int, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        # Words are laid out one after the other, each behind a blank.
        sizes = ends - starts + 1
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        total = int(sizes.sum())
        owner = np.repeat(np.arange(len(starts)), sizes)
        within = np.arange(total) - self.starts[owner]
        letters = np.where(within > 0, data[np.maximum(starts[owner] + within - 1, 0)], 32) if total else data[:0]
        found = [(np.arange(total), np.arange(1, total + 1), np.full(total, stray))]
        found += tree.prefixes(letters, np.arange(total), self.ends[owner])
        self.begin, self.end, self.piece = (np.concatenate(x) for x in zip(*found, strict=True))
        self.owner = owner[self.begin]
        self._from, self._to = within[self.begin], within[self.begin] + self.end - self.begin

    def sums(self, chances: np.ndarray, backward: bool = False) -> np.ndarray:
        """Probability of each word's part before (or after) each place; places are ``begin + owner`` and so on."""
        first, sizes = self.starts + np.arange(len(self.starts)), self.ends - self.starts
        total = np.zeros((int(sizes.sum()) + len(sizes), chances.shape[1]))
        near, reached = (self.end, self._from) if backward else (self.begin, self._to)
        total[first + sizes if backward else first] = 1
        # Places equally far into their words are worked out together; each word has one of them at most.
        order = np.argsort(reached.astype(np.int16), kind="stable")
        bounds = np.searchsorted(reached[order], np.arange(int(sizes.max(initial=0)) + 2))
        steps = np.flatnonzero(np.diff(bounds))
        for step in steps[::-1] if backward else steps:
            part = order[bounds[step]:bounds[step + 1]]
            owner = self.owner[part]
            gained = total[near[part] + owner] * chances[self.piece[part]]
            words = np.flatnonzero(sizes >= step)
            for language in range(chances.shape[1]):
                total[first[words] + step, language] += np.bincount(owner, gained[:, language], len(sizes))[words]
        return total


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words of a block: (starts, ends, rows, content hashes)."""
    starts, ends, rows = T.spans(data, offsets, _BETWEEN)
    parts = -(-(ends - starts) // WORD_BYTES)
    if len(parts) and parts.max() > 1:
        nth = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + nth * WORD_BYTES
        ends, rows = np.minimum(np.repeat(ends, parts), starts + WORD_BYTES), np.repeat(rows, parts)
    return starts, ends, rows, T.SpanHash(data)(starts, ends)


def _parts(*arrays: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Equally long arrays in parts of so many elements as words are worked out at once."""
    for start in range(0, len(arrays[0]), WORDS_AT_ONCE):
        yield tuple(a[start:start + WORDS_AT_ONCE] for a in arrays)


def _piece_uses(
    batches: Iterable[pa.RecordBatch], tree: T.PrefixTree, names: list[str], even: np.ndarray,
) -> pa.RecordBatch:
    """Expected uses of each piece in the texts of each language, if pieces have the chances ``even``."""
    totals, stray = np.zeros((len(even), len(names))), len(even) - 1
    seen, letters, sizes, uses = T.SeenKeys(), [], [], np.zeros((0, len(names)))

    def settle():
        """Cut the remembered words, each once for all its uses, and add up their pieces."""
        data, size = (np.concatenate(x) if x else np.zeros(0, np.uint8) for x in (letters, sizes))
        last = np.cumsum(size, dtype=np.int64)
        for starts, ends, spoken in _parts(last - size, last, uses):
            cuts = _Cuts(tree, stray, data, starts, ends)
            before, after = cuts.sums(even)[:, 0], cuts.sums(even, backward=True)[:, 0]
            whole = before[cuts.ends + np.arange(len(cuts.ends))]
            share = before[cuts.begin + cuts.owner] * even[cuts.piece, 0] * after[cuts.end + cuts.owner] / whole[cuts.owner]
            for language in range(len(names)):
                totals[:, language] += np.bincount(cuts.piece, share * spoken[cuts.owner, language], len(totals))

    for rows, data, offsets in T.blocks(batches, "text", TEXT_AT_ONCE):
        if len(seen) > REMEMBERED_WORDS:
            settle()
            seen, letters, sizes, uses = T.SeenKeys(), [], [], np.zeros((0, len(names)))
        starts, ends, row, keys = _words(data, offsets)
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        numbers, new = seen.number(distinct)
        uses = np.concatenate([uses, np.zeros((int(new.sum()), len(names)))])
        spoken = np.searchsorted(names, rows.column("lang").to_pylist()) if len(names) else row
        uses += np.bincount(numbers[which] * len(names) + spoken[row], minlength=uses.size).reshape(uses.shape)
        begin, size = starts[first[new]], (ends - starts)[first[new]]
        letters.append(data[np.arange(int(size.sum())) + np.repeat(begin - np.cumsum(size) + size, size)])
        sizes.append(size.astype(np.uint8))
    settle()
    piece, language = np.nonzero(totals)
    return pa.RecordBatch.from_arrays(
        [pa.array(piece), pa.array(language), pa.array(totals[piece, language])], ["piece", "language", "uses"]
    )


def learn(docs: DataFrame, pieces: list[bytes], text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn piece probabilities of each language from all rows with a text and a language.

    The languages must be few: the model holds one probability for each piece
    and language, and reaches the driver and every task. Without such rows the
    model knows no language.
    """
    labelled = docs.select(F.col(lang).alias("lang"), F.lower(text).alias("text")).dropna()
    languages = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    shared = docs.sparkSession.sparkContext.broadcast((T.PrefixTree({p: i for i, p in enumerate(pieces)}), languages))
    stray, even = len(pieces), np.full((len(pieces) + 1, 1), 1 / len(pieces))
    even[stray] = STRAY_BYTE

    def count(batches: Iterable[pa.RecordBatch]):
        yield _piece_uses(batches, *shared.value, even)

    counted = T.map_batches(labelled, count, "piece long, language long, uses double")
    # At most one row for each piece and language.
    table = counted.groupBy("piece", "language").agg(F.sum("uses").alias("uses")).toPandas()
    uses = np.zeros((len(pieces) + 1, len(languages)))
    uses[table["piece"].to_numpy(int), table["language"].to_numpy(int)] = table["uses"]
    # Bytes without a piece, and the blank alone that stands before them, say nothing about a language. Their
    # chances are fixed, and their number doesn't weigh on its pieces.
    silent = [stray, *(i for i, piece in enumerate(pieces) if piece == b" ")]
    uses[silent] = 0
    chances = (uses + SMOOTHING) / (uses.sum(axis=0) + SMOOTHING * len(uses))
    chances[silent] = even[silent]
    return LanguageModel(pieces, languages, chances)


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict the language of every whole text: rows of ``key``, ``lang_pred`` and ``score``.

    ``score`` is the predicted language's share of the text's probability over
    all known languages, from 0 to 1; of equals, the first by name is taken.
    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model knows no language. One row comes out for each row of
    ``docs``, whatever its keys; other columns are not returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (T.PrefixTree({p: i for i, p in enumerate(model.pieces)}), model.chances))
    stray, known = len(model.pieces), len(model.languages)

    def judge(batches: Iterable[pa.RecordBatch]):
        tree, chances = shared.value
        seen, logs = T.SeenKeys(), np.zeros((0, known))
        for rows, data, offsets in T.blocks(batches, "_text", TEXT_AT_ONCE):
            if len(seen) > REMEMBERED_WORDS:
                seen, logs = T.SeenKeys(), np.zeros((0, known))
            starts, ends, row, keys = _words(data, offsets)
            distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
            numbers, new = seen.number(distinct)
            more = [logs]
            for part, in _parts(first[new]):
                cuts = _Cuts(tree, stray, data, starts[part], ends[part])
                more.append(np.log(cuts.sums(chances)[cuts.ends + np.arange(len(cuts.ends))]))
            logs = np.concatenate(more)
            total = np.stack([np.bincount(row, logs[numbers[which], k], len(rows)) for k in range(known)], axis=1)
            best = total.argmax(axis=1)
            share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [rows.column(key), rows.column("_spoken"), pa.array(best), pa.array(share)],
                [key, "_spoken", "_best", "_share"])

    if not known:
        return docs.select(key, F.lit(UNKNOWN_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score"))
    spoken = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    judged = T.map_batches(
        docs.select(key, F.lower(text).alias("_text"), spoken.alias("_spoken")),
        judge, T.keyed_schema(docs, key, "_spoken boolean, _best long, _share double"))
    names = F.array(*map(F.lit, model.languages))
    return judged.select(
        key,
        F.when(F.col("_spoken"), F.get(names, F.col("_best"))).otherwise(UNKNOWN_LANGUAGE).alias("lang_pred"),
        F.when(F.col("_spoken"), F.col("_share")).otherwise(0.0).alias("score"),
    )


def held_out(key: Column) -> Column:
    """Rows kept from learning, a quarter of all, chosen by a checksum of the key."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a model learnt from those that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn(docs.filter(~held_out(F.col("doc_id"))), default_pieces())
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
