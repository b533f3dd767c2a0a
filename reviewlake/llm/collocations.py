"""Phrases that occur far more often than their parts suggest, counted in quotient filters.

A phrase is held as the 64-bit ids of its words, packed side by side. One id is
then mixed with a hash of all others, which can be undone, so that the key's first
bits are spread evenly however words are distributed. The first bits, the
quotient, choose a filter; the rest, the remainder, is stored in full with its count. So
filters are compact, lose nothing, and are merged in sorted order across tasks.

Counting goes upwards: words first, then word pairs of frequent words, then longer
phrases of frequent pairs. What is frequent reaches the tasks as a bitmap of fixed
size. A bit set by chance only lets some needless phrases through, which the exact
counts then sort out.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm import text as T
from reviewlake.session import materialize
from reviewlake.sources.tables import read_table

UNKNOWN_LANGUAGE = "und"
# Longest phrase, in words.
MOST_WORDS = 5
# Bits of the map of frequent words or pairs: 16 MB, whatever the input.
MAP_BITS = 27
# Phrases a task gathers before it hands them on; this bounds memory only.
GATHERED = 2_000_000
# Phrases a filter is meant to hold when filters are merged.
FILTER_PHRASES = 1 << 17

# Signs that end a piece of text; no phrase goes across one. Blanks and tabs part words.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _words(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words of a block: (lower-cased data, starts, ends, rows, ids, numbers of their pieces).

    An id stands for a word in one language.
    """
    data = _LOWER[data]
    starts, ends, row = T.spans(data, offsets, PIECE_ENDS + b" \t")
    spoken = rows.column("speech").to_numpy().view(np.uint64)
    ids = T.mixed(T.SpanHash(data)(starts, ends) ^ spoken[row])
    stops = np.zeros(len(data) + 1, np.int64)
    np.cumsum(np.isin(data, np.frombuffer(PIECE_ENDS, np.uint8)), out=stops[1:])
    return data, starts, ends, row, ids, stops[starts] + row


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``keys`` in rising order of the first column, and the sums of their counts."""
    order = np.argsort(keys[:, 0], kind="stable")
    if (keys[order][1:, 0] == keys[order][:-1, 0])[(keys[order][1:] != keys[order][:-1]).any(axis=1)].any():
        order = np.lexsort(keys.T[::-1])
    keys, counts = keys[order], counts[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    first = np.flatnonzero(new)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def permuted(phrases: np.ndarray) -> np.ndarray:
    """Mix the first id of each phrase with all others. Doing it again undoes it."""
    rest = np.zeros(len(phrases), np.uint64)
    for k in range(1, phrases.shape[1]):
        rest = T.mixed(rest * np.uint64(T.WORD_BASE) + phrases[:, k])
    return np.column_stack([phrases[:, 0] ^ rest, phrases[:, 1:]])


def _filters(keys: np.ndarray, counts: np.ndarray, quotient_bits: int) -> pa.RecordBatch:
    """Cut sorted keys into a row for each quotient: (words, quotient, remainders, counts)."""
    words = keys.shape[1]
    quotients = (keys[:, 0] >> np.uint64(64 - quotient_bits)).astype(np.int64) if quotient_bits else np.zeros(len(keys), np.int64)
    first = np.flatnonzero(np.diff(quotients, prepend=-1))
    cuts = [*first, len(keys)]
    remainders = keys.copy()
    remainders[:, 0] <<= np.uint64(quotient_bits)
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(first), words, np.int32)), pa.array(quotients[first]),
        pa.array([remainders[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary()),
        pa.array([counts[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary()),
    ], ["words", "quotient", "remainders", "counts"])


_FILTERS = "words int, quotient long, remainders binary, counts binary"


def _merged(filters: DataFrame, quotient_bits: int, least: int) -> DataFrame:
    """Merge filters of the same quotient; phrases that occur at least so often, as ``ids`` and ``f``."""

    def settled(words, quotient, parts):
        keys = np.concatenate([np.frombuffer(r, np.uint64).reshape(-1, words) for r, _ in parts]).copy()
        keys[:, 0] >>= np.uint64(quotient_bits)
        if quotient_bits:
            keys[:, 0] |= np.uint64(quotient << 64 - quotient_bits)
        keys, counts = _summed(keys, np.concatenate([np.frombuffer(c, np.int64) for _, c in parts]))
        often = counts >= least
        ids, counts = permuted(keys[often]), counts[often]
        bounds = np.arange(len(ids) + 1, dtype=np.int32) * words
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.ravel().view(np.int64))), pa.array(counts)], ["ids", "f"])

    def merge(batches: Iterable[pa.RecordBatch]):
        here, parts = None, []
        for batch in batches:
            for words, quotient, remainders, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if here != (words, quotient):
                    if parts:
                        yield settled(*here, parts)
                    here, parts = (words, quotient), []
                parts.append((remainders, counts))
        if parts:
            yield settled(*here, parts)

    tasks = int(filters.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = filters.repartition(tasks, "words", "quotient").sortWithinPartitions("words", "quotient")
    return dealt.mapInArrow(merge, "ids array<long>, f long")


def _known(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set in the map."""
    slots = keys >> np.uint64(64 - MAP_BITS)
    return (bits[(slots >> np.uint64(3)).astype(np.int64)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """Map of fixed size with a bit for each 64-bit key."""
    # Spark's bitmaps count from 1.
    slot = F.shiftrightunsigned(column, 64 - MAP_BITS) + 1
    parts = keys.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    bits = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    for part in parts:
        at = (part.bucket - 1) * len(part.bits)
        bits[at:at + len(part.bits)] = np.frombuffer(part.bits, np.uint8)
    return bits


def _pair_keys(ids: np.ndarray) -> np.ndarray:
    return T.mixed(ids[:-1] * np.uint64(T.WORD_BASE) + ids[1:])


def _count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of each word: ``speech``, ``lang``, ``id``, ``word``, ``f``."""

    def run(rows, data, offsets):
        data, starts, ends, row, ids, _ = _words(rows, data, offsets)
        distinct, first, counts = np.unique(ids, return_index=True, return_counts=True)
        sizes = (ends - starts)[first]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        letters = data[np.repeat(starts[first] - bounds[:-1], sizes) + np.arange(bounds[-1])]
        words = pa.StringArray.from_buffers(
            len(first), pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(letters.tobytes()))
        return pa.RecordBatch.from_arrays(
            [rows.column("lang").take(pa.array(row[first])), pa.array(distinct.view(np.int64)), words, pa.array(counts)],
            ["lang", "id", "word", "f"])

    counted = T.map_blocks(docs, "text", "lang string, id long, word string, f long", run)
    return counted.groupBy("lang", "id", "word").agg(F.sum("f").alias("f"))


def _count_phrases(docs: DataFrame, sizes: range, bits: np.ndarray, quotient_bits: int, pairs: np.ndarray | None = None) -> DataFrame:
    """Filters of all phrases of such sizes whose words, and pairs if given, are in the maps."""
    shared = docs.sparkSession.sparkContext.broadcast((bits, pairs))

    def count(batches: Iterable[pa.RecordBatch]):
        known_words, known_pairs = shared.value
        gathered = {size: [] for size in sizes}

        def hand_on(size):
            keys, counts = (np.concatenate(x) for x in zip(*gathered[size]))
            gathered[size] = [_summed(keys, counts)]
            return _filters(*gathered[size][0], quotient_bits)

        for rows, data, offsets in T.blocks(batches, "text"):
            _, _, _, _, ids, piece = _words(rows, data, offsets)
            joined = (piece[1:] == piece[:-1]) if len(piece) else np.zeros(0, bool)
            usual = _known(known_words, ids)
            joined &= usual[1:] & usual[:-1]
            if known_pairs is not None:
                joined &= _known(known_pairs, _pair_keys(ids))
            # How many links each word has to its right without a gap, up to the longest phrase.
            run = joined.copy()
            for size in range(2, sizes.stop):
                if size > 2:
                    run = run[:-1] & joined[size - 2:]
                if size in gathered:
                    at = np.flatnonzero(run)
                    phrases = np.column_stack([ids[at + k] for k in range(size)])
                    gathered[size].append(_summed(permuted(phrases), np.ones(len(at), np.int64)))
            for size, parts in gathered.items():
                if sum(len(keys) for keys, _ in parts) > GATHERED:
                    yield hand_on(size)
                    gathered[size] = []
        for size, parts in gathered.items():
            if parts:
                yield hand_on(size)

    return docs.mapInArrow(count, _FILTERS)


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, most: int = 2000) -> DataFrame:
    """Find each language's phrases of 2 to 5 words that occur far more often than their parts suggest.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line
    ends, and pieces into words at blanks and tabs. A phrase is a run of words in
    one piece that occurs at least ``least`` times. Cut in two, it has the score
    ``1000 * a * n / (l * r)``, rounded down, from its own count a, those of its
    parts l and r, and the number n of all words. The lowest-scoring cut counts, the
    earliest of equals. A phrase that only occurs inside longer ones is left out.

    Returns the first ``most`` phrases of each language as ``lang, rank, phrase, a,
    l, r, n, score``, best first; of equal scores the more frequent, then the
    first in byte order. Rows without a language form the language ``und``. Null and
    empty texts have no words; repeated rows count again; other columns of
    ``docs`` are ignored.
    """
    named = F.coalesce(F.col(lang), F.lit(UNKNOWN_LANGUAGE))
    docs = docs.select(named.alias("lang"), F.xxhash64(named).alias("speech"), F.col(text).alias("text"))
    words = materialize(_count_words(docs))
    total = words.groupBy("lang").agg(F.sum("f").alias("n"))
    usual = materialize(words.filter(F.col("f") >= least))
    if not usual.groupBy("id").count().filter("count > 1").isEmpty():
        raise RuntimeError("two frequent words share a 64-bit id")
    length = words.agg(F.sum("f")).first()[0] or 0
    quotient_bits = max(0, (length // FILTER_PHRASES).bit_length())

    bits = _bitmap(usual, "id")
    pairs = materialize(_merged(_count_phrases(docs, range(2, 3), bits, quotient_bits), quotient_bits, least))
    paired = pairs.select(F.col("ids")).mapInArrow(_pair_key_rows, "key long")
    longer = _count_phrases(docs, range(3, MOST_WORDS + 1), bits, quotient_bits, _bitmap(paired, "key"))
    phrases = materialize(pairs.unionByName(_merged(longer, quotient_bits, least)))
    return _best(_scored(phrases, usual, total), usual, most)


def _pair_key_rows(batches: Iterable[pa.RecordBatch]):
    for batch in batches:
        ids = batch.column("ids").flatten().to_numpy().view(np.uint64).reshape(-1, 2)
        keys = T.mixed(ids[:, 0] * np.uint64(T.WORD_BASE) + ids[:, 1])
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])


def _scored(phrases: DataFrame, usual: DataFrame, total: DataFrame) -> DataFrame:
    """Phrases that also occur outside longer ones, with their lowest-scoring cut: ``lang, ids, a, l, r, n, score``."""
    counts = phrases.unionByName(usual.select(F.array("id").alias("ids"), "f"))
    size = F.size("ids")
    # A phrase that always stands inside a longer one is as frequent as one with a single word more.
    inside = phrases.filter(size > 2).select(
        F.explode(F.array(F.slice("ids", 1, size - 1), F.slice("ids", 2, size - 1))).alias("ids"), "f",
    ).groupBy("ids").agg(F.max("f").alias("_longer"))
    free = phrases.join(inside, "ids", "left").filter("_longer is null or _longer < f")
    languages = usual.select(F.col("id").alias("_first"), "lang").join(total, "lang")
    free = free.withColumn("_first", F.get("ids", F.lit(0))).join(languages, "_first")
    cuts = free.select("lang", "ids", "n", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("_left", F.slice("ids", 1, F.col("k"))).withColumn("_right", F.slice("ids", F.col("k") + 1, size))
    for part, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(counts.select(F.col("ids").alias(part), F.col("f").alias(name)), part)
    # Products are taken as decimals of 38 digits.
    score = F.expr("(1000 * cast(a as decimal(18, 0)) * cast(n as decimal(18, 0)))"
                   " div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    return cuts.groupBy("lang", "ids", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "ids", "a", "cut.l", "cut.r", "n", "cut.score")


def _best(scored: DataFrame, usual: DataFrame, most: int) -> DataFrame:
    """Write phrases out and rank them in each language."""
    spelt = scored.select("ids", F.posexplode("ids").alias("at", "id")).join(usual.select("id", "word"), "id").groupBy("ids").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.join(spelt, "ids").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of each language in the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
