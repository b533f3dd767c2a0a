"""Vectorised text primitives shared by the corpus operators.

Everything here works on one Arrow block of texts at a time, as the flat UTF-8
bytes of all its rows plus row offsets, so the cost per word is a few numpy
operations and memory is bounded by the block, never by the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reviewlake.session import configure

# Bytes of text handled at once. A single longer text still forms one block.
BLOCK_BYTES = 2_000_000

# Odd multipliers of the rolling hashes, and of the final bit mixing.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
_MIX_1, _MIX_2 = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB

ASCII_SPACE = b" \t\n\x0b\x0c\r"


def blocks(
    batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into row ranges of bounded text size.

    Yields (rows, data, offsets): the texts of the rows as one uint8 array and
    the row boundaries in it. A null text has no bytes.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(batch):
            end = int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1
            end = min(max(end, start + 1), len(batch))
            offsets = bounds[start:end + 1]
            yield batch.slice(start, end - start), data[offsets[0]:offsets[-1]], offsets - offsets[0]
            start = end


def keyed_schema(df: DataFrame, key: str, columns: str) -> StructType:
    """The key column of ``df`` as it is, followed by ``columns`` given as DDL."""
    return StructType([df.schema[key], *StructType.fromDDL(columns).fields])


def map_batches(df: DataFrame, run: Callable, schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` with batches of few bytes, as executor and worker both hold whole batches."""
    configure(df.sparkSession)
    return df.mapInArrow(run, schema)


def map_blocks(df: DataFrame, column: str, schema: StructType | str, block_rows: Callable) -> DataFrame:
    """Apply ``block_rows(rows, data, offsets) -> pa.RecordBatch`` to every block of ``df``."""

    def run(batches):
        for rows, data, offsets in blocks(batches, column):
            yield block_rows(rows, data, offsets)

    return map_batches(df, run, schema)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(_MIX_1)
    x ^= x >> np.uint64(27)
    x *= np.uint64(_MIX_2)
    x ^= x >> np.uint64(31)
    return x


class SpanHash:
    """Content hashes of any byte ranges of a block, from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        powers = np.full(n + 1, BYTE_BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:n], out=self._sums[1:])
        # The range's sum still carries the power of its start; the inverse removes it.
        self._inverse = np.full(n + 1, pow(BYTE_BASE, -1, 1 << 64), np.uint64)
        self._inverse[0] = 1
        np.multiply.accumulate(self._inverse, out=self._inverse)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def spans(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs without separator bytes, never across rows: (starts, ends, row numbers)."""
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    inside = table[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def window_hashes(words: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words with one owner, and the first word of each run."""
    count = max(len(words) - length + 1, 0)
    value = np.zeros(count, np.uint64)
    for k in range(length):
        value = value * np.uint64(WORD_BASE) + words[k:k + count]
    first = np.flatnonzero(owner[:count] == owner[length - 1:length - 1 + count])
    return mixed(value[first]), first


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the keys that occur at least twice, and of those that occurred before."""
    found, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    if len(keys) < 2:
        return found, again
    # A counting table rules out most single keys, so only the rest is sorted.
    bits = max(int(len(keys)).bit_length() + 2, 8)
    slots = (keys >> np.uint64(64 - bits)).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(slots, minlength=1 << bits)[slots] > 1)
    if len(maybe):
        order = maybe[np.argsort(keys[maybe], kind="stable")]
        same = keys[order][1:] == keys[order][:-1]
        again[order[1:][same]] = True
        found[order[:-1][same]] = True
    return found | again, again


def covered(first: np.ndarray, length: int, total: int) -> np.ndarray:
    """Mask of the positions inside any run ``[f, f + length)``."""
    steps = np.zeros(total + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, first + length, -1)
    return np.cumsum(steps[:-1]) > 0


def per_row(owner: np.ndarray, rows: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Sum of ``weights`` (or the count) per row number, as integers."""
    return np.bincount(owner, weights, minlength=rows).astype(np.int64)


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: int) -> np.ndarray:
    """Values of ``wanted`` in a map held as sorted keys."""
    if not len(keys):
        return np.full(len(wanted), missing)
    slot = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[slot] == wanted, values[slot], missing)


class PrefixTree:
    """Numbered byte strings, matched from many places of a text at once."""

    def __init__(self, numbers: dict[bytes, int]):
        tree, accepts = {}, [-1]
        for content, number in numbers.items():
            node = 0
            for byte in content:
                if (branch := node * 256 + byte) not in tree:
                    tree[branch] = len(accepts)
                    accepts.append(-1)
                node = tree[branch]
            accepts[node] = number
        branches = np.array(list(tree), np.int64)
        order = np.argsort(branches)
        self._branches, self._nodes = branches[order], np.array(list(tree.values()), np.int64)[order]
        self._accepts = np.array(accepts, np.int64)

    def prefixes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Strings that begin at each start and stay before its end, shorter ones first.

        Yields (which starts, end of the match, number of the string).
        """
        inside = starts < ends
        reading, here = np.flatnonzero(inside), starts[inside]
        node = np.zeros(len(reading), np.int64)
        while len(reading):
            node = looked_up(self._branches, self._nodes, node * 256 + data[here], -1)
            alive = node >= 0
            reading, node, here = reading[alive], node[alive], here[alive] + 1
            number = self._accepts[node]
            found = number >= 0
            yield reading[found], here[found], number[found]
            inside = here < ends[reading]
            reading, node, here = reading[inside], node[inside], here[inside]


class SeenKeys:
    """Numbers 64-bit keys in the order in which they first come up."""

    def __init__(self):
        self._keys, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._keys)

    def number(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of sorted distinct ``keys``, and the mask of those that are new."""
        numbers = looked_up(self._keys, self._numbers, keys, -1)
        new = numbers < 0
        numbers[new] = len(self) + np.arange(int(new.sum()))
        at = np.searchsorted(self._keys, keys[new])
        self._keys = np.insert(self._keys, at, keys[new])
        self._numbers = np.insert(self._numbers, at, numbers[new])
        return numbers, new
