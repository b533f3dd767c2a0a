"""Remove long byte strings that occur more than once in a whole corpus.

Sorting every suffix of a large corpus would move each byte many times. Here the
places where a long enough repeat can start are put into classes of equal
``length``-byte prefixes, the intervals that a suffix array has at that depth,
without the array: each place is known by the smallest hash of the short strings
inside its prefix, and neighbouring places with the same occurrence of it form a run. Runs are
compared as a whole; only where a run is unlike all others with its hash, at the
ends of a repeat, are its places compared one by one. For that, the bytes of the runs
that share a hash meet in one row.

Where a hash has too many unlike runs for a row, as at the ends of a passage in a
third of all texts, they stay rows of their own and are narrowed down together. The
places of each run are cut into ranges, counted from the shared string. The bytes that
all strings of a range have in common must occur elsewhere, else the range is
dropped as a whole; if all its bytes do, it is taken as a whole. Only what is left is
cut again, so a run costs a few rows for each step, not one for each place.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import text as T
from reviewlake.session import materialize
from reviewlake.sources.tables import read_table

LENGTH = 200
# So many runs to compare (some 40 bytes each) are sent to every task; more are shuffled to their texts.
MOST_BROADCAST_RUNS = 1_000_000
# Unlike runs with one hash whose bytes meet in one row. Larger groups are narrowed down range by range.
MOST_RUNS_TOGETHER = 500
# Ranges into which each step cuts the places left.
RANGES = 6


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of places with one smallest hash: (rows, first place, last place, smallest hash, hash of the run)."""
    part = max(length // 3, 1)
    width = length - part + 1
    content = T.SpanHash(data)
    places = np.arange(max(len(data) - part + 1, 0))
    hashes, reach = content(places, places + part), 1
    least = hashes
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:len(least) - step], least[step:])
        reach += step
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    fits = np.flatnonzero(np.arange(len(least)) + length <= offsets[owner + 1])
    owner, least = owner[fits], least[fits]
    new = np.ones(len(fits), bool)
    # A place that begins with the smallest hash is the last with that occurrence of it.
    new[1:] = (owner[1:] != owner[:-1]) | (least[1:] != least[:-1]) | (hashes[fits[:-1]] == least[:-1])
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(fits)][:len(first)] - 1
    start, stop = fits[first], fits[last]
    return owner[first], start, stop, least[first], content(start, stop + length)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _run_bytes(length: int):
    """Cut the bytes of listed runs out of their texts, and find the string with the smallest hash in those of large groups."""
    part = max(length // 3, 1)

    def cut(rows, data, offsets):
        lists = rows.column("runs")
        owner = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy(zero_copy_only=False))
        least, large, start, stop = lists.flatten().flatten()
        begin = offsets[owner] + np.asarray(start)
        last = offsets[owner] + np.asarray(stop)
        content = pa.array([data[a:b].tobytes() for a, b in zip(begin, last + length, strict=True)], pa.binary())
        anchor = np.full(len(owner), -1)
        wide = np.flatnonzero(large.to_numpy(zero_copy_only=False))
        if len(wide):
            # The first such string at or after the last place of the run is inside the strings of all its places.
            places = last[wide, None] + np.arange(length - part + 1)
            found = T.SpanHash(data)(places, places + part) == np.asarray(least).view(np.uint64)[wide, None]
            anchor[wide] = np.asarray(stop)[wide] + found.argmax(1)
        return pa.RecordBatch.from_arrays(
            [rows.column("mark").take(pa.array(owner)), start, stop, least, pa.array(anchor.astype(np.int32)), content],
            ["mark", "start", "stop", "least", "anchor", "content"])

    return cut


def _compare_groups(length: int):
    """Compare the strings at all places of run bytes, of which each row holds a group; gives stretches that occur again."""

    def find(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            sizes = np.cumsum(np.asarray(batch.column("n_bytes")))
            cuts = np.flatnonzero(np.diff(sizes // T.BLOCK_BYTES)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                mark, start, content = batch.column("members").slice(first, last - first).flatten().flatten()
                data = np.frombuffer(b"".join(content.to_pylist()), np.uint8)
                offsets = np.r_[0, np.cumsum(np.asarray(pc.binary_length(content)))].astype(np.int64)
                owner = np.repeat(np.arange(len(mark)), np.diff(offsets))
                places = np.flatnonzero(np.arange(len(data)) + length <= offsets[owner + 1])
                found, _ = T.repeated(T.SpanHash(data)(places, places + length))

                stretch = places[found]
                new = np.ones(len(stretch), bool)
                new[1:] = (np.diff(stretch) > 1) | (np.diff(owner[stretch]) > 0)
                begin = stretch[new]
                end = stretch[np.r_[np.flatnonzero(new)[1:], len(stretch)][:len(begin)] - 1]
                row = owner[begin]
                shift = np.asarray(start)[row] - offsets[row]
                yield pa.RecordBatch.from_arrays(
                    [mark.take(pa.array(row)), pa.array((begin + shift).astype(np.int32)),
                     pa.array((end + shift).astype(np.int32))], ["mark", "start", "stop"])

    return find


def _narrowed(runs: DataFrame, length: int) -> list[DataFrame]:
    """Stretches of ``runs`` whose strings occur again, found by cutting ever smaller ranges of places.

    A range is told by how far its places lie before the run's ``anchor``, from
    ``far`` to ``near``; ``content`` holds the bytes of all its strings.
    """
    width = length - max(length // 3, 1) + 1
    size = 1
    while size * RANGES < width:
        size *= RANGES
    # Copies of a text have one mark and give the same runs.
    left = materialize(runs.dropDuplicates(["mark", "start"]).select(
        "mark", "least", "anchor", (F.col("anchor") - F.col("start")).alias("far"),
        (F.col("anchor") - F.col("stop")).alias("near"), "content"))
    found = []
    while size and not left.isEmpty():
        low = F.col("range") * size
        far, near = F.least("far", low + size - 1), F.greatest("near", low)
        cut = left.withColumn("range", F.explode(F.sequence(
            F.floor(F.col("near") / size).cast("int"), F.floor(F.col("far") / size).cast("int"))))
        cut = cut.select(
            "mark", "least", "anchor", far.alias("far"), near.alias("near"),
            F.xxhash64("least", low, F.substring("content", F.col("far") - low + 1, F.lit(length - size + 1))).alias("core"),
            F.substring("content", F.col("far") - far + 1, length + far - near).alias("content"),
        ).withColumn("whole", F.xxhash64("far", "near", "content"))
        kinds = cut.groupBy("core", "whole").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("mark", "anchor")).alias("one"))
        unlike = kinds.groupBy("core").agg((F.count(F.lit(1)) > 1).alias("unlike"))
        kept = kinds.join(unlike, "core").filter("n > 1 or unlike")
        cut = materialize(cut.join(kept, ["core", "whole"]))
        found.append(cut.filter("n > 1").select(
            "mark", (F.col("anchor") - F.col("far")).alias("start"), (F.col("anchor") - F.col("near")).alias("stop")))
        # Of ranges with equal bytes, one is enough to compare the others with.
        left = cut.filter("unlike and one.mark = mark and one.anchor = anchor").select(
            "mark", "least", "anchor", "far", "near", "content")
        size //= RANGES
    return found


def repeated_places(docs: DataFrame, text: str = "text", length: int = LENGTH,
                    most_together: int = MOST_RUNS_TOGETHER) -> DataFrame:
    """Stretches of texts made up of places where a repeated string starts: ``mark``, ``start``, ``stop`` (both in).

    Stretches may come more than once. ``most_together`` bounds memory and never changes the places.
    """

    def find(rows, data, offsets):
        row, start, stop, least, run = _runs(data, offsets, length)
        return pa.RecordBatch.from_arrays(
            [rows.column("mark").take(pa.array(row)), pa.array((start - offsets[row]).astype(np.int32)),
             pa.array((stop - offsets[row]).astype(np.int32)), _signed(least), _signed(run)],
            ["mark", "start", "stop", "least", "run"])

    marked = docs.select(F.xxhash64(text).alias("mark"), F.col(text).alias("text")).filter("octet_length(text) > 0")
    # Runs are found twice, as that takes less than storing them.
    runs = T.map_blocks(marked, "text", "mark long, start int, stop int, least long, run long", find)
    again = runs.groupBy("least").agg(
        F.count(F.lit(1)).alias("n"), (F.min("run") == F.max("run")).alias("alike")).filter("n > 1").select("least", "alike")
    shared = materialize(runs.join(again, "least"))
    # Runs that are all repeated as a whole leave nothing to compare.
    alike = shared.filter("alike").select("mark", "start", "stop")
    mixed = shared.filter("not alike")
    kinds = materialize(mixed.groupBy("least", "run").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("mark", "start", "stop")).alias("one")))
    whole = mixed.join(kinds.filter("n > 1").select("least", "run"), ["least", "run"]).select("mark", "start", "stop")
    groups = kinds.groupBy("least").agg(F.count(F.lit(1)).alias("k"), F.min("n").alias("fewest")).filter("fewest = 1")
    large = (F.col("k") > most_together).alias("large")
    unlike = materialize(kinds.join(groups, "least").groupBy("one.mark").agg(
        F.collect_list(F.struct("least", large, "one.start", "one.stop")).alias("runs")))
    if (unlike.agg(F.sum(F.size("runs"))).first()[0] or 0) <= MOST_BROADCAST_RUNS:
        unlike = F.broadcast(unlike)

    members = materialize(T.map_blocks(
        marked.join(unlike, "mark"), "text",
        "mark long, start int, stop int, least long, anchor int, content binary", _run_bytes(length)))
    # Copies of a text have one mark and give the same runs, which a set holds once.
    grouped = members.filter("anchor < 0").groupBy("least").agg(
        F.collect_set(F.struct("mark", "start", "content")).alias("members"))
    n_bytes = F.aggregate("members", F.lit(0).cast("long"), lambda total, m: total + F.length(m["content"]))
    compared = grouped.select("members", n_bytes.alias("n_bytes")).mapInArrow(
        _compare_groups(length), "mark long, start int, stop int")
    found = alike.unionByName(whole).unionByName(compared)
    for stretches in _narrowed(members.filter("anchor >= 0"), length):
        found = found.unionByName(stretches)
    return found


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                   most_together: int = MOST_RUNS_TOGETHER) -> DataFrame:
    """Cut from every text the bytes covered by a ``length``-byte string that also starts anywhere else.

    Strings are judged on the texts as they came, in all of ``docs``, and never
    cross texts; occurrences may overlap. Returns one row for each row of
    ``docs``: ``key``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (stretches removed). A null text is empty. Repeated rows are
    copies of each other, so their long texts go altogether. Other columns of
    ``docs`` are not returned.
    """
    found = repeated_places(docs, text, length, most_together).groupBy("mark").agg(
        F.collect_set(F.struct("start", "stop")).alias("cuts"))
    rows = docs.select(F.col(key), F.col(text).alias("text"), F.xxhash64(text).alias("mark")).join(found, "mark", "left")

    def cut(batches: Iterable[pa.RecordBatch]):
        for part, data, offsets in T.blocks(batches, "text"):
            lists = part.column("cuts").fill_null([])
            owner = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy(zero_copy_only=False))
            start, stop = (np.asarray(x).astype(np.int64) for x in lists.flatten().flatten())
            steps = np.zeros(len(data) + 1, np.int64)
            np.add.at(steps, offsets[owner] + start, 1)
            np.add.at(steps, offsets[owner] + stop + length, -1)
            gone = np.cumsum(steps[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
            removed, spans = (np.r_[0, np.cumsum(x)][offsets] for x in (gone, begins))
            left = data[~gone].tobytes()
            ends = (offsets - removed).tolist()
            yield pa.RecordBatch.from_arrays(
                [part.column(key), pa.array([left[a:b] for a, b in zip(ends, ends[1:], strict=False)], pa.binary()),
                 pa.array(np.diff(offsets)), pa.array(np.diff(removed)), pa.array(np.diff(spans))],
                [key, "kept", "n_bytes", "n_removed", "n_spans"])

    columns = "kept binary, n_bytes long, n_removed long, n_spans long"
    return rows.select(key, "text", "cuts").mapInArrow(cut, T.keyed_schema(docs, key, columns))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated 200-byte strings leaves of every document."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
