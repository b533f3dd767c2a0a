"""How far the sources of a corpus differ in their words, counted in perfect-hash slots.

A first pass over the texts finds the terms that enough documents use. They get
slots without gaps from minimal perfect hashes, one shard for each language. A
second pass adds up each source's terms in plain arrays by slot; the key stored
at a slot tells other words apart. Only the most common terms, up to a fixed
number, are sent to all tasks so. Rarer ones, if any are left, are summed in rows.

Shares and differences are whole numbers (parts of 10**9), so results are exact
and don't depend on how the work is cut up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm import text as T
from reviewlake.session import materialize
from reviewlake.sources.tables import read_table

# Documents that must use a term for it to count.
LEAST_DOCUMENTS = 3
# Terms with slots: 8 bytes and some bits for each go to every task, 10 MB at most.
MOST_SLOTS = 1_000_000
# Slots whose counts travel together.
SEGMENT = 4096
# Slots a task fills before it hands its counts on; this bounds memory only.
FILLED_SLOTS = 1 << 25

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BETWEEN = bytes(b for b in range(128) if not chr(b).isalpha())


class PerfectHash:
    """Numbers distinct 64-bit keys from 0 without gaps, and tells other keys apart.

    At each level, keys that hit a bit alone stay there; the others go on to the
    next. A key's number is the count of set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self._levels, ordered, before = [], [], 0
        while len(keys):
            at = self._places(keys, len(self._levels), 2 * len(keys))
            alone = np.bincount(at, minlength=2 * len(keys)) == 1
            numbers = before - 1 + np.cumsum(alone, dtype=np.int32)
            self._levels.append((np.packbits(alone), numbers[::8].copy(), 2 * len(keys)))
            stays = alone[at]
            ordered.append(keys[stays][np.argsort(at[stays])])
            before, keys = before + len(ordered[-1]), keys[~stays]
        self.keys = np.concatenate(ordered) if ordered else keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (T.mixed(keys + np.uint64((level + 1) * T.BYTE_BASE % 2**64)) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key, -1 for those it wasn't built from."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (bits, numbers, size) in enumerate(self._levels):
            at = self._places(keys[left], level, size)
            byte, bit = bits[at >> 3], (at & 7).astype(np.uint8)
            hit = (byte >> (7 - bit)) & 1 > 0
            # Counts are kept for every eighth bit, its own included; the bits after it are added.
            later = (byte & 0x7F) >> (7 - bit)
            found[left[hit]] = (numbers[at >> 3] + np.bitwise_count(later))[hit]
            left = left[~hit]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Terms of a block: (lower-cased data, starts, ends, rows, ids)."""
    data = _LOWER[data]
    starts, ends, row = T.spans(data, offsets, _BETWEEN)
    return data, starts, ends, row, T.SpanHash(data)(starts, ends)


def _used_terms(docs: DataFrame) -> DataFrame:
    """Terms that enough documents of a language use: ``speech, id, term, docs``."""

    def run(rows, data, offsets):
        data, starts, ends, row, ids = _terms(data, offsets)
        speech = rows.column("speech").to_numpy().view(np.uint64)
        _, first = np.unique(T.mixed(ids ^ T.mixed(row.astype(np.uint64) + np.uint64(1))), return_index=True)
        languages = T.mixed(speech)[row[first]]
        _, again, docs_with = np.unique(T.mixed(ids[first] ^ languages), return_index=True, return_counts=True)
        first = first[again]
        sizes = (ends - starts)[first]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        letters = data[np.repeat(starts[first] - bounds[:-1], sizes) + np.arange(bounds[-1])]
        terms = pa.StringArray.from_buffers(
            len(first), pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(letters.tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(speech[row[first]].view(np.int64)), pa.array(ids[first].view(np.int64)), terms, pa.array(docs_with)],
            ["speech", "id", "term", "docs"])

    counted = T.map_blocks(docs, "text", "speech long, id long, term string, docs long", run)
    return counted.groupBy("speech", "id", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= LEAST_DOCUMENTS)


def _most_used(terms: DataFrame) -> int:
    """Least number of documents with which all terms fit into ``MOST_SLOTS``, a power of two."""
    level = F.floor(F.log2("docs")).cast("int")
    least, total = 62, 0
    for row in sorted(terms.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += row["count"]
        if total > MOST_SLOTS:
            break
        least = row.level
    return 2**least


def _perfect_hashes(terms: DataFrame) -> dict[int, PerfectHash]:
    """A perfect hash for each language's ``terms``, of which there are at most ``MOST_SLOTS`` in all."""
    found = terms.select("speech", "id").toArrow()
    speech, ids = found["speech"].to_numpy(), found["id"].to_numpy().view(np.uint64)
    return {language: PerfectHash(ids[speech == language]) for language in np.unique(speech).tolist()}


def _count_in_slots(docs: DataFrame, shared) -> DataFrame:
    """Occurrences of the terms with slots: ``speech, id, teams, counts``, a team being a source in one language."""

    def add_up(batches: Iterable[pa.RecordBatch]):
        hashes, filled = shared.value, {}

        def hand_on():
            speeches, segments, teams, counts = [], [], [], []
            for (speech, team), slots in filled.items():
                for segment in np.flatnonzero(slots.reshape(-1, SEGMENT).any(axis=1)):
                    part = slots[segment * SEGMENT:(segment + 1) * SEGMENT]
                    speeches.append(speech)
                    segments.append(segment)
                    teams.append(team)
                    counts.append((part.astype(np.uint8) if part.max() < 256 else part).tobytes())
            filled.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(speeches, pa.int64()), pa.array(segments, pa.int64()), pa.array(teams, pa.int64()),
                 pa.array(counts, pa.binary())], ["speech", "segment", "team", "counts"])

        for rows, data, offsets in T.blocks(batches, "text"):
            _, _, _, row, ids = _terms(data, offsets)
            teams, first, which = np.unique(rows.column("team").to_numpy(), return_index=True, return_inverse=True)
            speeches = rows.column("speech").to_numpy()[first]
            order = np.argsort(which[row], kind="stable")
            bounds = np.searchsorted(which[row][order], np.arange(len(teams) + 1))
            for k, (speech, team) in enumerate(zip(speeches.tolist(), teams.tolist())):
                if speech in hashes:
                    slots = hashes[speech].numbers(ids[order[bounds[k]:bounds[k + 1]]])
                    if (speech, team) not in filled:
                        filled[speech, team] = np.zeros(-(-len(hashes[speech].keys) // SEGMENT) * SEGMENT, np.uint32)
                    np.add.at(filled[speech, team], slots[slots >= 0], 1)
                    if sum(map(len, filled.values())) > FILLED_SLOTS:
                        yield hand_on()
        yield hand_on()

    def merge(batches: Iterable[pa.RecordBatch]):
        here, sums = None, {}

        def settled():
            speech, segment = here
            ids = shared.value[speech].keys[segment * SEGMENT:(segment + 1) * SEGMENT]
            teams = np.array(list(sums))
            counts = np.stack(list(sums.values()), axis=1)[:len(ids)]
            slot, team = np.nonzero(counts)
            bounds = pa.array(np.searchsorted(slot, np.arange(len(ids) + 1)).astype(np.int32))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), speech)), pa.array(ids.view(np.int64)),
                 pa.ListArray.from_arrays(bounds, pa.array(teams[team])),
                 pa.ListArray.from_arrays(bounds, pa.array(counts[slot, team]))], ["speech", "id", "teams", "counts"])

        for batch in batches:
            for speech, segment, team, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if here != (speech, segment):
                    if sums:
                        yield settled()
                    here, sums = (speech, segment), {}
                part = np.frombuffer(counts, np.uint8 if len(counts) == SEGMENT else np.uint32)
                sums[team] = sums.get(team, 0) + part.astype(np.int64)
        if sums:
            yield settled()

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    added = docs.mapInArrow(add_up, "speech long, segment long, team long, counts binary")
    dealt = added.repartition(tasks, "speech", "segment").sortWithinPartitions("speech", "segment")
    return dealt.mapInArrow(merge, _COUNTED)


_COUNTED = "speech long, id long, teams array<long>, counts array<long>"


def _count_in_rows(docs: DataFrame, shared, terms: DataFrame) -> DataFrame:
    """Occurrences of ``terms`` that have no slots, in the form of those that do."""

    def run(rows, data, offsets):
        _, _, _, row, ids = _terms(data, offsets)
        speech, team = (rows.column(c).to_numpy() for c in ("speech", "team"))
        rest = np.ones(len(ids), bool)
        for language, known in shared.value.items():
            here = np.flatnonzero(speech[row] == language)
            rest[here] = known.numbers(ids[here]) < 0
        row, ids = row[rest], ids[rest]
        _, first, counts = np.unique(
            T.mixed(ids ^ T.mixed(team.view(np.uint64))[row]), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(speech[row[first]]), pa.array(ids[first].view(np.int64)), pa.array(team[row[first]]), pa.array(counts)],
            ["speech", "id", "team", "count"])

    counted = T.map_blocks(docs, "text", "speech long, id long, team long, count long", run)
    summed = counted.join(terms.select("speech", "id"), ["speech", "id"], "left_semi").groupBy(
        "speech", "id", "team").agg(F.sum("count").alias("count"))
    pairs = F.collect_list(F.struct("team", "count"))
    return summed.groupBy("speech", "id").agg(pairs.alias("pairs")).select(
        "speech", "id", F.col("pairs.team").alias("teams"), F.col("pairs.count").alias("counts"))


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10**9 * counts / total)``, exact for totals up to 9 * 10**15."""
    found, rest = 0, counts
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        found = found * 1000 + more
    return found + 1


def _leading(team: np.ndarray, value: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` largest values of each team, and of all equal to the last of them."""
    order = np.lexsort((-value, team))
    team, value = team[order], value[order]
    first = np.searchsorted(team, team)
    last = np.minimum(first + most, np.searchsorted(team, team, "right")) - 1
    return order[value >= value[last]]


def _differences(counted: DataFrame, teams: dict[int, tuple[np.ndarray, np.ndarray, int]], most: int) -> DataFrame:
    """Sums over all terms for each two teams, and each team's leading terms: ``part, team, other, value``.

    ``teams`` has each language's teams in rising order, their numbers of
    occurrences, and the number of its terms. The result has a row for every two teams of
    a language, so there are few enough for every task.
    """
    shared = counted.sparkSession.sparkContext.broadcast(teams)

    def compare(batches: Iterable[pa.RecordBatch]):
        sums, leading = {}, defaultdict(list)
        for batch in batches:
            speech, ids = (batch.column(c).to_numpy() for c in ("speech", "id"))
            for language in np.unique(speech).tolist():
                names, totals, terms = shared.value[language]
                here = np.flatnonzero(speech == language)
                step = max(1, (1 << 20) // len(names))
                for part in (here[i:i + step] for i in range(0, len(here), step)):
                    lists = [batch.column(c).take(pa.array(part)) for c in ("teams", "counts")]
                    row = np.repeat(np.arange(len(part)), lists[0].value_lengths().to_numpy())
                    counts = np.zeros((len(part), len(names)), np.int64)
                    counts[row, np.searchsorted(names, lists[0].flatten().to_numpy())] = lists[1].flatten().to_numpy()
                    p = shares(counts + 1, totals + terms)
                    total = sums.setdefault(language, np.zeros((len(names), len(names)), np.int64))
                    for k in range(len(names)):
                        total[k] += ((p[:, k:k + 1] - p) ** 2 // p).sum(axis=0)
                    q = shares(counts.sum(axis=1, keepdims=True) + 1, totals.sum() + terms)
                    term, team = np.nonzero((counts > 0) & (p > q))
                    value = ((p - q) ** 2 // q)[term, team]
                    best = _leading(team, value, most)
                    leading[language].append((team[best], ids[part][term[best]], value[best]))
        for language, total in sums.items():
            names = shared.value[language][0]
            yield _rows("pair", np.repeat(names, len(names)), np.tile(names, len(names)), total.ravel())
            team, term, value = (np.concatenate(x) for x in zip(*leading[language]))
            best = _leading(team, value, most)
            yield _rows("term", names[team[best]], term[best], value[best])

    return counted.mapInArrow(compare, "part string, team long, other long, value long")


def _rows(part: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([part] * len(columns[0]), pa.string()), *map(pa.array, columns)], ["part", "team", "other", "value"])


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", most: int = 200) -> DataFrame:
    """Compare the term frequencies of the sources of each language.

    Terms are runs of letters (A-Z lower-cased) and signs beyond ASCII; those in at
    least 3 documents of a language count. A source's share of a term is
    ``p = 1 + floor(10**9 * (count + 1) / (all + terms))``. Shares p and q differ by
    ``floor((p - q)**2 / q)``.

    Returns ``lang, source, part, item, value, rank``. In part ``pair`` an item is
    another source of the language, and its value the sum of differences over all terms. In
    part ``term`` items are the ``most`` terms that the source uses more than its language does,
    with their difference from the language as a whole. Null texts, languages and
    sources count as empty text; sources without terms are compared too; repeated
    rows count again; other columns are ignored.
    """
    filled = [F.coalesce(F.col(c), F.lit("")) for c in (lang, source, text)]
    docs = docs.select(F.xxhash64(filled[0]).alias("speech"), F.xxhash64(*filled[:2]).alias("team"),
                       *(c.alias(name) for c, name in zip(filled, ("lang", "source", "text"))))
    teams = materialize(docs.select("speech", "team", "lang", "source").distinct())
    terms = materialize(_used_terms(docs))
    clashes = [terms.groupBy("speech", "id"), teams.groupBy("team"), teams.select("speech", "lang").distinct().groupBy("speech")]
    if any(not names.count().filter("count > 1").isEmpty() for names in clashes):
        raise RuntimeError("two terms or sources share a 64-bit id")

    usual = F.col("docs") >= _most_used(terms)
    texts = docs.select("speech", "team", "text")
    shared = docs.sparkSession.sparkContext.broadcast(_perfect_hashes(terms.filter(usual)))
    counted, rare = _count_in_slots(texts, shared), terms.filter(~usual)
    if not rare.isEmpty():
        counted = counted.unionByName(_count_in_rows(texts, shared, rare))
    counted = materialize(counted)
    uses = counted.select(F.explode(F.arrays_zip("teams", "counts")).alias("x")).groupBy(F.col("x.teams").alias("team")).agg(
        F.sum("x.counts").alias("uses"))
    sizes = terms.groupBy("speech").agg(F.count(F.lit(1)).alias("terms"))
    table = teams.join(uses, "team", "left").join(sizes, "speech").select(
        "speech", "team", F.coalesce("uses", F.lit(0)).alias("uses"), "terms").toPandas().sort_values("team")
    known = {int(k): (x["team"].to_numpy(), x["uses"].to_numpy(), int(x["terms"].iloc[0])) for k, x in table.groupby("speech")}
    found = materialize(_differences(counted, known, most))

    sums = found.filter("part = 'pair'").groupBy("team", "other").agg(F.sum("value").alias("value"))
    others = teams.select("speech", F.col("team").alias("other"), F.col("source").alias("item"))
    pairs = teams.join(others, "speech").filter("team != other").join(sums, ["team", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    leading = found.filter("part = 'term'").withColumnRenamed("other", "id").join(teams, "team").join(
        terms.select("speech", "id", "term"), ["speech", "id"]).select("lang", "source", "part", F.col("term").alias("item"), "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    leading = leading.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(leading)


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of the documents differ in their terms, language by language."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
