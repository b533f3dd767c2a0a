"""Near copies by SuperMinHash signatures (Ertl, 2017), banding and checked links.

A text is its set of word n-grams. Each n-gram visits all slots of the text's
signature in an order of its own, one slot at each rank, and a slot keeps the
n-gram that came first. As the n-grams of a text spread over different slots at
every rank, slots vary less than independent minima do. A text is done as soon as
no slot is free, since later ranks can't win. The orders are steps through a prime
number of slots: any two slots then get the ranks of a random permutation.

Signatures are cut into bands. Texts that share a band are candidates, and whole
sets decide whether they link. Two texts at 80 % share no band once in 10**8 times.

A crowd of near copies would give a pair for every two of them. So every set is
first compared with the most typical one among its likes. Only between groups that
still share a band are pairs formed, on their rarest n-grams. This loses no group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import text as T
from reviewlake.llm.jaccard import shingles
from reviewlake.operators.aliases import connected_components
from reviewlake.session import materialize
from reviewlake.sources.tables import read_table

BANDS, BAND_SLOTS = 48, 5
# A prime, so that every step leads through all slots. The last slot is in no band.
SLOTS = BANDS * BAND_SLOTS + 1
# Rows whose signatures are worked out at once; this bounds memory only.
SIGNED_ROWS = 2048

_FREE = np.uint64(2**64 - 1)


def signatures(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SuperMinHash signature of each set of hashes; ``bounds`` are the sets' limits in ``elements``.

    A slot holds the least rank and draw of any element, and stays free in an empty set.
    """
    rows = len(bounds) - 1
    first = np.repeat(np.arange(rows) * SLOTS, np.diff(bounds))
    scrambled = T.mixed(elements ^ np.uint64(T.BYTE_BASE))
    slot = (scrambled % np.uint64(SLOTS)).astype(np.int64)
    step = 1 + ((scrambled >> np.uint64(32)) % np.uint64(SLOTS - 1)).astype(np.int64)
    least = np.full(rows * SLOTS, _FREE)
    for rank in range(SLOTS):
        draw = T.mixed(elements + np.uint64((rank + 1) * T.WORD_BASE % 2**64)) >> np.uint64(8)
        np.minimum.at(least, first + slot, draw | np.uint64(rank << 56))
        going = (least.reshape(rows, SLOTS) == _FREE).any(axis=1)[first // SLOTS]
        if not going.any():
            break
        elements, first, slot, step = (x[going] for x in (elements, first, slot, step))
        slot += step
        slot[slot >= SLOTS] -= SLOTS
    return least.reshape(rows, SLOTS)


def bands(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each set and band; equal hashes stand for equal slots of one band."""
    found = np.zeros((len(bounds) - 1, BANDS), np.uint64)
    for start in range(0, len(found), SIGNED_ROWS):
        part = bounds[start:start + SIGNED_ROWS + 1]
        signed = signatures(elements[part[0]:part[-1]], part - part[0])
        slots = signed[:, :BANDS * BAND_SLOTS].reshape(-1, BANDS, BAND_SLOTS)
        value = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), slots.shape[:2])
        for k in range(BAND_SLOTS):
            value = value * np.uint64(T.WORD_BASE) + slots[:, :, k]
        found[start:start + SIGNED_ROWS] = T.mixed(value)
    return found


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _sketch(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Per row: key, text digest, set digest ``node``, set ``size`` and ``bands``."""

    def run(rows, data, offsets):
        found, bounds, digests = shingles(data, offsets, words)
        signed = bands(found, bounds)
        return pa.RecordBatch.from_arrays(
            [rows.column(key), rows.column("digest"), pa.array([x.tobytes() for x in digests], pa.binary()),
             pa.array(np.diff(bounds)), _lists(signed.ravel(), np.arange(len(signed) + 1) * BANDS)],
            [key, "digest", "node", "size", "bands"])

    schema = T.keyed_schema(docs, key, "digest string, node binary, size long, bands array<long>")
    return T.map_blocks(docs.select(key, F.md5(text).alias("digest"), text), text, schema, run)


def _sets(texts: DataFrame, text: str, words: int) -> DataFrame:
    """Whole set ``tokens`` of each text, by its digest."""

    def run(rows, data, offsets):
        found, bounds, _ = shingles(data, offsets, words)
        return pa.RecordBatch.from_arrays([rows.column("digest"), _lists(found, bounds)], ["digest", "tokens"])

    return T.map_blocks(texts, text, "digest string, tokens array<long>", run)


def _similar(pairs: DataFrame, sets: DataFrame, threshold: tuple[int, int]) -> DataFrame:
    """Of candidate pairs ``a``, ``b``, those whose whole sets are similar enough."""
    share, whole = threshold
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("number").alias(side), F.col("tokens").alias(f"_{side}")), side)
    common = F.size(F.array_intersect("_a", "_b"))
    return pairs.filter(whole * common >= share * (F.size("_a") + F.size("_b") - common)).select("a", "b")


def _grouped(numbers: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``number`` with the ``component`` that links form."""
    edges = links.select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst"))
    return connected_components(numbers.select(F.col("number").alias("id")), edges).withColumnRenamed("id", "number")


def _pairs_between(sets: DataFrame, threshold: tuple[int, int]) -> DataFrame:
    """Pairs ``a``, ``b`` of sets (``number``, ``component``, ``tokens``) of different groups that can be similar enough.

    Such sets share one of their rarest n-grams, as what either has beyond the
    least overlap is too little to hold them all. Copies with many changes of
    their own so don't meet the whole crowd around them.
    """
    share, whole = threshold
    tokens = sets.select("number", "component", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    known = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    ranked = tokens.join(known, "token").groupBy("number", "component", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "token"))).alias("known"))
    # N-grams of one set alone come first and match nothing.
    alone = F.col("size") - F.size("known")
    reach = F.greatest(F.col("size") - F.ceil(F.col("size") * share / whole) + 1 - alone, F.lit(0)).cast("int")
    rarest = materialize(ranked.select(
        "number", "component", "size", alone.alias("alone"), F.posexplode(F.slice("known", 1, reach)).alias("place", "entry"),
    ).withColumn("token", F.col("entry.token")).drop("entry"))
    a, b = rarest.alias("a"), rarest.alias("b")
    overlap = F.ceil((F.col("a.size") + F.col("b.size")) * share / (share + whole))
    early = [F.col(f"{x}.alone") + F.col(f"{x}.place") <= F.col(f"{x}.size") - overlap for x in "ab"]
    return a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.number") < F.col("b.number"))
                  & (F.col("a.component") != F.col("b.component")) & early[0] & early[1]).select(
        F.col("a.number").alias("a"), F.col("b.number").alias("b")).distinct()


def _linked(sets: DataFrame, threshold: tuple[int, int]) -> DataFrame:
    """Group sets (``number``, ``tokens``, ``bands``) that links connect."""
    share, whole = threshold
    entries = sets.select("number", F.size("tokens").alias("size"), F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    entries = materialize(entries.join(shared, "band"))
    typical = entries.groupBy("number").agg(F.struct(F.sum("n").alias("n"), "number").alias("typical"))
    centres = entries.join(typical, "number").groupBy("band").agg(F.max("typical").alias("centre"))
    stars = entries.join(centres, "band").groupBy("number").agg(F.max("centre").alias("centre")).select(
        F.col("number").alias("a"), F.col("centre.number").alias("b")).filter("a != b")
    links = materialize(_similar(stars, sets, threshold))
    grouped = materialize(_grouped(sets, links))

    # A band whose sets are all in one group already can't bring a new link.
    entries = entries.drop("n").join(grouped, "number")
    open_bands = entries.groupBy("band").agg(
        F.min("component").alias("_low"), F.max("component").alias("_high")).filter("_low != _high").select("band")
    left = entries.join(open_bands, "band").select("number", "component").distinct()
    pairs = _pairs_between(sets.select("number", "tokens").join(left, "number"), threshold)
    more = materialize(_similar(pairs, sets, threshold))
    return grouped if more.isEmpty() else _grouped(sets, links.unionByName(more))


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                threshold: tuple[int, int] = (80, 100)) -> DataFrame:
    """Find groups of texts whose sets of lower-cased word n-grams have a Jaccard similarity of at least ``threshold``.

    Returns one row for each row of ``docs``: ``key``, ``n_shingles`` (the size of
    its set), ``component_id``, the smallest key that links reach, its own
    included, and ``kept``, whether that is its own key. ``threshold`` is a fraction,
    as (numerator, denominator), of 80 % or more. A text with fewer words than
    ``words`` has one n-gram; a null text or one without words has none and links
    with nothing. Rows that repeat a key are all kept or all dropped. Rows with a null key take
    part and never give a component its id, unless all its keys are null. Other
    columns of ``docs`` are not returned.
    """
    if 100 * threshold[0] < 80 * threshold[1]:
        raise ValueError("bands are made for a similarity of 80 % or more")
    sketches = materialize(_sketch(docs, key, text, words))
    filled = sketches.filter("size > 0")
    # Copies meet in a partial aggregate before anything is joined.
    nodes = materialize(filled.groupBy("node").agg(
        F.min(key).alias("_least"), F.min("digest").alias("digest"), F.min("size").alias("size"),
        F.any_value("bands").alias("bands")))
    # A set of few n-grams can be similar enough to no other set than its equal.
    share, whole = threshold
    large = nodes.filter(whole * F.col("size") >= share * (F.col("size") + 1)).withColumn("short", F.xxhash64("node"))
    entries = large.select("short", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.min("short").alias("_low"), F.max("short").alias("_high")).filter(
        "_low != _high").select("band")
    near = large.join(entries.join(shared, "band").select("short").distinct(), "short").select("digest")
    texts = docs.select(F.md5(text).alias("digest"), text).join(near, "digest", "left_semi").dropDuplicates(["digest"])
    # Short numbers for the sets; they are fixed once the table is stored.
    sets = materialize(_sets(texts, text, words).join(nodes.select("digest", "node", "bands"), "digest").withColumn(
        "number", F.monotonically_increasing_id()))
    groups = _linked(sets, threshold).join(sets.select("number", "node"), "number").select(
        "node", F.col("component").cast("string").alias("component"))
    named = nodes.select("node", "_least").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", F.hex("node")))
    ids = named.groupBy("component").agg(F.min("_least").alias("component_id"))
    found = filled.join(named.join(ids, "component").select("node", "component_id"), "node").unionByName(
        sketches.filter("size = 0").withColumn("component_id", F.col(key)))
    return found.select(key, F.col("size").alias("n_shingles"), "component_id",
                        F.col("component_id").eqNullSafe(F.col(key)).alias("kept"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs, and which one of each stays."""
    return near_copies(read_table(spark, tables_dir, "documents"), words=2)
