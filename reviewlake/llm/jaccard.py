"""Exact Jaccard join of texts on word n-grams, and the groups that its links form.

Two texts link when their sets of word n-grams are similar enough. Comparing all
pairs is out of the question, so three exact bounds cut the work down:

1. Texts with equal sets are one node from the start.
2. A linked text must share a known number of the smallest hashes of its set.
   Counting those that any other text has leaves only texts with a near copy.
3. The sets of these are put in order of rarity and joined on prefixes. A prefix
   of ``size - least overlap + k`` n-grams shares at least ``k`` of them with any
   linked text. Each text gets its own ``k``, the one with the least estimated
   cost: where many texts share its rare n-grams, a longer prefix with more
   matches leaves fewer pairs whose sets are compared.

A crowd of near copies would still give a pair for every two of them. So every
node is first compared with the most typical text among its likes, and the join
then looks only for links between different groups. This loses no group.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import text as T
from reviewlake.operators.aliases import connected_components
from reviewlake.session import materialize
from reviewlake.sources.tables import read_table

# Most matches asked of a pair before its sets are compared.
MOST_MATCHES = 8
# A list of texts with a near copy of up to so many rows, of some 60 bytes, is sent to every task.
MOST_BROADCAST_ROWS = 200_000
# The search for texts with a near copy reads this part of a set more than one match would take.
# That makes it ask for so many matches that stray common n-grams don't suffice.
EXTRA_SHARE = 10
# Cost of comparing two sets, in rows of the join that finds candidates.
COMPARISON_COST = 10

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each row in rising order: (hashes, row bounds, set digests of 16 bytes).

    A row with fewer words than ``words`` has its whole sequence as one n-gram.
    """
    rows = len(offsets) - 1
    data = _LOWER[data]
    starts, ends, owner = T.spans(data, offsets, T.ASCII_SPACE)
    hashes = T.SpanHash(data)(starts, ends)
    found, first = T.window_hashes(hashes, owner, words)
    count = T.per_row(owner, rows)
    short = np.flatnonzero((count > 0) & (count < words))
    begin = np.searchsorted(owner, short)
    whole = count[short].astype(np.uint64)
    for k in range(words - 1):
        more = count[short] > k
        whole[more] = whole[more] * np.uint64(T.WORD_BASE) + hashes[begin[more] + k]
    found, owner = np.concatenate([found, T.mixed(whole)]), np.concatenate([owner[first], short])
    order = np.argsort(found)
    order = order[np.argsort(owner[order], kind="stable")]
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[new], owner[new]
    bounds = np.searchsorted(owner, np.arange(rows + 1))
    digests = np.zeros((rows, 2), np.uint64)
    for k, salt in enumerate((T.BYTE_BASE, T.WORD_BASE)):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(T.mixed(found ^ np.uint64(salt)))])
        digests[:, k] = sums[bounds[1:]] - sums[bounds[:-1]]
    return found, bounds, digests


def _nodes(digests: np.ndarray) -> pa.Array:
    content = pa.py_buffer(digests.tobytes())
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(digests), [None, content]).cast(pa.binary())


def _arrays(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _least_overlap(size: Column, threshold: tuple[int, int]) -> Column:
    """Least number of common n-grams of a set with any set it links to."""
    share, whole = threshold
    return F.ceil(size * share / whole)


@cache
def _sure_matches(size: int, threshold: tuple[int, int]) -> int:
    """Smallest hashes that a set of ``size`` n-grams shares with those of any set it links to, ``size // EXTRA_SHARE`` at most."""
    share, whole = threshold

    def unread(n):
        """N-grams beyond the smallest hashes read of a set."""
        return np.maximum(-(-n * share // whole) - np.maximum(n // EXTRA_SHARE, 1), 0)

    partner = np.arange(-(-size * share // whole), size * whole // share + 1)
    common = -(-(size + partner) * share // (share + whole))
    sure = int((common - np.maximum(unread(np.int64(size)), unread(partner))).min())
    return max(min(size // EXTRA_SHARE, sure), 1)


def _sketch(docs: DataFrame, key: str, text: str, words: int, threshold: tuple[int, int]) -> DataFrame:
    """Per row: key, text digest, set digest ``node``, set ``size``, and the ``smallest`` hashes that hold ``needed`` matches."""
    share, whole = threshold

    def run(rows, data, offsets):
        found, bounds, digests = shingles(data, offsets, words)
        size = np.diff(bounds)
        needed = np.array([_sure_matches(n, threshold) if n else 1 for n in size.tolist()], np.int64)
        length = np.minimum(size - -(-size * share // whole) + np.maximum(size // EXTRA_SHARE, 1), size)
        inside = np.arange(len(found)) - np.repeat(bounds[:-1], size) < np.repeat(length, size)
        return pa.RecordBatch.from_arrays(
            [rows.column(key), rows.column("digest"), _nodes(digests), pa.array(size), pa.array(needed),
             _arrays(found[inside], np.concatenate([[0], np.cumsum(length)]))],
            [key, "digest", "node", "size", "needed", "smallest"])

    columns = "digest string, node binary, size long, needed long, smallest array<long>"
    rows = docs.select(key, F.md5(text).alias("digest"), text)
    return T.map_blocks(rows, text, T.keyed_schema(docs, key, columns), run)


def _with_near_copy(sketches: DataFrame) -> DataFrame:
    """Nodes whose smallest hashes are shared often enough for a link to exist, with the digest of a text of each."""
    rows = sketches.filter("size > 0").withColumn("short", F.xxhash64("node"))
    # A short name for a node is enough here: nodes that share it, like copies, only raise each other's count.
    tokens = rows.select("short", F.explode("smallest").alias("token"))
    shared = tokens.groupBy("token").agg(F.min("short").alias("_low"), F.max("short").alias("_high")).filter(
        "_low != _high").select("token")
    found = tokens.join(shared, "token").groupBy("short").agg(F.count(F.lit(1)).alias("n"))
    return rows.join(found, "short").filter("n >= needed").groupBy("node").agg(F.min("digest").alias("digest"))


def _sets(texts: DataFrame, text: str, words: int) -> DataFrame:
    """Set digest ``node`` and whole set ``tokens`` of each text."""

    def run(_, data, offsets):
        found, bounds, digests = shingles(data, offsets, words)
        return pa.RecordBatch.from_arrays([_nodes(digests), _arrays(found, bounds)], ["node", "tokens"])

    return T.map_blocks(texts.select(text), text, "node binary, tokens array<long>", run)


def _verified(pairs: DataFrame, sets: DataFrame, threshold: tuple[int, int]) -> DataFrame:
    """Of candidate pairs ``a``, ``b``, those whose whole sets are similar enough."""
    share, whole = threshold
    joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("tokens").alias("_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("tokens").alias("_b")), "b")
    common = F.size(F.array_intersect("_a", "_b"))
    return joined.filter(whole * common >= share * (F.size("_a") + F.size("_b") - common)).select("a", "b")


def _groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    edges = links.select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst"))
    return connected_components(nodes.select(F.col("node").alias("id")), edges).withColumnRenamed("id", "node")


def _linked_nodes(sets: DataFrame, threshold: tuple[int, int]) -> DataFrame:
    """Label nodes (``node``, ``tokens``) with the ``component`` that their links form."""
    share, whole = threshold
    tokens = sets.select("node", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df")).filter("df > 1")
    # Rarest first. N-grams of one text alone come before all others and match nothing.
    ranked = tokens.join(counts, "token").groupBy("node", "size").agg(
        F.sort_array(F.collect_list(F.struct("df", "token"))).alias("common"),
        F.sum(F.log("df")).alias("typical"),
    ).withColumn("alone", F.col("size") - F.size("common"))
    least = _least_overlap(F.col("size"), threshold)
    ranked = ranked.filter(F.size("common") >= least)
    base = F.greatest(F.col("size") - least + 1 - F.col("alone"), F.lit(0))
    # Rows that a prefix brings for sets of its own size, and comparisons left after so many matches.
    even = F.col("size") - F.ceil(2 * share * F.col("size") / (share + whole)) - F.col("alone")

    def cost(matches: Column) -> Column:
        tokens = F.slice("common", 1, F.greatest(even + matches, F.lit(0)).cast("int"))
        rows = F.aggregate(tokens, F.lit(0.0), lambda total, x: total + x["df"] - 1)
        return F.struct((rows * (1 + COMPARISON_COST / matches)).alias("cost"), matches.alias("matches"))

    choices = F.transform(F.sequence(F.lit(1), F.least(F.lit(MOST_MATCHES), F.greatest(least, F.lit(1)))), cost)
    ranked = ranked.withColumn("matches", F.array_min(choices)["matches"]).withColumn(
        "prefix", F.slice("common", 1, F.greatest(base + F.col("matches") - 1, F.lit(0)).cast("int")))
    prefixes = materialize(ranked.select(
        "node", "size", "alone", "matches", F.struct(F.col("typical") / F.col("size"), "node").alias("typical"),
        F.posexplode("prefix").alias("place", "entry"),
    ).select("node", "size", "alone", "matches", "typical", "place", F.col("entry.token").alias("token")))

    centres = prefixes.groupBy("token").agg(F.max("typical").alias("centre"))
    stars = prefixes.join(centres, "token").groupBy("node").agg(F.max("centre").alias("centre")).select(
        F.col("node").alias("a"), F.col("centre.node").alias("b")).filter("a != b")
    links = materialize(_verified(stars, sets, threshold))
    nodes = prefixes.select("node").distinct()
    grouped = materialize(_groups(nodes, links))

    # A token whose texts are all in one group already can't bring a new link.
    entries = prefixes.drop("typical").join(grouped, "node")
    open_tokens = entries.groupBy("token").agg(
        F.min("component").alias("_low"), F.max("component").alias("_high")).filter("_low != _high").select("token")
    entries = materialize(entries.join(open_tokens, "token"))
    a, b = entries.alias("a"), entries.alias("b")
    # Two given sets must share so many n-grams of their prefixes for a link, as both sizes are known here.
    least = F.ceil((F.col("a.size") + F.col("b.size")) * share / (share + whole))
    matches = F.least("a.matches", "b.matches")
    inside = [F.col(f"{x}.alone") + F.col(f"{x}.place") < F.col(f"{x}.size") - least + matches for x in "ab"]
    pairs = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.node") < F.col("b.node"))
                   & (F.col("a.component") != F.col("b.component")) & inside[0] & inside[1]
                   & (whole * F.least("a.size", "b.size") >= share * F.greatest("a.size", "b.size")))
    likely = pairs.groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.first(matches).alias("needed")).filter("n >= needed")
    more = materialize(_verified(likely, sets, threshold))
    if more.isEmpty():
        return grouped
    return _groups(nodes, links.unionByName(more))


def link_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                threshold: tuple[int, int] = (80, 100)) -> DataFrame:
    """Group texts whose sets of lower-cased word n-grams have a Jaccard similarity of at least ``threshold``.

    Returns one row for each row of ``docs``: ``key``, ``n_shingles`` (the size of
    its set) and ``component_id``, the smallest key that links reach, its own
    included. ``threshold`` is a fraction, as (numerator, denominator). A text
    with fewer words than ``words`` has one n-gram; a null text or one without
    words has none and links with nothing. Rows with a null key take part and
    never give a component its id, unless all its keys are null. Other columns of
    ``docs`` are not returned.
    """
    sketches = materialize(_sketch(docs, key, text, words, threshold))
    near = materialize(_with_near_copy(sketches))
    if near.count() <= MOST_BROADCAST_ROWS:
        near = F.broadcast(near)
    texts = docs.select(F.md5(text).alias("digest"), text).join(near, "digest", "left_semi").dropDuplicates(["digest"])
    # Short numbers for the nodes; they are fixed once the table is stored.
    sets = materialize(_sets(texts, text, words).withColumn("number", F.monotonically_increasing_id()))
    groups = _linked_nodes(sets.select(F.col("number").alias("node"), "tokens"), threshold).join(
        sets.select("number", F.col("node").alias("_digest")), F.col("number") == F.col("node")).select(
        F.col("_digest").alias("node"), F.col("component").cast("string").alias("component"))
    # Copies within a node meet in a partial minimum before nodes are joined.
    smallest = sketches.filter("size > 0").groupBy("node").agg(F.min(key).alias("_least")).join(groups, "node", "left")
    smallest = smallest.withColumn("component", F.coalesce("component", F.hex("node")))
    ids = smallest.groupBy("component").agg(F.min("_least").alias("component_id"))
    named = smallest.join(ids, "component").select("node", "component_id")
    own = sketches.filter("size = 0").select(key, F.col("size").alias("n_shingles"), F.col(key).alias("component_id"))
    return sketches.filter("size > 0").join(named, "node").select(
        key, F.col("size").alias("n_shingles"), "component_id").unionByName(own)


def document_link_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word n-grams."""
    return link_groups(read_table(spark, tables_dir, "documents"), words=4, threshold=(85, 100))
