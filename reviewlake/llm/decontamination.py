"""Find benchmark items in documents, by exact runs of words.

Every item is cut into windows of consecutive words. As a window must occur
whole, one of its words is enough to search by: the one that is rarest in the
documents. Documents are joined with these words, bounds on place and length
remove windows that can't fit, and each remaining one is compared word by word
with the document. All of it is DataFrame work.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.session import materialize
from reviewlake.sources.tables import read_table

WINDOW_WORDS = 13

# Tables of search words up to this many rows, a few dozen bytes each, are sent to every task.
MOST_BROADCAST_ROWS = 200_000

# Words are runs of ASCII letters and digits and of anything beyond ASCII.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, _BETWEEN), "")


def _sized(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it is small, else leave the join to the planner."""
    return F.broadcast(df) if df.count() <= MOST_BROADCAST_ROWS else df


def item_windows(items: DataFrame, key: str = "item_id", text: str = "text", length: int = WINDOW_WORDS) -> DataFrame:
    """Windows of every item: ``item`` (its key as text) and ``window``. A shorter item is one window."""
    found = items.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("item"), words(F.col(text)).alias("w"))
    last = F.greatest(F.size("w") - length + 1, F.lit(1))
    starts = F.when(F.size("w") > 0, F.sequence(F.lit(1), last))
    return found.select("item", "w", F.explode(starts).alias("at")).select(
        "item", F.slice("w", F.col("at"), F.lit(length)).alias("window")).distinct()


def _search_words(docs: DataFrame, text: str, windows: DataFrame) -> DataFrame:
    """Each window with its rarest word and that word's place; windows with a word in no document are gone."""
    places = windows.select("item", "window", F.posexplode("window").alias("place", "word"))
    vocabulary = _sized(materialize(places.select("word").distinct()))
    counts = docs.select(F.explode(words(F.col(text))).alias("word")).join(vocabulary, "word", "left_semi").groupBy(
        "word").agg(F.count(F.lit(1)).alias("uses"))
    rarest = places.join(counts, "word", "left").groupBy("item", "window").agg(
        F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "place", "word")).alias("rarest"))
    return rarest.filter("rarest.uses > 0").select("item", "window", "rarest.place", "rarest.word")


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text", length: int = WINDOW_WORDS) -> DataFrame:
    """Find the windows of ``items`` in every whole text of ``docs``.

    Returns one row for each row of ``docs``, whatever its keys: ``key``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a window) and ``items``
    (sorted keys, as text, of the items with such windows). Texts that are null
    or have no words hold nothing, and items without words are never found. A
    null item key counts as empty text. Repeated items count once. Other columns
    of ``docs`` are not returned.
    """
    search = _sized(materialize(_search_words(docs, text, item_windows(items, item_key, item_text, length))))
    # Copies of a text share one set of candidates. As each is compared with the
    # text itself, two texts with the same mark could only add work.
    mark = F.xxhash64(text)
    spread = docs.select(mark.alias("mark"), words(F.col(text)).alias("w")).select(
        "mark", F.size("w").alias("n"), F.posexplode("w").alias("at", "word"))
    start = F.col("at") - F.col("place")
    fits = (start >= 0) & (start + F.size("window") <= F.col("n"))
    candidates = materialize(spread.join(search, "word").filter(fits).groupBy("mark").agg(
        F.collect_set(F.struct(start.alias("start"), "item", "window")).alias("candidates")))
    rows = docs.select(F.col(key), F.col(text).alias("_text"), mark.alias("mark")).join(candidates, "mark", "left")
    matched = rows.select(key, "candidates", words(F.col("_text")).alias("w")).select(
        key, F.size("w").alias("n_words"), F.filter(
            "candidates", lambda c: F.slice(F.col("w"), c["start"] + 1, F.size(c["window"])) == c["window"]).alias("found"))
    hit = F.array_distinct(F.flatten(F.transform(
        "found", lambda c: F.sequence(c["start"], c["start"] + F.size(c["window"]) - 1))))
    return matched.select(
        key, F.col("n_words").cast("long"),
        F.coalesce(F.size(hit), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct(F.transform("found", lambda c: c["item"]))), F.array().cast(
            "array<string>")).alias("items"))


def is_contaminated(words_hit: Column, all_words: Column) -> Column:
    """At least one word in twenty belongs to benchmark items."""
    return (words_hit > 0) & (20 * words_hit >= all_words)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in every document, and whether they make up too much of it."""
    found = find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "items")
