"""Language identification: exact sums over segmentations, and accuracy on texts not learnt from."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import language as L
from reviewlake.llm import text as T

PIECES = [b" ", b" a", b"a", b"b", b"ab", b"ba", b" ab", b"\xc3\xa9"]


def by_all_cuts(word, chances):
    """Sum over every segmentation, by plain recursion."""
    if not word:
        return 1.0
    total = chances[len(PIECES)] * by_all_cuts(word[1:], chances)
    for i, piece in enumerate(PIECES):
        if word.startswith(piece):
            total += chances[i] * by_all_cuts(word[len(piece):], chances)
    return total


def test_forward_and_backward_sums_cover_every_segmentation():
    words = ["abba", "é", "xab", "b"]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends, _ = T.spans(data, np.array([0, len(data)]), b" ")
    chances = np.random.default_rng(1).random((len(PIECES) + 1, 2))
    cuts = L._Cuts(T.PrefixTree({p: i for i, p in enumerate(PIECES)}), len(PIECES), data, starts, ends)
    places = np.arange(len(words))
    for side in (cuts.sums(chances)[cuts.ends + places], cuts.sums(chances, backward=True)[cuts.starts + places]):
        for k in range(2):
            assert side[:, k] == pytest.approx([by_all_cuts(b" " + w.encode(), chances[:, k]) for w in words])


def test_learning_holds_words_not_their_cuts():
    """Memory of a learning task stays small however many different words it meets."""
    # Made-up words: random letters.
    letters = np.random.default_rng(2).integers(97, 123, (400, 300, 9), np.uint8)
    letters[:, :, 8] = 32
    texts = pa.RecordBatch.from_pydict({"lang": ["en"] * len(letters), "text": [t.tobytes().decode() for t in letters]})
    pieces = L.default_pieces()
    tree = T.PrefixTree({p: i for i, p in enumerate(pieces)})
    tracemalloc.start()
    found = L._piece_uses([texts] * 3, tree, ["en"], np.full((len(pieces) + 1, 1), 1e-5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows > 1000
    assert peak < 60e6


def test_long_texts_reach_tasks_in_small_batches(spark):
    """Neither executor nor worker holds many long texts at once, whatever the session was set to."""
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(40, numPartitions=1).select("id", F.repeat(F.lit("the dog "), 100_000).alias("text"))
    model = L.LanguageModel(PIECES, ["en"], np.full((len(PIECES) + 1, 1), 0.1))
    assert L.identify(docs, model, key="id").count() == 40

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    found = docs.mapInArrow(sizes, "rows long, size long").collect()
    assert sum(r.rows for r in found) == 40
    assert max(r.size for r in found) < 10e6


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    found = L.document_languages(spark, os.path.join(data_dir, "sf0.01"))
    joined = found.filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right = joined.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "", None),
            (5, "123 ... !", "en"), (6, "THE DOG", None), (None, "die Katze", None), (6, "THE DOG", None),
            (7, "hund" * 5000, None), (8, "日本語のテキスト" * 40, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    model = L.learn(docs, L.default_pieces())
    found = sorted(((r.doc_id or 0), r.lang_pred, r.score) for r in L.identify(docs, model).collect())
    assert [(k, v) for k, v, _ in found if k != 8] == [
        (0, "de"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (6, "en"), (7, "de")]
    assert all(0 <= score <= 1 for _, _, score in found)


def test_letters_that_no_piece_covers(spark):
    """A long word in such a script, with a language or without, changes no other prediction."""
    odia = "ଓଡ଼ିଆଭାଷା" * 12
    rows = [(1, f"the cat and the dog {odia}", "en"), (2, "der Hund und die Katze", "de"), (3, odia, None),
            (4, "the dog", None), (5, "die Katze", None), (6, "\U00010380" * 200, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in L.identify(docs, L.learn(docs, L.default_pieces())).collect()}
    assert [found[k].lang_pred for k in (1, 2, 4, 5)] == ["en", "de", "en", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_nothing_to_learn_or_judge(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = L.learn(docs, PIECES)
    assert model.languages == []
    assert L.identify(docs, model).count() == 0
    some = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert L.identify(some, model).first() == (1, "und", 0.0)
