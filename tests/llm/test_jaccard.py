"""Link groups against a comparison of all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from reviewlake.llm.jaccard import EXTRA_SHARE, _sure_matches, link_groups


def brute(rows, words, threshold):
    share, whole = threshold
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}
        sets.append(grams or ({tuple(found)} if found else set()))
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and whole * common >= share * len(sets[i] | sets[j]):
                group[root(i)] = root(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), key), key)
    return sorted((key, len(sets[i]), least[root(i)]) for i, (key, _) in enumerate(rows))


def made_up_texts(seed):
    """Families of near copies at every distance around the threshold, and some odd texts."""
    pick = random.Random(seed)
    texts = [None, "", " \n", "One two", "one TWO", "one", "a b c d", "É x y z", "é x y z", "long " * 3000]
    for size in (6, 30, 80):
        base = [f"w{pick.randrange(60)}" for _ in range(size)]
        for _ in range(25):
            copy = list(base)
            for _ in range(pick.randrange(0, max(2, size // 12))):
                copy[pick.randrange(size)] = pick.choice(["new", f"v{pick.randrange(9)}", "w1"])
            texts.append(" ".join(copy[:size - pick.randrange(0, max(1, size // 10))]))
        texts += [" ".join(base)] * 3
    texts += [" ".join(f"w{pick.randrange(60)}" for _ in range(40)) for _ in range(20)]
    pick.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize(("seed", "words", "threshold"), [(1, 4, (85, 100)), (2, 5, (80, 100))])
def test_groups_match_all_pairs(spark, seed, words, threshold):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit(1))
    found = link_groups(docs, words=words, threshold=threshold)
    assert sorted(map(tuple, found.collect())) == brute(rows, words, threshold)


def test_repeated_and_missing_keys(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (None, None), (3, "a b c d e f"), (4, "x")]
    found = link_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [
        (0, 0, 0), (0, 2, 3), (3, 2, 3), (4, 1, 4), (5, 2, 3), (5, 2, 3)]


def test_empty_table(spark):
    assert link_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sets_that_differ_by_one_word(spark):
    # At 95 %, the smaller set of a pair has fewer n-grams than the larger one has hashes to match.
    rows = [(i, " ".join(f"w{i // 2}x{k}" for k in range(20 - i % 2))) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(tuple(r) for r in link_groups(docs, words=1, threshold=(95, 100)).collect())
    assert found == brute(rows, 1, (95, 100)) == [(i, 20 - i % 2, i - i % 2) for i in range(80)]


@pytest.mark.parametrize("threshold", [(80, 100), (85, 100)])
def test_wide_thresholds_ask_for_all_extra_matches(threshold):
    assert all(_sure_matches(n, threshold) == max(n // EXTRA_SHARE, 1) for n in range(1, 1500))
