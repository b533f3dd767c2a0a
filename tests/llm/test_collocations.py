"""Collocations against plain counting, and quotient filters that lose nothing."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import collocations as C


def brute(rows, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        usual = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {q for p in usual for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if (q := p[i:j]) != p and f[p] >= f[q]}
        scored = []
        for p in usual:
            if p not in inside:
                score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def made_up_texts():
    pick = random.Random(5)
    words = ["new", "York", "city", "éa", "of", "the", "日本", "x-1", "\x00", "a'b"]
    stock = ["New York City Hall of", "the a'b", "日本 x-1 日本", "of the of the"]
    rows = [(None, None), ("en", ""), ("en", " \t. ,"), ("", "the new york"), ("en", "of " * 4000)]
    for _ in range(300):
        text = "".join(pick.choice([*words, *stock, "rare" + str(pick.randrange(500))]) + pick.choice("    \t.,\n\r!")
                       for _ in range(pick.randrange(60)))
        rows.append((pick.choice(["en", "en", "de", None]), text))
    return rows


@pytest.mark.parametrize(("least", "most"), [(100, 2000), (5, 40)])
def test_phrases_match_plain_counting(spark, monkeypatch, least, most):
    monkeypatch.setattr(C, "FILTER_PHRASES", 500)
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit("x"))
    assert sorted(map(tuple, C.collocations(docs, least=least, most=most).collect())) == brute(rows, least, most)


def test_sample_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(tables, "documents.parquet")).select("lang", "text").collect()]
    assert sorted(map(tuple, C.document_collocations(spark, tables).collect())) == brute(rows, 100, 2000)


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_keys_come_back_from_filters():
    phrases = np.random.default_rng(1).integers(0, 2**63, (1000, 4)).astype(np.uint64)
    assert (C.permuted(C.permuted(phrases)) == phrases).all()
