"""Repetition measures against a plain reading of their definitions."""

import collections
import re

import pytest

from reviewlake.llm.repetition import repetition_measures, repetition_verdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")

TEXTS = [
    None,
    "",
    " \t\n",
    "a b c d e a b c d e",
    "one two three four five six seven eight nine ten eleven",
    "spam spam spam spam spam spam spam spam spam spam spam spam",
    "same line here\nsame line here\n\n \nsame line here \nother",
    "déjà vu  　 \U0001f600 #tag 100% $5 <b> | & *",
    "x " * 3000 + "end",
    "word " + "y" * 200_000,
]


def expected(text):
    words = WORD.findall(text or "")
    runs = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) for k in range(5) if runs[tuple(words[i:i + 5])] > 1}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)), len(inside),
    )


def test_counts_match_plain_definition(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "a b", "x"), (3, TEXTS[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    got = repetition_verdict(repetition_measures(docs)).collect()
    found = collections.Counter(
        (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got
    )
    assert found == collections.Counter((i, *expected(t)) for i, t, _ in rows)


def test_verdict_drops_repetitive_and_keeps_clean_text(spark):
    clean = " ".join(f"word{i}" for i in range(200))
    repeated = " ".join(f"w{i % 20}" for i in range(200))
    lines = "\n".join(["buy it now from our shop today " + "abc"] * 5 + [clean[:60]])
    docs = spark.createDataFrame([(1, clean), (2, repeated), (3, lines), (4, "too short")], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in repetition_verdict(repetition_measures(docs)).collect()}
    assert kept == {1: True, 2: False, 3: False, 4: False}


def test_share_of_repeated_characters_counts_later_copies_only(spark):
    run = "aa bb cc dd ee"
    docs = spark.createDataFrame([(1, f"{run} zz {run}")], "doc_id long, text string")
    row = repetition_measures(docs).collect()[0]
    assert row.n_repeat_words == 10
    assert row.dup_5_chars == pytest.approx(10 / 22)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repetition_verdict(repetition_measures(docs)).count() == 0
