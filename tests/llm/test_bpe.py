"""Encoding and decoding against the tokenizers library."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reviewlake.llm import bpe

TEXTS = [
    None, "", " ", "Hello world, it's we'll 12345  fine\n\n\t ok ", "déjà vu naïve Straße 日本語 \U0001f600\U0001f468‍\U0001f469",
    "<|endoftext|>a<|endoftext|><|endoftext|> b <|endoftext", "a" * 50_000, "é" * 999 + " " * 300 + "x", "\x00\x1c\x1d\x85\xa0　z",
    "aaaa aaa aa a aaaaaaa" * 3, "Internationalisierungsmaßnahmen 'S 'LL",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_and_text_match_library(spark, vocabulary, library):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "again", "x"), (3, TEXTS[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(got) == len(rows)
    for row, (key, text, _) in zip(got, rows, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) == (key, ids)
        assert row.text == library.decode(ids, skip_special_tokens=False) == (text or "")


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=40) | st.text("ab é'st1\n", max_size=60))
def test_any_text_matches_library(vocabulary, library, text):
    found = bpe.Encoder(vocabulary).encode([text])[0]
    assert np.frombuffer(found, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_cut_sequence_decodes_with_replacement(spark, vocabulary, library):
    ids = library.encode("日", add_special_tokens=False).ids[:1]
    rows = [(1, bytearray(np.array(ids, "<u4").tobytes()))]
    got = bpe.decode(spark.createDataFrame(rows, "doc_id long, ids binary"), vocabulary).collect()
    assert got[0].text == library.decode(ids)


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(docs, vocabulary), vocabulary).count() == 0
