"""Token ids against the tokenizer library, and exact round trips. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import regex
import tiktoken

from pricemart.llm import bpe

ALPHABETS = ["abcdefghijklmnopqrstuvwxyz", "éüößàçñ", "инглы", "  \t\n \u0085\x1c", "#$%.!'", "你好吗", "0123456789²", "😀🎉", "'s're"]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def odd_texts() -> list[str]:
    rng = random.Random(2)
    made = ["".join(rng.choice(rng.choice(ALPHABETS)) for _ in range(rng.choice([1, 2, 5, 9, 14, 40]))) for _ in range(5000)]
    made += ["".join(rng.choice(ALPHABETS[0]) for _ in range(n)) for n in (30, 255, 256, 257, 3000)]
    return made + ["", "ab" * 700, "é" * 500, "the" * 300, " " * 999, "<|endoftext|>", "Don't STOP"]


def test_ids_equal_those_of_the_library(vocabulary, library):
    texts = odd_texts()
    pieces = [regex.findall(bpe.PATTERN, t) for t in texts]
    for one, want in zip(pieces, map(library.encode_ordinary, texts)):
        assert np.frombuffer(b"".join(vocabulary.encode_pieces([p.encode() for p in one])), np.int32).tolist() == want


def test_merges_take_the_leftmost_smallest_rank():
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 300, b"ab": 301, b"aa": 302, b"aaa": 303, b"abc": 304}
    made = bpe.Vocabulary(ranks)
    for piece, want in ((b"abcx", [304, 120]), (b"aaaa", [302, 302]), (b"aaaab", [303, 301]), (b"xyz", [120, 121, 122])):
        merged = made.encode_pieces([piece])[0]
        assert np.frombuffer(merged, np.int32).tolist() == want and merged == made.merge_long(piece)


def test_texts_survive_encoding_in_any_table(spark, vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "MOST_PIECES", 100)
    texts = odd_texts()[::20] + [None, ""]
    rows = [(i, t, "kept", 7, i % 3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `odd.name` string, ids int, kept int")
    found = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.decoded) == text.encode()
        assert (r["odd.name"], r.kept) == ("kept", r.doc_id % 3)
    assert bpe.decode(bpe.encode(docs.where("false"), vocabulary), vocabulary).count() == 0
    assert bytes(bpe.decode(spark.sql("SELECT CAST(NULL AS array<int>) AS ids"), vocabulary).first().decoded) == b""
