"""Runs of repeated words against a search by brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

from pricemart.llm import periodicity


def runs_by_brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)  # smaller periods come first
            start = end + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def made_texts(seed: int, n: int) -> list[str]:
    rng, texts = random.Random(seed), []
    for _ in range(n):
        words: list[str] = []
        for _ in range(rng.randint(0, 5)):
            size = rng.choice([1, 1, 2, 3, 4, 5, 7, 9, 16, 23, 33, 64])
            unit = [rng.choice("abc" if rng.random() < .5 else "abcdefghijklmnop") for _ in range(size)]
            words += [unit[i % size] for i in range(rng.choice([1, 2, 3, 4, 5, 9]) * size + rng.randrange(size))]
            words += [rng.choice("ab") for _ in range(rng.randint(0, 9))]
        texts.append(" ".join(words))
    return texts


def test_all_runs_are_found_and_collapsed(spark):
    texts = made_texts(1, 600) + [None, "", " \t\n", "a", "a a a a a", "A a a a a a a", "x y " * 6, "same\tsame\nsame same  same same"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = periodicity.collapse_runs(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        words = [w for w in (texts[r.doc_id] or "").encode().split()]
        want = runs_by_brute_force(words)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == want
        assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodicity.collapse_runs(docs.where("false")).count() == 0


def test_neighbouring_texts_form_no_common_run():
    runs, left = periodicity._search(["a a a", "a a a a a", "b a a a", "a a a a a a"])
    assert runs == [[], [], [], [(0, 6, 1)]] and left[3] == b"a"


def test_digests_name_the_longest_run_that_starts_first(spark):
    docs = spark.createDataFrame([(1, "a a a a a a x b b b b b b y"), (2, "nothing here")], "doc_id long, text string")
    first, second = sorted(periodicity.run_digests(docs).collect())
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 0, 6, 1, 6000)
    assert (second.n_runs, second.start, second.length, second.period, second.exponent_milli) == (0, None, None, None, None)
