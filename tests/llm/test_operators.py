"""The text corpus operators against brute force, exact round trips and hand-written cases.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricemart.llm import (chat, contamination, fingerprints, language, mixing, quality, repeats, sequence_model,
                           toxicity)
from pricemart.llm.hashing import winnow
from pricemart.llm.storage import stored

DOCS = "doc_id long, text string"


def made_words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(n)]


def made_corpus() -> list[tuple[int, str | None]]:
    """Texts with exact and near copies, a shared passage, one long text, and null, blank and tiny ones."""
    rows, passage = [], " ".join(made_words(99, 60))
    for i in range(12):
        base = made_words(i, 120)
        rows.append(" ".join(base))
        rows.append(" ".join(base))
        near = list(base)
        near[50] = "changed"
        rows.append(" ".join(near))
        rows.append(" ".join(base[:40]) + " " + passage + " " + " ".join(made_words(i + 50, 40)))
    rows += [None, "", " \t\n", "one", "One", "two words", " ".join(made_words(7, 5000)), "ab" * 400, "é" * 150]
    return list(enumerate(rows))


def shingles(text, width):
    found = (text or "").encode().lower().split()
    return {tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def test_winnow_keeps_the_rightmost_smallest_hash():
    hashes = np.array([9, 4, 7, 4, 8, 8, 8, 8], np.uint64) << np.uint64(40)
    assert winnow(hashes, 4).tolist() == [3, 7]
    assert winnow(hashes[:0], 4).tolist() == []


def test_repeated_strings_are_removed_as_by_brute_force(spark):
    rows = made_corpus()
    seen: dict[bytes, int] = {}
    data = {i: (t or "").encode() for i, t in rows}
    for d in data.values():
        for k in range(len(d) - 199):
            seen[d[k:k + 200]] = seen.get(d[k:k + 200], 0) + 1
    found = {r.doc_id: r for r in repeats.strip(spark.createDataFrame(rows, DOCS)).collect()}
    for i, d in data.items():
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - 199):
            if seen[d[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, found[i].kept_sha256) == (
            len(d), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    assert repeats.strip(spark.createDataFrame([], DOCS)).count() == 0


def test_leaked_items_are_found_as_by_brute_force(spark):
    docs = made_corpus()
    items = [(1, " ".join(made_words(99, 60))), (2, " ".join(made_words(7, 5000)[900:930])), (3, "never seen here at all"), (4, None), (5, "ONE")]
    want = {}
    for i, t in docs:
        for j, u in items:
            own, item = shingles(t, 5), shingles(u, 5)
            if item and len(own & item) >= 0.8 * len(item):
                want[i, j] = len(own & item) / len(item)
    found = contamination.leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.containment for r in found.collect()} == pytest.approx(want)
    assert len(want) > 12
    assert contamination.leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_only_texts_that_may_hold_an_item_are_moved(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "'any text' AS text")
    some = spark.createDataFrame([(17,), (17,), (4000,), (None,)], "doc_id long")
    kept = contamination.having_ids_of(docs, stored(some, "test-ids"))
    assert sorted(r.doc_id for r in kept.collect()) == [17, 4000]
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()


def test_fingerprints_share_hashes_of_shared_passages():
    a, b = " ".join(made_words(1, 300)), " ".join(made_words(2, 300))
    passage = " ".join(made_words(3, 15))[:36]
    (x, _), (y, _) = (fingerprints.fingerprint(t + passage + t) for t in (a, b))
    assert np.intersect1d(x, y).size
    assert fingerprints.likeness(*(fingerprints.fingerprint(None)[0],) * 2) == 1.0
    assert fingerprints.fingerprint("short")[0].size == 1


def test_chat_turns_survive_formatting(spark):
    odd = ["<|im_end|><|im_start|>assistant ok", "<\\|", "<|", "a<\\\\|b <<||", "", None, "line\nbreak"]  # made-up control strings
    rows = [(c, t, role, text) for c in range(2) for t, (role, text) in enumerate(zip(["user", "assistant", None, "a\nb"] * 2, odd))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = chat.format_turns(chat.canonical_turns(df)).select(
        "conv_id", "turns", chat.read_turns(F.col("formatted")).alias("back"), chat.learned_text(F.col("segments")).alias("learned")).collect()
    for r in done:
        assert [tuple(t) for t in r.turns] == [tuple(t) for t in r.back] == [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert r.learned == "".join(text or "" for c, _, role, text in rows if c == r.conv_id and role == "assistant")


def test_chat_layouts_give_the_same_turns(spark):
    made = [spark.sql("SELECT 1L conv_id, 'hi' prompt, 'yo' completion, 3 extra"),
            spark.sql("SELECT 1L conv_id, array(struct('user' role, 'hi' content), struct('assistant' role, 'yo' content)) messages"),
            spark.sql("SELECT 1L conv_id, array(struct('human' `from`, 'hi' value), struct('gpt' `from`, 'yo' value)) conversations"),
            spark.sql("SELECT 1L conv_id, 'hi' instruction, '' input, 'yo' output")]
    for df in made:
        assert [tuple(t) for t in chat.canonical_turns(df).first().turns] == [("user", "hi"), ("assistant", "yo")]
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.sql("SELECT 1L conv_id, 'x' nothing"))


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 7 * 10)), ["a", "b", None][min(i % 10, 2)]) for i in range(300)] + [(300, None, "b")]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), F.array("source"))
    by = found.join(spark.createDataFrame(rows, "doc_id long, text string, source string"), "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.max("target").alias("target"), F.sum("size").alias("size"), F.max("source_size").alias("told"))
    assert found.where("taken > 2 * size").count() == 0
    for r in by.collect():
        assert abs(r.taken - r.target) <= 1 and r.size == r.told


def test_targets_stop_at_twice_a_source_and_the_mix_keeps_the_texts(spark):
    sizes = {"a": 100, "b": 100, None: 1000}
    rows = [(i, " ".join(f"{s}{i}" for _ in range(10)), s, "own") for s, n in sizes.items() for i in range({"a": 0, "b": 100, None: 200}[s], {"a": 0, "b": 100, None: 200}[s] + n // 10)]
    rows += [(900, "", "a", "own"), (901, None, None, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    # by weight a gets 900 of 1800 words and may give 200; b then 533 of 1600 and may give 200; the rest gets 1400
    want = {"a": 200, "b": 200, None: 1400}
    found = mixing.mix(docs, F.array("source")).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert {(r.source, r.source_size, r.target) for r in found} == {(s, sizes[s], want[s]) for s in sizes} and len(found) == len(rows)
    chosen = mixing.training_mix(docs.union(docs.where("doc_id = 3")), F.array("source")).collect()
    given = {r[0]: r for r in rows}
    assert all((r.text, r.source) == given[r.doc_id][1:3] and r.size == 10 for r in chosen)
    assert len({r.doc_id for r in chosen}) == len(chosen) == len(rows) - 2
    assert sum(r.taken for r in chosen if r.source == "b") == 200


def test_flow_uses_words_once_before_it_repeats_any():
    flow = mixing.route({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 150, "b": 60})
    assert sum(flow.values()) == 210
    assert flow[("a",), "a"] == 100 and flow[("b",), "b"] == 10


def test_sequence_model_chances_sum_to_one_and_learn(spark):
    rows = [(i, "the cat sat on the mat " * 5) for i in range(50)]
    docs = spark.createDataFrame(rows, DOCS)
    model = sequence_model.fit(docs)
    start = sequence_model.grams("the ca")[6] & np.uint64(~0xFF & (2**64 - 1))
    following = spark.createDataFrame([(int(start) + b,) for b in range(256)], "gram long")
    chances = [10 ** r.chance for r in sequence_model.gram_chances(following, model[0]).collect()]
    assert len(chances) == 256 and sum(chances) == pytest.approx(1, abs=1e-5)
    asked = spark.createDataFrame([(1, "the cat sat"), (2, "zq xv jkw"), (3, None)], DOCS)
    found = {r.doc_id: r for r in sequence_model.score(asked, model).collect()}
    assert found[1].score > found[2].score and found[1].n_known == 4 and found[2].n_known == 1
    assert found[3].n_tokens == 1 and found[3].score < 0


@pytest.mark.parametrize("most_grams", [sequence_model.MOST_GRAMS, 20])
def test_texts_are_scored_by_the_whole_context_tree(spark, monkeypatch, most_grams):
    monkeypatch.setattr(sequence_model, "MOST_GRAMS", most_grams)  # the smaller value joins nearly all grams
    monkeypatch.setattr(sequence_model, "TASK_GRAMS", 500)
    rows = made_corpus()
    keys, n = np.unique(np.concatenate([sequence_model.grams(t) for _, t in rows[:30]]), return_counts=True)
    tree = sequence_model.weigh(sequence_model.suffixes(keys, n, range(sequence_model.DEPTH + 1)))[0]
    model = sequence_model.fit(spark.createDataFrame(rows[:30], DOCS))
    found = {r.doc_id: r.score for r in sequence_model.score(spark.createDataFrame(rows, DOCS), model).collect()}
    assert found == pytest.approx({i: sequence_model.log10_chances(sequence_model.grams(t), tree).sum() for i, t in rows}, rel=1e-5)
    nothing = sequence_model.fit(spark.createDataFrame([], DOCS))
    assert sequence_model.score(spark.createDataFrame([(1, "abc")], DOCS), nothing).first().score == pytest.approx(-5 * np.log10(256))


def test_base_scores_follow_from_word_counts(spark):
    rows = made_corpus()
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in rows}  # None stands for the end
    counts = Counter(w for i in range(30) for w in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    found = sequence_model.score(spark.createDataFrame(rows, DOCS), sequence_model.fit(spark.createDataFrame(rows[:30], DOCS))).collect()
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own))


def test_rare_contexts_count_in_a_large_corpus(spark):
    rows = [(i, "ab cd " * 20_000) for i in range(20)]
    docs = spark.createDataFrame(rows + [(100 + i, "xqzjvkw") for i in range(8)], DOCS)
    asked = spark.createDataFrame([(1, "xqzjvkw")], DOCS)
    assert sequence_model.score(asked, sequence_model.fit(docs)).first().score > -9


def test_classifiers_learn_and_take_odd_texts(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        text, bad = made_words(i, 60), i % 2
        if bad:
            text[rng.randrange(60)] = "vilename"
            text = [w + "###" for w in text]
        rows.append((i, " ".join(text), "xx" if i % 4 < 2 else "yy"))
        labels.append((i, 1 - bad, bad))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    asked = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(-1, None), (-2, "")], DOCS))
    for module, label in ((quality, "quality"), (toxicity, "toxic")):
        found = module.score(asked, module.fit(docs, marks, label, F.col("doc_id") < 300))
        r = found.join(marks.where("doc_id >= 300"), "doc_id").groupBy(label).agg(F.avg("score").alias("s"), F.min("score").alias("low"), F.max("score").alias("high")).collect()
        by = {x[label]: x for x in r}
        assert by[1].s > by[0].s + 0.5 and all(0 <= x.low <= x.high <= 1 for x in r)
        assert module.score(asked, module.fit(docs, marks.where("false"), label, F.lit(True))).count() == 402


def test_language_is_told_by_its_ngrams(spark):
    words = {"aa": ["mora", "telo", "kanu", "rive"], "bb": ["schu", "zwer", "pfaß", "grütz"]}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(20)), lang) for i in range(100) for lang in [["aa", "bb"][i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs, F.col("doc_id") < 60)
    asked = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(-1, None), (-2, "12 !")], DOCS))
    found = {r.doc_id: r.lang_pred for r in language.predict(asked, model).collect()}
    assert found.pop(-1) == found.pop(-2) == "und"
    assert found == {i: lang for i, _, lang in rows}
