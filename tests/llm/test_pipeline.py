"""The stages of the corpus pipeline, and operators on tables with clashing column names. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from pricemart.llm import chat, contamination, fingerprints, repeats

DOCS = "doc_id long, text string, source string, n_chars long"


def made_text(seed: int, n: int = 100) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def made_docs(spark, texts: dict):
    return spark.createDataFrame([(i, t, "s", len(t or "")) for i, t in texts], DOCS)


def test_a_repeated_row_keeps_one_whole_text(spark):
    near = made_text(1).split()
    near[99] = "changed"
    docs = made_docs(spark, [(1, made_text(1)), (1, made_text(1)), (2, " ".join(near)), (3, made_text(3)), (None, None), (None, None)])
    one = corpus_pipeline.keep_one_of_similar(spark, docs, "").cache()
    assert sorted((r.doc_id or 0, r.text) for r in one.collect() if r.text) == [(1, made_text(1)), (3, made_text(3))]
    assert one.where("text IS NULL").count() == 1 and one.columns == docs.columns
    assert {r.text for r in corpus_pipeline.strip_repeats(spark, one, "").collect()} == {made_text(1), made_text(3), None}


def test_repeated_passages_go_and_lengths_follow(spark):
    passage = made_text(9, 60)
    docs = made_docs(spark, [(1, made_text(1) + " | " + passage), (2, passage + " | " + made_text(2))])
    found = {r.doc_id: r for r in corpus_pipeline.strip_repeats(spark, docs, "").collect()}
    assert found[1].text == made_text(1) + " | " and found[2].text == " | " + made_text(2)
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_columns_may_have_the_names_of_new_ones(spark):
    docs = made_docs(spark, [(1, made_text(1))]).withColumns({c: F.lit("own") for c in ("items", "n_bytes", "fingerprint", "shingles")})
    items = spark.createDataFrame([(7, made_text(1))], "item_id long, text string")
    assert [r.item_id for r in contamination.leaks(docs, items).collect()] == [7]
    stripped = repeats.strip(docs).select("n_bytes", "items").first()
    assert tuple(stripped) == (len(made_text(1)), "own")
    marked = fingerprints.add_fingerprints(docs, {"text": "fingerprint"}, {}).select("fingerprint", "items").first()
    assert len(marked.fingerprint) % 8 == 0 and marked.items == "own"


def test_turn_rows_may_have_further_fields(spark):
    turns = chat.canonical_turns(spark.sql("SELECT 1L conv_id, 0L turn, 'user' role, 'hi' text, 'x' input"))
    assert [tuple(t) for t in turns.first().turns] == [("user", "hi")]


def test_documents_with_benchmark_items_go_and_the_mix_returns_texts(spark, tmp_path):
    item = made_text(50, 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = made_docs(spark, [(1, made_text(1)), (2, made_text(2) + " " + item + " " + made_text(3)), (3, ""), (4, None)])
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert {r.doc_id for r in clean.collect()} == {1, 3, 4} and clean.columns == docs.columns
    mixed = corpus_pipeline.mix_sources(spark, clean, str(tmp_path)).collect()
    assert [(r.doc_id, r.text, r.size, r.taken) for r in mixed] == [(1, made_text(1), 100, 150)]


def test_documents_like_the_toxic_ones_go(spark, tmp_path):
    # invented words stand for abuse here
    calm = lambda i: f"The {made_text(i, 6)} report was useful and the team thanked everyone for it."
    rude = lambda i: f"YOU are a st*pid idiot, you {made_text(i, 3)} moron!!! Shut up, you idiot, everyone hates you!!!"
    docs = made_docs(spark, [(i, rude(i) if i % 2 else calm(i)) for i in range(300)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS toxic").where("doc_id < 250").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()}
    assert kept == {i for i in range(300) if i % 2 == 0}
