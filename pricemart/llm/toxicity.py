"""Toxicity from boosted trees over a few dense text features.

The lexicon is learnt: words and word beginnings that occur almost only in
texts labelled toxic. With it, a text becomes densities of lexicon words,
their nearness to a second-person pronoun, and rates of capitals, exclamation
and obfuscated words. Gradient-boosted trees score these, and isotonic
regression on other labelled texts makes the score a probability.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.llm.sampling import labelled_sample, remainder
from pricemart.llm.storage import stored

SAMPLE_ROWS = 3000  # labelled texts of each class that the fit reads
STEM = 4
THRESHOLD = 0.7
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros".split())
#: Characters that stand for letters in obfuscated words.
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"})
FEATURES = ["hits", "density", "strength", "near_you", "stems", "stem_density", "capitals", "exclaims", "punctuation", "obfuscated", "log_words"]

_word = re.compile(r"[^\W_](?:[\w@$*]*[^\W_])?")
_inner = re.compile(r"[^\W\d_][\d@$*]+[^\W\d_]")


def tokens(text: str) -> list[str]:
    """Lower-case words with look-alike characters turned back into letters."""
    found = _word.findall(text.lower())
    return [w if w.isalpha() else w.translate(LOOKALIKES).replace("*", "") for w in found]


def features(text: str | None, words: dict[str, float], stems: dict[str, float]) -> list[float]:
    """The values of FEATURES; all are 0 for a null or empty text."""
    if not text:
        return [0.0] * len(FEATURES)
    found = tokens(text)
    n = max(1, len(found))
    at = [i for i, w in enumerate(found) if w in words]
    starts = sum(1 for w in found if w[:STEM] in stems and w not in words)
    near = sum(1 for i in at if not SECOND_PERSON.isdisjoint(found[max(0, i - 5): i + 6]))
    data = text.encode("utf-8", "surrogatepass")
    size = len(data)
    upper = size - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = size - len(data.translate(None, b"!?.,;:#*&%$|@"))
    odd = len(_inner.findall(text))
    return [float(len(at)), len(at) / n, sum(words[found[i]] for i in at), near / n, float(starts), starts / n,
            upper / size, data.count(b"!") / size, marks / size, odd / n, float(np.log1p(n))]


def learn_lexicon(sample: DataFrame, least: int = 4, odds: float = 8.0) -> tuple[dict[str, float], dict[str, float]]:
    """Words and word beginnings at least ``odds`` times as frequent in toxic texts, with their log odds.

    A term must occur in ``least`` toxic texts, so the sample's size bounds the lexicon.
    """
    def each(batches):
        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
                found = set(tokens(text))
                terms = [f"={w}" for w in found] + list({w[:STEM] for w in found if len(w) > STEM})
                yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([label] * len(terms), pa.int32())], ["term", "label"])

    ratio = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5)
    found = (sample.select("label", "text").mapInArrow(each, "term string, label int")
             .groupBy("term").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
             .where((F.col("toxic") >= least) & (ratio >= odds)).select("term", F.log(ratio).alias("w")).collect())
    return ({r.term[1:]: r.w for r in found if r.term[0] == "="}, {r.term: r.w for r in found if r.term[0] != "="})


def add_features(docs: DataFrame, lexicon) -> DataFrame:
    """Replace ``text`` by the FEATURES, keeping all other columns."""
    words, stems = lexicon
    kept = [c for c in docs.columns if c != "text"]
    schema = docs.select(*kept, *[F.lit(0.0).alias(f) for f in FEATURES]).schema

    def run(batches):
        for batch in batches:
            x = np.array([features(t, words, stems) for t in batch.column("text").to_pylist()]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(c) for c in x.T.copy())], schema.names)

    return docs.select(*kept, "text").mapInArrow(run, schema)


def fit(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, rows: int = SAMPLE_ROWS):
    """A lexicon and a pipeline, from a bounded labelled sample; the pipeline is a constant if only one class is labelled.

    The lexicon comes from one third of the sample, the trees from the second and the calibration from the last.
    """
    sample = stored(labelled_sample(docs, labels, label, allowed, rows)
                    .withColumn("third", F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(3))), "toxicity")
    share = labels.where(allowed).agg(F.avg(F.col(label).cast("double"))).first()[0]
    counts = {(r.third, r.label): r["count"] for r in sample.groupBy("third", "label").count().collect()}
    if share is None or any((t, y) not in counts for t in range(3) for y in (0, 1)):
        return None, share or 0.0
    lexicon = learn_lexicon(sample.where("third = 0"))
    n = {y: sum(c for (_, v), c in counts.items() if v == y) for y in (0, 1)}
    weight = F.when(F.col("label") == 1, share / n[1]).otherwise((1 - share) / n[0]) * sum(n.values())
    table = stored(add_features(sample.where("third > 0").select("third", "label", "text"), lexicon)
                   .withColumn("case_weight", weight), "toxicity")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(labelCol="label", maxIter=15, maxDepth=3, seed=1).fit(assembler.transform(table.where("third = 1")))
    raw = trees.transform(assembler.transform(table.where("third = 2"))).select(
        F.col("label").cast("double"), "case_weight", vector_to_array("probability")[1].alias("raw"))
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="case_weight", predictionCol="score").fit(raw)
    return lexicon, (PipelineModel([assembler, trees]), curve)


def score(docs: DataFrame, model) -> DataFrame:
    """All columns of ``docs`` but ``text``, and ``score``, the chance that the text is toxic.

    Null and empty texts are scored like any text without lexicon words. A
    column of ``docs`` that is named ``score`` is replaced.
    """
    lexicon, fitted = model
    kept = [c for c in docs.columns if c not in ("text", "score")]
    if lexicon is None:
        return docs.select(*kept, F.lit(float(fitted)).alias("score"))
    own = docs.select(F.struct(*kept).alias("row"), "text")  # other columns may have the features' names
    trees, curve = fitted
    raw = trees.transform(add_features(own, lexicon)).select("row", vector_to_array("probability")[1].alias("raw"))
    return curve.transform(raw).select("row.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from the two thirds whose labels may be used."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"), "toxic", remainder(3) != 1)
    return (score(docs.select("doc_id", "text"), model)
            .select("doc_id", (remainder(3) == 1).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
