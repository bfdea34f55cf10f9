"""Text quality from how well a text compresses with good and with bad examples.

One zstandard dictionary is filled with good text and one with bad text. A
text is compressed with both; the difference of the sizes, relative to their
sum, says which examples it resembles. A logistic curve fitted on other
labelled texts turns this and the plain compression ratio into a probability.
The same is done with the texts' skeletons, in which all letters are alike, so
that layout counts whatever the language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.llm.sampling import labelled_sample, remainder
from pricemart.llm.storage import short_batches, stored

DICTIONARY_BYTES = 500_000
PIECE = 4096  # bytes compressed at once, so that a long text does not outweigh the dictionary
SAMPLE_ROWS = 2000  # labelled texts of each class that the fit may read
EXCERPT = 16_000  # characters from the middle of one text that a dictionary may take
THRESHOLD = 0.3


_SKELETON = bytes(97 if i > 127 or 97 <= i < 123 else 65 if 65 <= i < 91 else 48 if 48 <= i < 58 else i for i in range(256))


def _fill(texts: list[bytes], size: int = DICTIONARY_BYTES) -> zstandard.ZstdCompressionDict:
    """An equal share of each text, taken from its middle."""
    share = max(64, size // max(1, len(texts)))
    parts = []
    for data in texts:
        at = max(0, (len(data) - share) // 2)
        parts.append(data[at: at + share])
    return zstandard.ZstdCompressionDict(b"\n".join(parts)[:size] or b"\n" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def measures(texts, dictionaries: list[bytes]) -> np.ndarray:
    """For each text: the normalised size difference of the text and of its skeleton, and bytes out per byte in.

    The dictionaries are good and bad texts, then good and bad skeletons.
    Empty texts give 0, 0 and 1.
    """
    made = [zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for d in dictionaries]
    for d in made:
        d.precompute_compress(level=1)
    packers = [zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_dict_id=False) for d in made]
    out = []
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if not data:
            out.append((0.0, 0.0, 1.0))
            continue
        bare = data.translate(_SKELETON)
        good, bad, good_bare, bad_bare = (
            sum(len(p.compress(x[i: i + PIECE])) for i in range(0, len(x), PIECE)) for p, x in zip(packers, (data, data, bare, bare)))
        out.append(((bad - good) / (bad + good), (bad_bare - good_bare) / (bad_bare + good_bare), min(good, bad) / len(data)))
    return np.array(out, float).reshape(-1, 3)


def _terms(x: np.ndarray) -> np.ndarray:
    x = np.clip(x, [-0.1, -0.5, 0], [0.1, 0.5, 1])  # a copy of a dictionary's text differs more than any other text
    words, layout, ratio = x.T * np.array([[10.0], [5.0], [1.0]])
    return np.column_stack([np.ones(len(x)), words, layout, ratio, words * ratio, layout ** 2, ratio ** 2])


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w = w + step * min(1.0, 3.0 / max(np.abs(step).max(), 1e-12))  # a full step can overshoot where classes are far apart
    return w


def fit(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, rows: int = SAMPLE_ROWS) -> tuple[list[bytes], np.ndarray]:
    """Dictionaries from one half of a bounded labelled sample, the curve from the other.

    The curve is fitted on whole texts, measured in tasks as they are for a score;
    three numbers of each reach the driver. With only one class, the curve is flat at that class; without labels it is flat at one half.
    """
    short_batches(docs.sparkSession)
    sample = stored(labelled_sample(docs, labels, label, allowed, rows)
                    .withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(13)), F.lit(2))), "quality")
    shown = sorted((r.doc_id, r.label, r.text) for r in sample.where("half = 0").select("doc_id", "label", F.expr(
        f"substring(text, greatest(1, int(length(text) / 2) - {EXCERPT // 2}), {EXCERPT})").alias("text")).collect())
    good, bad = ([x.encode("utf-8", "surrogatepass") for _, y, x in shown if y == value] for value in (1, 0))
    size = min(DICTIONARY_BYTES, sum(map(len, good)), sum(map(len, bad)))  # the larger dictionary would match more of any text
    dictionaries = [_fill(x, size).as_bytes() for x in (good, bad, [d.translate(_SKELETON) for d in good], [d.translate(_SKELETON) for d in bad])]

    def measure(batches):
        for batch in batches:
            x = measures(batch.column("text").to_pylist(), dictionaries)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), *(pa.array(c) for c in x.T.copy())],
                                             ["doc_id", "label", "words", "layout", "ratio"])

    rest = np.array(sorted(map(tuple, sample.where("half = 1").select(F.col("doc_id").cast("long"), "label", "text").mapInArrow(
        measure, "doc_id long, label int, words double, layout double, ratio double").collect())), float).reshape(-1, 5)
    y = rest[:, 1]
    share = labels.where(allowed).agg(F.avg(F.col(label).cast("double"))).first()[0]
    if len(set(y)) < 2 or share is None or not 0 < share < 1:
        even = 0.5 if share is None else share
        return dictionaries, np.array([np.log((even + 1e-3) / (1 - even + 1e-3)), 0, 0, 0, 0, 0, 0])
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))  # the sample is balanced, the corpus isn't
    return dictionaries, _fit_logistic(_terms(rest[:, 2:]), y, weight)


def score(docs: DataFrame, model: tuple[list[bytes], np.ndarray]) -> DataFrame:
    """All columns of ``docs`` but ``text``, and ``score``, the chance that the text is good.

    Null and empty texts get the score of a text that resembles neither side.
    A column of ``docs`` that is named ``score`` is replaced.
    """
    dictionaries, curve = model
    kept = [c for c in docs.columns if c not in ("text", "score")]
    schema = docs.select(*kept, F.lit(0.0).alias("score")).schema

    def run(batches):
        for batch in batches:
            x = _terms(measures(batch.column("text").to_pylist(), dictionaries))
            p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(p)], schema.names)

    return docs.select(*kept, "text").mapInArrow(run, schema)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learnt from the four fifths whose labels may be used."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"), "quality", remainder(5) != 0)
    return (score(docs.select("doc_id", "text"), model)
            .select("doc_id", (remainder(5) == 0).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
