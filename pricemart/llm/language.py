"""Language identification with one Bloom filter per language, stored bit-sliced.

Each slot of the table holds one bit per language, so one look-up of an
n-gram returns all languages that contain it. The languages' hits are counted
over the whole text and corrected for the filters' false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.llm.hashing import mix
from pricemart.llm.sampling import remainder
from pricemart.llm.storage import short_batches

GRAM = 4
SLOT_BITS = 21
PROBES = 3
SAMPLE_ROWS = 500  # texts of each language that the fit reads
LEAST_SHARE = 0.005  # of a language's sampled texts that must hold an n-gram

_letters = None


def grams(text: str | None) -> np.ndarray | None:
    """Hashes of all runs of four characters, other characters than letters being spaces; None without letters."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    codes = np.frombuffer(f"  {(text or '').lower()}  ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, 32).astype(np.uint64)
    n = len(codes) - GRAM + 1
    key = codes[:n]
    for i in range(1, GRAM):
        key = (key << np.uint64(16)) ^ codes[i: n + i]  # exact below U+10000
    return mix(key)


def _slots(hashes: np.ndarray, probe: int) -> np.ndarray:
    return ((hashes >> np.uint64(probe * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def fit(docs: DataFrame, allowed: Column, rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and the bit-sliced table, from at most ``rows`` texts of each language.

    An n-gram belongs to a language if at least ``LEAST_SHARE`` of the sampled
    texts hold it. Since a text has only so many n-grams, this bounds what is collected.
    """
    short_batches(docs.sparkSession)
    known = docs.where(allowed & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    # keep hashed ids below a language's threshold, so that no language is sorted or gathered whole
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows / n))]) if sizes else None
    if share is None:
        return [], np.zeros((1 << SLOT_BITS, 1), np.uint8)
    part = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) / 1_000_000.0
    sample = known.where(part < share[F.col("lang")]).select("lang", "text")

    def each(batches):
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                found = grams(text)
                if found is not None:
                    own = np.unique(found).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), pa.array(own)], ["lang", "gram"])

    least = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, LEAST_SHARE * min(rows, n))])
    kept = (sample.mapInArrow(each, "lang string, gram long").groupBy("lang", "gram").count()
            .where(F.col("count") >= least[F.col("lang")]).select("lang", "gram").toPandas())
    langs = sorted(sizes)
    table = np.zeros((1 << SLOT_BITS, (len(langs) + 7) // 8), np.uint8)
    for i, lang in enumerate(langs):
        own = kept.gram[kept.lang == lang].to_numpy(np.int64).view(np.uint64)
        for probe in range(PROBES):
            table[_slots(own, probe), i // 8] |= np.uint8(128 >> i % 8)
    return langs, table


def identify(text: str | None, langs: list[str], table: np.ndarray, wrong: np.ndarray) -> tuple[str, float]:
    found = grams(text)
    if found is None or not langs:
        return "und", 0.0
    bits = table[_slots(found, 0)]
    for probe in range(1, PROBES):
        bits = bits & table[_slots(found, probe)]
    hits = np.zeros(len(langs))
    for i in range(len(langs)):
        hits[i] = np.count_nonzero(bits[:, i // 8] & np.uint8(128 >> i % 8))
    true = np.maximum(hits - wrong * len(found), 0) / (1 - wrong)
    best = int(np.argmax(true))
    return langs[best], float(true[best] / true.sum()) if true.sum() else 0.0


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """All columns of ``docs`` but ``text``, with ``lang_pred`` and ``score``, the best language's share of all hits.

    A null text or one without letters is ``und`` with score 0. Equal hits go
    to the language that comes first by name. Columns of ``docs`` that already have
    the new names are replaced.
    """
    langs, table = model
    filled = np.unpackbits(table, axis=1)[:, : len(langs)].mean(axis=0) if langs else np.zeros(0)
    wrong = np.minimum(filled ** PROBES, 0.99)
    shared = docs.sparkSession.sparkContext.broadcast(table)  # 2**SLOT_BITS bits a language
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]
    schema = docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def run(batches):
        for batch in batches:
            found = [identify(x, langs, shared.value, wrong) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array([x for x, _ in found], pa.string()),
                                              pa.array([x for _, x in found], pa.float64())], schema.names)

    return docs.select(*kept, "text").mapInArrow(run, schema)


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learnt from the four fifths that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs, remainder(5) != 0)
    return (predict(docs.select("doc_id", "text"), model)
            .select("doc_id", (remainder(5) == 0).alias("held_out"), "lang_pred", "score"))
