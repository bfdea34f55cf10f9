"""Find benchmark items inside documents, however long the documents are.

Items are partitioned by size. An item's sketch is the smallest hashes of its
word shingles (a bottom-k MinHash), with k one more than the shingles that a
leaked copy may lack: so a document that holds enough of an item shares at
least one sketch hash, and none is missed. A document looks up only hashes up
to the largest sketch hash of the size classes that fit into it. Candidates
are then verified by exact shingle containment. Only their texts are moved; a
semi-join with the ids found holds back the others where they are read.

Everything is built-in functions; hashes are computed once per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.llm.storage import stored

WORDS = 5
CONTAINMENT = 0.8


def shingle_hashes(text: Column, words: int = WORDS) -> Column:
    """Distinct hashes of all runs of ``words`` lower-case words; a shorter text is one run, an empty one has none."""
    listed = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def hashed(ws):
        n = F.greatest(F.size(ws) - (words - 1), F.least(F.size(ws), F.lit(1)))
        return F.slice(F.transform(ws, lambda w, i: F.xxhash64(w, *[F.get(ws, i + k) for k in range(1, words)])), 1, n)

    # the one-element array binds the words to a variable, so that they are split once and not for each shingle
    return F.array_distinct(F.flatten(F.transform(F.array(listed), hashed)))


def sketches(items: DataFrame, words: int = WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """``item_id``, ``shingles``, ``size_class`` and ``sketch``; items without words are left out."""
    least = F.size("shingles") - F.ceil(F.size("shingles") * containment - 1e-9) + 1
    return (items.select("item_id", F.array_sort(shingle_hashes(F.col("text"), words)).alias("shingles"))
            .where(F.size("shingles") > 0)
            .select("item_id", "shingles", F.floor(F.log2(F.size("shingles"))).cast("int").alias("size_class"),
                    F.slice("shingles", 1, least.cast("int")).alias("sketch")))


def having_ids_of(docs: DataFrame, others: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` occurs in a stored table, whose known size lets Spark send it to them."""
    return docs.join(others.select("doc_id"), "doc_id", "left_semi")


def leaks(docs: DataFrame, items: DataFrame, words: int = WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for each item held by a document.

    ``containment`` is the share of the item's distinct shingles that the
    document holds. Documents and items that are null or have no words match
    nothing; an item shorter than a shingle matches only a document that is
    equally short. Repeated rows give each pair once. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    known = stored(sketches(items, words, containment), "contamination")
    marks = stored(known.select("size_class", "item_id", F.explode("sketch").alias("mark")), "contamination")
    cuts = marks.groupBy("size_class").agg(F.max("mark").alias("cut")).orderBy("size_class").collect()  # at most 31
    if not cuts:
        return docs.sparkSession.createDataFrame([], docs.select("doc_id").schema.add("item_id", "long").add("containment", "double"))
    hashed = docs.select("doc_id", shingle_hashes(F.col("text"), words).alias("shingles"))
    cut = F.greatest(F.lit(-2**63), *[F.when(F.size("shingles") >= containment * 2**c.size_class, F.lit(c.cut)) for c in cuts])
    hashed = hashed.withColumn("cut", cut)
    low = hashed.select("doc_id", F.explode(F.filter("shingles", lambda h: h <= F.col("cut"))).alias("mark"))
    pairs = stored(low.join(marks, "mark").select("doc_id", "item_id").distinct(), "contamination")
    suspects = pairs.groupBy("doc_id").agg(F.collect_set("item_id").alias("items"))  # no more than there are items
    text = having_ids_of(docs, pairs).join(suspects, "doc_id").select("doc_id", "items", shingle_hashes(F.col("text"), words).alias("own"))
    held = F.size(F.array_intersect("own", "shingles")) / F.size("shingles")
    return (text.select("doc_id", "own", F.explode("items").alias("item_id")).join(known.select("item_id", "shingles"), "item_id")
            .select("doc_id", "item_id", held.alias("containment")).where(F.col("containment") >= containment)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items leaked into any document."""
    return leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
