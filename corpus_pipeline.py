"""Prepare a document corpus for training, in five stages.

Each stage takes what its predecessor kept, written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.llm import contamination, metric_join, mixing, repeats, toxicity
from pricemart.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the given labels finds toxic."""
    model = toxicity.fit(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"),
                         "toxic", F.lit(True))
    scored = toxicity.score(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("doc.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group linked by 80 % shared five-word shingles, keep the document with the smallest id.

    Of rows that repeat an id and its text, one stays.
    """
    groups = metric_join.components(docs, words=5, percent=80)
    others = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "corpus_pipeline")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    again = stored(rows.groupBy("row").count().where("count > 1").select("row"), "corpus_pipeline")
    once = rows.join(again, "row", "left_semi").dropDuplicates(["doc_id", "text"])  # only repeated rows are gathered
    return rows.join(again, "row", "left_anti").unionByName(once).join(others, "doc_id", "left_anti").select("doc.*")


def strip_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 200 bytes or more that occur elsewhere; ``n_chars`` follows the text."""
    left = repeats.strip(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contamination.leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the training mix, with the number of words that it takes of each."""
    return mixing.training_mix(docs, F.array("source"))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", strip_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
