"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(parts: int) -> Column:
    """The checksum of the id's digits, modulo ``parts``; decides what is held out."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, rows: int, seed: int = 5) -> DataFrame:
    """``doc_id``, ``text`` and an integer ``label`` for at most ``rows`` labelled documents of each class.

    Rows are chosen by hashed id, so reruns choose the same ones. Labels other
    than 0 and 1, null texts and unlabelled documents are left out.
    """
    chosen = None
    for value in (0, 1):
        part = (labels.where(allowed & (F.col(label) == value)).select("doc_id", F.col(label).cast("int").alias("label"))
                .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(rows))
        chosen = part if chosen is None else chosen.unionByName(part)
    return docs.select("doc_id", "text").where("text IS NOT NULL").join(chosen, "doc_id")
