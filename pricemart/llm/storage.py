"""Intermediate tables in the shared work folder, and fixed-size membership bitmaps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.sources.store import run_folder

_CHUNK_BITS = 32768  # one built-in bitmap covers so many positions


def short_batches(spark: SparkSession) -> None:
    """Hand texts to Python a thousand at a time, so that workers hold few megabytes of them."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This cuts the lineage in a way that survives the loss of executors, and
    gives the planner the table's true size.
    """
    short_batches(df.sparkSession)
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def membership(df: DataFrame, key: Column, bits: int = 26) -> np.ndarray:
    """A bitmap of ``2**bits`` positions that marks the lowest bits of each 64-bit key.

    Its size is fixed, so it can go to every task however many keys there are.
    It never misses a key; what it lets through by chance is left to an exact
    join that follows.
    """
    short_batches(df.sparkSession)
    slot = key.bitwiseAND(F.lit((1 << bits) - 1))
    chunks = (df.select((slot + 1).alias("slot"))  # the built-in bitmaps count positions from 1
              .groupBy(F.bitmap_bucket_number("slot").alias("chunk"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("marks")))
    out = np.zeros((1 << bits) // 8, np.uint8)
    for chunk, marks in chunks.collect():
        at = (chunk - 1) * _CHUNK_BITS // 8
        out[at: at + _CHUNK_BITS // 8] = np.frombuffer(bytes(marks), np.uint8)
    return out


def is_member(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys.astype(np.uint64) & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
