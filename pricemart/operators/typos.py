"""Descriptions that differ by one typing error.

The dimension keeps one row per description, so a misspelt one counts its
product twice. No text is compared with all others: each is looked up with every
one of its characters left out in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def description_typos(staging: DataFrame) -> DataFrame:
    """Pairs of descriptions one added, removed or replaced character apart, with the products seen under each.

    Both must hold the same digits in the same order, since another digit means
    another size. The digits are part of the join keys, so texts that share a
    key are pairs indeed and no key gathers texts that only look alike. The keys
    carry hashes, not texts; candidates are compared as texts at the end. Null
    descriptions are left out, repeated rows change nothing.
    """
    seen = staging.where("description IS NOT NULL").select("description", "id").distinct()
    texts = seen.groupBy("description").agg(F.count("id").alias("n_products"))
    text = F.col("description")
    keyed = texts.select(F.md5(text.cast("binary")).alias("key"), F.regexp_replace(text, "[^0-9]", "").alias("digits"),
                         F.xxhash64(text).alias("whole"), text)
    # a character left out at each place; an empty text has none
    shorter = (keyed.where(F.length(text) > 0)
               .select("key", "digits", text, F.explode(F.sequence(F.lit(1), F.length(text))).alias("place"))
               .select("key", "digits", "place",
                       F.xxhash64(F.concat(F.substring(text, F.lit(1), F.col("place") - 1),
                                           F.substring(text, F.col("place") + 1, F.length(text)))).alias("rest"),
                       # a left-out digit must be in the other text too, which then is the same text
                       F.substring(text, F.col("place"), F.lit(1)).rlike("[0-9]").alias("digit"))
               .where("NOT digit").drop("digit"))
    other = shorter.select(F.col("key").alias("other"), "digits", "place", "rest")
    replaced = shorter.join(other, ["digits", "place", "rest"]).where("key < other").select("key", "other")
    added = (shorter.join(keyed.select(F.col("key").alias("other"), "digits", F.col("whole").alias("rest")), ["digits", "rest"])
             .select("key", "other"))
    pairs = replaced.union(added).select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct()

    named = texts.select(F.md5(text.cast("binary")).alias("key"), text, "n_products")
    both = (pairs.join(named.select(F.col("key").alias("a"), F.struct("description", "n_products").alias("x")), "a")
            .join(named.select(F.col("key").alias("b"), F.struct("description", "n_products").alias("y")), "b")
            .where(F.levenshtein(F.col("x.description"), F.col("y.description"), 1) == 1)
            .select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
            .select(F.col("x.description").alias("description_1"), F.col("y.description").alias("description_2"),
                    F.col("x.n_products").alias("n_products_1"), F.col("y.n_products").alias("n_products_2")))
    known = seen.where("id IS NOT NULL")
    shared = (both.select("description_1", "description_2")
              .join(known.withColumnRenamed("description", "description_1"), "description_1")
              .join(known.withColumnRenamed("description", "description_2"), ["description_2", "id"])
              .select("description_1", "description_2").distinct().withColumn("same_product", F.lit(True)))
    return (both.join(shared, ["description_1", "description_2"], "left")
            .withColumn("same_product", F.coalesce("same_product", F.lit(False))))
