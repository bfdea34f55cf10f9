"""Approximate aggregates with stated error bounds.

HyperLogLog++ and Greenwald-Khanna sketches are mergeable, so each runs as a
partial aggregate per partition and a small final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions.scalars import MONEY


def approx_distinct_products_per_batch(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct products per batch date; a relative standard deviation of 1%."""
    return (staging.groupBy("date_extracted")
            .agg(F.approx_count_distinct("id", rsd).cast("bigint").alias("n_products_approx")))


def approx_price_quantiles_by_category(staging: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile shelf price per category; rank error <= n / accuracy."""
    priced = staging.where(F.col("pricing_now").isNotNull())
    q = F.percentile_approx(F.col("pricing_now").cast(MONEY), [0.5, 0.9], accuracy)
    return (priced.groupBy(F.col("merchandise_heir_category").alias("category"))
            .agg(F.count(F.lit(1)).alias("n_priced"), q.alias("q"))
            .select("category", "n_priced",
                    F.col("q")[0].cast(MONEY).alias("p50"), F.col("q")[1].cast(MONEY).alias("p90")))


def approx_top_descriptions(staging: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent descriptions.

    Counting per description is a partial aggregate whose state is one
    counter per distinct description, so the counts are exact at no extra
    cost; the top k are taken with a per-partition top-k and a merge.
    """
    counts = (staging.where(F.col("description").isNotNull())
              .groupBy("description").agg(F.count(F.lit(1)).alias("n_rows_approx")))
    return counts.orderBy(F.col("n_rows_approx").desc(), F.col("description")).limit(k)
