"""Price figures for any range of dates from one small stored summary per date.

A summary holds a count and two sketches: one of the products seen, one of the
prices. Sketches of several dates merge, so a range is answered from as many
rows as it has dates, and the history is read only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions.scalars import MONEY
from pricemart.sources.store import rebalanced

PRICE_DETAIL = 800  # of the price sketch; ranks are off by about 0.4 %
PRODUCT_DETAIL = 14  # of the product sketch, as a power of two; counts are off by about 0.8 %
SUMMARY = "n_priced bigint, products binary, prices binary, date_extracted date"


def store_summaries(staging: DataFrame, path: str) -> None:
    """Write the summary of each date in ``staging``; summaries of other dates stay as they are.

    Prices enter the sketch as whole ten-thousandths, so the quantiles are exact
    amounts that occurred. Rows without a date are left out.
    """
    units = (F.col("pricing_now").cast(MONEY) * 10_000).cast("bigint")
    daily = (staging.where("date_extracted IS NOT NULL").groupBy("date_extracted")
             .agg(F.count("pricing_now").alias("n_priced"),
                  F.hll_sketch_agg("id", PRODUCT_DETAIL).alias("products"),
                  F.kll_sketch_agg_bigint(units, PRICE_DETAIL).alias("prices")))
    (rebalanced(daily, "date_extracted").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date_extracted").parquet(path))


def price_figures(spark: SparkSession, path: str, ranges: DataFrame) -> DataFrame:
    """Number of prices and products, median and 90th percentile for each range, both ends included.

    ``ranges`` has the columns ``from_date`` and ``to_date``. A range without
    prices has null quantiles; one without any rows counts 0.
    """
    summaries = spark.read.schema(SUMMARY).parquet(path)
    days = ranges.distinct().where("from_date <= to_date").select(
        "from_date", "to_date", F.explode(F.sequence("from_date", "to_date")).alias("date_extracted"))
    merged = (days.join(summaries, "date_extracted").groupBy("from_date", "to_date")
              .agg(F.sum("n_priced").alias("n_priced"), F.hll_union_agg("products").alias("products"),
                   F.kll_merge_agg_bigint("prices").alias("prices")))
    at = lambda rank: F.when(F.col("n_priced") > 0, (
        F.kll_sketch_get_quantile_bigint("prices", F.lit(rank)).cast("decimal(18,0)") / 10_000).cast(MONEY))
    return (ranges.distinct().join(merged, ["from_date", "to_date"], "left")
            .select("from_date", "to_date", F.coalesce("n_priced", F.lit(0)).cast("bigint").alias("n_priced"),
                    F.coalesce(F.hll_sketch_estimate("products"), F.lit(0)).cast("bigint").alias("n_products_approx"),
                    at(0.5).alias("p50"), at(0.9).alias("p90")))
