"""Keep a stored pricing mart up to date without writing all of it again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions.copies import COPIES, unfolded
from pricemart.operators import models as M
from pricemart.sources.store import PartitionedTable, rebalanced


def dates_to_compare(old_dim: DataFrame, new_dim: DataFrame, prices: DataFrame, batch_date) -> list:
    """Pricing dates on which the mart can differ after a batch, besides the null date.

    These are the batch's own date and all dates with a price of a product whose
    dimension rows changed. There is at most one per batch.
    """
    shown = ["product_id", "product_name", "category", "subcategory"]
    both = old_dim.select(*shown, F.lit(-1).alias("n")).unionAll(new_dim.select(*shown, F.lit(1)))
    changed = both.groupBy(*shown).agg(F.sum("n").alias("n")).where("n <> 0").select("product_id").distinct()
    found = prices.join(changed, "product_id", "left_semi").select("pricing_date").distinct().where("pricing_date IS NOT NULL")
    return sorted({batch_date, *(r[0] for r in found.collect())})


def update_pricing_mart(spark: SparkSession, path: str, old_dim: DataFrame, new_dim: DataFrame, new_prices: DataFrame,
                        batch_date, work: str) -> DataFrame:
    """Write the mart's changed dates, the null date included, and return what changed on each.

    ``path`` holds the mart of the old dimension and facts, partitioned by
    ``pricing_date``, with all rows or with equal ones counted; it stays as it is.
    ``new_prices`` differs from the old facts on ``batch_date`` only. New rows are
    stored under ``work`` first, so a failure before the last step leaves the mart
    as it was, and the step can be repeated.
    """
    dates = dates_to_compare(old_dim, new_dim, new_prices, batch_date)
    at_stake = F.col("pricing_date").isin([F.lit(d) for d in dates]) | F.col("pricing_date").isNull()
    fresh = M.mart_pricing(new_dim, new_prices, counted=True)
    rebalanced(fresh.where(at_stake), "pricing_date").write.partitionBy("pricing_date").parquet(f"{work}/rows")
    fresh = spark.read.schema(fresh.schema).parquet(f"{work}/rows").select(fresh.columns)
    counts = COPIES in spark.read.parquet(path).columns
    stored = fresh if counts else fresh.drop(COPIES)
    old = spark.read.schema(stored.schema).parquet(path).where(at_stake)

    both = (old.select(*M.MART_PRICING_COLUMNS, (F.col(COPIES) if counts else F.lit(1)).alias("old"), F.lit(0).alias("new"))
            .unionAll(fresh.select(*M.MART_PRICING_COLUMNS, F.lit(0), COPIES)))
    rows = both.groupBy(*M.MART_PRICING_COLUMNS).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    by_date = rows.groupBy("pricing_date").agg(
        F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("n_removed"), F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("n_added"),
        F.sum(F.col("price_aud") * F.when(F.col("new") > 0, F.col("new"))).cast("decimal(28,4)").alias("total_price_aud"))
    by_date.where("n_removed + n_added > 0").write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")

    changed = changes.select("pricing_date").collect()  # at most one per batch
    days = [r.pricing_date for r in changed]
    same = F.col("pricing_date").isin([F.lit(d) for d in days if d is not None]) | (F.col("pricing_date").isNull() & F.lit(None in days))
    fresh = fresh.where(same)
    PartitionedTable(spark, path, "pricing_date").replace_partitions(days, fresh if counts else unfolded(fresh))
    return changes
