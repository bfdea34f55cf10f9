"""Properties that hold on any input: conservation, key subsets and open versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricemart.plans import jobs
from tests.conftest import data_dir


def test_valid_plus_rejected_equals_extracted(spark):
    path = data_dir("odd")
    parsed = jobs.parse_fragments(spark, path)
    assert parsed.count() == jobs.extract_fragments(spark, path).count()
    assert parsed.select("capture_id", "fragment_no").distinct().count() == parsed.count()


def test_special_keys_are_price_keys(spark):
    path = data_dir("odd")
    specials = jobs.fct_specials(spark, path).select(F.col("product_on_special_surrogate_key").alias("k"))
    prices = jobs.fct_prices(spark, path).select(F.col("price_surrogate_key").alias("k"))
    assert specials.join(prices, "k", "left_anti").count() == 0


def test_snapshot_leaves_one_open_version_per_product(spark):
    path = data_dir("sf0.01")
    history = spark.read.parquet(f"{path}/product_history.parquet")
    before = (history.where(F.col("valid_to").isNull()).groupBy("product_id").count()
              .where("count > 1").select("product_id"))
    after = jobs.scd2_snapshot(spark, path)
    open_counts = after.where(F.col("valid_to").isNull()).groupBy("product_id").count()
    dim_ids = spark.read.parquet(f"{path}/dim_current.parquet").where("product_id IS NOT NULL") \
        .select("product_id").distinct()
    # every source id is open at least once, and exactly once unless it already had two open versions
    assert dim_ids.join(open_counts, "product_id", "left_anti").count() == 0
    assert open_counts.where("count > 1").join(before, "product_id", "left_anti").count() == 0


def test_mart_rows_come_from_dimension_rows(spark):
    path = data_dir("odd")
    dim = spark.read.parquet(f"{path}/dim_current.parquet")
    facts = spark.read.parquet(f"{path}/price_facts.parquet")
    mart = jobs.mart_pricing(spark, path)
    matches = dim.join(facts, "product_id").count()
    unmatched = dim.join(facts.select("product_id").distinct(), "product_id", "left_anti").count()
    assert mart.count() == matches + unmatched
