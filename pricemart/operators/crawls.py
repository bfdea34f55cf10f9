"""What crawls fetched and lost, and what their pages say about prices in different stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions.scalars import MONEY
from pricemart.operators.extract import kept_fragments
from pricemart.operators.normalize import violates
from pricemart.sources.pages import is_usable

RUN = ("run_id", "listing_id", "date_extracted")


def crawl_run_report(requests: DataFrame, captures: DataFrame, courtesy_seconds: int = 30) -> DataFrame:
    """Per crawl run: pages, retries, pages without a usable capture, and waits that were too short.

    A page counts as fetched when a usable capture carries the id of one of the
    run's own requests, however late it came. ``run_no`` numbers the runs of a
    listing and date by their start, so a second crawl is told apart from retries.
    """
    fetched = captures.where(is_usable(captures)).select("capture_id", F.lit(True).alias("fetched")).distinct()
    time = F.unix_micros(F.col("requested_at").cast("timestamp"))
    wait = time - F.lag(time).over(Window.partitionBy(*RUN).orderBy("requested_at"))
    sent = requests.select(*RUN, "page_no", "capture_id", "requested_at", (wait < courtesy_seconds * 1_000_000).alias("short"))
    pages = (sent.join(fetched, "capture_id", "left").groupBy(*RUN, "page_no")
             .agg(F.min("requested_at").alias("first_at"), F.count(F.lit(1)).alias("n"),
                  F.count("fetched").alias("n_fetched"), F.count_if("short").alias("n_short")))
    runs = (pages.groupBy(*RUN)
            .agg(F.min("first_at").alias("started_at"), F.count(F.lit(1)).alias("n_pages"),
                 F.sum(F.col("n") - 1).alias("n_retries"), F.count_if(F.col("n_fetched") == 0).alias("n_lost"),
                 F.sum("n_short").alias("n_short_waits")))
    order = Window.partitionBy("listing_id", "date_extracted").orderBy("started_at", "run_id")
    return runs.select(*RUN, F.col("started_at").cast("timestamp_ntz").alias("started_at"), F.row_number().over(order).alias("run_no"),
                       "n_pages", "n_retries", "n_lost", "n_short_waits")


def compare_store_prices(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Each product's lowest and highest shelf price among stores on every batch date, and the cheapest store.

    A store's price is the lowest that any of its listings shows. Documents
    without a product id or a price in numbers, and pages of unknown listings,
    don't count.
    """
    now = F.try_variant_get("document", "$.pricing.now", "string")
    priced = (kept_fragments(pages, None, keep=["listing_id", "date_extracted"]).where("valid AND product_id IS NOT NULL")
              .select("listing_id", "product_id", "date_extracted", F.when(~violates(now, None, "numeric"), now.try_cast(MONEY)).alias("price"))
              .where("price IS NOT NULL"))
    stores = (priced.groupBy("listing_id", "product_id", "date_extracted").agg(F.min("price").alias("price"))
              .join(listings.select("listing_id", "store_code"), "listing_id")
              .groupBy("product_id", "date_extracted", "store_code").agg(F.min("price").alias("price")))
    return (stores.groupBy("product_id", "date_extracted")
            .agg(F.count(F.lit(1)).alias("n_stores"), F.min("price").alias("lowest_price"), F.max("price").alias("highest_price"),
                 F.min(F.struct("price", "store_code"))["store_code"].alias("cheapest_store")))


# Reference SQL (DuckDB dialect, tables as views under their names).

CRAWL_RUN_REPORT_SQL = """
WITH sent AS (
  SELECT r.*, EXISTS (SELECT 1 FROM listing_pages p WHERE p.capture_id = r.capture_id AND p.http_status = 200 AND p.html IS NOT NULL) AS ok,
         requested_at - LAG(requested_at) OVER (PARTITION BY run_id, listing_id, date_extracted ORDER BY requested_at) AS wait
  FROM crawl_requests r),
runs AS (
  SELECT run_id, listing_id, date_extracted, MIN(requested_at) AS started_at, COUNT(DISTINCT page_no) AS n_pages,
         COUNT(*) - COUNT(DISTINCT page_no) AS n_retries,
         COUNT(DISTINCT page_no) - COUNT(DISTINCT page_no) FILTER (WHERE ok) AS n_lost,
         COUNT(*) FILTER (WHERE wait < INTERVAL 30 SECONDS) AS n_short_waits
  FROM sent GROUP BY ALL)
SELECT run_id, listing_id, date_extracted, started_at,
       CAST(ROW_NUMBER() OVER (PARTITION BY listing_id, date_extracted ORDER BY started_at, run_id) AS INT) AS run_no,
       n_pages, n_retries, n_lost, n_short_waits
FROM runs
"""
