"""Crawl targets and captured listing pages.

A crawl fetches pages 1..cap of every listing; the captures land in a table
with one row per fetch, retries and late arrivals included. Page bodies are
the large column here, so every operator that only needs page metadata
computes its per-capture numbers next to the scan and shuffles those, never
the bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_PAGE = 30


def page_manifest(listings: DataFrame, default_max_page: int = DEFAULT_MAX_PAGE) -> DataFrame:
    """One URL per listing and page 1..cap (a null cap means the default)."""
    cap = F.coalesce(F.col("max_page"), F.lit(default_max_page))
    pages = listings.where(cap >= 1).select(
        "listing_id", "base_url", "path", "page_param",
        F.explode(F.sequence(F.lit(1), cap)).alias("page_no"))
    return pages.select(
        "listing_id", F.col("page_no").cast("int").alias("page_no"),
        F.concat(F.col("base_url"), F.col("path"), F.col("page_param"),
                 F.col("page_no").cast("string")).alias("url"))


def is_usable(pages: DataFrame):
    # a timed-out fetch has no status
    return F.coalesce(F.col("http_status") == 200, F.lit(False)) & F.col("html").isNotNull()


def late_captures(pages: DataFrame) -> DataFrame:
    """Captures whose arrival day is after the day of their batch."""
    days = F.datediff(F.to_date(F.col("captured_at").cast("timestamp_ntz")), F.col("date_extracted"))
    return (pages.where(days > 0)
            .select("capture_id", "listing_id", "date_extracted", "page_no",
                    days.cast("int").alias("days_late")))


# Reference SQL (DuckDB dialect, tables as views under their names).

PAGE_MANIFEST_SQL = """
SELECT listing_id, CAST(p AS INT) AS page_no, base_url || path || page_param || CAST(p AS VARCHAR) AS url
FROM listings, generate_series(1, COALESCE(max_page, 30)) AS g(p)
"""

LATE_CAPTURES_SQL = """
SELECT capture_id, listing_id, date_extracted, page_no,
       CAST(date_diff('day', date_extracted, CAST(captured_at AS DATE)) AS INT) AS days_late
FROM listing_pages WHERE CAST(captured_at AS DATE) > date_extracted
"""
