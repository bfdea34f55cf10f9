"""Hand-written cases for pack sizes, stable ids, dated specials, crawl coverage, reject reasons and SQL over the mart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricemart.operators import extract as X
from pricemart.operators.incremental import snapshot
from pricemart.plans import jobs
from tests.conftest import data_dir

DAY = [dt.date(2024, 1, 7) + dt.timedelta(7 * i) for i in range(4)]


def test_short_crawl_differs_from_short_listing(spark):
    listings = spark.createDataFrame([(1, 4, True), (2, 3, True), (3, 2, False), (4, 0, True)], "listing_id long, max_page int, active boolean").withColumns(
        {"base_url": F.lit("https://shop.example"), "path": F.lit("/x"), "page_param": F.lit("?p=")})
    item = '{"_type":"PRODUCT","a":{"b":{}}}'
    pages = [(1, 1, 1, 200, item), (2, 1, 2, 200, "<html>"), (3, 2, 1, 200, item), (4, 2, 2, 503, None)]
    pages = spark.createDataFrame(pages, "capture_id long, listing_id long, page_no int, http_status int, html string").withColumns(
        {"date_extracted": F.lit(DAY[0]), "captured_at": F.lit(dt.datetime(2024, 1, 7))})
    got = {r.listing_id: tuple(r)[2:] for r in X.listing_coverage(X.manifest_coverage(listings, pages)).collect()}
    assert got == {1: (4, 2, 2, 0, False), 2: (3, 1, None, 2, True), 4: (0, 0, None, 0, False)}


@pytest.mark.parametrize("fragment, reason", [
    ('{"_type":"PRODUCT","a":{"b":1}}}', "trailing_brace"),
    ('{"_type":"PRODUCT","a":"}{"} } }', "trailing_brace"),
    ('{"_type":"PRODUCT","a":1},{"_type":"PRODUCT","a":{"b":1}}', "run_on"),
    ('{"_type":"PRODUCT","a":[{"b":{"c":1}}', "truncated"),
    ('{"_type":"PRODUCT","a":"text }}', "truncated"),
    ('{"_type":"PRODUCT","key }}', "truncated"),
    ('{"_type":"PRODUCT","a":,{"b":{}}', "malformed"),
    ('{"_type":"PRODUCT","a":[{"b":1}}', "malformed")])  # deliberately broken documents
def test_reject_reason(spark, fragment, reason):
    assert spark.createDataFrame([(fragment,)], "f string").select(X.reject_reason(F.col("f"))).first()[0] == reason


def test_reject_reasons_add_up_to_all_rejects(spark):
    folder = data_dir("odd")
    pages = spark.read.parquet(f"{folder}/listing_pages.parquet")
    rejects = X.parse_fragments(X.extract_fragments(pages)).where("NOT valid").count()
    assert X.reject_reasons(pages).agg(F.coalesce(F.sum("n_fragments"), F.lit(0))).first()[0] == rejects


def test_sql_over_the_mart(spark):
    folder = data_dir("sf0.001")
    got = jobs.mart_sql_report(spark, folder)
    assert got.count() and got.where("month NOT BETWEEN 1 AND 12 OR mean_price IS NULL").isEmpty()
    for bad in ("SELECT nothing FROM mart_pricing_over_time", "SELECT raise_error('stop') AS x FROM mart_pricing_over_time"):
        with pytest.raises(ValueError):
            jobs.mart_sql_report(spark, folder, bad)


def test_snapshot_step_run_again_changes_nothing(spark):
    folder = data_dir("sf0.001")
    history = jobs.refresh_with_snapshot(spark, folder)
    merged = jobs.dim_merge_by_description(spark, folder)
    again = snapshot(history, merged, jobs.DEFAULT_AS_OF)
    assert history.exceptAll(again).isEmpty() and again.exceptAll(history).isEmpty()
