"""Fragment extraction, parsing, pagination and document scans on hand-built pages.

All page bodies and documents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricemart.functions import json as J
from pricemart.operators import extract as X
from pricemart.sources import exports as E

P1 = '{"_type":"PRODUCT","id":101,"name":"Plums","size":"200g","pricing":{"now":5,"unit":{"price":25},"onlineSpecial":false}}'
P2 = ('{"_type":"PRODUCT","id":102,"name":"Dill","size":"1 each","pricing":{"now":4,"promotionType":"SPECIAL",'
      '"multiBuyPromotion":{"id":9001,"minQuantity":2,"reward":3.5}}}')
PAGES = "capture_id bigint, listing_id bigint, date_extracted date, page_no int, http_status int, html string, captured_at timestamp_ntz"
D = dt.date(2024, 1, 7)
T = dt.datetime(2024, 1, 7, 6, 0)


def _fragments(spark, html):
    pages = spark.createDataFrame([(1, 1, D, 1, 200, html, T)], PAGES)
    return [r["fragment"] for r in X.extract_fragments(pages).orderBy("fragment_no").collect()]


def test_two_products_joined_by_a_comma(spark):
    assert _fragments(spark, f"<x>[{P1},{P2}]</x>") == [P1, P2]


def test_marker_case_space_and_newline(spark):
    lower = P1.replace("PRODUCT", "product")
    assert _fragments(spark, lower) == [lower]
    assert _fragments(spark, P1.replace('"_type":', '"_type": ')) == []
    assert _fragments(spark, P1.replace('"size"', '\n"size"')) == []
    # other line breaks do not stop a match
    assert _fragments(spark, P1.replace('"size"', '\r"size"')) == [P1.replace('"size"', '\r"size"')]


def _valid(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(J.single_object(F.col("t")).isNotNull()).collect()]


def test_single_object_rejects_trailing_text(spark):
    assert _valid(spark, ['{"a":1}', '{"a":1}  ', '{"a":1}}', '{"a":1},"x"', '[1]', '{"a":1} x', '',
                          '{"a":', '{"a":1,"a":2}']) == [True, True, False, False, False, False, False, False, True]


def test_null_pricing_runs_into_the_next_product(spark):
    broken = '{"_type":"PRODUCT","id":7,"pricing":null}'
    frags = _fragments(spark, f"[{broken},{P1}]")
    assert len(frags) == 1
    assert _valid(spark, frags) == [False]


def test_duplicate_keys_last_wins_and_quoted_ids(spark):
    df = spark.createDataFrame([('{"id":1,"id":"2"}',), ('{"id":"x"}',), ('{"id":3000000000}',), ('{"id":2.5}',)],
                               "fragment string")
    got = [r["product_id"] for r in X.parse_fragments(df).collect()]
    assert got == [2, None, None, None]


def test_pagination_stops_at_the_first_empty_page(spark):
    html = {1: P1 + P2, 2: P1, 3: "<p>none</p>", 4: P1 * 5}
    rows = [(i, 1, D, p, 200, h, T) for i, (p, h) in enumerate(html.items(), 1)]
    pages = spark.createDataFrame(rows, PAGES)
    kept = X.pagination_cutoff(X.choose_page_capture(pages)).orderBy("page_no").collect()
    assert [r["page_no"] for r in kept] == [1, 2]


def test_error_page_cuts_off_and_retry_wins(spark):
    rows = [(1, 1, D, 1, 200, P1, T), (2, 1, D, 2, 503, "<h1>busy</h1>", T), (3, 1, D, 3, 200, P1, T)]
    pages = spark.createDataFrame(rows, PAGES)
    assert [r["page_no"] for r in X.pagination_cutoff(X.choose_page_capture(pages)).collect()] == [1]
    retry = rows + [(4, 1, D, 2, 200, P2, dt.datetime(2024, 1, 7, 9, 0))]
    pages = spark.createDataFrame(retry, PAGES)
    kept = X.pagination_cutoff(X.choose_page_capture(pages)).orderBy("page_no").collect()
    assert [(r["page_no"], r["capture_id"]) for r in kept] == [(1, 1), (2, 4), (3, 3)]


def test_landing_ids_are_stable(spark):
    pages = spark.createDataFrame([(1, 1, D, 1, 200, P1 + P2, T)], PAGES)
    a = sorted(r["doc_id"] for r in X.land_documents(pages, D).collect())
    b = sorted(r["doc_id"] for r in X.land_documents(pages, D).collect())
    assert a == b and len(set(a)) == 2 and all(len(x) == 24 for x in a)


def test_export_scan_unwraps_ids(spark):
    lines = ['{"_id":{"$oid":"659a6810b000000000000000"},"id":"2000123","date_extracted":"2024-01-07"}',
             '{"_id":"abc","id":5}', '{"_id":{"$oid":7},"id":5}', '', '{"_id":"x"}}']
    df = spark.createDataFrame([(i, D, "f", b) for i, b in enumerate(lines)],
                               "line_id bigint, batch_date date, source_file string, body string")
    got = E.export_document_scan(df).orderBy("line_id").collect()
    assert [(r["valid"], r["doc_id"], r["product_id"], r["date_text"]) for r in got] == [
        (True, "659a6810b000000000000000", 2000123, "2024-01-07"), (True, "abc", 5, None),
        (True, None, 5, None), (False, None, None, None), (False, None, None, None)]


def test_page_manifest_caps(spark):
    from pricemart.sources.pages import page_manifest
    listings = spark.createDataFrame(
        [(1, "S1", "https://shop.example", "/browse/x", "?page=", None, "X", True),
         (2, "S2", "https://shop.example", "/browse/y", "&pageNumber=", 0, "Y", False),
         (3, "S3", "https://shop.example", "/browse/z", "?page=", 2, "Z", False)],
        "listing_id bigint, store_code string, base_url string, path string, page_param string, max_page int, "
        "category_label string, active boolean")
    rows = page_manifest(listings).collect()
    assert sum(1 for r in rows if r["listing_id"] == 1) == 30
    assert not [r for r in rows if r["listing_id"] == 2]
    assert sorted(r["url"] for r in rows if r["listing_id"] == 3) == [
        "https://shop.example/browse/z?page=1", "https://shop.example/browse/z?page=2"]


def test_capture_choice_without_a_usable_fetch(spark):
    later = dt.datetime(2024, 1, 7, 8, 0)
    rows = [(1, 1, D, 1, 503, "<h1>busy</h1>", T), (2, 1, D, 1, None, None, later), (3, 1, D, 1, None, None, later)]
    chosen = X.choose_page_capture(spark.createDataFrame(rows, PAGES)).first()
    assert (chosen["capture_id"], chosen["usable"], chosen["n_captures"]) == (3, False, 3)
