"""Second crawls, store prices, typing errors and price summaries. Rows that no table gives are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tempfile
from decimal import Decimal
from itertools import combinations

from pricemart.operators.crawls import compare_store_prices
from pricemart.operators.extract import FRAGMENT_PATTERN
from pricemart.operators.typos import description_typos
from pricemart.plans import jobs
from pricemart.plans.summaries import price_figures, store_summaries
from tests.conftest import data_dir, duck

DAY = dt.date(2024, 3, 3)


def _new_prices(captures) -> dict:
    """Prices per date, read from the captured pages one by one."""
    best: dict = {}
    for date, listing, page, status, html, at, capture in captures:
        best[date, listing, page] = max(best.get((date, listing, page), (False,)), (status == 200 and html is not None, at, capture, html or ""))
    prices: dict = {}
    for date, listing in {k[:2] for k in best}:
        page = 1
        while fragments := re.findall(FRAGMENT_PATTERN, best.get((date, listing, page), ("",))[-1]):
            for text in fragments:
                try:
                    prices.setdefault(date, []).append(json.loads(text, parse_float=str)["pricing"]["now"])
                except ValueError:
                    pass
            page += 1
    return prices


def test_only_sound_second_crawls_replace_prices(spark):
    con = duck(data_dir("sf0.001"))
    prices = _new_prices(con.execute("SELECT date_extracted, listing_id, page_no, http_status, html, captured_at, capture_id FROM recrawl_pages").fetchall())
    old = {d: (n, total) for d, n, total in con.execute("SELECT pricing_date, COUNT(*), SUM(price_aud) FROM price_facts GROUP BY 1").fetchall()}
    found = {r.pricing_date: r for r in jobs.reload_recrawled_dates(spark, data_dir("sf0.001")).collect()}
    assert {r.status for r in found.values()} == {"loaded", "no_documents", "schema_failed", "type_failed"}
    for date, r in found.items():
        assert (r.n_documents, r.n_old_facts) == (len(prices.get(date, [])), old.get(date, (0, None))[0])
        want = (len(prices[date]), sum(map(Decimal, prices[date]))) if r.status == "loaded" else old.get(date, (0, None))
        assert (r.n_facts, r.total_price_aud) == want


def test_lowest_price_of_each_store(spark):
    def page(capture, listing, *products):
        html = "".join('{"_type":"PRODUCT","id":%d,"pricing":{"now":%s,"unit":{"a":1}}}\n' % p for p in products)
        return capture, listing, DAY, 1, 200, html, dt.datetime(2024, 3, 3, 5)

    pages = spark.createDataFrame(
        [page(1, 1, (7, "2.5"), (8, "3")), page(2, 2, (7, '"2.10"'), (9, '"free"')), page(3, 3, (7, "2.1"), (8, "4")), page(4, 99, (7, "1"))],
        "capture_id long, listing_id long, date_extracted date, page_no int, http_status int, html string, captured_at timestamp_ntz")
    listings = spark.createDataFrame([(1, "B"), (2, "B"), (3, "A")], "listing_id long, store_code string")
    found = {r.product_id: tuple(r)[2:] for r in compare_store_prices(listings, pages).collect()}
    assert found == {7: (2, Decimal("2.1"), Decimal("2.1"), "A"), 8: (2, Decimal("3"), Decimal("4"), "B")}


def test_all_pairs_one_error_apart(spark):
    texts = ["", "a", "é", "aab", "ab", "abb", "ba", "Pears 1kg", "Pears 2kg", "Pear 1kg", "Pears 1kg ", "Pears x1kg", "pears 1kg", "Pears kg",
             "Pears 11kg", "x" * 3000, "x" * 2999 + "y", "🍐a", "🍎a"]
    rows = [(t, i % 4 or None) for i, t in enumerate(texts)] + [(None, 1), ("ab", 3), ("ab", 3), ("abb", 3)]
    ids = {t: {i for u, i in rows if u == t and i is not None} for t in texts}

    def one_error(a, b):
        a, b = sorted((a, b), key=len)
        same = len(os.path.commonprefix([a, b]))
        return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:] and re.sub(r"[^0-9]", "", a) == re.sub(r"[^0-9]", "", b)

    want = [(a, b, len(ids[a]), len(ids[b]), bool(ids[a] & ids[b])) for a, b in combinations(sorted(texts), 2) if one_error(a, b)]
    found = description_typos(spark.createDataFrame(rows, "description string, id int")).collect()
    assert sorted(map(tuple, found)) == want and len(want) > 10


def test_ranges_are_answered_from_stored_summaries(spark):
    path = tempfile.mkdtemp(prefix="pricemart-summaries-") + "/summaries"
    day = lambda n: dt.date(2024, 1, n)
    rows = lambda n, prices: spark.createDataFrame([(day(n), i, Decimal(p)) for i, p in enumerate(prices)], "date_extracted date, id int, pricing_now decimal(18,4)")
    store_summaries(rows(1, range(1, 51)).union(rows(2, range(51, 101))), path)
    first = {f: os.stat(f"{path}/date_extracted=2024-01-01/{f}").st_mtime_ns for f in os.listdir(f"{path}/date_extracted=2024-01-01")}
    store_summaries(rows(3, [1000]), path)
    store_summaries(rows(3, [2000]), path)  # a date summarised again
    assert first == {f: os.stat(f"{path}/date_extracted=2024-01-01/{f}").st_mtime_ns for f in os.listdir(f"{path}/date_extracted=2024-01-01")}
    ranges = spark.createDataFrame([(day(1), day(2)), (day(3), day(9)), (day(8), day(9))], "from_date date, to_date date")
    found = {r.from_date.day: tuple(r)[2:] for r in price_figures(spark, path, ranges).collect()}
    assert found[1][:2] == (100, 50) and abs(found[1][2] - 50) <= 2 and abs(found[1][3] - 90) <= 2
    assert found[3] == (1, 1, Decimal(2000), Decimal(2000)) and found[8] == (0, 0, None, None)
