"""Captures delivered twice land once; pages that never came are reported once. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pricemart.streaming import land_captures, overdue_pages
from pricemart.streaming.jobs import read_stream

DAY = dt.date(2024, 3, 3)
PRODUCT = '{"_type":"PRODUCT","id":%d,"pricing":{"now":1.5,"unit":{"price":1}}}'


def _at(hours: float) -> dt.datetime:
    return dt.datetime(2024, 3, 3) + dt.timedelta(hours=hours)


def test_repeated_deliveries_land_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="pricemart-land-")

    def deliver(*captures):
        rows = [(c, DAY, _at(h), html) for c, h, html in captures]
        (spark.createDataFrame(rows, "capture_id long, date_extracted date, captured_at timestamp_ntz, html string")
         .write.mode("append").parquet(f"{root}/arrived"))
        return land_captures(read_stream(spark, f"{root}/arrived"), f"{root}/landed")

    two = PRODUCT % 7 + "\n" + PRODUCT % 8
    first, equal_page, broken = (1, 0, two), (2, 1, two), (3, 2, '{"_type":"PRODUCT","id":}}' + PRODUCT % 9)
    deliver(first, equal_page, first)
    deliver(equal_page, broken, (4, 3, None))
    found = deliver(first, broken, (5, 20, PRODUCT % 5)).collect()
    assert sorted((r.capture_id, r.fragment_no, r.product_id) for r in found) == [
        (1, 1, 7), (1, 2, 8), (2, 1, 7), (2, 2, 8), (3, 2, 9), (5, 1, 5)]
    assert len({r.doc_id for r in found}) == 6 and all(len(r.doc_id) == 24 for r in found)


def test_pages_without_an_answer_in_time_are_reported_once(spark):
    root = tempfile.mkdtemp(prefix="pricemart-overdue-")

    def arrive(requests, captures):
        (spark.createDataFrame([(c, 1, 10, DAY, page, _at(h)) for c, page, h in requests],
                               "capture_id long, run_id long, listing_id long, date_extracted date, page_no int, requested_at timestamp_ntz")
         .write.mode("append").parquet(f"{root}/requests"))
        (spark.createDataFrame([(c, _at(h), status, "page" if status else None) for c, h, status in captures],
                               "capture_id long, captured_at timestamp_ntz, http_status int, html string")
         .write.mode("append").parquet(f"{root}/captures"))
        found = overdue_pages(read_stream(spark, f"{root}/requests"), read_stream(spark, f"{root}/captures"), f"{root}/overdue")
        return sorted((r.page_no, r.deadline, r.n_requests) for r in found.collect())

    # page 1 is answered, 2 only with errors, 3 too late, 4 by its retry, 5 never, 6 exactly at its deadline
    assert arrive([(1, 1, 0), (2, 2, 0.1), (3, 3, 0.2), (4, 4, 0.3), (5, 5, 0.4), (6, 6, 0.5), (12, 2, 1), (14, 4, 1)],
                  [(1, 0.1, 200), (2, 0.2, 503), (12, 1.1, None), (14, 1.1, 200)]) == []
    late = [(2, _at(24.1), 2), (3, _at(24.2), 1), (5, _at(24.4), 1)]
    assert arrive([(7, 7, 60)], [(6, 24.5, 200), (3, 30, 200), (7, 60.1, 200)]) == late
    # a retry after the deadline changes nothing
    assert arrive([(25, 5, 61), (8, 8, 120)], [(8, 120, 200)]) == late
    assert arrive([(9, 9, 240)], [(9, 240, 200)]) == late


def test_overdue_pages_keep_no_state_per_shuffle_partition(spark):
    root = tempfile.mkdtemp(prefix="pricemart-overdue-")
    (spark.createDataFrame([(1, 1, 10, DAY, 1, _at(0)), (2, 1, 10, DAY, 2, _at(0)), (3, 1, 10, DAY, 3, _at(60))],
                           "capture_id long, run_id long, listing_id long, date_extracted date, page_no int, requested_at timestamp_ntz")
     .write.parquet(f"{root}/requests"))
    (spark.createDataFrame([(1, _at(1), 200, "page"), (3, _at(60), 200, "page")],
                           "capture_id long, captured_at timestamp_ntz, http_status int, html string")
     .write.parquet(f"{root}/captures"))
    found = overdue_pages(read_stream(spark, f"{root}/requests"), read_stream(spark, f"{root}/captures"), f"{root}/overdue")
    assert [(r.page_no, r.deadline, r.n_requests) for r in found.collect()] == [(2, _at(24), 1)]
    # state stores cost time for each shuffle partition and micro-batch, however few pages there are
    assert os.path.isdir(f"{root}/overdue/checkpoint") and not os.path.exists(f"{root}/overdue/checkpoint/state")
