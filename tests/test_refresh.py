"""Refresh runs: idempotent reruns and gates that stop before any write."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricemart.functions.copies import unfolded
from pricemart.operators import contracts as C
from pricemart.operators import models as M
from pricemart.plans import refresh as R
from pricemart.plans.warehouse import Warehouse
from pricemart.sources import exports as E
from pricemart.sources.store import run_folder
from pricemart.sources.tables import Tables
from tests.conftest import data_dir


def _run(spark, t, wh, d):
    st = t.staging_rows
    return R.refresh_models(spark, st, wh, dim_seed=t.dim_current, prices_seed=t.price_facts,
                            specials_seed=M.fct_specials(st.where(F.col("date_extracted") != F.lit(d))),
                            metrics_seed=t.metric_values, expected_columns=t.expected_columns,
                            batch_date=d).first()


def test_rerunning_a_batch_changes_nothing(spark):
    t = Tables(spark, data_dir("sf0.001"))
    d = M.latest_batch_date(t.staging_rows)
    wh = Warehouse(spark, run_folder(spark, "test-refresh"))
    first = _run(spark, t, wh, d)
    dim1, facts1 = sorted(map(tuple, wh.dim.read().collect()), key=repr), wh.prices.read().count()
    second = _run(spark, t, wh, d)
    assert first == second
    assert sorted(map(tuple, wh.dim.read().collect()), key=repr) == dim1
    assert wh.prices.read().count() == facts1
    metric = {r["metric"]: r["value"] for r in wh.metrics.read().collect()}
    assert metric[R.LATEST_TOTAL_METRIC] == first["total_price_aud"]


def test_failed_gate_stops_before_the_staging_write(spark):
    t = Tables(spark, data_dir("sf0.01"))
    wh = Warehouse(spark, run_folder(spark, "test-gate"))
    # the batch of 2024-03-17 has no brand key in any document
    with pytest.raises(C.SchemaGateError):
        R.load_export_batch(spark, t.doc_exports, t.expected_columns, wh, dt.date(2024, 3, 17))
    assert not wh.staging.exists()
    rows = R.load_export_batch(spark, t.doc_exports, t.expected_columns, wh, dt.date(2024, 3, 24))
    assert rows.count() > 0 and wh.staging.exists()


def test_exported_rows_carry_the_batch_date_and_an_id(spark):
    body = '{"id":%d,"name":"x"%s}'  # made-up documents
    lines = [(1, body % (5, ',"_id":"a"')), (2, body % (6, ',"date_extracted":"2020-01-01"')), (3, body % (7, "") + "}"), (4, None)]
    exports = spark.createDataFrame(lines, "line_id long, body string").withColumn("batch_date", F.lit(dt.date(2024, 3, 3)))
    contract = Tables(spark, data_dir("sf0.001")).expected_columns
    contract = contract.where("column_path IN ('_id', 'id', 'name', 'date_extracted')")
    rows = R.load_export_batch(spark, exports, contract, Warehouse(spark, run_folder(spark, "test-export"))).collect()
    assert sorted((r["id"], r["name"], r["date_extracted"]) for r in rows) == [(5, "x", dt.date(2024, 3, 3)), (6, "x", dt.date(2024, 3, 3))]
    assert {r["id"]: r["_id"] for r in rows}[5] == "a" and all(r["_id"] for r in rows)


def test_path_spelled_in_two_ways_counts_once(spark):
    exports = spark.createDataFrame([(1, '{"a.b":1,"a":{"b":2}}'), (2, '{"a":{"b":2}}')], "line_id long, body string")
    docs = E.valid_documents(exports.withColumn("batch_date", F.lit(dt.date(2024, 3, 3))))
    assert [(r.column_path, r.n_documents) for r in C.path_census(docs).collect()] == [("a.b", 2)]


def test_crawl_of_error_pages_keeps_the_prices(spark):
    t = Tables(spark, data_dir("sf0.001"))
    d = dt.date(2024, 12, 22)
    down = t.listing_pages.where(F.col("date_extracted") == F.lit(d)).limit(3).withColumns(
        {"http_status": F.lit(503), "html": F.lit("<h1>busy</h1>")})  # made-up error pages
    wh = Warehouse(spark, run_folder(spark, "test-down"))
    seeds = dict(dim_seed=t.dim_current, prices_seed=t.price_facts, specials_seed=M.fct_specials(t.staging_rows), metrics_seed=t.metric_values)
    with pytest.raises(C.SchemaGateError):
        R.weekly_refresh(spark, pages=down, expected_columns=t.expected_columns, wh=wh, batch_date=d, **seeds)
    assert not wh.staging.exists() and not wh.metrics.exists()
    rows, failed = R.ingest_pages(spark, down, t.expected_columns, wh, [d], raise_on_failure=False)
    assert failed == [d] and rows.count() == 0


def test_census_depth_follows_nesting_not_siblings(spark):
    siblings = ",".join(f'"k{i}":{{"a":1}}' for i in range(5000))
    deep = '{"d":' * 12 + "1" + "}" * 12
    exports = spark.createDataFrame([(1, "{" + siblings + "}"), (2, deep), (3, '{"a>b":{"`x<":{"c":[{"z":1}]}}}')], "line_id long, body string")
    docs = E.valid_documents(exports.withColumn("batch_date", F.lit(dt.date(2024, 3, 3))))
    assert [r[0] for r in docs.orderBy("line_id").select(C.nesting_depth(F.col("document"))).collect()] == [2, 12, 5]
    found = {r.column_path for r in C.path_census(docs).collect()}
    assert len(found) == 5002 and {"k4999.a", ".".join("d" * 12), "a>b.`x<.c"} <= found


def test_repeated_sightings_are_joined_once(spark):
    dim = spark.sql("SELECT 1 AS product_id, 'tile' AS product_name, 'c' AS category, 's' AS subcategory FROM range(30000)")
    facts = spark.sql("""SELECT 1 AS product_id, DATE'2024-01-07' AS pricing_date, CAST(2 AS DECIMAL(18,4)) AS price_aud,
                                CAST(4 AS DECIMAL(18,4)) AS size_quantity, 'g' AS size_unit FROM range(40000)""")
    counted = M.mart_pricing(dim, facts, counted=True)  # 1.2 billion mart rows
    assert [r.n_copies for r in counted.collect()] == [1_200_000_000]
    assert M.latest_total_price(counted).first()["total_price_aud"] == 2_400_000_000


def test_stored_marts_show_every_row(spark):
    t = Tables(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, run_folder(spark, "test-marts"))
    _run(spark, t, wh, M.latest_batch_date(t.staging_rows))
    for stored, mart in ((wh.mart_pricing, M.mart_pricing(wh.dim.read(), wh.prices.read())),
                         (wh.mart_specials, M.mart_specials(wh.dim.read(), wh.specials.read()))):
        rows = spark.sql(f"SELECT * FROM {stored.name}").select(mart.columns)
        assert Counter(map(tuple, rows.collect())) == Counter(map(tuple, mart.collect()))
        assert stored.counted().count() < rows.count()
    wide = spark.sql("SELECT 'x' AS name, 25000L AS n_copies UNION ALL SELECT NULL, 1L")
    assert Counter(r.name for r in unfolded(wide).collect()) == {"x": 25000, None: 1}
