"""Plan shape: work stays in the JVM and the latest-date total prunes partitions."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from pricemart.operators import extract as X
from pricemart.operators import models as M
from pricemart.plans import jobs
from pricemart.sources.store import run_folder, written
from pricemart.sources.tables import Tables
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")

JVM_ONLY = [
    "weekly_basket_totals", "latest_total_price", "mart_pricing_by_product_id", "fct_prices", "fct_specials",
    "latest_price_per_product", "price_change_events", "promotion_runs", "product_presence_gaps",
    "description_changes", "chained_price_index", "staging_duplicates", "top_price_increases",
    "cheapest_unit_price_by_subcategory", "standard_unit_prices", "extract_fragments", "pagination_cutoff",
    "page_yield_report", "export_document_scan", "flatten_documents", "serialize_nested",
    "declared_type_violations", "path_census", "schema_gate", "scd2_snapshot", "replay_snapshot_history",
    "approx_price_quantiles_by_category", "size_parse_modes",
]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_evaluation(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name


def test_page_bodies_are_not_shuffled(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pages = Tables(spark, data_dir("sf0.001")).listing_pages
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            X.land_documents(pages, [r[0] for r in pages.select("date_extracted").distinct().collect()]).explain("formatted")
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    exchanges = re.findall(r"\(\d+\) Exchange.*?\nInput[^\n]*", out.getvalue(), re.S)
    assert exchanges and not any("html#" in e for e in exchanges)


def test_latest_total_reads_one_partition_of_a_stored_mart(spark):
    t = Tables(spark, data_dir("sf0.01"))
    total = M.latest_total_price(written(M.mart_pricing(t.dim_current, t.price_facts), run_folder(spark, "test-plan-mart"), "pricing_date"))
    total.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        total.explain("formatted")
    plan = out.getvalue()
    assert re.search(r"PartitionFilters: \[isnotnull\(pricing_date#\d+\), \(pricing_date#\d+ = Subquery", plan)
