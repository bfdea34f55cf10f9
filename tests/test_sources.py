"""Readers: table views with SQL, JSON-lines exports and optional-column backfill."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from pricemart.operators.normalize import backfill_optional_columns
from pricemart.sources.exports import read_export_lines, scan_exports
from pricemart.sources.tables import register_views, run_sql
from tests.conftest import data_dir


def test_sql_over_registered_views(spark):
    register_views(spark, data_dir("sf0.001"), ["dim_current", "price_facts"])
    n = run_sql(spark, "SELECT COUNT(*) FROM dim_current d JOIN price_facts f USING (product_id)").first()[0]
    assert n > 0
    with pytest.raises(ValueError):
        run_sql(spark, "SELECT no_such_column FROM dim_current")


def test_read_export_lines_keeps_invalid_lines(spark):
    folder = tempfile.mkdtemp(prefix="pricemart-lines-")
    # made-up export lines: one valid, one blank, one truncated, one with a trailing brace
    with open(f"{folder}/landing-1.jsonl", "w", encoding="utf-8") as fh:
        fh.write('{"_id":{"$oid":"659a6810b000000000000000"},"id":1,"name":"Crème"}\n\n{"_id":"x","id":\n{"id":2}}\n')
    lines = read_export_lines(spark, folder, dt.date(2024, 1, 7))
    scanned = scan_exports(lines).orderBy("line_id").collect()
    assert [r["valid"] for r in scanned] == [True, False, False, False]
    assert scanned[0]["doc_id"] == "659a6810b000000000000000"
    assert len({r["line_id"] for r in scanned}) == 4


def test_backfill_adds_typed_nulls(spark):
    contract = [{"column_path": "pricing.promotionType", "declared_type": None, "optional": True},
                {"column_path": "pricing.multiBuyPromotion.reward", "declared_type": "numeric", "optional": True},
                {"column_path": "name", "declared_type": None, "optional": False}]
    flat = spark.createDataFrame([("a",)], "name string")
    out = backfill_optional_columns(flat, contract)
    types = dict(out.dtypes)
    assert types["pricing.promotionType"] == "string"
    assert types["pricing.multiBuyPromotion.reward"] == "decimal(18,4)"
    assert out.where(F.col("`pricing.promotionType`").isNull()).count() == 1


def test_command_line_lists_every_job(capsys):
    from pricemart.__main__ import job_names, main
    assert "weekly_refresh" in job_names() and len(job_names()) >= 70
    assert main(["--list"]) == 0
    assert "latest_total_price" in capsys.readouterr().out
