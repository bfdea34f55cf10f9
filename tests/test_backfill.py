"""The set-wise backfill against loading batch after batch."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from pricemart.plans.backfill import backfill_exports, totals_after_batches
from pricemart.plans.refresh import LATEST_TOTAL_METRIC
from pricemart.sources.exports import scan_exports
from pricemart.sources.store import run_folder
from pricemart.sources.tables import Tables
from tests.conftest import data_dir


def totals_by_single_runs(rows) -> dict:
    """Merge each batch of (date, id, description, price) into a dimension and facts, and total the mart."""
    dim, facts, totals = [], [], {}
    for date in sorted({r[0] for r in rows}):
        batch = [r for r in rows if r[0] == date]
        said = {r[2] for r in batch if r[2] is not None}
        dim = [d for d in dim if d[1] not in said] + [(r[1], r[2]) for r in batch]
        facts += [(r[0], r[1], r[3]) for r in batch]
        mart = [(day, price) for day, product, price in facts for held, _ in dim if product is not None and held == product]
        prices = [price for day, price in mart if day == max(d for d, _ in mart) and price is not None]
        totals[date] = sum(prices) if prices else None
    return totals


def test_totals_equal_those_of_single_runs(spark):
    rng, rows = random.Random(5), []  # made-up sightings; some batches name no product, one has no price
    for week in range(40):
        date = dt.date(2024, 1, 7) + dt.timedelta(weeks=week)
        for _ in range(rng.randint(1, 9)):
            rows += [(date, None if week in (5, 9, 10, 30) else rng.choice([1, 2, 3, 4, None]), rng.choice(["a", "b", "c", "d", "e", None]),
                      None if week == 12 else rng.choice([Decimal("1.5"), Decimal("20"), None]))] * rng.choice([1, 1, 2])
    staging = spark.createDataFrame(rows, "date_extracted date, id int, description string, pricing_now decimal(18,4)").withColumns(
        {c: F.lit(None).cast("string") for c in ("_id", "name", "merchandise_heir_category_group", "merchandise_heir_category",
                                                 "merchandise_heir_sub_category", "merchandise_heir_class_name")})
    found = {r.batch_date: r.total_price_aud for r in totals_after_batches(staging).collect()}
    want = totals_by_single_runs(rows)
    assert {d: found.get(d) for d in want} == want and set(found) <= set(want)


def test_backfill_loads_all_sound_batches(spark):
    t = Tables(spark, data_dir("sf0.01"))
    root = run_folder(spark, "test-backfill")
    priced = F.regexp_replace("body", r'"now": ?[0-9.]+', '"now":"free"')  # deliberately wrong for the test
    exports = t.doc_exports.withColumn("body", F.when(F.col("batch_date") == "2024-06-02", priced).otherwise(F.col("body")))
    found = {r.batch_date: r for r in backfill_exports(spark, exports, t.expected_columns, root).collect()}
    valid = scan_exports(t.doc_exports).where("valid").groupBy("batch_date").count().collect()
    assert {d: r.n_documents for d, r in found.items()} == {r.batch_date: r["count"] for r in valid}
    failed = {str(d): r.status for d, r in found.items() if r.status != "loaded"}
    assert failed == {"2024-03-17": "gate_failed", "2024-06-02": "type_failed"}
    assert found[dt.date(2024, 5, 26)].n_specials == 0 and found[dt.date(2024, 3, 17)].total_price_aud is None

    history = spark.read.parquet(f"{root}/staging_history")
    rows = [tuple(r) for r in history.select("date_extracted", "id", "description", "pricing_now").collect()]
    totals = totals_by_single_runs(rows)
    assert {d: r.total_price_aud for d, r in found.items() if r.status == "loaded"} == totals
    metric = spark.read.parquet(f"{root}/metrics").first()
    assert (metric.metric, metric.value) == (LATEST_TOTAL_METRIC, totals[max(totals)])
    last = spark.read.parquet(f"{root}/raw_supermarket_staging")
    assert {r[0] for r in last.select("date_extracted").distinct().collect()} == {max(totals)}
    assert {r.column_path for r in spark.read.parquet(f"{root}/missing_paths").collect()} == {"brand"}
