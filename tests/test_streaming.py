"""Streams fed in parts, restarted from their checkpoints, equal the batch jobs."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from pricemart import streaming as S
from pricemart.streaming.jobs import read_stream
from pricemart.operators import analytics as A
from pricemart.operators import contracts as C
from pricemart.operators import extract as X
from pricemart.schema import contract_rows
from pricemart.sources import exports as E
from pricemart.streaming.jobs import STREAM_CAPTURE_COUNTS_SQL
from tests.conftest import assert_same_bag, data_dir, duck, rows_of_spark, rows_of_sql


def _split(spark, table_path: str, order_col: str, parts: int, descending: bool = False):
    """Write the table as ``parts`` files, ordered so that later files hold older rows if asked."""
    work = tempfile.mkdtemp(prefix="pricemart-stream-")
    df = spark.read.parquet(table_path)
    key = F.col(order_col).desc() if descending else F.col(order_col)
    (df.repartitionByRange(parts, key).sortWithinPartitions(key)
     .write.parquet(f"{work}/parts"))
    files = sorted(f for f in os.listdir(f"{work}/parts") if f.endswith(".parquet"))
    os.makedirs(f"{work}/source")
    return work, files


def _feed(work, files):
    for f in files:
        shutil.copy(f"{work}/parts/{f}", f"{work}/source/{f}")


def _run_twice(spark, fn, work, files, **kw):
    root = f"{work}/run"
    half = len(files) // 2
    _feed(work, files[:half])
    fn(spark, None, root, source=_source(spark, work), **kw)
    _feed(work, files[half:])
    return fn(spark, None, root, source=_source(spark, work), **kw)


def _source(spark, work):
    return read_stream(spark, f"{work}/source", max_files_per_trigger=1)


def test_stream_fragments_restart(spark):
    path = data_dir("sf0.01")
    work, files = _split(spark, f"{path}/listing_pages.parquet", "captured_at", 4)
    got = _run_twice(spark, S.stream_fragments, work, files)
    expected = X.extract_fragments(spark.read.parquet(f"{path}/listing_pages.parquet"))
    assert_same_bag(rows_of_spark(got), rows_of_spark(expected))


def test_stream_latest_price_with_late_old_rows(spark):
    path = data_dir("sf0.01")
    work, files = _split(spark, f"{path}/staging_rows.parquet", "date_extracted", 5, descending=True)
    got = _run_twice(spark, S.stream_latest_price, work, files)
    expected = A.latest_price_per_product(spark.read.parquet(f"{path}/staging_rows.parquet"))
    assert_same_bag(rows_of_spark(got), rows_of_spark(expected))


def test_stream_capture_counts(spark):
    path = data_dir("sf0.01")
    work, files = _split(spark, f"{path}/listing_pages.parquet", "capture_id", 4, descending=True)
    got = _run_twice(spark, S.stream_capture_counts, work, files)
    assert_same_bag(rows_of_spark(got), rows_of_sql(duck(path), STREAM_CAPTURE_COUNTS_SQL))


def test_stream_drift_monitor(spark):
    path = data_dir("sf0.01")
    work, files = _split(spark, f"{path}/doc_exports.parquet", "line_id", 4)
    expected_columns = spark.read.parquet(f"{path}/expected_columns.parquet")
    got = _run_twice(spark, S.stream_drift_monitor, work, files, expected_columns=expected_columns)
    docs = E.scan_exports(spark.read.parquet(f"{path}/doc_exports.parquet")).where("valid")
    expected = C.schema_gate(C.path_census(docs), contract_rows(expected_columns))
    assert_same_bag(rows_of_spark(got), rows_of_spark(expected))


def _last_total(runs):
    return runs.orderBy(F.col("epoch").desc()).select("latest_pricing_date", "total_price_aud").first()


def test_incremental_refresh_split_arrivals_equal_one_run(spark):
    from pricemart.sources.tables import Tables
    path = data_dir("sf0.001")
    tables = Tables(spark, path)
    work, files = _split(spark, f"{path}/listing_pages.parquet", "captured_at", 3)
    _feed(work, files)
    once = S.incremental_refresh(spark, tables, f"{work}/once", source=_source(spark, work))
    work2, files2 = _split(spark, f"{path}/listing_pages.parquet", "captured_at", 3)
    _feed(work2, files2[:1])
    S.incremental_refresh(spark, tables, f"{work2}/run", source=_source(spark, work2))
    _feed(work2, files2[1:])
    split = S.incremental_refresh(spark, tables, f"{work2}/run", source=_source(spark, work2))
    assert _last_total(once) == _last_total(split)
    refreshed = {r["batch_date"] for r in split.where("status = 'refreshed'").collect()}
    assert refreshed == {r[0] for r in spark.read.parquet(f"{path}/listing_pages.parquet")
                         .select("date_extracted").distinct().collect()}
