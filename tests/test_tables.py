"""Replace-by-key merges, partition replacement, snapshots, CSV extracts and the metric."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricemart.operators import incremental as I
from pricemart.operators import models as M
from pricemart.plans import refresh as R
from pricemart.plans.warehouse import Warehouse
from pricemart.sources.csv_extract import read_csv_extract, write_csv_extract
from pricemart.sources.store import PartitionedTable, run_folder

D1, D2, D3 = dt.date(2024, 1, 7), dt.date(2024, 1, 14), dt.date(2024, 1, 21)
DIM = ("product_id int, product_name string, description string, fruit_or_veg string, category string, "
       "subcategory string, detail string, date_last_updated date, mongodb_document_id string")
HIST = DIM + ", scd_id string, updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz"


def _dim(pid, desc, d, doc, name="n"):
    return (pid, name, desc, "F", "C", "S", "X", d, doc)


def test_replace_by_key_keeps_duplicates_and_null_keys(spark):
    target = spark.createDataFrame([_dim(1, "A", D1, "a"), _dim(2, None, D1, "b"), _dim(3, "C", D1, "c")], DIM)
    batch = spark.createDataFrame([_dim(1, "A", D2, "d"), _dim(1, "A", D2, "d"), _dim(4, None, D2, "e")], DIM)
    out = sorted((r["product_id"], r["mongodb_document_id"]) for r in I.replace_by_key(target, batch, "description").collect())
    assert out == [(1, "d"), (1, "d"), (2, "b"), (3, "c"), (4, "e")]


def test_changed_description_doubles_the_product(spark):
    # id 1 costs 2 on d1, then 3 on d2 under a new description
    dim = spark.createDataFrame([_dim(1, "A", D1, "a"), _dim(1, "A:NEW", D2, "b")], DIM)
    facts = spark.createDataFrame([(1, D1, Decimal(2)), (1, D2, Decimal(3))],
                                  "product_id int, pricing_date date, price_aud decimal(18,4)") \
        .withColumn("size_quantity", F.lit(None).cast("decimal(18,4)")).withColumn("size_unit", F.lit(None).cast("string"))
    mart = M.mart_pricing(dim, facts)
    assert mart.count() == 4
    assert M.latest_total_price(mart).first()["total_price_aud"] == Decimal("6")
    by_id = M.mart_pricing(M.cut_dimension_by_id(dim), facts)
    assert M.latest_total_price(by_id).first()["total_price_aud"] == Decimal("3")


def test_partition_replacement_is_idempotent_and_clears_empty_batches(spark):
    root = run_folder(spark, "test-partitions")
    table = PartitionedTable(spark, root, "pricing_date")
    schema = "product_id int, price_aud decimal(18,4), pricing_date date"
    table.write_all(spark.createDataFrame([(1, Decimal(1), D1), (2, Decimal(2), D2), (3, Decimal(3), None)], schema))
    rerun = spark.createDataFrame([(5, Decimal(5), D2)], schema)
    table.replace_partitions([D2], rerun)
    table.replace_partitions([D2], rerun)
    got = sorted((r["product_id"], r["pricing_date"]) for r in table.read().collect())
    assert got == [(1, D1), (3, None), (5, D2)]
    table.replace_partitions([D2], rerun.limit(0))
    assert sorted(r["product_id"] for r in table.read().collect()) == [1, 3]


def test_catalog_table_can_be_replaced_from_itself_and_survives_a_failed_write(spark):
    table = Warehouse(spark, run_folder(spark, "test-catalog")).dim
    assert not table.exists()
    table.write(spark.range(3))
    before = table.read()
    table.write(table.read().where("id > 0"))
    assert sorted(r[0] for r in table.read().collect()) == [1, 2]
    assert before.count() == 3  # results read earlier stay readable
    with pytest.raises(Exception, match="made up"):
        table.write(table.read().withColumn("id", F.expr("raise_error('made up')").cast("long")))
    assert sorted(r[0] for r in table.read().collect()) == [1, 2]
    spark.sql(f"ALTER TABLE {table.name} RENAME TO {table.name}_next")  # as after a run that ended before its last step
    assert table.exists() and table.read().count() == 2


def test_several_partitions_are_replaced_at_once(spark):
    table = PartitionedTable(spark, run_folder(spark, "test-dates"), "day")
    schema = "n int, day date"
    table.write_all(spark.createDataFrame([(1, D1), (2, D2), (3, D3), (4, None)], schema))
    table.replace_partitions([D1, D2, None], spark.createDataFrame([(5, D1), (6, None)], schema))
    assert sorted((r.n, r.day) for r in table.read().collect()) == [(3, D3), (5, D1), (6, None)]


def _hist(pid, upd, valid_to=None, scd="s"):
    ts = dt.datetime.combine(upd, dt.time())
    return (*_dim(pid, "A", upd, "doc"), f"{scd}{pid}{upd}", ts, ts, valid_to)


def t(d):
    return dt.datetime.combine(d, dt.time())


def test_snapshot_rules(spark):
    as_of = dt.datetime(2024, 2, 1)
    history = spark.createDataFrame([_hist(1, D1), _hist(2, D1), _hist(3, D1)], HIST)
    # 1: seen again later -> closed at D2 and reopened; 2: same date, other name -> nothing;
    # 3: absent -> closed at as_of; 4: new -> opened
    dim = spark.createDataFrame([_dim(1, "A", D2, "x"), _dim(2, "A", D1, "y", name="other"), _dim(4, "B", D3, "z")], DIM)
    out = I.snapshot(history, dim, as_of).collect()
    got = sorted((r["product_id"], r["valid_from"], r["valid_to"]) for r in out)
    assert got == [(1, t(D1), t(D2)), (1, t(D2), None), (2, t(D1), None), (3, t(D1), as_of), (4, t(D3), None)]
    assert len({r["scd_id"] for r in out}) == len(out)
    soft = I.snapshot(history, dim, as_of, hard_deletes=False).collect()
    assert [r["valid_to"] for r in soft if r["product_id"] == 3] == [None]


def test_csv_extract_round_trip(spark):
    # names made up to exercise quoting
    rows = [(D1, 'Plums, "red"', "NULL", None, Decimal("1.5")), (None, "Crème brûlée", "", "x", None)]
    df = spark.createDataFrame(rows, "pricing_date date, product_name string, c string, s string, p decimal(18,4)")
    path = run_folder(spark, "test-csv") + "/extract"
    write_csv_extract(df, path)
    back = read_csv_extract(spark, path, df.schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    text = "".join(r[0] for r in spark.read.text(path).collect())
    assert "pricing_date,product_name,c,s,p" in text and ',"NULL",' in text and "NULL,NULL" not in text.replace('"NULL"', "")


def test_publish_leaves_the_metric_alone_on_a_null_total(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="pricemart-wh-"))
    metrics = spark.createDataFrame([("current_weekly_price_all_items", Decimal(9), dt.datetime(2024, 1, 1))],
                                    R.METRICS_SCHEMA)
    empty_mart = spark.createDataFrame([], "pricing_date date, price_aud decimal(18,4)")
    out = R.publish_latest_total(spark, empty_mart, wh, metrics).collect()
    assert [(r["metric"], r["value"]) for r in out] == [("current_weekly_price_all_items", Decimal("9.0000"))]
    mart = spark.createDataFrame([(D1, Decimal(2)), (D2, Decimal(3)), (D2, None)], "pricing_date date, price_aud decimal(18,4)")
    out = R.publish_latest_total(spark, mart, wh, metrics, as_of=dt.datetime(2025, 1, 1)).collect()
    assert [(r["value"], r["updated_at"]) for r in out] == [(Decimal("3.0000"), dt.datetime(2025, 1, 1))]


def test_replace_by_date_is_idempotent_and_keeps_null_dates(spark):
    schema = "product_id int, price_aud decimal(18,4), pricing_date date"
    target = spark.createDataFrame([(1, Decimal(1), D1), (2, Decimal(2), D2), (3, Decimal(3), None)], schema)
    batch = spark.createDataFrame([(5, Decimal(5), D2), (5, Decimal(5), D2)], schema)
    once = I.replace_by_date(target, batch, "pricing_date", D2)
    twice = I.replace_by_date(once, batch, "pricing_date", D2)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert sorted((r[0], r[2]) for r in once.collect() if r[2] is not None) == [(1, D1), (5, D2), (5, D2)]
    assert [r[0] for r in once.collect() if r[2] is None] == [3]
