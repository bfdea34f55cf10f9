"""Hand-written cases for unit prices, claimed prices and prices with the names of their time, and for odd inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricemart.operators import analytics as A
from pricemart.operators import contracts as C
from pricemart.sources.csv_extract import read_csv_extract, write_csv_extract
from pricemart.sources.store import run_folder, written

DAY = [dt.date(2024, 1, 7) + dt.timedelta(7 * i) for i in range(4)]


def test_unit_price_outliers(spark):
    rows = [("a", "6x40g", "4.80", "20.0", 100, "g", True), ("b", "APPROX. 90 g each", "0.90", "1.0", 100, "G", None),
            ("c", "1kg", "3.00", "0.3", 1, "kg", False), ("d", "4 pack", "4.00", "10.0", 1, "ea", True), ("e", "500ml", "1.00", "20.0", 1, "kg", None),
            ("f", "bunch", "1.00", "10.0", 1, "ea", None), ("g", "2 each", "2.00", "9.4", 1, "ea", None), ("h", "2 each", "2.00", "9.5", 1, "ea", True)]
    df = spark.createDataFrame(rows, "_id string, size string, now string, unit string, pricing_unit_of_measure_quantity int, "
                                     "pricing_unit_of_measure_type string, want boolean").selectExpr(
        "*", "1 AS id", "DATE'2024-01-07' AS date_extracted", "CAST(now AS decimal(18,4)) pricing_now", "CAST(unit AS decimal(18,4)) pricing_unit_price")
    assert {r._id: r.too_high for r in A.unit_price_outliers(df).collect()} == {r[0]: r[6] for r in rows if r[6] is not None}


def test_claimed_price_is_held_against_the_last_regular_one(spark):
    rows = [(1, DAY[0], "4.00", None, "0"), (1, DAY[1], "3.00", "SPECIAL", "5.00"), (1, DAY[2], "2.50", "SPECIAL", "5.00"), (2, DAY[0], None, "SPECIAL", "9")]
    df = spark.createDataFrame(rows, "id int, date_extracted date, now string, pricing_promotion_type string, was string").selectExpr(
        "*", "CAST(now AS decimal(18,4)) pricing_now", "CAST(was AS decimal(18,4)) pricing_was")
    got = {(r.product_id, r.date_extracted): (r.regular_date, r.overstated_by) for r in A.was_price_check(df.union(df)).collect()}
    assert got == {(1, DAY[1]): (DAY[0], Decimal(1)), (1, DAY[2]): (DAY[0], Decimal(1)), (2, DAY[0]): (None, None)}


def test_prices_keep_the_names_of_their_time(spark):
    facts = spark.createDataFrame([("k", 1, d, None) for d in DAY] + [("n", None, DAY[0], None)],
                                  "price_surrogate_key string, product_id int, pricing_date date, price_aud decimal(18,4)")
    at = lambda d: dt.datetime(d.year, d.month, d.day)
    history = spark.createDataFrame([(1, "old", "s1", at(DAY[1]), at(DAY[2])), (1, "new", "s2", at(DAY[2]), at(DAY[3]))],
                                    "product_id int, product_name string, scd_id string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    history = history.withColumns({"category": F.lit("c"), "subcategory": F.lit("s")})
    got = A.mart_pricing_as_known(facts, history).collect()
    assert {(r.product_id, r.pricing_date): r.product_name for r in got} == {
        (1, DAY[0]): None, (1, DAY[1]): "old", (1, DAY[2]): "new", (1, DAY[3]): None, (None, DAY[0]): None}


def test_csv_extract_keeps_long_texts_and_line_breaks(spark):
    rows = [(1, "x" * 100_000), (2, 'a "quoted"\nline, and more'), (3, None), (4, "NULL"), (5, '"' * 5000)]
    df = spark.createDataFrame(rows, "id int, name string")
    path = run_folder(spark, "csv_test")
    write_csv_extract(df, path)
    assert sorted(tuple(r) for r in read_csv_extract(spark, path, df.schema).collect()) == rows


def test_deep_and_empty_documents_are_counted(spark):
    deep = "1"
    for i in reversed(range(12)):
        deep = f'{{"k{i}":{deep}}}'
    docs = spark.createDataFrame([(DAY[0], 1, deep), (DAY[1], 2, "{}")], "batch_date date, line_id long, body string").selectExpr(
        "*", "parse_json(body) AS document")
    census = C.path_census(docs)
    assert {(r.batch_date, r.column_path) for r in census.collect()} == {(DAY[0], ".".join(f"k{i}" for i in range(12))), (DAY[1], None)}
    contract = [{"column_path": "name", "optional": False}]
    assert {(r.batch_date, r.passed) for r in C.schema_gate(census, contract).collect()} == {(DAY[0], False), (DAY[1], False)}


def test_partitioned_table_without_rows_can_be_read(spark):
    table = written(spark.createDataFrame([], "day date, price int"), run_folder(spark, "empty_test"), "day")
    assert table.count() == 0 and table.columns == ["day", "price"]
