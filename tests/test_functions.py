"""Scalar expressions: sizes, surrogate keys and unit prices."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricemart.functions.scalars import size_quantity, size_unit, size_unit_decimal, surrogate_key, unit_price

# (size, guarded, digits, decimal, unit)
SIZES = [
    ("250", "250", "250", "250", ""),
    ("2.5", "25", "25", "2.5", "."),
    ("200g", None, "200", "200", "g"),
    ("1 each", None, "1", "1", "each"),
    ("approx. 90g each", None, "90", "90", "approx. g each"),
    ("2.5kg", None, "25", "2.5", ".kg"),
    ("6x40g", None, "640", "6", "xg"),
    ("0", "0", "0", "0", ""),
    ("bunch", None, None, None, "bunch"),
    ("", None, None, None, ""),
    (None, None, None, None, None),
    ("2.5\n", None, "25", "2.5", ".\n"),
    (" 3.25KG ", None, "325", "3.25", ".KG"),
    ("50 g", None, "50", "50", " g"),
]


def _dec(v):
    return None if v is None else Decimal(v)


def test_size_modes(spark):
    df = spark.createDataFrame([(s[0],) for s in SIZES], "size string")
    got = df.select("size", *[size_quantity("size", m).alias(m) for m in ("guarded", "digits", "decimal")],
                    size_unit("size").alias("unit")).collect()
    by_size = {r["size"]: r for r in got}
    for size, guarded, digits, decimal, unit in SIZES:
        r = by_size[size]
        assert (r["guarded"], r["digits"], r["decimal"], r["unit"]) == (
            _dec(guarded), _dec(digits), _dec(decimal), unit), size


def test_size_unit_decimal_drops_the_first_number(spark):
    df = spark.createDataFrame([("2.5kg",), ("6x40g",), ("bunch",)], "size string")
    assert [r[0] for r in df.select(size_unit_decimal("size")).collect()] == ["kg", "xg", "bunch"]


def test_unknown_size_mode():
    with pytest.raises(ValueError):
        size_quantity("size", "metric")


def test_surrogate_key(spark):
    df = spark.createDataFrame([(101, "a" * 24, dt.date(2024, 1, 7)), (101, None, dt.date(2024, 1, 7))],
                               "id int, _id string, d date")
    keys = [r[0] for r in df.select(surrogate_key("id", "_id", "d")).collect()]
    assert keys == ["242d10aa751cd51f985d196904c3dc34", "a14e2921bef9f3d45dac9c6dcaed01dc"]


@pytest.mark.parametrize("price,qty,expected", [
    ("5", "200", "0.0250"), ("2", "3", "0.6667"), ("0.57", "8", "0.0713"),
    ("1", "0", None), ("1", None, None), (None, "2", None), ("-0.57", "8", "-0.0713"),
])
def test_unit_price_rounds_halves_away_from_zero(spark, price, qty, expected):
    df = spark.createDataFrame([(price, qty)], "p string, q string").select(
        F.col("p").cast("decimal(18,4)").alias("p"), F.col("q").cast("decimal(18,4)").alias("q"))
    assert df.select(unit_price("p", "q")).first()[0] == _dec(expected)
