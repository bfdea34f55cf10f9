"""Drift census, the load gate, declared types and staging checks.

The documents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pricemart.operators import contracts as C
from pricemart.operators import normalize as N
from pricemart.schema import contract_rows, snake_name
from pricemart.sources import exports as E
from tests.conftest import data_dir

D1, D2 = dt.date(2024, 3, 17), dt.date(2024, 3, 24)
EXPORTS = "line_id bigint, batch_date date, source_file string, body string"


def _docs(spark, rows):
    df = spark.createDataFrame([(i, d, "f", b) for i, (d, b) in enumerate(rows)], EXPORTS)
    return E.scan_exports(df).where(F.col("valid"))


def _contract(spark, paths, optional=()):
    rows = [(i + 1, p, None, p in optional, True, None) for i, p in enumerate(paths)]
    return contract_rows(spark.createDataFrame(
        rows, "position int, column_path string, declared_type string, optional boolean, must_exist boolean, "
              "type_test string"))


def test_census_paths(spark):
    docs = _docs(spark, [(D1, '{"_id":{"$oid":"a"},"a":{"b":{"c":1},"e":{}},"arr":[{"x":1}],"n":null,"n":2}')])
    got = {r["column_path"]: r["n_documents"] for r in C.path_census(docs).collect()}
    assert got == {"_id": 1, "a.b.c": 1, "a.e": 1, "arr": 1, "n": 1}


def test_gate_missing_partial_and_new(spark):
    contract = _contract(spark, ["_id", "name", "brand", "pricing.now", "pricing.promotionType"],
                         optional=("pricing.promotionType",))
    docs = _docs(spark, [
        (D1, '{"_id":"1","name":"a","pricing":{"now":1}}'),           # no brand in the whole batch
        (D2, '{"_id":"2","name":"b","brand":null,"pricing":{"now":1,"member":{"tier":"x"}}}'),
        (D2, '{"_id":"3","name":"c","pricing":{"now":2}}'),           # brand in some documents only
    ])
    census = C.path_census(docs)
    gate = {r["batch_date"]: r for r in C.schema_gate(census, contract).collect()}
    assert (gate[D1]["n_missing"], gate[D1]["passed"]) == (1, False)
    assert (gate[D2]["n_missing"], gate[D2]["n_new"], gate[D2]["passed"]) == (0, 1, True)
    strict = {r["batch_date"]: r["passed"] for r in C.schema_gate(census, contract, fail_on_new=True).collect()}
    assert strict[D2] is False
    assert [r["column_path"] for r in C.drift_new_columns(census, contract).collect()] == ["pricing.member.tier"]
    with pytest.raises(C.SchemaGateError):
        C.enforce_gate(C.schema_gate(census, contract).collect())


def test_declared_type_violations(spark):
    declared = [("pricing.now", "numeric"), ("id", "int"), ("featured", "boolean"), ("date_extracted", "date")]
    docs = _docs(spark, [
        (D1, '{"id":"2000123","pricing":{"now":"2.90"},"featured":false,"date_extracted":"2024-03-17"}'),
        (D1, '{"id":2.5,"pricing":{"now":"free"},"featured":"true","date_extracted":"2024-02-30"}'),
        (D1, '{"id":null,"pricing":{}}'),
    ])
    got = sorted((r["line_id"], r["column_path"], r["raw_value"])
                 for r in N.declared_type_violations(docs, declared, ["line_id"]).collect())
    assert got == [(1, "date_extracted", '"2024-02-30"'), (1, "featured", '"true"'), (1, "id", "2.5"),
                   (1, "pricing.now", '"free"')]


def test_flatten_and_serialize_keep_nulls_and_text(spark):
    docs = _docs(spark, [(D1, '{"name":"Crème","locations":[{"shelf":null,"aisle":"3"}],"pricing":{"now":2.5}}'),
                         (D1, '{"name":"b","locations":null}')])
    flat = N.flatten_documents(docs, ["name", "locations", "pricing.now", "brand"], keep=["line_id"])
    rows = {r["line_id"]: r for r in flat.collect()}
    assert rows[0]["name"] == "Crème" and rows[0]["pricing.now"] == "2.5" and rows[0]["brand"] is None
    assert rows[1]["locations"] is None
    ser = {r["line_id"]: r["locations"] for r in N.serialize_nested(docs, keep=["line_id"]).collect()}
    assert ser[1] is None
    assert json.loads(ser[0]) == [{"shelf": None, "aisle": "3"}]


def test_cast_declared_types_fails_on_text_in_numbers(spark):
    contract = [{"column_path": "pricing.now", "declared_type": "numeric"}]
    bad = spark.createDataFrame([("free",)], "`pricing.now` string")
    with pytest.raises(Exception):
        N.cast_declared_types(bad, contract).collect()
    good = spark.createDataFrame([("2.90",)], "`pricing.now` string")
    row = N.cast_declared_types(good, contract).first()
    assert str(row[snake_name("pricing.now")]) == "2.9000"


def test_staging_checks_on_the_real_schema(spark):
    path = data_dir("sf0.001")
    staging = spark.read.parquet(f"{path}/staging_rows.parquet")
    expected = spark.read.parquet(f"{path}/expected_columns.parquet")
    exist = C.expect_columns_exist(spark, staging, expected).collect()
    types = C.expect_column_types(spark, staging, expected).collect()
    assert len(exist) == 31 and all(r["exists"] for r in exist)
    assert len(types) == 13 and all(r["ok"] for r in types)
    broken = staging.drop("brand", "name").withColumn("id", F.col("id").cast("string"))
    with pytest.raises(C.SchemaGateError):
        C.enforce_checks(C.expect_columns_exist(spark, broken, expected).collect(),
                         C.expect_column_types(spark, broken, expected).collect())
