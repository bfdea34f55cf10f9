"""Queries without reference SQL against brute-force Python versions on real tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricemart.plans import jobs
from tests.conftest import data_dir

_WS = " \t\r\n"


def _load(body: str):
    """A document when the line is exactly one JSON object (duplicate keys: last wins)."""
    if not body.startswith("{"):
        return None
    try:
        obj, end = json.JSONDecoder().raw_decode(body)
    except ValueError:
        return None
    if body[end:].strip(_WS) or not isinstance(obj, dict):
        return None
    return obj


def _get(doc, path):
    node = doc
    for part in path.split("."):
        if not isinstance(node, dict) or part not in node:
            return None
        node = node[part]
    return node


def _exports(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/doc_exports.parquet").select("line_id", "body").collect()
    return {r["line_id"]: _load(r["body"]) for r in rows}


def _same_value(text, value):
    if value is None:
        return text is None
    if isinstance(value, str):
        return text == value
    if isinstance(value, bool):
        return text == json.dumps(value)
    if isinstance(value, (int, float)):
        return text is not None and Decimal(text) == Decimal(str(value))
    return text is not None and json.loads(text) == value


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flatten_and_serialize_match_python_json(spark, folder):
    docs = _exports(spark, folder)
    paths = [r["column_path"] for r in spark.read.parquet(f"{data_dir(folder)}/expected_columns.parquet")
             .orderBy("position").collect()]
    flat = {r["line_id"]: r for r in jobs.flatten_documents(spark, data_dir(folder)).collect()}
    assert set(flat) == {k for k, d in docs.items() if d is not None}
    for line_id, row in flat.items():
        for p in paths:
            assert _same_value(row[p], _get(docs[line_id], p)), (line_id, p, row[p])
    ser = {r["line_id"]: r for r in jobs.serialize_nested(spark, data_dir(folder)).collect()}
    for line_id, row in ser.items():
        for col, p in [("image_uris", "imageUris"), ("locations", "locations"),
                       ("online_heirs", "onlineHeirs"), ("restrictions_delivery", "restrictions.delivery")]:
            v = _get(docs[line_id], p)
            assert (row[col] is None) if v is None else json.loads(row[col]) == v


def _violates(value, declared):
    if value is None:
        return False
    if declared == "int":
        ok = (isinstance(value, int) and not isinstance(value, bool)) or \
             (isinstance(value, str) and re.fullmatch(r"-?[0-9]+", value) is not None)
        return not (ok and -2**31 <= int(value) < 2**31)
    if declared == "numeric":
        if isinstance(value, (int, float)) and not isinstance(value, bool):
            return False
        return not (isinstance(value, str) and
                    re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", value))
    if declared == "boolean":
        return not isinstance(value, bool)
    if declared == "date":
        if not (isinstance(value, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value)):
            return True
        try:
            dt.date.fromisoformat(value)
            return False
        except ValueError:
            return True
    raise ValueError(declared)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_declared_type_violations_match_python_rules(spark, folder):
    docs = _exports(spark, folder)
    declared = [(r["column_path"], r["declared_type"]) for r in
                spark.read.parquet(f"{data_dir(folder)}/expected_columns.parquet").collect() if r["declared_type"]]
    expected = {(k, p) for k, d in docs.items() if d is not None for p, t in declared if _violates(_get(d, p), t)}
    got = {(r["line_id"], r["column_path"]) for r in jobs.declared_type_violations(spark, data_dir(folder)).collect()}
    assert got == expected


def _snapshot_rules(history: pd.DataFrame, dim: pd.DataFrame, as_of: dt.datetime):
    src = dim[dim["product_id"].notna()].sort_values(["date_last_updated", "mongodb_document_id"])
    src = src.groupby("product_id").tail(1).set_index("product_id")
    out = []
    open_by_id: dict = {}
    for _, h in history.iterrows():
        row = h.to_dict()
        if pd.isna(row["valid_to"]):
            row["valid_to"] = None
            open_by_id.setdefault(row["product_id"], []).append(row)
        out.append(row)
    for v in out:
        if v["valid_to"] is None and (pd.isna(v["product_id"]) or v["product_id"] not in src.index):
            v["valid_to"] = as_of
    for pid, s in src.iterrows():
        upd = pd.Timestamp(s["date_last_updated"])
        opens = open_by_id.get(pid, [])
        older = [v for v in opens if pd.Timestamp(v["updated_at"]) < upd]
        if opens and not older:
            continue
        for v in older:
            v["valid_to"] = upd
        out.append({"product_id": pid, "updated_at": upd, "valid_from": upd, "valid_to": None,
                    "mongodb_document_id": s["mongodb_document_id"]})
    return _ordered((int(v["product_id"]) if not pd.isna(v["product_id"]) else None,
                     pd.Timestamp(v["valid_from"]), None if v["valid_to"] is None else pd.Timestamp(v["valid_to"]),
                     v["mongodb_document_id"]) for v in out)


def _ordered(rows):
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_history_matches_rules(spark, folder):
    path = data_dir(folder)
    history = spark.read.parquet(f"{path}/product_history.parquet").toPandas()
    dim = spark.read.parquet(f"{path}/dim_current.parquet").toPandas()
    expected = _snapshot_rules(history, dim, dt.datetime(2025, 1, 1))
    got = _ordered((r["product_id"], pd.Timestamp(r["valid_from"]),
                    None if r["valid_to"] is None else pd.Timestamp(r["valid_to"]), r["mongodb_document_id"])
                   for r in jobs.snapshot_history(spark, path).collect())
    assert got == expected


def test_approximate_queries_within_bounds(spark):
    path = data_dir("sf0.1")
    st = spark.read.parquet(f"{path}/staging_rows.parquet").toPandas()
    exact = st.dropna(subset=["id"]).groupby("date_extracted")["id"].nunique()
    for r in jobs.approx_distinct_products_per_batch(spark, path).collect():
        e = exact.get(r["date_extracted"], 0)
        assert abs(r["n_products_approx"] - e) <= (5 if e < 100 else 0.05 * e)
    priced = st.dropna(subset=["pricing_now"])
    for r in jobs.approx_price_quantiles_by_category(spark, path).collect():
        group = priced[priced["merchandise_heir_category"] == r["category"]] if r["category"] is not None \
            else priced[priced["merchandise_heir_category"].isna()]
        values = sorted(group["pricing_now"])
        n = len(values)
        assert r["n_priced"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
    counts = st["description"].dropna().value_counts()
    total = counts.sum()
    top = {r["description"]: r["n_rows_approx"] for r in jobs.approx_top_descriptions(spark, path).collect()}
    assert len(top) <= 20
    for desc, c in counts.items():
        if c > 0.01 * total:
            assert desc in top and c - 0.001 * total <= top[desc] <= c
