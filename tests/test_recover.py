"""Lost products on hand-built pages, and documents in files of any layout. All products are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from pyspark.sql import functions as F

from pricemart.operators import recover
from pricemart.session import configure
from pricemart.sources.document_files import read_documents
from pricemart.sources.exports import scan_exports
from pricemart.sources.store import run_folder

D = dt.date(2024, 1, 7)
PAGES = "capture_id bigint, listing_id bigint, date_extracted date, page_no int, http_status int, html string, captured_at timestamp_ntz"


def product(i: int, **more) -> str:
    return json.dumps({"_type": "PRODUCT", "id": i, "name": f"P{i}", "pricing": {"unit": {"price": 1}}} | more, separators=(",", ":"))


def lost(spark, htmls: dict, status=lambda page: 200):
    rows = [(p, 1, D, p, status(p), html, dt.datetime(2024, 1, 7, 6)) for p, html in htmls.items()]
    return recover.lost_products(spark.createDataFrame(rows, PAGES))


def test_python_holds_few_pages_at_once(spark):
    @F.pandas_udf("int")
    def together(pages: pd.Series) -> pd.Series:
        return pd.Series([len(pages)] * len(pages))

    configure(spark)
    pages = spark.range(0, 5000, 1, 1).select(together("id").alias("n"))
    assert pages.agg(F.max("n")).first()[0] <= 1000


def test_products_are_lost_by_layout_and_by_cutoff(spark):
    whole = product(1)
    flat = product(2, pricing=None)
    broken_line = product(3).replace(',"name"', ',\n  "name"')
    spaced = product(4).replace('{"_type":"PRODUCT"', '{ "_TYPE" :\n"product"')
    nested = product(5, related=json.loads(product(6)))
    truncated = product(7)[:-3]
    quoted = product(8, name='a "}}" {"_type":"PRODUCT"} b')
    found = lost(spark, {1: f"<x>[{whole},{flat},{broken_line},{spaced},{nested}]{truncated}<p>{quoted}", 2: "<h1>busy</h1>", 3: whole, 4: whole},
                 lambda page: 503 if page in (2, 4) else 200).collect()
    assert sorted((r.capture_id, r.product_no, r.cause, r.product_id) for r in found) == [
        (1, 2, "bad_fragment", 2), (1, 3, "bad_fragment", 3), (1, 4, "bad_fragment", 4), (1, 5, "bad_fragment", 5),
        (1, 6, "bad_fragment", 8), (3, 1, "page_cut_off", 1)]


def test_a_second_run_lands_nothing_twice(spark):
    found = lost(spark, {1: product(1) + product(2, pricing=None), 2: product(3).replace(",", ",\n")})
    landing = run_folder(spark, "test-landing")
    for _ in range(2):
        recover.land_new(found, landing)
        landed = spark.read.parquet(landing).collect()
        assert sorted(r.product_id for r in landed) == [2, 3] and len({r.doc_id for r in landed}) == 2
        assert {r.date_extracted for r in landed} == {D}


def test_layout_of_a_file_does_not_matter(spark, tmp_path):
    docs = [{"_id": "a", "id": 1, "name": "x } { \" y", "tags": [{"k": [1, {}]}, "}{"]}, {"_id": {"$oid": "b"}, "id": 2, "pricing": {"now": 2.9}}, {"id": 3}]
    layouts = {
        "printed": "\n".join(json.dumps(d, indent=4) for d in docs), "lines": "\n".join(map(json.dumps, docs)),
        "array": json.dumps(docs), "printed_array": json.dumps(docs, indent=2), "joined": "".join(map(json.dumps, docs)),
        "wide": "\r\n\n".join(json.dumps(d, indent=1).replace("\n", "\n\n") for d in docs)}
    for name, text in layouts.items():
        (tmp_path / name).write_text(text)
    (tmp_path / "single").write_text(json.dumps(docs[0], indent=3))
    (tmp_path / "empty").write_text("\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40")  # so that files are read in many parts
    try:
        rows = scan_exports(read_documents(spark, str(tmp_path), run_folder(spark, "test-pieces"))).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found: dict = {}
    for r in rows:
        assert r.valid
        found.setdefault(r.path.rsplit("/", 1)[1], {})[r.doc_no] = (r.doc_id, r.product_id, json.loads(r.body))
    want = {1: ("a", 1, docs[0]), 2: ("b", 2, docs[1]), 3: (None, 3, docs[2])}
    assert found == {name: want for name in layouts} | {"single": {1: want[1]}}


def test_only_documents_over_a_border_are_put_together(spark, tmp_path):
    docs = [{"_id": str(i), "id": i, "tags": [{"k": i}, {}], "name": "a } b"} for i in range(300)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "docs").write_text(json.dumps(docs, indent=2))
    work = run_folder(spark, "test-pieces")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        rows = read_documents(spark, str(tmp_path / "in"), work).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [json.loads(r.body) for r in sorted(rows, key=lambda r: r.doc_no)] == docs
    pieces = spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/pieces")
    parts = pieces.select("part").distinct().count()
    assert parts > 3 and pieces.count() < 300 + 5 * parts
