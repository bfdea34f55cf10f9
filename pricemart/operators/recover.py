"""Find products that captured pages hold but ingestion loses.

Ingestion takes the text from a product's marker to the nearest double brace, and
stops a listing at its first page without products. A product that ends
otherwise, is broken over lines, or stands on a later page is lost. Here each
page is scanned for complete JSON objects, whatever their layout. Where a nested
object ends can't be said by a pattern, so a JSON decoder reads on from each start.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions import json as J
from pricemart.operators import extract as X

_BLANK = r"[ \t\r\n]*"
_START = re.compile(rf'(?ai)\{{{_BLANK}"_type"{_BLANK}:{_BLANK}"PRODUCT"')
_PRODUCT = "array<struct<product_no: int, body: string, extracted: boolean>>"


def _no_constant(name: str):
    raise ValueError(f"{name} is no JSON value")


_decoder = json.JSONDecoder(parse_constant=_no_constant)


def products_of(html: str, fragment: re.Pattern) -> list[tuple[int, str, bool]]:
    """Each complete product object outside other products, and whether its fragment is exactly that object."""
    ends = {m.start(): m.end() for m in fragment.finditer(html)}
    found, at = [], 0
    while start := _START.search(html, at):
        try:
            end = _decoder.raw_decode(html, start.start())[1]
        except (ValueError, RecursionError):
            at = start.start() + 1  # not complete, though an object inside may be
            continue
        found.append((len(found) + 1, html[start.start():end], ends.get(start.start()) == end))
        at = end
    return found


def lost_products(pages: DataFrame, pattern: str = X.FRAGMENT_PATTERN) -> DataFrame:
    """Complete products of the chosen usable captures that ingestion does not land, and why.

    ``cause`` is ``page_cut_off`` when the page lies behind the listing's cutoff,
    else ``bad_fragment``. Products are read beside the page scan, so page bodies
    are not shuffled. ``document`` holds the parsed product.
    """
    fragment = re.compile(pattern, re.ASCII)

    @F.pandas_udf(_PRODUCT)
    def products(html: pd.Series) -> pd.Series:
        return html.map(lambda text: [dict(zip(("product_no", "body", "extracted"), p)) for p in products_of(text, fragment)])

    chosen = X.choose_page_capture(pages)
    kept = X.pagination_cutoff(chosen).select("capture_id", F.lit(True).alias("kept"))
    wanted = (chosen.where("usable").select("capture_id").distinct().join(kept.distinct(), "capture_id", "left")
              .select("capture_id", F.col("kept").isNull().alias("cut_off")))
    found = (pages.where(F.col("html").isNotNull() & (F.col("http_status") == 200))
             .select("capture_id", "listing_id", "date_extracted", F.explode(products("html")).alias("p"))
             .select("capture_id", "listing_id", "date_extracted", "p.*"))
    lost = found.join(wanted, "capture_id").where("cut_off OR NOT extracted").withColumn("document", J.single_object(F.col("body")))
    return lost.where(F.col("document").isNotNull()).select(
        "capture_id", "product_no", "listing_id", "date_extracted", F.when(F.col("cut_off"), "page_cut_off").otherwise("bad_fragment").alias("cause"),
        J.as_int(J.get(F.col("document"), "id")).alias("product_id"), J.as_string(J.get(F.col("document"), "name")).alias("product_name"),
        X.document_id(F.col("date_extracted"), F.col("capture_id"), F.concat(F.lit("product "), F.col("product_no"))).alias("doc_id"), "document")


def land_new(lost: DataFrame, landing: str) -> None:
    """Append the documents whose id the landing area does not hold yet."""
    rows = lost.select("capture_id", "product_no", "product_id", "date_extracted", "doc_id", "document")
    try:
        landed = lost.sparkSession.read.parquet(landing).select("doc_id")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        rows = rows.join(landed, "doc_id", "left_anti").select(rows.columns)
    rows.write.mode("append").parquet(landing)
