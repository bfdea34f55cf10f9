"""Batch runs: pages or exports to staging, staging to models, mart to metric.

Every step reads what the previous step wrote, so each stage's plan starts
from files rather than from an ever-growing lineage, and a failed step stops
the later ones with the earlier tables intact.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions.scalars import MONEY
from pricemart.operators import contracts as C
from pricemart.operators import extract as X
from pricemart.operators import models as M
from pricemart.operators import normalize as N
from pricemart.operators.incremental import HISTORY_COLUMNS, replace_by_key, snapshot
from pricemart.plans.warehouse import Warehouse
from pricemart.schema import contract_rows
from pricemart.sources import exports as E

log = logging.getLogger(__name__)

LATEST_TOTAL_METRIC = "current_weekly_price_all_items"
DEFAULT_AS_OF = _dt.datetime(2025, 1, 1)

METRICS_SCHEMA = "metric string, value decimal(18,4), updated_at timestamp_ntz"


def upsert_metric(metrics: DataFrame, key: str, value, as_of) -> DataFrame:
    """Metrics with one key replaced (or added); other rows unchanged."""
    row = metrics.sparkSession.createDataFrame([(key, value, as_of)], METRICS_SCHEMA)
    kept = metrics.where(F.col("metric") != key).select(
        "metric", F.col("value").cast(MONEY), F.col("updated_at").cast("timestamp_ntz"))
    return kept.unionByName(row)


def publish_latest_total(spark: SparkSession, mart: DataFrame, wh: Warehouse, metrics_seed: DataFrame,
                         as_of=DEFAULT_AS_OF, key: str = LATEST_TOTAL_METRIC) -> DataFrame:
    """Store the mart's latest-date total under ``key``; a null total changes nothing.

    A new metrics table starts from ``metrics_seed``; the table is written
    once per run, and only when it changes or is new.
    """
    exists = wh.metrics.exists()
    base = wh.metrics.read() if exists else metrics_seed.select(
        "metric", F.col("value").cast(MONEY), F.col("updated_at").cast("timestamp_ntz"))
    total = M.latest_total_price(mart).first()
    if total["total_price_aud"] is not None:
        wh.metrics.write(upsert_metric(base, key, total["total_price_aud"], as_of))
    else:
        log.warning("latest total is null; %s left unchanged", key)
        if not exists:
            wh.metrics.write(base)
    return wh.metrics.read()


def run_staging_checks(spark: SparkSession, staging: DataFrame, expected_columns: DataFrame) -> None:
    exist = C.expect_columns_exist(spark, staging, expected_columns).collect()
    types = C.expect_column_types(spark, staging, expected_columns).collect()
    C.enforce_checks(exist, types)


def refresh_models(spark: SparkSession, staging: DataFrame, wh: Warehouse, *,
                   dim_seed: DataFrame, prices_seed: DataFrame, specials_seed: DataFrame,
                   metrics_seed: DataFrame, expected_columns: DataFrame | None = None,
                   batch_date=None, as_of=DEFAULT_AS_OF, size_mode: str = "guarded",
                   history_seed: DataFrame | None = None) -> DataFrame:
    """Merge one staging batch into dimension and facts, rebuild marts, publish.

    With ``history_seed`` the type-2 history follows the merged dimension.
    Returns one row: the batch date, the mart's latest pricing date and its
    total price.
    """
    if expected_columns is not None:
        run_staging_checks(spark, staging, expected_columns)
    d = batch_date or M.latest_batch_date(staging)
    batch = M.batch_rows(staging, d)

    merge_dimension(wh, dim_seed, batch)
    if history_seed is not None:
        snapshot_dimension(wh, history_seed, as_of)
    wh.seed(wh.prices, prices_seed.select(*M.PRICE_COLUMNS))
    wh.seed(wh.specials, specials_seed.select(*M.SPECIAL_COLUMNS))

    wh.prices.replace_partitions([d], M.fct_prices(batch, size_mode))
    wh.specials.replace_partitions([d], M.fct_specials(batch))

    return rebuild_and_publish(spark, wh, metrics_seed, as_of).select(
        F.lit(d).cast("date").alias("batch_date"), "latest_pricing_date", "total_price_aud")


def merge_dimension(wh: Warehouse, dim_seed: DataFrame, batch: DataFrame) -> None:
    wh.seed(wh.dim, dim_seed.select(*M.DIM_COLUMNS))
    wh.dim.write(replace_by_key(wh.dim.read(), M.dim_products(batch), "description"))


def snapshot_dimension(wh: Warehouse, history_seed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bring the type-2 history up to the stored dimension; products that left it are closed at ``as_of``."""
    wh.seed(wh.history, history_seed.select(*HISTORY_COLUMNS))
    wh.history.write(snapshot(wh.history.read(), wh.dim.read(), as_of))
    return wh.history.read()


def rebuild_and_publish(spark: SparkSession, wh: Warehouse, metrics_seed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild both marts over all dates from the stored tables and publish the total."""
    dim = wh.dim.read()
    wh.mart_pricing.write(M.mart_pricing(dim, wh.prices.read(), counted=True))
    wh.mart_specials.write(M.mart_specials(dim, wh.specials.read(), counted=True))
    publish_latest_total(spark, wh.mart_pricing.counted(), wh, metrics_seed, as_of)
    return M.latest_total_price(wh.mart_pricing.counted())


def _violations_or_raise(docs: DataFrame, contract: list, keep: list[str], wh: Warehouse) -> None:
    """Write all values that cannot load to the violations table, and stop if there are any."""
    declared = [(r["column_path"], r["declared_type"]) for r in contract if r["declared_type"]]
    N.declared_type_violations(docs, declared, keep).write.mode("overwrite").parquet(wh.violations)
    n = docs.sparkSession.read.parquet(wh.violations).count()
    if n:
        raise C.SchemaGateError(f"{n} values cannot load into declared types; they are listed in {wh.violations}")


def ingest_pages(spark: SparkSession, pages: DataFrame, expected_columns: DataFrame,
                 wh: Warehouse, batch_dates: list, fail_on_new: bool = False,
                 raise_on_failure: bool = True) -> tuple[DataFrame, list]:
    """Captured pages of some batch dates to typed staging rows.

    Every captured page counts, whatever the crawl's present targets. The
    pagination cutoff keeps the pages before the first empty one. Fragments
    are extracted once and written; rejected ones replace those of the same dates
    in the rejects table, valid ones land in an emptied landing area. A batch date that fails
    the drift gate, holds values of the wrong declared type or has no valid
    document at all, as after a crawl of error pages, is not staged:
    with ``raise_on_failure`` the run stops before any staging write,
    otherwise the date is returned in the failed list.
    """
    fragments = f"{wh.root}/fragments"
    X.kept_fragments(pages, batch_dates).write.mode("overwrite").parquet(fragments)
    parsed = spark.read.parquet(fragments)
    rejected = parsed.where(~F.col("valid")).select("capture_id", "fragment_no", "date_extracted", "fragment")
    wh.rejects.replace_partitions(batch_dates, rejected)  # a date run again may have no rejects left

    landed = X.landed(parsed.where(F.col("valid")))
    landed.limit(0).write.mode("overwrite").parquet(wh.landing)
    landed.write.mode("append").parquet(wh.landing)
    docs = spark.read.parquet(wh.landing).withColumn("batch_date", F.col("date_extracted")) \
        .withColumn("line_id", F.col("doc_id"))

    contract = contract_rows(expected_columns)
    failed = set(_failed_batches(C.path_census(docs), contract, fail_on_new, batch_dates))
    declared = [(r["column_path"], r["declared_type"]) for r in contract if r["declared_type"]]
    bad = N.declared_type_violations(docs, declared, ["batch_date"]).select("batch_date").distinct().collect()
    failed |= {r[0] for r in bad}
    if failed and raise_on_failure:
        raise C.SchemaGateError(f"batch(es) {sorted(map(str, failed))} have no documents or failed the drift gate or declared types")
    overrides = {"_id": F.col("doc_id"), "date_extracted": F.col("date_extracted").cast("string")}
    ok = docs.where(~F.col("batch_date").isin([F.lit(d) for d in failed])) if failed else docs
    flat = N.flatten_documents(ok, [r["column_path"] for r in contract], overrides=overrides)
    return N.cast_declared_types(flat, contract), sorted(failed)


def _failed_batches(census: DataFrame, contract: list, fail_on_new: bool, requested: list) -> list:
    """The requested batch dates that may not load; one without any document is among them."""
    gate = C.schema_gate(census, contract, fail_on_new).collect()
    for r in gate:
        log.info("batch %s: %s contract paths missing, %s new ones", r["batch_date"], r["n_missing"], r["n_new"])
    passed = {r["batch_date"] for r in gate if r["passed"]}
    return [d for d in requested if d not in passed]


def ingest_listing_pages(spark: SparkSession, pages: DataFrame,
                         expected_columns: DataFrame, wh: Warehouse, batch_date=None,
                         fail_on_new: bool = False) -> DataFrame:
    """One batch date of captured pages to typed staging rows, gated before the write."""
    d = batch_date or pages.agg(F.max("date_extracted")).first()[0]
    staging, _ = ingest_pages(spark, pages, expected_columns, wh, [d], fail_on_new)
    wh.staging.write(staging)
    return wh.staging.read()


def load_export_batch(spark: SparkSession, exports: DataFrame, expected_columns: DataFrame,
                      wh: Warehouse, batch_date=None, fail_on_new: bool = False) -> DataFrame:
    """One batch of exported documents to typed staging rows, gated before the write.

    Valid documents are parsed once and landed (VARIANT column in Parquet);
    the census, the type check and the flattening all read the landed copy.
    Rows carry the batch's date; a document without an id gets a stable one.
    """
    d = batch_date or exports.agg(F.max("batch_date")).first()[0]
    landed = E.valid_documents(exports.where(F.col("batch_date") == F.lit(d))).select("line_id", "batch_date", "doc_id", "document")
    landed.limit(0).write.mode("overwrite").parquet(wh.landing)
    landed.write.mode("append").parquet(wh.landing)
    docs = spark.read.parquet(wh.landing)
    contract = contract_rows(expected_columns)
    if _failed_batches(C.path_census(docs), contract, fail_on_new, [d]):
        raise C.SchemaGateError(f"batch {d} has no valid document or fails the drift gate; nothing was loaded")
    _violations_or_raise(docs, contract, ["line_id", "batch_date"], wh)
    wh.staging.write(exported_staging(docs, contract))
    return wh.staging.read()


def exported_staging(docs: DataFrame, contract: list) -> DataFrame:
    """Typed staging rows of parsed exported documents, dated by their batch; missing ids get a stable one."""
    flat = N.flatten_documents(docs, [r["column_path"] for r in contract],
                               overrides={"_id": F.coalesce("doc_id", X.document_id(F.col("batch_date"), F.col("line_id"), F.lit(0))),
                                          "date_extracted": F.col("batch_date").cast("string")})
    return N.cast_declared_types(flat, contract)


def weekly_refresh(spark: SparkSession, *, pages: DataFrame,
                   expected_columns: DataFrame, wh: Warehouse, dim_seed: DataFrame,
                   prices_seed: DataFrame, specials_seed: DataFrame, metrics_seed: DataFrame,
                   batch_date=None, as_of=DEFAULT_AS_OF, history_seed: DataFrame | None = None) -> DataFrame:
    """Captured pages of one batch date through staging, models, marts and the metric.

    With ``history_seed`` the run also updates the type-2 product history.
    """
    d = batch_date or pages.agg(F.max("date_extracted")).first()[0]
    staging = ingest_listing_pages(spark, pages, expected_columns, wh, d)
    result = refresh_models(spark, staging, wh, dim_seed=dim_seed, prices_seed=prices_seed,
                            specials_seed=specials_seed, metrics_seed=metrics_seed,
                            expected_columns=expected_columns, batch_date=d, as_of=as_of, history_seed=history_seed)
    n_rows = staging.count()
    return result.select("batch_date", F.lit(n_rows).cast("bigint").alias("n_staging_rows"),
                         "latest_pricing_date", "total_price_aud")


# Reference SQL (DuckDB dialect, tables as views under their names).

_MART_TOTAL_SQL = """
  l AS (SELECT MAX(pricing_date) AS m FROM mart),
  t AS (SELECT l.m AS latest_pricing_date,
               CAST((SELECT SUM(price_aud) FROM mart WHERE pricing_date = l.m) AS DECIMAL(28,4)) AS total
        FROM l)
"""

PUBLISH_LATEST_TOTAL_SQL = f"""
WITH mart AS (SELECT f.pricing_date, f.price_aud FROM dim_current d LEFT JOIN price_facts f
              ON d.product_id = f.product_id),
{_MART_TOTAL_SQL}
SELECT metric, value, updated_at FROM metric_values
WHERE metric <> 'current_weekly_price_all_items' OR (SELECT total FROM t) IS NULL
UNION ALL
SELECT 'current_weekly_price_all_items', CAST(total AS DECIMAL(18,4)), TIMESTAMP '2025-01-01 00:00:00'
FROM t WHERE total IS NOT NULL
"""

REFRESH_MODELS_SQL = f"""
WITH bd AS (SELECT MAX(date_extracted) AS d FROM staging_rows),
     b AS (SELECT * FROM staging_rows WHERE date_extracted = (SELECT d FROM bd)),
     dim AS (SELECT product_id FROM dim_current
             WHERE description IS NULL OR description NOT IN (SELECT description FROM b WHERE description IS NOT NULL)
             UNION ALL SELECT id FROM b),
     facts AS (SELECT product_id, pricing_date, price_aud FROM price_facts
               WHERE pricing_date IS DISTINCT FROM (SELECT d FROM bd)
               UNION ALL SELECT id, date_extracted, pricing_now FROM b),
     mart AS (SELECT f.pricing_date, f.price_aud FROM dim LEFT JOIN facts f ON dim.product_id = f.product_id),
{_MART_TOTAL_SQL}
SELECT (SELECT d FROM bd) AS batch_date, latest_pricing_date, total AS total_price_aud FROM t
"""
