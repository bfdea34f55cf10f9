"""Named jobs: each takes a session and a data folder and returns a DataFrame.

The folder holds the input tables as ``<table>.parquet``. Jobs that write
(sinks, merges, refreshes) write under a fresh run folder inside the
session's shared work folder and return what they read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions.scalars import size_quantity, size_unit, size_unit_decimal
from pricemart.operators import analytics as A
from pricemart.operators import approx as AP
from pricemart.operators import contracts as C
from pricemart.operators import crawls as CR
from pricemart.operators import extract as X
from pricemart.operators import graph as G
from pricemart.operators import incremental as I
from pricemart.operators import learn as L
from pricemart.operators import models as M
from pricemart.operators import normalize as N
from pricemart.operators import products as PR
from pricemart.operators import recover as RC
from pricemart.operators import typos as T
from pricemart.plans import refresh as R
from pricemart.plans.backfill import backfill_exports
from pricemart.plans.marts import update_pricing_mart
from pricemart.plans.recrawl import reload_dates
from pricemart.plans.summaries import price_figures, store_summaries
from pricemart.plans.warehouse import Warehouse
from pricemart.schema import contract_rows
from pricemart.sources import exports as E
from pricemart.sources import pages as P
from pricemart.sources.csv_extract import read_csv_extract, write_csv_extract
from pricemart.sources.store import PartitionedTable, rebalanced, run_folder, written
from pricemart.sources.tables import Tables, run_sql
from pricemart import streaming as S

DEFAULT_AS_OF = _dt.datetime(2025, 1, 1)


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _mart(t: Tables) -> DataFrame:
    return M.mart_pricing(t.dim_current, t.price_facts)


# --- models -----------------------------------------------------------------

def dim_products(spark, folder, batch_date=None):
    """Dimension rows of the latest staging batch: identity and category fields renamed, repeats kept."""
    st = _t(spark, folder).staging_rows
    d = batch_date or M.latest_batch_date(st)
    return M.dim_products(M.batch_rows(st, d))


def fct_prices(spark, folder):
    """One price fact per staging row with surrogate key, guarded size quantity and size unit."""
    return M.fct_prices(_t(spark, folder).staging_rows)


def fct_specials(spark, folder):
    """One promotion fact per staging row that carries a promotion type."""
    return M.fct_specials(_t(spark, folder).staging_rows)


def mart_pricing(spark, folder):
    """Pricing mart, written partitioned by date (null date included) and read back."""
    t = _t(spark, folder)
    return written(_mart(t), run_folder(spark, "mart_pricing"), "pricing_date").select(*M.MART_PRICING_COLUMNS)


def mart_specials(spark, folder):
    """Specials mart, written partitioned by date and read back: every special with names where known."""
    t = _t(spark, folder)
    mart = M.mart_specials(t.dim_current, M.fct_specials(t.staging_rows))
    return written(mart, run_folder(spark, "mart_specials"), "date_extracted").select(*M.MART_SPECIALS_COLUMNS)


def latest_total_price(spark, folder):
    """Price of one of everything in the pricing mart on its latest date (one row)."""
    t = _t(spark, folder)
    return M.latest_total_price(_mart(t), M.latest_mart_date(t.dim_current, t.price_facts))


def weekly_basket_totals(spark, folder):
    """Mart rows, priced rows and total price for every pricing date."""
    return M.weekly_totals(_mart(_t(spark, folder)))


def mart_pricing_by_product_id(spark, folder):
    """Pricing mart with the dimension cut to one row per product id."""
    t = _t(spark, folder)
    return M.mart_pricing(M.cut_dimension_by_id(t.dim_current), t.price_facts, keep_product_id=True)


def latest_total_by_product_id(spark, folder):
    """Latest-date total over the dimension cut to one row per product id, so changed descriptions count once."""
    t = _t(spark, folder)
    mart = mart_pricing_by_product_id(spark, folder)
    latest = M.latest_mart_date(t.dim_current, t.price_facts)
    on_latest = mart.where(F.col("pricing_date") == latest)
    return on_latest.agg(
        F.sum("price_aud").alias("total"),
        F.count_distinct(F.when(F.col("price_aud").isNotNull(), F.col("product_id"))).alias("n")
    ).select(latest.cast("date").alias("latest_pricing_date"),
             F.col("total").cast("decimal(28,4)").alias("total_price_aud"),
             F.col("n").cast("bigint").alias("n_products"))


def orphan_price_facts(spark, folder):
    """Price facts without a dimension row, which the pricing mart drops, per pricing date."""
    t = _t(spark, folder)
    return A.orphan_price_facts(t.dim_current, t.price_facts)


def size_parse_modes(spark, folder):
    """Every distinct size text under the three quantity rules and both unit rules."""
    st = _t(spark, folder).staging_rows
    sizes = st.where(F.col("size").isNotNull()).groupBy("size").agg(F.count(F.lit(1)).alias("n_rows"))
    return sizes.select(
        "size",
        size_quantity("size", "guarded").alias("quantity_guarded"),
        size_quantity("size", "digits").alias("quantity_digits"),
        size_quantity("size", "decimal").alias("quantity_decimal"),
        size_unit("size").alias("size_unit"),
        size_unit_decimal("size").alias("size_unit_decimal"),
        "n_rows")


def csv_mart_extract(spark, folder):
    """Pricing mart written as a CSV extract and read back with the mart's schema."""
    mart = _mart(_t(spark, folder))
    path = run_folder(spark, "csv_mart_extract") + "/extract"
    write_csv_extract(mart, path)
    return read_csv_extract(spark, path, mart.schema)


# --- staging history analytics -----------------------------------------------

def latest_price_per_product(spark, folder):
    """Each product's shelf price on its latest priced batch date."""
    return A.latest_price_per_product(_t(spark, folder).staging_rows)


def price_change_events(spark, folder):
    """Changes of a product's day price between consecutive priced batch dates."""
    return A.price_change_events(_t(spark, folder).staging_rows)


def category_weekly_price_stats(spark, folder):
    """Shelf price count, range and mean per batch date and category."""
    return A.category_weekly_price_stats(_t(spark, folder).staging_rows)


def specials_share_by_category(spark, folder):
    """Share of sightings on promotion per batch date and category, by promotion type."""
    return A.specials_share_by_category(_t(spark, folder).staging_rows)


def promotion_runs(spark, folder):
    """Runs of consecutive batch dates on which a product is promoted."""
    return A.promotion_runs(_t(spark, folder).staging_rows)


def multibuy_offer_gap(spark, folder):
    """Saving of a multi-buy offer against the shelf price, per promoted sighting."""
    return A.multibuy_offer_gap(_t(spark, folder).staging_rows)


def product_presence_gaps(spark, folder):
    """Batch dates a product missed between its first and last sightings."""
    return A.product_presence_gaps(_t(spark, folder).staging_rows)


def description_changes(spark, folder):
    """Changes of a product's description between consecutive sighting dates."""
    return A.description_changes(_t(spark, folder).staging_rows)


def staging_duplicates(spark, folder):
    """Document ids stored more than once in staging, with their distinct row counts."""
    return A.staging_duplicates(_t(spark, folder).staging_rows)


def top_price_increases(spark, folder):
    """The ten largest shelf-price rises between the two latest batch dates."""
    return A.top_price_increases(_t(spark, folder).staging_rows)


def standard_unit_prices(spark, folder):
    """Retailer unit prices restated per kilogram, litre or each, so products compare."""
    return A.standard_unit_prices(_t(spark, folder).staging_rows)


def price_volatility(spark, folder):
    """Spread of each product's weekly day prices over all batches."""
    return A.price_volatility(_t(spark, folder).staging_rows)


def unit_price_outliers(spark, folder):
    """Sightings whose retailer unit price is off by about ten."""
    return A.unit_price_outliers(_t(spark, folder).staging_rows)


def was_price_check(spark, folder):
    """Claimed earlier prices of promotions against the prices really asked."""
    return A.was_price_check(_t(spark, folder).staging_rows)


def mart_pricing_as_known(spark, folder):
    """Prices with the names and categories valid on their dates."""
    t = _t(spark, folder)
    return A.mart_pricing_as_known(t.price_facts, t.product_history)


def pack_size_changes(spark, folder):
    """Products whose pack size changed, with the effect on the price per amount."""
    return PR.pack_size_changes(_t(spark, folder).staging_rows)


def expect_stable_product_ids(spark, folder, stop_on_failure: bool = False):
    """Whether each product id stayed with one subcategory; can stop the run when one did not."""
    checked = PR.stable_product_ids(_t(spark, folder).staging_rows)
    if stop_on_failure and (n := checked.where("NOT ok").count()):
        raise ValueError(f"{n} product ids were passed to another product")
    return checked


def dated_specials_check(spark, folder):
    """Length of each special with a stated end date, and whether its price held; mean lengths are stored by type."""
    root = run_folder(spark, "dated_specials_check")
    PR.dated_specials(_t(spark, folder).staging_rows).write.parquet(f"{root}/specials")
    specials = spark.read.parquet(f"{root}/specials")
    specials.groupBy("special_type").agg(F.avg("length_days").alias("mean_length_days")).write.parquet(f"{root}/mean_lengths")
    return specials.select("product_id", "special_type", "end_date", "start_date", "length_days", "start_price", "highest_price", "price_held")


def mart_sql_report(spark, folder, sql: str = M.SEASONAL_PRICES_SQL):
    """Any SQL over the pricing mart, named mart_pricing_over_time; by default, the months in which produce is cheap."""
    _mart(_t(spark, folder)).createOrReplaceTempView("mart_pricing_over_time")
    return run_sql(spark, sql, run_folder(spark, "mart_sql_report"))


def cheapest_unit_price_by_subcategory(spark, folder):
    """Lowest retailer unit price per subcategory and unit on the latest batch date."""
    return A.cheapest_unit_price_by_subcategory(_t(spark, folder).staging_rows)


def new_products_per_batch(spark, folder):
    """Products first seen in each batch, and products seen that batch."""
    return A.new_products_per_batch(_t(spark, folder).staging_rows)


def stale_dimension_products(spark, folder):
    """Dimension products absent from the latest staging batch."""
    t = _t(spark, folder)
    return A.stale_dimension_products(t.dim_current, t.staging_rows)


def sponsored_tile_exposure(spark, folder):
    """Featured sightings per batch date and product, and their share of the batch."""
    return A.sponsored_tile_exposure(_t(spark, folder).staging_rows)


def comparable_text_mismatch(spark, folder):
    """Staging rows whose displayed comparable-price text disagrees with the stored unit price."""
    return A.comparable_text_mismatch(_t(spark, folder).staging_rows)


def chained_price_index(spark, folder):
    """Chained weekly shelf-price index over products priced in consecutive batches."""
    return A.chained_price_index(_t(spark, folder).staging_rows)


def product_identity_groups(spark, folder):
    """Product ids connected through shared descriptions (connected components)."""
    return G.product_identity_groups(_t(spark, folder).staging_rows)


def approx_distinct_products_per_batch(spark, folder):
    """Approximate distinct products per batch date (HyperLogLog++)."""
    return AP.approx_distinct_products_per_batch(_t(spark, folder).staging_rows)


def approx_price_quantiles_by_category(spark, folder):
    """Approximate median and 90th percentile shelf price per category."""
    return AP.approx_price_quantiles_by_category(_t(spark, folder).staging_rows)


def approx_top_descriptions(spark, folder):
    """The twenty most frequent descriptions across all sightings."""
    return AP.approx_top_descriptions(_t(spark, folder).staging_rows)


def next_week_special_model(spark, folder):
    """Score of each product being promoted in the next batch, from promotion history."""
    return L.next_week_special_scores(_t(spark, folder).staging_rows)


def price_forecast(spark, folder):
    """Next-batch shelf price per product from a recent least-squares trend."""
    return L.price_forecast(_t(spark, folder).staging_rows)


def category_from_text_model(spark, folder):
    """Category predicted from name and description for every sighting."""
    return L.category_from_text(_t(spark, folder).staging_rows)


# --- pages and documents -------------------------------------------------------

def page_manifest(spark, folder):
    """Page URLs a crawl should cover: pages 1 to each listing's cap."""
    return P.page_manifest(_t(spark, folder).listings)


def choose_page_capture(spark, folder):
    """The capture ingestion uses for each listing page and batch date."""
    return X.choose_page_capture(_t(spark, folder).listing_pages).select(
        "listing_id", "date_extracted", "page_no", "capture_id", "usable", "n_captures")


def extract_fragments(spark, folder):
    """Every product JSON fragment in each captured page body, in page order."""
    return X.extract_fragments(_t(spark, folder).listing_pages)


def pagination_cutoff(spark, folder):
    """Pages kept per listing and batch date: those before the first page without fragments."""
    pages = _t(spark, folder).listing_pages
    return X.pagination_cutoff(X.choose_page_capture(pages)).select(
        "listing_id", "date_extracted", "page_no", "capture_id", "n_fragments")


def parse_fragments(spark, folder):
    """Fragments as valid documents and rejects, stored apart in one pass."""
    parsed = X.parse_fragments(X.extract_fragments(_t(spark, folder).listing_pages))
    path = run_folder(spark, "parse_fragments")
    split = parsed.select("capture_id", "fragment_no", "product_id", "document",
                          F.when(~F.col("valid"), F.col("fragment")).alias("rejected"), "valid")
    split.write.partitionBy("valid").parquet(path)
    return spark.read.schema(split.schema).parquet(path).select("capture_id", "fragment_no", "valid", "product_id")


def land_documents(spark, folder, batch_date=None):
    """Valid documents of the kept pages of one batch date, landed in an emptied area."""
    pages = _t(spark, folder).listing_pages
    d = batch_date or pages.agg(F.max("date_extracted")).first()[0]
    landing = run_folder(spark, "land_documents") + "/landing"
    landed = X.land_documents(pages, d)
    landed.limit(0).write.mode("overwrite").parquet(landing)
    landed.write.mode("append").parquet(landing)
    return spark.read.parquet(landing).select("capture_id", "fragment_no", "product_id", "date_extracted", "doc_id")


def page_yield_report(spark, folder):
    """Captures, pages, kept pages, fragments and valid documents per listing and batch date."""
    return X.page_yield(_t(spark, folder).listing_pages)


def listing_coverage(spark, folder):
    """Manifest pages never captured, per listing and batch date; lost pages are stored for another crawl."""
    t = _t(spark, folder)
    root = run_folder(spark, "listing_coverage")
    X.manifest_coverage(t.listings, t.listing_pages).write.parquet(f"{root}/pages")
    coverage = spark.read.parquet(f"{root}/pages")
    coverage.where("lost").select("listing_id", "date_extracted", "page_no", "url").write.parquet(f"{root}/lost_pages")
    return X.listing_coverage(coverage)


def reject_reasons(spark, folder):
    """Why extracted fragments were rejected, counted per listing and batch date."""
    return X.reject_reasons(_t(spark, folder).listing_pages)


def recover_lost_products(spark, folder, landing: str | None = None):
    """Products that pages hold but ingestion loses, landed unless ``landing`` already has them."""
    root = run_folder(spark, "recover_lost_products")
    RC.lost_products(_t(spark, folder).listing_pages).write.parquet(f"{root}/lost")
    lost = spark.read.parquet(f"{root}/lost")
    RC.land_new(lost, landing or f"{root}/landing")
    return lost.drop("doc_id", "document")


def crawl_run_report(spark, folder):
    """What each crawl run fetched and lost, its retries, and waits between requests that were too short."""
    t = _t(spark, folder)
    return CR.crawl_run_report(t.crawl_requests, t.listing_pages)


def compare_store_prices(spark, folder):
    """Each product's shelf price compared between stores on every batch date."""
    t = _t(spark, folder)
    return CR.compare_store_prices(t.listings, t.listing_pages)


def description_typos(spark, folder):
    """Descriptions one typing error apart, which count a product twice."""
    return T.description_typos(_t(spark, folder).staging_rows)


def late_captures(spark, folder):
    """Captures that arrived on a day after their batch date."""
    return P.late_captures(_t(spark, folder).listing_pages)


def export_document_scan(spark, folder):
    """Exported lines with validity, unwrapped document id, product id and date text."""
    return E.export_document_scan(_t(spark, folder).doc_exports)


def export_duplicate_documents(spark, folder):
    """Document ids on more than one valid exported line."""
    return E.export_duplicate_documents(_t(spark, folder).doc_exports)


def _valid_exports(t: Tables) -> DataFrame:
    return E.valid_documents(t.doc_exports)


def flatten_documents(spark, folder):
    """Valid exported documents as the dotted contract columns, arrays kept as JSON text."""
    t = _t(spark, folder)
    contract = contract_rows(t.expected_columns)
    return N.flatten_documents(_valid_exports(t), [r["column_path"] for r in contract],
                               keep=["line_id", "batch_date"])


def serialize_nested(spark, folder):
    """The array-valued fields of valid exported documents as JSON text."""
    return N.serialize_nested(_valid_exports(_t(spark, folder)), keep=["line_id"])


def declared_type_violations(spark, folder):
    """Values in exported documents that cannot load into their declared staging types."""
    t = _t(spark, folder)
    declared = [(r["column_path"], r["declared_type"]) for r in contract_rows(t.expected_columns)
                if r["declared_type"]]
    return N.declared_type_violations(_valid_exports(t), declared, ["line_id", "batch_date"])


def _parsed_exports(t: Tables) -> DataFrame:
    """Valid exported documents, parsed once and stored, for jobs that read them more than once."""
    path = run_folder(t.spark, "parsed_exports")
    _valid_exports(t).select("line_id", "batch_date", "document").write.parquet(path)
    return t.spark.read.schema("line_id bigint, batch_date date, document variant").parquet(path)


def path_census(spark, folder):
    """Valid documents holding each dotted JSON path, per export batch."""
    return C.path_census(_parsed_exports(_t(spark, folder))).where("column_path IS NOT NULL")


def drift_missing_columns(spark, folder):
    """Contract paths that no valid document of an export batch holds."""
    t = _t(spark, folder)
    return C.drift_missing_columns(C.path_census(_parsed_exports(t)), contract_rows(t.expected_columns))


def drift_new_columns(spark, folder):
    """Observed document paths that the column contract does not list, per export batch."""
    t = _t(spark, folder)
    return C.drift_new_columns(C.path_census(_parsed_exports(t)), contract_rows(t.expected_columns))


def schema_gate(spark, folder, fail_on_new: bool = False):
    """Whether each export batch may be loaded, from missing and new contract paths."""
    t = _t(spark, folder)
    return C.schema_gate(C.path_census(_parsed_exports(t)), contract_rows(t.expected_columns), fail_on_new)


def expect_columns_exist(spark, folder):
    """Whether staging has every column the contract requires."""
    t = _t(spark, folder)
    return C.expect_columns_exist(spark, t.staging_rows, t.expected_columns)


def expect_column_types(spark, folder):
    """Whether staging columns with a type test have the required type family."""
    t = _t(spark, folder)
    return C.expect_column_types(spark, t.staging_rows, t.expected_columns)


# --- merges, history and refreshes ----------------------------------------------

def dim_merge_by_description(spark, folder, batch_date=None):
    """Dimension merged with one batch by description, written to a fresh folder."""
    t = _t(spark, folder)
    st = t.staging_rows
    d = batch_date or M.latest_batch_date(st)
    merged = I.replace_by_key(t.dim_current.select(*M.DIM_COLUMNS), M.dim_products(M.batch_rows(st, d)), "description")
    return written(merged, run_folder(spark, "dim_merge_by_description"))


def price_facts_replace_by_date(spark, folder, batch_date=None):
    """Price facts with the batch date's partition overwritten by the batch."""
    t = _t(spark, folder)
    st = t.staging_rows
    d = batch_date or M.latest_batch_date(st)
    table = PartitionedTable(spark, run_folder(spark, "price_facts_replace_by_date"), "pricing_date")
    table.write_all(t.price_facts.select(*M.PRICE_COLUMNS))
    table.replace_partitions([d], M.fct_prices(M.batch_rows(st, d)))
    return table.read().select(*M.PRICE_COLUMNS)


def replay_batches(spark, folder):
    """Dimension rebuilt from empty by every batch in date order, written once."""
    dim = I.replay_dimension(M.dim_products(_t(spark, folder).staging_rows))
    return written(dim, run_folder(spark, "replay_batches"))


def snapshot_history(spark, folder, as_of=DEFAULT_AS_OF):
    """Type-2 snapshot of the dimension into the history, written to a fresh folder."""
    t = _t(spark, folder)
    history = I.snapshot(t.product_history.select(*I.HISTORY_COLUMNS), t.dim_current, as_of, hard_deletes=True)
    return written(history, run_folder(spark, "snapshot_history"))


def snapshot_late_batches(spark, folder):
    """Type-2 history with every staged batch that it missed, each in its place."""
    t = _t(spark, folder)
    path = run_folder(spark, "snapshot_late_batches")
    late = I.add_late_batches(t.product_history, M.dim_products(t.staging_rows))
    late.write.parquet(path)
    return spark.read.schema(late.schema).parquet(path)


def update_changed_mart_dates(spark, folder, batch_date=None):
    """Pricing mart brought up to date after a batch by writing only the dates that change; shows what changed."""
    t = _t(spark, folder)
    root = run_folder(spark, "update_changed_mart_dates")
    mart = M.mart_pricing(t.dim_current, t.price_facts, counted=True)
    rebalanced(mart, "pricing_date").write.partitionBy("pricing_date").parquet(f"{root}/mart")
    d = batch_date or M.latest_batch_date(t.staging_rows)
    batch = M.batch_rows(t.staging_rows, d)
    dim = I.replace_by_key(t.dim_current.select(*M.DIM_COLUMNS), M.dim_products(batch), "description")
    prices = I.replace_by_date(t.price_facts.select(*M.PRICE_COLUMNS), M.fct_prices(batch), "pricing_date", d)
    return update_pricing_mart(spark, f"{root}/mart", t.dim_current, dim, prices, d, f"{root}/update")


def scd2_snapshot(spark, folder, as_of=DEFAULT_AS_OF):
    """Type-2 snapshot step without hard deletes: opens and supersedes versions by update date."""
    t = _t(spark, folder)
    return I.snapshot(t.product_history, t.dim_current, as_of, hard_deletes=False)


def scd2_hard_deletes(spark, folder, as_of=DEFAULT_AS_OF):
    """History versions a snapshot closes because their product left the dimension."""
    t = _t(spark, folder)
    return I.hard_deletes(t.product_history, t.dim_current, as_of)


def replay_snapshot_history(spark, folder):
    """Type-2 history rebuilt from empty as if the snapshot ran after every batch."""
    st = _t(spark, folder).staging_rows
    return I.replay_snapshot_history(M.dim_products(st), A.batch_dates(st))


def publish_latest_total(spark, folder, as_of=DEFAULT_AS_OF):
    """Metrics store after upserting the pricing mart's latest-date total."""
    t = _t(spark, folder)
    wh = Warehouse(spark, run_folder(spark, "publish_latest_total"))
    return R.publish_latest_total(spark, _mart(t), wh, t.metric_values, as_of)


def refresh_models(spark, folder, batch_date=None, as_of=DEFAULT_AS_OF):
    """Weekly model run: merge the latest staging batch, rebuild marts, publish the total."""
    t = _t(spark, folder)
    wh = Warehouse(spark, run_folder(spark, "refresh_models"))
    st = t.staging_rows
    d = batch_date or M.latest_batch_date(st)
    specials_seed = M.fct_specials(st.where(F.col("date_extracted") != F.lit(d)))
    return R.refresh_models(spark, st, wh, dim_seed=t.dim_current, prices_seed=t.price_facts,
                            specials_seed=specials_seed, metrics_seed=t.metric_values,
                            expected_columns=t.expected_columns, batch_date=d, as_of=as_of)


def refresh_with_snapshot(spark, folder, batch_date=None, as_of=DEFAULT_AS_OF):
    """Dimension merged with the latest batch, and the type-2 history brought up to it."""
    t = _t(spark, folder)
    wh = Warehouse(spark, run_folder(spark, "refresh_with_snapshot"))
    st = t.staging_rows
    R.merge_dimension(wh, t.dim_current, M.batch_rows(st, batch_date or M.latest_batch_date(st)))
    return R.snapshot_dimension(wh, t.product_history, as_of)


def ingest_listing_pages(spark, folder, batch_date=None):
    """Captured pages of the latest batch date to typed staging rows, gated for drift."""
    t = _t(spark, folder)
    wh = Warehouse(spark, run_folder(spark, "ingest_listing_pages"))
    return R.ingest_listing_pages(spark, t.listing_pages, t.expected_columns, wh, batch_date)


def load_export_batch(spark, folder, batch_date=None):
    """Exported documents of the latest batch to typed staging rows, gated for drift."""
    t = _t(spark, folder)
    wh = Warehouse(spark, run_folder(spark, "load_export_batch"))
    return R.load_export_batch(spark, t.doc_exports, t.expected_columns, wh, batch_date)


def backfill_from_exports(spark, folder, as_of=DEFAULT_AS_OF):
    """Every table rebuilt from the exported documents, with each batch's outcome and the total after it."""
    t = _t(spark, folder)
    return backfill_exports(spark, t.doc_exports, t.expected_columns, run_folder(spark, "backfill_from_exports"), as_of)


def weekly_refresh(spark, folder, batch_date=None, as_of=DEFAULT_AS_OF, with_history: bool = False):
    """Captured pages of a batch date through staging, models, marts and the published total."""
    t = _t(spark, folder)
    wh = Warehouse(spark, run_folder(spark, "weekly_refresh"))
    specials_seed = M.fct_specials(t.staging_rows)
    return R.weekly_refresh(spark, pages=t.listing_pages,
                            expected_columns=t.expected_columns, wh=wh, dim_seed=t.dim_current,
                            prices_seed=t.price_facts, specials_seed=specials_seed,
                            metrics_seed=t.metric_values, batch_date=batch_date, as_of=as_of,
                            history_seed=t.product_history if with_history else None)


def reload_recrawled_dates(spark, folder):
    """Dates crawled a second time, loaded where the second crawl is sound; the others keep their prices."""
    t = _t(spark, folder)
    root = run_folder(spark, "reload_recrawled_dates")
    facts = PartitionedTable(spark, f"{root}/facts", "pricing_date")
    facts.write_all(t.price_facts.select(*M.PRICE_COLUMNS))
    return reload_dates(t.recrawl_pages, t.expected_columns, facts.path, root)


def price_figures_any_range(spark, folder, ranges: DataFrame | None = None):
    """Typical prices and product counts of date ranges, from one stored summary per date.

    Without ``ranges``, each batch date with the twelve weeks before it.
    """
    staging = _t(spark, folder).staging_rows
    path = run_folder(spark, "price_figures_any_range")
    store_summaries(staging, path)
    if ranges is None:
        ranges = (staging.select(F.col("date_extracted").alias("to_date")).where("to_date IS NOT NULL").distinct()
                  .select(F.date_sub("to_date", 84).alias("from_date"), "to_date"))
    return price_figures(spark, path, ranges)


# --- streams ---------------------------------------------------------------------

def stream_fragments(spark, folder):
    """Fragments of captures as they arrive, appended exactly once to a sink."""
    return S.stream_fragments(spark, _t(spark, folder).path("listing_pages"),
                              run_folder(spark, "stream_fragments"))


def stream_latest_price(spark, folder):
    """Each product's latest shelf price, kept current as staging rows arrive."""
    return S.stream_latest_price(spark, _t(spark, folder).path("staging_rows"),
                                 run_folder(spark, "stream_latest_price"))


def stream_drift_monitor(spark, folder):
    """The schema gate per export batch, kept current as exported lines arrive."""
    t = _t(spark, folder)
    return S.stream_drift_monitor(spark, t.path("doc_exports"), run_folder(spark, "stream_drift_monitor"),
                                  t.expected_columns)


def stream_capture_counts(spark, folder):
    """Running capture and error counts per listing and batch date from the capture stream."""
    return S.stream_capture_counts(spark, _t(spark, folder).path("listing_pages"),
                                   run_folder(spark, "stream_capture_counts"))


def incremental_refresh(spark, folder):
    """Refresh of only the batch dates touched by newly arrived captures, restartable."""
    t = _t(spark, folder)
    return S.incremental_refresh(spark, t, run_folder(spark, "incremental_refresh"))
