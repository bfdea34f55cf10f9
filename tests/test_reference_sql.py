"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from pricemart.functions import scalars as SC
from pricemart.operators import analytics as A
from pricemart.operators import contracts as C
from pricemart.operators import crawls as CR
from pricemart.operators import extract as X
from pricemart.operators import graph as G
from pricemart.operators import incremental as I
from pricemart.operators import models as M
from pricemart.plans import jobs
from pricemart.plans import refresh as R
from pricemart.sources import exports as E
from pricemart.sources import pages as P
from tests.conftest import assert_same_bag, data_dir, duck, rows_of_spark, rows_of_sql

CASES = {
    "crawl_run_report": (jobs.crawl_run_report, CR.CRAWL_RUN_REPORT_SQL),
    "weekly_basket_totals": (jobs.weekly_basket_totals, M.WEEKLY_BASKET_TOTALS_SQL),
    "latest_total_price": (jobs.latest_total_price, M.LATEST_TOTAL_PRICE_SQL),
    "mart_pricing": (jobs.mart_pricing, M.MART_PRICING_SQL),
    "mart_pricing_by_product_id": (jobs.mart_pricing_by_product_id, M.MART_PRICING_BY_PRODUCT_ID_SQL),
    "latest_total_by_product_id": (jobs.latest_total_by_product_id, M.LATEST_TOTAL_BY_PRODUCT_ID_SQL),
    "dim_products": (jobs.dim_products, M.DIM_PRODUCTS_SQL),
    "fct_prices": (jobs.fct_prices, M.FCT_PRICES_SQL),
    "fct_specials": (jobs.fct_specials, M.FCT_SPECIALS_SQL),
    "mart_specials": (jobs.mart_specials, M.MART_SPECIALS_SQL),
    "csv_mart_extract": (jobs.csv_mart_extract, M.MART_PRICING_SQL),
    "latest_price_per_product": (jobs.latest_price_per_product, A.LATEST_PRICE_PER_PRODUCT_SQL),
    "price_change_events": (jobs.price_change_events, A.PRICE_CHANGE_EVENTS_SQL),
    "category_weekly_price_stats": (jobs.category_weekly_price_stats, A.CATEGORY_WEEKLY_PRICE_STATS_SQL),
    "specials_share_by_category": (jobs.specials_share_by_category, A.SPECIALS_SHARE_BY_CATEGORY_SQL),
    "promotion_runs": (jobs.promotion_runs, A.PROMOTION_RUNS_SQL),
    "multibuy_offer_gap": (jobs.multibuy_offer_gap, A.MULTIBUY_OFFER_GAP_SQL),
    "product_presence_gaps": (jobs.product_presence_gaps, A.PRODUCT_PRESENCE_GAPS_SQL),
    "description_changes": (jobs.description_changes, A.DESCRIPTION_CHANGES_SQL),
    "orphan_price_facts": (jobs.orphan_price_facts, A.ORPHAN_PRICE_FACTS_SQL),
    "staging_duplicates": (jobs.staging_duplicates, A.STAGING_DUPLICATES_SQL),
    "top_price_increases": (jobs.top_price_increases, A.TOP_PRICE_INCREASES_SQL),
    "price_volatility": (jobs.price_volatility, A.PRICE_VOLATILITY_SQL),
    "cheapest_unit_price_by_subcategory": (jobs.cheapest_unit_price_by_subcategory,
                                           A.CHEAPEST_UNIT_PRICE_BY_SUBCATEGORY_SQL),
    "new_products_per_batch": (jobs.new_products_per_batch, A.NEW_PRODUCTS_PER_BATCH_SQL),
    "stale_dimension_products": (jobs.stale_dimension_products, A.STALE_DIMENSION_PRODUCTS_SQL),
    "sponsored_tile_exposure": (jobs.sponsored_tile_exposure, A.SPONSORED_TILE_EXPOSURE_SQL),
    "comparable_text_mismatch": (jobs.comparable_text_mismatch, A.COMPARABLE_TEXT_MISMATCH_SQL),
    "chained_price_index": (jobs.chained_price_index, A.CHAINED_PRICE_INDEX_SQL),
    "standard_unit_prices": (jobs.standard_unit_prices, A.STANDARD_UNIT_PRICES_SQL),
    "size_parse_modes": (jobs.size_parse_modes, SC.SIZE_PARSE_MODES_SQL),
    "page_manifest": (jobs.page_manifest, P.PAGE_MANIFEST_SQL),
    "late_captures": (jobs.late_captures, P.LATE_CAPTURES_SQL),
    "choose_page_capture": (jobs.choose_page_capture, X.CHOOSE_PAGE_CAPTURE_SQL),
    "extract_fragments": (jobs.extract_fragments, X.EXTRACT_FRAGMENTS_SQL),
    "pagination_cutoff": (jobs.pagination_cutoff, X.PAGINATION_CUTOFF_SQL),
    "parse_fragments": (jobs.parse_fragments, X.PARSE_FRAGMENTS_SQL),
    "page_yield_report": (jobs.page_yield_report, X.PAGE_YIELD_REPORT_SQL),
    "export_document_scan": (jobs.export_document_scan, E.EXPORT_DOCUMENT_SCAN_SQL),
    "export_duplicate_documents": (jobs.export_duplicate_documents, E.EXPORT_DUPLICATE_DOCUMENTS_SQL),
    "path_census": (jobs.path_census, C.PATH_CENSUS_SQL),
    "drift_missing_columns": (jobs.drift_missing_columns, C.DRIFT_MISSING_COLUMNS_SQL),
    "drift_new_columns": (jobs.drift_new_columns, C.DRIFT_NEW_COLUMNS_SQL),
    "schema_gate": (jobs.schema_gate, C.SCHEMA_GATE_SQL),
    "expect_columns_exist": (jobs.expect_columns_exist, C.EXPECT_COLUMNS_EXIST_SQL),
    "expect_column_types": (jobs.expect_column_types, C.EXPECT_COLUMN_TYPES_SQL),
    "replay_batches": (jobs.replay_batches, I.REPLAY_BATCHES_SQL),
    "dim_merge_by_description": (jobs.dim_merge_by_description, I.DIM_MERGE_BY_DESCRIPTION_SQL),
    "price_facts_replace_by_date": (jobs.price_facts_replace_by_date, I.PRICE_FACTS_REPLACE_BY_DATE_SQL),
    "scd2_hard_deletes": (jobs.scd2_hard_deletes, I.SCD2_HARD_DELETES_SQL),
    "publish_latest_total": (jobs.publish_latest_total, R.PUBLISH_LATEST_TOTAL_SQL),
    "refresh_models": (jobs.refresh_models, R.REFRESH_MODELS_SQL),
    "product_identity_groups": (jobs.product_identity_groups, G.PRODUCT_IDENTITY_GROUPS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    assert_same_bag(rows_of_spark(job(spark, path)), rows_of_sql(duck(path), sql))
