"""Every job with a reference statement gives the same rows as that statement, at sf0.01."""

import os

import pytest

from shelfwise.functions import calendar, keys, season
from shelfwise.operators import candidates, demand_transfer, elasticity, history, refresh, scoring, shelf_prices, similarity
from shelfwise.plans import jobs
from shelfwise.sources import prices
from shelfwise.plans import entrypoints as q
from tests.oracle_compare import assert_same_bag, connect

CASES = {
    "top_members": candidates.TOP_MEMBERS_SQL,
    "nearest_members": candidates.NEAREST_MEMBERS_SQL,
    "lookalike_pool": candidates.LOOKALIKE_POOL_SQL,
    "lookalike_purchases": candidates.LOOKALIKE_PURCHASES_SQL,
    "store_purchases": candidates.STORE_PURCHASES_SQL,
    "assortment_gaps": candidates.ASSORTMENT_GAPS_SQL,
    "product_inventory": candidates.PRODUCT_INVENTORY_SQL,
    "product_receipts": candidates.PRODUCT_RECEIPTS_SQL,
    "never_stocked": candidates.NEVER_STOCKED_SQL,
    "regular_sales": candidates.REGULAR_SALES_SQL,
    "peer_candidate_sales": candidates.PEER_CANDIDATE_SALES_SQL,
    "peer_maxima": candidates.PEER_MAXIMA_SQL,
    "division_units": candidates.DIVISION_UNITS_SQL,
    "new_candidates": candidates.NEW_CANDIDATES_SQL,
    "latest_on_hand": candidates.LATEST_ON_HAND_SQL,
    "existing_products": candidates.EXISTING_PRODUCTS_SQL,
    "store_products": candidates.STORE_PRODUCTS_SQL,
    "profit_potential_top10": candidates.PROFIT_POTENTIAL_TOP10_SQL,
    "scope_divisions": history.SCOPE_DIVISIONS_SQL,
    "scope_hierarchy": history.SCOPE_HIERARCHY_SQL,
    "sku_hierarchy": history.SKU_HIERARCHY_SQL,
    "weekly_receipts": history.WEEKLY_RECEIPTS_SQL,
    "inventory_positions": history.INVENTORY_POSITIONS_SQL,
    "weekly_sku_sales": history.WEEKLY_SKU_SALES_SQL,
    "sku_week_panel": history.SKU_WEEK_PANEL_SQL,
    "offered_products": history.OFFERED_PRODUCTS_SQL,
    "weekly_assortment_product": history.WEEKLY_ASSORTMENT_PRODUCT_SQL,
    "weekly_assortment_class": history.WEEKLY_ASSORTMENT_CLASS_SQL,
    "weekly_assortment_line": history.WEEKLY_ASSORTMENT_LINE_SQL,
    "weekly_assortment_ima": history.WEEKLY_ASSORTMENT_IMA_SQL,
    "assortment_ids_product": history.ASSORTMENT_IDS_PRODUCT_SQL,
    "assortment_ids_class": history.ASSORTMENT_IDS_CLASS_SQL,
    "assortment_ids_line": history.ASSORTMENT_IDS_LINE_SQL,
    "assortment_ids_ima": history.ASSORTMENT_IDS_IMA_SQL,
    "label_assortments": history.LABEL_ASSORTMENTS_SQL,
    "member_week_sales": history.MEMBER_WEEK_SALES_SQL,
    "product_taxonomy": history.PRODUCT_TAXONOMY_SQL,
    "choice_dataset": history.CHOICE_DATASET_SQL,
    "member_store_units": refresh.MEMBER_STORE_UNITS_SQL,
    "store_similarity": refresh.STORE_SIMILARITY_SQL,
    "member_similarity": similarity.MEMBER_SIMILARITY_SQL,
    "price_in_force": shelf_prices.PRICE_IN_FORCE_SQL,
    "demand_transfer": demand_transfer.DEMAND_TRANSFER_SQL,
    "peer_demand_accuracy": refresh.PEER_DEMAND_ACCURACY_SQL,
    "choice_shares": history.CHOICE_SHARES_SQL,
    "calendar_week": calendar.CALENDAR_WEEK_SQL,
    "fiscal_week": calendar.FISCAL_WEEK_SQL,
    "hierarchy_keys": keys.HIERARCHY_KEYS_SQL,
    "decode_season": season.DECODE_SEASON_SQL,
    "job_grid": jobs.JOB_GRID_SQL,
    "load_price_history": prices.LOAD_PRICE_HISTORY_SQL,
    "peer_class_sales": elasticity.PEER_CLASS_SALES_SQL,
    "weekly_item_price": elasticity.WEEKLY_ITEM_PRICE_SQL,
    "peer_class_price": elasticity.PEER_CLASS_PRICE_SQL,
    "price_intervals": elasticity.PRICE_INTERVALS_SQL,
    "demand_price_panel": elasticity.DEMAND_PRICE_PANEL_SQL,
    "class_support": elasticity.CLASS_SUPPORT_SQL,
    "dedupe_products": scoring.DEDUPE_PRODUCTS_SQL,
    "scale_peer_demand": scoring.SCALE_PEER_DEMAND_SQL,
    "median_gate": scoring.MEDIAN_GATE_SQL,
    "impute_price": scoring.IMPUTE_PRICE_SQL,
    "impute_sell_through": scoring.IMPUTE_SELL_THROUGH_SQL,
    "potential_profit": scoring.POTENTIAL_PROFIT_SQL,
    "eligible_products": scoring.ELIGIBLE_PRODUCTS_SQL,
}


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(root):
    return connect(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, root, con, name):
    assert_same_bag(getattr(q, name)(spark, root), con, CASES[name])
