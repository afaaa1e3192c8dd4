"""Jobs against the same queries written independently in DuckDB SQL."""

from __future__ import annotations

import pytest

from storeline import jobs
from storeline.plans import warehouse_sql as W

from oracle import assert_same, duck, rows_of

CHECKED = [
    ("build_customers", W.BUILD_CUSTOMERS_SQL), ("build_products", W.BUILD_PRODUCTS_SQL),
    ("activity_events", W.ACTIVITY_EVENTS_SQL), ("build_transactions", W.BUILD_TRANSACTIONS_SQL),
    ("build_interactions", W.BUILD_INTERACTIONS_SQL), ("build_discounts", W.BUILD_DISCOUNTS_SQL),
    ("build_product_categories", W.BUILD_PRODUCT_CATEGORIES_SQL),
    ("build_product_variants", W.BUILD_PRODUCT_VARIANTS_SQL),
    ("top_selling_products", W.TOP_SELLING_PRODUCTS_SQL), ("customer_sales_summary", W.CUSTOMER_SALES_SUMMARY_SQL),
    ("top_k_products", W.TOP_K_PRODUCTS_SQL), ("daily_sales", W.DAILY_SALES_SQL),
    ("payment_shipping_mix", W.PAYMENT_SHIPPING_MIX_SQL), ("category_sales", W.CATEGORY_SALES_SQL),
    ("demographic_sales", W.DEMOGRAPHIC_SALES_SQL), ("interaction_breakdown", W.INTERACTION_BREAKDOWN_SQL),
    ("product_sales_over_time", W.PRODUCT_SALES_OVER_TIME_SQL),
    ("customer_first_last_purchase", W.CUSTOMER_FIRST_LAST_PURCHASE_SQL),
    ("promo_code_usage", W.PROMO_CODE_USAGE_SQL), ("brand_sales", W.BRAND_SALES_SQL),
    ("product_rank_in_category", W.PRODUCT_RANK_IN_CATEGORY_SQL), ("sales_cube", W.SALES_CUBE_SQL),
    ("customer_360", W.CUSTOMER_360_SQL), ("cohort_retention", W.COHORT_RETENTION_SQL),
    ("rfm_scores", W.RFM_SCORES_SQL),
    ("duplicate_activity_lines", W.DUPLICATE_ACTIVITY_LINES_SQL),
    ("late_activity_report", W.LATE_ACTIVITY_REPORT_SQL),
    ("repeat_purchases", W.REPEAT_PURCHASES_SQL),
    ("funnel_conversion", W.FUNNEL_CONVERSION_SQL),
    ("user_sessions", W.USER_SESSIONS_SQL),
    ("overlong_values", W.OVERLONG_VALUES_SQL),
    ("duplicate_keys", W.DUPLICATE_KEYS_SQL),
    ("clean_integers", W.CLEAN_INTEGERS_SQL),
    ("clean_decimals", W.CLEAN_DECIMALS_SQL),
    ("clean_ratings", W.CLEAN_RATINGS_SQL),
    ("parse_event_times", W.PARSE_EVENT_TIMES_SQL),
    ("extract_prices", W.EXTRACT_PRICES_SQL),
    ("normalize_uuids", W.NORMALIZE_UUIDS_SQL),
    ("null_keys", W.NULL_KEYS_SQL),
    ("orphan_rows", W.ORPHAN_ROWS_SQL),
    ("running_revenue", W.RUNNING_REVENUE_SQL),
    ("location_sales", W.LOCATION_SALES_SQL),
    ("customer_product_lookup", W.CUSTOMER_PRODUCT_LOOKUP_SQL),
    ("preview_tables", W.PREVIEW_TABLES_SQL),
    ("upsert_customers", W.UPSERT_CUSTOMERS_SQL),
    ("product_price_history", W.PRODUCT_PRICE_HISTORY_SQL),
    ("customer_history", W.CUSTOMER_HISTORY_SQL),
    ("upsert_products", W.UPSERT_PRODUCTS_SQL),
    ("approx_heavy_products", W.APPROX_HEAVY_PRODUCTS_SQL),
    ("market_basket_pairs", W.MARKET_BASKET_PAIRS_SQL),
    ("feed_quality_profile", W.FEED_QUALITY_PROFILE_SQL),
    ("delivery_quality", W.DELIVERY_QUALITY_SQL),
]


@pytest.mark.parametrize("name,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_against_duckdb(spark, small, name, sql):
    _, expected = duck(small, sql)
    assert_same(rows_of(getattr(jobs, name)(spark, small)), expected)


ODD = [c for c in CHECKED if c[0] in ("build_customers", "build_products", "build_transactions",
                                     "build_interactions", "customer_360", "top_selling_products")]


@pytest.mark.parametrize("name,sql", ODD, ids=[c[0] for c in ODD])
def test_odd_rows_against_duckdb(spark, odd, name, sql):
    _, expected = duck(odd, sql)
    assert_same(rows_of(getattr(jobs, name)(spark, odd)), expected)


def test_reject_counts_against_duckdb(spark, small):
    report = jobs.reject_report(spark, small)
    got = report.groupBy("table_name", "reason", "source_feed").count()
    _, expected = duck(small, W.REJECT_COUNTS_SQL)
    assert_same(rows_of(got), expected)
