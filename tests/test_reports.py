"""Reports, profiles, integrity checks and refreshes against their DuckDB SQL."""

from __future__ import annotations

import pytest

from starloom import jobs
from starloom.plans import baskets, integrity, places, profiling, reports
from starloom.sources import landing

from conftest import assert_same, duck

ORACLES = {
    "monthly_revenue": (jobs.monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    "revenue_by_category": (jobs.revenue_by_category, reports.REVENUE_BY_CATEGORY_SQL),
    "revenue_by_customer_state": (jobs.revenue_by_customer_state, reports.REVENUE_BY_CUSTOMER_STATE_SQL),
    "top_sellers_by_revenue": (jobs.top_sellers_by_revenue, reports.TOP_SELLERS_BY_REVENUE_SQL),
    "top_products_per_category": (jobs.top_products_per_category, reports.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "daily_order_counts": (jobs.daily_order_counts, reports.DAILY_ORDER_COUNTS_SQL),
    "weekday_sales_profile": (jobs.weekday_sales_profile, reports.WEEKDAY_SALES_PROFILE_SQL),
    "quarterly_revenue_growth": (jobs.quarterly_revenue_growth, reports.QUARTERLY_REVENUE_GROWTH_SQL),
    "order_level_totals": (jobs.order_level_totals, reports.ORDER_LEVEL_TOTALS_SQL),
    "seller_review_scores": (jobs.seller_review_scores, reports.SELLER_REVIEW_SCORES_SQL),
    "sales_reporting_view": (jobs.sales_reporting_view, reports.SALES_REPORTING_VIEW_SQL),
    "state_pair_flows": (jobs.state_pair_flows, reports.STATE_PAIR_FLOWS_SQL),
    "customer_seller_distance": (jobs.customer_seller_distance, reports.CUSTOMER_SELLER_DISTANCE_SQL),
    "running_revenue_by_day": (jobs.running_revenue_by_day, reports.RUNNING_REVENUE_BY_DAY_SQL),
    "seller_active_months": (jobs.seller_active_months, reports.SELLER_ACTIVE_MONTHS_SQL),
    "unused_dimension_members": (jobs.unused_dimension_members, reports.UNUSED_DIMENSION_MEMBERS_SQL),
    "extract_column_profile": (jobs.extract_column_profile, profiling.EXTRACT_COLUMN_PROFILE_SQL),
    "extract_duplicate_rows": (jobs.extract_duplicate_rows, profiling.EXTRACT_DUPLICATE_ROWS_SQL),
    "attribute_drift": (jobs.attribute_drift, profiling.ATTRIBUTE_DRIFT_SQL),
    "payment_reconciliation": (jobs.payment_reconciliation, profiling.PAYMENT_RECONCILIATION_SQL),
    "coordinate_quality_report": (jobs.coordinate_quality_report, profiling.COORDINATE_QUALITY_REPORT_SQL),
    "city_spelling_variants": (jobs.city_spelling_variants, profiling.CITY_SPELLING_VARIANTS_SQL),
    "category_translation": (jobs.category_translation, profiling.CATEGORY_TRANSLATION_SQL),
    "calendar_parts_per_row": (jobs.calendar_parts_per_row, profiling.CALENDAR_PARTS_PER_ROW_SQL),
    "dense_key_assignment": (jobs.dense_key_assignment, profiling.DENSE_KEY_ASSIGNMENT_SQL),
    "fact_key_integrity": (jobs.fact_key_integrity, integrity.FACT_KEY_INTEGRITY_SQL),
    "fact_rejected_rows": (jobs.fact_rejected_rows, integrity.FACT_REJECTED_ROWS_SQL),
    "build_dim_seller_history": (jobs.build_dim_seller_history, places.SELLER_HISTORY_SQL),
    "sales_by_seller_place_at_sale": (jobs.sales_by_seller_place_at_sale, places.SALES_BY_PLACE_SQL),
    "product_pairs_in_orders": (jobs.product_pairs_in_orders, baskets.PRODUCT_PAIRS_SQL),
    "malformed_line_report": (jobs.malformed_line_report, landing.MALFORMED_LINE_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_oracle(spark, sf001, star_folder, name):
    fn, sql = ORACLES[name]
    assert_same(fn(spark, sf001), duck(sf001, star_folder), sql)
