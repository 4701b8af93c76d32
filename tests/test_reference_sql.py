"""Every job with a reference statement agrees with it in DuckDB.

Run on the smallest tables and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from innkeep import jobs
from innkeep.plans import (
    analytics, dashboard, dimensions, facts, mirror, open_data, profiling, quality, revenue_reports,
    source_reports, statements, stays, warehouse, warehouse_reports,
)

from tests.helpers import assert_matches_sql, duck

CASES = [
    (jobs.monthly_card_revenue, source_reports.MONTHLY_CARD_REVENUE_SQL),
    (jobs.revenue_by_product, source_reports.REVENUE_BY_PRODUCT_SQL),
    (jobs.monthly_checkins, source_reports.MONTHLY_CHECKINS_SQL),
    (jobs.customer_spend, source_reports.CUSTOMER_SPEND_SQL),
    (jobs.avg_room_price, source_reports.AVG_ROOM_PRICE_SQL),
    (jobs.payment_method_usage, source_reports.PAYMENT_METHOD_USAGE_SQL),
    (jobs.doc_monthly_card_revenue, mirror.DOC_MONTHLY_CARD_REVENUE_SQL),
    (jobs.doc_revenue_by_product, mirror.DOC_REVENUE_BY_PRODUCT_SQL),
    (jobs.doc_monthly_checkins, mirror.DOC_MONTHLY_CHECKINS_SQL),
    (jobs.monthly_revenue_by_room_type, warehouse_reports.MONTHLY_REVENUE_BY_ROOM_TYPE_SQL),
    (jobs.fact_revenue, facts.FACT_REVENUE_SQL),
    (jobs.fact_checkin, facts.FACT_CHECKIN_SQL),
    (jobs.fact_gift_shop_sales, facts.FACT_GIFT_SHOP_SALES_SQL),
    (jobs.gift_rejects, facts.GIFT_REJECTS_SQL),
    (jobs.fact_payroll, facts.FACT_PAYROLL_SQL),
    (jobs.fact_property_amenity, facts.FACT_PROPERTY_AMENITY_SQL),
    (jobs.monthly_property_revenue, warehouse_reports.MONTHLY_PROPERTY_REVENUE_SQL),
    (jobs.checkins_by_day_type, warehouse_reports.CHECKINS_BY_DAY_TYPE_SQL),
    (jobs.hotel_vs_gift_revenue, warehouse_reports.HOTEL_VS_GIFT_REVENUE_SQL),
    (jobs.gift_categories_by_property, warehouse_reports.GIFT_CATEGORIES_BY_PROPERTY_SQL),
    (jobs.top_property_trend, warehouse_reports.TOP_PROPERTY_TREND_SQL),
    (jobs.revenue_mix_totals, warehouse_reports.REVENUE_MIX_TOTALS_SQL),
    (jobs.revenue_date_bounds, dashboard.REVENUE_DATE_BOUNDS_SQL),
    (jobs.property_names, dashboard.PROPERTY_NAMES_SQL),
    (jobs.kpi_revenue, dashboard.KPI_REVENUE_SQL),
    (jobs.kpi_checkins, dashboard.KPI_CHECKINS_SQL),
    (jobs.kpi_yoy_revenue, dashboard.KPI_YOY_REVENUE_SQL),
    (jobs.revenue_trend, dashboard.REVENUE_TREND_SQL),
    (jobs.payment_mix, dashboard.PAYMENT_MIX_SQL),
    (jobs.top_properties, dashboard.TOP_PROPERTIES_SQL),
    (jobs.kpi_payroll, dashboard.KPI_PAYROLL_SQL),
    (jobs.labor_cost_by_property, dashboard.LABOR_COST_BY_PROPERTY_SQL),
    (jobs.top_checkins_by_day_type, dashboard.TOP_CHECKINS_BY_DAY_TYPE_SQL),
    (jobs.kpi_gift_share, dashboard.KPI_GIFT_SHARE_SQL),
    (jobs.top_hotel_vs_gift, dashboard.TOP_HOTEL_VS_GIFT_SQL),
    (jobs.gift_category_revenue, dashboard.GIFT_CATEGORY_REVENUE_SQL),
    (jobs.amenities_vs_revenue, dashboard.AMENITIES_VS_REVENUE_SQL),
    (jobs.checkin_heatmap, dashboard.CHECKIN_HEATMAP_SQL),
    (jobs.daily_in_house, analytics.DAILY_IN_HOUSE_SQL),
    (jobs.revenue_cube, revenue_reports.REVENUE_CUBE_SQL),
    (jobs.warehouse_stream, warehouse_reports.ARRIVED_TOTALS_SQL),
    (jobs.fk_integrity, quality.FK_INTEGRITY_SQL),
    (jobs.customer_overlap, quality.CUSTOMER_OVERLAP_SQL),
    (jobs.null_completeness, quality.NULL_COMPLETENESS_SQL),
    (jobs.date_coverage, quality.DATE_COVERAGE_SQL),
    (jobs.dim_property, dimensions.DIM_PROPERTY_SQL),
    (jobs.dim_customer, dimensions.DIM_CUSTOMER_SQL),
    (jobs.dim_product, dimensions.DIM_PRODUCT_SQL),
    (jobs.dim_employee, dimensions.DIM_EMPLOYEE_SQL),
    (jobs.dim_amenity, dimensions.DIM_AMENITY_SQL),
    (jobs.dim_shop, dimensions.DIM_SHOP_SQL),
    (jobs.dim_gift_product, dimensions.DIM_GIFT_PRODUCT_SQL),
    (jobs.open_properties, open_data.OPEN_PROPERTIES_SQL),
    (jobs.open_products, open_data.OPEN_PRODUCTS_SQL),
    (jobs.open_transactions, open_data.OPEN_TRANSACTIONS_SQL),
    (jobs.hotel_gift_revenue_correlation, analytics.HOTEL_GIFT_REVENUE_CORRELATION_SQL),
    (jobs.category_mix_by_traffic, analytics.CATEGORY_MIX_BY_TRAFFIC_SQL),
    (jobs.revenue_per_room_by_amenity, analytics.REVENUE_PER_ROOM_BY_AMENITY_SQL),
    (jobs.profile_tables, profiling.PROFILE_TABLES_SQL),
    (jobs.pii_audit, profiling.PII_AUDIT_SQL),
    (jobs.daily_occupancy, analytics.DAILY_OCCUPANCY_SQL),
    (jobs.fuzzy_customer_match, analytics.FUZZY_CUSTOMER_MATCH_SQL),
    (jobs.gift_pairs, revenue_reports.GIFT_PAIRS_SQL),
    (jobs.room_performance, revenue_reports.ROOM_PERFORMANCE_SQL),
    (jobs.revenue_reconciliation, revenue_reports.REVENUE_RECONCILIATION_SQL),
    (jobs.property_statement, statements.PROPERTY_STATEMENT_SQL),
    (jobs.revenue_restatements, statements.REVENUE_RESTATEMENTS_SQL),
    (jobs.guest_retention, stays.GUEST_RETENTION_SQL),
    (jobs.table_counts, warehouse.TABLE_COUNTS_SQL),
    (jobs.mirror_to_documents, mirror.MIRROR_TO_DOCUMENTS_SQL),
    (jobs.reconcile_mirror_counts, mirror.RECONCILE_MIRROR_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck(odd_dir), sql)
