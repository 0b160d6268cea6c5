"""Each query with a SQL statement of its result must match DuckDB exactly
(as a multiset of rows) on the small scale and on the odd-rows tables."""

from __future__ import annotations

import pytest

from starmart.plans import analytics, history, jobs, reports, star_sql
from tests.compare import assert_same, data_dir, duck

CASES = [
    ("build_dim_customer", jobs.build_dim_customer, star_sql.BUILD_DIM_CUSTOMER_SQL),
    ("build_dim_product", jobs.build_dim_product, star_sql.BUILD_DIM_PRODUCT_SQL),
    ("build_dim_date", jobs.build_dim_date, star_sql.BUILD_DIM_DATE_SQL),
    ("build_fact_orders", jobs.build_fact_orders, star_sql.BUILD_FACT_ORDERS_SQL),
    ("sales_by_category", reports.sales_by_category, reports.SALES_BY_CATEGORY_SQL),
    ("sales_by_month", reports.sales_by_month, reports.SALES_BY_MONTH_SQL),
    ("customer_spend", reports.customer_spend_report, reports.CUSTOMER_SPEND_SQL),
    ("status_distribution", reports.status_distribution, reports.STATUS_DISTRIBUTION_SQL),
    ("kpis", reports.kpis, reports.KPIS_SQL),
    ("top_customers", reports.top_customers, reports.TOP_CUSTOMERS_SQL),
    ("customer_rank", reports.customer_rank, reports.CUSTOMER_RANK_SQL),
    ("customer_revenue_share", reports.customer_revenue_share, reports.CUSTOMER_REVENUE_SHARE_SQL),
    ("spend_vs_leader", reports.spend_vs_leader, reports.SPEND_VS_LEADER_SQL),
    ("report_positions", reports.report_positions, reports.REPORT_POSITIONS_SQL),
    ("typed_raw_orders", analytics.typed_raw_orders, analytics.TYPED_RAW_ORDERS_SQL),
    ("invalid_order_dates", analytics.invalid_order_dates, analytics.INVALID_ORDER_DATES_SQL),
    ("orphan_facts", analytics.orphan_facts, analytics.ORPHAN_FACTS_SQL),
    ("duplicate_order_ids", analytics.duplicate_order_ids, analytics.DUPLICATE_ORDER_IDS_SQL),
    ("orphan_revenue_reconciliation", analytics.orphan_revenue_reconciliation,
     analytics.ORPHAN_REVENUE_RECONCILIATION_SQL),
    ("high_value_orders", analytics.high_value_orders, analytics.HIGH_VALUE_ORDERS_SQL),
    ("revenue_by_category_month", analytics.revenue_by_category_month,
     analytics.REVENUE_BY_CATEGORY_MONTH_SQL),
    ("revenue_by_state", analytics.revenue_by_state, analytics.REVENUE_BY_STATE_SQL),
    ("revenue_by_supplier", analytics.revenue_by_supplier, analytics.REVENUE_BY_SUPPLIER_SQL),
    ("revenue_by_weekday", analytics.revenue_by_weekday, analytics.REVENUE_BY_WEEKDAY_SQL),
    ("daily_revenue_running_total", analytics.daily_revenue_running_total,
     analytics.DAILY_REVENUE_RUNNING_TOTAL_SQL),
    ("revenue_moving_average_7d", analytics.revenue_moving_average_7d,
     analytics.REVENUE_MOVING_AVERAGE_7D_SQL),
    ("month_over_month_growth", analytics.month_over_month_growth,
     analytics.MONTH_OVER_MONTH_GROWTH_SQL),
    ("order_version_history", analytics.order_version_history,
     analytics.ORDER_VERSION_HISTORY_SQL),
    ("late_cancellations", analytics.late_cancellations, analytics.LATE_CANCELLATIONS_SQL),
    ("late_arrivals", analytics.late_arrivals, analytics.LATE_ARRIVALS_SQL),
    ("price_drift", analytics.price_drift, analytics.PRICE_DRIFT_SQL),
    ("amount_mismatch", analytics.amount_mismatch, analytics.AMOUNT_MISMATCH_SQL),
    ("customer_cohorts", analytics.customer_cohorts, analytics.CUSTOMER_COHORTS_SQL),
    ("repeat_customer_rate", analytics.repeat_customer_rate, analytics.REPEAT_CUSTOMER_RATE_SQL),
    ("customer_recency_frequency_value", analytics.customer_recency_frequency_value,
     analytics.CUSTOMER_RECENCY_FREQUENCY_VALUE_SQL),
    ("return_rate_by_category", analytics.return_rate_by_category,
     analytics.RETURN_RATE_BY_CATEGORY_SQL),
    ("cancellation_rate_by_category", analytics.cancellation_rate_by_category,
     analytics.CANCELLATION_RATE_BY_CATEGORY_SQL),
    ("customer_concentration", analytics.customer_concentration,
     analytics.CUSTOMER_CONCENTRATION_SQL),
    ("customer_attribute_drift", analytics.customer_attribute_drift,
     analytics.CUSTOMER_ATTRIBUTE_DRIFT_SQL),
    ("late_dimension_orphans", analytics.late_dimension_orphans,
     analytics.LATE_DIMENSION_ORPHANS_SQL),
    ("derived_email_check", analytics.derived_email_check, analytics.DERIVED_EMAIL_CHECK_SQL),
    ("product_price_history", analytics.product_price_history,
     analytics.PRODUCT_PRICE_HISTORY_SQL),
    ("order_lineage", history.order_lineage, history.ORDER_LINEAGE_SQL),
    ("customer_history", history.build_customer_history, history.CUSTOMER_HISTORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, scale, name, query, sql):
    folder = data_dir(scale)
    assert_same(query(spark, folder), duck(folder), sql)
