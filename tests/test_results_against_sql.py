"""Every query with an exact answer returns what its plain SQL says, on ordinary, awkward and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest

from orderloom.analytics import plain_sql as analytics_sql
from orderloom.analytics import queries as analytics
from orderloom.incremental import plain_sql as incremental_sql
from orderloom.incremental import queries as incremental
from orderloom.ingest import plain_sql as ingest_sql
from orderloom.ingest import queries as ingest
from orderloom.ml import plain_sql as ml_sql
from orderloom.ml import queries as ml
from orderloom.models import plain_sql as models_sql
from orderloom.models import queries as models
from orderloom.operators import joins
from orderloom.plans import plain_sql as plans_sql
from orderloom.plans import queries as plans
from orderloom.quality import plain_sql as quality_sql
from orderloom.quality import queries as quality
from orderloom.reporting import plain_sql as reporting_sql
from orderloom.reporting import queries as reporting
from orderloom.streaming import plain_sql as streaming_sql
from orderloom.streaming import queries as streaming
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    plans.landed_files_to_metrics: plans_sql.LANDED_FILES_TO_METRICS,
    plans.warehouse_build: plans_sql.WAREHOUSE_BUILD,
    plans.warehouse_full_refresh: plans_sql.WAREHOUSE_FULL_REFRESH,
    plans.warehouse_refresh_resume: plans_sql.WAREHOUSE_REFRESH_RESUME,
    plans.warehouse_add_storefront: plans_sql.WAREHOUSE_ADD_STOREFRONT,
    plans.warehouse_reopen: plans_sql.KEY_COUNTS,
    plans.build_with_own_tests: plans_sql.HOUSE_RULE_RESULTS,
    plans.warehouse_audit: plans_sql.WAREHOUSE_AUDIT,
    plans.warehouse_build_quarantined: plans_sql.WAREHOUSE_BUILD_QUARANTINED,
    plans.warehouse_incremental_update: plans_sql.WAREHOUSE_INCREMENTAL_UPDATE,
    ingest.landed_files_load: ingest_sql.LANDED_FILES_LOAD,
    ingest.landed_files_load_resume: ingest_sql.LANDED_FILES_LOAD_RESUME,
    ingest.landed_schema_inference: ingest_sql.LANDED_SCHEMA_INFERENCE,
    ingest.landed_orders_typed: ingest_sql.LANDED_ORDERS_TYPED,
    ingest.load_row_counts: ingest_sql.LOAD_ROW_COUNTS,
    models.stg_orders: models_sql.STG_ORDERS,
    models.stg_order_items: models_sql.STG_ORDER_ITEMS,
    models.stg_customers: models_sql.STG_CUSTOMERS,
    models.stg_payments: models_sql.STG_PAYMENTS,
    models.dim_products: models_sql.DIM_PRODUCTS,
    models.dim_customers: models_sql.DIM_CUSTOMERS,
    models.dim_date: models_sql.DIM_DATE,
    models.fct_order_items: models_sql.FCT_ORDER_ITEMS,
    models.mart_monthly_revenue: models_sql.MART_MONTHLY_REVENUE,
    models.mart_category_performance: models_sql.MART_CATEGORY_PERFORMANCE,
    models.mart_delivery_performance: models_sql.MART_DELIVERY_PERFORMANCE,
    models.fct_orders: models_sql.FCT_ORDERS,
    models.fct_seller_payments: models_sql.FCT_SELLER_PAYMENTS,
    models.stg_products: models_sql.DIM_PRODUCTS,
    models.order_values: models_sql.ORDER_VALUES,
    models.order_delivery_days: models_sql.ORDER_DELIVERY_DAYS,
    models.customer_location_counts: models_sql.CUSTOMER_LOCATION_COUNTS,
    quality.declared_test_report: quality_sql.DECLARED_TEST_REPORT,
    quality.duplicate_keys: quality_sql.DUPLICATE_KEYS,
    quality.unaccepted_statuses: quality_sql.UNACCEPTED_STATUSES,
    quality.negative_prices: quality_sql.NEGATIVE_PRICES,
    quality.delivered_without_date: quality_sql.DELIVERED_WITHOUT_DATE,
    quality.orphan_keys: quality_sql.ORPHAN_KEYS,
    quality.quarantine_outcomes: quality_sql.QUARANTINE_OUTCOMES,
    quality.payment_reconciliation: quality_sql.PAYMENT_RECONCILIATION,
    quality.revenue_bridge: quality_sql.REVENUE_BRIDGE,
    quality.lifecycle_order: quality_sql.LIFECYCLE_ORDER,
    quality.source_freshness: quality_sql.SOURCE_FRESHNESS,
    quality.daily_volume: quality_sql.DAILY_VOLUME,
    quality.price_drift: quality_sql.PRICE_DRIFT,
    quality.price_outliers: quality_sql.PRICE_OUTLIERS,
    quality.spelling_variants: quality_sql.SPELLING_VARIANTS,
    reporting.metrics_export: reporting_sql.HEADLINE_METRICS,
    reporting.dashboard_kpis: reporting_sql.DASHBOARD_KPIS,
    reporting.feed_monthly_revenue: reporting_sql.FEED_MONTHLY_REVENUE,
    reporting.top_categories: reporting_sql.TOP_CATEGORIES,
    reporting.feed_delivery_by_state: reporting_sql.FEED_DELIVERY_BY_STATE,
    incremental.orders_change_merge: incremental_sql.ORDERS_CHANGE_MERGE,
    incremental.orders_change_impact: incremental_sql.ORDERS_CHANGE_IMPACT,
    incremental.fct_order_items_incremental: incremental_sql.FCT_ORDER_ITEMS_INCREMENTAL,
    incremental.mart_monthly_revenue_incremental: incremental_sql.MART_MONTHLY_REVENUE_INCREMENTAL,
    incremental.order_status_history: incremental_sql.ORDER_STATUS_HISTORY,
    incremental.dim_customers_history: incremental_sql.DIM_CUSTOMERS_HISTORY,
    incremental.landed_customers_upsert: incremental_sql.LANDED_CUSTOMERS_UPSERT,
    analytics.star_revenue_by_weekday: analytics_sql.STAR_REVENUE_BY_WEEKDAY,
    analytics.revenue_cube: analytics_sql.REVENUE_CUBE,
    analytics.daily_revenue_trend: analytics_sql.DAILY_REVENUE_TREND,
    analytics.category_monthly_growth: analytics_sql.CATEGORY_MONTHLY_GROWTH,
    analytics.payment_mix_by_month: analytics_sql.PAYMENT_MIX_BY_MONTH,
    analytics.mart_customer_satisfaction: analytics_sql.MART_CUSTOMER_SATISFACTION,
    analytics.review_score_by_delay: analytics_sql.REVIEW_SCORE_BY_DELAY,
    analytics.mart_seller_performance: analytics_sql.MART_SELLER_PERFORMANCE,
    analytics.order_fulfilment_funnel: analytics_sql.ORDER_FULFILMENT_FUNNEL,
    analytics.delivery_stage_percentiles: analytics_sql.DELIVERY_STAGE_PERCENTILES,
    analytics.open_order_backlog: analytics_sql.OPEN_ORDER_BACKLOG,
    analytics.customer_lifetime_value: analytics_sql.CUSTOMER_LIFETIME_VALUE,
    analytics.customer_cohort_retention: analytics_sql.CUSTOMER_COHORT_RETENTION,
    analytics.customer_growth_accounting: analytics_sql.CUSTOMER_GROWTH_ACCOUNTING,
    analytics.customer_rfm_scores: analytics_sql.CUSTOMER_RFM_SCORES,
    analytics.top_products_per_category: analytics_sql.TOP_PRODUCTS_PER_CATEGORY,
    analytics.product_abc_classes: analytics_sql.PRODUCT_ABC_CLASSES,
    analytics.product_pair_affinity: analytics_sql.PRODUCT_PAIR_AFFINITY,
    analytics.category_frequent_itemsets: analytics_sql.CATEGORY_FREQUENT_ITEMSETS,
    streaming.stream_raw_load: streaming_sql.LOAD_PROGRESS,
    streaming.stream_orders_current: streaming_sql.ORDER_STATES,
    streaming.stream_monthly_revenue: models_sql.MART_MONTHLY_REVENUE,
    streaming.stream_hourly_status_counts: streaming_sql.HOURLY_STATUS_COUNTS,
    streaming.stream_late_delivery_alerts: streaming_sql.LATE_DELIVERY_ALERTS,
    streaming.stream_delivery_review_match: streaming_sql.DELIVERY_REVIEWS,
    streaming.stream_order_quality_monitor: streaming_sql.CHANGE_QUALITY_BY_DAY,
    streaming.stream_checkout_sessions: streaming_sql.CHECKOUT_SESSIONS,
    ml.freight_cost_model: ml_sql.FREIGHT_TARIFFS,
}


@pytest.fixture(scope="module", params=["sample", "awkward", "salted", "empty"])
def data_dir(request):
    """The salted case is the awkward tables with every key of three or more rows taken as hot."""
    if request.param == "salted":
        with patch.multiple(joins, HOT_KEY_ROWS=3, SAMPLED_SHARE=1.0, MIN_KEY_BYTES=0):
            yield request.getfixturevalue("awkward")
    else:
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """The selected queries' results. On small tables Spark mostly waits, so several are computed at a time."""
    selected = (
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module
    )

    def compute(query):
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {query: pool.submit(compute, query) for query in dict.fromkeys(selected)}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_its_sql(results, data_dir, query):
    assert_matches_sql(results[query].result(), data_dir, REFERENCE_SQL[query])
