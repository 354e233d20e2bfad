"""Test models and reports against hand-calculated results."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest

from orderloom.plans.build import build
from orderloom.quality.audit import audit
from orderloom.reporting import feeds, metrics
from orderloom.sources.tables import MissingTableError
from orderloom.sources.warehouse import Warehouse
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def built(spark, shop, tmp_path_factory):
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("built")), "shop_"
    ).link_raw_tables(shop)
    assert build(warehouse).passed
    return warehouse


def test_primary_payment_is_largest_single_payment_with_non_null_type(spark, built):
    assert_same_rows(
        spark.table("shop_staging.stg_payments"),
        [
            ("overnight", 100, 3, 2, "credit_card"),
            ("late", 190, 1, 4, "credit_card"),
            ("no_promise", 100, 1, 2, "wallet"),
            ("no_date", 20, 1, 2, "voucher"),
        ],
    )


def test_fact_table_has_one_row_per_item_with_matching_order(spark, built):
    fact_df = spark.table("shop_marts.fct_order_items")
    assert_same_rows(
        fact_df.select(
            "order_id", "order_total_payment_value", "delivery_days", "is_late_delivery"
        ),
        [
            ("overnight", 100, 1, False),
            ("overnight", 100, 1, False),
            ("late", 190, 10, True),
            ("no_promise", 100, 4, None),
            ("no_date", 20, None, None),
            ("on_its_way", None, None, None),
        ],
    )


def test_dim_customers_uses_most_frequent_location_across_accounts(built):
    expected = [
        ("regular", "XA", "Northport", 3),
        ("newcomer", "XB", 'The "Old",\nTown', 1),
    ]
    assert_same_rows(built.read("marts.dim_customers"), expected)


def test_dim_date_has_no_gaps_and_numbers_weekdays_from_sunday(built):
    days = collect_rows(built.read("marts.dim_date").orderBy("date_day"))
    assert len(days) == 26 + 29 + 1
    assert days[:3] == [
        (date(2024, 1, 6), 2024, 1, 6, 6, "2024-01", "January", True),
        (date(2024, 1, 7), 2024, 1, 7, 0, "2024-01", "January", True),
        (date(2024, 1, 8), 2024, 1, 8, 1, "2024-01", "January", False),
    ]


def test_monthly_revenue_includes_freight_and_rounds_half_up(built):
    assert collect_rows(feeds.monthly_revenue(built)) == [
        (1, date(2024, 1, 1), 290.01, 2, 145.01),
        (2, date(2024, 2, 1), 120.01, 2, 60.01),
    ]


def test_category_revenue_excludes_freight_and_falls_back_to_unknown(built):
    ranking = [
        (1, "books", 2, 2, 240.0, 120.0),
        (2, "unknown", 2, 2, 110.0, 55.0),
        (3, "casa", 1, 1, 30.0, 30.0),
    ]
    assert collect_rows(feeds.top_categories(built)) == ranking
    assert collect_rows(feeds.top_categories(built, top_n=2)) == ranking[:2]


def test_order_without_estimated_delivery_date_counts_as_on_time(built):
    assert collect_rows(feeds.delivery_by_state(built)) == [
        (1, "XA", 2, 5.5, 50.0),
        (2, "XB", 1, 4.0, 0.0),
    ]


def test_dashboard_weights_states_equally(built):
    assert collect_rows(metrics.dashboard_kpis(built)) == [(410.02, 4, 2, 25.0)]


def test_export_weights_states_by_order_count_and_overwrites_existing_file(
    built, tmp_path
):
    (tmp_path / metrics.METRICS_FILE).write_text("an earlier, longer export " * 100)
    metrics.export_metrics(built, str(tmp_path))
    assert json.loads((tmp_path / metrics.METRICS_FILE).read_text()) == {
        "total_revenue": 410.02,
        "total_delivered_orders": 4,
        "average_order_value": 102.50,
        "top_category_by_revenue": "books",
        "top_category_revenue": 240.0,
        "weighted_avg_delivery_days": 5.0,
        "weighted_pct_late_deliveries": 33.33,
        "n_months_of_data": 2,
        "n_categories": 3,
        "n_unique_customers": 2,
    }
    months = json.loads((tmp_path / metrics.MONTHLY_SERIES_FILE).read_text())
    assert [month["order_month"] for month in months] == ["2024-01-01", "2024-02-01"]
    assert (
        json.loads((tmp_path / metrics.CATEGORY_SERIES_FILE).read_text())[0]["category"]
        == "books"
    )


def test_audit_detects_one_cent_revenue_mismatch(built):
    def get_failed_checks():
        return [
            check.check_name
            for check in audit(built, min_order_rows=5).collect()
            if not check.passed
        ]

    assert get_failed_checks() == []
    mart = built.table("marts.mart_monthly_revenue")
    original_version = mart.current()
    revenue_df = mart.read()
    mart.replace(
        revenue_df.withColumn(
            "total_revenue", revenue_df.total_revenue + Decimal("0.005")
        )
    )
    try:
        assert get_failed_checks() == ["revenue_gap"]
    finally:
        mart.commit(original_version)


@pytest.mark.parametrize(
    "job", [metrics.export_metrics, metrics.dashboard_kpis, feeds.top_categories, audit]
)
def test_reports_raise_when_warehouse_is_not_built(warehouse, job):
    with pytest.raises(MissingTableError, match="Build it first"):
        job(warehouse)
