"""Test analytics and quality checks on small synthetic datasets with hand-calculated results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from orderloom.analytics import queries as analytics
from orderloom.incremental import queries as incremental
from orderloom.ml import delivery, demand
from orderloom.models import queries as models
from orderloom.models.staging import StagingModels
from orderloom.quality import queries as quality
from tests.shop import (
    parse_timestamp,
    make_change,
    make_order_item,
    make_order,
    make_payment,
    make_shop_tables,
)
from tests.support import assert_same_rows, collect_rows, write_tables

CUSTOMERS = make_shop_tables()["raw_customers"]
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

# Delivered items: two novels (60 and 180), a lamp (30), an uncategorized product (90) and an unlisted product (20).
EXPECTED_SHOP_RESULTS = {
    analytics.star_revenue_by_weekday: [
        ("XA", "books", 6, True, 2, 1, 240),
        ("XA", "casa", 6, True, 1, 1, 30),
        ("XA", "unknown", 4, False, 1, 1, 90),
        ("XB", "unknown", 5, False, 1, 1, 20),
    ],
    analytics.payment_mix_by_month: [
        (JANUARY, "voucher", 4, 2, 150, 150 / 290, 1),
        (JANUARY, "credit_card", 2, 2, 140, 140 / 290, 2),
        (FEBRUARY, "bank_slip", 1, 1, 50, 50 / 120, 1),
        (FEBRUARY, "wallet", 1, 1, 50, 50 / 120, 1),
        (FEBRUARY, None, 1, 1, 15, 15 / 120, 1),
        (FEBRUARY, "voucher", 1, 1, 5, 5 / 120, 1),
    ],
    analytics.customer_lifetime_value: [
        (
            "regular",
            parse_timestamp("2024-01-06 23:59"),
            parse_timestamp("2024-02-01 10:00"),
            3,
            Decimal("390.01"),
            390.01 / 3,
            13,
        ),
        (
            "newcomer",
            parse_timestamp("2024-02-02 10:00"),
            parse_timestamp("2024-02-02 10:00"),
            1,
            Decimal("20.01"),
            20.01,
            None,
        ),
    ],
    analytics.customer_cohort_retention: [
        (JANUARY, 0, 1, 1, 1, Decimal("290.01")),
        (JANUARY, 1, 1, 1, 1, 100),
        (FEBRUARY, 0, 1, 1, 1, Decimal("20.01")),
    ],
    analytics.product_abc_classes: [
        ("novel", 240, 1, 240 / 360, "A"),
        ("nameless", 90, 2, 330 / 360, "A"),
        ("lamp", 30, 3, 1, "B"),
    ],
    analytics.top_products_per_category: [
        ("books", 1, "novel", 2, 240, 1),
        ("casa", 1, "lamp", 1, 30, 1),
        ("unknown", 1, "nameless", 1, 90, 90 / 110),
        ("unknown", 2, "unlisted", 1, 20, 20 / 110),
    ],
    models.order_values: [
        ("overnight", JANUARY, 1, 100),
        ("late", JANUARY, 1, Decimal("190.01")),
        ("no_promise", FEBRUARY, 1, 100),
        ("no_date", FEBRUARY, 1, Decimal("20.01")),
    ],
    models.order_delivery_days: [
        ("overnight", "XA", 1, False),
        ("late", "XA", 10, True),
        ("no_promise", "XB", 4, None),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_SHOP_RESULTS)
def test_query_matches_expected_shop_results(spark, shop, query):
    assert_same_rows(query(spark, shop), EXPECTED_SHOP_RESULTS[query])


def test_seller_allocations_sum_to_total_payments(spark, tmp_path):
    seller_prices = {"small": "10", "middle": "20", "large": "40", "refund": "-5"}
    items = [
        make_order_item("shared", 1, "lamp", price, "0") | {"seller_id": seller}
        for seller, price in seller_prices.items()
    ]
    payments = [
        make_payment("shared", "wallet", "100"),
        make_payment("free", "wallet", "7"),
        make_payment("no_lines", "wallet", "3"),
    ]
    items.append(make_order_item("free", 1, "lamp", "0", "0"))
    data_dir = write_tables(tmp_path, raw_order_items=items, raw_payments=payments)
    assert_same_rows(
        models.fct_seller_payments(spark, data_dir),
        [
            ("shared", "small", 10, Decimal("14.28")),
            ("shared", "middle", 20, Decimal("28.57")),
            ("shared", "large", 40, Decimal("57.15")),
            ("free", None, None, 7),
            ("no_lines", None, None, 3),
        ],
    )


def test_spelling_variants_are_reported_with_most_frequent_spelling(spark, tmp_path):
    payment_types = ["wallet"] * 3 + ["Wallet"] * 2 + [" wallet", "voucher", None]
    data_dir = write_tables(
        tmp_path,
        raw_payments=[
            make_payment("o", payment_type, "1") for payment_type in payment_types
        ],
    )
    assert_same_rows(
        quality.spelling_variants(spark, data_dir).drop("table_name"),
        [
            ("payment_type", "Wallet", 2, "wallet", 3),
            ("payment_type", " wallet", 1, "wallet", 3),
        ],
    )


def test_growth_accounting_counts_new_retained_churned_and_reactivated_customers(
    spark, tmp_path
):
    purchases = [("c1", "2024-01-05"), ("c2", "2024-01-20"), ("c3", "2024-02-01")]
    purchases += [("c4", "2024-01-09"), ("c4", "2024-04-02")]
    orders = [
        make_order(day, customer_id, "delivered", day) for customer_id, day in purchases
    ]
    items = [make_order_item(day, 1, "lamp", "1", "0") for _, day in purchases]
    data_dir = write_tables(
        tmp_path, raw_orders=orders, raw_order_items=items, raw_customers=CUSTOMERS
    )
    assert_same_rows(
        analytics.customer_growth_accounting(spark, data_dir),
        [
            (date(2024, 1, 1), 2, 2, 0, 0, 0),
            (date(2024, 2, 1), 1, 0, 1, 0, 1),
            (date(2024, 3, 1), 0, 0, 0, 0, 1),
            (date(2024, 4, 1), 1, 0, 0, 1, 0),
        ],
    )


def test_change_impact_is_counted_per_column(spark, tmp_path):
    snapshot = [
        make_order(order_id, "c1", "shipped", "2024-01-01")
        for order_id in ("arrives", "vanishes", "stays")
    ]
    changes = [
        make_change(
            1,
            "2024-01-03",
            make_order("arrives", None, "delivered", "2024-01-01", "2024-01-03"),
        ),
        make_change(2, "2024-01-03", {"order_id": "vanishes"}, is_deleted=True),
        make_change(3, "2024-01-03", make_order("new", "c2", "created", "2024-01-03")),
    ]
    data_dir = write_tables(tmp_path, raw_orders=snapshot, raw_order_changes=changes)
    impact_df = incremental.orders_change_impact(spark, data_dir)
    counts_by_column = {column: counts for column, *counts in collect_rows(impact_df)}
    assert counts_by_column["order_delivered_customer_date"] == [1, 1, 1, 0, 0, 1]
    assert counts_by_column["customer_id"] == [1, 1, 0, 1, 0, 1]
    assert counts_by_column["order_status"] == [1, 1, 0, 0, 1, 1]
    assert counts_by_column["order_purchase_timestamp"] == [1, 1, 0, 0, 0, 2]


def test_forecast_includes_states_without_recent_orders(spark, tmp_path):
    recent_orders = [
        make_order(f"o{n}", "c1", "created", str(date(2024, 1, 1) - timedelta(n)))
        for n in range(1, 500)
    ]
    old_order = make_order("old", "c3", "created", "2022-06-01")
    staging = StagingModels(
        spark,
        write_tables(
            tmp_path, raw_orders=[*recent_orders, old_order], raw_customers=CUSTOMERS
        ),
    )
    forecast_df = demand.forecast_daily_orders(
        staging.orders, staging.customers, date(2024, 1, 1), n_days=1
    )
    by_state = dict(
        collect_rows(forecast_df.select("customer_state", "forecast_orders"))
    )
    assert 0 < by_state["XB"] < 0.01 and by_state["XA"] == pytest.approx(1, abs=0.1)


def test_forecast_changes_smoothly_as_history_grows():
    forecasts = [
        demand.extrapolate(100 + np.arange(length), 28)[-1] for length in range(2, 120)
    ]
    assert np.abs(np.diff(forecasts)).max() < 3


def test_delivery_model_learns_positive_effect_for_slow_seller(spark, tmp_path):
    carrier_dates = {"quick": "2024-01-02", "usual": "2024-01-04", "slow": "2024-01-22"}
    sales = [(f"{seller}{n}", seller) for seller in carrier_dates for n in range(10)]
    orders = [
        make_order(order_id, "c1", "delivered", "2024-01-01", "2024-01-25")
        | {"order_delivered_carrier_date": parse_timestamp(carrier_dates[seller])}
        for order_id, seller in sales
    ]
    items = [
        make_order_item(order_id, 1, "lamp", "1", "0") | {"seller_id": seller}
        for order_id, seller in sales
    ]
    staging = StagingModels(
        spark,
        write_tables(
            tmp_path, raw_orders=orders, raw_order_items=items, raw_customers=CUSTOMERS
        ),
    )
    model = delivery.train_delivery_days(
        delivery.completed_deliveries(staging.orders, staging.customers), staging.items
    )
    effects = dict(
        collect_rows(
            model.effects.filter("factor = 'seller'").select("level", "effect")
        )
    )
    assert effects["quick"] < effects["usual"] < 0 < effects["slow"]
