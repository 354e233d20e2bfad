"""Test that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest

from orderloom.analytics import queries
from orderloom.models.plain_sql import (
    DELIVERED_ORDERS,
    ORDERS,
    ORDER_VALUES,
    PURCHASE_DAYS,
)
from orderloom.quality.queries import column_profile
from orderloom.sources.schemas import RAW_TABLES, TEXT
from tests.support import collect_rows, run_sql, sample_dir, fetch_sql_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def tables(request):
    """Return a data directory. The largest sample replaces the default, as sketches are exact on small inputs."""
    return (
        sample_dir("sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_approx_unique_customers_at_every_grouping_level(spark, tables):
    exact_sql = f"""
        SELECT grouping(order_month, customer_state), order_month, customer_state, count(DISTINCT customer_unique_id)
        FROM ({DELIVERED_ORDERS}) GROUP BY CUBE (order_month, customer_state)
    """
    expected = {
        row[:3]: approx_count(row[3])
        for row in fetch_sql_rows(tables, exact_sql)
        if row[3]
    }
    assert {
        row[:3]: row[3]
        for row in collect_rows(queries.approx_unique_customers(spark, tables))
    } == expected


def test_approx_active_customers_over_trailing_windows(spark, tables):
    from_clause = f"FROM ({ORDERS}) WHERE customer_unique_id IS NOT NULL"
    customers_by_day = dict(
        fetch_sql_rows(
            tables,
            f"SELECT order_purchase_ts::date, list(customer_unique_id) {from_clause} GROUP BY ALL",
        )
    )

    def count_active(day, window_days):
        return approx_count(
            len(
                set().union(
                    *(
                        customers_by_day.get(day - timedelta(lag), ())
                        for lag in range(window_days)
                    )
                )
            )
        )

    expected = [
        (
            day,
            len(customers_by_day.get(day, ())),
            count_active(day, 7),
            count_active(day, 30),
            count_active(day, 365),
        )
        for (day,) in fetch_sql_rows(tables, PURCHASE_DAYS)
    ]
    assert (
        sorted(collect_rows(queries.approx_active_customers_daily(spark, tables)))
        == expected
    )


def test_approx_quantiles_are_order_values_within_rank_tolerance(spark, tables):
    values_sql = f"SELECT order_month, list(order_value) FROM ({ORDER_VALUES}) WHERE order_value IS NOT NULL GROUP BY ALL"
    values_by_month = dict(fetch_sql_rows(tables, values_sql))
    actual = collect_rows(queries.approx_order_value_quantiles(spark, tables))
    assert len(actual) == len(values_by_month)
    for month, n_orders, *quantiles in actual:
        values = values_by_month[month]
        assert n_orders == len(values)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in values
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.005) * n_orders
            )
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.005) * n_orders
            )


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_values(
    spark, tables
):
    actual = collect_rows(queries.approx_heavy_hitters(spark, tables))
    for column in ("product_id", "seller_id"):
        counts = Counter(
            run_sql(tables, "FROM raw_order_items")[column].drop_null().to_pylist()
        )
        total = counts.total()
        heavy_hitters = {
            value: (estimate, n_total)
            for name, value, estimate, n_total in actual
            if name == column
        }
        assert heavy_hitters.keys() >= {
            value for value, count in counts.items() if count >= 0.005 * total
        }
        for value, stats in heavy_hitters.items():
            assert counts[value] >= 0.004 * total
            assert stats == (pytest.approx(counts[value], abs=0.001 * total), total)


def test_column_profile_is_exact_except_for_distinct_counts(spark, tables):
    expected = {}
    for name, schema in RAW_TABLES.items():
        rows = run_sql(tables, f"FROM {name}")
        for column in schema:
            values = rows[column.name].drop_null().to_pylist()
            string_stats = (None, None, None)
            if column.dataType == TEXT:
                n_padded = sum(value != value.strip(" ") for value in values)
                string_stats = (
                    n_padded,
                    values.count(""),
                    max(map(len, values), default=None),
                )
            expected[name, column.name] = (
                len(rows),
                len(rows) - len(values),
                *string_stats,
                approx_count(len(set(values))),
            )
    assert {
        row[:2]: row[2:] for row in collect_rows(column_profile(spark, tables))
    } == expected
