"""Models beat simple baselines on holdout data, avoid data leakage, and return a prediction for every row."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import islice, permutations

import numpy as np
import pytest

from orderloom.analytics.plain_sql import BUYER_LINES, RFM_METRICS
from orderloom.ml import delivery, queries
from orderloom.ml.recommendations import PRIOR_BASKETS
from orderloom.models.plain_sql import DELIVERED_ORDERS, DIM_PRODUCTS, ORDERS
from orderloom.models.sales import with_account
from orderloom.models.staging import StagingModels
from orderloom.sources.schemas import RAW_TABLES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
    sample_dir,
    fetch_sql_rows,
    write_tables,
)

CUTOFF = "TIMESTAMP '2023-10-01'"
ORDERS_WITH_DELIVERY_DAYS = f"FROM ({DELIVERED_ORDERS}) WHERE delivery_days IS NOT NULL"

# For each model: its prediction column, a validity condition, and reference SQL for the remaining columns.
OUTPUTS = {
    queries.late_delivery_risk: (
        "late_probability",
        "BETWEEN 0 AND 1",
        f"SELECT order_id, is_late_delivery {ORDERS_WITH_DELIVERY_DAYS} AND order_purchase_ts >= {CUTOFF} AND is_late_delivery IS NOT NULL",
    ),
    queries.delivery_days_prediction: (
        "predicted_days",
        "BETWEEN 0 AND 10000",
        f"SELECT order_id, delivery_days {ORDERS_WITH_DELIVERY_DAYS} AND order_purchase_ts >= {CUTOFF}",
    ),
    queries.repeat_purchase_propensity: (
        "repeat_probability",
        "BETWEEN 0 AND 1",
        f"""
        SELECT customer_unique_id, count(*) FILTER (order_purchase_ts < {CUTOFF}) AS n_orders_before,
               bool_or(order_purchase_ts >= {CUTOFF} AND order_purchase_ts < '2023-12-30') AS bought_again
        FROM ({ORDERS}) WHERE customer_unique_id IS NOT NULL GROUP BY ALL HAVING n_orders_before > 0
        """,
    ),
    queries.daily_orders_forecast: (
        "forecast_orders",
        "BETWEEN 0 AND 10000",
        f"""
        SELECT customer_state, date_day, count(*) FILTER (order_purchase_ts::date = date_day) AS actual_orders
        FROM (SELECT *, DATE '2024-01-15' + unnest(range(28))::int AS date_day FROM ({ORDERS}))
        GROUP BY ALL HAVING min(order_purchase_ts) < '2024-01-15'
        """,
    ),
    queries.product_category_imputation: (
        "predicted_category",
        "IS NOT NULL",
        f"""
        SELECT product_id, if(product_category_name IS NULL, NULL, category_english) AS known_category
        FROM ({DIM_PRODUCTS})
        """,
    ),
    queries.customer_segments: ("segment", "BETWEEN 0 AND 4", RFM_METRICS),
}


@pytest.fixture(scope="module")
def large():
    return sample_dir("sf0.1")


def copy_tables_with_overrides(data_dir, output_dir, **overrides):
    """Copy the raw tables, replacing each table in ``overrides`` with the result of its SQL query."""
    tables = {
        name: run_sql(data_dir, overrides.get(name, f"FROM {name}")).to_pylist()
        for name in RAW_TABLES
    }
    return write_tables(output_dir, **tables)


def area_under_curve(scores, labels):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def load_purchases_by_person(data_dir, comparison_op):
    lines_sql = f"FROM ({BUYER_LINES}) WHERE product_id IS NOT NULL AND order_purchase_ts {comparison_op} {CUTOFF}"
    purchases = fetch_sql_rows(
        data_dir,
        f"SELECT customer_unique_id, list(product_id) {lines_sql} GROUP BY ALL",
    )
    return {person: set(products) for person, products in purchases}


def collect_recommendations(spark, data_dir):
    recommendations = defaultdict(list)
    for person, rank, product in sorted(
        collect_rows(queries.product_recommendations(spark, data_dir))
    ):
        recommendations[person].append(product)
        assert rank == len(recommendations[person])
    return recommendations


@pytest.mark.parametrize("tables", ["awkward", "shop", "empty"])
@pytest.mark.parametrize("model", OUTPUTS)
def test_every_row_has_valid_prediction(spark, request, model, tables):
    data_dir = request.getfixturevalue(tables)
    prediction_col, condition, expected_sql = OUTPUTS[model]
    result = (
        model(spark, data_dir)
        .selectExpr("*", f"{prediction_col} {condition} AS sound")
        .drop(prediction_col)
        .toArrow()
    )
    assert all(result["sound"].to_pylist())
    assert_matches_sql(result.drop_columns("sound"), data_dir, expected_sql)


def test_late_delivery_risk_meets_auc_threshold(spark, large):
    scored = queries.late_delivery_risk(spark, large).toPandas()
    assert area_under_curve(scored.late_probability, scored.is_late_delivery) >= 0.68


def test_saved_model_scores_open_orders(spark, warehouse, sample):
    queries.late_delivery_risk(spark, sample, warehouse=warehouse)
    model = delivery.DeliveryModel.load(warehouse.table(delivery.LATE_RISK_TABLE))
    staged = StagingModels(spark, sample)
    shipped_df = with_account(
        staged.orders.where("order_status = 'shipped'"), staged.customers
    )
    scored_df = delivery.with_late_probability(model, shipped_df, staged.items)
    assert (
        scored_df.where("late_probability BETWEEN 0 AND 1").count()
        == shipped_df.count()
        > 0
    )


def test_delivery_days_prediction_beats_median_baseline(spark, large):
    scored = queries.delivery_days_prediction(spark, large).toPandas()
    training_filter = (
        f"greatest(order_purchase_ts, order_delivered_customer_ts) < {CUTOFF}"
    )
    [(median,)] = fetch_sql_rows(
        large,
        f"SELECT median(delivery_days) {ORDERS_WITH_DELIVERY_DAYS} AND {training_filter}",
    )
    actual_days = scored.delivery_days
    assert (scored.predicted_days - actual_days).abs().mean() <= 0.8 * (
        median - actual_days
    ).abs().mean()


def test_repeat_purchase_propensity_meets_auc_threshold(spark, large):
    scored = queries.repeat_purchase_propensity(spark, large).toPandas()
    assert area_under_curve(scored.repeat_probability, scored.bought_again) >= 0.75


def test_forecast_beats_trailing_four_week_mean(spark, large):
    daily = (
        queries.daily_orders_forecast(spark, large)
        .toPandas()
        .groupby("date_day")
        .sum(numeric_only=True)
    )
    baseline_filter = (
        "order_purchase_ts >= '2023-12-18' AND order_purchase_ts < '2024-01-15'"
    )
    [(mean,)] = fetch_sql_rows(
        large, f"SELECT count(*) / 28 FROM ({ORDERS}) WHERE {baseline_filter}"
    )
    assert (daily.forecast_orders - daily.actual_orders).abs().mean() <= 0.75 * (
        mean - daily.actual_orders
    ).abs().mean()


def test_category_imputation_meets_accuracy_threshold(spark, large):
    products = (
        queries.product_category_imputation(spark, large)
        .toPandas()
        .dropna(subset="known_category")
    )
    assert (products.predicted_category == products.known_category).mean() >= 0.5


def test_segments_are_compact_and_match_nearest_centroid(spark, large):
    buyers = queries.customer_segments(spark, large).toPandas()
    features = np.log1p(
        buyers[["recency_days", "n_orders", "revenue"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.97
    assert (
        squared_distances[buyers.index, buyers.segment].sum()
        <= 0.4 * (features.to_numpy() ** 2).sum()
    )


def test_recommendations_beat_bestseller_baseline(spark, large):
    train = load_purchases_by_person(large, "<")
    holdout = load_purchases_by_person(large, ">=")
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def count_hits(recommend):
        return sum(
            not holdout[person].isdisjoint(recommend(person))
            for person in holdout.keys() & train.keys()
        )

    baseline = count_hits(
        lambda person: islice(
            (product for product in bestsellers if product not in train[person]), 5
        )
    )
    assert count_hits(collect_recommendations(spark, large).get) >= 1.15 * baseline > 0


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    lines_sql = f"FROM ({BUYER_LINES}) WHERE product_id IS NOT NULL AND order_purchase_ts < {CUTOFF}"
    baskets = [
        row[0]
        for row in fetch_sql_rows(
            data_dir, f"SELECT list(DISTINCT product_id) {lines_sql} GROUP BY order_id"
        )
    ]
    basket_counts = Counter(product for basket in baskets for product in basket)
    pair_scores = defaultdict(Counter)
    for (source, product), pair_count in Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    ).items():
        if pair_count >= 2:
            pair_scores[source][product] = pair_count / (
                basket_counts[source] + PRIOR_BASKETS
            )

    expected = {}
    for person, purchased in load_purchases_by_person(data_dir, "<").items():
        scores = Counter(
            {product: count / len(baskets) for product, count in basket_counts.items()}
        )
        for source in purchased:
            scores |= pair_scores[source]
        expected[person] = sorted(
            scores.keys() - purchased, key=lambda product: (-scores[product], product)
        )[:5]
    assert collect_recommendations(spark, data_dir) == {
        person: products for person, products in expected.items() if products
    }


@pytest.mark.parametrize(
    "model", [queries.late_delivery_risk, queries.delivery_days_prediction]
)
def test_order_outcomes_do_not_leak_into_predictions(spark, sample, tmp_path, model):
    outcome_cols = (
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    )
    delay = f"to_days(if(order_purchase_timestamp >= {CUTOFF}, 30, 0))"
    delayed_sql = f"SELECT * REPLACE ({', '.join(f'{col} + {delay} AS {col}' for col in outcome_cols)}) FROM raw_orders"
    data_dirs = (
        sample,
        copy_tables_with_overrides(sample, tmp_path, raw_orders=delayed_sql),
    )
    expected, actual = (
        dict(collect_rows(model(spark, path).select("order_id", OUTPUTS[model][0])))
        for path in data_dirs
    )
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    ("model", "cutoff"),
    [
        (queries.repeat_purchase_propensity, "2023-10-01"),
        (queries.product_recommendations, "2023-10-01"),
        (queries.daily_orders_forecast, "2024-01-15"),
    ],
)
def test_future_orders_do_not_leak_into_predictions(
    spark, sample, tmp_path, model, cutoff
):
    train_dir = copy_tables_with_overrides(
        sample,
        tmp_path,
        raw_orders=f"FROM raw_orders WHERE order_purchase_timestamp < '{cutoff}'",
    )
    expected_df, actual_df = (
        model(spark, path).drop("bought_again", "actual_orders")
        for path in (sample, train_dir)
    )
    assert_same_rows(actual_df, collect_rows(expected_df))


def test_product_category_does_not_leak_into_own_prediction(spark, sample, tmp_path):
    [(product_id,)] = fetch_sql_rows(
        sample,
        "SELECT min(product_id) FROM raw_products WHERE product_category_name IS NOT NULL",
    )
    category_expr = f"if(product_id = '{product_id}', 'one of a kind', product_category_name) AS product_category_name"
    data_dirs = (
        sample,
        copy_tables_with_overrides(
            sample,
            tmp_path,
            raw_products=f"SELECT * REPLACE ({category_expr}) FROM raw_products",
        ),
    )
    predictions = (
        queries.product_category_imputation(spark, path).drop("known_category")
        for path in data_dirs
    )
    expected, actual = (dict(collect_rows(df))[product_id] for df in predictions)
    assert expected == actual
