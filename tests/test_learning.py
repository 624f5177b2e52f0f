"""Test that ML models give complete, valid output, beat naive baselines on held-out data and avoid data leakage."""

import math
from collections import Counter
from datetime import timedelta
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force.values import group_by, sum_money
from tests.support import assert_same_rows, make_df, collect_rows, utc, write_tables
from tillflow import Shop
from tillflow.learning import categories, complaints, delivery, demand
from tillflow.queries import predictions
from tillflow.queries.dates import FORECAST_START, RUN_CLOCK, TRAINING_END

BOUGHT = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"


def sales(dataset) -> list[tuple[dict, dict]]:
    """Return an (order, product) pair for each item with a known product and an order purchase timestamp."""
    orders = {
        row["order_id"]: row for row in dataset.rows("shop_orders") if row[BOUGHT]
    }
    products = {row["product_id"]: row for row in dataset.rows("shop_products")}
    pairs = [
        (orders.get(item["order_id"]), products.get(item["product_id"]))
        for item in dataset.rows("shop_items")
    ]
    return [pair for pair in pairs if None not in pair]


def test_delivery_predictions_beat_median_baseline(spark, dataset):
    def get_duration(order: dict) -> float | None:
        days = (
            (order[DELIVERED] - order[BOUGHT]) / timedelta(days=1)
            if order[DELIVERED]
            else -1
        )
        return days if days >= 0 else None

    orders = [order for order in dataset.rows("shop_orders") if order[BOUGHT]]
    train_labels = [
        get_duration(order)
        for order in orders
        if get_duration(order) is not None and order[DELIVERED] < TRAINING_END
    ]
    results = collect_rows(predictions.predict_delivery_days(spark, dataset.folder))
    holdout_orders = [
        (order["order_id"], get_duration(order))
        for order in orders
        if order[BOUGHT] >= TRAINING_END
    ]
    assert_same_rows([row[:2] for row in results], holdout_orders)
    assert all(0 <= predicted < math.inf for *_, predicted in results)
    if len(train_labels) >= 400:
        labeled = [row[1:] for row in results if row[1] is not None]
        baseline = median(train_labels)
        assert mean(abs(days - pred) for days, pred in labeled) <= 0.9 * mean(
            abs(days - baseline) for days, _ in labeled
        )


def test_reloaded_delivery_model_gives_same_predictions(spark, awkward, lake):
    shop = Shop(spark, awkward.folder)
    features_df = delivery.build_order_features(
        shop.orders, shop.items, shop.customers, shop.sellers, shop.products
    )
    assert delivery.train(lake, features_df, utc(2000, 1, 1)) is None
    model = delivery.train(lake, features_df, TRAINING_END)
    assert_same_rows(
        delivery.predict(delivery.load(lake), features_df),
        delivery.predict(model, features_df),
    )


def test_complaints_rank_above_other_reviews(spark, dataset):
    def get_text(review: dict) -> tuple:
        return review["review_comment_title"], review["review_comment_message"]

    reviews = [
        row
        for row in dataset.rows("shop_reviews")
        if row["review_creation_date"] and any(get_text(row))
    ]
    holdout = {
        (row["order_id"], row["review_id"]): row
        for row in reviews
        if row["review_creation_date"] >= TRAINING_END
    }
    train_count = sum(
        row["review_creation_date"] < TRAINING_END and row["review_score"] is not None
        for row in reviews
    )
    results = collect_rows(predictions.predict_bad_reviews(spark, dataset.folder))
    labels = [
        (*key, row["review_score"] and row["review_score"] <= 2)
        for key, row in holdout.items()
    ]
    assert_same_rows([row[:3] for row in results], labels)
    assert all(0 <= row[3] <= 1 for row in results)
    assert len({(get_text(holdout[row[:2]]), row[3]) for row in results}) == len(
        set(map(get_text, holdout.values()))
    )
    if train_count >= 200:
        positive_scores, negative_scores = (
            [row[3] for row in results if row[2] is label] for label in (True, False)
        )
        roc_auc = mean(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        assert roc_auc >= (0.75 if train_count >= 2_000 else 0.65)


def test_out_of_vocabulary_words_fall_back_to_prior(spark, lake):
    def make_reviews_df(*reviews: tuple[int, str]):
        common_fields = {"order_id": "o", "review_creation_date": utc(2024, 1, 1)}
        rows = [
            {
                **common_fields,
                "review_id": text,
                "review_score": score,
                "review_comment_title": text,
            }
            for score, text in reviews
        ]
        return complaints.get_reviews_with_text(make_df(spark, "shop_reviews", rows))

    complaints.train(lake, make_reviews_df((1, "awful"), (5, "fine")), TRAINING_END)
    scored_df = complaints.predict(
        lake.snapshot(), make_reviews_df((3, "Awful"), (3, "unheard"), (3, "fine"))
    )
    probabilities = {row.review_id: row.bad_probability for row in scored_df.collect()}
    assert (
        probabilities["Awful"] > probabilities["unheard"] == pytest.approx(0.5)
        and probabilities["fine"] < 0.5
    )


def test_category_predictions_beat_majority_class_baseline(spark, dataset):
    products = [
        (row["product_id"], row["product_category_name"])
        for row in dataset.rows("shop_products")
    ]
    label_counts = Counter(label for _, label in products if label)
    results = collect_rows(predictions.fill_missing_categories(spark, dataset.folder))
    assert_same_rows([row[:2] for row in results], products)
    assert all(
        predicted in label_counts and imputed == (label or predicted)
        for _, label, predicted, imputed in results
    )
    if label_counts.total() >= 150:
        correct_count = sum(label == predicted for _, label, predicted, _ in results)
        assert correct_count >= max(label_counts.values()) + 0.2 * label_counts.total()


def test_category_prediction_does_not_leak_own_label(spark, awkward):
    def predict_categories(df, **kwargs) -> dict:
        return dict(
            collect_rows(
                categories.impute_categories(df, **kwargs).select(
                    "product_id", "predicted_category"
                )
            )
        )

    products_df = Shop(spark, awkward.folder).products
    label = F.when(F.col("product_id") == "p0", "unique").otherwise(
        F.col("product_category_name")
    )
    baseline = predict_categories(products_df)
    assert (
        predict_categories(products_df.withColumn("product_category_name", label))["p0"]
        == baseline["p0"]
    )
    assert predict_categories(products_df, categories_per_page=2) == baseline
    assert predict_categories(
        products_df.filter("product_id = 'p0'").withColumn(
            "product_category_name", label
        )
    ) == {"p0": None}


def test_recommendations_beat_popularity_baseline(spark, dataset):
    customer_ids = {row["customer_id"] for row in dataset.rows("shop_customers")}
    purchases = {
        (order["customer_id"], product["product_id"], order[BOUGHT] < TRAINING_END)
        for order, product in sales(dataset)
        if order["customer_id"] in customer_ids
    }
    train_pairs = {purchase[:2] for purchase in purchases if purchase[2]}
    holdout_pairs = {purchase[:2] for purchase in purchases} - train_pairs
    buyer_counts = Counter(product for _, product in train_pairs)
    product_counts = Counter(customer for customer, _ in train_pairs)
    recommendations = group_by(
        sorted(collect_rows(predictions.recommend_products(spark, dataset.folder))),
        lambda row: row[0],
    )
    assert set(recommendations) == {
        customer
        for customer, count in product_counts.items()
        if count < len(buyer_counts)
    }
    for customer, rows in recommendations.items():
        _, ranks, products, scores = zip(*rows)
        assert ranks == tuple(
            range(1, min(10, len(buyer_counts) - product_counts[customer]) + 1)
        )
        assert len(
            {
                product
                for product in products
                if product in buyer_counts and (customer, product) not in train_pairs
            }
        ) == len(rows)
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )

    repeat_customers = {
        customer for customer, _ in holdout_pairs if customer in product_counts
    }
    if len(repeat_customers) >= 200:
        popular_products = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )

        def count_hits(recommend) -> int:
            return sum(
                any(
                    (customer_id, product) in holdout_pairs
                    for product in recommend(customer_id)
                )
                for customer_id in repeat_customers
            )

        baseline_hits = count_hits(
            lambda customer: [
                product
                for product in popular_products
                if (customer, product) not in train_pairs
            ][:10]
        )
        assert (
            count_hits(lambda customer: [row[2] for row in recommendations[customer]])
            > baseline_hits
        )


def test_forecast_beats_seasonal_naive_baseline(spark, dataset):
    units = Counter(
        (product["product_category_name"], order[BOUGHT].date())
        for order, product in sales(dataset)
    )
    history = {
        key: count
        for key, count in units.items()
        if key[0] is not None and key[1] < FORECAST_START
    }
    forecast_keys = [
        (category, FORECAST_START + timedelta(offset))
        for category in {key[0] for key in history}
        for offset in range(28)
    ]
    results = collect_rows(predictions.forecast_category_units(spark, dataset.folder))
    assert_same_rows(
        [row[:3] for row in results], [(*key, units[key]) for key in forecast_keys]
    )
    assert all(0 <= row[3] < math.inf for row in results)
    if sum(history.values()) >= 5_000:
        baseline_dates = [
            FORECAST_START + timedelta((row[1] - FORECAST_START).days % 7 - 7)
            for row in results
        ]
        naive_error = sum(
            (row[2] - units[row[0], day]) ** 2
            for row, day in zip(results, baseline_dates)
        )
        assert sum((row[2] - row[3]) ** 2 for row in results) < naive_error


def test_future_orders_do_not_leak_into_forecast(spark, awkward):
    shop = Shop(spark, awkward.folder)
    histories = shop.orders, shop.orders.filter(F.col(BOUGHT) < F.lit(FORECAST_START))
    forecasts = [
        demand.forecast(orders_df, shop.items, shop.products, FORECAST_START)
        for orders_df in histories
    ]
    assert_same_rows(*(forecast_df.drop("actual_units") for forecast_df in forecasts))


def test_segments_explain_at_least_half_of_variance(spark, dataset):
    payments = group_by(
        dataset.rows("shop_payments"), lambda payment: payment["order_id"]
    )
    placed_orders = [
        order
        for order in dataset.rows("shop_orders")
        if order[BOUGHT] and order[BOUGHT] <= RUN_CLOCK
    ]
    orders_by_customer = group_by(placed_orders, lambda order: order["customer_id"])
    expected_rfm = []
    for customer in {
        row["customer_id"] for row in dataset.rows("shop_customers")
    } & set(orders_by_customer):
        orders = orders_by_customer[customer]
        spend = sum_money(
            payment["payment_value"]
            for order in orders
            for payment in payments[order["order_id"]]
        )
        recency = RUN_CLOCK.date() - max(order[BOUGHT] for order in orders).date()
        expected_rfm.append(
            (customer, recency.days, len(orders), max(spend or 0.0, 0.0))
        )

    results = collect_rows(predictions.segment_customers(spark, dataset.folder))
    assert_same_rows([row[:4] for row in results], expected_rfm)
    distinct_rfm = {row[1:4] for row in results}
    assert len({row[1:] for row in results}) == len(distinct_rfm)
    if len(distinct_rfm) >= 100:
        log_rfm = np.log1p([row[1:4] for row in results])
        segments = np.array([row[4] for row in results])
        scaled_rfm = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
        clusters = [scaled_rfm[segments == segment] for segment in range(5)]
        assert all(map(len, clusters))
        assert (
            sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
            <= (scaled_rfm**2).sum() / 2
        )


def test_injected_anomalies_get_highest_scores_and_expected_reasons(spark, tmp_path):
    normal_ids = [f"o{i}" for i in range(400)]
    payments = {
        **dict.fromkeys(normal_ids, [50.0]),
        "split": [2.5] * 20,
        "underpaid": [1.0],
        "stranger": [50.0],
    }
    tables = {
        "shop_customers": [
            {"customer_id": name} for name in payments if name != "stranger"
        ],
        "shop_orders": [
            {"order_id": name, "customer_id": name, BOUGHT: utc(2024, 6, 1)}
            for name in payments
        ],
        "shop_items": [
            {"order_id": name, "order_item_id": 1, "price": 50.0} for name in payments
        ],
        "shop_payments": [
            {"order_id": name, "payment_sequential": i, "payment_value": value}
            for name, values in payments.items()
            for i, value in enumerate(values)
        ],
    }
    scored = predictions.flag_unusual_orders(
        spark, write_tables(tmp_path, tables)
    ).collect()
    top_anomalies = sorted(scored, key=lambda row: row.unusual_score)[-3:]
    expected_reasons = {
        "split": "many_payments",
        "underpaid": "paid_below_items",
        "stranger": "unknown_customer",
    }
    assert {row.order_id: row.reasons for row in top_anomalies} == expected_reasons
    assert {row.order_id for row in scored if row.flagged} == set(expected_reasons)


def test_every_order_is_scored_and_at_most_five_percent_are_flagged(spark, dataset):
    scored = predictions.flag_unusual_orders(spark, dataset.folder).collect()
    assert sorted(row.order_id for row in scored) == sorted(
        row["order_id"] for row in dataset.rows("shop_orders")
    )
    assert all(0 <= row.unusual_score < math.inf for row in scored)
    assert sum(row.flagged for row in scored) <= 0.05 * len(scored)
