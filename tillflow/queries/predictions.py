"""Machine learning models trained on historical data and applied to later data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.clock import timestamp_lit
from tillflow.learning import (
    categories,
    complaints,
    delivery,
    demand,
    recommendations,
    segments,
    unusual_orders,
)
from tillflow.operators.reports import PURCHASED_AT_COLUMN
from tillflow.queries.dates import FORECAST_START, RUN_CLOCK, TRAINING_END
from tillflow.session import materialize
from tillflow.sources.lake import Lake
from tillflow.sources.shop import Shop


def predict_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delivery time in days for new orders, using a model trained on past deliveries.

    Returns one row per order placed at or after the training cutoff, with its actual duration if known. The
    model is saved in the lake.
    """
    shop = Shop(spark, data_dir)
    tables = shop.orders, shop.items, shop.customers, shop.sellers, shop.products
    features = materialize(delivery.build_order_features(*tables))
    model = delivery.train(Lake.scratch(spark), features, TRAINING_END)
    return delivery.predict(
        model,
        features.filter(F.col(PURCHASED_AT_COLUMN) >= timestamp_lit(TRAINING_END)),
    )


def predict_bad_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each new review is a complaint, using a model trained on past review text.

    A complaint is a score of 1 or 2. Returns one row per review that has text and was created at or after the
    training cutoff. The model is saved in the lake.
    """
    reviews = complaints.get_reviews_with_text(Shop(spark, data_dir).reviews)
    lake = Lake.scratch(spark)
    complaints.train(lake, reviews, TRAINING_END)
    return complaints.predict(
        lake.snapshot(),
        reviews.filter(F.col("review_creation_date") >= timestamp_lit(TRAINING_END)),
    )


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from product measurements, to impute missing labels and validate existing ones.

    A product's own label never leaks into its prediction, so labelled rows measure out-of-sample accuracy.
    """
    return categories.impute_categories(Shop(spark, data_dir).products)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer based on all customers' purchase history.

    Returns one row per customer and rank. Products the customer has already bought are excluded.
    """
    shop = Shop(spark, data_dir)
    lake = Lake.scratch(spark)
    purchases = recommendations.get_purchases_before(
        shop.orders, shop.items, shop.customers, shop.products, TRAINING_END
    )
    recommendations.store_recommendations(lake, purchases)
    return lake.read(recommendations.RECOMMENDATIONS)


def forecast_category_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily unit sales per category over a four-week horizon, for inventory planning.

    Returns one row per category and day, alongside actual units sold, which are held out from the model.
    """
    shop = Shop(spark, data_dir)
    return demand.forecast(shop.orders, shop.items, shop.products, FORECAST_START)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five recency, frequency and monetary value (RFM) segments to target loyalty offers.

    Returns one row per customer with an order. Segments are numbered from 0 in ascending order of spend.
    """
    shop = Shop(spark, data_dir)
    return segments.segment(
        segments.compute_customer_rfm(
            shop.orders, shop.payments, shop.customers, RUN_CLOCK
        )
    )


def flag_unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score orders for payment, basket and timing anomalies, for review before points are awarded.

    Returns one row per order, with the points it would earn. For a ``flagged`` order, ``reasons`` lists the
    anomalous signals.
    """
    shop = Shop(spark, data_dir)
    return unusual_orders.score_orders(
        shop.orders, shop.items, shop.payments, shop.customers
    )
