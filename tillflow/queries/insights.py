"""Reports on sellers, deliveries, customers and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import baskets, centrality, history, reports
from tillflow.queries.dates import RUN_DATE
from tillflow.sources.shop import Shop


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's sales volume, missed shipping deadlines and reviews.

    A unit is late if it reached the carrier after its deadline. An order's reviews count once for each of its
    sellers.
    """
    shop = Shop(spark, data_dir)
    return reports.seller_scores(shop.sellers, shop.items, shop.orders, shop.reviews)


def delivery_times_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery times and late deliveries by seller state and customer state.

    Returns one row per route, with the mean and exact 90th percentile of days from purchase to delivery.
    """
    shop = Shop(spark, data_dir)
    return reports.route_delivery_times(
        shop.orders, shop.items, shop.sellers, shop.customers
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions and the time spent in each status.

    Returns one row per status pair, derived from the change log. An order's current status is excluded
    because its duration is not yet known.
    """
    return history.status_transitions(Shop(spark, data_dir).change_log)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month.

    Counts people, who may have several accounts each. Months in which a cohort made no purchases are omitted.
    """
    shop = Shop(spark, data_dir)
    return reports.cohort_retention(shop.orders, shop.customers)


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per state and day over a rolling 31-day window.

    ``orders`` is exact. ``buyers`` counts people, not accounts, with a standard error below 1%.
    """
    shop = Shop(spark, data_dir)
    return reports.rolling_buyers(shop.orders, shop.customers, RUN_DATE)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month.

    Each estimate is an actual order value, with a rank error of at most 0.1% of the month's order count.
    """
    shop = Shop(spark, data_dir)
    return reports.order_value_quantiles(shop.orders, shop.payments)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased product pairs, with confidence and lift, for cross-selling.

    Returns one row per pair that appears in at least two orders. Orders of any size are included, and each
    product counts once per order.
    """
    return baskets.find_copurchase_pairs(Shop(spark, data_dir).items)


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph.

    Runs 20 PageRank iterations over products that share an order with another product. The scores sum to 1.
    """
    return centrality.copurchase_rank(Shop(spark, data_dir).items)
