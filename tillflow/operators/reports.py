"""Reports over the full order history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.clock import (
    elapsed_days,
    timestamp_lit,
    explode_run_dates,
    utc_date,
    utc_month,
)
from tillflow.functions.expressions import or_zero
from tillflow.functions.money import exact_sum, money_sum, round_to_cents
from tillflow.operators.marts import (
    DELIVERED_AT_COLUMN,
    WINDOW_DAYS,
    aggregate_order_payments,
)
from tillflow.operators.skew import exact_percentile, skew_join, with_cumulative_counts

PURCHASED_AT_COLUMN = "order_purchase_timestamp"
ESTIMATED_DELIVERY_COLUMN = "order_estimated_delivery_date"

# 2**14 buckets give a standard error of 0.8%, with near-exact results at low cardinality.
_BUYER_SKETCH_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 1_000


def order_facts(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Build one denormalized row per order. Child tables are pre-aggregated by order to avoid double counting."""
    item_totals = items.groupBy("order_id").agg(
        F.count("*").alias("units"),
        money_sum("price").alias("items_value"),
        money_sum("freight_value").alias("freight_value"),
    )
    latest_review = F.max(
        F.struct("review_answer_timestamp", "review_id", "review_score")
    )
    review_scores = reviews.groupBy("order_id").agg(
        latest_review["review_score"].alias("review_score")
    )
    return (
        orders.join(item_totals, "order_id", "left")
        .join(aggregate_order_payments(payments), "order_id", "left")
        .join(review_scores, "order_id", "left")
        .join(customers, "customer_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_status",
            "customer_city",
            "customer_state",
            utc_date(PURCHASED_AT_COLUMN).alias("purchase_date"),
            F.datediff(
                utc_date(DELIVERED_AT_COLUMN), utc_date(PURCHASED_AT_COLUMN)
            ).alias("delivery_days"),
            or_zero("units"),
            or_zero("payments"),
            "items_value",
            "freight_value",
            round_to_cents("paid").alias("paid_value"),
            "review_score",
        )
    )


def seller_scores(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Calculate each seller's sales volume, missed shipping deadlines and mean review score.

    An order's reviews count once per seller, regardless of the number of items.
    """
    is_late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    shipments = (
        items.join(orders, "order_id")
        .groupBy("order_id", "seller_id")
        .agg(
            F.count("*").alias("units"),
            exact_sum("price").alias("value"),
            F.count_if(is_late).alias("late_units"),
        )
    )
    review_totals = reviews.groupBy("order_id").agg(
        F.count("review_score").alias("reviews"), F.sum("review_score").alias("score")
    )
    seller_totals = (
        skew_join(shipments, review_totals, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("orders"),
            *(
                F.sum(name).alias(name)
                for name in ("units", "value", "late_units", "reviews", "score")
            ),
        )
    )
    return sellers.join(seller_totals, "seller_id", "left").select(
        "seller_id",
        "seller_state",
        or_zero("units"),
        or_zero("orders"),
        round_to_cents("value").alias("sales_value"),
        or_zero("late_units"),
        or_zero("reviews"),
        F.try_divide("score", "reviews").alias("mean_score"),
    )


def route_delivery_times(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Calculate delivery times and late order counts for each route from seller state to customer state."""
    route_columns = ["seller_state", "customer_state"]
    origins = (
        items.join(sellers, "seller_id").select("order_id", "seller_state").distinct()
    )
    delivered_orders = orders.filter(
        F.col(DELIVERED_AT_COLUMN) >= F.col(PURCHASED_AT_COLUMN)
    ).join(customers, "customer_id")
    durations = (
        delivered_orders.join(origins, "order_id")
        .groupBy(
            *route_columns,
            elapsed_days(PURCHASED_AT_COLUMN, DELIVERED_AT_COLUMN).alias("days"),
        )
        .agg(
            F.count("*").alias("n"),
            F.count_if(
                utc_date(DELIVERED_AT_COLUMN) > utc_date(ESTIMATED_DELIVERY_COLUMN)
            ).alias("late"),
        )
    )
    return (
        with_cumulative_counts(durations, route_columns, "days", "n")
        .groupBy(*route_columns)
        .agg(
            F.sum("n").alias("orders"),
            (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("mean_days"),
            exact_percentile("days", 90).alias("p90_days"),
            F.sum("late").alias("late_orders"),
        )
    )


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Calculate monthly retention for customer cohorts defined by month of first purchase.

    Both window functions run on data already aggregated by month rather than on individual orders.
    """
    customer_ids = customers.select("customer_id", "customer_unique_id").dropna()
    purchase_months = (
        orders.select("customer_id", utc_month(PURCHASED_AT_COLUMN).alias("month"))
        .dropna()
        .distinct()
    )
    monthly_buyers = (
        purchase_months.join(customer_ids, "customer_id")
        .select("customer_unique_id", "month")
        .distinct()
    )
    cohorts = (
        monthly_buyers.withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("customer_unique_id")),
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_people"))
    )
    cohort_size = F.first("active_people").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohorts.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("active_people") / cohort_size}
    )


def rolling_buyers(
    orders: DataFrame, customers: DataFrame, last_run_date: date
) -> DataFrame:
    """Count orders and approximate distinct buyers over the rolling window, by state and run date.

    Builds one HyperLogLog sketch per state and day, then explodes the sketches across run dates instead of the orders.
    """
    purchases = orders.filter(
        F.col(PURCHASED_AT_COLUMN) < timestamp_lit(last_run_date + timedelta(days=1))
    )
    daily_customer_orders = purchases.groupBy(
        "customer_id", utc_date(PURCHASED_AT_COLUMN).alias("day")
    ).count()
    # Hash the id first because the sketch ignores empty strings.
    buyer_sketch = F.hll_sketch_agg(
        F.xxhash64("customer_unique_id"), _BUYER_SKETCH_BITS
    )
    daily_sketches = (
        daily_customer_orders.join(
            customers.dropna(subset=["customer_unique_id"]), "customer_id"
        )
        .groupBy("customer_state", "day")
        .agg(F.sum("count").alias("orders"), buyer_sketch.alias("buyers"))
    )
    windowed_sketches = daily_sketches.withColumn(
        "run_date", explode_run_dates(F.col("day"), WINDOW_DAYS, last_run_date)
    )
    return windowed_sketches.groupBy("run_date", "customer_state").agg(
        F.sum("orders").alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"),
    )


def order_value_quantiles(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value for each purchase month."""
    paid_orders = orders.join(aggregate_order_payments(payments), "order_id").dropna(
        subset=[PURCHASED_AT_COLUMN, "paid"]
    )
    quantiles = F.percentile_approx(
        round_to_cents("paid"), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return paid_orders.groupBy(
        utc_month(PURCHASED_AT_COLUMN).alias("purchase_month")
    ).agg(
        F.count("*").alias("orders"),
        *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
    )
