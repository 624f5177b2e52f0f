"""Flag anomalous orders for review before loyalty points are awarded.

Each order has several signals, where higher values are more suspicious. A signal's *surprisal* is -log10
of its tail probability, the fraction of orders at or above its value: 3 means one order in a thousand.
This needs no labels or distributional assumptions, and it explains why an order was flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.clock import elapsed_days, utc_date
from tillflow.functions.expressions import nested_lit
from tillflow.operators.marts import DELIVERED_AT_COLUMN
from tillflow.operators.points import payment_points
from tillflow.operators.reports import PURCHASED_AT_COLUMN
from tillflow.operators.skew import skew_join
from tillflow.session import materialize

# Log-scale bins about 10% wide. A few thousand cover the range of a double, regardless of the data.
_BINS_PER_LOG = 10
_QUICK_DELIVERY_HOURS = 48


def _build_anomaly_signals() -> dict[str, Column]:
    paid, billed = F.col("paid"), F.col("billed")
    return {
        "high_value": paid,
        "paid_above_items": F.round(paid - F.coalesce(billed, F.lit(0.0))),
        "paid_below_items": F.round(billed - F.coalesce(paid, F.lit(0.0))),
        "negative_payment": F.col("refunded"),
        "many_payments": F.col("payments"),
        "many_units": F.col("units"),
        "quick_delivery": _QUICK_DELIVERY_HOURS
        - elapsed_days(PURCHASED_AT_COLUMN, DELIVERED_AT_COLUMN) * 24,
        "many_orders_that_day": F.col("orders_that_day"),
        "unknown_customer": F.col("known").isNull().cast("int"),
    }


def _bin_signal(signal: Column) -> Column:
    return F.ceil(F.log1p(F.greatest(signal, F.lit(0))) * _BINS_PER_LOG).cast("int")


def _bin_order_signals(
    orders: DataFrame, items: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    value = F.col("payment_value")
    payment_totals = payments.groupBy("order_id").agg(
        F.count("*").alias("payments"),
        F.sum(value).alias("paid"),
        F.sum(F.when(value < 0, -value)).alias("refunded"),
        F.sum(payment_points()).alias("points_at_stake"),
    )
    amount = F.coalesce("price", F.lit(0.0)) + F.coalesce("freight_value", F.lit(0.0))
    item_totals = items.groupBy("order_id").agg(
        F.count("*").alias("units"), F.sum(amount).alias("billed")
    )
    dated_orders = orders.withColumn("day", utc_date(PURCHASED_AT_COLUMN))
    daily_counts = dated_orders.groupBy("customer_id", "day").agg(
        F.count("*").alias("orders_that_day")
    )
    features = dated_orders.join(payment_totals, "order_id", "left").join(
        item_totals, "order_id", "left"
    )
    features = skew_join(features, daily_counts, ["customer_id", "day"], "left")
    features = features.join(
        customers.select("customer_id", F.lit(True).alias("known")),
        "customer_id",
        "left",
    )

    bins = [
        F.struct(F.lit(name).alias("signal"), _bin_signal(signal).alias("step"))
        for name, signal in _build_anomaly_signals().items()
    ]
    return features.select(
        "order_id", "customer_id", "points_at_stake", F.array(*bins).alias("steps")
    )


def score_orders(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    threshold: float = 0.005,
) -> DataFrame:
    """Score orders by total surprisal. ``reasons`` lists the signals with tail probability at most ``threshold``."""
    binned = materialize(_bin_order_signals(orders, items, payments, customers))
    histograms = binned.select(F.inline("steps")).groupBy("signal", "step").count()
    signal_window = Window.partitionBy("signal")
    tail_prob = F.sum("count").over(signal_window.orderBy(F.desc("step"))) / F.sum(
        "count"
    ).over(signal_window)
    tail_probs = {
        (name, bin_id): prob
        for name, bin_id, prob in histograms.select(
            "signal", "step", tail_prob
        ).collect()
    }
    bin_ids = range(max((bin_id for _, bin_id in tail_probs), default=0) + 1)
    prob_lookup = [
        [tail_probs.get((name, bin_id)) for bin_id in bin_ids]
        for name in _build_anomaly_signals()
    ]

    order_probs = F.zip_with(
        nested_lit(prob_lookup, "array<array<double>>"),
        "steps",
        lambda probs, signal: probs[signal["step"]],
    )
    scored = binned.withColumn("shares", order_probs)
    reasons = F.filter(
        F.col("steps.signal"), lambda _, i: F.col("shares")[i] <= threshold
    )
    return scored.select(
        "order_id",
        "customer_id",
        "points_at_stake",
        F.aggregate("shares", F.lit(0.0), lambda acc, prob: acc - F.log10(prob)).alias(
            "unusual_score"
        ),
        (F.size(reasons) > 0).alias("flagged"),
        F.nullif(F.array_join(reasons, ","), F.lit("")).alias("reasons"),
    )
