"""Loyalty points: one point per ten currency units paid, credited after the order's return period ends."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.clock import floor_to_multiple, timestamp_lit
from tillflow.operators.marts import DELIVERED_AT_COLUMN, filter_payments_by_orders
from tillflow.operators.skew import OrderedGroups, running_sum

# Loyalty programme rules.
SPEND_PER_POINT = 10
RETURN_PERIOD = timedelta(hours=240)
RUN_TIME_OF_DAY = timedelta(hours=12)
RUN_INTERVAL = timedelta(days=1)
_MICROSECOND = timedelta(microseconds=1)

LEDGER_SCHEMA = (
    "order_id string, customer_id string, award_time timestamp, points bigint"
)


def is_past_return_period(as_of: datetime) -> Column:
    """Check whether the order's return period has ended by ``as_of``."""
    return F.col(DELIVERED_AT_COLUMN) <= timestamp_lit(as_of - RETURN_PERIOD)


def due(run_time: datetime) -> Column:
    """Check whether the order's return period has ended since the previous run."""
    return is_past_return_period(run_time) & ~is_past_return_period(
        run_time - RUN_INTERVAL
    )


def last_run_time(timestamp: Column, offset: timedelta = timedelta(0)) -> Column:
    """Return the latest daily run time at or before ``timestamp + offset``."""
    interval_micros = RUN_INTERVAL // _MICROSECOND
    time_of_day_micros = RUN_TIME_OF_DAY // _MICROSECOND
    return F.timestamp_micros(
        floor_to_multiple(
            F.unix_micros(timestamp) + offset // _MICROSECOND - time_of_day_micros,
            interval_micros,
        )
        + time_of_day_micros
    )


def award_time(delivered_at: Column) -> Column:
    """Return the first daily run time at or after the end of the return period."""
    return last_run_time(delivered_at, RETURN_PERIOD + RUN_INTERVAL - _MICROSECOND)


def payment_points() -> Column:
    """Calculate points per payment using half-even rounding, so payments of 25, 25 and 35 earn 8 in total."""
    return F.rint(F.col("payment_value") / SPEND_PER_POINT).cast("bigint")


def with_points(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``points`` to each order, dropping orders without a non-null payment value."""
    points = F.sum(payment_points()).alias("points")
    return orders.join(
        payments.dropna(subset=["payment_value"]).groupBy("order_id").agg(points),
        "order_id",
    )


def build_ledger_entries(
    orders: DataFrame, payments: DataFrame, customers: DataFrame, awarded_at: Column
) -> DataFrame:
    """Build one ledger entry for each order that earns points for a known customer."""
    entries = with_points(orders, payments).select(
        "order_id", "customer_id", awarded_at.alias("award_time"), "points"
    )
    return entries.join(customers, "customer_id", "left_semi").select(*entries.columns)


def points_earned(entries: DataFrame) -> DataFrame:
    """Sum ledger points per customer."""
    return entries.groupBy("customer_id").agg(F.sum("points").alias("points_earned"))


def with_full_balances(customers: DataFrame, overflow_points: DataFrame) -> DataFrame:
    """Return customers with ``reward_points`` widened to 64 bits, including the overflow in ``held_points``."""
    balance = F.col("reward_points") + F.coalesce("held_points", F.lit(0))
    return (
        customers.join(overflow_points, "customer_id", "left")
        .withColumn("reward_points", balance)
        .select(*customers.columns)
    )


def credit_balances(
    customers: DataFrame, entries: DataFrame, overflow_points: DataFrame
) -> DataFrame:
    """Return updated balances for customers with ledger entries, preserving the column type and null balances.

    A balance that would overflow is left unchanged, and the uncredited amount goes in ``held_points``.
    ``held_points`` is 0 when previously held points now fit, and null for all other customers.
    """
    earning_customers = customers.join(points_earned(entries), "customer_id").join(
        overflow_points, "customer_id", "left"
    )
    total = (
        F.col("reward_points")
        + F.coalesce("held_points", F.lit(0))
        + F.col("points_earned")
    )
    balance = F.coalesce(
        total.try_cast(customers.schema["reward_points"].dataType), "reward_points"
    )
    new_held_points = F.when(
        F.col("held_points").isNotNull() | (total != balance), total - balance
    )
    credited_customers = earning_customers.withColumns(
        {"reward_points": balance, "held_points": new_held_points}
    )
    return credited_customers.select(*customers.columns, "held_points")


def build_award_statement(customers: DataFrame, entries: DataFrame) -> DataFrame:
    """Report every customer's balance after a run and the points earned from that run's ``entries``.

    ``strict_reward_points`` is the balance a plain SQL update would produce: null for
    customers with no entries. It is included for comparison and never persisted.
    """
    balance = F.col("reward_points").cast("bigint")
    return customers.join(points_earned(entries), "customer_id", "left").select(
        "customer_id",
        "points_earned",
        balance.alias("reward_points"),
        F.when(F.col("points_earned").isNotNull(), balance).alias(
            "strict_reward_points"
        ),
    )


def with_running_points(ledger: DataFrame) -> DataFrame:
    """Add each customer's running points total, including the current entry, to a stored ledger."""
    customer_groups = OrderedGroups(
        ledger, ["customer_id"], ["award_time", "order_id"], sized_by=ledger
    )
    entries = customer_groups.before(
        customer_groups.rows, earlier=running_sum("points")
    )
    return entries.select(
        *ledger.columns,
        (F.coalesce("earlier", F.lit(0)) + F.col("points")).alias("running_points"),
    )


def pending_points(
    orders: DataFrame, payments: DataFrame, customers: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each customer's points and next award time for delivered orders still in their return period."""
    returnable_orders = orders.filter(
        (F.col(DELIVERED_AT_COLUMN) <= timestamp_lit(as_of))
        & ~is_past_return_period(as_of)
    )
    pending_totals = (
        with_points(
            returnable_orders, filter_payments_by_orders(returnable_orders, payments)
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("pending_orders"),
            F.sum("points").alias("pending_points"),
            award_time(F.min(DELIVERED_AT_COLUMN)).alias("next_award_time"),
        )
    )
    return customers.select("customer_id", "reward_points").join(
        pending_totals, "customer_id"
    )


def eligible_points_totals(
    orders: DataFrame, payments: DataFrame, as_of: datetime
) -> DataFrame:
    """Count each customer's point-earning ``orders`` past their return period and sum their ``points``.

    Both metrics are additive across disjoint sets of order ids.
    """
    eligible_orders = with_points(
        orders.filter(is_past_return_period(as_of)).dropna(subset=["customer_id"]),
        payments,
    )
    order_points = eligible_orders.groupBy("order_id", "customer_id").agg(
        F.sum("points").alias("points")
    )
    return order_points.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("points").alias("points")
    )
