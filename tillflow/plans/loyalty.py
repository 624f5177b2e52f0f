"""Loyalty programme jobs. Each tracks the orders it has credited, so no order is credited twice."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.catalog import CUSTOMERS, ORDERS, PAYMENTS
from tillflow.functions.clock import to_epoch_ms, from_epoch_ms, timestamp_lit
from tillflow.functions.expressions import nested_lit
from tillflow.operators import points
from tillflow.operators.marts import DELIVERED_AT_COLUMN
from tillflow.operators.skew import filter_by_batch_keys
from tillflow.plans.ingest import seed_tables
from tillflow.sources.lake import DELETED, Lake, Snapshot, Transaction
from tillflow.sources.shop import Shop

AWARDS = "points_awards"
LEDGER = "points_ledger"
STATEMENTS = "points_statements"
HELD_POINTS = "held_points"

_STATEMENTS_SCHEMA = "award_time timestamp, customer_id string, points_earned bigint, reward_points bigint"
_LAST_STREAM_AWARD_MARK = "last_stream_award_ms"


def create_award_tables(transaction: Transaction) -> None:
    transaction.create(AWARDS, points.LEDGER_SCHEMA)
    transaction.create(STATEMENTS, _STATEMENTS_SCHEMA)
    transaction.create(HELD_POINTS, "customer_id string, held_points bigint")


def read_balances(snapshot: Snapshot) -> DataFrame:
    """Read customers with their full ``reward_points`` balance, including points that overflow the stored column."""
    return points.with_full_balances(
        snapshot.read(CUSTOMERS.stored_name), snapshot.read(HELD_POINTS)
    )


def _apply_credits(
    transaction: Transaction, customers: DataFrame, entries: DataFrame
) -> None:
    """Append the award entries and credit customer balances, preserving the customer table's declared types."""
    credited = transaction.cache(
        points.credit_balances(customers, entries, transaction.read(HELD_POINTS))
    )
    credited_count, held_count = credited.agg(
        F.count("*"), F.count("held_points")
    ).head()
    if credited_count:
        transaction.append(AWARDS, entries, order="order_id")
        transaction.upsert(
            CUSTOMERS.stored_name, credited.drop("held_points"), CUSTOMERS.key
        )
    if held_count:
        held_points = credited.select(
            "customer_id", "held_points", (F.col("held_points") == 0).alias(DELETED)
        ).dropna()
        transaction.upsert(HELD_POINTS, held_points, CUSTOMERS.key)


def award_points(
    transaction: Transaction, orders: DataFrame, payments: DataFrame, clock: datetime
) -> None:
    """Credit balances in the lake's customer table for the orders due at ``clock``.

    Only customers who earn points are written, along with the award entries for their orders.
    """
    customers = transaction.read(CUSTOMERS.stored_name)
    due_orders = transaction.cache_now(
        orders.filter(points.due(clock)).select("order_id", "customer_id")
    )
    # One day's orders are a small fraction of the total, so filter the other tables by their keys before any shuffle.
    payments = filter_by_batch_keys(payments, due_orders, ["order_id"])
    customers = filter_by_batch_keys(
        customers, due_orders.select("customer_id").distinct(), ["customer_id"]
    )
    create_award_tables(transaction)
    uncredited = transaction.unseen(AWARDS, due_orders, ["order_id"])
    entries = transaction.cache(
        points.build_ledger_entries(
            uncredited, payments, customers, timestamp_lit(clock)
        )
    )
    _apply_credits(transaction, customers, entries)


def _find_award_triggers(records: DataFrame, after_ms: int) -> list[dict[str, int]]:
    """Return the sequence ``number`` and latest triggered award time of each triggering record, in order."""
    last_run_ms = F.unix_millis(points.last_run_time(F.col("arrived_at")))
    candidates = records.groupBy(last_run_ms.alias("up_to_ms")).agg(
        F.min("sequence_number").alias("number")
    )
    triggers = []
    for candidate in sorted(candidates.collect(), key=lambda row: row.number):
        if candidate.up_to_ms > (triggers[-1]["up_to_ms"] if triggers else after_ms):
            triggers.append(candidate.asDict())
    return triggers


def run_stream_awards(
    transaction: Transaction, records: DataFrame, first_award: datetime
) -> None:
    """Run the daily awards triggered by a batch of records that the transaction has just loaded.

    An award runs just before the first record that arrives at or after its scheduled time, and sees only
    the rows stored by then. Stored rows keep their sequence number, so all awards in a batch are computed
    at once and the result is independent of batch boundaries. Late data is not credited retroactively.
    """
    create_award_tables(transaction)
    last_award_ms = transaction.marks.get(
        _LAST_STREAM_AWARD_MARK, to_epoch_ms(first_award - points.RUN_INTERVAL)
    )
    triggers = _find_award_triggers(records, last_award_ms)
    if not triggers:
        return
    transaction.marks[_LAST_STREAM_AWARD_MARK] = up_to_ms = triggers[-1]["up_to_ms"]

    def is_stored_before_trigger(df: DataFrame) -> Column:
        is_late = (
            F.col("sequence_number") >= F.col("trigger")
            if "sequence_number" in df.columns
            else F.lit(False)
        )
        return ~is_late.eqNullSafe(True)

    award_time = points.award_time(F.col(DELIVERED_AT_COLUMN)).alias("award_time")
    trigger_array = nested_lit(
        triggers, "array<struct<up_to_ms: bigint, number: bigint>>"
    )
    trigger = F.get(
        F.filter(trigger_array, lambda x: x["up_to_ms"] >= F.unix_millis(award_time)), 0
    )["number"]
    orders = transaction.read(ORDERS.stored_name)
    orders = orders.filter(
        points.is_past_return_period(from_epoch_ms(up_to_ms))
        & ~points.is_past_return_period(from_epoch_ms(last_award_ms))
    )
    due_orders = orders.withColumn("trigger", trigger).filter(
        is_stored_before_trigger(orders)
    )
    due_orders = transaction.stage(
        due_orders.select("order_id", "customer_id", award_time, "trigger")
    )

    payments = transaction.read(
        PAYMENTS.stored_name, due_orders.select("order_id")
    ).dropna(subset=["payment_value"])
    customers = transaction.read(
        CUSTOMERS.stored_name, due_orders.select("customer_id").distinct()
    )
    uncredited = transaction.unseen(AWARDS, due_orders, ["order_id"])
    matched_orders = uncredited.join(customers, "customer_id").filter(
        is_stored_before_trigger(customers)
    )
    order_payments = (
        matched_orders.select(*due_orders.columns)
        .join(payments, "order_id")
        .filter(is_stored_before_trigger(payments))
    )
    entries = order_payments.groupBy("order_id", "customer_id", "award_time").agg(
        F.sum(points.payment_points()).alias("points")
    )
    entries = transaction.cache(entries)

    daily_points = entries.groupBy("award_time", "customer_id").agg(
        F.sum("points").alias("points_earned")
    )
    # A customer has at most one row per day here.
    running_total = F.sum("points_earned").over(
        Window.partitionBy("customer_id").orderBy("award_time")
    )
    opening_balances = daily_points.join(
        points.with_full_balances(customers, transaction.read(HELD_POINTS)),
        "customer_id",
    )
    statements = opening_balances.select(
        *daily_points.columns,
        (F.col("reward_points") + running_total).alias("reward_points"),
    )
    _apply_credits(transaction, customers, entries)
    transaction.append(STATEMENTS, statements)


def run_award(lake: Lake, shop: Shop, clock: datetime) -> None:
    """Run the daily award for the shop's orders in one commit. Initial balances are seeded from its customers."""
    with lake.transaction() as transaction:
        seed_tables(transaction, shop, [CUSTOMERS])
        award_points(transaction, shop.orders, shop.payments, clock)


def read_awarded_orders(snapshot: Snapshot, clock: datetime) -> DataFrame:
    """Read the orders credited by the run at ``clock``."""
    return snapshot.read(AWARDS).filter(F.col("award_time") == timestamp_lit(clock))


def backfill_ledger(
    lake: Lake,
    orders: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    clock: datetime,
) -> None:
    """Backfill missing ledger entries for all orders that daily runs up to ``clock`` would have credited."""
    award_time = points.award_time(F.col(DELIVERED_AT_COLUMN))
    with lake.transaction() as transaction:
        eligible_orders = orders.filter(
            points.is_past_return_period(clock) & (award_time <= timestamp_lit(clock))
        )
        missing_orders = transaction.unseen(LEDGER, eligible_orders, ["order_id"])
        transaction.append(
            LEDGER,
            points.build_ledger_entries(
                missing_orders, payments, customers, award_time
            ),
        )


def read_ledger(snapshot: Snapshot) -> DataFrame:
    """Read the ledger with running totals, computed on read because entries may be inserted out of order."""
    return points.with_running_points(snapshot.read(LEDGER))
