"""Revenue accounting: payment allocation exact to the cent, and an audit trail of every correction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.catalog import ORDERS, PAYMENTS, Table
from tillflow.functions.clock import utc_date
from tillflow.functions.expressions import or_zero
from tillflow.functions.money import EXACT_DECIMAL_TYPE
from tillflow.functions.raw_fields import typed
from tillflow.operators.changes import (
    ROW_ID_COLUMNS,
    is_delete,
    filter_usable_messages,
    version,
    with_image_fields,
)
from tillflow.operators.marts import DELIVERED_AT_COLUMN
from tillflow.operators.skew import OrderedGroups, skew_join, running_count
from tillflow.session import materialize

JOURNAL_SCHEMA = "close_date date, order_id string, delivery_date date, booked double, adjustment double, is_correction boolean"
_BOOKED_COLUMNS = ["order_id", "delivery_date", "payment_value"]


def _to_cents(amount_col: str) -> Column:
    return F.coalesce(
        (F.col(amount_col).cast("decimal(20,2)") * 100).cast("bigint"), F.lit(0)
    )


def allocate_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate each order's payments in full to its items as ``paid_cents``, pro rata by price plus freight.

    Shares are rounded down and leftover cents go to the largest remainders, with ties broken by item ID.
    If all items are free, the total is split equally. An order with payments but no items gets one null-item row.
    """
    payment_totals = payments.groupBy("order_id").agg(
        F.sum(_to_cents("payment_value")).alias("total")
    )
    item_cols = ["order_id", "order_item_id", "product_id", "seller_id"]
    weighted = items.select(
        *item_cols,
        F.greatest(_to_cents("price") + _to_cents("freight_value"), F.lit(0)).alias(
            "weight"
        ),
    )
    orders = weighted.groupBy("order_id").agg(
        F.sum("weight").alias("weights"), F.count("*").alias("items")
    )

    is_free = F.col("weights") == 0
    ratio_cols = {
        "claim": F.abs(or_zero("total")).cast("decimal(19,0)")
        * F.when(is_free, 1).otherwise(F.col("weight")),
        "whole": F.when(is_free, F.col("items")).otherwise(F.col("weights")),
    }
    ratios = skew_join(
        weighted, orders.join(payment_totals, "order_id", "left"), "order_id"
    ).withColumns(ratio_cols)
    shares = materialize(
        ratios.select(
            *item_cols,
            or_zero("total"),
            F.expr("claim div whole AS share"),
            F.expr("claim % whole AS remainder"),
        )
    )
    unallocated = shares.groupBy("order_id").agg(
        (F.abs(F.first("total")) - F.sum("share")).alias("left_over")
    )
    by_remainder = OrderedGroups(
        skew_join(shares, unallocated, "order_id"),
        ["order_id"],
        ["remainder", "order_item_id"],
        descending=["remainder"],
        sized_by=shares,
    )
    abs_cents = F.col("share") + (F.col("ahead") < F.col("left_over")).cast("int")
    paid_cents = (
        F.when(F.col("total") < 0, -abs_cents).otherwise(abs_cents).alias("paid_cents")
    )
    unmatched_payments = payment_totals.join(
        orders, "order_id", "left_anti"
    ).withColumnRenamed("total", "paid_cents")
    allocated = by_remainder.before(by_remainder.rows, ahead=running_count()).select(
        *item_cols, paid_cents
    )
    return allocated.unionByName(unmatched_payments, allowMissingColumns=True)


def daily_states(log: DataFrame, first_close: date | None = None) -> DataFrame:
    """Return the latest ``version`` of each order and payment per arrival date (``since``), with the values to book.

    Changes that arrived before ``first_close`` are assigned to that date. Deletes have null values.
    """
    valid_from = F.greatest(utc_date("arrived_at"), F.lit(first_close)).alias("since")
    latest = (
        filter_usable_messages(log, [ORDERS, PAYMENTS])
        .groupBy(*ROW_ID_COLUMNS, valid_from)
        .agg(F.max(version()).alias("version"))
    )
    after_image = F.when(~is_delete("version.op"), F.col("after"))
    return with_image_fields(
        latest.select("*", "version.record_content"), "after"
    ).select(
        *latest.columns,
        after_image["order_id"].alias("order_id"),
        utc_date(typed(after_image[DELIVERED_AT_COLUMN], "timestamp")).alias(
            "delivery_date"
        ),
        typed(after_image["payment_value"], "double").alias("payment_value"),
    )


def closing_states(states: DataFrame) -> DataFrame:
    """Return the latest state for each ID from the output of ``daily_states``."""
    latest = F.max(F.struct("version", *_BOOKED_COLUMNS)).alias("newest")
    return (
        states.groupBy(*ROW_ID_COLUMNS).agg(latest).select(*ROW_ID_COLUMNS, "newest.*")
    )


def _signed_state_deltas(states: DataFrame, table: Table) -> DataFrame:
    """Emit each end-of-day state with ``sign`` 1 on the ``close_date`` it took effect and -1 when it was superseded.

    Each ID has at most one state per day, so window partitions are bounded by the number of days.
    """
    window = Window.partitionBy("id").orderBy("since")
    max_prior_version = F.max("version").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    table_states = states.filter(F.col("table_name") == table.name).withColumn(
        "is_late", F.col("version") <= max_prior_version
    )
    intervals = table_states.filter(~F.col("is_late").eqNullSafe(True)).withColumn(
        "until", F.lead("since").over(window)
    )
    signed_dates = F.stack(F.lit(2), "since", F.lit(1), "until", F.lit(-1)).alias(
        "close_date", "sign"
    )
    return intervals.select(*_BOOKED_COLUMNS, signed_dates).dropna(
        subset=["order_id", "close_date"]
    )


def revenue_journal(states: DataFrame) -> DataFrame:
    """For each close in ``daily_states``, return the delivered orders whose revenue changed since the previous day."""
    entry_keys = ["order_id", "delivery_date"]
    delivered = _signed_state_deltas(states, ORDERS).dropna(subset=["delivery_date"])
    orders = materialize(
        delivered.groupBy(*entry_keys, "close_date")
        .agg(F.sum("sign").alias("orders"))
        .filter("orders != 0")
    )
    signed_amount = (F.col("sign") * F.col("payment_value")).cast(EXACT_DECIMAL_TYPE)
    payments = (
        _signed_state_deltas(states, PAYMENTS)
        .groupBy("order_id", "close_date")
        .agg(F.sum(signed_amount).alias("paid"))
    )
    events = orders.unionByName(
        payments.join(orders.select(*entry_keys).distinct(), "order_id"),
        allowMissingColumns=True,
    )
    deltas = events.groupBy(*entry_keys, "close_date").agg(
        F.sum("orders").alias("orders"), F.sum("paid").alias("paid")
    )

    window = Window.partitionBy(*entry_keys).orderBy("close_date")
    # These decimal types multiply without precision loss.
    amount = F.sum("orders").over(window).cast("decimal(9,0)") * F.sum("paid").over(
        window
    ).cast("decimal(28,10)")
    booked = deltas.withColumn("booked", F.coalesce(F.round(amount, 2), F.lit(0)))
    adjusted = booked.withColumn(
        "adjustment", F.col("booked") - F.lag("booked", 1, 0).over(window)
    )
    return adjusted.filter("adjustment != 0").select(
        "close_date",
        *entry_keys,
        F.col("booked").cast("double"),
        F.col("adjustment").cast("double"),
        (
            F.col("close_date")
            > F.min("close_date").over(Window.partitionBy("order_id"))
        ).alias("is_correction"),
    )
