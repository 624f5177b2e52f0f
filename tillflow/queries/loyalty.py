"""Loyalty programme queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import accounts, points
from tillflow.plans import ingest, loyalty
from tillflow.queries.dates import FIRST_STREAM_AWARD, RUN_CLOCK
from tillflow.sources.lake import Lake
from tillflow.sources.shop import Shop
from tillflow.streaming import live_marts, records
from tillflow.streaming.runner import DRAIN


def award_reward_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the noon points award for orders whose return period has just ended, and return all balances.

    Returns one row per customer. An order is eligible from 240 hours (inclusive) to 264 hours (exclusive)
    after delivery, regardless of status. ``strict_reward_points`` shows what a SQL update without null
    handling would store: null for customers who earned no points.
    """
    lake = Lake.scratch(spark)
    loyalty.run_award(lake, Shop(spark, data_dir), RUN_CLOCK)
    snapshot = lake.snapshot()
    return points.build_award_statement(
        loyalty.read_balances(snapshot),
        loyalty.read_awarded_orders(snapshot, RUN_CLOCK),
    )


def award_points_during_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Award points daily at noon on the ingest stream's target tables, without stopping the stream.

    Returns one row per award run and credited customer, with the updated balance. Runs are triggered by
    record arrival times, and each run sees only the rows stored before its noon cutoff.
    """
    shop = Shop(spark, data_dir)
    lake = Lake.scratch(spark)
    with lake.transaction() as transaction:
        ingest.seed_tables(transaction, shop)
    records.start_ingest(
        shop.record_stream(), lake, DRAIN, first_award=FIRST_STREAM_AWARD
    ).awaitTermination()
    return lake.read(loyalty.STATEMENTS)


def points_ledger_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all daily runs at once into a ledger with one entry per order and running totals.

    An entry's ``award_time`` is the first noon at or after the end of its order's return period.
    """
    shop = Shop(spark, data_dir)
    lake = Lake.scratch(spark)
    loyalty.backfill_ledger(lake, shop.orders, shop.payments, shop.customers, RUN_CLOCK)
    return loyalty.read_ledger(lake.snapshot())


def points_pending_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pending points for orders still in their return period.

    Returns one row per customer with such an order, including their balance and next award time.
    """
    shop = Shop(spark, data_dir)
    return points.pending_points(shop.orders, shop.payments, shop.customers, RUN_CLOCK)


def stream_points_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain each customer's earned points from streamed order and payment changes.

    Returns one row per customer with a paid order past its return period. Updates and deletes retract
    previously earned points.
    """
    lake = Lake.scratch(spark)
    live_marts.start_points(
        Shop(spark, data_dir).change_stream(), lake, RUN_CLOCK, DRAIN
    ).awaitTermination()
    return live_marts.earned_points(lake.snapshot())


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by any current or historical person ID, and sum their points.

    Returns one row per account. Links are transitive, and each group is identified by its minimum account ID.
    """
    shop = Shop(spark, data_dir)
    return accounts.account_groups(shop.customers, shop.change_log)
