"""The shop's scheduled end-to-end daily pipeline."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillflow.catalog import CUSTOMERS, ORDERS, PAYMENTS, table_named
from tillflow.functions.clock import as_utc
from tillflow.operators.marts import city_report
from tillflow.operators.points import points_earned
from tillflow.plans import ingest, loyalty, models
from tillflow.sources.lake import Lake
from tillflow.sources.shop import Shop
from tillflow.streaming.records import start_ingest
from tillflow.streaming.runner import DRAIN


def run_daily_pipeline(lake: Lake, shop: Shop, run_time: datetime) -> DataFrame:
    """Ingest new stream records, award points, refresh the marts, and return the per-city report.

    Each stage commits independently and is idempotent: the stream resumes from its checkpoint, no
    order is credited twice, and the marts are overwritten. To recover from a failure, rerun the day.
    """
    with lake.transaction() as transaction:
        ingest.seed_tables(transaction, shop)
    start_ingest(shop.record_stream(), lake, DRAIN).awaitTermination()

    with lake.transaction() as transaction:
        orders_df, payments_df = (
            transaction.read(table.stored_name) for table in (ORDERS, PAYMENTS)
        )
        loyalty.award_points(transaction, orders_df, payments_df, run_time)

    with lake.transaction() as transaction:
        marts = models.mart_models(as_utc(run_time).date(), as_tables=models.MARTS)
        models.build(
            marts,
            lambda name: transaction.before.read(table_named(name).stored_name),
            transaction,
        )

    snapshot = lake.snapshot()
    points_df = points_earned(loyalty.read_awarded_orders(snapshot, run_time))
    return city_report(
        snapshot.read(CUSTOMERS.stored_name),
        points_df,
        snapshot.read(models.CITY_MODEL),
    )
