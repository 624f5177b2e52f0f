"""Streaming jobs over the shared record stream. They take its records in the order of their numbers.

A key may be sent again at any time, and a child may come days after its order. No watermark could
be both safe and short, so what these jobs remember lives in lake tables and not in operator state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.catalog import ITEMS, ORDERS, PAYMENTS, TABLES, Table
from tillflow.functions.clock import utc_date
from tillflow.functions.money import exact_sum, round_to_cents
from tillflow.functions.raw_fields import cast_declared_fields
from tillflow.operators import records
from tillflow.operators.skew import filter_by_batch_keys
from tillflow.plans.ingest import create_tables, load_records
from tillflow.plans.loyalty import run_stream_awards, create_award_tables
from tillflow.sources.lake import Lake, Snapshot, Transaction
from tillflow.streaming import runner, totals
from tillflow.streaming.runner import StreamConfig

THROUGHPUT = "stream_throughput"
MATCHES = "order_payment_matches"
CATEGORY_UNITS = "category_units"

_SEEN_RECORDS = "seen_records"
_THROUGHPUT_SCHEMA = "window_start timestamp, table_name string, records bigint, redeliveries bigint, faulty bigint"
_MATCHES_SCHEMA = (
    "order_id string, payment_sequential bigint, order_arrived_at timestamp, "
    "payment_value double, payment_arrived_at timestamp"
)
_UNITS_SCHEMA = "arrival_date date, product_category_name string, units bigint, value decimal(38,10)"


def _start(
    name: str, stream: DataFrame, lake: Lake, apply: Callable, pace: StreamConfig
) -> StreamingQuery:
    return runner.start(name, stream, lake, apply, pace, numbered_by="sequence_number")


def start_ingest(
    stream: DataFrame,
    lake: Lake,
    pace: StreamConfig = StreamConfig(),
    tables: Sequence[Table] = TABLES,
    first_award: datetime | None = None,
) -> StreamingQuery:
    """Split the stream into the typed tables and the dead letters. A batch reaches all of them or none.

    From the noon of ``first_award`` on, the daily award runs within the stream, on the same tables.
    """

    def load(transaction: Transaction, batch: DataFrame, batch_no: int) -> None:
        load_records(transaction, batch, tables, batch_no)
        if first_award:
            run_stream_awards(transaction, batch, first_award)

    with lake.transaction() as transaction:
        create_tables(transaction, TABLES if first_award else tables)
        if first_award:
            create_award_tables(transaction)
    return _start("ingest", stream, lake, load, pace)


def start_throughput(
    stream: DataFrame,
    lake: Lake,
    pace: StreamConfig = StreamConfig(),
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Count records, redeliveries and faults per table in sliding windows of arrival time."""

    def count(transaction: Transaction, batch: DataFrame, _: int) -> None:
        judged = records.judge(records.deduplicate_deliveries(batch)).withColumn(
            "is_faulty", F.col("reason").isNotNull()
        )
        columns = [
            "sequence_number",
            "arrived_at",
            records.table_or_unknown(),
            "is_faulty",
            "copies",
        ]
        delivered = transaction.cache(judged.select(*columns))
        first, last = delivered.agg(
            F.min("sequence_number"), F.max("sequence_number")
        ).head()
        transaction.create(_SEEN_RECORDS, "sequence_number bigint")
        # Numbers grow with time, so this range skips all but the last few files.
        seen = transaction.read(_SEEN_RECORDS).filter(
            F.col("sequence_number").between(first, last)
        )
        marked = delivered.join(
            seen.withColumn("seen", F.lit(True)), "sequence_number", "left"
        )
        is_new = F.col("seen").isNull()
        windows = marked.groupBy(
            F.window("arrived_at", length, slide)["start"].alias("window_start"),
            "table_name",
        )
        counts = windows.agg(
            F.count_if(is_new).alias("records"),
            (F.sum("copies") - F.count_if(is_new)).alias("redeliveries"),
            F.count_if(is_new & F.col("is_faulty")).alias("faulty"),
        )
        totals.add(transaction, THROUGHPUT, counts, ["window_start", "table_name"])
        transaction.append(
            _SEEN_RECORDS,
            marked.filter(is_new).select("sequence_number"),
            order="sequence_number",
        )

    totals.ensure_table(lake, THROUGHPUT, _THROUGHPUT_SCHEMA)
    return _start("throughput", stream, lake, count, pace)


def throughput(snapshot: Snapshot) -> DataFrame:
    """The counts of ``start_throughput`` as of its last batch."""
    return totals.read(snapshot, THROUGHPUT)


def _first_valid_records(
    transaction: Transaction, batch: DataFrame, *tables: Table
) -> DataFrame:
    """For these tables, the batch's first valid record of each key."""
    wanted = batch.filter(records.table_name().isin([table.name for table in tables]))
    valid = records.judge(records.deduplicate_deliveries(wanted)).filter(
        F.col("reason").isNull()
    )
    return transaction.cache_now(
        records.deduplicate_by_key(valid).select("table_name", "fields", "arrived_at")
    )


def _deduplicate_across_batches(
    transaction: Transaction, firsts: DataFrame, table: Table, kept: Sequence[str]
) -> DataFrame:
    """The typed rows of ``table`` whose keys never came before. Their ``kept`` columns are remembered."""
    rows = firsts.filter(F.col("table_name") == table.name).select(
        *cast_declared_fields("fields", table.fields), "arrived_at"
    )
    if transaction.before.has_rows(_state_table_name(table)):
        rows = transaction.cache_now(
            transaction.before.unseen(_state_table_name(table), rows, table.key)
        )
    transaction.append(
        _state_table_name(table), rows.select(*table.key, *kept), order=table.key[0]
    )
    return rows


def _state_table_name(table: Table) -> str:
    return f"first_{table.name}"


def start_payment_matching(
    stream: DataFrame,
    lake: Lake,
    pace: StreamConfig = StreamConfig(),
    within: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Match each order with the payments that arrive ``within`` that time of it, before or after."""

    def pairs(orders: DataFrame, payments: DataFrame) -> DataFrame:
        paired = orders.select(
            "order_id", F.col("arrived_at").alias("order_arrived_at")
        ).join(payments, "order_id")
        apart = F.abs(F.unix_micros("arrived_at") - F.unix_micros("order_arrived_at"))
        return paired.filter(apart <= within // timedelta(microseconds=1)).select(
            "order_id",
            "payment_sequential",
            "order_arrived_at",
            "payment_value",
            F.col("arrived_at").alias("payment_arrived_at"),
        )

    def match(transaction: Transaction, batch: DataFrame, _: int) -> None:
        firsts = _first_valid_records(transaction, batch, ORDERS, PAYMENTS)
        before = transaction.before
        orders = _deduplicate_across_batches(
            transaction, firsts, ORDERS, ["arrived_at"]
        )
        payments = _deduplicate_across_batches(
            transaction, firsts, PAYMENTS, ["payment_value", "arrived_at"]
        )
        matches = pairs(orders, payments)
        if before.has_rows(_state_table_name(ORDERS)):
            earlier_orders = before.read(
                _state_table_name(ORDERS), payments.select("order_id").distinct()
            )
            earlier_payments = before.read(
                _state_table_name(PAYMENTS), orders.select("order_id")
            )
            matches = matches.union(pairs(earlier_orders, payments)).union(
                pairs(orders, earlier_payments)
            )
        transaction.append(MATCHES, matches)

    with lake.transaction() as transaction:
        transaction.create(
            _state_table_name(ORDERS), "order_id string, arrived_at timestamp"
        )
        transaction.create(MATCHES, _MATCHES_SCHEMA)
    return _start("payment_matching", stream, lake, match, pace)


def orders_with_payments(snapshot: Snapshot) -> DataFrame:
    """All matches so far, and a row without payment for each order that has none yet."""
    matches = snapshot.read(MATCHES)
    orders = snapshot.read(_state_table_name(ORDERS)).withColumnRenamed(
        "arrived_at", "order_arrived_at"
    )
    unpaid = orders.join(matches.select("order_id").distinct(), "order_id", "left_anti")
    return matches.unionByName(unpaid, allowMissingColumns=True)


def start_category_units(
    stream: DataFrame,
    products: DataFrame,
    lake: Lake,
    pace: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Keep the units and sales value of streamed items per day of arrival and category."""

    def count(transaction: Transaction, batch: DataFrame, _: int) -> None:
        items = _deduplicate_across_batches(
            transaction, _first_valid_records(transaction, batch, ITEMS), ITEMS, []
        )
        sold = items.groupBy(
            "product_id", utc_date("arrived_at").alias("arrival_date")
        ).agg(F.count("*").alias("units"), exact_sum("price").alias("value"))
        group = ["arrival_date", "product_category_name"]
        known = filter_by_batch_keys(
            products, items.select("product_id").distinct(), ["product_id"]
        )
        differences = sold.join(known, "product_id", "left").select(
            *group, "units", "value"
        )
        totals.add(transaction, CATEGORY_UNITS, differences, group)

    totals.ensure_table(lake, CATEGORY_UNITS, _UNITS_SCHEMA)
    return _start("category_units", stream, lake, count, pace)


def category_units(snapshot: Snapshot) -> DataFrame:
    """The totals of ``start_category_units`` as of its last batch."""
    return (
        totals.read(snapshot, CATEGORY_UNITS)
        .withColumn("sales_value", round_to_cents("value"))
        .drop("value")
    )
