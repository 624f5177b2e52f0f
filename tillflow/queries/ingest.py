"""Publish to, ingest from and monitor the shared record stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.catalog import CUSTOMERS, ORDERS, REVIEWS, TABLES, Table
from tillflow.operators.strict_batches import batches_per_day
from tillflow.plans import ingest
from tillflow.queries.dates import EXPORTED_AT
from tillflow.session import new_scratch_path
from tillflow.sources.lake import Lake, Snapshot
from tillflow.sources.shop import Shop
from tillflow.streaming import records
from tillflow.streaming.runner import DRAIN


def _run_ingest(spark: SparkSession, data_dir: str) -> Snapshot:
    lake = Lake.scratch(spark)
    records.start_ingest(
        Shop(spark, data_dir).record_stream(), lake, DRAIN
    ).awaitTermination()
    return lake.snapshot()


def _read_ingested_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    shop = Shop(spark, data_dir)
    lake = Lake.scratch(spark)
    ingest.append_records(lake, shop.records, [table], start_from=shop)
    return ingest.read_table(lake.snapshot(), table)


def publish_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every row of the eight tables to one stream, as encoded JSON keyed by table name.

    Emits one record per row, without validation or filtering. One shared stream is cheaper than eight.
    """
    shop = Shop(spark, data_dir)
    stream_path = new_scratch_path(spark, "stream")
    ingest.publish(
        {table: shop.table(table) for table in TABLES}, stream_path, EXPORTED_AT
    )
    return spark.read.schema(
        "partition_key string, row_key string, data string"
    ).parquet(stream_path)


def ingest_stream_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route stream records into eight initially empty typed tables, and list the stored rows.

    Each row is listed with its key, source record and null column count.
    """
    return ingest.stored_rows(_run_ingest(spark, data_dir))


def ingest_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream and return the dead-letter records with their rejection reasons.

    The records are unchanged, so they can be replayed. ``column_name`` is the first invalid column.
    """
    return _run_ingest(spark, data_dir).read(ingest.DEAD_LETTERS)


def ingest_atomic_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest in strict mode, where one invalid record rolls back its batch, and report each batch's status.

    A batch contains up to 500 records from one ten-second window. Its ``state`` is committed, invalid_record
    or duplicate_key. Keys from a rolled-back batch can still be inserted by later batches.
    """
    lake = Lake.scratch(spark)
    ingest.load_strict_batches(lake, Shop(spark, data_dir).records)
    return lake.read(ingest.STRICT_BATCHES)


def ingest_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stream to copies of the shop's tables, and count delivered records by outcome.

    Returns one row per table, plus an ``unknown`` row for records that match no table. The five outcome
    counts sum to ``delivered``.
    """
    shop = Shop(spark, data_dir)
    lake = Lake.scratch(spark)
    ingest.append_records(lake, shop.records, start_from=shop)
    return ingest.last_load_counts(lake.snapshot())


def ingest_orders_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stream's orders into an empty typed table.

    Returns one row per order, from its first valid record. Fields are matched by name, never by position.
    """
    lake = Lake.scratch(spark)
    ingest.append_records(lake, Shop(spark, data_dir).records, [ORDERS])
    return ingest.read_table(lake.snapshot(), ORDERS)


def ingest_customers_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new customers from the stream and return the full customer table.

    Existing rows are unchanged and have no ``sequence_number``. A missing balance field defaults to 0; an
    explicit null is preserved.
    """
    return _read_ingested_table(spark, data_dir, CUSTOMERS)


def ingest_reviews_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append reviews from the stream and return the new rows with their text unchanged.

    The composite key is the order ID and review ID. Reviews that exceed the text length limit are
    dead-lettered, never truncated.
    """
    return _read_ingested_table(spark, data_dir, REVIEWS).dropna(
        subset=["sequence_number"]
    )


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream, replay repairable dead-letter records, and report each dead letter's outcome.

    Repairs set type mismatches to null and truncate long strings, but never modify a key. The outcome is
    loaded, superseded (by a row with the same key) or dead.
    """
    lake = Lake.scratch(spark)
    ingest.append_records(lake, Shop(spark, data_dir).records)
    ingest.replay_dead_letters(lake)
    return lake.read(ingest.REPLAY_LOG)


def ingest_batching_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute records per micro-batch by day, to help tune the batch size and wait time.

    Returns one row per arrival date and batch configuration. ``records_per_batch`` is the factor by which
    batching reduces the number of commits.
    """
    return batches_per_day(Shop(spark, data_dir).records)


def stream_throughput_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, redeliveries and errors per table in one-hour windows sliding every 15 minutes.

    Returns one row per window and table. Each record counts in four windows, however late it is read.
    """
    lake = Lake.scratch(spark)
    records.start_throughput(
        Shop(spark, data_dir).record_stream(), lake, DRAIN
    ).awaitTermination()
    return records.throughput(lake.snapshot())


def stream_orders_with_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join streamed orders to payments that arrive within one hour of the order.

    A payment may arrive before or after its order. Records are deduplicated by key, keeping the first.
    """
    lake = Lake.scratch(spark)
    records.start_payment_matching(
        Shop(spark, data_dir).record_stream(), lake, DRAIN
    ).awaitTermination()
    return records.orders_with_payments(lake.snapshot())


def stream_category_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed items into units sold and sales value per day and category.

    Days are based on arrival time. Items of unknown or uncategorized products count under a null category.
    """
    shop = Shop(spark, data_dir)
    lake = Lake.scratch(spark)
    records.start_category_units(
        shop.record_stream(), shop.products, lake, DRAIN
    ).awaitTermination()
    return records.category_units(lake.snapshot())
