"""Streaming jobs that land the CDC feed and keep the replicas up to date."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.catalog import CHANGE_LOG_SCHEMA, TABLES, Table
from tillflow.functions.expressions import or_zero, map_lookup
from tillflow.operators.changes import (
    MESSAGE_ID_COLUMNS,
    filter_table_topics,
    exclude_other_tables,
)
from tillflow.operators.skew import PersistFn, union_all, unseen
from tillflow.plans import typed_replicas
from tillflow.plans.replication import (
    MergeResult,
    create_replicas,
    merge_changes,
    read_replicas,
    record_runs,
)
from tillflow.sources.lake import Lake, RoutedTables, Snapshot, Transaction
from tillflow.streaming import runner, totals
from tillflow.streaming.runner import StreamConfig

UNMAPPED = "unmapped_messages"
EVERY_MINUTE = StreamConfig(interval_seconds=60)

# Counts per topic and log table: rows read from the feed (``rows_read``) and written to the log (``landed``).
_DELIVERIES = "topic_deliveries"
_TOPIC_AND_LOG = ["topic", "log"]
_CAUGHT_UP = "caught_up_messages"


def _topic_to_log_name(tables: Sequence[Table]) -> Column:
    return map_lookup("topic", {table.topic: table.log_name for table in tables})


def _routed_logs(tables: Sequence[Table]) -> RoutedTables:
    return RoutedTables(
        "log",
        {name: name for name in (*(table.log_name for table in tables), UNMAPPED)},
    )


def _filter_new_messages(
    transaction: Transaction, messages: DataFrame, keep: PersistFn | None = None
) -> DataFrame:
    """Drop messages that have already landed, scanning only the batch's offset range per log and partition."""
    predicates_by_log: dict[str, list[str]] = {}
    offset_ranges = messages.groupBy("log", "topic", "topic_partition").agg(
        F.min("topic_offset"), F.max("topic_offset")
    )
    for log_name, _, partition, min_offset, max_offset in offset_ranges.collect():
        if transaction.has_rows(log_name):
            predicate = f"topic_partition = {partition} AND topic_offset BETWEEN {min_offset} AND {max_offset}"
            predicates_by_log.setdefault(log_name, []).append(predicate)
    landed = [
        transaction.read(log_name).filter(" OR ".join(predicates))
        for log_name, predicates in predicates_by_log.items()
    ]
    return (
        unseen(messages, union_all(landed), MESSAGE_ID_COLUMNS, keep)
        if landed
        else messages
    )


def _compute_count_deltas(deliveries: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the increments to the delivery totals for the given deliveries and landed messages."""
    read_counts = deliveries.select(
        *_TOPIC_AND_LOG, "rows_read", F.lit(0).alias("landed")
    )
    return read_counts.unionByName(
        landed.select(
            *_TOPIC_AND_LOG, F.lit(0).alias("rows_read"), F.lit(1).alias("landed")
        )
    )


def _update_delivery_totals(transaction: Transaction, counts: DataFrame) -> None:
    transaction.drop(_DELIVERIES)
    totals.add(transaction, _DELIVERIES, counts, _TOPIC_AND_LOG)


def _backfill_delivery_totals(transaction: Transaction) -> None:
    """Backfill the delivery totals of a lake that previously tracked only ``rows_read`` per topic."""
    logs = RoutedTables(
        "log",
        {
            name: name
            for name in transaction.names()
            if name == UNMAPPED or name.endswith("_CDC")
        },
    )
    deliveries = totals.read(transaction, _DELIVERIES).withColumn(
        "log", F.lit(UNMAPPED)
    )
    _update_delivery_totals(
        transaction, _compute_count_deltas(deliveries, transaction.read(logs))
    )


def _append_to_logs(
    transaction: Transaction, batch: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Append new messages to their log tables. Return the deduplicated batch so the source is read only once."""
    log_name = F.coalesce(_topic_to_log_name(tables), F.lit(UNMAPPED)).alias("log")
    deliveries = transaction.cache_now(
        batch.groupBy(*batch.columns, log_name).agg(F.count("*").alias("rows_read"))
    )
    messages = deliveries.drop("rows_read")
    has_landed = any(map(transaction.has_rows, _routed_logs(tables).tables))
    new_messages = (
        _filter_new_messages(transaction, messages, keep=transaction.cache_now)
        if has_landed
        else messages
    )
    totals.add(
        transaction,
        _DELIVERIES,
        _compute_count_deltas(deliveries, new_messages),
        _TOPIC_AND_LOG,
    )
    transaction.append(_routed_logs(tables), new_messages, order="topic_offset")
    return messages.drop("log")


def _create_logs(transaction: Transaction, tables: Sequence[Table]) -> DataFrame | None:
    """Create missing log tables, move their topics' previously unmapped messages into them, and return those messages."""
    new_tables = [
        table for table in tables if table.log_name not in transaction.names()
    ]
    transaction.create(
        _DELIVERIES, "topic string, log string, rows_read bigint, landed bigint"
    )
    transaction.create(_CAUGHT_UP, "topic string, caught_up bigint")
    for name in _routed_logs(tables).tables:
        transaction.create(name, CHANGE_LOG_SCHEMA)
    if "landed" not in transaction.read(_DELIVERIES).columns:
        _backfill_delivery_totals(transaction)
    if not new_tables or not transaction.has_rows(UNMAPPED):
        return None
    unmapped_messages = transaction.read(UNMAPPED)
    log_name = F.coalesce(_topic_to_log_name(new_tables), F.lit(UNMAPPED))
    remapped_log_name = F.when(F.col("log") == UNMAPPED, log_name).otherwise(
        F.col("log")
    )
    _update_delivery_totals(
        transaction,
        totals.read(transaction, _DELIVERIES).withColumn("log", remapped_log_name),
    )
    transaction.replace(
        _routed_logs(new_tables),
        unmapped_messages.withColumn("log", log_name),
        order="topic_offset",
    )
    backfill_messages = filter_table_topics(unmapped_messages, new_tables)
    transaction.append(
        _CAUGHT_UP,
        backfill_messages.groupBy("topic").agg(F.count("*").alias("caught_up")),
    )
    return backfill_messages


def start_routing(
    stream: DataFrame,
    lake: Lake,
    pace: StreamConfig = StreamConfig(),
    tables: Sequence[Table] = TABLES,
) -> StreamingQuery:
    """Write each message exactly once, unchanged, to its topic's log table or the unmapped messages table."""
    with lake.transaction() as transaction:
        _create_logs(transaction, tables)
    return runner.start(
        "routing",
        stream,
        lake,
        lambda transaction, batch, _: _append_to_logs(transaction, batch, tables),
        pace,
    )


def topic_summary(snapshot: Snapshot, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Return each topic's target table and statistics on the messages read and landed so far."""
    landed_stats = (
        snapshot.read(_routed_logs(tables))
        .groupBy("topic")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("record_key").alias("distinct_keys"),
            F.count_if(F.col("record_content").isNull()).alias("tombstones"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    target_table = _topic_to_log_name(tables).alias("target_table")
    read_counts = (
        totals.read(snapshot, _DELIVERIES)
        .groupBy("topic")
        .agg(F.sum("rows_read").alias("rows_read"))
    )
    return read_counts.select("topic", target_table, "rows_read").join(
        landed_stats, "topic"
    )


def start_mapped_replication(
    stream: DataFrame,
    lake: Lake,
    pace: StreamConfig,
    tables: Sequence[Table],
    name: str = "mapped_replication",
) -> StreamingQuery:
    """Land the feed and replicate the topics of ``tables``, in one commit per batch. See ``catalog.mapped_tables``.

    Messages from other topics are stored as unmapped. Restart with additional tables to onboard them: their
    logs and replicas are first backfilled from those messages, and existing replicas are unaffected.
    """

    def land_and_merge(transaction: Transaction, batch: DataFrame, _: int) -> None:
        merge_changes(
            transaction,
            filter_table_topics(_append_to_logs(transaction, batch, tables), tables),
            datetime.now(UTC),
            tables,
        )

    with lake.transaction() as transaction:
        create_replicas(transaction, tables)
        if (backfill_messages := _create_logs(transaction, tables)) is not None:
            merge_changes(transaction, backfill_messages, datetime.now(UTC), tables)
    return runner.start(name, stream, lake, land_and_merge, pace)


def replica_sizes(snapshot: Snapshot, tables: Sequence[Table]) -> DataFrame:
    """Return the count of non-deleted ``rows`` per ``topic``, omitting empty replicas."""
    topic = map_lookup(
        "table_name", {table.name: table.topic for table in tables}
    ).alias("topic")
    return (
        read_replicas(snapshot, tables).groupBy(topic).agg(F.count("*").alias("rows"))
    )


def onboarding_summary(
    snapshot: Snapshot, cutover_snapshot: Snapshot, tables: Sequence[Table]
) -> DataFrame:
    """Return each topic's message counts by ingestion path, and its replica size at the mapping change and now."""
    summary = totals.read(snapshot, _DELIVERIES).filter(
        F.col("log").isin(*_routed_logs(tables).tables) & (F.col("landed") > 0)
    )
    summary = summary.join(snapshot.read(_CAUGHT_UP), "topic", "left")
    for name, source_snapshot in (
        ("rows_at_switch", cutover_snapshot),
        ("replica_rows", snapshot),
    ):
        summary = summary.join(
            replica_sizes(source_snapshot, tables).withColumnRenamed("rows", name),
            "topic",
            "left",
        )
    is_mapped = F.col("log") != UNMAPPED
    return summary.select(
        "topic",
        F.when(is_mapped, F.col("log")).alias("target_table"),
        F.when(is_mapped, F.col("landed") - or_zero("caught_up"))
        .otherwise(0)
        .alias("streamed"),
        or_zero("caught_up"),
        F.when(is_mapped, 0).otherwise(F.col("landed")).alias("set_aside"),
        *(
            F.when(is_mapped, or_zero(name)).alias(name)
            for name in ("rows_at_switch", "replica_rows")
        ),
    )


def start_replication(
    stream: DataFrame,
    lake: Lake,
    pace: StreamConfig = EVERY_MINUTE,
    tables: Sequence[Table] = TABLES,
    then: Callable[[Transaction, MergeResult], None] | None = None,
) -> StreamingQuery:
    """Merge new changes into the replicas as they arrive, and record every run, including failures.

    ``then`` is a post-merge hook for keeping downstream tables in sync; its writes commit with the merge.
    Each set of tables has its own checkpoint, so a newly added table misses no changes.
    """
    name = (
        "replication-"
        + sha256(
            " ".join(sorted(table.topic for table in tables)).encode()
        ).hexdigest()[:12]
    )

    def merge_batch(transaction: Transaction, batch: DataFrame, _: int) -> None:
        merge_result = merge_changes(transaction, batch, datetime.now(UTC), tables)
        if then:
            then(transaction, merge_result)

    def record_failure(lake: Lake) -> None:
        with lake.transaction() as transaction:
            record_runs(
                transaction,
                datetime.now(UTC),
                "failed",
                {table: {} for table in tables},
            )

    with lake.transaction() as transaction:
        create_replicas(transaction, tables)
    return runner.start(
        name,
        exclude_other_tables(stream, tables),
        lake,
        merge_batch,
        pace,
        record_failure,
    )


def start_typed_replication(
    stream: DataFrame,
    lake: Lake,
    pace: StreamConfig = EVERY_MINUTE,
    tables: Sequence[Table] = TABLES,
) -> StreamingQuery:
    """Like ``start_replication``, with a typed table per replica whose schema evolves as new columns arrive."""
    return start_replication(
        stream, lake, pace, tables, partial(typed_replicas.evolve, tables=tables)
    )
