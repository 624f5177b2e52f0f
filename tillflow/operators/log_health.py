"""Replication completeness and latency metrics, derived from message offsets and arrival times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.catalog import TABLES
from tillflow.functions.clock import epoch_ms_to_date, floor_to_multiple
from tillflow.functions.expressions import map_lookup
from tillflow.operators.changes import (
    MESSAGE_ID_COLUMNS,
    POSITION_COLUMNS,
    ROW_ID_COLUMNS,
    distinct_changes,
    group_in_version_order,
    is_delete,
    filter_table_topics,
    unusable_reason,
    version,
    with_envelope,
)
from tillflow.operators.replica import action, action_counts
from tillflow.operators.skew import (
    OrderedGroups,
    exact_percentile,
    nearest,
    running_min,
    with_cumulative_counts,
)

_OFFSET_BLOCK_BITS = 14
_FIVE_MINUTES_MS = 300_000


def audit_counts(log: DataFrame) -> DataFrame:
    """Count each table's messages and live ids by operation. The two counts are expected to differ.

    To scan the log only once, each message is keyed by partition and offset and, if usable, also by row id.
    """
    message_id = F.concat_ws(":", "topic_offset", "topic_partition")
    version_without_content = version().withField("record_content", F.lit(""))
    message_entry = F.struct(
        message_id.alias("id"),
        F.lit(True).alias("in_log"),
        version_without_content.alias("version"),
    )
    change_entry = F.struct(
        "id", F.lit(False).alias("in_log"), version().alias("version")
    )
    entry_array = F.array(
        message_entry, F.when(unusable_reason().isNull(), change_entry)
    )
    entries = with_envelope(filter_table_topics(log)).select(
        "table_name", F.inline(entry_array)
    )
    latest_ops = (
        entries.dropna(subset=["id"])
        .groupBy(*ROW_ID_COLUMNS, "in_log")
        .agg(F.max("version")["op"].alias("op"))
    )
    counts = (
        latest_ops.filter(F.col("in_log") | ~is_delete())
        .groupBy("table_name", "in_log", "op")
        .count()
    )

    log_name = map_lookup(
        "table_name", {table.name: table.log_name for table in TABLES}
    )
    replica_name = map_lookup(
        "table_name", {table.name: table.replica_name for table in TABLES}
    )
    return counts.select(
        F.when(F.col("in_log"), log_name).otherwise(replica_name).alias("table_name"),
        F.col("op").alias("cdc_operation"),
        F.col("count").alias("row_count"),
    ).orderBy("table_name", F.asc_nulls_last("cdc_operation"))


def simulate_run_history(
    log: DataFrame, interval_seconds: int = 60, task_name: str | None = None
) -> DataFrame:
    """Simulate a periodic merge of the log and return action counts per run, latest run first.

    A change is merged by the first run strictly after its arrival. It is applied only if all newer
    changes for its id fall in later runs, in which case it replaces the last applied change.
    """
    tables = [table for table in TABLES if task_name in (None, table.task_name)]
    scheduled_time = (
        floor_to_multiple(F.floor(F.unix_millis("arrived_at") / 1000), interval_seconds)
        + interval_seconds
    )
    changes = distinct_changes(log, tables).select(
        *ROW_ID_COLUMNS,
        *POSITION_COLUMNS,
        "record_content",
        "op",
        scheduled_time.alias("run"),
    )
    id_groups = group_in_version_order(changes, log, tables)
    is_applied = F.coalesce(F.col("run") < F.col("first_newer_run"), F.lit(True))
    merged = id_groups.after(id_groups.rows, first_newer_run=running_min("run"))
    merged = id_groups.before(
        merged, stored_op=nearest(F.when(is_applied, F.col("op")))
    )
    runs = (
        merged.withColumn("action", action(is_applied, F.col("stored_op"), F.col("op")))
        .groupBy("table_name", "run")
        .agg(F.count("*").alias("changes_in"), *action_counts())
    )
    return runs.select(
        map_lookup(
            "table_name", {table.name: table.task_name for table in TABLES}
        ).alias("task_name"),
        F.timestamp_seconds("run").alias("scheduled_time"),
        *runs.columns[2:],
    ).orderBy(F.desc("scheduled_time"))


def find_offset_gaps(log: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between received messages, per topic and partition.

    Offsets are first compared within fixed-size blocks, so only messages at the boundaries of a
    contiguous range reach the partition-wide scan.
    """
    partition_cols = ["topic", "topic_partition"]
    offset = F.col("topic_offset")
    block_window = Window.partitionBy(
        *partition_cols, F.shiftright(offset, _OFFSET_BLOCK_BITS)
    ).orderBy(offset)
    messages = log.groupBy(*MESSAGE_ID_COLUMNS).agg(
        F.min("arrived_at").alias("arrived_at")
    )
    boundaries = messages.withColumns(
        {
            "follows": F.lag(offset).over(block_window).eqNullSafe(offset - 1),
            "is_followed": F.lead(offset).over(block_window).eqNullSafe(offset + 1),
        }
    ).filter(~F.col("follows") | ~F.col("is_followed"))
    partition_groups = OrderedGroups(boundaries, partition_cols, ["topic_offset"])
    boundaries = partition_groups.before(
        partition_groups.rows, previous=nearest(F.struct(offset, "arrived_at"))
    )
    gap_size = offset - F.col("previous.topic_offset") - 1
    return boundaries.filter(~F.col("follows") & (gap_size > 0)).select(
        *partition_cols,
        (offset - gap_size).alias("first_missing_offset"),
        (offset - 1).alias("last_missing_offset"),
        gap_size.alias("missing_messages"),
        F.col("previous.arrived_at").alias("arrived_before"),
        F.col("arrived_at").alias("arrived_after"),
    )


def reconstruct_transactions(log: DataFrame) -> DataFrame:
    """Reconstruct source transactions across topics and count their missing positions."""
    changes = distinct_changes(log, with_transaction=True)
    transaction_changes = changes.filter(
        F.col("transaction_id").isNotNull() & (F.col("transaction_position") >= 1)
    )
    table_index = F.array_position(
        F.lit([table.name for table in TABLES]), F.col("table_name")
    ).cast("int")
    missing_count = F.max("transaction_position") - F.count_distinct(
        "transaction_position"
    )
    return transaction_changes.groupBy("transaction_id").agg(
        F.count("*").alias("changes"),
        F.bit_count(
            F.bit_or(F.call_function("shiftleft", F.lit(1), table_index))
        ).alias("table_count"),
        F.max("transaction_position").alias("last_position"),
        missing_count.alias("missing_positions"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        (missing_count > 0).alias("has_holes"),
    )


def lag_by_day(log: DataFrame) -> DataFrame:
    """Compute replication lag statistics and out-of-order counts per table and source date."""
    changes = distinct_changes(log).select(
        *ROW_ID_COLUMNS,
        *POSITION_COLUMNS,
        "record_content",
        "arrived_at",
        "source_ts_ms",
    )
    id_groups = group_in_version_order(changes, log)
    timestamped_changes = id_groups.after(
        id_groups.rows, newer_arrived_at=running_min("arrived_at")
    ).dropna(subset=["source_ts_ms"])
    lag_counts = timestamped_changes.groupBy(
        "table_name",
        epoch_ms_to_date("source_ts_ms").alias("source_date"),
        (F.unix_millis("arrived_at") - F.col("source_ts_ms")).alias("lag_ms"),
    ).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("arrived_at") > F.col("newer_arrived_at")).alias("overtaken"),
    )
    group_cols = ["table_name", "source_date"]
    return (
        with_cumulative_counts(lag_counts, group_cols, "lag_ms", "n")
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("changes"),
            exact_percentile("lag_ms", 50).alias("p50_lag_ms"),
            exact_percentile("lag_ms", 95).alias("p95_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.sum(
                F.when(F.col("lag_ms") > _FIVE_MINUTES_MS, F.col("n")).otherwise(0)
            ).alias("over_five_minutes"),
            F.sum("overtaken").alias("out_of_order"),
        )
    )


def find_capture_outages(
    log: DataFrame, tolerance_ms: int = _FIVE_MINUTES_MS
) -> DataFrame:
    """Find the intervals, per table, in which changes occurred at the source but were not being captured.

    A capture delay above ``tolerance_ms`` indicates an outage from the change's source time to its capture
    time. Delays are pre-aggregated by minute, then overlapping intervals are merged into one outage.
    """
    delayed_changes = distinct_changes(log).filter(
        F.col("ts_ms") - F.col("source_ts_ms") > tolerance_ms
    )
    time_buckets = delayed_changes.groupBy(
        "table_name",
        floor_to_multiple(F.col("source_ts_ms"), min(tolerance_ms, 60_000)),
    ).agg(
        F.min("source_ts_ms").alias("from_ms"),
        F.max("ts_ms").alias("until_ms"),
        F.count("*").alias("changes"),
    )
    gap_duration = F.format_string(
        "%d milliseconds", F.col("until_ms") - F.col("from_ms")
    )
    outages = time_buckets.groupBy(
        "table_name", F.session_window(F.timestamp_millis("from_ms"), gap_duration)
    ).agg(
        F.timestamp_millis(F.min("from_ms")).alias("started_at"),
        F.timestamp_millis(F.max("until_ms")).alias("recovered_at"),
        F.sum("changes").alias("delayed_changes"),
    )
    return outages.drop("session_window")


def find_hot_keys(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find keys with approximately ``min_share`` or more of their topic's rows, using one sketch per topic.

    The frequent-items sketch has a maximum error of 3.5 * row count / sketch size, regardless of input order.
    It is sized to keep the error below a quarter of ``min_share``, so a threshold of 0.75 * ``min_share``
    reports every key that reaches ``min_share`` and none below half of it. Only sketches are shuffled.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(40 / min_share)
    topic_stats = (
        log.dropna(subset=["record_key"])
        .groupBy("topic")
        .agg(
            F.count("*").alias("topic_rows"),
            F.call_function(
                "approx_top_k",
                F.col("record_key"),
                F.lit(top_k),
                F.lit(max_items_tracked),
            ).alias("top"),
        )
    )
    key_counts = topic_stats.select(
        "topic", "topic_rows", F.inline("top").alias("record_key", "estimated_rows")
    )
    hot_keys = key_counts.filter(
        F.col("estimated_rows") >= F.col("topic_rows") * (0.75 * min_share)
    )
    return hot_keys.select("topic", "record_key", "topic_rows", "estimated_rows")
