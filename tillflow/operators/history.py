"""Row history and point-in-time queries over the change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.catalog import CUSTOMERS, ORDERS, Table
from tillflow.functions.clock import to_epoch_ms
from tillflow.functions.expressions import once
from tillflow.functions.json_text import object_fields
from tillflow.functions.raw_fields import cast_declared_fields
from tillflow.operators.changes import (
    LOG_COLUMNS,
    POSITION_COLUMNS,
    ROW_ID_COLUMNS,
    distinct_changes,
    deduplicate_messages,
    group_in_version_order,
    is_delete,
    get_latest_changes,
    filter_table_topics,
    filter_usable_messages,
    version,
    with_image_fields,
    with_raw_json_objects,
)
from tillflow.operators.skew import OrderedGroups, nearest, running_count

_MS_PER_HOUR = 3_600_000


def with_key_columns(changes: DataFrame, table: Table) -> DataFrame:
    """Parse ``id`` into the typed key columns of ``table``, dropping changes with an incomplete key."""
    keyed_changes = changes.withColumn("_key", once(object_fields(F.col("id"))))
    return (
        keyed_changes.select("*", *cast_declared_fields("_key", table.key_fields))
        .drop("_key")
        .dropna(subset=list(table.key))
    )


def compact_changes(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Compact the log, preserving replica state at every point in time from ``cutoff`` onward.

    Changes at or after the cutoff are retained. Before it, only the latest change per id is retained,
    even if it is a delete, which must still supersede late arrivals. The result has the log's columns
    and a ``replaced_changes`` count.
    """
    changes = filter_usable_messages(deduplicate_messages(filter_table_topics(log)))
    retention_key = F.when(
        F.col("ts_ms") >= to_epoch_ms(cutoff), F.col("record_content")
    ).alias("kept_anyway")
    latest_version = F.max(
        version("topic", "topic_partition", "topic_offset", "arrived_at")
    ).alias("newest")
    groups = changes.groupBy(*ROW_ID_COLUMNS, retention_key).agg(
        latest_version, (F.count("*") - 1).alias("replaced_changes")
    )
    compacted = groups.select("*", "newest.*", F.col("id").alias("record_key"))
    return compacted.select(
        *LOG_COLUMNS, "table_name", "op", "ts_ms", "replaced_changes"
    )


def replicas_as_of(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of all tables just before ``as_of``, with the time of each row's next change."""
    is_earlier = F.col("ts_ms") < to_epoch_ms(as_of)
    latest_by_id = (
        filter_usable_messages(log)
        .groupBy(*ROW_ID_COLUMNS)
        .agg(
            F.max(F.when(is_earlier, version())).alias("newest"),
            F.min(F.when(~is_earlier, F.col("ts_ms"))).alias("next_change_ms"),
        )
    )
    live_rows = latest_by_id.select(
        *ROW_ID_COLUMNS, "next_change_ms", "newest.*"
    ).filter(~is_delete())
    return with_raw_json_objects(live_rows, "after").select(
        "table_name",
        "id",
        F.col("op").alias("cdc_operation"),
        F.col("ts_ms").alias("ts_ms_cdc"),
        "binlog_pos",
        "next_change_ms",
        F.col("after").alias("payload"),
    )


def current_text_columns(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``table_name`` and the given text columns for the current live rows of all tables."""
    live_rows = with_image_fields(
        get_latest_changes(filter_usable_messages(log)).filter(~is_delete()), "after"
    )
    return live_rows.select(
        "table_name", *(F.col("after")[name].alias(name) for name in columns)
    )


def deleted_rows(log: DataFrame) -> DataFrame:
    """Return the ids whose latest change is a delete, with their last known row image."""
    is_write = ~is_delete()
    latest_by_id = (
        distinct_changes(log)
        .groupBy(*ROW_ID_COLUMNS)
        .agg(
            F.max(F.when(~is_write, version())).alias("last_delete"),
            F.max(F.when(is_write, version())).alias("last_write"),
            F.count_if(is_write).alias("writes"),
        )
    )
    deleted = latest_by_id.filter(
        F.coalesce(
            F.col("last_delete") > F.col("last_write"), F.col("last_delete").isNotNull()
        )
    )
    deleted = with_raw_json_objects(
        deleted.withColumn("record_content", F.col("last_delete.record_content")),
        "before",
    )
    deleted = with_raw_json_objects(
        deleted.withColumn("record_content", F.col("last_write.record_content")),
        "after",
    )
    image_source = F.when(F.col("before").isNotNull(), "before").when(
        F.col("after").isNotNull(), "last_write"
    )
    return deleted.select(
        "table_name",
        "id",
        F.col("last_delete.ts_ms").alias("deleted_ms"),
        "writes",
        F.col("last_write.ts_ms").alias("last_write_ms"),
        image_source.otherwise("none").alias("image_source"),
        F.coalesce("before", "after").alias("image"),
    )


def _typed_states(
    changes: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Select each change's version-ordering columns and a typed ``state`` struct of ``columns`` from its after image."""
    tracked_fields = [field for field in table.fields if field.name in columns]
    state = F.struct(*cast_declared_fields("after", tracked_fields)).alias("state")
    return with_image_fields(changes, "after").select(
        *ROW_ID_COLUMNS, *POSITION_COLUMNS, "record_content", "op", state
    )


def build_row_versions(log: DataFrame, table: Table) -> DataFrame:
    """Build the SCD Type 2 history of ``table``: every row version with its validity interval.

    A change that modifies no non-key column does not create a version. A delete closes the current one.
    """
    non_key_cols = [name for name in table.columns if name not in table.key]
    id_groups = group_in_version_order(
        _typed_states(distinct_changes(log, [table]), table, non_key_cols), log, [table]
    )
    changes = id_groups.before(
        id_groups.rows, previous=nearest(F.struct("op", "state"))
    )
    is_unchanged = ~is_delete("previous.op") & (
        F.col("previous.state") == F.col("state")
    )
    boundaries = changes.withColumn(
        "opens", ~is_delete() & ~is_unchanged.eqNullSafe(True)
    ).filter(F.col("opens") | is_delete())
    boundaries = id_groups.before(boundaries, earlier_versions=running_count("opens"))
    return (
        id_groups.after(boundaries, valid_to_ms=nearest("ts_ms"))
        .filter("opens")
        .select(
            "id",
            (F.col("earlier_versions") + 1).alias("version_no"),
            "state.*",
            F.col("ts_ms").alias("valid_from_ms"),
            "valid_to_ms",
            F.col("valid_to_ms").isNull().alias("is_current"),
        )
    )


def status_transitions(log: DataFrame) -> DataFrame:
    """Count order status transitions and measure the time spent in the previous status."""
    writes = distinct_changes(log, [ORDERS]).filter(~is_delete())
    id_groups = group_in_version_order(
        _typed_states(writes, ORDERS, ["order_status"]), log, [ORDERS]
    )
    changes = id_groups.before(id_groups.rows, previous=nearest("state"))
    status_changes = changes.filter(~F.col("previous").eqNullSafe(F.col("state")))
    transitions = id_groups.before(status_changes, since=nearest("ts_ms")).filter(
        F.col("previous").isNotNull()
    )
    duration_ms = F.col("ts_ms") - F.col("since")
    return transitions.groupBy(
        F.col("previous.order_status").alias("from_status"),
        F.col("state.order_status").alias("to_status"),
    ).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("id").alias("orders"),
        (F.avg(duration_ms) / _MS_PER_HOUR).alias("mean_hours"),
        (F.max(duration_ms) / _MS_PER_HOUR).alias("max_hours"),
    )


def get_latest_changes_since(
    log: DataFrame, table: Table, since: datetime
) -> DataFrame:
    """Return the latest change per key of ``table`` captured at or after ``since``, as typed columns and ``op``."""
    recent_changes = with_key_columns(
        filter_usable_messages(log, [table]).filter(
            F.col("ts_ms") >= to_epoch_ms(since)
        ),
        table,
    )
    non_key_cols = cast_declared_fields(
        "after", [field for field in table.fields if field.name not in table.key]
    )
    latest_changes = with_image_fields(
        get_latest_changes(recent_changes, table.key), "after"
    )
    return latest_changes.select(*table.key, *non_key_cols, "op").select(
        *table.columns, "op"
    )


def with_customer_as_of(df: DataFrame, log: DataFrame, as_of: Column) -> DataFrame:
    """Add ``customer_then``, the typed customer record in effect at each row's ``as_of`` time (an as-of join).

    It is null if the log has no such record at that time or ``as_of`` is null. Changes and input rows are
    unioned into one timeline per customer, which avoids joining each row to all of its customer's changes.
    """
    changes = with_key_columns(
        filter_usable_messages(log, [CUSTOMERS]), CUSTOMERS
    ).withColumn("at", F.col("ts_ms"))
    latest_changes = with_image_fields(
        get_latest_changes(changes, ["customer_id", "at"]), "after"
    )
    customer = F.when(
        ~is_delete(), F.struct(*cast_declared_fields("after", CUSTOMERS.fields))
    )
    states = latest_changes.select(
        "customer_id", "at", F.struct(customer.alias("customer")).alias("change")
    )
    input_rows = df.select(
        "customer_id",
        F.unix_millis(as_of).alias("at"),
        F.struct(*df.columns).alias("row"),
    )
    # Nulls sort first, so a row with a null timestamp matches no change. On ties, changes precede input rows.
    events = states.unionByName(input_rows, allowMissingColumns=True).withColumn(
        "is_row", F.col("row").isNotNull()
    )
    customer_groups = OrderedGroups(events, ["customer_id"], ["at", "is_row"])
    enriched_rows = customer_groups.before(
        customer_groups.rows, then=nearest("change")
    ).filter("is_row")
    return enriched_rows.select("row.*", F.col("then.customer").alias("customer_then"))
