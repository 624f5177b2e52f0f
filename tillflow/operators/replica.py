"""Replica tables holding the latest change per id, and typed views over their payloads.

A stored replica keeps tombstones for ids whose latest change is a delete. Without them, a late-arriving
older change would restore a deleted row. ``live_rows`` filters them out.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.catalog import TABLES, Field, Table
from tillflow.functions.clock import to_epoch_ms
from tillflow.functions.expressions import once
from tillflow.functions.json_text import object_fields
from tillflow.functions.raw_fields import cast_declared_fields
from tillflow.operators.changes import (
    POSITION_COLUMNS,
    ROW_ID_COLUMNS,
    is_delete,
    unusable_reason,
    version,
    with_envelope,
    with_raw_json_objects,
)

REPLICA_SCHEMA = (
    "id string, sourcedb_binlog_gtid string, sourcedb_binlog_file string, sourcedb_binlog_pos string, "
    "payload string, cdc_operation string, cdc_source_info string, ts_ms_sourcedb bigint, ts_ms_cdc bigint, "
    "ts_ms_replica_sf bigint, content_rest string, content_hash bigint"
)
QUARANTINE_SCHEMA = (
    "topic string, topic_partition int, topic_offset bigint, reason string, record_key string, "
    "record_content string, arrived_at timestamp"
)
# Valid JSON never contains these control characters unescaped, so they are safe placeholders for members stored in their own columns.
_CONTENT_PLACEHOLDERS = {"payload": "\x01", "cdc_source_info": "\x02"}


def reduce_messages(
    change_log: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Select the latest change per id and deduplicate unusable messages, in one pass and one shuffle.

    ``unusable`` is null for valid changes. ``messages`` counts the input rows aggregated into each output row.
    """
    reason = unusable_reason().alias("reason")
    quarantine_metadata = F.when(
        reason.isNotNull(),
        F.struct("topic", "topic_partition", "topic_offset", reason, "arrived_at"),
    )
    return (
        with_envelope(change_log, tables=tables)
        .groupBy(*ROW_ID_COLUMNS, quarantine_metadata.alias("unusable"))
        .agg(
            F.max(version("binlog_gtid", "source_ts_ms")).alias("newest"),
            F.count("*").alias("messages"),
        )
        .select(*ROW_ID_COLUMNS, "unusable", "messages", "newest.*")
    )


def quarantine_rows(reduced_messages: DataFrame) -> DataFrame:
    """Return the unusable messages from ``reduce_messages`` with their original content and rejection reason."""
    metadata_columns = [
        f"unusable.{name}"
        for name in ("topic", "topic_partition", "topic_offset", "reason")
    ]
    unusable_messages = reduced_messages.filter(F.col("unusable").isNotNull())
    return unusable_messages.select(
        *metadata_columns,
        F.col("id").alias("record_key"),
        "record_content",
        "unusable.arrived_at",
    )


def with_stored_versions(latest_changes: DataFrame, replicas: DataFrame) -> DataFrame:
    """Add each id's ``stored`` version from ``replicas``, and a ``wins`` flag for changes that supersede it.

    Only the replicas' narrow version columns are read. ``wins`` is null in the rare case that
    both versions have the same position but different content; ``break_ties`` resolves those.
    """
    stored_version = F.struct(
        F.col("ts_ms_cdc").alias("ts_ms"),
        F.col("sourcedb_binlog_file").alias("binlog_file"),
        F.col("sourcedb_binlog_pos").cast("bigint").alias("binlog_pos"),
        F.col("cdc_operation").alias("op"),
        "content_hash",
    )
    replica_versions = replicas.select(*ROW_ID_COLUMNS, stored_version.alias("stored"))
    incoming_position = F.struct(*POSITION_COLUMNS)
    stored_position = F.struct(*(f"stored.{name}" for name in POSITION_COLUMNS))
    is_duplicate = F.xxhash64("record_content") == F.col("stored.content_hash")
    is_newer = F.when(
        F.col("stored").isNull() | (incoming_position > stored_position), True
    ).when((incoming_position < stored_position) | is_duplicate, False)
    return latest_changes.join(replica_versions, ROW_ID_COLUMNS, "left").withColumn(
        "wins", is_newer
    )


def _residual_content() -> Column:
    """Replace separately stored members of ``record_content`` with placeholders, keeping the rest for tiebreaking."""
    content = F.col("record_content")
    for column_name, placeholder in _CONTENT_PLACEHOLDERS.items():
        content = F.replace(
            content, F.coalesce(column_name, F.lit("")), F.lit(placeholder)
        )
    return content


def reconstruct_record_content() -> Column:
    """Reconstruct a stored row's ``record_content`` exactly as it was received."""
    content = F.col("content_rest")
    for column_name, placeholder in reversed(_CONTENT_PLACEHOLDERS.items()):
        content = F.replace(
            content, F.lit(placeholder), F.coalesce(column_name, F.lit(""))
        )
    return content


def break_ties(compared_changes: DataFrame, replicas: DataFrame) -> DataFrame:
    """Resolve tied versions by comparing record content, the final tiebreaker in version order."""
    stored_content = replicas.select(
        *ROW_ID_COLUMNS, reconstruct_record_content().alias("rival")
    )
    is_newer = F.coalesce("wins", F.col("record_content") > F.col("rival"))
    return (
        compared_changes.join(stored_content, ROW_ID_COLUMNS, "left")
        .withColumn("wins", is_newer)
        .drop("rival")
    )


def action(is_newer: Column, stored_op: Column, incoming_op: Column) -> Column:
    """Classify a merge's effect on the replica's live rows as insert, update, delete or none."""
    was_live = stored_op.isNotNull() & ~is_delete(stored_op)
    return (
        F.when(~is_newer, "none")
        .when(is_delete(incoming_op), F.when(was_live, "delete").otherwise("none"))
        .otherwise(F.when(was_live, "update").otherwise("insert"))
    )


def action_counts() -> list[Column]:
    """Return aggregate expressions that count inserted, updated and deleted rows from the ``action`` column."""
    count_aliases = {"insert": "inserted", "update": "updated", "delete": "deleted"}
    return [
        F.count_if(F.col("action") == action_name).alias(alias)
        for action_name, alias in count_aliases.items()
    ]


def merge_report(compared_changes: DataFrame) -> DataFrame:
    """Report the merge action and the resulting latest change for each id in a batch."""

    def get_latest_value(name: str) -> Column:
        return F.when(F.col("wins"), F.col(name)).otherwise(F.col("stored")[name])

    return compared_changes.select(
        "table_name",
        "id",
        action(F.col("wins"), F.col("stored.op"), F.col("op")).alias("action"),
        F.col("messages").alias("batch_changes"),
        get_latest_value("op").alias("cdc_operation"),
        get_latest_value("ts_ms").alias("ts_ms_cdc"),
        get_latest_value("binlog_pos").alias("binlog_pos"),
    )


def replica_rows(latest_changes: DataFrame, processing_time: datetime) -> DataFrame:
    """Convert the latest changes to the replica schema, keeping ``table_name``."""
    rows = with_raw_json_objects(latest_changes, "after", "source").select(
        "table_name",
        "id",
        F.col("binlog_gtid").alias("sourcedb_binlog_gtid"),
        F.col("binlog_file").alias("sourcedb_binlog_file"),
        F.col("binlog_pos").cast("string").alias("sourcedb_binlog_pos"),
        F.col("after").alias("payload"),
        F.col("op").alias("cdc_operation"),
        F.col("source").alias("cdc_source_info"),
        F.col("source_ts_ms").alias("ts_ms_sourcedb"),
        F.col("ts_ms").alias("ts_ms_cdc"),
        F.lit(to_epoch_ms(processing_time)).cast("bigint").alias("ts_ms_replica_sf"),
        "record_content",
    )
    tiebreaker_columns = {
        "content_rest": _residual_content(),
        "content_hash": F.xxhash64("record_content"),
    }
    return rows.withColumns(tiebreaker_columns).drop("record_content")


def live_rows(replica: DataFrame) -> DataFrame:
    """Drop tombstones and internal tiebreaker columns from a stored replica."""
    return replica.filter(~is_delete("cdc_operation")).drop(
        "content_rest", "content_hash"
    )


def typed_view(replica: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return ``id`` and the typed payload columns. Missing fields and type mismatches become null; no rows are dropped."""
    parsed = replica.select("id", once(object_fields(F.col("payload"))).alias("fields"))
    return parsed.select("id", *cast_declared_fields("fields", fields))
