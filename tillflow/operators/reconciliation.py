"""Reconcile source tables with their replicas and build repair messages for mismatches."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.catalog import Table
from tillflow.functions.clock import to_epoch_ms, timestamp_lit
from tillflow.functions.expressions import once, map_lookup
from tillflow.functions.json_text import object_fields, row_to_json
from tillflow.functions.raw_fields import (
    canonical_values,
    declared_fields,
    row_key,
    build_key_from_columns,
    build_key_from_fields,
    to_canonical_text,
)
from tillflow.operators.changes import (
    is_delete,
    get_latest_changes,
    filter_usable_messages,
    with_image_fields,
)
from tillflow.operators.records import TABLE_KEY_COLUMNS
from tillflow.operators.skew import OrderedGroups, running_count, union_all

# Sentinel partition that no broker uses, so repairs cannot be confused with CDC feed messages.
REPAIR_PARTITION = -1
# Starts with the highest Unicode code point, JSON-escaped, so it sorts after every real binlog file name.
_REPAIR_BINLOG_FILE = r"\udbff\udfff repair"


def _normalize_source_rows(table: Table, df: DataFrame) -> DataFrame:
    return df.select(
        build_key_from_columns(table).alias("key"),
        F.lit(table.name).alias("table_name"),
        F.array(
            *(
                to_canonical_text(F.col(field.name), field.type)
                for field in table.fields
            )
        ).alias("source"),
        row_to_json(F.struct(*table.key)).alias("source_id"),
        row_to_json(F.struct(*table.columns)).alias("source_image"),
    )


def _find_mismatches(
    sources: Mapping[Table, DataFrame], change_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Find mismatches across all tables in one join by normalizing both sides to a key and an array of values."""
    captured_changes = filter_usable_messages(change_log, list(sources)).filter(
        F.col("ts_ms") < to_epoch_ms(as_of)
    )
    after_values = F.when(
        ~is_delete(), canonical_values(F.col("after"), declared_fields())
    )
    replica_rows = (
        with_image_fields(get_latest_changes(captured_changes), "after")
        .withColumn("key_fields", once(object_fields(F.col("id"))))
        .withColumn("key", once(build_key_from_fields(F.col("key_fields"))))
        .dropna(subset=["key"])
        .select(*TABLE_KEY_COLUMNS, "id", after_values.alias("replica"))
    )
    source_rows = union_all(
        _normalize_source_rows(table, df) for table, df in sources.items()
    )

    source = F.col("source")
    replica = F.col("replica")
    differing_fields = F.filter(
        declared_fields(),
        lambda field, i: ~field["is_key"] & ~source[i].eqNullSafe(replica[i]),
    )
    issue = (
        F.when(replica.isNull(), "missing_in_replica")
        .when(source.isNull(), "extra_in_replica")
        .when(F.size(differing_fields) > 0, "different")
    )
    mismatches = source_rows.join(replica_rows, TABLE_KEY_COLUMNS, "full").filter(
        ~source.eqNullSafe(replica)
    )
    differing_columns = F.when(
        issue == "different", F.array_join(differing_fields["name"], ",")
    )
    return mismatches.withColumns(
        {"issue": issue, "differing_columns": differing_columns}
    ).dropna(subset=["issue"])


def reconcile(
    sources: Mapping[Table, DataFrame], change_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the keys whose rows differ between the source tables and their replicas at the same point in time."""
    mismatches = _find_mismatches(sources, change_log, as_of)
    return mismatches.select(
        "table_name", row_key("key").alias("row_key"), "issue", "differing_columns"
    )


def build_repair_messages(
    sources: Mapping[Table, DataFrame], change_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Build messages in the change log schema that sync the replicas with the source tables.

    Each is a snapshot row or a delete, ordered last within the millisecond before ``as_of``. It therefore
    supersedes all earlier changes but no later ones, and can be merged at any time as a regular batch.
    Reconciling at the same ``as_of`` then finds no mismatches. Offsets continue from previous repairs.
    """
    topics = {table.name: table.topic for table in sources}
    previous_repairs = change_log.filter(
        (F.col("topic_partition") == REPAIR_PARTITION)
        & F.col("topic").isin(*topics.values())
    )
    last_offsets = dict(
        previous_repairs.groupBy("topic").agg(F.max("topic_offset")).collect()
    )
    first_offset = map_lookup(
        "table_name",
        {name: last_offsets.get(topic, -1) + 1 for name, topic in topics.items()},
    )

    mismatches = _find_mismatches(sources, change_log, as_of)
    repair_rows = mismatches.select(
        "table_name", F.coalesce("id", "source_id").alias("record_key"), "source_image"
    )
    table_groups = OrderedGroups(
        repair_rows, ["table_name"], ["record_key", "source_image"]
    )
    image = F.col("source_image")
    offset = first_offset + F.col("earlier")
    content = F.format_string(
        '{"before":null,"after":%s,"source":{"file":"%s","pos":%d},"op":"%s","ts_ms":%d}',
        F.coalesce(image, F.lit("null")),
        F.lit(_REPAIR_BINLOG_FILE),
        offset,
        F.when(image.isNull(), "d").otherwise("r"),
        F.lit(to_epoch_ms(as_of) - 1),
    )
    return table_groups.before(table_groups.rows, earlier=running_count()).select(
        "record_key",
        map_lookup("table_name", topics).alias("topic"),
        F.lit(REPAIR_PARTITION).alias("topic_partition"),
        offset.alias("topic_offset"),
        timestamp_lit(as_of).alias("arrived_at"),
        content.alias("record_content"),
    )
