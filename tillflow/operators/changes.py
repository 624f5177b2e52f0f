"""Parse and deduplicate the change data capture (CDC) log.

A *message* is a row of the log. Its *envelope* is the content's ``payload`` field if that is an
object, otherwise the content itself. A message is *usable* if its topic maps to a table and it has a
key, an ``op`` and a capture timestamp. Usable messages with the same topic, key and content are duplicates
of one *change*. A row's *ID* is its key as a string, and *version order* determines its latest change.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.catalog import TABLES, Table
from tillflow.functions.expressions import as_column, let, once, map_lookup
from tillflow.functions.json_text import (
    SENTINEL,
    STRICT_JSON_OPTIONS,
    is_json,
    mark_numbers,
    string_or_null,
    parses_losslessly,
    add_parse_markers,
    extract_raw_fields,
    remove_parse_markers,
)
from tillflow.operators.skew import OrderedGroups, unseen

LOG_COLUMNS = [
    "record_key",
    "topic",
    "topic_partition",
    "topic_offset",
    "arrived_at",
    "record_content",
]
MESSAGE_ID_COLUMNS = ["topic", "topic_partition", "topic_offset"]
ROW_ID_COLUMNS = ["id", "table_name"]
# Version order sorts by these columns, nulls first, with the raw content as the final tiebreaker.
POSITION_COLUMNS = ["ts_ms", "binlog_file", "binlog_pos"]

_VERSION_FIELDS_DDL = "op string, ts_ms bigint, source struct<gtid string, file string, pos bigint, ts_ms bigint>"
_ENVELOPE_FIELDS_DDL = (
    f"{_VERSION_FIELDS_DDL}, transaction struct<id string, total_order bigint>"
)


def _envelope_schema(fields_ddl: str) -> str:
    return f"struct<{fields_ddl}, payload struct<{fields_ddl}>>"


def _unwrap_field(content: Column, name: str) -> Column:
    return F.when(content["payload"].isNotNull(), content["payload"][name]).otherwise(
        content[name]
    )


def _envelope_string_field(path: str) -> Column:
    root = F.when(F.col("_envelope.is_wrapped"), "$.payload.").otherwise("$.")
    return string_or_null(
        F.col(f"_envelope.members.{path}"),
        F.col("record_content"),
        F.concat(root, F.lit(path)),
    )


@cache
def _parse_envelope(wanted: str) -> Column:
    """Parse the envelope into a struct; null unless the content is exactly one well-formed JSON object.

    The content is wrapped in an array and followed by a sentinel, which parses at index 1 only after one complete value.
    """
    content = F.col("record_content")
    schema = f"{SENTINEL} array<{_envelope_schema(wanted)}>, flaw string"
    wrapped = F.concat(
        F.lit(f'{{"{SENTINEL}":['), content, F.lit(f',{{"op":"{SENTINEL}"}}]}}')
    )

    def extract_envelope(parsed: Column) -> Column:
        # A corrupt record can be a syntax error or just a field type mismatch. Only those rows are parsed again.
        is_single_value = F.get(parsed[SENTINEL], 1)["op"] == SENTINEL
        is_well_formed = F.when(
            is_single_value, parsed["flaw"].isNull() | is_json(content)
        )
        value = parsed[SENTINEL][0]
        fields = F.coalesce(value["payload"], value.dropFields("payload"))
        return F.when(
            is_well_formed,
            F.struct(
                fields.alias("members"),
                value["payload"].isNotNull().alias("is_wrapped"),
            ),
        )

    return let(
        F.from_json(
            wrapped,
            schema,
            {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flaw"},
        ),
        extract_envelope,
    )


@cache
def _envelope_columns(with_transaction: bool) -> dict[str, Column]:
    fields = F.col("_envelope.members")
    columns = {
        "well_formed": fields.isNotNull(),
        "op": _envelope_string_field("op"),
        "ts_ms": fields["ts_ms"],
        "binlog_file": F.coalesce(_envelope_string_field("source.file"), F.lit("")),
        "binlog_pos": fields["source"]["pos"],
        "binlog_gtid": F.coalesce(_envelope_string_field("source.gtid"), F.lit("")),
        "source_ts_ms": fields["source"]["ts_ms"],
    }
    if with_transaction:
        columns["transaction_id"] = _envelope_string_field("transaction.id")
        columns["transaction_position"] = fields["transaction"]["total_order"]
    return columns


def filter_table_topics(log: DataFrame, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Filter the log to the given tables' topics. The predicate is pushed down to the scan."""
    return log.filter(F.col("topic").isin([table.topic for table in tables]))


def exclude_other_tables(log: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Drop the topics of all other tables. Messages with unmapped topics are kept so they can be reported."""
    excluded_topics = [
        table.topic
        for table in TABLES
        if table.topic not in {selected.topic for selected in tables}
    ]
    return log.filter(~F.col("topic").isin(excluded_topics)) if excluded_topics else log


def with_ids(log: DataFrame, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Add ``id`` and ``table_name`` (null for unmapped topics) without parsing the content."""
    table_name = map_lookup("topic", {table.topic: table.name for table in tables})
    return log.withColumns({"id": F.col("record_key"), "table_name": table_name})


def with_envelope(
    log: DataFrame, with_transaction: bool = False, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Add the ID columns and envelope fields. Fields that are missing or have the wrong JSON type parse as null."""
    envelope = _parse_envelope(
        _ENVELOPE_FIELDS_DDL if with_transaction else _VERSION_FIELDS_DDL
    )
    parsed = with_ids(log, tables).withColumn("_envelope", once(envelope))
    return parsed.withColumns(_envelope_columns(with_transaction)).drop("_envelope")


def unusable_reason() -> Column:
    """Return the reason a message cannot be merged, or null if it is usable."""
    return (
        F.when(F.col("table_name").isNull(), "unmapped_topic")
        .when(F.col("record_content").isNull(), "tombstone")
        .when(~F.col("well_formed"), "malformed")
        .when(F.col("id").isNull(), "missing_key")
        .when(F.col("op").isNull(), "missing_op")
        .when(F.col("ts_ms").isNull(), "missing_ts")
    )


def filter_usable_messages(
    log: DataFrame, tables: Sequence[Table] = TABLES, with_transaction: bool = False
) -> DataFrame:
    """Return the usable messages with their envelope fields, including duplicates. Requires no shuffle."""
    keyed_messages = filter_table_topics(log, tables).dropna(subset=["record_key"])
    return with_envelope(keyed_messages, with_transaction, tables).dropna(
        subset=["op", "ts_ms"]
    )


def deduplicate_messages(log: DataFrame) -> DataFrame:
    """Deduplicate messages by topic, key and content, keeping the earliest arrival.

    The shuffle key includes the content, so a hot key's changes are spread evenly across partitions.
    """
    first_arrival = F.min(
        F.struct("arrived_at", "topic_partition", "topic_offset")
    ).alias("first")
    deduplicated = log.groupBy("record_key", "topic", "record_content").agg(
        first_arrival
    )
    return deduplicated.select("*", "first.*").select(*LOG_COLUMNS)


def deduplicate_new_messages(batch: DataFrame, existing_log: DataFrame) -> DataFrame:
    """Deduplicate the batch and drop messages already in ``existing_log``, whose content is shuffled only as digests."""
    dedup_keys = ["topic", "record_key", "content_digest"]
    digest = F.md5("record_content")
    deduplicated = deduplicate_messages(batch).withColumn("content_digest", digest)
    return unseen(
        deduplicated, existing_log.withColumn("content_digest", digest), dedup_keys
    ).select(*LOG_COLUMNS)


def distinct_changes(
    log: DataFrame, tables: Sequence[Table] = TABLES, with_transaction: bool = False
) -> DataFrame:
    """Return deduplicated changes with their envelope fields and earliest ``arrived_at``."""
    grouped = filter_table_topics(log, tables).groupBy(
        "record_key", "topic", "record_content"
    )
    return filter_usable_messages(
        grouped.agg(F.min("arrived_at").alias("arrived_at")), tables, with_transaction
    )


def is_delete(op: Column | str = "op") -> Column:
    return as_column(op) == "d"


def version(*extra_cols: str) -> Column:
    """Build a struct that sorts in version order. Its ``max`` gives the latest change using map-side aggregation."""
    return F.struct(*POSITION_COLUMNS, "record_content", "op", *extra_cols)


def get_latest_changes(
    changes: DataFrame, keys: Sequence[str] = ROW_ID_COLUMNS
) -> DataFrame:
    """Return the latest change for each ID, including deletes."""
    return (
        changes.groupBy(*keys)
        .agg(F.max(version()).alias("newest"))
        .select(*keys, "newest.*")
    )


def group_in_version_order(
    changes: DataFrame, log: DataFrame, tables: Sequence[Table] = TABLES
) -> OrderedGroups:
    """Group changes by ID in version order. Hot keys are detected from the unparsed ``log``."""
    keys = with_ids(filter_table_topics(log, tables), tables)
    return OrderedGroups(
        changes,
        ROW_ID_COLUMNS,
        POSITION_COLUMNS,
        last_resort="record_content",
        sized_by=keys,
    )


def _parse_envelope_fields(
    content: Column, names: Sequence[str], field_type: str
) -> Column:
    return F.from_json(
        content,
        _envelope_schema(", ".join(f"{name} {field_type}" for name in names)),
        STRICT_JSON_OPTIONS,
    )


def with_image_fields(changes: DataFrame, *image_names: str) -> DataFrame:
    """Add each named row image (``before`` or ``after``) as raw fields; null if the image is missing."""
    images = _parse_envelope_fields(
        mark_numbers(F.col("record_content")), image_names, "map<string,string>"
    )
    parsed = changes.withColumn("_images", once(images))
    for name in image_names:
        parsed = parsed.withColumn(
            name, once(extract_raw_fields(_unwrap_field(F.col("_images"), name)))
        )
    return parsed.drop("_images")


def with_raw_json_objects(changes: DataFrame, *names: str) -> DataFrame:
    """Add each named envelope field as a JSON string; null unless it is an object. Content must be well-formed."""
    content = F.col("record_content")
    is_lossless = F.col("_is_plain")

    def extract_object_json(name: str) -> Column:
        text = _unwrap_field(F.col("_texts"), name)
        return F.when(
            text.startswith("{"),
            F.when(is_lossless, text).otherwise(remove_parse_markers(text)),
        )

    return (
        changes.withColumn("_is_plain", parses_losslessly(content))
        .withColumn(
            "_texts",
            once(
                _parse_envelope_fields(
                    F.when(is_lossless, content).otherwise(add_parse_markers(content)),
                    names,
                    "string",
                )
            ),
        )
        .withColumns({name: extract_object_json(name) for name in names})
        .drop("_is_plain", "_texts")
    )


def flatten(log: DataFrame) -> DataFrame:
    """Flatten the envelope into columns, with one row per message on a mapped topic, including unusable messages."""
    messages = with_envelope(
        filter_table_topics(log).drop("arrived_at").distinct(), with_transaction=True
    )
    sanitized = messages.withColumn(
        "record_content", F.when(F.col("well_formed"), F.col("record_content"))
    )
    return with_raw_json_objects(sanitized, "before", "after").select(
        "table_name",
        "topic_partition",
        "topic_offset",
        "id",
        F.col("op").alias("cdc_operation"),
        F.col("ts_ms").alias("ts_ms_cdc"),
        F.col("source_ts_ms").alias("ts_ms_sourcedb"),
        "binlog_gtid",
        "binlog_file",
        "binlog_pos",
        "transaction_id",
        F.col("before").isNotNull().alias("has_before"),
        F.col("after").isNotNull().alias("has_after"),
        F.col("after").alias("payload"),
    )
