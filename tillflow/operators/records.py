"""Operators for the shared record stream, which carries rows of all tables as base64 JSON keyed by table name."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.catalog import TABLES, Table
from tillflow.functions.expressions import encode_base64, let, once, sum_or_zero
from tillflow.functions.json_text import object_fields, row_to_json
from tillflow.functions.raw_fields import (
    declared_fields,
    is_type_mismatch,
    map_declared_fields,
    row_key,
    typed,
    build_key_from_fields,
)
from tillflow.operators.skew import filter_by_batch_keys

RECORD_COLUMNS = ["sequence_number", "partition_key", "arrived_at", "data"]
DEAD_LETTER_COLUMNS = [*RECORD_COLUMNS, "reason", "column_name"]
TABLE_KEY_COLUMNS = ["key", "table_name"]

# Field validation errors in priority order. A record is rejected with the highest-priority error among its fields.
FIELD_ERROR_REASONS = ("missing_key", "bad_type", "too_long")
_MISSING_KEY, _BAD_TYPE, _TOO_LONG = range(len(FIELD_ERROR_REASONS))


def encode_record_data(row: Column) -> Column:
    """Encode a struct or map as record ``data``: JSON with explicit nulls, in single-line base64."""
    return encode_base64(row_to_json(row))


def encode_rows(table: Table, df: DataFrame) -> DataFrame:
    """Encode each row as a stream record, without validation or filtering."""
    key_parts = [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in table.key
    ]
    return df.select(
        F.lit(table.name).alias("partition_key"),
        F.concat_ws("|", *key_parts).alias("row_key"),
        encode_record_data(F.struct(*table.columns)).alias("data"),
    )


def table_name() -> Column:
    """Resolve a record's partition key to a table name, ignoring case. Return null for unknown tables."""
    name = F.lower("partition_key")
    return F.when(name.isin([table.name for table in TABLES]), name)


def table_or_unknown() -> Column:
    return F.coalesce("table_name", F.lit("unknown")).alias("table_name")


def filter_table_records(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Filter records to ``tables``, also keeping records for unknown tables so they can be reported."""
    excluded_tables = [table.name for table in TABLES if table not in tables]
    return (
        records.filter(~F.lower("partition_key").isin(excluded_tables))
        if excluded_tables
        else records
    )


def deduplicate_deliveries(records: DataFrame) -> DataFrame:
    """Deduplicate redelivered records and add the delivery count as ``copies``.

    The shuffle also distributes the expensive decoding evenly, regardless of how the stream is partitioned.
    """
    return records.groupBy(*records.columns).agg(F.count("*").alias("copies"))


def decode_record_data() -> Column:
    """Decode a record's ``data`` to a string. Return null unless it is valid UTF-8 encoded as padded base64."""
    text = F.try_validate_utf8(F.try_to_binary("data", F.lit("base64")).cast("string"))
    return F.when(F.octet_length("data") % 4 == 0, text)


@cache
def _parse_record_fields() -> Column:
    return F.when(
        F.col("table_name").isNotNull(), let(decode_record_data(), object_fields)
    )


@cache
def _findings() -> Column:
    def validate_field(field: Column, raw_value: Column) -> Column:
        return (
            F.when(raw_value.isNull(), F.when(field["is_key"], _MISSING_KEY))
            .when(
                field["type"] == "string",
                F.when(F.length(raw_value) > field["max_length"], _TOO_LONG),
            )
            .when(is_type_mismatch(raw_value, field["type"]), _BAD_TYPE)
        )

    fields = F.col("fields")
    error_codes = map_declared_fields(fields, declared_fields(), validate_field).alias(
        "field_faults"
    )
    return F.when(
        fields.isNotNull(),
        F.struct(error_codes, build_key_from_fields(fields).alias("key")),
    )


@cache
def _validation_columns() -> dict[str, Column]:
    primary_error_code = F.array_min("field_faults")
    reason = (
        F.when(F.col("table_name").isNull(), "unknown_table")
        .when(F.col("fields").isNull(), "malformed")
        .otherwise(F.get(F.lit(list(FIELD_ERROR_REASONS)), primary_error_code))
    )
    field_index = F.array_position("field_faults", primary_error_code).cast("int") - 1
    return {
        "reason": reason,
        "column_name": F.get(declared_fields(), field_index)["name"],
    }


def decode(records: DataFrame) -> DataFrame:
    """Add ``table_name`` and the raw ``fields``, which are null unless the table is known and the data is one JSON object."""
    return records.withColumn("table_name", table_name()).withColumn(
        "fields", once(_parse_record_fields())
    )


def judge(records: DataFrame) -> DataFrame:
    """Decode and validate records in one pass, without a shuffle. Invalid data never raises an error.

    Adds ``table_name``, the raw ``fields``, the typed ``key``, per-column error codes in ``field_faults``,
    the rejection ``reason`` (null for valid records) and the first
    ``column_name`` with that error.
    """
    validated_records = decode(records).withColumn("_findings", once(_findings()))
    return (
        validated_records.select("*", "_findings.*")
        .drop("_findings")
        .withColumns(_validation_columns())
    )


def deduplicate_by_key(validated_records: DataFrame) -> DataFrame:
    """Keep the first valid record per table and key, along with every invalid record.

    Expects the validated output of ``deduplicate_deliveries``. ``records`` and ``copies`` count each group's
    distinct records and deliveries. Invalid records are grouped by sequence number and keep their ``data``;
    valid records keep their ``fields``.
    """
    is_valid = F.col("reason").isNull()
    dedup_key = F.when(is_valid, F.col("key")).otherwise(
        F.col("sequence_number").cast("string")
    )
    record = F.struct(
        "sequence_number",
        "partition_key",
        "arrived_at",
        "column_name",
        F.when(~is_valid, F.col("data")).alias("data"),
        F.when(is_valid, F.col("fields")).alias("fields"),
    )
    groups = validated_records.groupBy(
        dedup_key.alias("key"), "table_name", "reason"
    ).agg(
        F.min_by(record, "sequence_number").alias("first"),
        F.count("*").alias("records"),
        F.sum("copies").alias("copies"),
    )
    return groups.select("*", "first.*").drop("first")


def with_load_outcomes(
    deduplicated_records: DataFrame, stored_keys: DataFrame | None
) -> DataFrame:
    """Add the load ``outcome`` to each row from ``deduplicate_by_key``: faulty, already_present or inserted."""
    outcome = F.when(F.col("reason").isNotNull(), "faulty")
    if stored_keys is not None:
        existing_keys = (
            filter_by_batch_keys(stored_keys, deduplicated_records, TABLE_KEY_COLUMNS)
            .distinct()
            .withColumn("_present", F.lit(True))
        )
        deduplicated_records = deduplicated_records.join(
            existing_keys, TABLE_KEY_COLUMNS, "left"
        )
        outcome = outcome.when(F.col("_present"), "already_present")
    return deduplicated_records.withColumn(
        "outcome", outcome.otherwise("inserted")
    ).drop("_present")


@cache
def stored_columns(table: Table) -> list[Column]:
    """Cast record fields to the table schema. Null strings become empty; other absent fields use their default, if any."""
    columns = []
    for field in table.fields:
        value = typed(F.col("fields")[field.name], field.type)
        if field.type == "string":
            value = F.coalesce(value, F.lit(""))
        elif field.default is not None:
            value = F.when(F.map_contains_key("fields", field.name), value).otherwise(
                field.default
            )
        columns.append(value.alias(field.name))
    return columns


def count_load_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count delivered records by load outcome, with one row per table and one for all unknown tables.

    ``redelivered``, ``faulty``, ``already_present``, ``repeated`` and ``inserted`` add up to ``delivered``.
    """
    record_count = F.col("records")
    outcome = F.col("outcome")
    return outcomes.groupBy(table_or_unknown()).agg(
        F.sum("copies").alias("delivered"),
        F.sum(F.col("copies") - record_count).alias("redelivered"),
        F.count_if(outcome == "faulty").alias("faulty"),
        sum_or_zero(F.when(outcome == "already_present", record_count)).alias(
            "already_present"
        ),
        sum_or_zero(F.when(outcome == "inserted", record_count - 1)).alias("repeated"),
        F.count_if(outcome == "inserted").alias("inserted"),
    )


def find_key_violations(records: DataFrame) -> DataFrame:
    """Find duplicate keys and null or incomplete keys in each table's records."""
    decoded_records = (
        decode(deduplicate_deliveries(records))
        .dropna(subset=["fields"])
        .withColumn("key", build_key_from_fields(F.col("fields")))
    )
    key_stats = decoded_records.groupBy(*TABLE_KEY_COLUMNS).agg(
        F.count("*").alias("records"),
        F.min("sequence_number").alias("first_sequence_number"),
        F.max("sequence_number").alias("last_sequence_number"),
    )
    return key_stats.filter(F.col("key").isNull() | (F.col("records") > 1)).select(
        "table_name",
        F.when(F.col("key").isNull(), "null_key")
        .otherwise("duplicate")
        .alias("violation"),
        row_key("key").alias("row_key"),
        "records",
        "first_sequence_number",
        "last_sequence_number",
    )


def repair_records(validated_records: DataFrame) -> DataFrame:
    """Truncate oversized strings in ``fields`` and add ``repaired_columns``. Type mismatches become null when cast.

    ``repaired_columns`` is null for unrepairable records: those that cannot be decoded or have an invalid key.
    """
    fields = F.col("fields")
    invalid_fields = F.array_compact(
        F.zip_with(
            declared_fields(),
            "field_faults",
            lambda field, error_code: F.when(error_code.isNotNull(), field),
        )
    )

    def format_repaired_columns(failed_fields: Column) -> Column:
        return F.when(
            ~F.exists(failed_fields, lambda field: field["is_key"]),
            F.array_join(failed_fields["name"], ","),
        )

    def truncate_value(name: Column, raw_value: Column) -> Column:
        matching_fields = F.filter(
            declared_fields(),
            lambda field: (field["name"] == name) & (field["type"] == "string"),
        )
        return F.coalesce(
            F.left(raw_value, F.get(matching_fields, 0)["max_length"]), raw_value
        )

    return validated_records.withColumns(
        {
            "repaired_columns": let(invalid_fields, format_repaired_columns),
            "fields": F.transform_values(fields, truncate_value),
        }
    )
