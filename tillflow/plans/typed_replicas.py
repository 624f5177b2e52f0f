"""Typed replica tables with schema evolution, supporting any number of new source fields with arbitrary names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.catalog import TABLES, Field, Table
from tillflow.functions.expressions import nested_lit, named, quoted
from tillflow.functions.raw_fields import (
    UNDECLARED_TYPES,
    declared_type,
    casts_losslessly,
    cast_declared_fields,
)
from tillflow.operators.changes import (
    is_delete,
    filter_usable_messages,
    with_image_fields,
)
from tillflow.operators.replica import reconstruct_record_content, typed_view
from tillflow.operators.skew import union_all
from tillflow.plans.replication import (
    MergeResult,
    is_in_sync,
    mark_in_sync,
    merge_changes,
    read_replicas,
)
from tillflow.sources.lake import DELETED, LAYER, Lake, Snapshot, Transaction

_NEW_COLUMNS_MARK = "new_columns"


@dataclass(frozen=True)
class NewColumn:
    """An undeclared field. ``fitting`` lists the types all its values cast to losslessly; None while all are null."""

    table_name: str
    sent_as: str
    name: str
    first_seen_ms: int
    fitting: list[str] | None = None

    @property
    def field(self) -> Field:
        return Field(
            self.name,
            self.fitting[0] if self.fitting else "string",
            sent_as=self.sent_as,
        )


def typed_table_name(table: Table) -> str:
    return f"{table.name}_typed"


def new_columns(snapshot: Snapshot) -> list[NewColumn]:
    """Return the columns added by schema evolution, in the order they were added."""
    return [NewColumn(**column) for column in snapshot.marks.get(_NEW_COLUMNS_MARK, [])]


def typed_table_fields(table: Table, added_columns: Sequence[NewColumn]) -> list[Field]:
    """Return a table's catalog fields, followed by its ``added_columns`` that have had a non-null value."""
    typed_columns = (
        column
        for column in added_columns
        if column.table_name == table.name and column.fitting is not None
    )
    return [*table.fields, *(column.field for column in typed_columns)]


def merge_typed_table(
    transaction: Transaction,
    name: str,
    changes: DataFrame,
    fields: Sequence[Field],
    sort_column: str = "id",
) -> None:
    """Upsert one table's applied changes using their ``after`` images. Older rows read as null in new columns."""
    rows = changes.select(
        "id", *cast_declared_fields("after", fields), is_delete().alias(DELETED)
    )
    transaction.upsert(name, rows, ["id"], sort_column)


def rebuild_typed_table(
    transaction: Transaction,
    name: str,
    table: Table,
    fields: Sequence[Field],
    sort_column: str = "id",
) -> None:
    """Rebuild a typed table from the payloads in its replica."""
    if transaction.has_rows(table.replica_name):
        transaction.replace(
            name, typed_view(read_replicas(transaction, [table]), fields), sort_column
        )
    else:
        transaction.drop(name)
        transaction.create(
            name,
            ", ".join(
                [
                    "id string",
                    *(f"{quoted(field.name)} {field.type}" for field in fields),
                ]
            ),
        )


def _unique_column_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it differs, ignoring case, from all existing and reserved names."""
    reserved_names = {
        name.upper() for name in ("", "id", DELETED, LAYER, *existing_names)
    }
    while candidate.upper() in reserved_names:
        candidate += "_"
    return candidate


def _discover_new_columns(
    changes: DataFrame, known_columns: Sequence[NewColumn], tables: Sequence[Table]
) -> list[NewColumn]:
    """Return ``known_columns`` updated from the changes' after images, plus any newly discovered columns."""
    fields = with_image_fields(changes, "after").select(
        "table_name", "ts_ms", F.explode("after").alias("name", "text")
    )
    lossless_types = F.array(
        *(
            F.when(F.bool_and(casts_losslessly(F.col("text"), dtype)), dtype)
            for dtype in UNDECLARED_TYPES
        )
    )
    undeclared = fields.filter(declared_type(F.col("name")).isNull()).groupBy(
        "table_name", "name"
    )
    field_stats = undeclared.agg(
        F.min("ts_ms"), F.when(F.count("text") > 0, F.array_compact(lossless_types))
    ).collect()

    columns = {(column.table_name, column.sent_as): column for column in known_columns}
    declared_columns = {table.name: table.columns for table in tables}
    for table_name, source_name, seen_ms, types in sorted(
        field_stats, key=lambda row: (row[2], row[0], row[1])
    ):
        if (column := columns.get((table_name, source_name))) is None:
            existing_names = [
                *declared_columns[table_name],
                *(col.name for col in columns.values() if col.table_name == table_name),
            ]
            column = NewColumn(
                table_name,
                source_name,
                _unique_column_name(source_name, existing_names),
                seen_ms,
            )
        if types is not None:
            column = replace(
                column,
                fitting=[
                    dtype
                    for dtype in types
                    if column.fitting is None or dtype in column.fitting
                ],
            )
        columns[table_name, source_name] = replace(
            column, first_seen_ms=min(column.first_seen_ms, seen_ms)
        )
    return list(columns.values())


def _read_stored_changes(snapshot: Snapshot, table: Table) -> DataFrame:
    table_name = F.lit(table.name).alias("table_name")
    content = reconstruct_record_content().alias("record_content")
    return snapshot.read(table.replica_name).select(
        table_name, F.col("ts_ms_cdc").alias("ts_ms"), content
    )


def evolve(
    transaction: Transaction, merge: MergeResult, tables: Sequence[Table] = TABLES
) -> None:
    """Apply a merge to the typed tables, adding a column for each new field, in the same commit.

    Fields are discovered in all usable changes, including superseded ones, so inferred types and first-seen
    times are independent of batch boundaries. Adding a column rewrites no data. A table is rebuilt from its
    replica only if a value cannot be cast losslessly to an added column's type, or if it has missed a merge.
    """
    stale_tables = [
        table
        for table in tables
        if not is_in_sync(transaction, typed_table_name(table), [table])
    ]
    non_empty_tables = [
        table for table in tables if transaction.before.has_rows(table.replica_name)
    ]
    missed_changes = [
        _read_stored_changes(transaction, table)
        for table in stale_tables
        if table in non_empty_tables
    ]
    changes = filter_usable_messages(merge.log, tables).select(
        "table_name", "ts_ms", "record_content"
    )
    known_columns = new_columns(transaction)
    updated_columns = _discover_new_columns(
        union_all([changes, *missed_changes]), known_columns, tables
    )
    transaction.marks[_NEW_COLUMNS_MARK] = [
        asdict(column) for column in updated_columns
    ]

    applied_changes = with_image_fields(merge.compared.filter("wins"), "after").select(
        "table_name", "id", "op", "after"
    )
    applied_changes = transaction.cache_now(applied_changes)
    for table in tables:
        name = typed_table_name(table)
        fields = typed_table_fields(table, updated_columns)
        is_initial_load = table in merge.tables and table not in non_empty_tables
        if not is_initial_load and (
            table in stale_tables
            or not set(typed_table_fields(table, known_columns)) <= set(fields)
        ):
            rebuild_typed_table(transaction, name, table, fields)
        elif table in merge.tables:
            merge_typed_table(
                transaction,
                name,
                applied_changes.filter(F.col("table_name") == table.name),
                fields,
            )
        mark_in_sync(transaction, name, [table])


def merge_with_schema_evolution(lake: Lake, log: DataFrame, clock: datetime) -> None:
    """Merge one batch into the replicas and their typed tables."""
    with lake.transaction() as transaction:
        evolve(transaction, merge_changes(transaction, log, clock))


def describe_columns(snapshot: Snapshot, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Describe each typed table column: its type, whether and when the source added it, and its non-null count.

    A field that has only been null so far has the type ``void``, and is not stored yet.
    """
    added_columns = new_columns(snapshot)
    metadata_schema = "array<struct<column_name: string, data_type: string, is_declared: boolean, first_seen_ms: bigint>>"

    def describe_table(table: Table) -> DataFrame:
        df = snapshot.read(typed_table_name(table))
        types = {
            field.name: "bigint" if field.type == "long" else field.type
            for field in typed_table_fields(table, added_columns)
        }
        first_seen = {
            column.name: column.first_seen_ms
            for column in added_columns
            if column.table_name == table.name
        }
        names = [*table.columns, *first_seen]
        column_metadata = [
            {
                "column_name": name,
                "data_type": types.get(name, "void"),
                "is_declared": name in table.columns,
                "first_seen_ms": first_seen.get(name),
            }
            for name in names
        ]
        stored_columns = set(df.columns)
        non_null_counts = F.array(
            *(
                F.count(named(name) if name in stored_columns else F.lit(None))
                for name in names
            )
        )
        totals = df.agg(
            F.count("*").alias("live_rows"), non_null_counts.alias("filled")
        )
        return totals.select(
            "*", F.posexplode(nested_lit(column_metadata, metadata_schema))
        ).select(
            F.lit(table.name).alias("table_name"),
            "col.*",
            "live_rows",
            F.get("filled", "pos").alias("filled_rows"),
        )

    return union_all(map(describe_table, tables))
