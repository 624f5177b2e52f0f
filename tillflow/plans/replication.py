"""Batch jobs that maintain replicas of the source tables from the CDC log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillflow.catalog import TABLES, Table
from tillflow.functions.clock import as_utc
from tillflow.operators import changes, history, replica
from tillflow.operators.changes import MESSAGE_ID_COLUMNS, ROW_ID_COLUMNS
from tillflow.sources.inline import create_inline_df
from tillflow.sources.lake import DELETED, Lake, RoutedTables, Snapshot, Transaction

QUARANTINE = "change_quarantine"
RUNS = "replication_runs"
MERGE_REPORT = "merge_report"
COMPACTED_LOG = "compacted_change_log"

_RUNS_SCHEMA = (
    "task_name string, scheduled_time timestamp, state string, messages bigint, "
    "inserted bigint, updated bigint, deleted bigint"
)
_STORED_VERSION_TYPE = (
    "struct<ts_ms bigint, binlog_file string, binlog_pos bigint, op string>"
)


@dataclass(frozen=True)
class MergeResult:
    """A ``log`` batch, its latest change per id ``compared`` with the replicas, and the ``tables`` it covers."""

    log: DataFrame
    compared: DataFrame
    tables: list[Table]

    def winners(self, *tables: Table) -> DataFrame:
        """Return the changes that the merge applied to the replicas of ``tables``, including deletes."""
        return self.compared.filter(
            F.col("wins") & F.col("table_name").isin([table.name for table in tables])
        )


def _replica_routes(tables: Sequence[Table]) -> RoutedTables:
    return RoutedTables(
        "table_name", {table.name: table.replica_name for table in tables}
    )


def _flat_table_routes(tables: Sequence[Table]) -> RoutedTables:
    return RoutedTables(
        "table_name", {table.name: f"{table.name}_changes" for table in tables}
    )


def _table_name_first(df: DataFrame) -> DataFrame:
    return df.select("table_name", *df.drop("table_name").columns)


def read_replicas(snapshot: Snapshot, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Read the non-deleted rows of the replicas, with their ``table_name``."""
    return _table_name_first(replica.live_rows(snapshot.read(_replica_routes(tables))))


def register_view(snapshot: Snapshot, table: Table) -> DataFrame:
    """Register the replica of ``table`` with typed columns as the temp view ``<table>_replica``, and return it."""
    view = replica.typed_view(read_replicas(snapshot, [table]), table.fields)
    view.createOrReplaceTempView(f"{table.name}_replica")
    return view


def _quarantine_messages(transaction: Transaction, deduplicated: DataFrame) -> None:
    unusable = transaction.before.unseen(
        QUARANTINE, replica.quarantine_rows(deduplicated), MESSAGE_ID_COLUMNS[::-1]
    )
    transaction.append(QUARANTINE, unusable, order="topic_offset")


def _count_merge_actions(compared: DataFrame) -> dict[str | None, Row]:
    """Count merge actions and ``tied`` ids per table. Unusable messages are counted under the key None."""
    actions = compared.withColumn(
        "action", replica.action(F.col("wins"), F.col("stored.op"), F.col("op"))
    )
    table_counts = actions.groupBy(
        F.when(F.col("unusable").isNull(), F.col("table_name"))
    ).agg(
        F.sum("messages").alias("messages"),
        *replica.action_counts(),
        F.count_if(F.col("wins").isNull()).alias("tied"),
        F.max("ts_ms").alias("newest_ms"),
    )
    return {counts[0]: counts for counts in table_counts.collect()}


def _compare_with_replicas(
    transaction: Transaction, deduplicated: DataFrame, tables: Sequence[Table]
) -> tuple[DataFrame, dict[str | None, Row]]:
    """Return the cached batch with ``stored`` versions and ``wins``, and its counts from ``_count_merge_actions``."""
    replicas = _replica_routes(
        [table for table in tables if transaction.has_rows(table.replica_name)]
    )
    if not replicas.tables:
        initial_load_columns = {
            "stored": F.lit(None).cast(_STORED_VERSION_TYPE),
            "wins": F.lit(True),
        }
        compared = transaction.cache(deduplicated).withColumns(initial_load_columns)
        return compared, _count_merge_actions(compared)

    def read_matching_rows(batch: DataFrame) -> DataFrame:
        return transaction.read(
            replicas,
            matching=batch.filter(F.col("unusable").isNull()).select(*ROW_ID_COLUMNS),
        )

    deduplicated = transaction.cache_now(deduplicated)
    compared = transaction.cache(
        replica.with_stored_versions(deduplicated, read_matching_rows(deduplicated))
    )
    table_counts = _count_merge_actions(compared)
    if any(counts.tied for name, counts in table_counts.items() if name):
        tied_stored_rows = read_matching_rows(compared.filter(F.col("wins").isNull()))
        compared = transaction.cache(replica.break_ties(compared, tied_stored_rows))
        table_counts = _count_merge_actions(compared)
    return compared, table_counts


def _merged_versions(
    snapshot: Snapshot, tables: Sequence[Table]
) -> dict[str, int | None]:
    return {table.name: snapshot.marks.get(f"merged:{table.name}") for table in tables}


def is_in_sync(
    transaction: Transaction, downstream_table: str, tables: Sequence[Table]
) -> bool:
    """Return whether a downstream table reflected all merges into these replicas when the transaction began."""
    return transaction.before.marks.get(
        f"follows:{downstream_table}"
    ) == _merged_versions(transaction.before, tables)


def mark_in_sync(
    transaction: Transaction, downstream_table: str, tables: Sequence[Table]
) -> None:
    transaction.marks[f"follows:{downstream_table}"] = _merged_versions(
        transaction, tables
    )


def latest_change_ms(
    snapshot: Snapshot, tables: Sequence[Table] = TABLES
) -> int | None:
    """Return the latest capture timestamp processed for the replicas of ``tables``."""
    timestamps = (snapshot.marks.get(f"newest_ms:{table.name}") for table in tables)
    return max((ts_ms for ts_ms in timestamps if ts_ms is not None), default=None)


def create_replicas(transaction: Transaction, tables: Sequence[Table] = TABLES) -> None:
    """Create the replica, quarantine and run history tables if they do not exist."""
    for table in tables:
        transaction.create(table.replica_name, replica.REPLICA_SCHEMA)
    transaction.create(QUARANTINE, replica.QUARANTINE_SCHEMA)
    transaction.create(RUNS, _RUNS_SCHEMA)


def record_runs(
    transaction: Transaction,
    clock: datetime,
    state: str,
    table_counts: Mapping[Table, dict],
) -> None:
    """Append one row to the run history for each table's task."""
    run = {"scheduled_time": as_utc(clock).isoformat(), "state": state}
    runs = [
        {"task_name": table.task_name, **run, **counts}
        for table, counts in table_counts.items()
    ]
    transaction.append(RUNS, create_inline_df(transaction.spark, runs, _RUNS_SCHEMA))


def merge_changes(
    transaction: Transaction,
    log: DataFrame,
    clock: datetime,
    tables: Sequence[Table] = TABLES,
) -> MergeResult:
    """Merge messages into the replicas of ``tables``, quarantine the unusable ones, and record the run.

    A change applies only if it is newer than the stored version, so the resulting replicas do not
    depend on batch boundaries, ordering or duplicates. Only changed rows are written.
    """
    create_replicas(transaction, tables)
    log = changes.exclude_other_tables(log, tables)
    compared, table_counts = _compare_with_replicas(
        transaction, replica.reduce_messages(log, tables), tables
    )
    merge = MergeResult(
        log,
        compared.filter(F.col("unusable").isNull()),
        [table for table in tables if table.name in table_counts],
    )
    for table in merge.tables:
        watermark_key = f"newest_ms:{table.name}"
        latest_ms = table_counts[table.name].newest_ms
        transaction.marks[watermark_key] = max(
            latest_ms, transaction.marks.get(watermark_key, latest_ms)
        )
        transaction.marks[f"merged:{table.name}"] = transaction.version
    if merge.tables:
        transaction.upsert(
            _replica_routes(merge.tables),
            replica.replica_rows(merge.compared.filter("wins"), clock),
            ["id"],
        )
        record_runs(
            transaction,
            clock,
            "succeeded",
            {table: table_counts[table.name].asDict() for table in merge.tables},
        )
    if None in table_counts:
        _quarantine_messages(transaction, compared)
    return merge


def load_replicas(
    lake: Lake, log: DataFrame, clock: datetime, tables: Sequence[Table] = TABLES
) -> None:
    """Create or replace the replicas of ``tables`` from a full change log."""
    with lake.transaction() as transaction:
        for table in tables:
            transaction.drop(table.replica_name)
            transaction.marks.pop(f"newest_ms:{table.name}", None)
            transaction.marks[f"merged:{table.name}"] = transaction.version
        merge_changes(transaction, log, clock, tables)


def merge_batch(
    lake: Lake, log: DataFrame, clock: datetime, tables: Sequence[Table] = TABLES
) -> None:
    """Merge one batch in one commit, and write a report of the action taken for each id."""
    with lake.transaction() as transaction:
        merge = merge_changes(transaction, log, clock, tables)
        transaction.replace(MERGE_REPORT, replica.merge_report(merge.compared))


def recorded_runs(snapshot: Snapshot, task_name: str | None = None) -> DataFrame:
    """Return the lake's merge run history, newest first."""
    runs = snapshot.read(RUNS)
    return (
        runs.filter(F.col("task_name") == task_name) if task_name else runs
    ).orderBy(F.desc("scheduled_time"))


def quarantine_log(lake: Lake, log: DataFrame) -> None:
    """Overwrite the quarantine table with the log's unusable messages, without merging the rest."""
    messages = (
        changes.with_envelope(log)
        .withColumn("reason", changes.unusable_reason())
        .dropna(subset=["reason"])
    )
    with lake.transaction() as transaction:
        unusable = messages.select(
            *MESSAGE_ID_COLUMNS, "reason", "record_key", "record_content", "arrived_at"
        )
        transaction.replace(QUARANTINE, unusable.distinct())


def flatten_log(lake: Lake, log: DataFrame) -> None:
    """Flatten the message envelopes into columns and write one ``<table>_changes`` table per source table."""
    with lake.transaction() as transaction:
        transaction.replace(_flat_table_routes(TABLES), changes.flatten(log))


def read_flat_changes(
    snapshot: Snapshot, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Read the changes written by ``flatten_log`` for ``tables``."""
    return _table_name_first(snapshot.read(_flat_table_routes(tables)))


def compact_log(lake: Lake, log: DataFrame, horizon: datetime) -> None:
    """Write a compacted copy of the log, which every job here accepts in place of the original."""
    with lake.transaction() as transaction:
        transaction.replace(COMPACTED_LOG, history.compact_changes(log, horizon))


def history_table_name(table: Table) -> str:
    return f"{table.name}_history"


def build_history(lake: Lake, log: DataFrame, table: Table) -> None:
    """Write every version of each row of ``table`` to its history table, overwriting any earlier build."""
    with lake.transaction() as transaction:
        transaction.replace(
            history_table_name(table), history.build_row_versions(log, table)
        )


def catch_up_table(
    transaction: Transaction, log: DataFrame, table: Table, exported_at: datetime
) -> None:
    """Apply the changes captured since a stored table was exported.

    Upserted rows get an ``origin``: ``updated`` if their key was in the export, otherwise ``inserted``.
    The result depends only on the latest change per key, so reapplying the log is idempotent.
    """
    key_columns = list(table.key)
    latest_changes = transaction.cache_now(
        history.get_latest_changes_since(log, table, exported_at)
    )
    stored = transaction.read(
        table.stored_name, matching=latest_changes.select(*key_columns)
    )
    previous_origin = F.col("origin") if "origin" in stored.columns else F.lit(None)
    existing_origins = stored.select(
        *key_columns, F.coalesce(previous_origin, F.lit("updated")).alias("origin")
    )
    rows = latest_changes.join(existing_origins, key_columns, "left").select(
        *table.columns,
        F.coalesce("origin", F.lit("inserted")).alias("origin"),
        changes.is_delete().alias(DELETED),
    )
    transaction.upsert(table.stored_name, rows, key_columns)
