"""Replication audits for completeness, latency and consistency with the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.catalog import CATEGORIES, TABLES, Table
from tillflow.operators import log_health, payloads, reconciliation
from tillflow.queries.dates import EXPORTED_AT
from tillflow.sources.shop import Shop


def _tables_with_enforced_keys(shop: Shop) -> dict[Table, DataFrame]:
    """Return all tables except categories, whose primary key is not enforced."""
    return {table: shop.table(table) for table in TABLES if table != CATEGORIES}


def replica_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare change log and replica row counts by table and operation.

    The counts differ because the log includes every message, while the replica has only live rows. A delete
    operation in a replica indicates a bug.
    """
    return log_health.audit_counts(Shop(spark, data_dir).change_log)


def replication_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's per-minute merge runs, newest first, with insert, update and delete counts.

    Runs are simulated from the log's arrival times, so past periods are covered too. See
    ``plans.replication.recorded_runs`` for the runs actually executed against a lake.
    """
    return log_health.simulate_run_history(Shop(spark, data_dir).change_log)


def replication_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure source-to-log replication lag and count out-of-order changes.

    Returns one row per table and source date, with exact percentiles. Snapshot rows are excluded because
    they have no source timestamp.
    """
    return log_health.lag_by_day(Shop(spark, data_dir).change_log)


def change_capture_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find change data capture (CDC) outages that left a table's replica stale.

    Returns one row per table and outage. Outages are built by merging the overlapping delay intervals of
    changes captured more than five minutes after they occurred.
    """
    return log_health.find_capture_outages(Shop(spark, data_dir).change_log)


def change_log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the change log so they can be fetched again.

    Returns one row per gap in a topic partition, with the arrival times before and after the gap.
    """
    return log_health.find_offset_gaps(Shop(spark, data_dir).change_log)


def check_change_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct source transactions and report their missing events and arrival time spans.

    Returns one row per transaction, across all tables. Events lost after a transaction's last observed
    position cannot be detected.
    """
    return log_health.reconstruct_transactions(Shop(spark, data_dir).change_log)


def check_change_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing changes in each row's history using only the change log.

    Returns one row per change that is inconsistent with the previous one: a ``missing_insert``, a
    ``missing_delete``, or a ``missing_update`` with the columns that differ.
    """
    return payloads.find_continuity_breaks(Shop(spark, data_dir).change_log)


def approx_hot_change_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of their topic's messages.

    Every such key is reported, and no key below 0.5% is. Redeliveries and tombstones are counted because
    they also add load.
    """
    return log_health.find_hot_keys(Shop(spark, data_dir).change_log)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed payload fields, when they appeared, and their type mismatch counts.

    Returns one row per table and top-level field. ``is_known`` is false for fields missing from the catalog.
    """
    return payloads.detect_schema_drift(Shop(spark, data_dir).change_log)


def changed_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often source updates change each column, per table and day.

    Values are compared after casting, so a number and its quoted form are equal.
    """
    return payloads.count_column_changes(Shop(spark, data_dir).change_log)


def reconcile_source_and_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the exported tables with their replicas to find lost or unlogged changes.

    Returns one row per key that is missing, extra or mismatched in the replica. Mismatches list the columns
    that differ.
    """
    shop = Shop(spark, data_dir)
    return reconciliation.reconcile(
        _tables_with_enforced_keys(shop), shop.change_log, EXPORTED_AT
    )


def replica_repair_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build change messages that, once merged, bring the replicas in sync with the exported tables.

    Returns one message per discrepancy found by ``reconcile_source_and_replica``. Changes made after the
    export still take precedence.
    """
    shop = Shop(spark, data_dir)
    return reconciliation.build_repair_messages(
        _tables_with_enforced_keys(shop), shop.change_log, EXPORTED_AT
    )
