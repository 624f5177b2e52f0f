"""Change data capture (CDC) queries: ingest the change log, merge it into replicas, and read the replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.catalog import (
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    TABLES,
    TOPIC_PREFIX,
    Table,
    mapped_tables,
)
from tillflow.functions.clock import timestamp_lit
from tillflow.operators import changes, history
from tillflow.plans import ingest, replication, typed_replicas
from tillflow.queries.dates import (
    COMPACTION_HORIZON,
    EXPORTED_AT,
    LAST_BATCH_START,
    LOG_END,
    RESTORE_POINT,
    SCHEMA_BASELINE,
    TOPIC_SWITCH,
)
from tillflow.sources.lake import Lake
from tillflow.sources.shop import Shop
from tillflow.streaming import replication as streaming
from tillflow.streaming.runner import DRAIN


def _replica_view(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    lake = Lake.scratch(spark)
    replication.load_replicas(lake, Shop(spark, data_dir).change_log, LOG_END, [table])
    return replication.register_view(lake.snapshot(), table)


def route_change_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the change stream to one raw log table per source table and summarize each topic.

    Returns one row per observed topic. Unmapped topics have no ``target_table`` and go to ``unmapped_messages``.
    """
    lake = Lake.scratch(spark)
    streaming.start_routing(
        Shop(spark, data_dir).change_stream(), lake, DRAIN
    ).awaitTermination()
    return streaming.topic_summary(lake.snapshot())


def flatten_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each message with its CDC envelope flattened into columns.

    Invalid messages are retained, with nulls for missing fields, so the log can be queried in plain SQL.
    """
    lake = Lake.scratch(spark)
    replication.flatten_log(lake, Shop(spark, data_dir).change_log)
    return replication.read_flat_changes(lake.snapshot())


def quarantine_unusable_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that cannot be merged, recording a reason for each.

    Otherwise, a message with no timestamp or operation could supersede a valid change. Reasons are
    unmapped_topic, tombstone, malformed, missing_key, missing_op and missing_ts.
    """
    lake = Lake.scratch(spark)
    replication.quarantine_log(lake, Shop(spark, data_dir).change_log)
    return lake.read(replication.QUARANTINE)


def replica_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all replicas from the full log, keeping the latest change per id and excluding deleted ids.

    Each row contains the full JSON ``payload``, including unknown fields, and the change's position in the
    source log.
    """
    lake = Lake.scratch(spark)
    replication.load_replicas(lake, Shop(spark, data_dir).change_log, LOG_END)
    return replication.read_replicas(lake.snapshot())


def replica_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load replicas from earlier messages, merge the last batch, and return the merge report.

    Returns one row per id in the batch. ``action`` is insert, update, delete or none (for example, for a
    stale, late-arriving change).
    """
    change_log = Shop(spark, data_dir).change_log
    lake = Lake.scratch(spark)
    in_last_batch = F.col("arrived_at") >= timestamp_lit(LAST_BATCH_START)
    replication.load_replicas(lake, change_log.filter(~in_last_batch), LAST_BATCH_START)
    replication.merge_batch(
        lake,
        changes.deduplicate_new_messages(
            change_log.filter(in_last_batch), change_log.filter(~in_last_batch)
        ),
        LOG_END,
    )
    return lake.read(replication.MERGE_REPORT)


def replicate_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change stream to all replicas and return their rows.

    The result matches a full load of the log, regardless of arrival order or batch boundaries.
    """
    lake = Lake.scratch(spark)
    streaming.start_replication(
        Shop(spark, data_dir).change_stream(), lake, DRAIN
    ).awaitTermination()
    return replication.read_replicas(lake.snapshot()).select(
        "table_name",
        "id",
        "cdc_operation",
        "ts_ms_cdc",
        F.col("sourcedb_binlog_file").alias("binlog_file"),
        F.col("sourcedb_binlog_pos").cast("bigint").alias("binlog_pos"),
        "payload",
    )


def onboard_change_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two topics to a running replication, backfill their earlier messages, and summarize every topic.

    Categories and staging orders are added to the other seven tables. Each message is counted once: as
    ``streamed``, as ``caught_up`` (backfilled after its topic was added), or as still ``set_aside``.
    """
    stream_df = Shop(spark, data_dir).change_stream()
    lake = Lake.scratch(spark)
    initial_topic_map = {
        table.topic: table.name for table in TABLES if table != CATEGORIES
    }
    added_topic_map = {
        CATEGORIES.topic: CATEGORIES.name,
        f"{TOPIC_PREFIX}ORDERS_STAGING": "orders_staging",
    }
    is_before_switch = F.col("arrived_at") < timestamp_lit(TOPIC_SWITCH)
    all_tables = mapped_tables(initial_topic_map | added_topic_map)
    for tables in (mapped_tables(initial_topic_map), all_tables):
        streaming.start_mapped_replication(
            stream_df.filter(is_before_switch), lake, DRAIN, tables, "early"
        ).awaitTermination()
    switch_snapshot = lake.snapshot()
    streaming.start_mapped_replication(
        stream_df.filter(~is_before_switch), lake, DRAIN, all_tables, "late"
    ).awaitTermination()
    return streaming.onboarding_summary(lake.snapshot(), switch_snapshot, all_tables)


def replica_view_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category replica as a flat table parsed from the stored payloads.

    Also registers the view ``product_categories_replica``.
    """
    return _replica_view(spark, data_dir, CATEGORIES)


def replica_view_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order replica as a typed table.

    Values that cannot be cast, such as zero dates, become null. Also registers the view ``orders_replica``.
    """
    return _replica_view(spark, data_dir, ORDERS)


def replica_view_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item replica as a typed table with a two-column composite key.

    Also registers the view ``items_replica``.
    """
    return _replica_view(spark, data_dir, ITEMS)


def evolve_replica_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build baseline typed replicas, merge later changes with schema evolution, and describe the columns.

    Returns one row per table and column. Each new source column gets the narrowest lossless type for its
    values and a first-seen timestamp. Existing rows are retained, with null in the new column.
    """
    change_log = Shop(spark, data_dir).change_log
    lake = Lake.scratch(spark)
    is_baseline = F.col("arrived_at") < timestamp_lit(SCHEMA_BASELINE)
    typed_replicas.merge_with_schema_evolution(
        lake, change_log.filter(is_baseline), SCHEMA_BASELINE
    )
    typed_replicas.merge_with_schema_evolution(
        lake, change_log.filter(~is_baseline), LOG_END
    )
    return typed_replicas.describe_columns(lake.snapshot())


def upsert_orders_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the changes logged since the export into a copy of the exported orders.

    Returns the full table. ``origin`` indicates whether each order was kept, updated or inserted.
    """
    shop = Shop(spark, data_dir)
    lake = Lake.scratch(spark)
    with lake.transaction() as transaction:
        ingest.seed_tables(transaction, shop, [ORDERS])
        replication.catch_up_table(transaction, shop.change_log, ORDERS, EXPORTED_AT)
    return lake.read(ORDERS.stored_name).fillna({"origin": "kept"})


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log, keeping all recent changes and the latest change per id before the compaction horizon.

    Returns one row per retained change, with the number of older changes it replaces. The source log is not
    modified.
    """
    lake = Lake.scratch(spark)
    replication.compact_log(lake, Shop(spark, data_dir).change_log, COMPACTION_HORIZON)
    return lake.read(replication.COMPACTED_LOG).select(
        "table_name",
        F.col("record_key").alias("id"),
        "record_content",
        F.col("op").alias("cdc_operation"),
        F.col("ts_ms").alias("ts_ms_cdc"),
        "replaced_changes",
    )


def replica_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of all tables, for audits and restores.

    Uses capture time rather than arrival time. ``next_change_ms`` marks the end of each row's validity.
    """
    return history.replicas_as_of(Shop(spark, data_dir).change_log, RESTORE_POINT)


def customer_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each customer account with its validity interval (SCD Type 2).

    A no-op update creates no version, and a delete closes the current one. Each non-deleted account has
    exactly one current version.
    """
    lake = Lake.scratch(spark)
    replication.build_history(lake, Shop(spark, data_dir).change_log, CUSTOMERS)
    return lake.read(replication.history_table_name(CUSTOMERS))


def recover_deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows deleted at the source, with their last known content.

    ``image`` comes from the delete event, falling back to the last write. Reinserted rows are excluded.
    """
    return history.deleted_rows(Shop(spark, data_dir).change_log)
