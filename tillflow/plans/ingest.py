"""Ingest the record stream into the eight typed tables.

Each stored row keeps the ``sequence_number`` of its source record. Existing keys are skipped, so loads
are idempotent. No record is lost: those that cannot be stored go to the dead-letter table.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.catalog import STREAM_RECORDS_SCHEMA, TABLES, Table, table_named
from tillflow.functions.clock import timestamp_lit
from tillflow.functions.raw_fields import (
    declared_fields,
    row_key,
    build_key_from_columns,
)
from tillflow.operators import records as stream
from tillflow.operators.records import DEAD_LETTER_COLUMNS, RECORD_COLUMNS
from tillflow.operators.skew import union_all, unseen
from tillflow.operators.strict_batches import (
    BATCH_SIZE,
    WINDOW_SECONDS,
    validate_batches,
    assign_batches,
)
from tillflow.sources.folders import HadoopFileSystem
from tillflow.sources.inline import create_inline_df
from tillflow.sources.lake import Lake, Snapshot, Transaction
from tillflow.sources.pruning import build_in_filter, collect_pruning_values
from tillflow.sources.shop import Shop

DEAD_LETTERS = "dead_letters"
LOAD_LOG = "load_log"
STRICT_BATCHES = "strict_batches"
REPLAY_LOG = "replay_log"

_LOAD_LOG_SCHEMA = (
    "version bigint, batch_id bigint, table_name string, delivered bigint, redelivered bigint, faulty bigint, "
    "already_present bigint, repeated bigint, inserted bigint"
)


def next_sequence_number(spark: SparkSession, location: str) -> int:
    """Return the next sequence number for the stream at ``location``, or 0 if it is empty."""
    if not HadoopFileSystem(spark, location).names(location):
        return 0
    published = spark.read.schema(STREAM_RECORDS_SCHEMA).parquet(location)
    return published.agg(F.coalesce(F.max("sequence_number") + 1, F.lit(0))).head()[0]


def append_to_stream(records: DataFrame, location: str) -> None:
    """Append records, publishing files in partition order. Sequence numbers must increase across partitions."""
    fs = HadoopFileSystem(records.sparkSession, location)
    staging_dir = f"{location}/_{uuid.uuid4().hex}"
    records.write.parquet(staging_dir)
    part_files = [name for name in fs.names(staging_dir) if name.startswith("part-")]
    for name in sorted(part_files, key=lambda part: (int(part.split("-")[1]), part)):
        fs.rename(f"{staging_dir}/{name}", f"{location}/{name}")
    fs.remove(staging_dir)


def publish(
    datasets: Mapping[Table, DataFrame], location: str, clock: datetime
) -> None:
    """Publish all dataset rows to the stream at ``location``, continuing from its last sequence number."""
    records = union_all(stream.encode_rows(table, df) for table, df in datasets.items())
    # These IDs are unique and increasing, though not consecutive, and require no shuffle.
    sequence_number = F.monotonically_increasing_id() + next_sequence_number(
        records.sparkSession, location
    )
    numbered = records.withColumns(
        {"sequence_number": sequence_number, "arrived_at": timestamp_lit(clock)}
    )
    append_to_stream(numbered.select(*RECORD_COLUMNS, "row_key"), location)


def seed_tables(
    transaction: Transaction, shop: Shop, tables: Sequence[Table] = TABLES
) -> None:
    """Seed missing lake tables with shallow clones of the shop's tables. The shared files are never modified."""
    for table in tables:
        if table.stored_name not in transaction.names():
            transaction.clone(
                table.stored_name, shop.path(table.stored_name), table.schema
            )


def sort_tables_by_key(
    transaction: Transaction, tables: Sequence[Table] = TABLES
) -> None:
    """Rewrite tables in key order. Cloned shop tables need this once to enable data skipping on lookups."""
    for table in tables:
        if transaction.has_rows(table.stored_name):
            transaction.replace(
                table.stored_name, transaction.read(table.stored_name), table.key[0]
            )


def create_tables(transaction: Transaction, tables: Sequence[Table] = TABLES) -> None:
    """Create the typed tables and the dead-letter table if they do not exist."""
    transaction.create(
        DEAD_LETTERS, f"{STREAM_RECORDS_SCHEMA}, reason string, column_name string"
    )
    for table in tables:
        transaction.create(table.stored_name, f"{table.schema}, sequence_number bigint")


def read_table(snapshot: Snapshot, table: Table) -> DataFrame:
    """Read a stored table with ``sequence_number``, which is null for rows that did not come from the stream."""
    df = snapshot.read(table.stored_name)
    sequence_number = (
        F.col("sequence_number")
        if "sequence_number" in df.columns
        else F.lit(None).cast("bigint")
    )
    return df.select(*table.columns, sequence_number.alias("sequence_number"))


def _read_stored_keys(
    snapshot: Snapshot, validated: DataFrame, tables: Sequence[Table]
) -> DataFrame | None:
    """Read the stored keys that these cached records may duplicate, scanning only the relevant tables and pages."""
    non_empty_tables = {
        table.name: table for table in tables if snapshot.has_rows(table.stored_name)
    }
    if not non_empty_tables:
        return None
    leading_key = F.col("fields")[declared_fields(keys_only=True)[0]["name"]]
    max_keys = snapshot.listed_keys(
        table.stored_name for table in non_empty_tables.values()
    )
    pruning_values = collect_pruning_values(
        validated.filter(F.col("reason").isNull()),
        F.col("table_name"),
        leading_key,
        max_keys,
    )
    key_dfs = [
        snapshot.read(table.stored_name)
        .filter(build_in_filter(table.key[0], pruning_values[name]))
        .select(
            build_key_from_columns(table).alias("key"), F.lit(name).alias("table_name")
        )
        for name, table in non_empty_tables.items()
        if name in pruning_values
    ]
    return union_all(key_dfs) if key_dfs else None


def _resolve_outcomes(
    transaction: Transaction, validated: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Return the first record per key and all invalid records with their ``outcome``, cached for the writes."""
    deduplicated = stream.deduplicate_by_key(validated)
    if any(transaction.has_rows(table.stored_name) for table in tables):
        deduplicated = transaction.cache_now(deduplicated)
    return transaction.cache(
        stream.with_load_outcomes(
            deduplicated, _read_stored_keys(transaction, deduplicated, tables)
        )
    )


def _insert_records(
    transaction: Transaction,
    records: DataFrame,
    table_names: Collection[str] | None = None,
) -> None:
    """Append records to their target tables. If ``table_names`` is omitted, an extra Spark job collects them."""
    if table_names is None:
        table_names = [
            row.table_name for row in records.select("table_name").distinct().collect()
        ]
    for table in map(table_named, table_names):
        table_records = records.filter(F.col("table_name") == table.name)
        rows = table_records.select(*stream.stored_columns(table), "sequence_number")
        transaction.append(table.stored_name, rows, order=table.key[0])


def _append_dead_letters(transaction: Transaction, rejected: DataFrame) -> None:
    dead_letters = transaction.before.unseen(
        DEAD_LETTERS, rejected.select(*DEAD_LETTER_COLUMNS), ["sequence_number"]
    )
    transaction.append(DEAD_LETTERS, dead_letters, order="sequence_number")


def load_validated_records(
    transaction: Transaction,
    validated: DataFrame,
    tables: Sequence[Table] = TABLES,
    batch_id: int | None = None,
) -> DataFrame:
    """Load records that already carry validation results, as in ``load_records``, and return those inserted."""
    create_tables(transaction, tables)
    outcomes = _resolve_outcomes(transaction, validated, tables)
    inserts = outcomes.filter(F.col("outcome") == "inserted")
    table_counts = stream.count_load_outcomes(outcomes).collect()

    _insert_records(
        transaction,
        inserts,
        [counts.table_name for counts in table_counts if counts.inserted],
    )
    if any(counts.faulty for counts in table_counts):
        _append_dead_letters(transaction, outcomes.filter(F.col("outcome") == "faulty"))
    log_rows = [
        {"version": transaction.version, "batch_id": batch_id, **counts.asDict()}
        for counts in table_counts
    ]
    transaction.append(
        LOAD_LOG, create_inline_df(transaction.spark, log_rows, _LOAD_LOG_SCHEMA)
    )
    return inserts


def load_records(
    transaction: Transaction,
    records: DataFrame,
    tables: Sequence[Table] = TABLES,
    batch_id: int | None = None,
) -> None:
    """Insert valid records with new keys, dead-letter the invalid ones, and log the counts per table."""
    load_validated_records(
        transaction,
        stream.judge(
            stream.deduplicate_deliveries(stream.filter_table_records(records, tables))
        ),
        tables,
        batch_id,
    )


def append_records(
    lake: Lake,
    records: DataFrame,
    tables: Sequence[Table] = TABLES,
    start_from: Shop | None = None,
) -> None:
    """Load ``records`` in one commit. Missing tables are seeded from ``start_from`` if given, or created empty."""
    with lake.transaction() as transaction:
        if start_from:
            seed_tables(transaction, start_from, tables)
        load_records(transaction, records, tables)


def last_load_counts(snapshot: Snapshot, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Return the counts of the load that committed this version, with each table's resulting row count."""
    counts = (
        snapshot.read(LOAD_LOG)
        .filter(F.col("version") == snapshot.version)
        .drop("version", "batch_id")
    )
    rows = union_all(
        snapshot.read(table.stored_name).select(F.lit(table.name).alias("table_name"))
        for table in tables
    )
    row_counts = rows.groupBy("table_name").agg(F.count("*").alias("rows_after"))
    rows_after = F.when(
        F.col("table_name") != "unknown", F.coalesce("rows_after", F.lit(0))
    )
    return counts.join(row_counts, "table_name", "left").withColumn(
        "rows_after", rows_after
    )


def stored_rows(snapshot: Snapshot, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Return the table name, key, sequence number and null column count of every stored row."""
    return union_all(
        read_table(snapshot, table).select(
            F.lit(table.name).alias("table_name"),
            row_key(build_key_from_columns(table)).alias("row_key"),
            "sequence_number",
            F.expr(" + ".join(f"int({name} IS NULL)" for name in table.columns)).alias(
                "null_columns"
            ),
        )
        for table in tables
    )


def load_strict_batches(
    lake: Lake,
    records: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    batch_size: int = BATCH_SIZE,
) -> None:
    """Load in strict mode: an invalid record or a duplicate key rolls back its whole batch.

    Batches are validated first, so no row of a rolled-back batch is ever written to a target table.
    Its records go to the dead-letter table. Records processed by an earlier load are skipped.
    """
    with lake.transaction() as transaction:
        create_tables(transaction)
        processed_dfs = [
            read_table(transaction, table)
            for table in TABLES
            if transaction.has_rows(table.stored_name)
        ]
        processed_dfs += (
            [transaction.read(DEAD_LETTERS)]
            if transaction.has_rows(DEAD_LETTERS)
            else []
        )
        pending = stream.deduplicate_deliveries(records)
        if processed_dfs:
            processed_sequence_numbers = union_all(
                df.select("sequence_number") for df in processed_dfs
            )
            pending = unseen(
                transaction.cache_now(pending),
                processed_sequence_numbers,
                ["sequence_number"],
            )
        validated = transaction.cache_now(stream.judge(pending))
        batched = transaction.cache(
            assign_batches(validated, window_seconds, batch_size)
        )
        batches = transaction.cache_now(
            validate_batches(batched, _read_stored_keys(transaction, validated, TABLES))
        )
        transaction.append(STRICT_BATCHES, batches.drop("batch"))

        rolled_back = batches.filter(F.col("state") != "committed").select(
            "batch", "state"
        )
        reason = F.coalesce("reason", F.concat(F.lit("batch_"), "state"))
        _append_dead_letters(
            transaction, batched.join(rolled_back, "batch").withColumn("reason", reason)
        )
        _insert_records(
            transaction,
            transaction.cache(batched.join(rolled_back, "batch", "left_anti")),
        )


def replay_dead_letters(lake: Lake) -> None:
    """Repair and load recoverable dead-letter records, and log the outcome of each attempt.

    A repaired row never overwrites an existing one. Records remain in the dead-letter table, and
    those with a logged outcome are not retried.
    """
    with lake.transaction() as transaction:
        create_tables(transaction)
        dead_letters = transaction.read(DEAD_LETTERS).select(
            *RECORD_COLUMNS, F.lit(1).alias("copies")
        )
        if transaction.has_rows(REPLAY_LOG):
            dead_letters = dead_letters.join(
                transaction.read(REPLAY_LOG), "sequence_number", "left_anti"
            )
        repair_results = transaction.cache(
            stream.repair_records(stream.judge(dead_letters))
        )
        is_repaired = F.col("repaired_columns").isNotNull()
        repaired = repair_results.filter(is_repaired).withColumn(
            "reason", F.lit(None).cast("string")
        )
        inserts = _resolve_outcomes(transaction, repaired, TABLES).filter(
            F.col("outcome") == "inserted"
        )
        _insert_records(transaction, inserts)

        loaded = inserts.select("sequence_number", F.lit("loaded").alias("loaded"))
        outcomes = repair_results.join(loaded, "sequence_number", "left").select(
            "sequence_number",
            F.when(is_repaired, F.coalesce("loaded", F.lit("superseded")))
            .otherwise("dead")
            .alias("outcome"),
            F.when(is_repaired, F.col("table_name")).alias("table_name"),
            F.when(is_repaired, row_key("key")).alias("row_key"),
            "repaired_columns",
        )
        transaction.append(REPLAY_LOG, outcomes)
