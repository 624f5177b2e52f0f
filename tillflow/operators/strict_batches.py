"""Strict ingestion: determine which batches commit when one bad record rolls back its entire batch.

A rolled-back batch writes nothing, so its keys remain available to later batches. Whether a batch
commits therefore depends on the outcomes of earlier batches, but only through the keys they share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.clock import floor_to_multiple, utc_date
from tillflow.operators.accounts import connected_components
from tillflow.operators.records import TABLE_KEY_COLUMNS
from tillflow.operators.skew import (
    OrderedGroups,
    group_rows,
    skew_join,
    running_count,
    running_sum,
    union_all,
)
from tillflow.session import materialize

# Window length and maximum record count for a micro-batch of the record stream.
WINDOW_SECONDS = 10
BATCH_SIZE = 500
# Candidate (window seconds, batch size) pairs to compare.
BATCH_SETTINGS = (
    (1, 100),
    (WINDOW_SECONDS, BATCH_SIZE),
    (60, BATCH_SIZE),
    (60, 10_000),
)


def assign_batches(
    records_df: DataFrame, window_seconds: int, batch_size: int
) -> DataFrame:
    """Add ``window_start``, the ``batch_no`` within that window, and a numeric ``batch`` ID that sorts by both.

    The input must be deduplicated and cached.
    """
    start_seconds = floor_to_multiple(F.unix_seconds("arrived_at"), window_seconds)
    windowed_df = records_df.withColumn(
        "window_start", F.timestamp_seconds(start_seconds)
    )
    windows = OrderedGroups(
        windowed_df, ["window_start"], ["sequence_number"], sized_by=windowed_df
    )
    numbered_df = windows.before(windows.rows, earlier=running_count())
    batch_no = (F.floor(F.col("earlier") / batch_size) + 1).cast("int")
    batch_id = (
        F.shiftleft((start_seconds / window_seconds).cast("bigint"), 32) + batch_no
    )
    return numbered_df.select(
        *windowed_df.columns, batch_no.alias("batch_no"), batch_id.alias("batch")
    )


def batches_per_day(
    records_df: DataFrame, settings: Sequence[tuple[int, int]] = BATCH_SETTINGS
) -> DataFrame:
    """Count the batches each setting produces per day, to compare how many commits each saves."""
    arrival_second = F.unix_seconds("arrived_at").alias("second")
    per_second_df = records_df.groupBy(arrival_second).agg(
        F.count_distinct("sequence_number").alias("n")
    )
    stacked_settings = F.stack(
        F.lit(len(settings)),
        *(F.lit(value) for setting in settings for value in setting),
    )
    window_start = F.timestamp_seconds(
        F.col("second") - F.pmod("second", "wait_seconds")
    ).alias("start")
    setting_columns = ["wait_seconds", "batch_size"]
    per_window_df = (
        per_second_df.select("*", stacked_settings.alias(*setting_columns))
        .groupBy(window_start, *setting_columns)
        .agg(F.sum("n").alias("records"))
    )
    per_day_df = per_window_df.groupBy(
        utc_date("start").alias("arrival_date"), *setting_columns
    ).agg(
        F.sum("records").alias("records"),
        F.sum(F.ceil(F.col("records") / F.col("batch_size"))).alias("batches"),
        F.least(F.max("records"), "batch_size").alias("largest_batch"),
    )
    return per_day_df.withColumn(
        "records_per_batch", F.col("records") / F.col("batches")
    )


def validate_batches(
    validated_df: DataFrame, stored_keys_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per batch with its ``state``: committed, invalid_record or duplicate_key."""
    keys_df = validated_df.groupBy(
        "batch", "window_start", "batch_no", *TABLE_KEY_COLUMNS
    ).agg(
        F.count("*").alias("records"),
        F.min("sequence_number").alias("first_sequence_number"),
        F.bool_or(F.col("reason").isNotNull()).alias("faulty"),
    )
    is_duplicate = F.col("records") > 1
    if stored_keys_df is not None:
        keys_df = keys_df.join(
            stored_keys_df.distinct().withColumn("stored", F.lit(True)),
            TABLE_KEY_COLUMNS,
            "left",
        )
        is_duplicate |= F.col("stored").isNotNull()
    batches_df = materialize(
        keys_df.groupBy("batch", "window_start", "batch_no").agg(
            F.min("first_sequence_number").alias("first_sequence_number"),
            F.sum("records").alias("records"),
            F.when(F.bool_or("faulty"), "invalid_record")
            .when(F.bool_or(is_duplicate), "duplicate_key")
            .alias("state"),
        )
    )
    candidates_df = validated_df.join(
        batches_df.where(F.col("state").isNull()), "batch", "left_semi"
    )
    conflicts_df = find_conflicting_batches(
        candidates_df.select(
            "batch", F.concat_ws(":", "table_name", "key").alias("key")
        )
    )
    state = F.coalesce("state", "outrun", F.lit("committed"))
    return (
        batches_df.join(
            conflicts_df.withColumn("outrun", F.lit("duplicate_key")), "batch", "left"
        )
        .withColumns(
            {
                "state": state,
                "rows_inserted": F.when(
                    state == "committed", F.col("records")
                ).otherwise(0),
            }
        )
        .drop("outrun")
    )


def find_conflicting_batches(batch_keys_df: DataFrame) -> DataFrame:
    """Return the batches that share a key with an earlier batch that commits.

    Only keys shared by multiple batches matter. Each iteration resolves fixed-size ranges of batches in
    parallel, rejects pending batches that contain a newly committed key, and defers the rest to the next
    iteration. Batches left after the first iteration are split into connected components with disjoint keys,
    and the first range of each component is fully resolved.
    """
    rejected_dfs = []
    while True:
        key_stats_df = batch_keys_df.groupBy("key").agg(
            F.min("batch").alias("head"), F.count("*").alias("length")
        )
        shared_keys_df = skew_join(
            batch_keys_df, key_stats_df.where(F.col("length") > 1), "key"
        )
        # The collected list is bounded by the batch size.
        batches_df = shared_keys_df.groupBy("batch").agg(
            F.collect_list("key").alias("keys"), F.min("head").alias("first_rival")
        )
        if rejected_dfs:
            roots_df = connected_components(
                shared_keys_df.select("batch", "head")
            ).toDF("batch", "root")
            batches_df = batches_df.join(roots_df, "batch", "left").withColumn(
                "component", F.coalesce("root", "batch")
            )
        else:
            batches_df = batches_df.withColumn("component", F.lit(0))
        outcomes_df = materialize(_settle_ranges(batches_df))
        outcome = F.col("verdict")
        rejected_dfs.append(outcomes_df.where(outcome == "rejected").select("batch"))
        if outcomes_df.where(outcome == "open").isEmpty():
            return union_all(rejected_dfs)

        keys_df = outcomes_df.select("batch", "verdict", F.explode("keys").alias("key"))
        pending_df = keys_df.where(outcome == "open")
        committed_df = keys_df.where(outcome == "committed")
        rejected_dfs.append(
            pending_df.join(committed_df, "key", "left_semi").select("batch").distinct()
        )
        batch_keys_df = materialize(
            pending_df.join(rejected_dfs[-1], "batch", "left_anti")
        )


def _settle_ranges(batches: DataFrame) -> DataFrame:
    """Compute each batch's ``verdict`` from its own range alone: committed, rejected or open (undecided).

    Each outcome depends on the previous outcomes, which a window function cannot express.
    """

    def resolve_partition(pdfs):
        committed_keys, pending_keys, current_range, range_start = (
            set(),
            set(),
            None,
            None,
        )

        def resolve_batch(
            component: int, range_id: int, batch_id: int, keys, first_conflict_id: int
        ) -> str:
            nonlocal committed_keys, pending_keys, current_range, range_start
            if current_range != (component, range_id):
                committed_keys, pending_keys, current_range, range_start = (
                    set(),
                    set(),
                    (component, range_id),
                    batch_id,
                )
            if not committed_keys.isdisjoint(keys):
                return "rejected"
            is_pending = first_conflict_id < range_start or not pending_keys.isdisjoint(
                keys
            )
            (pending_keys if is_pending else committed_keys).update(keys)
            return "open" if is_pending else "committed"

        for pdf in pdfs:
            yield pdf[["batch", "keys"]].assign(
                verdict=list(map(resolve_batch, *(pdf[name] for name in pdf)))
            )

    components = OrderedGroups(batches, ["component"], ["batch"])
    cumulative_df = components.before(
        components.rows, earlier_keys=running_sum(F.size("keys"))
    )
    range_id = F.expr(
        f"coalesce(earlier_keys, 0) div {group_rows(batches.sparkSession)}"
    ).alias("range")
    ranges_df = cumulative_df.select(
        "component", range_id, "batch", "keys", "first_rival"
    )
    sorted_df = ranges_df.repartition("component", "range").sortWithinPartitions(
        "component", "range", "batch"
    )
    return sorted_df.mapInPandas(
        resolve_partition, "batch bigint, keys array<string>, verdict string"
    )
