"""Aggregate tables that a stream maintains incrementally by adding each batch's deltas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.sources.lake import DELETED, Lake, Snapshot, Transaction

# Grouping columns are nullable but upsert keys are not, so wrap them in a struct, which is never null.
_GROUP = "_group"


def ensure_table(lake: Lake, name: str, schema: str) -> None:
    """Create the table if it is missing, so it can be read before the first batch."""
    with lake.transaction() as transaction:
        transaction.create(name, schema)


def add(
    transaction: Transaction,
    name: str,
    deltas: DataFrame,
    group_columns: Sequence[str],
    count: str | None = None,
) -> None:
    """Add ``deltas`` to their groups' totals, upserting only the affected groups.

    A group is deleted when its ``count`` column reaches zero.
    """
    sum_columns = [column for column in deltas.columns if column not in group_columns]

    def sum_by_group(df: DataFrame) -> DataFrame:
        return df.groupBy(_GROUP).agg(
            *(F.sum(column).alias(column) for column in sum_columns)
        )

    updated = sum_by_group(deltas.withColumn(_GROUP, F.struct(*group_columns)))
    if transaction.has_rows(name):
        staged_deltas = transaction.stage(updated)
        stored_totals = transaction.read(name, matching=staged_deltas.select(_GROUP))
        updated = sum_by_group(
            staged_deltas.union(stored_totals.select(*staged_deltas.columns))
        )
    should_delete = F.col(count) == 0 if count else F.lit(False)
    transaction.upsert(
        name,
        updated.select(
            f"{_GROUP}.*", *sum_columns, _GROUP, should_delete.alias(DELETED)
        ),
        [_GROUP],
    )


def read(snapshot: Snapshot, name: str) -> DataFrame:
    return snapshot.read(name).drop(_GROUP)
