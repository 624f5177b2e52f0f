"""Helpers for reading corpus tables, materializing results in shared storage, and indexing rows at scale."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.expressions import once
from tillflow.session import scoped_settings, new_scratch_path
from tillflow.sources.folders import HadoopFileSystem

# Upstream shuffle files are never read after a table is written, so free their disk space immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def _written(rows: DataFrame, folder: str) -> DataFrame:
    with scoped_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table in shared storage, so it is computed once and survives executor loss."""
    return _written(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def interim(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` like ``stored``, as a temporary table that is deleted when the ``with`` block exits."""
    folder = new_scratch_path(rows.sparkSession, "interim")
    try:
        yield _written(rows, folder)
    finally:
        HadoopFileSystem(rows.sparkSession, folder).remove(folder)


def private_name(purpose: str) -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().int}"


def with_struct_fields(rows: DataFrame, value: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once per row and overwriting columns of the same name."""
    struct_col = private_name("fields")
    rows = rows.withColumn(struct_col, once(value))
    return rows.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in rows.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def hash_to_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def with_row_index(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a contiguous zero-based row index, sorted by ``order``, for each group of ``within``.

    To avoid sending a whole group to one task, rows are range-partitioned and sorted, and only the
    per-partition counts are combined. Tied rows are indexed in arbitrary order and may span partitions.
    """
    tiebreaker, row_id, segment, offset = map(
        private_name, ("tie", "place", "stretch", "shift")
    )
    with interim(
        rows.withColumn(tiebreaker, F.monotonically_increasing_id())
    ) as snapshot:
        sorted_df = (
            snapshot.repartitionByRange(*within, *order, tiebreaker)
            .sortWithinPartitions(*within, *order)
            .drop(tiebreaker)
        )
        id_cols = {
            row_id: F.monotonically_increasing_id(),
            segment: F.struct(F.spark_partition_id().alias(tiebreaker), *within),
        }
        sorted_df = stored(sorted_df.withColumns(id_cols))
    segment_key = F.col(segment)
    running_window = Window.partitionBy(*(segment_key[key] for key in within)).orderBy(
        segment_key[tiebreaker]
    )
    counts = sorted_df.groupBy(segment).agg(
        F.count("*").alias("rows"), F.min(row_id).alias("first")
    )
    offsets = counts.select(
        segment,
        (F.sum("rows").over(running_window) - F.col("rows") - F.col("first")).alias(
            offset
        ),
    )
    return (
        sorted_df.join(offsets, segment)
        .withColumn(name, F.col(row_id) + F.col(offset))
        .drop(row_id, segment, offset)
    )
