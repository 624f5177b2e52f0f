"""Skew-resistant joins and running aggregates for data with hot keys.

Aggregations need no special handling because Spark partially aggregates before the shuffle. Neither do joins
of two stored tables, where adaptive query execution (AQE) splits skewed partitions. This module covers the rest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillflow.functions.expressions import as_column
from tillflow.session import materialize, materialize_with_stats

# Session config for the maximum number of rows per key that a single task should process.
GROUP_ROWS_CONF_KEY = "spark.tillflow.groupRows"
_DEFAULT_GROUP_ROWS = 200_000
# Slices are hash-partitioned, so the load is balanced only if each task gets several.
_SLICES_PER_TASK = 4
_SAMPLED_ROWS_PER_HOT_KEY = 200
_UNSLICED = -1

PersistFn = Callable[[DataFrame], DataFrame]


def group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(GROUP_ROWS_CONF_KEY, str(_DEFAULT_GROUP_ROWS)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def skew_join(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to an aggregate with one row per key.

    AQE splits a skewed join only if both sides come directly from a shuffle. An aggregate on the
    join key would reuse its existing partitioning, so a rebalance hint forces another shuffle.
    """
    return df.join(agg_df.hint("rebalance"), on, how)


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, on: list[str]
) -> DataFrame:
    """Filter the much larger ``stored_df`` to the keys in ``batch_df``, which must have one row per key.

    Spark broadcasts the keys of a small batch to the stored table's scan, and shuffles both sides
    only when the batch is also large. Caching the batch gives Spark its actual size.
    """
    return stored_df.join(batch_df.select(*on), on)


def unseen(
    batch_df: DataFrame,
    stored_df: DataFrame,
    on: list[str],
    persist_fn: PersistFn | None = None,
) -> DataFrame:
    """Return the rows of ``batch_df`` whose key is not in ``stored_df``.

    A plain anti join would shuffle all stored keys, so the matching keys are found first.
    ``persist_fn`` materializes them. They are then looked up only once, however often the
    result is read, and Spark avoids shuffling the batch if there are few of them.
    """
    existing_keys_df = filter_by_batch_keys(stored_df.select(*on), batch_df, on)
    return batch_df.join(
        persist_fn(existing_keys_df) if persist_fn else existing_keys_df,
        on,
        "left_anti",
    ).select(*batch_df.columns)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows before or after each row. Ignores nulls and defaults to ``empty``."""

    value: Column
    in_window: Callable[[Column], Column]
    of_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    empty: int | None = None

    def over(self, window: WindowSpec) -> Column:
        return F.coalesce(self.in_window(self.value).over(window), F.lit(self.empty))


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda v, _: F.sum(v),
        lambda local, carry: F.coalesce(local + carry, local, carry),
    )


def running_count(condition: Column | str | None = None) -> RunningAggregate:
    """Return a running count of all rows, or of those that match ``condition``."""
    increment = F.lit(1) if condition is None else as_column(condition).cast("int")
    return replace(running_sum(increment), empty=0)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.min, lambda v, _: F.min(v), F.least)


def nearest(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the nearest non-null value. For a struct, this is the adjacent row's value."""
    return RunningAggregate(
        as_column(value),
        lambda v: F.last(v, ignorenulls=True),
        lambda v, position: F.max_by(v, F.when(v.isNotNull(), position)),
        F.coalesce,
    )


class OrderedGroups:
    """Compute running aggregates per group without sending a large group to a single task.

    Regular groups use a plain window. Hot groups are range-partitioned by sort order into *slices*.
    Each slice gets its own window, combined with the partial aggregates of the slices before or after it.

    The ``rows`` attribute is the input plus its slice columns. Pass it, or any row-wise transformation
    of it, to ``before`` and ``after``; successive calls share one shuffle.

    ``sized_by`` is a cheap proxy for the input, with the same key columns and at least as many rows per key.
    If it is omitted, the input is materialized so that hot key detection doesn't compute it twice.
    ``last_resort`` is a wide column used only as a tiebreaker. It is dropped from slices after sorting.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        descending: Sequence[str] = (),
        last_resort: str | None = None,
        sized_by: DataFrame | None = None,
    ):
        self._keys = list(keys)
        self._order = [*order, last_resort] if last_resort else list(order)
        self._descending = set(descending)
        if sized_by is None:
            df = sized_by = materialize(df)
        key_hash = F.xxhash64(*keys) if keys else F.lit(0)
        max_rows = group_rows(df.sparkSession)
        hot_keys_df = _estimate_hot_keys(
            sized_by.select(key_hash.alias("key")), max_rows
        )
        hot_row_count = hot_keys_df.agg(F.sum("rows")).head()[0]
        self._sliced = bool(hot_row_count)
        unsliced_columns = {
            "_slice": F.lit(_UNSLICED),
            "_position": F.lit(0).cast("bigint"),
        }
        self.rows = df.withColumns(unsliced_columns)
        if hot_row_count:
            hot_keys_df = materialize_with_stats(
                hot_keys_df.select(F.col("key").alias("_hot"))
            )
            is_hot = key_hash == F.col("_hot")
            num_slices = math.ceil(_SLICES_PER_TASK * hot_row_count / max_rows)
            sliced_df = self._cut(
                df.join(hot_keys_df, is_hot, "left_semi"), num_slices, last_resort
            )
            unsliced_df = df.join(hot_keys_df, is_hot, "left_anti").withColumns(
                unsliced_columns
            )
            self.rows = unsliced_df.unionByName(sliced_df, allowMissingColumns=True)

    def _cut(
        self, hot_df: DataFrame, num_slices: int, last_resort: str | None
    ) -> DataFrame:
        """Add ``_slice`` and ``_position``, materializing the result to pin the sampled range boundaries."""
        order = [*self._keys, *self._sort(forward=True)]
        # Cache to avoid computing the rows once for range sampling and again for the shuffle.
        partitioned_df = hot_df.persist().repartitionByRange(
            num_slices, *(order[:-1] if last_resort else order)
        )
        numbered_df = partitioned_df.sortWithinPartitions(*order).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
        try:
            return materialize(
                numbered_df.drop(last_resort) if last_resort else numbered_df
            )
        finally:
            hot_df.unpersist()

    def before(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each aggregate, computed over the preceding rows in the group."""
        return self._scan(df, aggregates, forward=True)

    def after(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each aggregate, computed over the following rows in the group."""
        return self._scan(df, aggregates, forward=False)

    def _sort(self, forward: bool) -> list[Column]:
        return [
            F.asc(name) if forward != (name in self._descending) else F.desc(name)
            for name in self._order
        ]

    def _scan(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate], forward: bool
    ) -> DataFrame:
        direction = 1 if forward else -1
        position = F.col("_position") * direction
        window = _preceding_rows_window(
            [*self._keys, "_slice"], [*self._sort(forward), position]
        )
        windowed_df = df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
        if not self._sliced:
            return windowed_df

        slice_aggs_df = (
            df.filter(F.col("_slice") != _UNSLICED)
            .groupBy(F.struct(*self._keys, "_slice").alias("_of"))
            .agg(
                *(
                    agg.of_slice(agg.value, position).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        slice_key = F.col("_of")
        slice_window = _preceding_rows_window(
            [slice_key[key] for key in self._keys] or [F.lit(0)],
            [slice_key["_slice"] * direction],
        )
        carry_df = slice_aggs_df.select(
            slice_key,
            *(
                agg.in_window(F.col(name)).over(slice_window).alias(f"_far_{name}")
                for name, agg in aggregates.items()
            ),
        )
        return (
            windowed_df.join(
                materialize_with_stats(carry_df),
                F.struct(*self._keys, "_slice") == slice_key,
                "left",
            )
            .withColumns(
                {
                    name: agg.combine(F.col(name), F.col(f"_far_{name}"))
                    for name, agg in aggregates.items()
                }
            )
            .drop(*carry_df.columns)
        )


def _preceding_rows_window(
    partition_by: list[Column | str], order: list[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _estimate_hot_keys(keys_df: DataFrame, max_rows: int) -> DataFrame:
    """Return each ``key`` whose estimated ``rows`` exceed ``max_rows``. Sampling error affects only performance."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / max_rows)
    counts_df = (
        keys_df.sample(fraction, seed=1)
        .groupBy("key")
        .agg((F.count("*") / fraction).alias("rows"))
    )
    return counts_df.filter(F.col("rows") > max_rows)


def with_cumulative_counts(
    histogram_df: DataFrame, keys: Sequence[str], value: str, count_column: str
) -> DataFrame:
    """Add the cumulative counts that ``exact_percentile`` needs to a histogram with one row per group and value."""
    groups = OrderedGroups(histogram_df, keys, [value])
    running_df = groups.after(
        groups.before(groups.rows, _below=running_sum(count_column)),
        _above=running_sum(count_column),
    )
    cumulative_count = F.coalesce("_below", F.lit(0)) + F.col(count_column)
    return running_df.withColumns(
        {
            "_through": cumulative_count,
            "_size": cumulative_count + F.coalesce("_above", F.lit(0)),
        }
    )


def exact_percentile(value: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile: the value at ``percent`` of the group size, rank rounded up."""
    return F.min(
        F.when(F.col("_through") * 100 >= F.col("_size") * percent, F.col(value))
    )
