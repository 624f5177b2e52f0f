"""Parquet tables with atomic multi-table commits.

Spark writes each change to a new folder. A small commit file then lists each table's folders, or
*layers*, so readers always see a consistent snapshot from either before or after a commit.
Upserts are merge-on-read: only changed rows are written, as a *patch* layer that supersedes older rows by key.
Data files are immutable, so old versions remain readable until ``retired_folders`` are deleted.
Layers are sorted by their lookup column, so Parquet statistics let a lookup read only about
one page per key.

A lake supports one writer at a time. Jobs that share tables run in the micro-batches of a single stream.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import groupby

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.expressions import named, quoted
from tillflow.session import new_scratch_path, configure_session
from tillflow.sources.folders import HadoopFileSystem
from tillflow.sources.inline import create_empty_df
from tillflow.sources.pruning import (
    PruningValues,
    build_in_filter,
    collect_pruning_values,
)

# Tombstone flag: upserting a row with this column set to true deletes its key.
DELETED = "_deleted"
# Reserved column name; tables must not use it.
LAYER = "_layer"
# Minimum number of layers for compaction to be worthwhile.
COMPACTION_LAYER_THRESHOLD = 6
_PARALLEL_WRITES = 12
# Keep pages small, because a lookup reads a full page per key.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}
# Push down lookup keys only when they are few relative to the table size. More would touch every page anyway.
_FEWEST_LISTED_KEYS = 500
_BYTES_PER_LISTED_KEY = 64 << 10
_MOST_LISTED_KEYS = 20_000
# Above this input size, a layer is range-partitioned by its sort columns. Otherwise it is only sorted within partitions.
_RANGE_PARTITION_THRESHOLD_BYTES = 128 << 20


class ConcurrentCommitError(RuntimeError):
    """Another writer committed after this transaction began. None of this transaction's changes are visible."""


@dataclass(frozen=True)
class Layer:
    """A folder of Parquet files, with its size in bytes."""

    path: str
    schema: str
    size: int
    patch: bool = False


@dataclass(frozen=True)
class TableMetadata:
    """A table's schema, merge key, layers (oldest first) and sort column."""

    schema: str
    key: Sequence[str] = ()
    layers: Sequence[Layer] = field(default_factory=list)
    order: str | None = None

    @property
    def foldable(self) -> Sequence[Layer]:
        """The newest layers eligible for compaction, or an empty list if there are too few.

        Starts at the first layer that is no larger than all newer layers combined. An old row is therefore
        rewritten only when its layer doubles in size, and the layer count stays low.
        """
        sizes = [layer.size for layer in self.layers]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes),
        )
        return (
            self.layers[start:]
            if len(sizes) - start >= COMPACTION_LAYER_THRESHOLD
            else []
        )


@dataclass(frozen=True)
class RoutedTables:
    """Tables that share a schema and are read or written together. Each row is routed to ``tables[row[column]]``."""

    column: str
    tables: Mapping[str, str]


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(
        f"{quoted(column.name)} {column.dataType.simpleString()}"
        for column in df.schema
    )


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


class Snapshot:
    """All tables at one version, plus its *marks*: small JSON metadata values that jobs commit with the data."""

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        tables: dict[str, TableMetadata],
        marks: dict[str, object],
    ):
        self.spark = spark
        self.version = version
        self.marks = marks
        self._tables = tables

    def _stored(self) -> dict[str, TableMetadata]:
        return self._tables

    def names(self) -> list[str]:
        return sorted(self._stored())

    def has_rows(self, name: str) -> bool:
        """Return False if the table has never been written to. Does not trigger a Spark job."""
        return name in self._stored() and bool(self._stored()[name].layers)

    def listed_keys(self, names: Iterable[str]) -> int:
        """Return the maximum number of keys worth pushing down to scans of these tables."""
        total_bytes = sum(
            layer.size for name in names for layer in self._table(name).layers
        )
        return min(
            max(total_bytes // _BYTES_PER_LISTED_KEY, _FEWEST_LISTED_KEYS),
            _MOST_LISTED_KEYS,
        )

    def _table(self, name: str) -> TableMetadata:
        if name not in self._stored():
            raise KeyError(
                f"no table {name!r} in version {self.version}; there are {self.names()}"
            )
        return self._tables[name]

    def read(
        self, target: str | RoutedTables, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read a table, optionally filtered to the lookup keys in ``matching``, whose rows must be distinct.

        Values in the first column of ``matching`` are pushed down to the scan, and only the routed tables it
        references are read. The cost of a small lookup therefore scales with the batch rather than the table.
        """
        is_routed = isinstance(target, RoutedTables)
        routes = target.tables if is_routed else {target: target}
        key_cols = max(
            (list(self._table(name).key) for name in routes.values()), key=len
        )
        key_cols += [target.column] if is_routed else []
        values_by_route: dict[str, PruningValues] = dict.fromkeys(routes)
        if matching is not None:
            route_col = F.col(target.column) if is_routed else F.lit(target)
            pruning_values = collect_pruning_values(
                matching,
                route_col,
                matching.columns[0],
                self.listed_keys(routes.values()),
            )
            values_by_route = {
                route: pruning_values[route]
                for route in routes
                if route in pruning_values
            } or {next(iter(routes)): []}

        base_dfs, patch_dfs = [], []
        for route, values in values_by_route.items():
            layer_dfs = self._base_and_patches(self._tables[routes[route]])
            if values is not None:
                pruning_filter = build_in_filter(matching.columns[0], values)
                layer_dfs = [df.filter(pruning_filter) for df in layer_dfs]
            base_df, *table_patch_dfs = (
                [df.withColumn(target.column, F.lit(route)) for df in layer_dfs]
                if is_routed
                else layer_dfs
            )
            base_dfs.append(base_df)
            patch_dfs += table_patch_dfs
        if (
            patch_dfs
            and matching is not None
            and not set(matching.columns) <= set(key_cols)
        ):
            # A patch may have changed a non-key lookup column, so find the keys that match in any layer and look those up.
            candidate_keys_df = (
                _filter_by_keys(_union(base_dfs + patch_dfs), matching)
                .select(*key_cols)
                .distinct()
            )
            return _filter_by_keys(self.read(target, candidate_keys_df), matching)
        return _drop_deleted_rows(
            _apply_patches(_union(base_dfs), patch_dfs, key_cols, matching)
        )

    def unseen(
        self, name: str, batch_df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Return the rows of ``batch_df`` whose key is not in the table. Keys must be unique within the batch."""
        if not self.has_rows(name):
            return batch_df
        return batch_df.join(
            self.read(name, batch_df.select(*key_cols)), list(key_cols), "left_anti"
        ).select(*batch_df.columns)

    def _base_and_patches(self, table: TableMetadata) -> list[DataFrame]:
        layers = table.layers
        if not layers:
            return [create_empty_df(self.spark, table.schema)]
        first_patch = next(
            (i for i, layer in enumerate(layers) if i and layer.patch), len(layers)
        )
        return [
            self._scan(layers[:first_patch]),
            *(self._scan([layer]) for layer in layers[first_patch:]),
        ]

    def _scan(self, layers: Sequence[Layer]) -> DataFrame:
        schema_groups = groupby(layers, key=lambda layer: layer.schema)
        return _union(
            [
                self.spark.read.schema(schema).parquet(*(layer.path for layer in group))
                for schema, group in schema_groups
            ]
        )


def _filter_by_keys(
    df: DataFrame, matching: DataFrame, how: str = "inner"
) -> DataFrame:
    return df.join(matching, matching.columns, how).select(*map(named, df.columns))


def _apply_patches(
    base_df: DataFrame,
    patch_dfs: Sequence[DataFrame],
    key_cols: list[str],
    matching: DataFrame | None,
) -> DataFrame:
    """Return the latest row per key, optionally limited to ``matching`` keys. Never aggregates the full base."""

    def get_latest_rows(df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.max_by(named(name), LAYER).alias(name)
            for name in df.columns
            if name not in key_cols
        ]
        return (
            df.groupBy(*key_cols)
            .agg(*agg_exprs)
            .select(*map(named, df.columns))
            .drop(LAYER)
        )

    if not patch_dfs:
        return base_df if matching is None else _filter_by_keys(base_df, matching)
    layer_dfs = [
        df.withColumn(LAYER, F.lit(i)) for i, df in enumerate([base_df, *patch_dfs])
    ]
    if matching is not None:
        return get_latest_rows(_filter_by_keys(_union(layer_dfs), matching))
    unchanged_df = _filter_by_keys(
        base_df, _union(patch_dfs).select(*key_cols), "left_anti"
    )
    return _union(
        [
            unchanged_df,
            (
                get_latest_rows(_union(layer_dfs[1:]))
                if len(patch_dfs) > 1
                else patch_dfs[0]
            ),
        ]
    )


def _sort_within_partitions(df: DataFrame, *columns: str) -> DataFrame:
    plan_leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    if (
        sum(
            plan_leaves.apply(i).stats().sizeInBytes()
            for i in range(plan_leaves.size())
        )
        > _RANGE_PARTITION_THRESHOLD_BYTES
    ):
        df = df.repartitionByRange(*columns)
    return df.sortWithinPartitions(*columns)


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    if DELETED not in df.columns:
        return df
    return df.filter(~F.col(DELETED).eqNullSafe(True)).drop(DELETED)


class Transaction(Snapshot):
    """A multi-table transaction. Writes run concurrently; ``read`` waits for them and sees their results."""

    def __init__(self, lake: Lake, before: Snapshot, exit_stack: ExitStack):
        super().__init__(
            lake.spark, before.version + 1, dict(before._tables), dict(before.marks)
        )
        self.before = before
        self._lake = lake
        self._cleanup = exit_stack
        self._pool = ThreadPoolExecutor(_PARALLEL_WRITES)
        self._pending: list[tuple[Future, bool]] = []

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` for reuse across writes until the transaction ends."""
        self._cleanup.callback(df.unpersist)
        return df.persist()

    def cache_now(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` eagerly so that later joins are planned with accurate size statistics."""
        self.cache(df).select().write.format("noop").mode("append").save()
        return df

    def stage(self, df: DataFrame) -> DataFrame:
        """Stage ``df`` in a scratch folder that is deleted when the transaction ends.

        Unlike caching, this truncates the query plan, which would otherwise double with each chained lookup.
        """
        folder = new_scratch_path(self.spark, "staged")
        df.write.parquet(folder)
        self._cleanup.callback(HadoopFileSystem(self.spark, folder).remove, folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def new_folder(self, name: str) -> str:
        return (
            f"{self._lake.root}/data/{name}-{self.version:08d}-{uuid.uuid4().hex[:12]}"
        )

    def create(self, name: str, schema: str) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(name, TableMetadata(schema))

    def drop(self, name: str) -> None:
        self._stored().pop(name, None)

    def clone(self, name: str, path: str, schema: str) -> None:
        """Create a table as a shallow clone of external Parquet files, which are never modified and must stay in place."""
        self._stored()[name] = TableMetadata(
            schema, (), [Layer(path, schema, self._lake.folders.size(path))]
        )

    def append(
        self, target: str | RoutedTables, df: DataFrame, order: str | None = None
    ) -> None:
        """Append rows, optionally sorted by the lookup column ``order``."""
        self._submit(target, df, (), order, keep=True)

    def replace(
        self, target: str | RoutedTables, df: DataFrame, order: str | None = None
    ) -> None:
        self._submit(target, df, (), order, keep=False)

    def upsert(
        self,
        target: str | RoutedTables,
        df: DataFrame,
        key_cols: Sequence[str],
        order: str | None = None,
    ) -> None:
        """Insert, update or delete rows by ``key_cols``. Keys must be unique and non-null in ``df``."""
        self._submit(target, df, tuple(key_cols), order or key_cols[0], keep=True)

    def _submit(
        self,
        target: str | RoutedTables,
        df: DataFrame,
        key_cols: Sequence[str],
        order: str | None,
        keep: bool,
    ) -> None:
        self._pending.append(
            (self._in_background(self._write, target, df, key_cols, order), keep)
        )

    def _in_background(self, func: Callable, *args: object) -> Future:
        return self._pool.submit(inheritable_thread_target(self.spark)(func), *args)

    def _write(
        self,
        target: str | RoutedTables,
        df: DataFrame,
        key_cols: Sequence[str],
        order: str | None,
    ) -> dict[str, TableMetadata]:
        fs = self._lake.folders
        partition_cols = [] if isinstance(target, str) else [target.column]
        writer = (
            _sort_within_partitions(df, *partition_cols, order).write.options(
                **_SMALL_PAGE_OPTIONS
            )
            if order
            else df.write
        )
        if isinstance(target, str):
            folder = self.new_folder(target)
            writer.parquet(folder)
            schema, paths = _schema_ddl(df), {target: folder}
        else:
            folder = self.new_folder("routed")
            writer.partitionBy(target.column).parquet(folder)
            schema = _schema_ddl(df.drop(target.column))
            paths = {
                name: f"{folder}/{target.column}={route}"
                for route, name in target.tables.items()
            }
        written_tables = {}
        for name, path in paths.items():
            layers = (
                [Layer(path, schema, fs.size(path), patch=bool(key_cols))]
                if fs.exists(path)
                else []
            )
            written_tables[name] = TableMetadata(schema, key_cols, layers, order)
        return written_tables

    def _stored(self) -> dict[str, TableMetadata]:
        while self._pending:
            future, keep = self._pending.pop(0)
            for name, new in future.result().items():
                old = self._tables.get(name) if keep else None
                if old:
                    new = TableMetadata(
                        new.schema,
                        new.key or old.key,
                        [*old.layers, *new.layers],
                        new.order or old.order,
                    )
                self._tables[name] = new
        return self._tables

    def _folded(self, name: str, table: TableMetadata) -> TableMetadata:
        retained_layers = table.layers[: -len(table.foldable)]
        layers_to_compact = table.foldable
        base_df, *patch_dfs = self._base_and_patches(
            replace(table, layers=layers_to_compact)
        )
        merged_df = _apply_patches(base_df, patch_dfs, list(table.key), None)
        (compacted_layer,) = self._write(
            name,
            merged_df if retained_layers else _drop_deleted_rows(merged_df),
            (),
            table.order,
        )[name].layers
        is_patch = bool(retained_layers) and any(
            layer.patch for layer in layers_to_compact
        )
        return replace(
            table, layers=[*retained_layers, replace(compacted_layer, patch=is_patch)]
        )

    def _commit(self) -> None:
        tables_to_compact = {
            name: table for name, table in self._stored().items() if table.foldable
        }
        futures = {
            name: self._in_background(self._folded, name, table)
            for name, table in tables_to_compact.items()
        }
        self._tables |= {name: future.result() for name, future in futures.items()}
        if self._tables == self.before._tables and self.marks == self.before.marks:
            return
        manifest = {
            "tables": {name: asdict(table) for name, table in self._tables.items()},
            "marks": self.marks,
        }
        try:
            self._lake.folders.publish_text(
                self._lake._commit_file(self.version), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"version {self.version} of {self._lake.root} exists already"
            ) from error


class Lake:
    """A collection of versioned tables under one root folder, on a file system shared by all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = str(root).rstrip("/")
        self.folders = HadoopFileSystem(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake under the session's checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/commits/{version:012d}.json"

    def latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous from 1, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self.folders.exists(self._commit_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a consistent snapshot of all tables at ``version``, defaulting to the latest."""
        version = self.latest_version() if version is None else version
        if not version:
            return Snapshot(self.spark, 0, {}, {})
        manifest = json.loads(self.folders.read_text(self._commit_file(version)))
        tables = {
            name: TableMetadata(
                **table
                | {
                    "key": tuple(table["key"]),
                    "layers": [Layer(**layer) for layer in table["layers"]],
                }
            )
            for name, table in manifest["tables"].items()
        }
        return Snapshot(self.spark, version, tables, manifest["marks"])

    def read(self, target: str | RoutedTables) -> DataFrame:
        return self.snapshot().read(target)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits. On error, no changes become visible."""
        with ExitStack() as exit_stack:
            transaction = Transaction(self, self.snapshot(), exit_stack)
            try:
                yield transaction
                transaction._commit()
            finally:
                transaction._pool.shutdown(cancel_futures=True)

    def retired_folders(self) -> list[str]:
        """List the folders no longer referenced by the latest version, for cleanup by a retention policy."""
        latest = self.snapshot()
        paths = [
            layer.path for table in latest._tables.values() for layer in table.layers
        ]
        referenced_names = {
            part
            for path in [*paths, *map(str, latest.marks.values())]
            for part in path.split("/")
        }
        candidate_names = [
            name
            for name in self.folders.names(f"{self.root}/data")
            if _parse_version(name) <= latest.version
        ]
        return sorted(
            f"{self.root}/data/{name}"
            for name in candidate_names
            if name not in referenced_names
        )


def _parse_version(folder_name: str) -> int:
    return int(folder_name.split("-")[-2])
