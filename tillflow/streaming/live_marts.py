"""Marts maintained incrementally from the CDC stream. They share one set of replicas and commit with each merge.

A batch does not recompute a mart. It finds the affected orders, subtracts their pre-merge contribution
and adds their post-merge contribution. A mart is fully rebuilt from the replicas only when it is first
added, has missed a merge, or its as-of date changes. A replica's first batch contains all its rows, so
a mart built at that point reads them directly from the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.catalog import (
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    Field,
    Table,
)
from tillflow.functions.clock import epoch_ms_to_date, from_epoch_ms, utc_date
from tillflow.functions.raw_fields import cast_declared_fields
from tillflow.operators import marts, points
from tillflow.operators.changes import ROW_ID_COLUMNS, is_delete, with_image_fields
from tillflow.operators.marts import DELIVERED_AT_COLUMN
from tillflow.operators.replica import typed_view
from tillflow.operators.reports import ESTIMATED_DELIVERY_COLUMN
from tillflow.operators.skew import union_all
from tillflow.plans import models
from tillflow.plans.replication import (
    MergeResult,
    create_replicas,
    is_in_sync,
    mark_in_sync,
    latest_change_ms,
    read_replicas,
)
from tillflow.plans.typed_replicas import rebuild_typed_table, merge_typed_table
from tillflow.sources.lake import DELETED, Lake, Snapshot, Transaction
from tillflow.streaming import totals
from tillflow.streaming.replication import EVERY_MINUTE, start_replication
from tillflow.streaming.runner import StreamConfig

CITY_TOTALS = "live_city_totals"
RECENT_ORDERS = "live_recent_orders"
SOLD_PRODUCTS = "live_sold_products"
POINTS = "live_points"
OPEN_ORDERS = "open_orders"

# Orders with these statuses are no longer awaiting delivery.
CLOSED_STATUSES = ("canceled", "delivered")

Tables = Mapping[Table, DataFrame]


@dataclass(frozen=True)
class _Extract:
    """A typed projection of the replica columns that the marts need, sorted by the lookup column ``order``."""

    name: str
    table: Table
    columns: tuple[str, ...]
    order: str = "id"

    @property
    def fields(self) -> list[Field]:
        return [field for field in self.table.fields if field.name in self.columns]


# An id is prefixed with the first key column, so sorting by id also supports lookups on that column.
_EXTRACTS = {
    ORDERS: _Extract(
        "live_orders", ORDERS, ("order_id", "customer_id", DELIVERED_AT_COLUMN)
    ),
    PAYMENTS: _Extract("live_payments", PAYMENTS, ("order_id", "payment_value")),
    ITEMS: _Extract("live_items", ITEMS, ("order_id", "product_id")),
    CUSTOMERS: _Extract("live_customers", CUSTOMERS, ("customer_id", "customer_city")),
}
_ORDERS_BY_CUSTOMER = _Extract(
    "live_orders_by_customer", ORDERS, ("order_id", "customer_id"), order="customer_id"
)


@dataclass
class _MergeBatch:
    """A merge result with all pre- and post-merge rows of the affected orders, shared across marts.

    ``used`` maps each table to the columns that any mart may read.
    """

    transaction: Transaction
    merge: MergeResult
    tables: Sequence[Table]
    used: Mapping[Table, Sequence[str]]

    @cached_property
    def _texts(self) -> DataFrame:
        """The ``used`` fields of the applied changes, parsed once for all extracts and marts."""
        tables = [table for table in self.merge.tables if table in self.used]
        raw_columns = {
            name: F.col("after")[name] for table in tables for name in self.used[table]
        }
        images = with_image_fields(self.merge.winners(*tables), "after")
        return self.transaction.cache_now(
            images.withColumns(raw_columns).select(*ROW_ID_COLUMNS, "op", *raw_columns)
        )

    def images(self, table: Table) -> DataFrame:
        """Return the changes applied to ``table``, including deletes, with the ``used`` fields of their after image."""
        table_changes = self._texts.filter(F.col("table_name") == table.name)
        return table_changes.select(
            "id", "op", F.struct(*self.used[table]).alias("after")
        )

    def is_first_of(self, table: Table) -> bool:
        """Return whether the batch loads an empty replica of ``table``, in which case ``written`` returns all its rows."""
        return table in self.merge.tables and not self.transaction.before.has_rows(
            table.replica_name
        )

    def written(self, table: Table, fields: Sequence[Field]) -> DataFrame:
        return (
            self.images(table)
            .filter(~is_delete())
            .select("id", *cast_declared_fields("after", fields))
        )

    @cached_property
    def sides(self) -> list[Tables]:
        transaction = self.transaction
        applied_ids = transaction.stage(
            self.merge.compared.filter("wins").select(*ROW_ID_COLUMNS)
        )
        changed = {
            table: self._changed_rows(applied_ids, table)
            for table in self.merge.tables
            if table in self.tables
        }
        if CUSTOMERS in changed:
            changed_customer_ids = transaction.stage(
                changed[CUSTOMERS].select("customer_id").distinct()
            )
            changed[CUSTOMERS] = transaction.read(
                _ORDERS_BY_CUSTOMER.name, matching=changed_customer_ids
            )
        affected_order_ids = transaction.stage(
            union_all(df.select("order_id") for df in changed.values()).distinct()
        )
        return [
            self._rows_of(affected_order_ids, snapshot)
            for snapshot in (transaction.before, transaction)
        ]

    def _changed_rows(self, applied_ids: DataFrame, table: Table) -> DataFrame:
        """Return the old and new versions of the rows in ``applied_ids`` where a ``used`` column changed."""
        ids = applied_ids.filter(F.col("table_name") == table.name).select("id")
        old, new = (
            snapshot.read(_EXTRACTS[table].name, ids)
            for snapshot in (self.transaction.before, self.transaction)
        )
        return (
            old.unionByName(new)
            .groupBy(*old.columns)
            .count()
            .filter(F.col("count") == 1)
        )

    def _rows_of(self, order_ids: DataFrame, snapshot: Snapshot) -> Tables:
        dfs = {
            table: snapshot.read(_EXTRACTS[table].name, order_ids)
            for table in self.tables
            if table != CUSTOMERS
        }
        dfs[ORDERS] = self.transaction.stage(dfs[ORDERS])
        if CUSTOMERS in self.tables:
            dfs[CUSTOMERS] = snapshot.read(
                _EXTRACTS[CUSTOMERS].name, dfs[ORDERS].select("customer_id").distinct()
            )
        return dfs


class LiveMart(Protocol):
    """A table kept in sync with the replicas of ``tables``."""

    name: str
    tables: Sequence[Table]

    def refresh(
        self, transaction: Transaction, batch: _MergeBatch | None, in_sync: bool
    ) -> None:
        """Apply the batch's changes to ``tables``, if any. Rebuild the table if ``in_sync`` is false."""


@dataclass(frozen=True)
class LiveAggregate:
    """A table of ``sums`` per ``group``. They must be additive over disjoint order ids and include an ``orders`` count.

    ``as_of`` is the reference date or timestamp. It defaults to the date of the latest change.
    """

    name: str
    tables: Sequence[Table]
    group: Sequence[str]
    sums: Callable[[Tables, date], DataFrame]
    as_of: date | None = None

    def refresh(
        self, transaction: Transaction, batch: _MergeBatch | None, in_sync: bool
    ) -> None:
        as_of = self.as_of or get_latest_change_date(transaction)
        if (
            _update_as_of(transaction, self.name, as_of)
            or not in_sync
            or (batch and not transaction.has_rows(self.name))
        ):
            full_totals = self.sums(
                {
                    table: _read_extract(transaction, batch, table)
                    for table in self.tables
                },
                as_of,
            )
            transaction.drop(self.name)
            transaction.create(self.name, full_totals.schema.toNullable().toDDL())
            if transaction.has_rows(ORDERS.replica_name):
                totals.add(
                    transaction, self.name, full_totals, self.group, count="orders"
                )
        elif batch:
            old, new = (self.sums(dfs, as_of) for dfs in batch.sides)
            retractions = old.withColumns(
                {name: -F.col(name) for name in old.columns if name not in self.group}
            )
            totals.add(
                transaction,
                self.name,
                new.unionByName(retractions),
                self.group,
                count="orders",
            )


@dataclass(frozen=True)
class LiveOrders:
    """Selected ``columns`` of the orders matching the ``wanted`` predicate. ``as_of`` works as in ``LiveAggregate``."""

    name: str
    columns: Sequence[str]
    wanted: Callable[[date], Column]
    as_of: date | None = None
    tables = (ORDERS,)

    def refresh(
        self, transaction: Transaction, batch: _MergeBatch | None, in_sync: bool
    ) -> None:
        as_of = self.as_of or get_latest_change_date(transaction)
        if _update_as_of(transaction, self.name, as_of) or not in_sync:
            is_initial_load = batch and batch.is_first_of(ORDERS)
            orders = (
                batch.written(ORDERS, ORDERS.fields)
                if is_initial_load
                else _replica(transaction, ORDERS)
            )
            orders = orders.filter(self.wanted(as_of)).select("id", *self.columns)
            transaction.drop(self.name)
            transaction.create(self.name, orders.schema.toNullable().toDDL())
            if transaction.has_rows(ORDERS.replica_name):
                transaction.upsert(self.name, orders, ["id"])
        elif batch:
            orders = batch.images(ORDERS).select(
                "id", "op", *cast_declared_fields("after", ORDERS.fields)
            )
            should_delete = is_delete() | ~self.wanted(as_of).eqNullSafe(True)
            transaction.upsert(
                self.name,
                orders.select("id", *self.columns, should_delete.alias(DELETED)),
                ["id"],
            )


def _update_as_of(transaction: Transaction, name: str, as_of: date) -> bool:
    """Record a mart's as-of date and return whether it changed."""
    previous_as_of, transaction.marks[name] = (
        transaction.marks.get(name),
        as_of.isoformat(),
    )
    return previous_as_of != as_of.isoformat()


def _replica(snapshot: Snapshot, table: Table) -> DataFrame:
    return typed_view(read_replicas(snapshot, [table]), table.fields)


def _read_extract(
    transaction: Transaction, batch: _MergeBatch | None, table: Table
) -> DataFrame:
    extract = _EXTRACTS[table]
    if batch and batch.is_first_of(table):
        return batch.written(table, extract.fields)
    return transaction.read(extract.name)


def get_latest_change_date(snapshot: Snapshot) -> date:
    """Return the UTC date of the latest change in any replica, or 1970-01-01 if there is none."""
    return from_epoch_ms(latest_change_ms(snapshot) or 0).date()


def _refresh_marts(
    transaction: Transaction,
    live_marts: Sequence[LiveMart],
    merge_result: MergeResult | None,
) -> None:
    merged_tables = merge_result.tables if merge_result else []
    agg_sources = list(
        dict.fromkeys(
            table
            for mart in live_marts
            if isinstance(mart, LiveAggregate)
            for table in mart.tables
        )
    )
    used_columns = {table: _EXTRACTS[table].columns for table in agg_sources}
    used_columns |= {
        table: table.columns
        for mart in live_marts
        if not isinstance(mart, LiveAggregate)
        for table in mart.tables
    }
    batch = _MergeBatch(transaction, merge_result, agg_sources, used_columns)
    for extract in [
        *map(_EXTRACTS.get, agg_sources),
        *([_ORDERS_BY_CUSTOMER] if CUSTOMERS in agg_sources else []),
    ]:
        if not is_in_sync(transaction, extract.name, [extract.table]):
            rebuild_typed_table(
                transaction, extract.name, extract.table, extract.fields, extract.order
            )
        elif extract.table in merged_tables:
            merge_typed_table(
                transaction,
                extract.name,
                batch.images(extract.table),
                extract.fields,
                extract.order,
            )
        mark_in_sync(transaction, extract.name, [extract.table])
    for mart in live_marts:
        has_changes = any(table in merged_tables for table in mart.tables)
        mart.refresh(
            transaction,
            batch if has_changes else None,
            is_in_sync(transaction, mart.name, mart.tables),
        )
        mark_in_sync(transaction, mart.name, mart.tables)


def start_marts(
    stream: DataFrame,
    lake: Lake,
    live_marts: Sequence[LiveMart],
    pace: StreamConfig = EVERY_MINUTE,
    tables: Sequence[Table] = (),
) -> StreamingQuery:
    """Replicate ``tables`` and the marts' source tables, each once, and keep all the marts up to date.

    Restart with additional marts to add them. Adding tables replays the feed from the beginning,
    which leaves the existing replicas unchanged.
    """
    tables = sorted(
        {*tables, *(table for mart in live_marts for table in mart.tables)},
        key=lambda table: table.name,
    )
    with lake.transaction() as transaction:
        create_replicas(transaction, tables)
        _refresh_marts(transaction, live_marts, None)
    return start_replication(
        stream,
        lake,
        pace,
        tables,
        lambda transaction, result: _refresh_marts(transaction, live_marts, result),
    )


def city_mart(run_date: date | None = None) -> LiveAggregate:
    """Define the city revenue mart, read by ``city_revenue``."""

    def aggregate_by_city(dfs: Tables, as_of: date) -> DataFrame:
        return marts.city_totals(
            marts.recent_orders(dfs[ORDERS], as_of), dfs[PAYMENTS], dfs[CUSTOMERS]
        )

    return LiveAggregate(
        CITY_TOTALS,
        (ORDERS, PAYMENTS, CUSTOMERS),
        ["customer_city"],
        aggregate_by_city,
        run_date,
    )


def points_mart(clock: datetime) -> LiveAggregate:
    """Define the mart of points per customer for orders eligible as of ``clock``, read by ``earned_points``."""

    def aggregate_points(dfs: Tables, as_of: datetime) -> DataFrame:
        return points.eligible_points_totals(dfs[ORDERS], dfs[PAYMENTS], as_of)

    return LiveAggregate(
        POINTS, (ORDERS, PAYMENTS), ["customer_id"], aggregate_points, clock
    )


def open_orders() -> LiveOrders:
    """Define the mart of orders awaiting delivery, read by ``overdue_orders``. Its filter is date-independent."""
    is_open = F.col(DELIVERED_AT_COLUMN).isNull() & ~F.col("order_status").isin(
        *CLOSED_STATUSES
    ).eqNullSafe(True)
    return LiveOrders(
        OPEN_ORDERS,
        ["order_id", "customer_id", "order_status", ESTIMATED_DELIVERY_COLUMN],
        lambda _: is_open,
        date.max,
    )


def sales_marts(run_date: date | None = None) -> list[LiveMart]:
    """Define the marts that ``sales_models`` reads in addition to the product and category replicas."""

    def count_orders_by_product(dfs: Tables, as_of: date) -> DataFrame:
        sold_items = dfs[ITEMS].join(
            marts.recent_orders(dfs[ORDERS], as_of), "order_id", "left_semi"
        )
        return sold_items.groupBy("product_id").agg(
            F.count_distinct("order_id").alias("orders")
        )

    return [
        LiveOrders(
            RECENT_ORDERS,
            ["order_id", "customer_id"],
            marts.delivered_recently,
            run_date,
        ),
        LiveAggregate(
            SOLD_PRODUCTS,
            (ORDERS, ITEMS),
            ["product_id"],
            count_orders_by_product,
            run_date,
        ),
        city_mart(run_date),
    ]


def sales_models(snapshot: Snapshot) -> tuple[list[models.Model], dict[str, DataFrame]]:
    """Return the three marts' model definitions, with column tests, and their views by name as of ``snapshot``."""

    def count_products_by_category(sold_products: DataFrame) -> DataFrame:
        matched = sold_products.join(_replica(snapshot, PRODUCTS), "product_id").select(
            "product_id", "product_category_name"
        )
        return marts.products_per_category(
            matched.distinct(), _replica(snapshot, CATEGORIES)
        )

    overrides = {
        models.ORDERS_MODEL: {
            "reads": [RECENT_ORDERS],
            "query": lambda recent_orders: recent_orders.drop("id"),
        },
        models.CATEGORY_MODEL: {
            "reads": [SOLD_PRODUCTS],
            "query": count_products_by_category,
        },
        models.CITY_MODEL: {
            "reads": [CITY_TOTALS],
            "query": marts.rounded_city_revenue,
        },
    }
    live_models = [
        replace(model, **overrides[model.name])
        for model in models.mart_models(get_latest_change_date(snapshot))
    ]
    return live_models, models.build(
        live_models, lambda name: totals.read(snapshot, name)
    )


def start_city_revenue(
    stream: DataFrame, lake: Lake, run_date: date, pace: StreamConfig = EVERY_MINUTE
) -> StreamingQuery:
    """Maintain the city revenue mart for ``run_date``. Restart with a later date to advance the window."""
    return start_marts(stream, lake, [city_mart(run_date)], pace)


def city_revenue(snapshot: Snapshot) -> DataFrame:
    """Return the revenue from ``city_mart`` as of its latest batch."""
    return marts.rounded_city_revenue(totals.read(snapshot, CITY_TOTALS))


def start_points(
    stream: DataFrame, lake: Lake, clock: datetime, pace: StreamConfig = EVERY_MINUTE
) -> StreamingQuery:
    """Maintain each customer's points for orders eligible as of ``clock``. Restart to change the as-of time."""
    return start_marts(stream, lake, [points_mart(clock)], pace)


def earned_points(snapshot: Snapshot) -> DataFrame:
    """Return the points from ``points_mart`` as of its latest batch."""
    return totals.read(snapshot, POINTS)


def start_overdue_orders(
    stream: DataFrame, lake: Lake, pace: StreamConfig = EVERY_MINUTE
) -> StreamingQuery:
    """Maintain the table of orders awaiting delivery, read by ``overdue_orders``."""
    return start_marts(stream, lake, [open_orders()], pace)


def overdue_orders(snapshot: Snapshot) -> DataFrame:
    """Return open orders whose estimated delivery date is before the date of the latest order change.

    The date filter is applied at read time, so an order becomes overdue without being rewritten.
    """
    as_of_date = epoch_ms_to_date(
        F.lit(latest_change_ms(snapshot, [ORDERS])).cast("bigint")
    )
    orders = snapshot.read(OPEN_ORDERS).withColumn(
        "days_overdue", F.datediff(as_of_date, utc_date(ESTIMATED_DELIVERY_COLUMN))
    )
    return orders.filter(F.col("days_overdue") > 0).drop(ESTIMATED_DELIVERY_COLUMN)
