from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from functools import cache
from itertools import groupby, pairwise

from tests.brute_force import values as v
from tests.brute_force.records import _parse_records
from tests.support import utc
from tillflow.catalog import (
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TABLES,
    Table,
    table_named,
)
from tillflow.queries.quality import FOREIGN_KEYS

_TABLES_BY_TOPIC = {table.topic: table for table in TABLES}
_JUNE = v.to_epoch_ms(utc(2024, 6, 1))
_EXPORT = v.to_epoch_ms(utc(2024, 7, 2))
_LOG_END = v.to_epoch_ms(utc(2024, 7, 10))


def _get_typed_member(parent, name: str, expected_type: type):
    value = parent.get(name) if isinstance(parent, dict) else None
    return value if type(value) is expected_type else None


@dataclass
class _Message:
    row: dict
    table: Table | None
    id: str | None
    arrived_at: datetime

    def __post_init__(self):
        content = v.parse_json(self.row["record_content"])
        self.is_object = isinstance(content, dict)
        payload = _get_typed_member(content, "payload", dict)
        envelope = content if payload is None else payload
        self.op, self.ts = _get_typed_member(envelope, "op", str), _get_typed_member(
            envelope, "ts_ms", int
        )
        self.before, self.after, self.source, transaction = (
            _get_typed_member(envelope, name, dict)
            for name in ("before", "after", "source", "transaction")
        )
        self.gtid, self.file = (
            _get_typed_member(self.source, name, str) or "" for name in ("gtid", "file")
        )
        self.pos, self.source_ts = _get_typed_member(
            self.source, "pos", int
        ), _get_typed_member(self.source, "ts_ms", int)
        self.transaction, self.place = _get_typed_member(
            transaction, "id", str
        ), _get_typed_member(transaction, "total_order", int)
        self.version = (
            self.ts,
            self.file,
            -math.inf if self.pos is None else self.pos,
            self.row["record_content"],
        )
        self.values = self.table and v.cast_row(
            self.table, v.extract_raw_fields(self.after)
        )
        self.key = self.table and v.get_primary_key(
            self.table,
            v.cast_row(self.table, v.extract_raw_fields(v.parse_json(self.id))),
        )

    @property
    def reason(self) -> str | None:
        reasons = {
            "unmapped_topic": self.table is None,
            "tombstone": self.row["record_content"] is None,
            "malformed": not self.is_object,
            "missing_key": self.id is None,
            "missing_op": self.op is None,
            "missing_ts": self.ts is None,
        }
        return next((reason for reason, applies in reasons.items() if applies), None)


@cache
def _parse_messages(data) -> list[_Message]:
    rows = {
        (row["topic"], row["topic_partition"], row["topic_offset"]): row
        for row in data.rows("change_log")
    }
    return [
        _Message(
            row,
            _TABLES_BY_TOPIC.get(row["topic"]),
            row["record_key"],
            row["arrived_at"],
        )
        for row in rows.values()
    ]


@cache
def _changes(data, table: Table | None = None) -> list[_Message]:
    """Return valid changes in version order, deduplicated by keeping the earliest arrival."""
    valid_messages = [
        message
        for message in _parse_messages(data)
        if not message.reason and table in (None, message.table)
    ]
    duplicate_groups = v.group_by(
        valid_messages,
        lambda message: (message.table.name, message.id, message.version),
    )
    deduplicated = (
        min(group, key=lambda message: message.arrived_at)
        for group in duplicate_groups.values()
    )
    return sorted(deduplicated, key=lambda change: change.version)


def _group_by_row_id(changes) -> dict[tuple[str, str], list[_Message]]:
    return v.group_by(changes, lambda change: (change.table.name, change.id))


def _is_live(history: list[_Message]) -> bool:
    return bool(history) and history[-1].op != "d"


def _get_latest_live_changes(changes) -> list[_Message]:
    return [
        history[-1]
        for history in _group_by_row_id(changes).values()
        if _is_live(history)
    ]


def _replica(data, table: Table) -> list[dict]:
    return [change.values for change in _get_latest_live_changes(_changes(data, table))]


def _get_merge_action(before: list[_Message], after: list[_Message]) -> str:
    if _is_live(before) != _is_live(after):
        return "insert" if _is_live(after) else "delete"
    return "update" if _is_live(after) and after[-1] is not before[-1] else "none"


def quarantine_unusable_changes(data):
    for message in _parse_messages(data):
        if message.reason:
            log_position = [
                message.row[name]
                for name in ("topic", "topic_partition", "topic_offset")
            ]
            yield *log_position, message.reason, message.id, message.row[
                "record_content"
            ], message.arrived_at


def flatten_change_log(data):
    for m in (message for message in _parse_messages(data) if message.table):
        identifiers = (
            m.table.name,
            m.row["topic_partition"],
            m.row["topic_offset"],
            m.id,
        )
        images = m.before is not None, m.after is not None, m.after
        yield *identifiers, m.op, m.ts, m.source_ts, m.gtid, m.file, m.pos, m.transaction, *images


def replica_initial_load(data):
    for c in _get_latest_live_changes(_changes(data)):
        pos = None if c.pos is None else str(c.pos)
        yield c.table.name, c.id, c.gtid, c.file, pos, c.after, c.op, c.source, c.source_ts, c.ts, _LOG_END


def replicate_change_stream(data):
    return [
        (c.table.name, c.id, c.op, c.ts, c.file, c.pos, c.after)
        for c in _get_latest_live_changes(_changes(data))
    ]


def replica_incremental_merge(data):
    for row_id, history in _group_by_row_id(_changes(data)).items():
        applied = [change for change in history if change.arrived_at < utc(2024, 6, 24)]
        latest = history[-1]
        if len(applied) < len(history):
            yield *row_id, _get_merge_action(applied, history), len(history) - len(
                applied
            ), latest.op, latest.ts, latest.pos


def _build_replica_view(data, table: Table):
    return [
        (change.id, *change.values.values())
        for change in _get_latest_live_changes(_changes(data, table))
    ]


def replica_view_categories(data):
    return _build_replica_view(data, CATEGORIES)


def replica_view_orders(data):
    return _build_replica_view(data, ORDERS)


def replica_view_items(data):
    return _build_replica_view(data, ITEMS)


def replica_audit_counts(data):
    counts = Counter(
        (f"{message.table.name.upper()}_CDC", message.op)
        for message in _parse_messages(data)
        if message.table
    )
    counts += Counter(
        (f"REPLICA_MYSQL_{change.table.name.upper()}", change.op)
        for change in _get_latest_live_changes(_changes(data))
    )
    return [(*group, count) for group, count in counts.items()]


def replication_run_history(data):
    def get_next_run_ms(change: _Message) -> int:
        return (v.to_epoch_ms(change.arrived_at) // 60_000 + 1) * 60_000

    merges = []
    for (table, _), history in _group_by_row_id(_changes(data)).items():
        before = []
        for run_ms, batch in sorted(v.group_by(history, get_next_run_ms).items()):
            after = [max(before + batch, key=lambda change: change.version)]
            task = f"{table.upper()}_CDC_TASK_REPLICATION"
            merges.append(
                (
                    task,
                    v.from_epoch_ms(run_ms),
                    len(batch),
                    _get_merge_action(before, after),
                )
            )
            before = after
    for group, run_merges in v.group_by(merges, lambda merge: merge[:2]).items():
        actions = Counter(action for *_, action in run_merges)
        yield *group, sum(merge[2] for merge in run_merges), actions["insert"], actions[
            "update"
        ], actions["delete"]


def compact_change_log(data):
    for row_id, history in _group_by_row_id(_changes(data)).items():
        before_cutoff = [change for change in history if change.ts < _JUNE]
        for change in before_cutoff[-1:] + history[len(before_cutoff) :]:
            yield *row_id, change.row["record_content"], change.op, change.ts, (
                len(before_cutoff) - 1 if change.ts < _JUNE else 0
            )


def replica_point_in_time(data):
    for row_id, history in _group_by_row_id(_changes(data)).items():
        before_cutoff = [change for change in history if change.ts < _JUNE]
        if _is_live(before_cutoff):
            next_change_ts = min(
                (change.ts for change in history[len(before_cutoff) :]), default=None
            )
            yield *row_id, before_cutoff[-1].op, before_cutoff[-1].ts, before_cutoff[
                -1
            ].pos, next_change_ts, before_cutoff[-1].after


def customer_history_versions(data):
    for (_, row_id), history in _group_by_row_id(_changes(data, CUSTOMERS)).items():
        runs = groupby(
            history,
            lambda change: (
                None if change.op == "d" else tuple(change.values.values())[1:]
            ),
        )
        state_starts = [(state, next(changes).ts) for state, changes in runs]
        intervals = [
            (state, valid_from, valid_to)
            for (state, valid_from), (_, valid_to) in pairwise(
                [*state_starts, (None, None)]
            )
            if state
        ]
        for version, (state, valid_from, valid_to) in enumerate(intervals, start=1):
            yield row_id, version, *state, valid_from, valid_to, valid_to is None


def recover_deleted_rows(data):
    for row_id, history in _group_by_row_id(_changes(data)).items():
        writes = [change for change in history if change.op != "d"]
        images = [
            ("before", history[-1].before),
            ("last_write", writes[-1].after if writes else None),
        ]
        if not _is_live(history):
            image = next(
                (pair for pair in images if pair[1] is not None), ("none", None)
            )
            yield *row_id, history[-1].ts, len(writes), (
                writes[-1].ts if writes else None
            ), *image


def upsert_orders_from_log(data):
    exported = {row["order_id"]: row for row in data.rows("shop_orders")}
    changes_since_export = [
        change for change in _changes(data, ORDERS) if change.ts >= _EXPORT
    ]
    latest_changes = {
        change.key[0]: change
        for change in changes_since_export
        if change.key[0] is not None
    }
    yield from (
        (*row.values(), "kept")
        for order_id, row in exported.items()
        if order_id not in latest_changes
    )
    for order_id, change in latest_changes.items():
        if change.op != "d":
            yield *{**change.values, "order_id": order_id}.values(), (
                "updated" if order_id in exported else "inserted"
            )


def reconcile_source_and_replica(data):
    for table in TABLES[:-1]:
        source = {
            v.get_primary_key(table, row): row for row in data.rows(table.stored_name)
        }
        live_changes = _get_latest_live_changes(
            change for change in _changes(data, table) if change.ts < _EXPORT
        )
        replica = {
            change.key: change.values
            for change in live_changes
            if None not in change.key
        }
        for key in source.keys() | replica.keys():
            if key not in source or key not in replica:
                yield table.name, v.row_key(key), (
                    "missing_in_replica" if key in source else "extra_in_replica"
                ), None
            elif mismatched_columns := [
                n
                for n in table.columns
                if n not in table.key and source[key][n] != replica[key][n]
            ]:
                yield table.name, v.row_key(key), "different", ",".join(
                    mismatched_columns
                )


def changed_column_counts(data):
    column_changes = [
        (
            change.table.name,
            v.from_epoch_ms(change.ts).date(),
            name,
            old_value,
            change.values[name],
            change.id,
        )
        for change in _changes(data)
        if change.op == "u" and None not in (change.before, change.after)
        for name, old_value in v.cast_row(
            change.table, v.extract_raw_fields(change.before)
        ).items()
        if old_value != change.values[name]
    ]
    for group, rows in v.group_by(column_changes, lambda row: row[:3]).items():
        *_, old_values, new_values, ids = zip(*rows)
        yield *group, len(rows), old_values.count(None), new_values.count(None), len(
            set(ids)
        )


def payload_schema_drift(data):
    observed_fields = [
        (change.table.name, name, text, change.ts)
        for change in _changes(data)
        for name, text in (v.extract_raw_fields(change.after) or {}).items()
    ]
    for (table, name), rows in v.group_by(observed_fields, lambda row: row[:2]).items():
        data_type = {
            field.name: field.type for field in v.TABLES_BY_NAME[table].fields
        }.get(name)
        *_, texts, timestamps = zip(*rows)
        cast_failures = sum(
            text is not None and v.typed(text, data_type or "string") is None
            for text in texts
        )
        yield table, name, data_type is not None, len(rows), texts.count(
            None
        ), cast_failures, min(timestamps), max(timestamps)


def check_change_transactions(data):
    transaction_changes = [
        change
        for change in _changes(data)
        if change.transaction is not None and (change.place or 0) >= 1
    ]
    for transaction, changes in v.group_by(
        transaction_changes, lambda change: change.transaction
    ).items():
        positions = {change.place for change in changes}
        arrivals = [change.arrived_at for change in changes]
        missing_count = max(positions) - len(positions)
        tables = {change.table.name for change in changes}
        yield transaction, len(changes), len(tables), max(
            positions
        ), missing_count, min(arrivals), max(arrivals), missing_count > 0


def replication_lag_by_day(data):
    lag_records = [
        (
            table,
            v.from_epoch_ms(c.source_ts).date(),
            v.to_epoch_ms(c.arrived_at) - c.source_ts,
            any(newer.arrived_at < c.arrived_at for newer in history[i:]),
        )
        for (table, _), history in _group_by_row_id(_changes(data)).items()
        for i, c in enumerate(history)
        if c.source_ts is not None
    ]
    for group, rows in v.group_by(lag_records, lambda row: row[:2]).items():
        lags = sorted(row[2] for row in rows)
        p50, p95 = (
            lags[-(-percentile * len(lags) // 100) - 1] for percentile in (50, 95)
        )
        yield *group, len(lags), p50, p95, lags[-1], sum(
            lag > 300_000 for lag in lags
        ), sum(row[3] for row in rows)


def change_capture_outages(data):
    timestamped = [change for change in _changes(data) if change.source_ts is not None]
    delayed = [
        change for change in timestamped if change.ts - change.source_ts > 300_000
    ]
    for table, changes in v.group_by(delayed, lambda change: change.table.name).items():
        outages = []
        for change in sorted(changes, key=lambda change: change.source_ts):
            overlaps = outages and change.source_ts <= outages[-1][1]
            start, end, count = (
                outages.pop() if overlaps else (change.source_ts, change.ts, 0)
            )
            outages.append((start, max(end, change.ts), count + 1))
        yield from (
            (table, v.from_epoch_ms(start), v.from_epoch_ms(end), count)
            for start, end, count in outages
        )


def check_replica_references(data):
    for child, column, parent in FOREIGN_KEYS:
        valid_keys = {row[column] for row in _replica(data, table_named(parent))} | {
            None
        }
        orphan_counts = Counter(
            row[column]
            for row in _replica(data, table_named(child))
            if row[column] not in valid_keys
        )
        yield from (
            (child, column, value, count) for value, count in orphan_counts.items()
        )


def order_status_transitions(data):
    transitions = []
    for (_, row_id), history in _group_by_row_id(
        change for change in _changes(data, ORDERS) if change.op != "d"
    ).items():
        runs = groupby(history, lambda change: change.values["order_status"])
        status_starts = [(status, next(changes).ts) for status, changes in runs]
        transitions += [
            (old, new, row_id, (end - start) / 3_600_000)
            for (old, start), (new, end) in pairwise(status_starts)
        ]
    for group, rows in v.group_by(transitions, lambda row: row[:2]).items():
        *_, ids, hours = zip(*rows)
        yield *group, len(rows), len(set(ids)), sum(hours) / len(rows), max(hours)


def _index_by_column(rows: list[dict], column: str) -> dict:
    return v.group_by(
        (row for row in rows if row[column] is not None), lambda row: row[column]
    )


def live_city_revenue_from_log(data):
    payments = _index_by_column(_replica(data, PAYMENTS), "order_id")
    customers = _index_by_column(_replica(data, CUSTOMERS), "customer_id")
    city_payments = [
        (customer["customer_city"], payment["payment_value"])
        for order in filter(v.is_recent, _replica(data, ORDERS))
        for payment in payments[order["order_id"]]
        for customer in customers[order["customer_id"]]
    ]
    payments_by_city = v.group_by(city_payments, lambda pair: pair[0])
    return [
        (city, v.sum_money(value for _, value in rows))
        for city, rows in payments_by_city.items()
    ]


def category_sales_from_log(data):
    recent_order_ids = {
        order["order_id"] for order in _replica(data, ORDERS) if v.is_recent(order)
    } - {None}
    sold_product_ids = {
        item["product_id"]
        for item in _replica(data, ITEMS)
        if item["order_id"] in recent_order_ids
    } - {None}
    products = [
        row for row in _replica(data, PRODUCTS) if row["product_id"] in sold_product_ids
    ]
    products_by_category = _index_by_column(products, "product_category_name")
    translations = map(dict.values, _replica(data, CATEGORIES))
    return [
        (english_name, len(products_by_category[name]))
        for name, english_name in translations
        if products_by_category[name]
    ]


def stream_points_awards(data):
    payments = _index_by_column(
        [row for row in _replica(data, PAYMENTS) if row["payment_value"] is not None],
        "order_id",
    )
    for customer_id, orders in _index_by_column(
        _replica(data, ORDERS), "customer_id"
    ).items():
        eligible_orders = [
            order for order in orders if v.hours_since_delivery(order) >= 240
        ]
        eligible_payments = [
            payment
            for order in eligible_orders
            for payment in payments[order["order_id"]]
        ]
        if eligible_payments:
            points = sum(
                round(payment["payment_value"] / 10) for payment in eligible_payments
            )
            yield customer_id, len(
                {payment["order_id"] for payment in eligible_payments}
            ), points


def stream_overdue_orders(data):
    for change in _get_latest_live_changes(_changes(data, ORDERS)):
        order = change.values
        as_of_date = v.from_epoch_ms(_changes(data, ORDERS)[-1].ts).date()
        is_closed = order["order_status"] in ("canceled", "delivered")
        is_pending = order["order_delivered_customer_date"] is None and not is_closed
        estimated_delivery = order["order_estimated_delivery_date"]
        if is_pending and estimated_delivery and estimated_delivery.date() < as_of_date:
            days_overdue = (as_of_date - estimated_delivery.date()).days
            yield change.id, order["order_id"], order["customer_id"], order[
                "order_status"
            ], days_overdue


def city_revenue_at_order_time(data):
    current_cities = {
        row["customer_id"]: row["customer_city"] for row in data.rows("shop_customers")
    }
    payments = _index_by_column(data.rows("shop_payments"), "order_id")
    histories = v.group_by(_changes(data, CUSTOMERS), lambda change: change.key[0])
    city_orders = []
    for order in filter(v.is_recent, data.rows("shop_orders")):
        customer_id, purchased_at = (
            order["customer_id"],
            order["order_purchase_timestamp"],
        )
        if customer_id in current_cities and payments[order["order_id"]]:
            prior_changes = [
                change
                for change in histories[customer_id]
                if purchased_at and change.ts <= v.to_epoch_ms(purchased_at)
            ]
            city = (
                prior_changes[-1].values["customer_city"]
                if _is_live(prior_changes)
                else current_cities[customer_id]
            )
            city_orders.append(
                (city, city != current_cities[customer_id], payments[order["order_id"]])
            )
    for city, orders in v.group_by(city_orders, lambda row: row[0]).items():
        revenue = v.sum_money(
            payment["payment_value"] for row in orders for payment in row[2]
        )
        yield city, len(orders), sum(row[1] for row in orders), revenue


def link_customer_accounts(data):
    changes = _changes(data, CUSTOMERS)
    images = [
        v.extract_raw_fields(image) or {}
        for change in changes
        for image in (change.before, change.after)
    ]
    edges = {
        (row.get("customer_id"), row.get("customer_unique_id"))
        for row in [*data.rows("shop_customers"), *images]
    }
    components: dict[tuple, set] = {}
    for account, person in filter(all, edges):
        nodes = ("account", account), ("person", person)
        merged = set().union(*(components.get(node, {node}) for node in nodes))
        components |= dict.fromkeys(merged, merged)
    component_ids = {
        name: min(members)
        for (node_type, name), members in components.items()
        if node_type == "account"
    }
    groups = v.group_by(
        data.rows("shop_customers"),
        lambda row: component_ids.get(row["customer_id"], row["customer_id"]),
    )
    for rows in groups.values():
        ids = [row["customer_id"] for row in rows]
        yield from (
            (
                customer_id,
                min(ids),
                len(ids),
                v.total(row["reward_points"] for row in rows),
            )
            for customer_id in ids
        )


def check_change_continuity(data):
    for row_id, history in _group_by_row_id(_changes(data)).items():
        for change_no, (previous, change) in enumerate(
            pairwise([None, *history]), start=1
        ):
            row_exists = previous is not None and previous.op != "d"
            issue = None
            mismatched_columns = None
            if change.op in ("u", "d") and not row_exists:
                issue = "missing_insert"
            elif change.op == "c" and row_exists:
                issue = "missing_delete"
            elif (
                change.op in ("u", "d")
                and change.before is not None
                and previous.after is not None
            ):
                before_image = v.cast_row(
                    change.table, v.extract_raw_fields(change.before)
                )
                mismatched_columns = ",".join(
                    name
                    for name in before_image
                    if before_image[name] != previous.values[name]
                )
                issue = mismatched_columns and "missing_update"
            if issue:
                yield *row_id, change_no, issue, mismatched_columns, change.ts, previous and previous.ts


def live_marts_on_shared_replicas(data):
    as_of_date = v.from_epoch_ms(
        max((change.ts for change in _changes(data)), default=0)
    ).date()
    delivered_orders = [
        order
        for order in _replica(data, ORDERS)
        if order["order_delivered_customer_date"]
    ]
    recent_orders = [
        order
        for order in delivered_orders
        if 0 <= (as_of_date - order["order_delivered_customer_date"].date()).days <= 30
    ]
    yield from (
        (as_of_date, "orders", order["order_id"], None, None) for order in recent_orders
    )

    items = _index_by_column(_replica(data, ITEMS), "order_id")
    products = _index_by_column(_replica(data, PRODUCTS), "product_id")
    sold_products = [
        product
        for order in recent_orders
        for item in items[order["order_id"]]
        for product in products[item["product_id"]]
    ]
    products_by_category = _index_by_column(sold_products, "product_category_name")
    for name, english_name in map(dict.values, _replica(data, CATEGORIES)):
        if products_by_category[name]:
            yield as_of_date, "category_sales", english_name, len(
                {product["product_id"] for product in products_by_category[name]}
            ), None

    payments = _index_by_column(_replica(data, PAYMENTS), "order_id")
    customers = _index_by_column(_replica(data, CUSTOMERS), "customer_id")
    customer_payments = [
        (c, p)
        for order in recent_orders
        for p in payments[order["order_id"]]
        for c in customers[order["customer_id"]]
    ]
    for city, rows in v.group_by(
        customer_payments, lambda pair: pair[0]["customer_city"]
    ).items():
        yield as_of_date, "city_revenue", city, None, v.sum_money(
            payment["payment_value"] for _, payment in rows
        )


def onboard_change_topics(data):
    def count_live_rows(messages) -> int:
        valid_messages = [
            m
            for m in messages
            if m.id is not None and m.op is not None and m.ts is not None
        ]
        return sum(
            max(history, key=lambda m: m.version).op != "d"
            for history in v.group_by(valid_messages, lambda m: m.id).values()
        )

    new_topics = {CATEGORIES.topic, f"{ORDERS.topic}_STAGING"}
    for topic, messages in v.group_by(
        _parse_messages(data), lambda message: message.row["topic"]
    ).items():
        before_cutoff = [
            message for message in messages if message.arrived_at < utc(2024, 6, 1)
        ]
        backfill_count = len(before_cutoff) if topic in new_topics else 0
        if topic in _TABLES_BY_TOPIC or topic in new_topics:
            yield topic, f"{topic.split('.')[-1]}_CDC", len(
                messages
            ) - backfill_count, backfill_count, 0, count_live_rows(
                before_cutoff
            ), count_live_rows(
                messages
            )
        else:
            yield topic, None, 0, 0, len(messages), None, None


def revenue_journal_from_log(data):
    posted_amounts, posted_order_ids = {}, set()
    for close_date in sorted({change.arrived_at.date() for change in _changes(data)}):
        orders, payments = (
            [
                change.values
                for change in _get_latest_live_changes(
                    c
                    for c in _changes(data, table)
                    if c.arrived_at.date() <= close_date
                )
            ]
            for table in (ORDERS, PAYMENTS)
        )
        payments_by_order = _index_by_column(payments, "order_id")
        order_payments = [
            (o, p)
            for o in orders
            if o["order_delivered_customer_date"]
            for p in payments_by_order[o["order_id"]]
        ]
        entries = v.group_by(
            order_payments,
            lambda pair: (
                pair[0]["order_id"],
                pair[0]["order_delivered_customer_date"].date(),
            ),
        )
        amounts = {
            entry: v.sum_money(p["payment_value"] for _, p in rows) or 0.0
            for entry, rows in entries.items()
        }
        changed_entries = [
            entry
            for entry in amounts | posted_amounts
            if amounts.get(entry, 0.0) != posted_amounts.get(entry, 0.0)
        ]
        for entry in changed_entries:
            new_amount, old_amount = (
                Decimal(repr(snapshot.get(entry, 0.0)))
                for snapshot in (amounts, posted_amounts)
            )
            yield close_date, *entry, float(new_amount), float(
                new_amount - old_amount
            ), entry[0] in posted_order_ids
        posted_amounts, posted_order_ids = amounts, posted_order_ids | {
            order_id for order_id, _ in changed_entries
        }


def erase_closed_accounts(data):
    histories = _group_by_row_id(_changes(data, CUSTOMERS)).values()
    closed_customer_ids = {
        history[-1].key[0] for history in histories if not _is_live(history)
    } - {None}
    records = [
        (t.stored_name, row[t.key[0]], row)
        for t in (CUSTOMERS, ORDERS)
        for row in data.rows(t.stored_name)
    ]
    records += [
        ("stream_records", str(record.number), record.fields)
        for record in _parse_records(data)
    ]
    for message in _parse_messages(data):
        record_id = "{topic}|{topic_partition}|{topic_offset}".format(**message.row)
        records += [
            ("change_log", record_id, v.extract_raw_fields(image))
            for image in (message.before, message.after)
        ]
    erased_counts = Counter()
    for store, record_id, fields in records:
        if fields and fields.get("customer_id") in closed_customer_ids:
            erased_counts[store, record_id, fields["customer_id"]] += sum(
                fields.get(c) is not None for c in CUSTOMERS.columns
            )
    return [(*group, count) for group, count in erased_counts.items()]
