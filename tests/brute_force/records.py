from __future__ import annotations

import base64
from collections import Counter
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache

from tests.brute_force import values as v
from tillflow.catalog import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, REVIEWS, TABLES, Table


@dataclass
class _Record:
    row: dict
    copies: int
    number: int
    arrived_at: datetime
    table: Table | None
    fields: dict | None = None
    key: tuple | None = None
    reason: str | None = None
    column: str | None = None

    @property
    def table_name(self) -> str:
        return self.table.name if self.table else "unknown"


@cache
def _parse_records(data) -> list[_Record]:
    records = []
    rows_by_sequence = v.group_by(
        data.rows("stream_records"), lambda row: row["sequence_number"]
    )
    for sequence_number, (row, *duplicates) in sorted(rows_by_sequence.items()):
        record = _Record(
            row,
            1 + len(duplicates),
            sequence_number,
            row["arrived_at"],
            v.TABLES_BY_NAME.get(row["partition_key"].lower()),
        )
        try:
            record.fields = v.extract_raw_fields(
                v.parse_json(base64.b64decode(row["data"]).decode())
            )
        except ValueError:
            record.fields = None
        if record.table is None or record.fields is None:
            record.reason = "malformed" if record.table else "unknown_table"
        else:
            record.reason, record.column = v.find_first_error(
                record.table, record.fields
            )
            record.key = v.get_primary_key(
                record.table, v.cast_row(record.table, record.fields)
            )
        records.append(record)
    return records


def _get_inserted_records(data, table: Table, existing: bool = False) -> list[_Record]:
    existing_keys = (
        {v.get_primary_key(table, row) for row in data.rows(table.stored_name)}
        if existing
        else set()
    )
    candidates = [
        record
        for record in _parse_records(data)
        if record.table == table and not record.reason
    ]
    return [
        first
        for key, (first, *_) in v.group_by(
            candidates, lambda record: record.key
        ).items()
        if key not in existing_keys
    ]


def _stored(data, table: Table, existing: bool = False) -> list[tuple]:
    records = _get_inserted_records(data, table, existing)
    return [
        (*v.build_stored_row(table, record.fields).values(), record.number)
        for record in records
    ]


def ingest_stream_to_tables(data):
    for table in TABLES:
        for record in _get_inserted_records(data, table):
            null_count = list(v.build_stored_row(table, record.fields).values()).count(
                None
            )
            yield table.name, v.row_key(record.key), record.number, null_count


def ingest_dead_letters(data):
    return [
        (*record.row.values(), record.reason, record.column)
        for record in _parse_records(data)
        if record.reason
    ]


def ingest_orders_typed(data):
    return _stored(data, ORDERS)


def ingest_customers_append(data):
    return [(*row.values(), None) for row in data.rows("shop_customers")] + _stored(
        data, CUSTOMERS, existing=True
    )


def ingest_reviews_append(data):
    return _stored(data, REVIEWS, existing=True)


def ingest_load_counts(data):
    for table_name, records in v.group_by(
        _parse_records(data), lambda record: record.table_name
    ).items():
        table = records[0].table
        existing = data.rows(table.stored_name) if table else []
        existing_keys, seen_keys, counts = (
            {v.get_primary_key(table, row) for row in existing},
            set(),
            Counter(),
        )
        for record in records:
            if record.reason:
                counts["faulty"] += 1
            else:
                counts[
                    (
                        "present"
                        if record.key in existing_keys
                        else "repeated" if record.key in seen_keys else "inserted"
                    )
                ] += 1
                seen_keys.add(record.key)
        delivery_count = sum(record.copies for record in records)
        outcome_counts = [
            counts[outcome] for outcome in ("faulty", "present", "repeated", "inserted")
        ]
        rows_after = len(existing) + counts["inserted"] if table else None
        yield table_name, delivery_count, delivery_count - len(
            records
        ), *outcome_counts, rows_after


def ingest_atomic_batches(data, batch_size: int = 500):
    committed_keys = set()
    windows = v.group_by(
        _parse_records(data), lambda record: v.to_epoch_ms(record.arrived_at) // 10_000
    )
    for window_index, records in sorted(windows.items()):
        for batch_number, offset in enumerate(
            range(0, len(records), batch_size), start=1
        ):
            batch = records[offset : offset + batch_size]
            batch_keys = {(record.table_name, record.key) for record in batch}
            if any(record.reason for record in batch):
                status = "invalid_record"
            elif len(batch_keys) < len(batch) or batch_keys & committed_keys:
                status = "duplicate_key"
            else:
                status = "committed"
                committed_keys |= batch_keys
            inserted_count = len(batch) if status == "committed" else 0
            yield v.from_epoch_ms(window_index * 10_000), batch_number, batch[
                0
            ].number, len(batch), status, inserted_count


def replay_dead_letters(data):
    loaded_keys = {
        (record.table_name, record.key)
        for record in _parse_records(data)
        if not record.reason
    }
    for record in (record for record in _parse_records(data) if record.reason):
        errors = v.field_faults(record.table, record.fields) if record.key else None
        if errors is None or set(errors) & set(record.table.key):
            yield record.number, "dead", None, None, None
        else:
            outcome = (
                "superseded"
                if (record.table_name, record.key) in loaded_keys
                else "loaded"
            )
            loaded_keys.add((record.table_name, record.key))
            yield record.number, outcome, record.table_name, v.row_key(
                record.key
            ), ",".join(errors)


def check_primary_keys(data):
    parsed_records = [record for record in _parse_records(data) if record.key]
    groups = v.group_by(
        parsed_records,
        lambda record: (record.table_name, None if None in record.key else record.key),
    )
    for (table_name, key), records in groups.items():
        if key is None or len(records) > 1:
            violation = "duplicate" if key else "null_key"
            yield table_name, violation, key and v.row_key(key), len(records), records[
                0
            ].number, records[-1].number


def stream_throughput_windows(data):
    slide_ms = 900_000
    windowed_records = [
        (v.to_epoch_ms(record.arrived_at) // slide_ms - offset, record)
        for record in _parse_records(data)
        for offset in range(4)
    ]
    for (window_index, table_name), pairs in v.group_by(
        windowed_records, lambda pair: (pair[0], pair[1].table_name)
    ).items():
        records = [record for _, record in pairs]
        redelivery_count = sum(record.copies - 1 for record in records)
        invalid_count = sum(bool(record.reason) for record in records)
        yield v.from_epoch_ms(window_index * slide_ms), table_name, len(
            records
        ), redelivery_count, invalid_count


def stream_orders_with_payments(data):
    payments_by_order = v.group_by(
        _get_inserted_records(data, PAYMENTS), lambda payment: payment.key[0]
    )
    for order in _get_inserted_records(data, ORDERS):
        matched_payments = [
            payment
            for payment in payments_by_order[order.key[0]]
            if abs(payment.arrived_at - order.arrived_at) <= timedelta(hours=1)
        ]
        for payment in matched_payments:
            value = v.typed(payment.fields.get("payment_value"), "double")
            yield order.key[0], payment.key[
                1
            ], order.arrived_at, value, payment.arrived_at
        if not matched_payments:
            yield order.key[0], None, order.arrived_at, None, None


def stream_category_units(data):
    category_by_product = {
        product["product_id"]: product["product_category_name"]
        for product in data.rows("shop_products")
    }
    streamed_items = _get_inserted_records(data, ITEMS)
    groups = v.group_by(
        streamed_items,
        lambda item: (
            item.arrived_at.date(),
            category_by_product.get(item.fields.get("product_id")),
        ),
    )
    for group_key, items in groups.items():
        yield *group_key, len(items), v.sum_money(
            v.typed(item.fields.get("price"), "double") for item in items
        )


def daily_shop_run(data):
    customers, orders, payments = (
        data.rows(table.stored_name)
        + [
            v.build_stored_row(table, record.fields)
            for record in _get_inserted_records(data, table, existing=True)
        ]
        for table in (CUSTOMERS, ORDERS, PAYMENTS)
    )
    orders_by_customer = v.group_by(orders, lambda row: row["customer_id"])
    payments_by_order = v.group_by(
        (row for row in payments if row["payment_value"] is not None),
        lambda row: row["order_id"],
    )

    def get_payment_values(customer: dict, order_filter) -> list[float]:
        matching_orders = [
            order
            for order in orders_by_customer[customer["customer_id"]]
            if order_filter(order)
        ]
        return [
            payment["payment_value"]
            for order in matching_orders
            for payment in payments_by_order[order["order_id"]]
        ]

    for city, city_customers in v.group_by(
        customers, lambda row: row["customer_city"]
    ).items():
        members = [
            customer
            for customer in city_customers
            if customer["reward_points"] is not None
        ]
        eligible_values = [
            value
            for customer in members
            for value in get_payment_values(customer, v.is_due)
        ]
        points_awarded = sum(round(value / 10) for value in eligible_values)
        balance = (
            sum(customer["reward_points"] for customer in members) + points_awarded
            if members
            else None
        )
        revenue = v.sum_money(
            value
            for customer in city_customers
            for value in get_payment_values(customer, v.is_recent)
        )
        yield city, len(city_customers), points_awarded, balance, revenue


def award_points_during_ingest(data):
    tables = {
        table: list(map(dict, data.rows(table.stored_name)))
        for table in (CUSTOMERS, ORDERS, PAYMENTS)
    }
    inserted_sequence_numbers = {
        record.number
        for table in tables
        for record in _get_inserted_records(data, table, existing=True)
    }
    next_award_time = v.AS_OF_TIME.replace(month=5, day=1)
    for record in _parse_records(data):
        while next_award_time <= record.arrived_at:
            payments_by_order = v.group_by(
                tables[PAYMENTS], lambda payment: payment["order_id"]
            )
            points_earned = Counter()
            for order in tables[ORDERS]:
                delivered_at = order["order_delivered_customer_date"]
                if delivered_at and timedelta(
                    hours=240
                ) <= next_award_time - delivered_at < timedelta(hours=264):
                    for payment in payments_by_order[order["order_id"]]:
                        if payment["payment_value"] is not None:
                            points_earned[order["customer_id"]] += round(
                                payment["payment_value"] / 10
                            )
            for customer in tables[CUSTOMERS]:
                if (customer_id := customer["customer_id"]) in points_earned:
                    if customer["reward_points"] is not None:
                        customer["reward_points"] += points_earned[customer_id]
                    yield next_award_time, customer_id, points_earned[
                        customer_id
                    ], customer["reward_points"]
            next_award_time += timedelta(days=1)
        if record.number in inserted_sequence_numbers:
            tables[record.table].append(v.build_stored_row(record.table, record.fields))
