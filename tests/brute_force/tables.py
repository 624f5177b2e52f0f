from __future__ import annotations

import unicodedata
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import regex

from tests.brute_force import values as v


def _to_cents(amount: float | None) -> int:
    return int((Decimal(repr(amount or 0)) * 100).to_integral_value(ROUND_HALF_UP))


def allocate_payments_to_items(data):
    items_by_order, payments_by_order = (
        v.group_by(data.rows(name), lambda row: row["order_id"])
        for name in ("shop_items", "shop_payments")
    )
    for order_id in {*items_by_order, *payments_by_order}:
        total_cents = sum(
            _to_cents(payment["payment_value"])
            for payment in payments_by_order[order_id]
        )
        order_items = sorted(
            items_by_order[order_id], key=lambda item: item["order_item_id"]
        )
        weights = [
            max(_to_cents(item["price"]) + _to_cents(item["freight_value"]), 0)
            for item in order_items
        ]
        weights = weights if any(weights) else [1] * len(order_items)
        shares = [divmod(abs(total_cents) * weight, sum(weights)) for weight in weights]
        round_up_indices = sorted(range(len(order_items)), key=lambda i: -shares[i][1])[
            : abs(total_cents) - sum(share for share, _ in shares)
        ]
        for i, item in enumerate(order_items):
            cents = (shares[i][0] + (i in round_up_indices)) * (
                -1 if total_cents < 0 else 1
            )
            yield order_id, item["order_item_id"], item["product_id"], item[
                "seller_id"
            ], cents
        if not order_items:
            yield order_id, None, None, None, total_cents


def standardize_city_names(data):
    def normalize_city(city: str | None) -> str:
        chars = (
            char
            for char in unicodedata.normalize("NFD", (city or "").lower())
            if not 0x300 <= ord(char) <= 0x36F
        )
        return " ".join(regex.findall(r"\P{White_Space}+", "".join(chars)))

    def get_most_common(values):
        return min(
            Counter(values).items(),
            key=lambda item: (-item[1], item[0]),
            default=[None],
        )[0]

    rows = [
        (
            f"{entity}s",
            row[f"{entity}_id"],
            row[f"{entity}_city"],
            row[f"{entity}_zip_code_prefix"],
        )
        for entity in ("customer", "seller")
        for row in data.rows(f"shop_{entity}s")
    ]
    rows_with_city = [
        (normalize_city(city), city, zip_prefix)
        for *_, city, zip_prefix in rows
        if normalize_city(city)
    ]
    by_normalized_city = v.group_by(rows_with_city, lambda row: row[0])
    by_zip_prefix = v.group_by(rows_with_city, lambda row: row[2])
    for table, key, city, zip_prefix in rows:
        normalized_city = (
            normalize_city(city)
            or zip_prefix is not None
            and get_most_common(row[0] for row in by_zip_prefix[zip_prefix])
        )
        canonical_city = get_most_common(
            row[1] for row in by_normalized_city[normalized_city]
        )
        outcomes = (
            ("kept", "respelled") if normalize_city(city) else ("unknown", "filled")
        )
        yield table, key, city, canonical_city, outcomes[
            canonical_city not in (city, None)
        ]
