"""Pure-Python helpers for field parsing, type casting and monetary arithmetic."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from tests.support import utc
from tillflow.catalog import TABLES, Table

TABLES_BY_NAME = {table.name: table for table in TABLES}
AS_OF_TIME = utc(2024, 6, 30, 12)
EPOCH = utc(1970, 1, 1)
INVALID = object()


class RawJsonFloat(float):
    """A JSON number with a fraction or exponent that preserves its source text."""

    def __new__(cls, text: str):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _reject_json_constant(name: str):
    raise ValueError(name)


def parse_json(text: str | None):
    try:
        return json.loads(
            text, parse_float=RawJsonFloat, parse_constant=_reject_json_constant
        )
    except (ValueError, TypeError):
        return INVALID


def extract_raw_fields(payload) -> dict | None:
    def to_raw_string(value):
        if value is None or isinstance(value, str):
            # UTF-8 cannot encode an unpaired surrogate, so it is replaced with a question mark.
            return value and value.encode(errors="replace").decode()
        if isinstance(value, RawJsonFloat):
            return value.text
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    return (
        {name.lower(): to_raw_string(value) for name, value in payload.items()}
        if isinstance(payload, dict)
        else None
    )


def typed(text: str | None, data_type: str):
    if text is None or data_type == "string":
        return text
    if data_type == "double":
        is_valid = re.fullmatch(
            r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text
        ) and math.isfinite(float(text))
        return float(text) if is_valid else None
    if data_type == "timestamp":
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d|T\d\d:\d\d:\d\dZ)", text, re.ASCII
        ):
            return None
        try:
            return datetime(*map(int, re.findall(r"\d+", text)), tzinfo=UTC)
        except ValueError:
            return None
    is_valid = (
        re.fullmatch(r"-?[0-9]+(\.0)?", text)
        and -(2**31) <= int(text.split(".")[0]) < 2**31
    )
    return int(text.split(".")[0]) if is_valid else None


def cast_row(table: Table, fields: dict | None) -> dict:
    return {
        field.name: typed((fields or {}).get(field.name), field.type)
        for field in table.fields
    }


def get_primary_key(table: Table, row: dict) -> tuple:
    return tuple(row[name] for name in table.key)


def row_key(key: tuple) -> str:
    return "|".join("" if part is None else str(part) for part in key)


def field_faults(table: Table, fields: dict) -> dict[str, str]:
    """Return the validation error for each invalid column, in schema order."""
    errors = {}
    for field in table.fields:
        text = fields.get(field.name)
        if text is None:
            error = "missing_key" if field.name in table.key else None
        elif field.type == "string":
            error = "too_long" if len(text) > field.max_length else None
        else:
            error = "bad_type" if typed(text, field.type) is None else None
        if error:
            errors[field.name] = error
    return errors


def find_first_error(table: Table, fields: dict) -> tuple[str | None, str | None]:
    errors = field_faults(table, fields)
    error_priority = ("missing_key", "bad_type", "too_long")
    ranked_errors = (
        (error, name)
        for error in error_priority
        for name in errors
        if errors[name] == error
    )
    return next(ranked_errors, (None, None))


def build_stored_row(table: Table, fields: dict) -> dict:
    row = cast_row(table, fields)
    row |= {
        field.name: ""
        for field in table.fields
        if field.type == "string" and row[field.name] is None
    }
    return row | (
        {"reward_points": 0}
        if "reward_points" in row and "reward_points" not in fields
        else {}
    )


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def total(values):
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


def sum_money(amounts) -> float | None:
    decimal_sum = total(
        None if amount is None else Decimal(repr(amount)) for amount in amounts
    )
    return (
        None
        if decimal_sum is None
        else float(decimal_sum.quantize(Decimal("0.01"), ROUND_HALF_UP))
    )


def to_epoch_ms(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def from_epoch_ms(ms: int) -> datetime:
    return EPOCH + timedelta(milliseconds=ms)


def is_recent(order: dict) -> bool:
    delivered_at = order["order_delivered_customer_date"]
    return (
        delivered_at is not None
        and 0 <= (AS_OF_TIME.date() - delivered_at.date()).days <= 30
    )


def hours_since_delivery(order: dict) -> float:
    delivered_at = order["order_delivered_customer_date"]
    return (
        -math.inf
        if delivered_at is None
        else (AS_OF_TIME - delivered_at) / timedelta(hours=1)
    )


def is_due(order: dict) -> bool:
    return 240 <= hours_since_delivery(order) < 264
