"""Shared helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains a dot."""
    return F.col(quoted(name))


def nested_lit(value: object, type_name: str) -> Column:
    """Build a nested literal from a JSON-serializable value."""
    return F.from_json(F.lit(json.dumps(value)), type_name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def once(value: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row.

    The optimizer inlines a plain column's expression into every filter on it. A generator prevents that inlining.
    """
    return F.explode(F.array(value))


def map_lookup(key: Column | str, mapping: Mapping[str, str | int]) -> Column:
    """Look up ``key`` in a constant mapping, returning null if it is missing."""
    return F.create_map(
        *(F.lit(item) for item in chain.from_iterable(mapping.items()))
    )[as_column(key)]


def encode_base64(value: Column) -> Column:
    """Encode a string or binary column as padded base64, without the line breaks Spark inserts."""
    return F.replace(F.base64(value.cast("binary")), F.lit("\r\n"))


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def or_zero(name: str) -> Column:
    """Replace nulls with 0, preserving the column name."""
    return F.coalesce(name, F.lit(0)).alias(name)
