"""Validate raw fields and cast them to typed values.

The stream, the change log and the file drops all deliver a row as *raw fields*: a map from
lowercase name to string. A string matches a type only in the formats below and is never trimmed.
Anything else is a *type mismatch* and casts to null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.catalog import TABLES, Field, Table
from tillflow.functions.expressions import as_column, let

_INTEGER = r"\A-?[0-9]+(\.0)?\z"
_DOUBLE = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_TIMESTAMP = rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( {_TIME}|T{_TIME}Z)\z"

# Candidate types for inference, narrowest first. Any value is a valid string.
INFERRED_TYPES = ("int", "double", "timestamp")
# Candidate types for undeclared columns, which also include 64-bit integers.
UNDECLARED_TYPES = ("int", "long", "double", "timestamp")


def typed(text: Column, type_name: str) -> Column:
    """Cast ``text`` to ``type_name``, returning null on a type mismatch. Only ``long`` integers may exceed 32 bits."""
    if type_name == "long":
        return F.when(
            text.rlike(_INTEGER), F.substring_index(text, ".", 1).try_cast("bigint")
        )
    if type_name in ("int", "bigint"):
        return F.when(
            text.rlike(_INTEGER), F.substring_index(text, ".", 1).try_cast("int")
        ).cast(type_name)
    if type_name == "double":
        number = text.try_cast("double")
        return F.when(text.rlike(_DOUBLE) & (F.abs(number) < float("inf")), number)
    if type_name == "timestamp":
        return F.when(
            text.rlike(_TIMESTAMP),
            F.concat(F.substring(text, 1, 19), F.lit("Z")).try_cast("timestamp"),
        )
    if type_name == "string":
        return text
    raise ValueError(f"raw fields cannot be read as {type_name}")


def matches_type(text: Column, type_name: str) -> Column:
    """Check whether ``text`` is valid for ``type_name``, returning null for null input."""
    return F.when(text.isNotNull(), typed(text, type_name).isNotNull())


def _significant_digits(number: Column) -> Column:
    return F.btrim(F.regexp_replace(number, "[eE].*|[-.]", ""), F.lit("0"))


def casts_losslessly(text: Column, type_name: str) -> Column:
    """Like ``matches_type``, but false if the cast would lose leading zeros or precision."""
    is_valid = matches_type(text, type_name)
    if type_name == "double":
        is_valid &= _significant_digits(text) == _significant_digits(
            typed(text, type_name).cast("string")
        )
    return (
        is_valid
        if type_name in ("timestamp", "string")
        else is_valid & ~text.rlike(r"\A-?0[0-9]")
    )


def cast_declared_fields(
    fields: Column | str, declarations: Iterable[Field]
) -> list[Column]:
    """Return one typed column for each declared field."""
    return [
        typed(
            as_column(fields)[field.name if field.sent_as is None else field.sent_as],
            field.type,
        ).alias(field.name)
        for field in declarations
    ]


def to_canonical_text(value: Column, type_name: str) -> Column:
    """Convert a typed value to a canonical string. Two values share a string if and only if they are equal."""
    if type_name == "timestamp":
        return F.unix_micros(value).cast("string")
    if type_name == "double":
        # Adding zero normalizes -0.0 to 0.0.
        return (value + 0.0).cast("string")
    return value.cast("string")


def _dispatch_by_type(type_name: Column, build_expr: Callable[[str], Column]) -> Column:
    return (
        F.when(type_name == "string", build_expr("string"))
        .when(type_name == "double", build_expr("double"))
        .when(type_name == "timestamp", build_expr("timestamp"))
        .when(type_name.isNotNull(), build_expr("int"))
    )


def is_type_mismatch(text: Column, type_name: Column) -> Column:
    """Check whether ``text`` is invalid for a per-row type, returning null if either argument is null."""
    return _dispatch_by_type(type_name, lambda name: ~matches_type(text, name))


def canonicalize(text: Column, type_name: Column) -> Column:
    """Cast ``text`` to a per-row type and apply ``to_canonical_text``, returning null on a type mismatch."""
    return _dispatch_by_type(
        type_name, lambda name: to_canonical_text(typed(text, name), name)
    )


@cache
def _build_declarations_sql(keys_only: bool) -> str:
    def build_field_sql(table: Table, field: Field) -> str:
        return (
            f"named_struct('name', '{field.name}', 'type', '{field.type}', "
            f"'max_length', {field.max_length}, 'is_key', {field.name in table.key})"
        )

    entries = (
        f"'{table.name}', array({', '.join(build_field_sql(table, field) for field in fields)})"
        for table in TABLES
        for fields in [table.key_fields if keys_only else table.fields]
    )
    return f"map({', '.join(entries)})"


def declared_fields(keys_only: bool = False) -> Column:
    """Return the schema for each row's ``table_name`` as structs of name, type, max_length and is_key.

    This lets one expression process a multi-table feed in a single pass.
    """
    return F.expr(_build_declarations_sql(keys_only))[F.col("table_name")]


def declared_type(column_name: Column) -> Column:
    """Look up the type of ``column_name`` in each row's table, returning null if there is no such column."""
    entries = (
        f"'{table.name}', map({', '.join(f'{field.name!r}, {field.type!r}' for field in table.fields)})"
        for table in TABLES
    )
    return F.expr(f"map({', '.join(entries)})")[F.col("table_name")][column_name]


def map_declared_fields(
    fields: Column, declarations: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(declaration, text)`` to each declared field in order, looking up each raw value once."""
    return F.zip_with(
        declarations,
        F.transform(declarations, lambda field: fields[field["name"]]),
        func,
    )


def canonical_values(fields: Column, declarations: Column) -> Column:
    """Apply ``canonicalize`` to each declared field, in order."""
    return map_declared_fields(
        fields, declarations, lambda field, text: canonicalize(text, field["type"])
    )


def _escape_key_part(part: Column) -> Column:
    return F.replace(
        F.replace(part, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|")
    )


def build_key_from_fields(fields: Column) -> Column:
    """Build each row's primary key as one string; null if any key field is missing, null or of the wrong type.

    A ``|`` inside a key part is escaped, so distinct keys never collide.
    """

    def join_key_parts(parts: Column) -> Column:
        return F.when(
            F.forall(parts, lambda part: part.isNotNull()),
            F.array_join(F.transform(parts, _escape_key_part), "|"),
        )

    return let(
        canonical_values(fields, declared_fields(keys_only=True)), join_key_parts
    )


def build_key_from_columns(table: Table) -> Column:
    """Build the primary key of a typed row, in the same format as ``build_key_from_fields``."""
    parts = [_escape_key_part(F.col(name).cast("string")) for name in table.key]
    return reduce(lambda left, right: F.concat(left, F.lit("|"), right), parts)


def row_key(key: Column | str) -> Column:
    """Format a key for display, with its parts unescaped and joined by ``|``."""
    return F.regexp_replace(key, r"\\([\\|])", "$1")
