"""Strict CSV record parsing.

``from_csv`` silently repairs misplaced quotes, but loads need to detect malformed lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.expressions import let

# Strings that represent null in the shop's exports.
MISSING_VALUES = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_OPEN_RECORD = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_record(line: Column) -> Column:
    """Split a CSV record into unquoted fields, or return null if its quoting is malformed."""

    def split_fields(text: Column) -> Column:
        quoted_fields = F.regexp_extract_all(
            F.concat(F.lit(","), text), F.lit(f",({_FIELD})"), 1
        )
        return F.when(~text.contains('"'), F.split(text, ",")).when(
            text.rlike(_RECORD), F.transform(quoted_fields, _unquote)
        )

    return let(
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line),
        split_fields,
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line is a valid record prefix that ends inside a quoted field."""
    return line.rlike(_OPEN_RECORD)


def null_if_missing(value: Column) -> Column:
    return F.when(~value.isin(*MISSING_VALUES), value)
