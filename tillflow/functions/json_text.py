"""Strict reading of JSON text that nobody has checked.

``from_json`` alone is too forgiving for a feed: it takes single quotes, ignores whatever follows
the first value, and respells numbers, so that ``1e2`` would pass for a whole number.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.expressions import let

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
JSON_STRING = f'"{_REST_OF_STRING}'

# A number is *fragile* if parsing would spell it differently, like 7.00 or 1e2 but unlike 19.99.
_FRACTION_OR_EXPONENT = r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)"
_ROUND_TRIP_NUMBER = r"-?(?!0\.000)\d{1,7}+\.(?:\d{1,7}[1-9]|\d)(?![\deE])"
_LOSSY_NUMBER = rf"(?=[-\d])(?!{_ROUND_TRIP_NUMBER}){_FRACTION_OR_EXPONENT}"
# Read as text, a string that begins with a brace would pass for an object.
_QUOTE_BEFORE_BRACE = r'"(?=\{|\\u007[bB])'

# Drawn anew by every process, so no content can hold it. It never reaches a result.
SENTINEL = f"seal{secrets.token_hex(10)}"
_NUMBER_MARK = f"{SENTINEL}n"
_STRING_MARK = f"{SENTINEL}s"


def _replace_values(
    text: Column, value: str, template: str, opening: str = ""
) -> Column:
    """Replace each member's value that matches ``opening`` and then ``value``, the template's ``$2``.

    The search skips strings whole, so it never changes text inside one.
    """
    up_to_value = (
        rf'\G((?:{JSON_STRING}|[^":]++|:(?!\s*+{opening}{value}))*+:\s*+{opening})'
    )
    return F.regexp_replace(text, f"{up_to_value}({value})", f"$1{template}")


def parses_losslessly(text: Column) -> Column:
    """A quick test, which nearly every text passes, that parsing would distort none of its members."""
    return text.rlike(
        rf"\A(?:[^:]*:(?!\s*+(?:{_QUOTE_BEFORE_BRACE}|{_LOSSY_NUMBER})))*+[^:]*\z"
    )


def _with_marked_numbers(text: Column) -> Column:
    return _replace_values(text, _LOSSY_NUMBER, f'"{_NUMBER_MARK}$2"')


def mark_numbers(text: Column) -> Column:
    """Turn the fragile numbers into marked strings, so that ``raw_fields`` can give back their spelling."""
    return F.when(parses_losslessly(text), text).otherwise(_with_marked_numbers(text))


def add_parse_markers(text: Column) -> Column:
    """Mark what parsing would distort, in a way that ``restore`` can undo in any part of the text."""
    strings_marked = _replace_values(
        text, _REST_OF_STRING, f"{_STRING_MARK}$2", opening=_QUOTE_BEFORE_BRACE
    )
    return _with_marked_numbers(strings_marked)


def remove_parse_markers(text: Column) -> Column:
    """Take the marks out of a member that was read back as text."""
    return F.regexp_replace(
        text, f'"{_NUMBER_MARK}([^"]*)"|{_NUMBER_MARK}|{_STRING_MARK}', "$1"
    )


def extract_raw_fields(members: Column) -> Column:
    """A parsed object without marks, its names in lower case. If two then collide, a tuned session keeps the last."""
    unmarked = F.transform_values(
        members,
        lambda _, text: F.when(
            text.contains(SENTINEL), remove_parse_markers(text)
        ).otherwise(text),
    )
    return F.transform_keys(unmarked, lambda name, _: F.lower(name))


def is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one well-formed JSON value: the seal, put after it, comes second."""
    followed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{SENTINEL}"]')))
    return F.try_variant_get(followed, "$[1]", "string").eqNullSafe(SENTINEL)


def string_or_null(member: Column, text: Column, path: Column) -> Column:
    """A ``member`` that was read from ``path`` of ``text``; null unless it is a string there.

    A string field takes any JSON value. Only one that looks like another value is looked up again.
    """
    is_ambiguous = member.rlike(r'\A(?:[\[{"]|(?:true|false|-?\d[\d.E-]*+)\z)')
    json_type = F.schema_of_variant(
        F.try_variant_get(F.try_parse_json(text), path, "variant")
    )
    return F.when(~is_ambiguous, member).when(
        member.isNotNull() & (json_type == "STRING"), member
    )


def object_fields(text: Column) -> Column:
    """The raw fields of a JSON object: lower-case name to text. Null unless ``text`` is exactly one object.

    The text is parsed as the start of an array, in which the seal comes second only after one whole value.
    """
    sealed = F.concat(F.lit("["), mark_numbers(text), F.lit(f',{{"{SENTINEL}":null}}]'))

    def only_object(parts: Column) -> Column:
        return F.when(F.map_contains_key(F.get(parts, 1), SENTINEL), parts[0])

    return extract_raw_fields(
        let(
            F.from_json(sealed, "array<map<string,string>>", STRICT_JSON_OPTIONS),
            only_object,
        )
    )


def row_to_json(row: Column) -> Column:
    """A struct or map as the feeds spell it: with explicit nulls, and times as UTC text."""
    return F.to_json(
        row,
        {
            "ignoreNullFields": "false",
            "timestampFormat": "yyyy-MM-dd HH:mm:ss",
            "timeZone": "UTC",
        },
    )


def to_json_string(text: Column) -> Column:
    """``text`` as a JSON string, with quotes and escapes; null stays null."""
    needs_escapes = text.rlike(r'["\\\x00-\x1f]')
    return F.when(needs_escapes, F.to_json(text.cast("variant"))).otherwise(
        F.concat(F.lit('"'), text, F.lit('"'))
    )
