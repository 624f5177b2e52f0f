"""Fuzz the strict parsers against Python's parsers on thousands of generated, randomly corrupted inputs."""

import json
from random import Random

from pyspark.sql import functions as F

from tests.brute_force import values as v
from tests.support import make_df
from tillflow.catalog import ORDERS
from tillflow.functions.json_text import is_json, object_fields
from tillflow.functions.raw_fields import typed, to_canonical_text
from tillflow.operators.changes import (
    with_envelope,
    with_image_fields,
    with_raw_json_objects,
)

NUMBERS = [
    "0",
    "7",
    "-7",
    "7.0",
    "7.00",
    "19.99",
    "0.0005",
    "-0.0",
    "1e2",
    "1E-2",
    "1e999",
    "12345678.5",
    "9" * 25,
]
STRINGS = [
    "",
    "u",
    "12",
    "1.5",
    "true",
    "{}",
    '{"a": 1}',
    '"',
    "\\",
    'a": 1.50',
    ":",
    "é\U0001f600",
    "],",
    "Infinity",
]
SCALARS = ["null", "true", *NUMBERS, *map(json.dumps, STRINGS), '"\\u007b}"']


def object_text(rng: Random, field_choices: dict[str, list[str]]) -> str:
    names = rng.sample(
        sorted(field_choices), rng.randint(len(field_choices) // 2, len(field_choices))
    )
    colon = rng.choice([":", " : ", ":\n"])
    return (
        "{"
        + ",".join(
            f'"{name}"{colon}{rng.choice(field_choices[name])}' for name in names
        )
        + "}"
    )


def maybe_corrupt(rng: Random, text: str) -> str:
    """With probability 1/3, corrupt the text by truncating it or inserting a character."""
    pos = rng.randrange(len(text) + 1)
    char = rng.choice("{}[],:\"' \t\\")
    corrupted = [text[:pos], text[:pos] + char + text[pos:], text + char, char + text]
    return rng.choice(corrupted) if rng.random() < 1 / 3 else text


def test_json_objects_are_parsed_exactly_or_rejected(spark):
    rng = Random(1)
    texts = [
        maybe_corrupt(rng, object_text(rng, dict.fromkeys(["a", "B", "c_1"], SCALARS)))
        for _ in range(4_000)
    ]
    text_col = F.col("text")
    df = make_df(spark, "text string", [{"text": text} for text in texts])
    for raw_text, well_formed, fields in df.select(
        text_col, is_json(text_col), object_fields(text_col)
    ).collect():
        assert well_formed == (v.parse_json(raw_text) is not v.INVALID), raw_text
        assert fields == v.extract_raw_fields(v.parse_json(raw_text)), raw_text


def test_envelope_fields_with_wrong_type_are_ignored(spark):
    rng = Random(2)

    def make_envelope(depth: int = 0) -> str:
        def with_noise(text: str) -> list[str]:
            return [text, text, text, rng.choice(SCALARS), "[1]"]

        field_choices = {
            "op": SCALARS,
            "ts_ms": with_noise("5"),
            "after": with_noise(object_text(rng, dict.fromkeys("aB", SCALARS))),
            "source": with_noise(
                object_text(rng, {"file": SCALARS, "pos": with_noise("9")})
            ),
        }
        return object_text(
            rng,
            (
                field_choices
                if depth
                else field_choices | {"payload": with_noise(make_envelope(1))}
            ),
        )

    def get_field(parent, name: str, expected_type: type):
        value = parent.get(name) if isinstance(parent, dict) else None
        return (
            value
            if type(value) is expected_type
            and not (expected_type is int and value >= 2**63)
            else None
        )

    messages = [
        {"topic": ORDERS.topic, "record_content": maybe_corrupt(rng, make_envelope())}
        for _ in range(6_000)
    ]
    parsed_df = with_envelope(make_df(spark, "change_log", messages))
    parsed_df = with_raw_json_objects(
        with_image_fields(parsed_df, "after").withColumnRenamed("after", "fields"),
        "after",
    )
    for row in parsed_df.collect():
        content = v.parse_json(row.record_content)
        payload = get_field(content, "payload", dict)
        envelope = content if payload is None else payload
        source = get_field(envelope, "source", dict)
        after = get_field(envelope, "after", dict)
        assert row.well_formed == isinstance(content, dict), row.record_content
        assert (row.op, row.ts_ms) == (
            get_field(envelope, "op", str),
            get_field(envelope, "ts_ms", int),
        ), row.record_content
        assert row.binlog_file == (
            get_field(source, "file", str) or ""
        ), row.record_content
        assert row.binlog_pos == get_field(source, "pos", int), row.record_content
        if row.well_formed:
            assert (
                row.fields
                == v.extract_raw_fields(v.parse_json(row.after))
                == v.extract_raw_fields(after)
            ), row.record_content


def test_casts_accept_only_supported_formats(spark):
    rng = Random(3)
    seed_values = [
        *NUMBERS,
        "2147483647",
        "-2147483649",
        "2024-02-29 23:59:59",
        "1999-12-31T00:00:00Z",
    ]

    def mutate(text: str) -> str:
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice(["", *"0123456789.-+eETZ: \n٣"])
            + text[pos + rng.randrange(2) :]
        )

    df = make_df(
        spark,
        "text string",
        [{"text": mutate(rng.choice(seed_values))} for _ in range(6_000)],
    )
    text_col = F.col("text")
    micros_col = to_canonical_text(typed(text_col, "timestamp"), "timestamp")
    parsed_df = df.select(
        text_col, typed(text_col, "int"), typed(text_col, "double"), micros_col
    )
    for raw_text, int_value, double_value, micros in parsed_df.collect():
        timestamp = v.typed(raw_text, "timestamp")
        assert (int_value, double_value) == (
            v.typed(raw_text, "int"),
            v.typed(raw_text, "double"),
        ), raw_text
        assert micros == (timestamp and str(v.to_epoch_ms(timestamp) * 1000)), raw_text
