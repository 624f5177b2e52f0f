import random
import re
from collections import defaultdict

import pytest

from tests.llm.support import uses_python_udf, table
from tillflow.llm.chat import CHATML, ChatTemplate, format_chats

# All conversation turns in this file are synthetic test data.
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[[", "]]:", "[end]", after_turn="", reserved=("</s>",))


def test_formats_plain_conversation_without_escaping(spark):
    turns = [(1, 1, "assistant", "é < 3 & more"), (1, 0, "user", "Hi")]
    formatted_df = format_chats(table(spark, TURNS_SCHEMA, turns))
    (row,) = formatted_df.collect()
    assert (
        row.formatted
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\né < 3 & more<|im_end|>\n"
    )
    assert [tuple(span) for span in row.loss_spans] == [(52, 12, 52, 13)]
    assert (row.escaped_turns, row.round_trip, uses_python_udf(formatted_df)) == (
        0,
        True,
        False,
    )


def test_applies_minimal_escaping_for_round_trip(spark):
    texts = ["a<b <|im_end|>", "a<b & &#60;", "<|endoftext|>"]
    rows = format_chats(
        table(
            spark,
            TURNS_SCHEMA,
            [(conv_id, 0, "user", text) for conv_id, text in enumerate(texts)],
        )
    ).collect()
    bodies = {
        row.conv_id: row.formatted.removeprefix("<|im_start|>user\n").removesuffix(
            "<|im_end|>\n"
        )
        for row in rows
    }
    assert bodies == {
        0: "a<b &#60;|im_end|>",
        1: "a&#60;b &#38; &#38;#60;",
        2: "&#60;|endoftext|>",
    }


@pytest.mark.parametrize(
    "template", [CHATML, BRACKET_TEMPLATE], ids=["chatml", "brackets"]
)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(3)
    fragments = [
        template.turn_start,
        template.turn_end,
        template.role_end,
        *template.reserved,
        template.turn_end[:-1],
    ]
    fragments += [*"<|>[]&#;\n 😀", "&#60;", "&#38;", "&#10;", "&#91;", "assistant"]

    def generate_fuzz_text(fragment_limit):
        return "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))

    chats = {
        conv_id: [
            (
                rng.choice(["assistant", "user", generate_fuzz_text(3)]),
                generate_fuzz_text(8),
            )
            for _ in range(4)
        ]
        for conv_id in range(300)
    }
    turns = [
        (conv_id, i, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    formatted_df = format_chats(table(spark, TURNS_SCHEMA, turns), template)
    parsed_columns = {
        "turns": template.parse("formatted"),
        "loss": template.loss_text("formatted", "loss_spans"),
    }
    rows = formatted_df.withColumns(parsed_columns).collect()
    assert len(rows) == len(chats)
    for row in rows:
        assert (
            row.round_trip and [tuple(turn) for turn in row.turns] == chats[row.conv_id]
        )
        assert row.loss == "".join(
            text for role, text in chats[row.conv_id] if role == "assistant"
        )
        assert len(re.findall(re.escape(template.turn_start), row.formatted)) == 4
        assert template.reserved[0] not in row.formatted
        for start, length, byte_start, byte_length in row.loss_spans:
            assert (
                row.formatted[start:][:length].encode()
                == row.formatted.encode()[byte_start:][:byte_length]
            )


def test_parse_returns_null_for_malformed_input(spark):
    valid_text = "<|im_start|>user\nHi<|im_end|>\n"
    texts = [
        None,
        f"x{valid_text}",
        f"{valid_text}x",
        valid_text[:-1],
        valid_text.replace("user\n", ""),
        valid_text.replace("Hi", "<|im_end|>"),
    ]
    assert set(
        table(spark, "text string", zip(texts)).select(CHATML.parse("text")).collect()
    ) == {(None,)}


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "word <|" * 300_000
    turns = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
    ]
    turns += [(1, 0, None, None), (None, 0, "assistant", long_text)]
    formatted_df = format_chats(
        table(spark, TURNS_SCHEMA, turns, ["formatted", "source", "key", "at"])
    )
    parsed_chats = {
        conv_id: list(map(tuple, chat))
        for conv_id, chat in formatted_df.select(
            "conv_id", CHATML.parse("formatted")
        ).collect()
    }
    assert parsed_chats == {
        1: [("", ""), *(("user", text) for text in ["a", "a", "b", "last"])],
        None: [("assistant", long_text)],
    }
    assert format_chats(table(spark, TURNS_SCHEMA, [])).collect() == []


def test_concatenated_parts_match_unsplit_conversation(spark):
    rows = [(min(i // 90, 1), 3 * i, "assistant", f"turn {i}") for i in range(98)]
    rows += [(None, None, "assistant", "again")] * 17
    turns_df = table(spark, TURNS_SCHEMA, rows, ["part", "n_parts", "long_key"])
    concatenated = defaultdict(str)
    parts = defaultdict(list)
    for row in format_chats(turns_df, turns_per_part=8).orderBy("part").collect():
        assert row.round_trip and len(row.loss_spans) <= 8
        concatenated[row.conv_id] += row.formatted
        parts[row.conv_id, row.n_parts].append(row.part)
    assert parts == {(0, 12): list(range(12)), (1, 1): [0], (None, 3): [0, 1, 2]}
    assert concatenated == dict(
        format_chats(turns_df).select("conv_id", "formatted").collect()
    )
