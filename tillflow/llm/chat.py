"""Chat formatting that proves itself: what is rendered is parsed again and compared with the source.

    conversation := (turn_start role role_end text turn_end)*

where neither role nor text holds a control string. A turn is first written as it is. If the parser does not
give it back unchanged, its control strings are escaped; if that is not enough, every character that the
grammar gives a meaning. So ordinary text stays untouched, and no text can forge a turn. An escape is a
numeric character reference, such as ``&#60;`` for ``<``. Everything here is built-in functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.expressions import as_column, let, once
from tillflow.llm.tables import with_row_index, null_to_empty, stored

TURNS_PER_PART = 1_000


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _escape_reserved(value: Column, strings: list[str]) -> Column:
    """Break each of ``strings`` by writing its first character as a reference."""
    for string in strings:
        value = F.replace(
            value, F.lit(string), F.lit(_to_char_reference(string[0]) + string[1:])
        )
    return value


def _make_turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class ChatTemplate:
    """The markers of a chat format, ChatML by default. ``reserved`` are further strings that no text may hold."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    after_turn: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not all(
            re.match("[^&#;0-9]", marker) for marker in (*self._controls, self.role_end)
        ):
            raise ValueError(
                "a marker must not be empty, nor start with a character that escapes are made of"
            )

    @property
    def _controls(self) -> list[str]:
        return [self.turn_start, self.turn_end, *self.reserved]

    @property
    def _special_characters(self) -> list[str]:
        return list(dict.fromkeys(["&", *(control[0] for control in self._controls)]))

    def unescape(self, value: Column) -> Column:
        for character in reversed([*self._special_characters, self.role_end[0]]):
            value = F.replace(
                value, F.lit(_to_char_reference(character)), F.lit(character)
            )
        return value

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.turn_start), turn["role"], F.lit(self.role_end))

    def render(self, turn: Column) -> Column:
        return F.concat(
            self.header(turn), turn["text"], F.lit(self.turn_end + self.after_turn)
        )

    def parse(self, formatted: Column | str) -> Column:
        """The ``role`` and ``text`` of each turn, unescaped; null if the text is not in the grammar."""
        closing = self.turn_end + self.after_turn

        def read_turn(body: Column) -> Column:
            cut = F.instr(body, self.role_end)
            role = F.left(body, cut - 1)
            text = F.substr(body, cut + len(self.role_end))
            forged = reduce(or_, (body.contains(control) for control in self._controls))
            return F.when(
                (cut > 0) & ~forged,
                _make_turn_struct(self.unescape(role), self.unescape(text)),
            )

        def read_piece(piece: Column) -> Column:
            return F.when(
                piece.endswith(closing),
                let(F.left(piece, F.length(piece) - len(closing)), read_turn),
            )

        def read_all(pieces: Column) -> Column:
            turns = F.transform(F.slice(pieces, 2, F.size(pieces)), read_piece)
            return let(
                turns,
                lambda read: F.when(
                    (pieces[0] == "") & F.forall(read, lambda t: t.isNotNull()), read
                ),
            )

        return let(F.split(formatted, re.escape(self.turn_start)), read_all)

    def settle(self, turn: Column) -> Column:
        """The turn with the least escaping under which it survives rendering and parsing."""

        def with_escapes(in_both: list[str], in_role: str) -> Column:
            return _make_turn_struct(
                _escape_reserved(turn["role"], [*in_both, in_role]),
                _escape_reserved(turn["text"], in_both),
            )

        def if_identical(attempt: Column) -> Column:
            return F.when(self.parse(self.render(attempt)) == F.array(turn), attempt)

        return F.coalesce(
            if_identical(turn),
            let(with_escapes(self._controls, self.role_end), if_identical),
            with_escapes(self._special_characters, self.role_end[0]),
        )

    def loss_text(self, formatted: Column | str, spans: Column | str) -> Column:
        """All the text under the loss mask, unescaped, with nothing in between."""

        def cut(data: Column, span: Column) -> Column:
            return self.unescape(
                F.substring(data, span["byte_start"] + 1, span["byte_length"]).cast(
                    "string"
                )
            )

        texts = let(
            as_column(formatted).cast("binary"),
            lambda data: F.transform(spans, lambda span: cut(data, span)),
        )
        return F.array_join(texts, "")


CHATML = ChatTemplate()


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's ``part`` of ``n_parts``. Only conversations with several parts are numbered, in ranges."""
    sizes = turns.groupBy(F.col("key").alias("long_key")).agg(
        F.ceil(F.count("*") / turns_per_part).alias("n_parts")
    )
    long = stored(sizes.filter(F.col("n_parts") > 1))
    whole = {"n_parts": F.lit(1).cast("bigint"), "part": F.lit(0).cast("bigint")}
    if long.isEmpty():
        return turns.withColumns(whole)
    is_long = F.col("key").eqNullSafe(F.col("long_key"))
    counted = with_row_index(
        turns.join(long, is_long).drop("long_key"),
        ["place", "source"],
        "part",
        within=["key"],
    )
    cut = counted.withColumn("part", F.expr(f"part div {turns_per_part:d}"))
    return turns.join(long, is_long, "left_anti").withColumns(whole).unionByName(cut)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    *,
    turns_per_part: int = TURNS_PER_PART,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Per ``part`` of a conversation: its key, ``formatted``, ``loss_spans``, ``escaped_turns`` and ``round_trip``.

    A loss span covers the text of one turn of a trained role, from 0, in code points and in UTF-8 bytes.
    ``round_trip`` tells that parsing the whole text gave back all its turns.

    A conversation of up to ``turns_per_part`` turns is one row. A longer one is spread over many tasks, as
    ``n_parts`` rows numbered from 0, each in the grammar, whose texts add up to the whole in that order.

    A null role or text is empty. Turns without a number come last, ties go by role and then text, and
    repeated rows are repeated turns. Null keys form one conversation. No turns give no rows.
    A turn is never cut, however long its text, and no other column of ``turns`` is read.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    source = turns.select(
        F.col(key).alias("key"),
        F.struct(
            F.isnull(order).alias("unnumbered"), F.col(order).alias("number")
        ).alias("place"),
        _make_turn_struct(null_to_empty(role), null_to_empty(text)).alias("source"),
    )
    source = _with_parts(source, turns_per_part)
    keys = ["key", "part", "n_parts"]

    # Only a turn that needed escaping is carried through the shuffle in both forms.
    settled = source.withColumn("escaped", once(template.settle(F.col("source"))))
    settled = settled.withColumn(
        "escaped", F.when(F.col("escaped") != F.col("source"), F.col("escaped"))
    )
    written = F.coalesce("escaped", "source")
    in_order = Window.partitionBy(*keys).orderBy("place", "source")
    span = []
    for unit, length in (("", F.length), ("byte_", F.octet_length)):
        before = F.sum(length(template.render(written))).over(
            in_order.rowsBetween(Window.unboundedPreceding, -1)
        )
        start = F.coalesce(before, F.lit(0)) + length(template.header(written))
        span += [
            start.cast("int").alias(f"{unit}start"),
            length(written["text"]).alias(f"{unit}length"),
        ]
    loss = F.when(F.col("source.role").isin(*template.trained_roles), F.struct(*span))
    placed = settled.select(
        *keys,
        F.row_number().over(in_order).alias("at"),
        "source",
        "escaped",
        loss.alias("loss"),
    )

    gathered = placed.groupBy(*keys).agg(
        F.sort_array(
            F.collect_list(F.struct("at", "source", written.alias("written"), "loss"))
        ).alias("turns"),
        F.count("escaped").alias("escaped_turns"),
    )
    rendered = F.array_join(
        F.transform("turns.written", lambda turn: template.render(turn)), ""
    )
    return gathered.withColumn("formatted", once(rendered)).select(
        F.col("key").alias(key),
        *keys[1:],
        "formatted",
        F.array_compact("turns.loss").alias("loss_spans"),
        "escaped_turns",
        template.parse("formatted")
        .eqNullSafe(F.col("turns.source"))
        .alias("round_trip"),
    )
