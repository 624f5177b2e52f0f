"""SentencePiece encoding and decoding for BPE vocabularies, in Arrow batches.

Each word starts as single characters. A priority queue holds the adjacent pairs that form a piece, ordered by
highest score and then leftmost position; each merge pushes the two new adjacent pairs. Texts are split into words
only at boundaries that no vocabulary piece can span, so each task encodes a distinct word once and validates
every batch of new words against the sentencepiece library. No shuffle is required.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillflow.llm.ngrams import iter_text_slices

_SPACE_MARK = "▁"
# Appending this protobuf field to a serialized model stops its normalizer from adding a leading space.
_WITHOUT_LEADING_SPACE = b"\x1a\x02\x18\x00"
_CACHED_CHARACTERS = 8 << 20

# Decoding uses lone surrogates as sentinels for non-text tokens, since no piece can contain one.
_CONTROL = "\ud800"
_UNKNOWN = "\ud801"
_FIRST_BYTE = 0xDC00
_BYTE_RUN = re.compile("[\udc00-\udcff]+")


def merge_word(word: str, costs: dict[str, float]) -> list[str]:
    """Apply BPE merges until none remain and return the resulting symbols. ``costs`` are negated piece scores."""
    size, get_cost = len(word), costs.get
    heap = [
        (cost, i, i + 1, i + 2)
        for i in range(size - 1)
        if (cost := get_cost(word[i : i + 2])) is not None
    ]
    heapify(heap)
    # ends[i] is the end of the symbol starting at i; starts[i] is the start of the symbol ending at i.
    ends = list(range(1, size + 1))
    starts = list(range(-1, size))
    while heap:
        _, left, middle, right = heappop(heap)
        if ends[left] != middle or ends[middle] != right:
            continue
        ends[left], ends[middle], starts[right] = right, 0, left
        if left and (cost := get_cost(word[starts[left] : right])) is not None:
            heappush(heap, (cost, starts[left], left, right))
        if right < size and (cost := get_cost(word[left : ends[right]])) is not None:
            heappush(heap, (cost, left, right, ends[right]))
    return [word[start:end] for start, end in enumerate(ends) if end]


def _get_offsets_and_data(values: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Return the offsets and data buffer of a newly created (unsliced) string or binary array."""
    _, offsets, data = values.buffers()
    return np.frombuffer(offsets, np.int32, len(values) + 1), data


class PieceCodec:
    """Per-task encoder and decoder for a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self._word_library = SentencePieceProcessor(
            model_proto=model + _WITHOUT_LEADING_SPACE
        )
        self._costs: dict[str, float] = {}
        self._packed_ids: dict[str | int, bytes] = {}
        self._surfaces = np.full(len(processor), _CONTROL, object)
        self._surfaces[processor.unk_id()] = _UNKNOWN
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            packed_id = array("i", [token_id]).tobytes()
            if processor.is_byte(token_id):
                byte = int(piece.strip("<>"), 16)
                self._surfaces[token_id], self._packed_ids[byte] = (
                    chr(_FIRST_BYTE + byte),
                    packed_id,
                )
            elif not (processor.is_control(token_id) or processor.is_unknown(token_id)):
                self._surfaces[token_id], self._packed_ids[piece] = piece, packed_id
                self._costs[piece] = -processor.get_score(token_id)
        self._words: dict[str, bytes] = {}
        self._cached_characters = 0

    def require_supported(self) -> None:
        if self.library.normalize("Ａ  b\t") != " Ａ  b\t".replace(" ", _SPACE_MARK):
            raise ValueError(
                "the model must add a leading space and otherwise leave the text as it is"
            )
        if any(byte not in self._packed_ids for byte in range(256)):
            raise ValueError("the model must have byte fallback")
        if any(re.search("[^ ] |\n", piece) for piece in self._costs):
            raise ValueError("the model's pieces must not span words or lines")

    def encode(self, texts: pa.Array, add_bos: bool, add_eos: bool) -> pa.ListArray:
        normalized = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        text_offsets, data = _get_offsets_and_data(
            pc.if_else(
                pc.equal(normalized, ""),
                "",
                pc.binary_join_element_wise("", normalized, " "),
            )
        )
        text_bytes = np.frombuffer(data, np.uint8, text_offsets[-1])
        is_space = text_bytes == ord(" ")
        is_newline = text_bytes == ord("\n")
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[1:-1] = (
            (is_space[1:] & ~is_space[:-1]) | is_newline[1:] | is_newline[:-1]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), data
        ).dictionary_encode()

        word_offsets, packed_ids = _get_offsets_and_data(
            self._encode_words(words.dictionary).take(words.indices)
        )
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)] // 4
        ids = np.frombuffer(packed_ids, np.int32, offsets[-1])
        if add_bos:
            ids = np.insert(ids, offsets[:-1], self.library.bos_id())
            offsets = offsets + np.arange(len(offsets))
        if add_eos:
            ids = np.insert(ids, offsets[1:], self.library.eos_id())
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets, ids)

    def _encode_words(self, distinct_words: pa.Array) -> pa.BinaryArray:
        """Return each word's packed token IDs. Raise if sentencepiece encodes an uncached word differently."""
        if self._cached_characters > _CACHED_CHARACTERS:
            self._words, self._cached_characters = {}, 0
        cache, packed_ids = self._words, self._packed_ids
        words = distinct_words.to_numpy(zero_copy_only=False)
        uncached_words = [word for word in words if word not in cache]
        for word, expected_ids in zip(
            uncached_words, self._word_library.encode(uncached_words, num_threads=1)
        ):
            symbols = merge_word(word, self._costs)
            cache[word] = b"".join(
                [packed_ids.get(symbol) or self._as_bytes(symbol) for symbol in symbols]
            )
            if cache[word] != array("i", expected_ids).tobytes():
                raise ValueError(
                    f"sentencepiece encodes {word[:80]!r} differently; is the model of the merge type?"
                )
        self._cached_characters += sum(map(len, uncached_words))
        return pa.array([cache[word] for word in words], pa.binary())

    def _as_bytes(self, character: str) -> bytes:
        return b"".join(self._packed_ids[byte] for byte in character.encode())

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self.library.unk_id()
        )
        end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        unknown_text = self.library.decode([self.library.unk_id()])
        texts = []
        for start, end in pairwise([0, *end_offsets.tolist()]):
            raw_text = (
                "".join(self._surfaces[ids[start:end]].tolist())
                .lstrip(_CONTROL)
                .removeprefix(" ")
            )
            texts.append(
                _BYTE_RUN.sub(_decode_byte_run, raw_text)
                .replace(_CONTROL, "")
                .replace(_UNKNOWN, unknown_text)
            )
        return pa.array(texts, pa.string())


def _decode_byte_run(run: re.Match) -> str:
    """Decode a run of byte pieces as UTF-8, emitting one replacement character per invalid byte."""
    text = bytes(ord(sentinel) - _FIRST_BYTE for sentinel in run[0]).decode(
        errors="surrogateescape"
    )
    return _BYTE_RUN.sub(lambda invalid: "�" * len(invalid[0]), text)


def _read_model(model_file: str | Path) -> bytes:
    model = Path(model_file).read_bytes()
    PieceCodec(model).require_supported()
    return model


def encode(
    text: Column | str,
    model_file: str | Path,
    *,
    add_bos: bool = False,
    add_eos: bool = False,
    verify: bool = False,
) -> Column:
    """Encode each text as token IDs, matching sentencepiece with sampling disabled.

    Null is treated as empty and produces only the requested BOS/EOS IDs. Strings such as ``</s>`` are ordinary text.
    Each row is encoded independently, without truncation. With ``verify``, full texts are validated against the
    library in addition to individual words, which is several times slower. Pairs with equal scores merge leftmost
    first. Duplicate rows get identical IDs, empty input returns no rows, and no other column is read.
    """
    model = _read_model(model_file)

    @F.arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model)
        for texts in iter_text_slices(batches):
            ids = codec.encode(texts, add_bos, add_eos)
            options = {"add_bos": add_bos, "add_eos": add_eos, "num_threads": 1}
            if verify and ids.to_pylist() != codec.library.encode(
                texts.to_pylist(), **options
            ):
                raise ValueError(
                    "sentencepiece encodes a text of this batch differently"
                )
            yield ids

    return encode_batches(text)


def decode(ids: Column | str, model_file: str | Path) -> Column:
    """Decode lists of token IDs. A null list is treated as empty; null or out-of-range IDs map to the unknown piece."""
    model = _read_model(model_file)

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(PieceCodec(model).decode, batches)

    return decode_batches(ids)


def round_trip(
    text: Column | str,
    model_file: str | Path,
    *,
    add_bos: bool = False,
    add_eos: bool = False,
) -> Column:
    """Encode and decode each batch in one pass, returning a struct of ``ids`` and the ``decoded`` text."""
    model = _read_model(model_file)

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model)
        for texts in iter_text_slices(batches):
            ids = codec.encode(texts, add_bos, add_eos)
            yield pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

    return round_trip_batches(text)
