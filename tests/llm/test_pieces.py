import random
from functools import cache
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    read_rows,
    table,
)
from tillflow.llm import pieces, queries


def model_file():
    return queries.tokenizer_file(queries.PIECE_MODEL)


@cache
def codec():
    return pieces.PieceCodec(model_file().read_bytes())


def test_merge_word_prefers_lowest_cost_then_leftmost_pair():
    assert pieces.merge_word("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert pieces.merge_word("aaa", {"aa": 1}) == ["aa", "a"]
    assert pieces.merge_word("abcd", {"bc": 1, "abc": 2, "cd": 3, "abcd": 9}) == [
        "abcd"
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.text(" ▁\n\r\tthe;<s>é😀"), min_size=1, max_size=5),
    st.booleans(),
    st.booleans(),
)
def test_encode_matches_sentencepiece(texts, add_bos, add_eos):
    ids = codec().encode(pa.array(texts), add_bos, add_eos)
    assert ids.to_pylist() == codec().library.encode(
        texts, add_bos=add_bos, add_eos=add_eos, num_threads=1
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.integers(0, 270)
        | st.integers(0, 31_999)
        | st.sampled_from([0, 1, 2, 28_705]),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(ids):
    assert codec().decode(pa.array([ids])).to_pylist() == [codec().library.decode(ids)]


def test_encode_raises_on_sentencepiece_mismatch(monkeypatch):
    monkeypatch.setattr(pieces, "merge_word", lambda word, costs: list(word))
    with pytest.raises(ValueError, match="differently"):
        pieces.PieceCodec(model_file().read_bytes()).encode(
            pa.array(["the"]), False, False
        )


def test_edge_case_texts_round_trip_in_spark(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "</s>",
        " " * 5_000,
        generate_text(random.Random(0), 400_000, vocabulary=50),
    ]
    docs_df = table(spark, DOCS_SCHEMA, enumerate(texts), ["ids", "decoded"])
    encoded_df = docs_df.withColumn(
        "ids", pieces.encode("text", model_file(), add_eos=True, verify=True)
    )
    arrow_table = (
        encoded_df.withColumn("decoded", pieces.decode("ids", model_file()))
        .toArrow()
        .sort_by("doc_id")
    )
    assert arrow_table["ids"].to_pylist() == codec().library.encode(
        [text or "" for text in texts], add_eos=True
    )
    assert arrow_table["decoded"].to_pylist() == [text or "" for text in texts]


def test_handles_null_ids_unknown_ids_and_empty_input(spark):
    ids_df = table(
        spark, "at int, ids array<int>", enumerate([None, [], [None], [99_999]])
    )
    assert dict(ids_df.select("at", pieces.decode("ids", model_file())).collect()) == {
        0: "",
        1: "",
        2: " ⁇ ",
        3: " ⁇ ",
    }
    assert (
        table(spark, DOCS_SCHEMA, [])
        .select(pieces.round_trip("text", model_file()))
        .collect()
        == []
    )


def test_corpus_round_trip_matches_sentencepiece(spark, corpus):
    expected = []
    for doc in read_rows(corpus, "documents"):
        ids = codec().library.encode(doc["text"], add_eos=True)
        texts = " ".join(map(str, ids)), codec().library.decode(ids)
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert sort_rows(queries.piece_round_trip(spark, corpus).collect()) == sort_rows(
        expected
    )
