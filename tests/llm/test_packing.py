import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import DOCS_SCHEMA, sort_rows, read_rows, table
from tillflow.llm import queries
from tillflow.llm.packing import best_fit, fill_sequences, pack_sequences, token_count

# Sequence length 8 has the lowest cost per token, followed by 16, then 4.
COSTS = {4: 6, 8: 8, 16: 20}


def brute_force_best_fit(lengths, costs):
    bins, assignments = [], []
    for length in lengths:
        candidate_bins = [
            (capacity - used, bin_index)
            for bin_index, (capacity, used) in enumerate(bins)
            if capacity - used >= length
        ]
        if not candidate_bins:
            bins.append(
                [
                    min(
                        (capacity for capacity in costs if capacity >= length),
                        key=lambda capacity: costs[capacity] / capacity,
                    ),
                    0,
                ]
            )
        bin_index = min(candidate_bins)[1] if candidate_bins else len(bins) - 1
        bins[bin_index][1] += length
        assignments.append(bin_index)
    return assignments, [
        min((capacity for capacity in costs if capacity >= used), key=costs.get)
        for _, used in bins
    ]


def assert_valid_sequences(rows, allowed_lengths):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append(row)
    sequences.pop(None, None)
    for pieces in sequences.values():
        used_tokens = 0
        for piece in sorted(pieces, key=lambda piece: piece.offset):
            assert piece.offset == used_tokens
            used_tokens += piece.n_tokens
        min_capacity = min(
            length for length in allowed_lengths if length >= used_tokens
        )
        assert {(piece.sequence_tokens, piece.capacity) for piece in pieces} == {
            (used_tokens, min_capacity)
        }


def test_best_fit_selects_lowest_cost_per_token_then_shrinks_capacity():
    sequence_ids, offsets, token_counts, capacities = best_fit([11, 6, 5, 3, 2], COSTS)
    assert (sequence_ids, offsets) == ([0, 1, 0, 2, 1], [0, 0, 11, 0, 6])
    assert (token_counts, capacities) == ([16, 8, 3], [16, 8, 4])


@given(st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_matches_brute_force(lengths):
    sequence_ids, _, _, capacities = best_fit(lengths, COSTS)
    assert (sequence_ids, capacities) == brute_force_best_fit(lengths, COSTS)


def test_packs_each_token_exactly_once_across_pools(spark):
    rng = random.Random(1)
    docs = [(doc_id, rng.randint(1, 40)) for doc_id in range(200)] + [(7, 3)] * 120
    docs += [(None, 5), (300, None), (301, 0), (302, -4), (303, 16), (304, 1_000)]
    docs_df = table(
        spark, "doc_id bigint, n int", docs, ["copies", "pool", "offset", "key"]
    )
    rows = pack_sequences(docs_df, "n", COSTS, pool_pieces=50).collect()
    assert_valid_sequences(rows, COSTS)
    packed_tokens = Counter(
        (row.doc_id, i)
        for row in rows
        for i in range(row.token_start, row.token_start + row.n_tokens)
    )
    assert packed_tokens == Counter(
        (doc_id, i) for doc_id, length in docs for i in range(length or 0)
    )
    assert {row.doc_id for row in rows if row.sequence_id is None} == {300, 301, 302}
    assert all(row.doc_tokens > 16 for row in rows if row.piece)
    repacked_df = pack_sequences(docs_df.repartition(5), "n", COSTS, pool_pieces=50)
    assert sort_rows(repacked_df.collect()) == sort_rows(rows)


def test_fill_sequences_concatenates_and_pads_tokens(spark):
    rows = [
        (1, 21, list(range(1, 22))),
        (None, 2, [50, 51]),
        (3, 0, []),
        (4, None, None),
    ]
    docs_df = table(
        spark,
        "doc_id bigint, n int, tokens array<int>",
        rows,
        ["ids", "owner", "piece"],
    )
    sequences_df = fill_sequences(
        pack_sequences(docs_df, "n", COSTS), docs_df, "tokens", pad_id=0
    ).orderBy("sequence_id")
    assert [row[1:] for row in sequences_df.collect()] == [
        (list(range(1, 17)), [0]),
        ([*range(17, 22), 50, 51, 0], [0, 5]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert queries.tokenize_and_pack(table(spark, DOCS_SCHEMA, [])).collect() == []


def test_token_count_handles_edge_cases(spark):
    texts = [None, "", "hello world", "<|endoftext|>", " " * 1_500_000 + "x"]
    count_column = token_count("text", queries.tokenizer_file(queries.PACKING_RANKS))
    counts = dict(
        table(spark, DOCS_SCHEMA, enumerate(texts))
        .select("doc_id", count_column)
        .collect()
    )
    assert counts == {0: 1, 1: 1, 2: 3, 3: 8, 4: 1_500_001}


def test_packs_entire_corpus_with_high_utilization(spark, corpus):
    rows = queries.packed_sequences(spark, corpus).collect()
    assert_valid_sequences(rows, (512, 1024, 2048, 4096, 8192))
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file("byte_bpe_50k.json")))
    tokens_per_doc = Counter()
    for row in rows:
        tokens_per_doc[row.doc_id] += row.n_tokens
    docs = read_rows(corpus, "documents")
    assert tokens_per_doc == {
        doc["doc_id"]: len(tokenizer.encode(doc["text"], add_special_tokens=False)) + 1
        for doc in docs
    }
    capacities = {row.sequence_id: row.capacity for row in rows}
    assert len(set(capacities.values())) > 2
    assert tokens_per_doc.total() > 0.99 * sum(capacities.values())
