"""Variable-capacity best-fit bin packing of documents into training sequences of several allowed lengths.

Pieces are placed longest first, each into the open sequence with the tightest fit, regardless of that sequence's
length. If none has enough space, a new sequence is opened with the lowest cost per token among the lengths that fit.
Finally, every sequence is downsized to the cheapest length that holds its contents.

Only lengths are shuffled. They are hash-partitioned into pools of bounded size, which are packed in parallel.
"""

from __future__ import annotations

import base64
import math
import re
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.ngrams import iter_text_slices
from tillflow.llm.tables import stored

# Training cost per sequence, in tokens: fixed overhead + token count + quadratic attention cost.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32_768
    for length in (512, 1024, 2048, 4096, 8192)
}
POOL_PIECES = 10_000

# Pre-tokenization pattern for byte-level BPE vocabularies.
_BYTE_BPE_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MAX_RUN_CHARS = 65_536
_PLACEMENT_FIELDS = {
    "sequence_id": "bigint",
    "capacity": "bigint",
    "offset": "bigint",
    "sequence_tokens": "bigint",
}


def token_count(text: Column | str, ranks_file: str | Path) -> Column:
    """Count the tokens in the full text using a tiktoken rank file, plus one EOS token. Null is treated as empty.

    A run of more than 65,536 whitespace or non-whitespace characters would overflow the tokenizer's
    stack, so it is counted in chunks of that length.
    """
    ranks_data = Path(ranks_file).read_bytes()

    @F.arrow_udf("bigint")
    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_data.splitlines())
        }
        encoding = tiktoken.Encoding(
            "ranks", pat_str=_BYTE_BPE_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        long_run_pattern = re.compile(
            rf"(\S{{{_MAX_RUN_CHARS}}}|\s{{{_MAX_RUN_CHARS}}})"
        )

        def count_tokens(value: str) -> int:
            chunks = (
                long_run_pattern.split(value)
                if len(value) > _MAX_RUN_CHARS
                else [value]
            )
            return 1 + sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)

        for texts in iter_text_slices(batches):
            yield pa.array(map(count_tokens, texts.to_pylist()), pa.int64())

    return count_batch_tokens(text)


def best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int], list[int]]:
    """Pack ``lengths`` in order. Return each item's sequence ID and offset, and each sequence's size and capacity."""
    by_cost_per_token = sorted(costs, key=lambda size: (costs[size] / size, -size))
    by_cost = sorted(costs, key=lambda size: (costs[size], size))
    open_sequences: list[tuple[int, int]] = []
    sequence_ids, offsets, used_tokens = [], [], []
    for length in lengths:
        best_index = bisect_left(open_sequences, (length, 0))
        if best_index < len(open_sequences):
            free_space, sequence_id = open_sequences.pop(best_index)
        else:
            free_space = next(size for size in by_cost_per_token if size >= length)
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += length
        if free_space > length:
            insort(open_sequences, (free_space - length, sequence_id))
    return (
        sequence_ids,
        offsets,
        used_tokens,
        [next(size for size in by_cost if size >= used) for used in used_tokens],
    )


def _split_into_pieces(docs: DataFrame, max_length: int, pool_pieces: int) -> DataFrame:
    """Split each document copy into pieces of at most ``max_length``. Copies are exploded in two steps to limit skew."""
    last_copy = F.col("copies") - 1
    copy_batches = docs.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_copy, F.lit(pool_pieces)))
    )
    copies = copy_batches.hint("rebalance").withColumn(
        "copy",
        F.explode(
            F.sequence("first", F.least(F.col("first") + pool_pieces - 1, last_copy))
        ),
    )
    start_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("doc_tokens") - 1, F.lit(0)), F.lit(max_length)
    )
    pieces = copies.select(
        "key",
        "copy",
        "doc_tokens",
        F.posexplode(start_offsets).alias("piece", "token_start"),
    )
    return pieces.withColumn(
        "n_tokens",
        F.least(F.col("doc_tokens") - F.col("token_start"), F.lit(max_length)),
    )


def pack_sequences(
    docs: DataFrame,
    length: Column | str,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    *,
    pool_pieces: int = POOL_PIECES,
    key: str = "doc_id",
) -> DataFrame:
    """Assign documents to sequences, given their ``length`` in tokens and the cost of each allowed sequence length.

    Returns one row per piece: tokens ``token_start`` to ``token_start + n_tokens`` of the document's ``doc_tokens``
    are placed at ``offset`` in sequence ``sequence_id``, which uses ``sequence_tokens`` of its ``capacity``.
    Only documents exceeding the maximum sequence length are split into several pieces. Ties are broken by key.

    Duplicate rows are all packed and distinguished by ``copy``. Null keys are treated like any other key. A null
    or non-positive length produces one row with 0 tokens and no sequence. Empty input returns no rows.
    Only the key and length are read from ``docs``.
    """
    if not costs or min(costs) < 1:
        raise ValueError("sequence lengths must be positive")
    lengths = docs.select(
        F.col(key).alias("key"),
        F.greatest(length, F.lit(0)).cast("bigint").alias("doc_tokens"),
    )
    copy_counts = lengths.groupBy("key", "doc_tokens").agg(F.count("*").alias("copies"))
    pieces = stored(_split_into_pieces(copy_counts, max(costs), pool_pieces))
    n_pools = max(1, math.ceil(pieces.count() / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("key", "doc_tokens", "copy", "piece")
        ]
        pool = pool.sort_by([("n_tokens", "descending"), *tie_breakers])
        sequence_ids, offsets, used_tokens, capacities = map(
            np.array, best_fit(pool["n_tokens"].to_pylist(), costs)
        )
        placement = (
            sequence_ids * n_pools + pool["pool"].to_numpy(),
            capacities[sequence_ids],
            offsets,
            used_tokens[sequence_ids],
        )
        return pa.table(
            [*pool.columns, *placement], [*pool.column_names, *_PLACEMENT_FIELDS]
        )

    has_tokens = F.col("n_tokens") > 0
    pooled_pieces = pieces.filter(has_tokens).withColumn(
        "pool", F.pmod(F.xxhash64(*pieces.columns), F.lit(n_pools))
    )
    null_placement = {
        name: F.lit(None).cast(data_type)
        for name, data_type in _PLACEMENT_FIELDS.items()
    }
    placements = pooled_pieces.groupBy("pool").applyInArrow(
        pack_pool, pooled_pieces.withColumns(null_placement).schema
    )
    return (
        placements.drop("pool")
        .unionByName(pieces.filter(~has_tokens).withColumns(null_placement))
        .withColumnRenamed("key", key)
    )


def fill_sequences(
    placements: DataFrame,
    docs: DataFrame,
    ids_col: str,
    pad_id: int,
    *,
    key: str = "doc_id",
) -> DataFrame:
    """Build the sequences planned by ``pack_sequences``, with padded token ``ids`` and piece offsets (``starts``).

    ``docs`` must have one row per key, with the token IDs that were counted. Documents are split before the join,
    so long documents are not replicated per piece, and no row or group exceeds the maximum sequence length.
    """
    max_length = placements.agg(F.max("capacity")).first()[0] or 1
    tokens = docs.filter(F.array_size(ids_col) > 0).select(
        F.struct(key).alias("owner"), F.col(ids_col).alias("ids")
    )
    slices = F.transform(
        F.sequence(F.lit(1), F.size("ids"), F.lit(max_length)),
        lambda start: F.slice("ids", start, max_length),
    )
    pieces = tokens.select("owner", F.posexplode(slices).alias("piece", "ids"))
    placed_pieces = placements.withColumn("owner", F.struct(key)).join(
        pieces, ["owner", "piece"]
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = placed_pieces.groupBy("sequence_id", "capacity", "sequence_tokens").agg(
        sorted_pieces
    )
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("capacity") - F.col("sequence_tokens")).cast("int")
    )
    padded_ids = F.concat(F.flatten("pieces.ids"), padding)
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.offset").alias("starts")
    )
