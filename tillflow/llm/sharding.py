"""Weighted rendezvous hashing: every shard bids for every record key, and the highest bid takes it.

A bid depends only on the key, the shard's number and its weight. So adding a shard, or raising a weight,
moves records only into that shard, and removing one moves only its own. Everything here is built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import as_column, nested_lit, let
from tillflow.llm.tables import with_row_index, hash_to_uniform

Weights = Mapping[int, float]


def uniform_shard_weights(count: int) -> dict[int, float]:
    return dict.fromkeys(range(count), 1.0)


def _key_hash(key: Column | str, seed: int) -> Column:
    """Keys are hashed as text, so that widening a key's type moves nothing."""
    return F.xxhash64(F.lit(seed), as_column(key).cast("string"))


def shard_for_key(key: Column | str, weights: Weights, seed: int = 0) -> Column:
    """The number of the key's shard. Each shard gets a share of the keys in proportion to its weight."""
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    bidders = [
        {"number": number, "weight": weight} for number, weight in weights.items()
    ]
    shards = nested_lit(bidders, "array<struct<number: int, weight: double>>")

    def bid(hashed: Column, shard: Column) -> Column:
        height = shard["weight"] / -F.log(hash_to_uniform(hashed, shard["number"]))
        return F.struct(height.alias("height"), shard["number"].alias("number"))

    bids = let(
        _key_hash(key, seed),
        lambda hashed: F.transform(shards, lambda shard: bid(hashed, shard)),
    )
    return F.array_max(bids)["number"]


def assign_shards(
    rows: DataFrame, weights: Weights, *, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, gapless from 0, in an order shuffled by the key's hash.

    Rows with one key, null included, share a shard and take neighbouring slots. Columns that have these
    names already are replaced, and no rows give no rows. All columns are shuffled, so pass narrow rows.
    """
    sharded = rows.withColumn("shard", shard_for_key(key, weights, seed))
    return with_row_index(
        sharded, [_key_hash(key, seed), key], "slot", within=["shard"]
    )


def write_shards(
    rows: DataFrame,
    folder: str,
    weights: Weights,
    *,
    key: str = "doc_id",
    seed: int = 0,
) -> None:
    """Write whole rows to ``folder/shard=N``, which must be new. A shard's files by name hold its slots in order."""
    order = ["shard", _key_hash(key, seed), key]
    sharded = rows.withColumn("shard", shard_for_key(key, weights, seed))
    sharded.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy(
        "shard"
    ).parquet(str(folder))
