"""PageRank over the product co-purchase graph, with edges weighted by the number of shared baskets.

Pairwise edges are quadratic in basket size, so they are never built for large baskets. Scores propagate
through an intermediate basket node instead, which is linear in basket size. This also returns each
product's own contribution to it, so a self-loop with a negative weight cancels that out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.baskets import (
    MAX_SMALL_BASKET_SIZE,
    basket_lines,
    count_neighbours,
    small_basket_pairs,
)
from tillflow.operators.skew import group_rows
from tillflow.session import materialize

DAMPING_FACTOR = 0.85


def _sharded_node(
    node_type: str, id_col: str, max_edges: Column, shard_size: int
) -> Column:
    """Build a struct of a node's ``name`` and the number of ``shards`` needed at ``shard_size`` edges per shard."""
    return F.struct(
        F.concat(F.lit(f"{node_type} "), id_col).alias("name"),
        F.ceil(max_edges / shard_size).alias("shards"),
    )


def _build_edges(
    df: DataFrame, source_col: str, target_col: str, weight: Column
) -> DataFrame:
    """Build one weighted edge per row, from the node in ``source_col`` to the node in ``target_col``."""
    shard = F.pmod(F.xxhash64(target_col), F.col(source_col)["shards"])
    edges = df.select(
        f"{source_col}.name",
        shard,
        f"{target_col}.name",
        f"{target_col}.shards",
        weight,
    )
    return edges.toDF("name", "shard", "target", "shards", "weight")


def _build_direct_edges(
    lines: DataFrame, large_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Build product-to-product edges: bidirectional edges for small-basket pairs and self-loops for large baskets."""
    pairs = small_basket_pairs(lines)
    self_loops = (
        large_lines.groupBy("product_id")
        .count()
        .select("product_id", "product_id", -F.col("count"))
    )
    edges = pairs.union(pairs.select("product_b", "product_a", "share")).union(
        self_loops
    )
    sources = products.select(
        F.col("product_id").alias("product_a"), "product", "per_link"
    )
    targets = products.select(
        F.col("product_id").alias("product_b"), F.col("product").alias("other")
    )
    triplets = edges.join(sources, "product_a").join(targets, "product_b")
    return _build_edges(
        triplets, "product", "other", F.col("share") * F.col("per_link")
    )


@contextmanager
def _partition_edges(edges: DataFrame, partitions: int) -> Iterator[DataFrame]:
    """Partition and sort the edges by source, and cache them for reuse across iterations."""
    cached = (
        materialize(edges)
        .repartition(partitions, "name", "shard")
        .sortWithinPartitions("name", "shard")
        .persist()
    )
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _propagate_values(
    values: DataFrame, edges: DataFrame, plus: float = 0.0
) -> DataFrame:
    """Propagate each node's value along its edges and sum the weighted contributions at each target."""
    per_shard = values.select(
        "name",
        "value",
        F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
    )
    contributions = edges.join(per_shard, ["name", "shard"]).groupBy(
        F.col("target").alias("name"), "shards"
    )
    return contributions.agg(
        (F.sum(F.col("value") * F.col("weight")) + plus).alias("value")
    )


def copurchase_rank(items: DataFrame, iterations: int = 20) -> DataFrame:
    """Return each co-purchased product's degree (``neighbours``), weighted degree (``strength``) and PageRank ``score``."""
    lines = basket_lines(items).filter(F.col("size") > 1)
    shard_size = group_rows(items.sparkSession)
    size = F.col("size")
    products = materialize(
        lines.groupBy("product_id").agg(
            F.sum(size - 1).alias("strength"),
            (DAMPING_FACTOR / F.sum(size - 1)).alias("per_link"),
            _sharded_node(
                "product",
                "product_id",
                F.sum(F.least(size, F.lit(MAX_SMALL_BASKET_SIZE))),
                shard_size,
            ).alias("product"),
        )
    )
    line_count, large_line_count = lines.agg(
        F.count("*"), F.count_if(size > MAX_SMALL_BASKET_SIZE)
    ).head()
    initial_score = 1 / max(products.count(), 1)
    num_partitions = max(math.ceil(line_count / shard_size), 1)
    large_lines = lines.filter(size > MAX_SMALL_BASKET_SIZE)
    members = large_lines.join(products, "product_id").withColumn(
        "basket", _sharded_node("order", "order_id", size, shard_size)
    )

    # With large baskets, each iteration reads the scores twice and doubles the query plan, so checkpoint more often.
    checkpoint_interval = 2 if large_line_count else 5
    scores = products.select("product.*", F.lit(initial_score).alias("value"))
    with ExitStack() as stack:
        edges_to_products, edges_to_baskets = (
            _build_direct_edges(lines, large_lines, products),
            None,
        )
        if large_line_count:
            edges_to_products = edges_to_products.union(
                _build_edges(members, "basket", "product", F.lit(1.0))
            )
            edges_to_baskets = _build_edges(
                members, "product", "basket", F.col("per_link")
            )
            edges_to_baskets = stack.enter_context(
                _partition_edges(edges_to_baskets, num_partitions)
            )
        edges_to_products = stack.enter_context(
            _partition_edges(edges_to_products, num_partitions)
        )
        for remaining in reversed(range(iterations)):
            node_values = (
                scores.union(_propagate_values(scores, edges_to_baskets))
                if large_line_count
                else scores
            )
            scores = _propagate_values(
                node_values,
                edges_to_products,
                plus=(1 - DAMPING_FACTOR) * initial_score,
            )
            if remaining % checkpoint_interval == 0:
                scores = materialize(scores)
    product_stats = products.join(count_neighbours(lines), "product_id").withColumn(
        "name", F.col("product.name")
    )
    return product_stats.join(scores, "name").select(
        "product_id", "neighbours", "strength", F.col("value").alias("score")
    )
