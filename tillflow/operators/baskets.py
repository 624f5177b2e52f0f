"""Market basket analysis. A *basket* is the set of products in one order and can be of any size.

Enumerating pairs is quadratic in basket size, so it is only done for small baskets. Large baskets
get exact results from lookups and aggregations whose cost scales with the smaller side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.skew import skew_join
from tillflow.session import materialize

# Pairs are enumerated for baskets up to this size, which also bounds the fan-out per item.
MAX_SMALL_BASKET_SIZE = 32
# Limits the number of matches per row in one task of a blocked join.
_BLOCK_SIZE = 1_024
PAIR_COLUMNS = ["product_a", "product_b"]


def basket_lines(items: DataFrame) -> DataFrame:
    """Return distinct (order, product) rows with the basket's ``size`` and the product's count of ``baskets``."""
    lines = items.select("order_id", "product_id").dropna().distinct()
    basket_sizes = lines.groupBy("order_id").agg(F.count("*").alias("size"))
    product_counts = lines.groupBy("product_id").agg(F.count("*").alias("baskets"))
    return materialize(
        skew_join(
            skew_join(lines, basket_sizes, "order_id"), product_counts, "product_id"
        )
    )


def small_basket_pairs(lines: DataFrame) -> DataFrame:
    """Enumerate product pairs in small baskets, with their co-occurrence count in those baskets as ``share``."""
    small_lines = lines.filter(F.col("size").between(2, MAX_SMALL_BASKET_SIZE))
    baskets = small_lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list("product_id")).alias("products")
    )
    exploded = baskets.select(
        "products", F.posexplode("products").alias("position", "product_a")
    )
    remaining_products = F.slice(
        "products", F.col("position") + 2, MAX_SMALL_BASKET_SIZE
    )
    pairs = exploded.select(
        "product_a", F.explode(remaining_products).alias("product_b")
    )
    return pairs.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("share"))


def _blocked_join(
    left: DataFrame, right: DataFrame, on: list[str], size_col: str, hash_col: str
) -> DataFrame:
    """Run a salted join, hashing ``right`` into blocks. Both sides need the right group's size in ``size_col``."""
    num_blocks = F.ceil(F.col(size_col) / _BLOCK_SIZE)
    left = left.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).drop(size_col)
    return left.join(
        right.withColumn("block", F.pmod(F.xxhash64(hash_col), num_blocks)).drop(
            size_col
        ),
        [*on, "block"],
    )


def _count_shared_large_baskets(pairs: DataFrame, large_lines: DataFrame) -> DataFrame:
    """Count the large baskets containing each pair as ``share``, dropping pairs that have none.

    For each pair, scan the baskets of the less frequent product and probe for the other product.
    """
    product_counts = large_lines.groupBy("product_id").count()
    pairs_with_counts = skew_join(
        pairs.select(*PAIR_COLUMNS),
        product_counts.toDF("product_a", "count_a"),
        "product_a",
    )
    pairs_with_counts = skew_join(
        pairs_with_counts, product_counts.toDF("product_b", "count_b"), "product_b"
    )
    a_is_rarer = F.col("count_a") <= F.col("count_b")
    probes = pairs_with_counts.select(
        *PAIR_COLUMNS,
        F.when(a_is_rarer, F.col("product_a"))
        .otherwise(F.col("product_b"))
        .alias("product_id"),
        F.when(a_is_rarer, F.col("product_b"))
        .otherwise(F.col("product_a"))
        .alias("other"),
    )
    members = large_lines.select("order_id", "product_id")
    matches = probes.join(members, "product_id").join(
        members.toDF("order_id", "other"), ["order_id", "other"]
    )
    return matches.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("share"))


def _large_basket_candidates(large_lines: DataFrame) -> DataFrame:
    """Return a superset of the pairs sharing two large baskets, using degree ordering (Chiba and Nishizeki, 1985).

    Each line is expanded in the cheaper direction. A product whose degree is at least the basket size
    is paired with that basket's products. Other products are keyed by pairs of their baskets, and those
    with the same basket pair become candidates. A single large basket produces no candidates.
    """
    degrees = (
        large_lines.groupBy("product_id")
        .agg(F.count("*").alias("degree"))
        .filter(F.col("degree") > 1)
    )
    lines = skew_join(large_lines, degrees, "product_id")
    is_frequent = F.col("degree") >= F.col("size")
    members = lines.select("order_id", "size", F.col("product_id").alias("other"))
    frequent_pairs = _blocked_join(
        lines.filter(is_frequent), members, ["order_id"], "size", "other"
    )

    rare_lines = lines.filter(~is_frequent).select("product_id", "degree", "order_id")
    basket_keys = ["order_id", "second"]
    overlaps = _blocked_join(
        rare_lines,
        rare_lines.withColumnRenamed("order_id", "second"),
        ["product_id"],
        "degree",
        "second",
    )
    overlaps = overlaps.filter(F.col("order_id") < F.col("second")).select(
        *basket_keys, "product_id"
    )
    overlaps = skew_join(
        overlaps,
        overlaps.groupBy(*basket_keys).count().filter(F.col("count") > 1),
        basket_keys,
    )
    rare_pairs = _blocked_join(
        overlaps,
        overlaps.withColumnRenamed("product_id", "other"),
        basket_keys,
        "count",
        "other",
    )

    id_cols = ["product_id", "other"]
    pairs = (
        frequent_pairs.select(*id_cols)
        .union(rare_pairs.select(*id_cols))
        .filter(F.col("product_id") != F.col("other"))
    )
    return pairs.select(
        F.least(*id_cols).alias("product_a"), F.greatest(*id_cols).alias("product_b")
    )


def find_copurchase_pairs(items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with confidence and lift."""
    lines = basket_lines(items)
    frequent_lines = lines.filter(F.col("baskets") > 1)
    pair_counts = small_basket_pairs(frequent_lines)
    large_lines = frequent_lines.filter(F.col("size") > MAX_SMALL_BASKET_SIZE)
    if not large_lines.isEmpty():
        candidates = (
            pair_counts.select(*PAIR_COLUMNS)
            .union(_large_basket_candidates(large_lines))
            .distinct()
        )
        pair_counts = pair_counts.union(
            _count_shared_large_baskets(candidates, large_lines)
        )
    pairs = (
        pair_counts.groupBy(*PAIR_COLUMNS)
        .agg(F.sum("share").alias("orders_both"))
        .filter(F.col("orders_both") > 1)
    )

    product_counts = lines.groupBy("product_id").count()
    pairs = skew_join(pairs, product_counts.toDF("product_a", "orders_a"), "product_a")
    pairs = skew_join(pairs, product_counts.toDF("product_b", "orders_b"), "product_b")
    total_baskets = lines.agg(F.count_distinct("order_id")).scalar()
    orders_both, orders_a, orders_b = (
        F.col(name).cast("double") for name in ("orders_both", "orders_a", "orders_b")
    )
    return pairs.select(
        *PAIR_COLUMNS,
        "orders_both",
        "orders_a",
        "orders_b",
        (orders_both / orders_a).alias("confidence_a_to_b"),
        (orders_both / orders_b).alias("confidence_b_to_a"),
        (orders_both * total_baskets / (orders_a * orders_b)).alias("lift"),
    )


def _count_large_basket_neighbours(large_lines: DataFrame) -> DataFrame:
    """Count each product's distinct ``neighbours`` in large baskets.

    Products with the same set of large baskets have the same count, so it is computed for one representative.
    Its largest basket is counted by size alone; only the other baskets are scanned for additional products.
    """
    largest_basket = F.max(F.struct("size", "order_id")).alias("biggest")
    basket_set_hash = F.struct(
        *(
            F.bit_xor(F.xxhash64("order_id", F.lit(seed))).alias(f"h{seed}")
            for seed in (0, 1)
        )
    )
    products = large_lines.groupBy("product_id").agg(
        largest_basket, basket_set_hash.alias("basket_set")
    )
    representatives = products.groupBy("basket_set", "biggest").agg(
        F.min("product_id").alias("product_id"), F.count("*").alias("n")
    )
    lines = materialize(skew_join(large_lines, representatives, "product_id"))

    members = lines.select("order_id", "size", F.col("product_id").alias("other"), "n")
    other_basket_lines = lines.filter(F.col("order_id") != F.col("biggest.order_id"))
    probes = other_basket_lines.select("order_id", "size", "basket_set", "biggest")
    matches = _blocked_join(probes, members, ["order_id"], "size", "other")
    extra_counts = (
        matches.select(
            "basket_set", F.col("biggest.order_id").alias("order_id"), "other", "n"
        )
        .distinct()
        .join(members, ["order_id", "other"], "left_anti")
        .groupBy("basket_set")
        .agg(F.sum("n").alias("further"))
    )
    count = F.col("biggest.size") - 1 + F.coalesce("further", F.lit(0))
    return skew_join(products, extra_counts, "basket_set", "left").select(
        "product_id", count.alias("neighbours")
    )


def count_neighbours(lines: DataFrame) -> DataFrame:
    """Count the distinct products co-purchased with each product, omitting products that have none."""
    pairs = small_basket_pairs(lines)
    large_lines = lines.filter(F.col("size") > MAX_SMALL_BASKET_SIZE)
    has_large_baskets = not large_lines.isEmpty()
    if has_large_baskets:
        pairs = pairs.join(
            _count_shared_large_baskets(pairs, large_lines), PAIR_COLUMNS, "left_anti"
        )
    counts = pairs.select(
        F.explode(F.array(*PAIR_COLUMNS)).alias("product_id"),
        F.lit(1).alias("neighbours"),
    )
    if has_large_baskets:
        counts = counts.union(_count_large_basket_neighbours(large_lines))
    return counts.groupBy("product_id").agg(F.sum("neighbours").alias("neighbours"))
