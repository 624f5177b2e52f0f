"""Popularity-based product recommendations, weighted toward the categories a customer has bought from.

A product's score is the probability that it is the next purchase, assuming customers choose by
popularity either within their own categories or across the whole catalog. The top-scoring products are
always near the top of one of these rankings, which avoids a cross join of customers and products.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.clock import timestamp_lit
from tillflow.operators.reports import PURCHASED_AT_COLUMN
from tillflow.operators.skew import OrderedGroups, skew_join, running_count, running_sum
from tillflow.session import materialize
from tillflow.sources.lake import Lake

RECOMMENDATIONS = "recommendations"

# Assumed fraction of purchases that come from categories the customer has already bought from.
_LOYALTY_WEIGHT = 0.5
_GLOBAL_SCOPE = "shop"
_RANKS_PER_ROW = 10_000


def get_purchases_before(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Return distinct (customer, product, category) purchases before ``cutoff``, for known customers and products."""
    prior_orders = orders.filter(
        F.col(PURCHASED_AT_COLUMN) < timestamp_lit(cutoff)
    ).join(customers, "customer_id", "left_semi")
    order_items = prior_orders.join(items, "order_id").join(products, "product_id")
    return order_items.select(
        "customer_id", "product_id", "product_category_name"
    ).distinct()


def _rank_products(scoped_purchases: DataFrame) -> DataFrame:
    """Rank products by buyer count within each scope (``shelf``), returning their rank (``place``) and ``share``."""
    buyer_counts = scoped_purchases.groupBy("shelf", "product_id").agg(
        F.count("*").alias("buyers")
    )
    groups = OrderedGroups(
        buyer_counts, ["shelf"], ["buyers", "product_id"], descending=["buyers"]
    )
    ranked = groups.before(
        groups.rows, ahead=running_count(), more=running_sum("buyers")
    )
    ranked = groups.after(ranked, fewer=running_sum("buyers"))
    total_buyers = (
        F.col("buyers") + F.coalesce("more", F.lit(0)) + F.coalesce("fewer", F.lit(0))
    )
    rank = F.col("ahead") + 1
    return ranked.select(
        "shelf",
        "product_id",
        rank.alias("place"),
        (F.col("buyers") / total_buyers).alias("share"),
    )


def recommend(purchases: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` highest-scoring products that each customer in ``purchases`` has not yet bought."""
    purchases = materialize(purchases)
    # Each product is ranked in two scopes: globally and within its category, if it has one.
    scopes = F.array_compact(
        F.array(
            F.lit(_GLOBAL_SCOPE), F.concat(F.lit("category "), "product_category_name")
        )
    )
    scoped_purchases = purchases.select(
        "customer_id", "product_id", F.explode(scopes).alias("shelf")
    )
    rankings = _rank_products(scoped_purchases)

    scope_counts = scoped_purchases.groupBy("customer_id", "shelf").agg(
        F.count("*").alias("owned")
    )
    customer_totals = purchases.groupBy("customer_id").agg(
        F.count("*").alias("all_owned")
    )
    weight = _LOYALTY_WEIGHT * F.col("owned") / F.col("all_owned")
    # Over-fetch by the customer's purchase count so enough candidates remain after excluding purchased products.
    max_rank = F.col("owned") + top_k
    start_rank = F.col("first")
    candidate_ranks = (
        skew_join(scope_counts, customer_totals, "customer_id")
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW)))
        )
        .withColumn(
            "place",
            F.explode(
                F.sequence(
                    start_rank, F.least(max_rank, start_rank + _RANKS_PER_ROW - 1)
                )
            ),
        )
        .select("customer_id", "shelf", "place", weight.alias("weight"))
    )
    global_shares = rankings.filter(F.col("shelf") == _GLOBAL_SCOPE).select(
        "product_id", F.col("share").alias("shop_share")
    )
    candidates = skew_join(
        candidate_ranks, rankings.join(global_shares, "product_id"), ["shelf", "place"]
    )

    category_score = F.when(
        F.col("shelf") != _GLOBAL_SCOPE, F.col("weight") * F.col("share")
    ).otherwise(0.0)
    score = F.max(category_score + (1 - _LOYALTY_WEIGHT) * F.col("shop_share")).alias(
        "score"
    )
    join_keys = ["customer_id", "product_id"]
    unpurchased = (
        candidates.groupBy(*join_keys)
        .agg(score)
        .join(purchases, join_keys, "left_anti")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    top_products = unpurchased.withColumn(
        "list_rank", F.row_number().over(rank_window)
    ).filter(F.col("list_rank") <= top_k)
    return top_products.select("customer_id", "list_rank", "product_id", "score")


def store_recommendations(lake: Lake, purchases: DataFrame) -> None:
    """Overwrite the recommendations table in the lake."""
    with lake.transaction() as transaction:
        transaction.replace(RECOMMENDATIONS, recommend(purchases))
