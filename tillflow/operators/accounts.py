"""Identity resolution: group accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.catalog import CUSTOMERS
from tillflow.operators.changes import filter_usable_messages, with_image_fields
from tillflow.operators.skew import skew_join
from tillflow.session import materialize


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least`` to each edge: the minimum of its ``node`` and all of that node's neighbours (``other``)."""
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("other"), F.col("node")).alias("least")
    )
    return skew_join(edges, min_neighbours, "node")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected, two-column edge list to its ``root``, the smallest node in its component.

    Root nodes are omitted. Alternates large-star and small-star steps (Kiveris et al., 2014), which converges
    in few iterations even for long chains and never collects a node's neighbours in one place.
    """
    endpoint_cols = edge_list.columns
    # Orient every edge from the larger node to the smaller one.
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("other")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("other")).distinct())
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("other", "node"))
        edges_to_larger = _with_min_neighbour(symmetric_edges).filter(
            F.col("other") > F.col("node")
        )
        large_star = edges_to_larger.select(
            F.col("other").alias("node"), F.col("least").alias("other")
        )
        small_star = _with_min_neighbour(large_star).select(
            F.explode(F.array("node", "other")).alias("node"), "least"
        )
        edges = materialize(
            small_star.filter(F.col("node") != F.col("least"))
            .toDF("node", "other")
            .distinct()
        )
    return edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has a total degree of one."""
    endpoints = edges.select("node", F.lit(True).alias("points")).union(
        edges.select("other", F.lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter(F.col("points") & (F.col("edges") > 1)).isEmpty()


def person_ids(customers: DataFrame, log: DataFrame) -> DataFrame:
    """Return the distinct (account ID, person ID) pairs from the table and the log's before and after images."""
    id_cols = ["customer_id", "customer_unique_id"]
    changes = with_image_fields(
        filter_usable_messages(log, [CUSTOMERS]), "before", "after"
    )
    images = changes.select(F.explode(F.array("before", "after")).alias("image"))
    pairs = customers.select(*id_cols).union(
        images.select(*(F.col("image")[name] for name in id_cols))
    )
    return pairs.filter(
        (F.col(id_cols[0]) != "") & (F.col(id_cols[1]) != "")
    ).distinct()


def account_groups(customers: DataFrame, log: DataFrame) -> DataFrame:
    """Assign each account to the group of accounts transitively linked to it by shared person IDs."""
    pairs = person_ids(customers, log)
    first_accounts = pairs.groupBy("customer_unique_id").agg(
        F.min("customer_id").alias("first_account")
    )
    edges = skew_join(pairs, first_accounts, "customer_unique_id").select(
        "customer_id", "first_account"
    )
    roots = connected_components(edges).withColumnRenamed("node", "customer_id")
    accounts = customers.join(roots, "customer_id", "left").withColumn(
        "root", F.coalesce("root", "customer_id")
    )
    groups = accounts.groupBy("root").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_accounts"),
        F.sum("reward_points").alias("group_points"),
    )
    return skew_join(accounts, groups, "root").select(
        "customer_id", *groups.columns[1:]
    )
