from random import Random

import pytest
from pyspark.sql import functions as F

from tests.brute_force.values import group_by, total
from tests.support import assert_same_rows, make_df, get_physical_plan
from tillflow.operators import skew
from tillflow.operators.accounts import connected_components
from tillflow.operators.baskets import (
    basket_lines,
    find_copurchase_pairs,
    count_neighbours,
)
from tillflow.session import configure_session


def skewed_rows() -> list[dict]:
    rng = Random(1)
    keys = ["hot"] * 100 + [None] * 40 + [f"k{rng.randrange(40)}" for _ in range(160)]
    times = rng.sample(range(1_000), len(keys))
    return [
        {"k": key, "t": time, "v": rng.choice([None, None, -3, 1, 8])}
        for key, time in zip(keys, times)
    ]


@pytest.mark.parametrize(
    "side, descending", [("before", []), ("after", []), ("before", ["t"])]
)
def test_running_aggregates_over_slices_match_unsliced_groups(
    spark, small_groups, side, descending
):
    rows = skewed_rows()
    groups = skew.OrderedGroups(
        make_df(spark, "k string, t int, v int", rows),
        ["k"],
        ["t"],
        descending=descending,
    )
    agg_fns = {"sum": skew.running_sum, "least": skew.running_min, "near": skew.nearest}
    aggregates = {name: agg_fn("v") for name, agg_fn in agg_fns.items()} | {
        "count": skew.running_count()
    }
    result_df = getattr(groups, side)(groups.rows, **aggregates)

    expected = []
    for group in group_by(rows, lambda row: row["k"]).values():
        group.sort(
            key=lambda row: row["t"], reverse=(side == "after") != bool(descending)
        )
        for i, row in enumerate(group):
            frame = [other["v"] for other in group[:i] if other["v"] is not None]
            expected.append(
                (
                    row["t"],
                    total(frame),
                    min(frame, default=None),
                    frame[-1] if frame else None,
                    i,
                )
            )
    assert_same_rows(result_df.select("t", *aggregates), expected)
    assert (
        groups.rows.groupBy("k", "_slice").count().agg(F.max("count")).head()[0] <= 20
    )


def test_percentiles_are_exact(spark, small_groups):
    counts = spark.range(1, 101).select(
        F.lit("g").alias("g"), "id", F.lit(2).alias("n")
    )
    cumulative = skew.with_cumulative_counts(counts, ["g"], "id", "n")
    assert tuple(
        cumulative.agg(
            *(skew.exact_percentile("id", p) for p in (1, 50, 95, 100))
        ).head()
    ) == (1, 50, 95, 100)


def test_skew_join_lets_aqe_split_skewed_partition(spark):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    for name in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{name}", "20k")
    skewed_df = session.range(90_000).withColumn(
        "k", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    joined_df = skew.skew_join(skewed_df, skewed_df.groupBy("k").count(), "k").agg(
        F.sum(F.col("id") * F.col("count"))
    )
    assert "skew=true" in get_physical_plan(joined_df, run=True)


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2_000, leaf) for leaf in range(1_000, 1_200)),
        (5_000, 5_000),
    ]
    components_df = connected_components(
        make_df(spark, "a int, b int", [{"a": a, "b": b} for a, b in edges])
    )
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 1_000) for node in [*range(1_001, 1_200), 2_000]),
    ]
    assert_same_rows(components_df, expected)


def test_large_basket_avoids_pair_explosion(spark):
    """Enumerating all product pairs in this basket would produce more than a billion rows."""
    size = 50_000
    large = spark.range(size).select(
        F.lit("giant").alias("order_id"), F.col("id").cast("string").alias("product_id")
    )
    small = make_df(
        spark,
        "order_id string, product_id string",
        [{"order_id": "o", "product_id": p} for p in "12x"],
    )
    items = large.union(small)
    assert_same_rows(find_copurchase_pairs(items), [("1", "2", 2, 2, 2, 1.0, 1.0, 1.0)])
    counts = count_neighbours(basket_lines(items)).groupBy("neighbours").count()
    assert_same_rows(counts, [(size - 1, size - 2), (size, 2), (2, 1)])
