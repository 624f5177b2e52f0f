from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, get_physical_plan, setting
from tillflow.sources.lake import (
    DELETED,
    COMPACTION_LAYER_THRESHOLD,
    ConcurrentCommitError,
    RoutedTables,
)


def make_upsert_df(spark, values: dict):
    """Build an upsert DataFrame. A null value marks its key for deletion."""
    df = make_df(
        spark, "k int, v string", [{"k": k, "v": v} for k, v in values.items()]
    )
    return df.withColumn(DELETED, F.col("v").isNull())


def test_commit_is_atomic_across_tables(spark, lake):
    with lake.transaction() as transaction:
        transaction.append("a", spark.range(2))
        transaction.append("b", spark.range(3))
        assert transaction.read("b").count() == 3
        assert lake.snapshot().names() == []
    assert [lake.read(name).count() for name in ("a", "b")] == [2, 3]


def test_failed_write_rolls_back_transaction(spark, lake):
    with pytest.raises(Exception, match="disk full"), lake.transaction() as transaction:
        transaction.append("a", spark.range(2))
        transaction.append(
            "b",
            spark.range(2).select(
                F.raise_error(F.lit("disk full")).cast("int").alias("id")
            ),
        )
    assert lake.snapshot().names() == []


def test_later_concurrent_commit_is_rejected(spark, lake):
    with pytest.raises(ConcurrentCommitError), lake.transaction() as slow_transaction:
        slow_transaction.append("a", spark.range(1))
        with lake.transaction() as fast_transaction:
            fast_transaction.append("a", spark.range(5))
    assert lake.read("a").count() == 5


@pytest.mark.parametrize(
    "first_rows", [12, 5_000], ids=["base_is_folded", "base_stays"]
)
def test_compaction_preserves_upsert_results_and_old_versions(spark, lake, first_rows):
    rng, expected_states = Random(3), [{}]
    for batch_id in range(2 * COMPACTION_LAYER_THRESHOLD + 1):
        keys = rng.sample(range(12), 4) if batch_id else range(first_rows)
        batch = {key: rng.choice([None, f"{key} of {batch_id}", ""]) for key in keys}
        with lake.transaction() as transaction:
            transaction.upsert("t", make_upsert_df(spark, batch), ["k"])
        expected_states.append(
            {
                key: value
                for key, value in (expected_states[-1] | batch).items()
                if value is not None
            }
        )
    for version in (2, COMPACTION_LAYER_THRESHOLD + 1, len(expected_states) - 1):
        assert_same_rows(
            lake.snapshot(version).read("t"), expected_states[version].items()
        )

    files = lake.read("t").inputFiles()
    assert len({file.rsplit("/", 1)[0] for file in files}) <= COMPACTION_LAYER_THRESHOLD
    assert lake.retired_folders() and not any(
        folder in file for folder in lake.retired_folders() for file in files
    )


def test_lookup_returns_only_current_rows(spark, lake):
    for batch in (
        {1: "a", 2: "a", 3: "a", 4: "a"},
        {1: "b", 2: None, 5: "a"},
        {5: "c", 6: "a"},
    ):
        with lake.transaction() as transaction:
            transaction.upsert("t", make_upsert_df(spark, batch), ["k"])
    keys_df = make_df(spark, "k int", [{"k": k} for k in (1, 2, 3, 5)])
    values_df = make_df(spark, "v string", [{"v": "a"}])
    assert_same_rows(
        lake.snapshot().read("t", matching=keys_df), [(1, "b"), (3, "a"), (5, "c")]
    )
    assert_same_rows(
        lake.snapshot().read("t", matching=values_df), [(3, "a"), (4, "a"), (6, "a")]
    )


def test_lookup_filters_large_layers_before_shuffle(spark, lake):
    for _ in range(2):
        with lake.transaction() as transaction:
            transaction.upsert(
                "t", spark.range(20_000).withColumn("v", F.rand(1)), ["id"]
            )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1000"):
        plan = get_physical_plan(lake.snapshot().read("t", matching=spark.range(3)))
    shuffle_inputs = [
        subplan.split("FileScan")[0]
        for subplan in plan.split("Exchange hashpartitioning")[1:]
    ]
    assert shuffle_inputs and all(
        "BroadcastHashJoin" in subplan for subplan in shuffle_inputs
    )


def test_routed_tables_have_independent_key_spaces(spark, lake):
    routed_tables = RoutedTables("side", {"left": "l", "right": "r"})
    for side, batch in (
        ("left", {1: "a", 2: "a"}),
        ("right", {1: "x"}),
        ("left", {1: "b"}),
        ("right", {2: "y"}),
    ):
        with lake.transaction() as transaction:
            transaction.upsert(
                routed_tables,
                make_upsert_df(spark, batch).withColumn("side", F.lit(side)),
                ["k"],
            )
    assert_same_rows(lake.read("r"), [(1, "x"), (2, "y")])
    assert_same_rows(
        lake.read(routed_tables),
        [(1, "b", "left"), (2, "a", "left"), (1, "x", "right"), (2, "y", "right")],
    )


def test_upsert_into_clone_does_not_modify_source(spark, lake, tmp_path):
    source_path = str(tmp_path / "source")
    make_upsert_df(spark, {1: "a", 2: "a"}).drop(DELETED).write.parquet(source_path)
    with lake.transaction() as transaction:
        transaction.clone("t", source_path, "k int, v string")
        transaction.upsert("t", make_upsert_df(spark, {1: None, 3: "b"}), ["k"])
    assert_same_rows(lake.read("t"), [(2, "a"), (3, "b")])
    assert_same_rows(spark.read.parquet(source_path), [(1, "a"), (2, "a")])
