"""Test the physical plan properties that job performance depends on at scale."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    add_feed_file,
    change,
    make_df,
    get_physical_plan,
    record,
    setting,
    utc,
)
from tillflow import Shop
from tillflow.catalog import ITEMS, ORDERS, SELLERS
from tillflow.operators import changes, records, replica
from tillflow.plans import ingest, replication
from tillflow.queries import all_queries
from tillflow.session import CHECKPOINT_DIR, new_scratch_path
from tillflow.streaming import live_marts
from tillflow.streaming import replication as routing
from tillflow.streaming.runner import DRAIN


@pytest.fixture
def plan(spark, awkward):
    """Yield a function that returns a named query's physical plan with automatic broadcast joins disabled."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
            yield lambda name: get_physical_plan(
                all_queries()[name](spark, awkward.folder)
            )


def test_mart_scan_pushes_down_date_filters_and_prunes_columns(plan):
    physical_plan = plan("previous_month_city_revenue")
    assert "GreaterThanOrEqual(order_delivered_customer_date" in physical_plan
    assert "LessThan(order_delivered_customer_date" in physical_plan
    assert "order_status" not in physical_plan and "payment_type" not in physical_plan


@pytest.mark.parametrize(
    "name", ["previous_month_city_revenue", "points_pending_by_customer"]
)
def test_payments_are_semi_joined_to_recent_orders_before_aggregation(plan, name):
    physical_plan = plan(name)
    assert (
        physical_plan.rindex("partial_sum")
        < physical_plan.index("LeftSemi")
        < physical_plan.index("shop_payments")
    )


def get_file_scans(spark, df) -> set[str]:
    """Return all file scans in the DataFrame's executed plan, including those under cached relations."""
    with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        plan_lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return {line.split("FileScan")[1] for line in plan_lines if "FileScan" in line}


def test_merge_scans_only_keys_and_tables_in_batch(spark, awkward, lake):
    replication.load_replicas(
        lake, Shop(spark, awkward.folder).change_log, utc(2024, 7, 1)
    )
    batch_df = make_df(
        spark, "change_log", [change(SELLERS, "u", 1, {"seller_id": "it's"})]
    )
    with setting(
        spark, "spark.sql.maxMetadataStringLength", "2000"
    ), lake.transaction() as transaction:
        scans = get_file_scans(
            spark,
            replication.merge_changes(transaction, batch_df, utc(2024, 7, 2)).compared,
        )
    assert scans and all(
        "table_name=sellers" in scan and """EqualTo(id,{"seller_id": "it's"})""" in scan
        for scan in scans
    )


def test_ingest_scans_only_keys_and_tables_in_batch(spark, awkward, lake):
    ingest.append_records(lake, Shop(spark, awkward.folder).records)
    batch_df = records.judge(
        records.deduplicate_deliveries(
            make_df(spark, "stream_records", [record(0, "sellers", {"seller_id": "s"})])
        )
    )
    with setting(
        spark, "spark.sql.maxMetadataStringLength", "2000"
    ), lake.transaction() as transaction:
        scans = get_file_scans(
            spark, ingest.load_validated_records(transaction, batch_df)
        )
    assert scans and all(
        SELLERS.stored_name in scan and "EqualTo(seller_id,s)" in scan for scan in scans
    )


def test_routing_scans_only_offsets_and_logs_in_batch(spark, awkward, lake):
    routing.start_routing(
        Shop(spark, awkward.folder).change_stream(), lake, DRAIN
    ).awaitTermination()
    message = change(SELLERS, "u", 1, {"seller_id": "s"}) | {"topic_offset": 77}
    batch_df = make_df(spark, "change_log", [message]).withColumn(
        "log", F.lit(SELLERS.log_name)
    )
    with lake.transaction() as transaction:
        (scan,) = get_file_scans(
            spark, routing._filter_new_messages(transaction, batch_df)
        )
    assert SELLERS.log_name in scan and "GreaterThanOrEqual(topic_offset,77)" in scan


def test_redeliveries_are_deduplicated_without_shuffling_payloads(
    spark, lake, tmp_path
):
    old_message, new_message = (
        change(SELLERS, "c", 1, {"seller_id": seller_id}) for seller_id in "st"
    )
    add_feed_file(tmp_path, "change_log", [old_message])
    routing.start_routing(
        Shop(spark, tmp_path).change_stream(), lake, DRAIN, [SELLERS]
    ).awaitTermination()
    add_feed_file(tmp_path, "change_log", [new_message])
    batch_df = Shop(spark, tmp_path).change_log.withColumn(
        "log", F.lit(SELLERS.log_name)
    )
    with setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "200"
    ), lake.transaction() as transaction:
        new_df = routing._filter_new_messages(
            transaction, batch_df, keep=transaction.cache_now
        )
        (join,) = [
            line
            for line in get_physical_plan(new_df).splitlines()
            if "LeftAnti" in line
        ]
        assert "BroadcastHashJoin" in join and [
            row.record_key for row in new_df.collect()
        ] == [new_message["record_key"]]


def test_onboarding_summary_does_not_scan_logs(spark, lake, tmp_path):
    message = change(SELLERS, "c", 1, {"seller_id": "s"})
    add_feed_file(tmp_path, "change_log", [message, message | {"topic": "other"}])
    routing.start_mapped_replication(
        Shop(spark, tmp_path).change_stream(), lake, DRAIN, [SELLERS]
    ).awaitTermination()
    snapshot = lake.snapshot()
    log_files = {
        file
        for name in (SELLERS.log_name, routing.UNMAPPED)
        for file in snapshot.read(name).inputFiles()
    }
    assert log_files and log_files.isdisjoint(
        routing.onboarding_summary(snapshot, snapshot, [SELLERS]).inputFiles()
    )


def test_live_mart_builds_from_cached_first_batch_without_reparsing(
    spark, lake, tmp_path
):
    source_plans = {}

    def count_orders_by_product(dfs, _):
        for table, df in dfs.items():
            optimized_plan = df._jdf.queryExecution().optimizedPlan().toString()
            source_plans[table] = optimized_plan.partition("InMemoryRelation")
        return (
            dfs[ORDERS]
            .join(dfs[ITEMS], "order_id")
            .groupBy("product_id")
            .agg(F.count("*").alias("orders"))
        )

    row = {"order_id": "o", "order_item_id": 1, "product_id": "p"}
    add_feed_file(
        tmp_path,
        "change_log",
        [change(ORDERS, "c", 1, row), change(ITEMS, "c", 1, row)],
    )
    mart = live_marts.LiveAggregate(
        "sold", (ORDERS, ITEMS), ["product_id"], count_orders_by_product
    )
    live_marts.start_marts(
        Shop(spark, tmp_path).change_stream(), lake, [mart], DRAIN
    ).awaitTermination()
    assert [
        tuple(row) for row in lake.read("sold").select("product_id", "orders").collect()
    ] == [("p", 1)]
    assert all(
        cache_node and "from_json" not in above_cache
        for above_cache, cache_node, _ in source_plans.values()
    )


def test_continuity_check_parses_row_images_only_after_ordering_changes(plan):
    after_ordering, _, before_ordering = plan("check_change_continuity").rpartition(
        "Window"
    )
    assert (
        "transform_keys" in after_ordering and "transform_keys" not in before_ordering
    )


def test_top_products_are_limited_before_the_shuffle(plan):
    assert "row_number(), 5, Partial" in plan("top_products_per_category")


@pytest.mark.parametrize(
    "name",
    [
        "previous_month_category_sales",
        "seller_scorecard",
        "products_bought_together",
        "reconcile_source_and_replica",
    ],
)
def test_plan_has_no_cartesian_joins_forced_broadcasts_or_python_udfs(plan, name):
    physical_plan = plan(name)
    assert not any(
        operator in physical_plan for operator in ("Cartesian", "Broadcast", "Python")
    )


def test_merge_parses_messages_once_and_partially_aggregates_before_single_shuffle(
    spark, awkward
):
    physical_plan = get_physical_plan(
        replica.reduce_messages(
            changes.filter_table_topics(
                Shop(spark, awkward.folder).change_log, [ORDERS]
            )
        )
    )
    assert physical_plan.count("from_json") == physical_plan.count("Exchange") == 1
    assert "partial_max" in physical_plan and "EqualTo(topic" in physical_plan


def test_records_for_all_tables_are_validated_in_one_pass(spark, awkward):
    physical_plan = get_physical_plan(
        records.judge(Shop(spark, awkward.folder).records).filter("reason IS NULL")
    )
    assert (
        physical_plan.count("from_json") == physical_plan.count("FileScan") == 1
        and "Exchange" not in physical_plan
    )


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR, str(tmp_path))
    assert new_scratch_path(session, "trial").startswith(f"{tmp_path}/trial-")
