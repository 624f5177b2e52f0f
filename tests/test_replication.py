import json

import pytest
from pyspark.sql import functions as F

from tests.brute_force import changes as brute_force
from tests.support import (
    add_feed_file,
    assert_same_rows,
    change,
    make_df,
    split_into_batches,
    collect_rows,
    utc,
)
from tillflow import Shop
from tillflow.catalog import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    SELLERS,
    TABLES,
    mapped_tables,
)
from tillflow.operators import (
    changes,
    history,
    log_health,
    payloads,
    reconciliation,
    replica,
)
from tillflow.plans import ingest, models, replication, typed_replicas
from tillflow.queries import all_queries, sql_statements
from tillflow.queries.dates import EXPORTED_AT, RUN_CLOCK, RUN_DATE
from tillflow.streaming import live_marts, totals
from tillflow.streaming.replication import (
    onboarding_summary,
    start_mapped_replication,
    start_replication,
    start_routing,
    topic_summary,
)
from tillflow.streaming.runner import DRAIN, StreamConfig

AS_OF_TIME = utc(2024, 7, 10)


def seller(
    op: str,
    ts_ms: int,
    seller_id: str,
    city: str | None = None,
    pos: int = 0,
    **extra_fields,
) -> dict:
    return change(
        SELLERS,
        op,
        ts_ms,
        {"seller_id": seller_id, "seller_city": city, **extra_fields},
        pos,
    )


def make_change_log_df(spark, *messages: dict):
    return make_df(spark, "change_log", messages)


def run_stream_with_restart(spark, folder, rows, start_query) -> None:
    """Stream the rows in three micro-batches, restarting the query after the first."""
    first_batch, *remaining_batches = split_into_batches(rows, 3)
    for batches in ([first_batch], remaining_batches):
        for batch in batches:
            add_feed_file(folder, "change_log", batch)
        start_query(Shop(spark, folder).change_stream(max_files=1)).awaitTermination()


def test_merge_applies_only_newer_changes(spark, lake):
    stored = [
        seller("c", 5, name, "old", pos=900)
        for name in ("updated", "deleted", "late", "tie_won", "tie_lost")
    ]
    stored += [seller("d", 5, "stays_deleted"), seller("d", 5, "revived")]
    replication.load_replicas(lake, make_change_log_df(spark, *stored), utc(2024, 7, 9))
    batch_df = make_change_log_df(
        spark,
        seller("c", 1, "inserted", "new"),
        seller("u", 5, "updated", "new", pos=1000),
        seller("d", 6, "deleted"),
        seller("d", 6, "never_there"),
        seller("u", 4, "late", "new"),
        seller("u", 4, "stays_deleted", "new"),
        seller("c", 6, "revived", "new"),
        seller("c", 5, "tie_won", "z", pos=900),
        seller("c", 5, "tie_lost", "a", pos=900),
    )
    cities = {
        "inserted": "new",
        "updated": "new",
        "late": "old",
        "revived": "new",
        "tie_won": "z",
        "tie_lost": "old",
    }
    for run_time in (AS_OF_TIME, utc(2024, 7, 11)):
        replication.merge_batch(lake, batch_df, run_time)
        replication.register_view(lake.snapshot(), SELLERS)
        assert_same_rows(
            spark.sql("SELECT seller_id, seller_city FROM sellers_replica"),
            cities.items(),
        )

    runs_df = replication.recorded_runs(lake.snapshot(), SELLERS.task_name).select(
        "inserted", "updated", "deleted"
    )
    assert collect_rows(runs_df) == [(0, 0, 0), (2, 2, 1), (5, 0, 0)]
    assert replication.recorded_runs(lake.snapshot(), ORDERS.task_name).isEmpty()


def test_replica_reconstructs_record_content_without_duplicating_payload(
    spark, dataset, lake
):
    log_df = Shop(spark, dataset.folder).change_log
    replication.load_replicas(lake, log_df, AS_OF_TIME, [ORDERS])
    stored = lake.read(ORDERS.replica_name)
    latest = changes.get_latest_changes(
        changes.filter_usable_messages(log_df, [ORDERS])
    )
    assert_same_rows(
        stored.select("id", replica.reconstruct_record_content()),
        latest.select("id", "record_content"),
    )
    assert stored.filter(F.col("content_rest").contains(F.col("payload"))).isEmpty()


@pytest.mark.parametrize("order", ["az", "za"])
def test_tie_break_uses_payload_stripped_from_stored_content(spark, lake, order):
    for city in order:
        message = seller("c", 5, "s", city)
        minified = message | {
            "record_content": message["record_content"].replace(" ", "")
        }
        replication.merge_batch(
            lake, make_change_log_df(spark, minified), AS_OF_TIME, [SELLERS]
        )
    assert "seller_city" not in lake.read(SELLERS.replica_name).head().content_rest
    assert replication.register_view(lake.snapshot(), SELLERS).head().seller_city == "z"


def test_out_of_order_stream_matches_full_load(spark, awkward, lake, tmp_path):
    run_stream_with_restart(
        spark,
        tmp_path,
        awkward.rows("change_log"),
        lambda stream: start_replication(stream, lake, DRAIN),
    )
    replicas_df = replication.read_replicas(lake.snapshot()).drop("ts_ms_replica_sf")
    assert_same_rows(
        replicas_df, [row[:-1] for row in brute_force.replica_initial_load(awkward)]
    )
    assert_same_rows(
        lake.read(replication.QUARANTINE),
        brute_force.quarantine_unusable_changes(awkward),
    )


def test_routing_deduplicates_messages_across_batches(spark, awkward, lake, tmp_path):
    rows = awkward.rows("change_log")
    run_stream_with_restart(
        spark, tmp_path, rows, lambda stream: start_routing(stream, lake, DRAIN)
    )
    assert_same_rows(
        topic_summary(lake.snapshot()),
        collect_rows(awkward.sql(sql_statements()["route_change_topics"])),
    )
    assert_same_rows(
        lake.read("ORDERS_CDC"),
        {tuple(row.values()) for row in rows if row["topic"] == ORDERS.topic},
    )


LIVE_MARTS = {
    "live_city_revenue_from_log": (
        live_marts.start_city_revenue,
        [RUN_DATE],
        live_marts.city_revenue,
    ),
    "stream_points_awards": (
        live_marts.start_points,
        [RUN_CLOCK],
        live_marts.earned_points,
    ),
    "stream_overdue_orders": (
        live_marts.start_overdue_orders,
        [],
        live_marts.overdue_orders,
    ),
}


@pytest.mark.parametrize("name", LIVE_MARTS)
def test_live_mart_matches_full_rebuild(spark, awkward, lake, tmp_path, name):
    start_mart, args, read_mart = LIVE_MARTS[name]
    run_stream_with_restart(
        spark,
        tmp_path,
        awkward.rows("change_log"),
        lambda stream: start_mart(stream, lake, *args, DRAIN),
    )
    assert_same_rows(read_mart(lake.snapshot()), getattr(brute_force, name)(awkward))


def test_revenue_is_reattributed_when_customer_city_changes(spark, lake, tmp_path):
    order = {
        "order_id": "o",
        "customer_id": "c",
        "order_delivered_customer_date": "2024-06-15 00:00:00",
    }
    initial_changes = [
        change(ORDERS, "c", 1, order),
        change(
            PAYMENTS,
            "c",
            1,
            {"order_id": "o", "payment_sequential": 1, "payment_value": 12.5},
        ),
    ]
    for ts_ms, city in enumerate(["here", "there"]):
        city_update = change(
            CUSTOMERS, "u", ts_ms, {"customer_id": "c", "customer_city": city}
        )
        add_feed_file(
            tmp_path,
            "change_log",
            [city_update] if ts_ms else [*initial_changes, city_update],
        )
        live_marts.start_city_revenue(
            Shop(spark, tmp_path).change_stream(), lake, RUN_DATE, DRAIN
        ).awaitTermination()
        assert_same_rows(live_marts.city_revenue(lake.snapshot()), [(city, 12.5)])


def test_restart_with_later_run_time_awards_points_for_newly_matured_orders(
    spark, lake, tmp_path
):
    order = {
        "order_id": "o",
        "customer_id": "c",
        "order_delivered_customer_date": "2024-06-25 00:00:00",
    }
    payment = {"order_id": "o", "payment_sequential": 1, "payment_value": 30}
    add_feed_file(
        tmp_path,
        "change_log",
        [change(ORDERS, "c", 1, order), change(PAYMENTS, "c", 1, payment)],
    )
    for run_time, expected in (
        (RUN_CLOCK, []),
        (AS_OF_TIME, [("c", 1, 3)]),
        (utc(2024, 7, 11), [("c", 1, 3)]),
    ):
        live_marts.start_points(
            Shop(spark, tmp_path).change_stream(), lake, run_time, DRAIN
        ).awaitTermination()
        assert_same_rows(live_marts.earned_points(lake.snapshot()), expected)


def test_shared_replication_feeds_existing_and_newly_added_marts(
    spark, awkward, lake, tmp_path
):
    first_batch, *remaining_batches = split_into_batches(awkward.rows("change_log"), 3)
    replication.load_replicas(lake, make_change_log_df(spark, *first_batch), AS_OF_TIME)
    marts = live_marts.sales_marts()
    for batch in remaining_batches:
        add_feed_file(tmp_path, "change_log", batch)
        live_marts.start_marts(
            Shop(spark, tmp_path).change_stream(), lake, marts, DRAIN, TABLES
        ).awaitTermination()
        marts = [*marts, live_marts.points_mart(RUN_CLOCK), live_marts.open_orders()]

    snapshot = lake.snapshot()
    expected = list(brute_force.live_marts_on_shared_replicas(awkward))
    live_marts.sales_models(snapshot)
    assert_same_rows(
        spark.table(models.ORDERS_MODEL).select("order_id"),
        [(r[2],) for r in expected if r[1] == "orders"],
    )
    assert_same_rows(
        spark.table(models.CATEGORY_MODEL),
        [r[2:4] for r in expected if r[1] == "category_sales"],
    )
    assert_same_rows(
        spark.table(models.CITY_MODEL),
        [r[2::2] for r in expected if r[1] == "city_revenue"],
    )
    assert_same_rows(
        live_marts.earned_points(snapshot), brute_force.stream_points_awards(awkward)
    )
    assert_same_rows(
        live_marts.overdue_orders(snapshot), brute_force.stream_overdue_orders(awkward)
    )


def test_order_expires_from_live_marts_when_unrelated_change_advances_date(
    spark, lake, tmp_path
):
    def ingest_and_get_recent_orders(*messages: dict) -> list[tuple]:
        add_feed_file(tmp_path, "change_log", messages)
        stream = Shop(spark, tmp_path).change_stream()
        marts = live_marts.sales_marts()[:1]
        live_marts.start_marts(stream, lake, marts, DRAIN, [SELLERS]).awaitTermination()
        return sorted(
            collect_rows(lake.read(live_marts.RECENT_ORDERS).select("order_id"))
        )

    july_1_ms = int(utc(2024, 7, 1).timestamp()) * 1000
    day_ms = 86_400_000
    old, new = (
        {
            "order_id": f"o{day}",
            "order_delivered_customer_date": f"2024-06-0{day} 00:00:00",
        }
        for day in (1, 2)
    )
    assert ingest_and_get_recent_orders(change(ORDERS, "c", july_1_ms, old)) == [
        ("o1",)
    ]
    assert ingest_and_get_recent_orders(
        change(ORDERS, "c", july_1_ms + day_ms - 1, new)
    ) == [("o1",), ("o2",)]
    assert ingest_and_get_recent_orders(seller("c", july_1_ms + day_ms, "s")) == [
        ("o2",)
    ]


def test_live_marts_handle_nulls_duplicates_and_deletes_across_staggered_initial_loads(
    spark, lake, tmp_path
):
    def ingest_and_read_marts(*messages: dict) -> list[list[tuple]]:
        add_feed_file(tmp_path, "change_log", [*messages, *messages])
        stream = Shop(spark, tmp_path).change_stream()
        live_marts.start_marts(
            stream, lake, live_marts.sales_marts(RUN_DATE)[:2], DRAIN
        ).awaitTermination()
        recent = lake.read(live_marts.RECENT_ORDERS)
        sold = lake.read(live_marts.SOLD_PRODUCTS)
        return [
            sorted(collect_rows(df), key=repr)
            for df in (recent.select("order_id"), sold["product_id", "orders"])
        ]

    def order(
        op: str,
        ts_ms: int,
        order_id: str | None,
        delivered_at: str | None = "2024-06-15 00:00:00",
    ) -> dict:
        return change(
            ORDERS,
            op,
            ts_ms,
            {"order_id": order_id, "order_delivered_customer_date": delivered_at},
        )

    # Synthetic data, deliberately corrupted.
    orders = [
        order("c", 1, "o"),
        order("c", 2, "o") | {"record_key": "twin"},
        order("c", 1, None),
    ]
    orders += [
        order("c", 1, "open", None),
        order("c", 1, "misfit", "June"),
        order("c", 1, "gone"),
    ]
    orders += [order("d", 2, "gone"), order("c", 1, "empty") | {"record_content": None}]
    order_products = [("o", "p"), ("o", "p"), ("o", None), ("gone", "q"), (None, "q")]
    items = [
        change(
            ITEMS,
            "c",
            1,
            {"order_id": order_id, "order_item_id": item_id, "product_id": product_id},
        )
        for item_id, (order_id, product_id) in enumerate(order_products)
    ]
    expected_orders = [("o",), ("o",), (None,)]
    assert ingest_and_read_marts(*orders) == [expected_orders, []]
    assert ingest_and_read_marts(*items, order("u", 3, "o")) == [
        expected_orders,
        [("p", 1), (None, 1)],
    ]


def test_newly_mapped_topic_is_backfilled_from_unmapped_messages(spark, lake, tmp_path):
    initial_map = {"north.sellers": "sellers"}
    for i, topic_map in enumerate(
        [initial_map, initial_map | {"south.sellers": "partners"}]
    ):
        message, tables = seller("c", i, f"s{i}"), mapped_tables(topic_map)
        add_feed_file(
            tmp_path,
            "change_log",
            [
                message | {"topic": f"{region}.sellers"}
                for region in ("north", "south", "west")
            ],
        )
        start_mapped_replication(
            Shop(spark, tmp_path).change_stream(), lake, DRAIN, tables
        ).awaitTermination()
    replica_counts = (
        replication.read_replicas(lake.snapshot(), tables).groupBy("table_name").count()
    )
    assert_same_rows(replica_counts, [("sellers", 2), ("partners", 2)])
    assert_same_rows(
        lake.read("PARTNERS_CDC").select("topic"), [("south.sellers",)] * 2
    )
    assert_same_rows(
        lake.read("unmapped_messages").select("topic"), [("west.sellers",)] * 2
    )


def test_onboarding_counts_exclude_duplicates_and_include_unusable_messages(
    spark, lake, tmp_path
):
    def replicate(topic_map: dict[str, str], *messages: dict):
        add_feed_file(
            tmp_path,
            "change_log",
            [message | {"topic": topic} for topic in "abc" for message in messages],
        )
        tables = mapped_tables(topic_map)
        start_mapped_replication(
            Shop(spark, tmp_path).change_stream(), lake, DRAIN, tables
        ).awaitTermination()
        return lake.snapshot(), tables

    # Synthetic data, deliberately corrupted.
    first = seller("c", 1, "s")
    second = seller("c", 2, "t")
    null_key = seller("c", 3, "u") | {"record_key": None}
    null_content = seller("c", 4, "v") | {"record_content": None}
    replicate({"a": "kept", "c": "dropped"}, first, first, null_key, null_content)
    cutover_snapshot, _ = replicate({"a": "kept", "b": "added"})
    final_snapshot, tables = replicate(
        {"a": "kept", "b": "added"}, first, null_key, null_content, second, second
    )
    assert_same_rows(
        onboarding_summary(final_snapshot, cutover_snapshot, tables),
        [
            ("a", "KEPT_CDC", 4, 0, 0, 1, 2),
            ("b", "ADDED_CDC", 1, 3, 0, 1, 2),
            ("c", None, 0, 0, 4, None, None),
        ],
    )
    assert [
        final_snapshot.read(name).count()
        for name in ("KEPT_CDC", "ADDED_CDC", "unmapped_messages")
    ] == [4, 4, 4]
    assert_same_rows(
        topic_summary(final_snapshot, tables).select("topic", "rows_read"),
        [(topic, 9) for topic in "abc"],
    )


def test_replication_resumes_when_landed_message_counts_are_missing(
    spark, lake, tmp_path
):
    def replicate(*messages: dict):
        add_feed_file(tmp_path, "change_log", messages)
        start_mapped_replication(
            Shop(spark, tmp_path).change_stream(), lake, DRAIN, [SELLERS]
        ).awaitTermination()
        return lake.snapshot()

    before = replicate(seller("c", 1, "s"), seller("c", 1, "s"))
    with lake.transaction() as transaction:
        transaction.drop("topic_deliveries")
        totals.add(
            transaction,
            "topic_deliveries",
            before.read("topic_deliveries")["topic", "rows_read"],
            ["topic"],
        )
    after = replicate(seller("c", 1, "s"), seller("c", 2, "t"))
    assert_same_rows(
        onboarding_summary(after, before, [SELLERS]),
        [(SELLERS.topic, "SELLERS_CDC", 2, 0, 0, 1, 2)],
    )
    assert_same_rows(
        topic_summary(after, [SELLERS]).select("rows_read", "messages"), [(4, 2)]
    )


def test_continuity_check_handles_hot_key_ties_duplicates_and_nulls(
    spark, small_groups
):
    def make_change(
        seller_id: str,
        ts_ms: int,
        before: dict | None,
        after: dict | None,
        op: str = "u",
    ) -> dict:
        content = json.dumps(
            {"after": after, "before": before, "op": op, "ts_ms": ts_ms}
        )
        return seller(op, ts_ms, seller_id) | {
            "record_key": seller_id,
            "record_content": content,
        }

    # Synthetic data, deliberately corrupted. Five changes share each timestamp, so record content breaks the tie.
    cities = [{"seller_city": f"{i:02d}"} for i in range(41)]
    hot_changes = [
        make_change("hot", i // 5, cities[i], cities[i + 1])
        for i in reversed(range(40))
        if i != 20
    ]
    edge_cases = [
        make_change(
            "odd", 1, None, {"seller_zip_code_prefix": 7, "seller_city": None}, op="c"
        ),
        make_change(
            "odd",
            2,
            {"SELLER_ZIP_CODE_PREFIX": "7.0"},
            {"seller_zip_code_prefix": "misfit"},
        ),
        make_change("odd", 3, {}, None),
        make_change("odd", 4, cities[0], cities[1]),
        make_change("odd", 5, None, cities[2]),
        make_change("odd", 6, {"seller_state": ""}, {}),
        make_change("odd", 7, cities[3], {}, op="c"),
    ]
    unusable = [
        edge_cases[1] | {"record_key": None},
        edge_cases[1] | {"record_content": None},
        edge_cases[1] | {"record_content": ""},
    ]
    assert_same_rows(
        payloads.find_continuity_breaks(
            make_change_log_df(
                spark, *hot_changes, *hot_changes[::3], *edge_cases, *unusable
            )
        ),
        [
            ("sellers", "hot", 1, "missing_insert", None, 0, None),
            ("sellers", "hot", 21, "missing_update", "seller_city", 4, 3),
            ("sellers", "odd", 6, "missing_update", "seller_city,seller_state", 6, 5),
            ("sellers", "odd", 7, "missing_delete", None, 7, 6),
        ],
    )
    assert payloads.find_continuity_breaks(make_change_log_df(spark)).isEmpty()


def test_content_cannot_inject_envelope_terminator_or_parser_markers(spark):
    # Synthetic data, deliberately corrupted.
    delete_json = '{"op":"d","ts_ms":9}'
    injected = [
        delete_json + suffix
        for suffix in ('],"complete":true} junk', '],"other":[1', ',{"op":"d"}]}', "]}")
    ]
    messages = make_change_log_df(
        spark,
        *(seller("d", 9, "s") | {"record_content": content} for content in injected),
    )
    assert_same_rows(
        changes.with_envelope(messages).select(changes.unusable_reason()),
        [("malformed",)] * 4,
    )

    image = '{"a":7.00,"b":"#string#x","c":"#number#1.5","d":"{","seller_city":{"lat":1.50}}'
    message = make_change_log_df(
        spark,
        seller("c", 1, "s")
        | {"record_content": f'{{"op":"c","ts_ms":1,"after":{image}}}'},
    )
    assert changes.flatten(message).head().payload == image
    expected_fields = {
        "a": "7.00",
        "b": "#string#x",
        "c": "#number#1.5",
        "d": "{",
        "seller_city": '{"lat":1.50}',
    }
    assert changes.with_image_fields(message, "after").head().after == expected_fields


def test_failed_merge_is_recorded_and_retried(spark, lake, tmp_path):
    errors = [OSError("the file system is away")]

    def fail_once(*_):
        if errors:
            raise errors.pop()

    add_feed_file(tmp_path, "change_log", [seller("c", 1, "s")])
    config = StreamConfig(interval_seconds=0.1, retry_pause_seconds=0)
    query = start_replication(
        Shop(spark, tmp_path).change_stream(), lake, config, [SELLERS], then=fail_once
    )
    query.processAllAvailable()
    query.stop()
    runs_df = replication.recorded_runs(lake.snapshot()).select("state", "inserted")
    assert collect_rows(runs_df) == [("succeeded", 1), ("failed", None)]


def test_log_compaction_preserves_replicas_and_is_idempotent(spark, awkward, lake):
    log_df = Shop(spark, awkward.folder).change_log
    cutoff = utc(2024, 6, 1)
    replication.compact_log(lake, log_df, cutoff)
    compacted_df = lake.read(replication.COMPACTED_LOG)
    for as_of in (cutoff, AS_OF_TIME):
        assert_same_rows(
            history.replicas_as_of(compacted_df, as_of),
            history.replicas_as_of(log_df, as_of),
        )
    assert_same_rows(
        history.compact_changes(compacted_df, cutoff).select(*log_df.columns),
        compacted_df.select(*log_df.columns),
    )
    replication.load_replicas(lake, compacted_df, AS_OF_TIME)
    assert_same_rows(
        replication.read_replicas(lake.snapshot()),
        brute_force.replica_initial_load(awkward),
    )


def test_catch_up_is_idempotent(spark, awkward, lake):
    shop = Shop(spark, awkward.folder)
    for _ in range(2):
        with lake.transaction() as transaction:
            ingest.seed_tables(transaction, shop, [ORDERS])
            replication.catch_up_table(
                transaction, shop.change_log, ORDERS, EXPORTED_AT
            )
    orders_df = lake.read(ORDERS.stored_name).fillna({"origin": "kept"})
    assert_same_rows(orders_df, brute_force.upsert_orders_from_log(awkward))


def test_repair_messages_resolve_all_mismatches_and_preserve_later_changes(
    spark, awkward
):
    shop = Shop(spark, awkward.folder)
    exported_at = utc(2024, 7, 1, 1, 1)
    sources = {table: shop.table(table) for table in TABLES[:-1]}
    log_df = shop.change_log
    messages = (
        reconciliation.build_repair_messages(sources, log_df, exported_at)
        .toArrow()
        .to_pylist()
    )
    repaired_df = log_df.unionByName(make_change_log_df(spark, *messages))
    assert (
        len(messages)
        == reconciliation.reconcile(sources, log_df, exported_at).count()
        > 0
    )
    assert reconciliation.reconcile(sources, repaired_df, exported_at).isEmpty()

    is_post_export = F.col("ts_ms_cdc") >= exported_at.timestamp() * 1000
    assert_same_rows(
        *(
            history.replicas_as_of(df, AS_OF_TIME).filter(is_post_export)
            for df in (repaired_df, log_df)
        )
    )


def test_typed_replicas_add_columns_and_widen_types(spark, lake):
    def merge_and_read(*messages: dict):
        typed_replicas.merge_with_schema_evolution(
            lake, make_change_log_df(spark, *messages), AS_OF_TIME
        )
        return lake.read(typed_replicas.typed_table_name(SELLERS)).drop(
            "id", *SELLERS.columns[1:]
        )

    assert_same_rows(
        merge_and_read(seller("c", 1, "a"), seller("c", 1, "gone")), [("a",), ("gone",)]
    )
    evolved_df = merge_and_read(seller("c", 2, "b", TIER=2), seller("d", 2, "gone"))
    assert evolved_df.dtypes == [("seller_id", "string"), ("tier", "int")]
    assert_same_rows(evolved_df, [("a", None), ("b", 2)])
    assert_same_rows(
        merge_and_read(seller("c", 3, "c", tier="gold")),
        [("a", None), ("b", "2"), ("c", "gold")],
    )
    assert_same_rows(
        merge_and_read(seller("u", 4, "b", tier=3)),
        [("a", None), ("b", "3"), ("c", "gold")],
    )

    added_df = typed_replicas.describe_columns(lake.snapshot()).filter(
        "NOT is_declared"
    )
    assert_same_rows(added_df, [("sellers", "tier", "string", False, 2, 3, 2)])


def test_sample_dataset_repairs_leave_no_mismatches_or_offset_gaps(spark, open_dataset):
    shop = Shop(spark, open_dataset("sf0.01").folder)
    repairs_df = make_change_log_df(
        spark,
        *all_queries()["replica_repair_messages"](spark, shop.folder)
        .toArrow()
        .to_pylist(),
    )
    sources = {table: shop.table(table) for table in TABLES[:-1]}
    assert (
        not repairs_df.isEmpty() and log_health.find_offset_gaps(repairs_df).isEmpty()
    )
    assert reconciliation.reconcile(
        sources, shop.change_log.unionByName(repairs_df), EXPORTED_AT
    ).isEmpty()


def test_schema_evolution_adds_every_new_field_without_data_loss(spark, lake):
    special_names = {
        "gift-wrap": 1,
        "_rev": 2,
        "2fa": 3,
        "região": 4,
        "a.b`c": 5,
        "id": 6,
        "_deleted": 7,
        "": 8,
    }
    exact_values = {
        "big": 9007199254740993,
        "code": "00123",
        "rate": 0.1,
        "huge": 2**70 + 1,
    }
    extra_fields = {f"extra{i}": i for i in range(600)}
    second_batch = [
        change(ORDERS, "c", 2, {"order_id": "o", "coupon": "c", "unused": None}),
        seller("c", 2, "t"),
    ]
    for batch in (
        [seller("c", 1, "s", **special_names, **exact_values, **extra_fields)],
        second_batch,
    ):
        typed_replicas.merge_with_schema_evolution(
            lake, make_change_log_df(spark, *batch), AS_OF_TIME
        )
    row = (
        lake.read(typed_replicas.typed_table_name(SELLERS))
        .filter("seller_id = 's'")
        .head()
        .asDict()
    )
    renamed = {"id": "id_", "_deleted": "_deleted_", "": "_"}
    expected = {
        renamed.get(name, name): value
        for name, value in (special_names | exact_values | extra_fields).items()
    } | {"huge": str(2**70 + 1)}
    assert {name: row[name] for name in expected} == expected
    added_df = typed_replicas.describe_columns(lake.snapshot(), [ORDERS]).filter(
        "NOT is_declared"
    )
    assert_same_rows(
        added_df.select("column_name", "data_type", "filled_rows"),
        [("coupon", "string", 1), ("unused", "void", 0)],
    )


def test_column_first_seen_timestamps_match_full_log_schema_drift(spark, open_dataset):
    folder = open_dataset("sf0.01").folder
    added_df = all_queries()["evolve_replica_schema"](spark, folder).filter(
        "NOT is_declared"
    )
    drift_df = payloads.detect_schema_drift(Shop(spark, folder).change_log).filter(
        "NOT is_known"
    )
    assert not drift_df.isEmpty()
    assert_same_rows(
        added_df["table_name", "column_name", "first_seen_ms"],
        drift_df["table_name", "field_name", "first_seen_ms"],
    )
