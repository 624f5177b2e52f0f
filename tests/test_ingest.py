from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.brute_force import records as brute_force
from tests.support import (
    add_feed_file,
    assert_same_rows,
    make_df,
    split_into_batches,
    record,
    collect_rows,
    setting,
    utc,
)
from tillflow import Shop
from tillflow.catalog import CUSTOMERS, SELLERS, STREAM_RECORDS_SCHEMA, TABLES
from tillflow.functions.raw_fields import cast_declared_fields
from tillflow.operators import strict_batches
from tillflow.operators.records import decode, judge
from tillflow.operators.skew import GROUP_ROWS_CONF_KEY
from tillflow.plans import ingest, loyalty
from tillflow.queries.dates import FIRST_STREAM_AWARD
from tillflow.streaming import records as streaming
from tillflow.streaming.runner import DRAIN, StreamConfig

AS_OF_TIME = utc(2024, 6, 1)
# With coalescing disabled, even a few batches span several range partitions.
COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"


def make_stream_records_df(spark, *records: dict):
    return make_df(spark, "stream_records", records)


def test_published_records_decode_to_source_rows(spark, awkward, tmp_path):
    shop = Shop(spark, awkward.folder)
    stream_path = str(tmp_path / "stream")
    for tables in (TABLES[:3], TABLES[3:]):
        ingest.publish(
            {table: shop.table(table) for table in tables}, stream_path, AS_OF_TIME
        )
    records_df = decode(spark.read.schema(STREAM_RECORDS_SCHEMA).parquet(stream_path))
    assert records_df.select("sequence_number").distinct().count() == records_df.count()
    for table in TABLES:
        table_df = records_df.filter(F.col("table_name") == table.name).select(
            *cast_declared_fields("fields", table.fields)
        )
        assert_same_rows(table_df, shop.table(table))


def test_validation_reports_first_error_and_column(spark):
    # Synthetic, deliberately corrupted records.
    cases = [
        (
            "Sellers",
            '{"SELLER_ID": "s", "seller_zip_code_prefix": 12345678.0, "other": {}}',
            None,
            None,
        ),
        ("sellers", '{"seller_id": "s", "Seller_Id": "named twice"}', None, None),
        ("coupons", "{", "unknown_table", None),
        ("sellers", '{"seller_id": "s"} x', "malformed", None),
        ("sellers", '{"seller_id":"s"}],"end":[null]} junk', "malformed", None),
        ("sellers", '{"seller_id":"s"},{}]', "malformed", None),
        ("sellers", '{"seller_id":"s"}]', "malformed", None),
        ("sellers", "{'seller_id': 's'}", "malformed", None),
        ("sellers", '{"seller_zip_code_prefix": "x"}', "missing_key", "seller_id"),
        (
            "sellers",
            '{"seller_id": "s", "seller_zip_code_prefix": 1e2}',
            "bad_type",
            "seller_zip_code_prefix",
        ),
        (
            "sellers",
            '{"seller_id": "s", "seller_state": 0.00001}',
            "too_long",
            "seller_state",
        ),
    ]
    records = [
        record(i, table, payload) for i, (table, payload, *_) in enumerate(cases)
    ]
    validated_df = judge(
        make_stream_records_df(
            spark, *records, {**records[0], "sequence_number": -1, "data": "no base64!"}
        )
    )
    expected = [
        (-1, "malformed", None),
        *((i, *case[2:]) for i, case in enumerate(cases)),
    ]
    assert_same_rows(
        validated_df.select("sequence_number", "reason", "column_name"), expected
    )


STREAMS = {
    "ingest_stream_to_tables": (streaming.start_ingest, ingest.stored_rows),
    "stream_throughput_windows": (streaming.start_throughput, streaming.throughput),
    "stream_orders_with_payments": (
        streaming.start_payment_matching,
        streaming.orders_with_payments,
    ),
    "stream_category_units": (streaming.start_category_units, streaming.category_units),
}


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unaffected_by_batching_late_redeliveries_and_restarts(
    spark, awkward, lake, tmp_path, name
):
    start_stream, read_output = STREAMS[name]
    lookups = (
        [Shop(spark, awkward.folder).products]
        if start_stream is streaming.start_category_units
        else []
    )
    rows = awkward.rows("stream_records")
    duplicate_mask = [i > 0 and row == rows[i - 1] for i, row in enumerate(rows)]
    early, late = split_into_batches(
        [row for row, is_duplicate in zip(rows, duplicate_mask) if not is_duplicate], 2
    )
    config = replace(DRAIN, batch_records=len(early))
    # The later records arrive in the older file, and all redeliveries arrive after a restart.
    for batches in (
        [late, early],
        [[row for row, is_duplicate in zip(rows, duplicate_mask) if is_duplicate]],
    ):
        for batch in batches:
            add_feed_file(tmp_path, "stream_records", batch)
        start_stream(
            Shop(spark, tmp_path).record_stream(), *lookups, lake, config
        ).awaitTermination()

    assert_same_rows(read_output(lake.snapshot()), getattr(brute_force, name)(awkward))
    if start_stream is streaming.start_ingest:
        assert_same_rows(
            lake.read(ingest.DEAD_LETTERS), brute_force.ingest_dead_letters(awkward)
        )
        totals_df = lake.read(ingest.LOAD_LOG).agg(
            F.count_distinct("batch_id"), F.sum("delivered"), F.sum("inserted")
        )
        assert collect_rows(totals_df) == [
            (3, len(rows), read_output(lake.snapshot()).count())
        ]


def test_replayed_micro_batch_is_committed_once(spark, lake, tmp_path):
    def run_stream():
        streaming.start_throughput(
            Shop(spark, tmp_path).record_stream(), lake, DRAIN
        ).awaitTermination()
        return lake.latest_version()

    add_feed_file(
        tmp_path, "stream_records", [record(1, "sellers", {"seller_id": "s"})]
    )
    version = run_stream()
    # Simulate a crash between the lake commit and Spark's checkpoint commit.
    for commit_file in (
        tmp_path / "lake" / "streams" / "throughput" / "commits"
    ).iterdir():
        commit_file.unlink()
    assert run_stream() == version


def test_failed_batch_is_retried_without_exposing_partial_writes(
    spark, lake, tmp_path, monkeypatch
):
    attempts = []

    def fail_five_times(transaction, *args):
        ingest.load_records(transaction, *args)
        attempts.append(transaction.version)
        if len(attempts) <= 5:
            raise OSError("the file system is away")

    def run_stream():
        config = StreamConfig(drain=True, retry_pause_seconds=0)
        streaming.start_ingest(
            Shop(spark, tmp_path).record_stream(), lake, config
        ).awaitTermination()

    monkeypatch.setattr(streaming, "load_records", fail_five_times)
    add_feed_file(
        tmp_path,
        "stream_records",
        [record(1, "sellers", {"seller_id": "s"}), record(2, "coupons", {})],
    )
    with pytest.raises(StreamingQueryException):
        run_stream()
    assert len(attempts) == 4
    assert (
        lake.read(SELLERS.stored_name).isEmpty()
        and lake.read(ingest.DEAD_LETTERS).isEmpty()
    )
    run_stream()
    assert (
        lake.read(SELLERS.stored_name).count()
        == lake.read(ingest.DEAD_LETTERS).count()
        == 1
    )


def test_reloading_records_is_idempotent(spark, awkward, lake):
    shop = Shop(spark, awkward.folder)
    for _ in range(2):
        ingest.append_records(lake, shop.records, start_from=shop)
    assert (
        ingest.last_load_counts(lake.snapshot()).agg(F.sum("inserted")).head()[0] == 0
    )
    assert_same_rows(
        ingest.stored_rows(lake.snapshot()), ingest.stored_rows(lake.snapshot(1))
    )
    assert_same_rows(
        lake.read(ingest.DEAD_LETTERS), brute_force.ingest_dead_letters(awkward)
    )


def test_strict_mode_with_small_batches(spark, awkward, lake, small_groups):
    with setting(spark, COALESCE_PARTITIONS_CONF, "false"):
        ingest.load_strict_batches(
            lake, Shop(spark, awkward.folder).records, batch_size=3
        )
    batches = list(brute_force.ingest_atomic_batches(awkward, batch_size=3))
    assert_same_rows(lake.read(ingest.STRICT_BATCHES), batches)
    inserted_count = sum(batch[5] for batch in batches)
    record_count = sum(batch[3] for batch in batches)
    assert ingest.stored_rows(lake.snapshot()).count() == inserted_count
    assert lake.read(ingest.DEAD_LETTERS).count() == record_count - inserted_count


def test_rolled_back_batch_releases_keys_in_conflict_chain(spark, lake):
    """Each batch shares a seller key with the next, so every other batch commits. Reloading is a no-op."""
    records = [
        record(
            2 * batch + i,
            "sellers",
            {"seller_id": str(batch + i)},
            AS_OF_TIME + timedelta(seconds=10 * batch),
        )
        for batch in range(16)
        for i in (0, 1)
    ]
    with setting(spark, GROUP_ROWS_CONF_KEY, "16"):
        for _ in range(2):
            ingest.load_strict_batches(lake, make_stream_records_df(spark, *records))
    states = [
        row.state
        for row in lake.read(ingest.STRICT_BATCHES).orderBy("window_start").collect()
    ]
    assert states == ["committed", "duplicate_key"] * 8
    assert_same_rows(
        lake.read(SELLERS.stored_name).select("seller_id"),
        [(str(i),) for i in range(16)],
    )


def test_dead_letter_replay_loads_repaired_rows_once_without_overwriting(spark, lake):
    records_df = make_stream_records_df(
        spark,
        record(1, "customers", {"customer_id": "a", "customer_state": "too long"}),
        record(
            2,
            "customers",
            {"customer_id": "a", "customer_state": "ok", "reward_points": None},
        ),
        record(
            3,
            "customers",
            {
                "customer_id": "b",
                "customer_state": "too long",
                "customer_zip_code_prefix": "x",
            },
        ),
        record(4, "customers", {"customer_state": "ok"}),
    )
    ingest.append_records(lake, records_df)
    for _ in range(2):
        ingest.replay_dead_letters(lake)
    expected = [("a", "", None, "", "ok", None, 2), ("b", "", None, "", "too l", 0, 3)]
    assert_same_rows(ingest.read_table(lake.snapshot(), CUSTOMERS), expected)
    outcomes_df = lake.read(ingest.REPLAY_LOG).select("sequence_number", "outcome")
    assert_same_rows(outcomes_df, [(1, "superseded"), (3, "loaded"), (4, "dead")])
    assert lake.read(ingest.DEAD_LETTERS).count() == 3


def test_restart_between_backlog_ranges_processes_records_exactly_once(
    spark, lake, tmp_path, monkeypatch
):
    def fail_in_second_batch(transaction, batch_df, tables, batch_id):
        if batch_id == 1:
            raise OSError("the file system is away")
        ingest.load_records(transaction, batch_df, tables, batch_id)

    def run_stream():
        config = StreamConfig(drain=True, retries=0, batch_records=1)
        streaming.start_ingest(
            Shop(spark, tmp_path).record_stream(), lake, config
        ).awaitTermination()

    for sequence_number, seller_id in ((9, "s"), (5, "t"), (1, "s")):
        add_feed_file(
            tmp_path,
            "stream_records",
            [record(sequence_number, "sellers", {"seller_id": seller_id})],
        )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(streaming, "load_records", fail_in_second_batch)
        run_stream()
    run_stream()
    assert_same_rows(
        lake.read(SELLERS.stored_name).select("seller_id", "sequence_number"),
        [("s", 1), ("t", 5)],
    )
    load_log_df = lake.read(ingest.LOAD_LOG).select("batch_id", "delivered", "inserted")
    assert_same_rows(load_log_df, [(0, 1, 1), (1, 1, 1), (2, 1, 0)])


def test_streaming_awards_are_independent_of_batch_boundaries(
    spark, awkward, lake, tmp_path
):
    with lake.transaction() as transaction:
        ingest.seed_tables(transaction, Shop(spark, awkward.folder))
    for batch in split_into_batches(
        sorted(awkward.rows("stream_records"), key=lambda row: row["sequence_number"]),
        3,
    ):
        add_feed_file(tmp_path, "stream_records", batch)
        stream_df = Shop(spark, tmp_path).record_stream()
        streaming.start_ingest(
            stream_df, lake, DRAIN, first_award=FIRST_STREAM_AWARD
        ).awaitTermination()
    assert_same_rows(
        lake.read(loyalty.STATEMENTS), brute_force.award_points_during_ingest(awkward)
    )
    assert dict(lake.read(CUSTOMERS.stored_name).dtypes)["reward_points"] == "int"


@pytest.mark.parametrize(
    ("partitions", "chains", "group_rows", "passes"),
    [(4, 1, None, 1), (32, 1, None, 1), (4, 20, "40", 2)],
)
def test_conflict_resolution_passes_do_not_grow_with_partition_count(
    spark, monkeypatch, partitions, chains, group_rows, passes
):
    """Batch n shares a key with batch n + chains, so chains interleave and every other batch in each is rejected."""
    resolve_ranges = strict_batches._settle_ranges
    calls = []
    monkeypatch.setattr(
        strict_batches,
        "_settle_ranges",
        lambda batches: calls.append(1) or resolve_ranges(batches),
    )
    keys = F.explode(F.array("id", F.col("id") + chains).cast("array<string>"))
    with setting(spark, "spark.sql.shuffle.partitions", str(partitions)), setting(
        spark, GROUP_ROWS_CONF_KEY, group_rows
    ):
        with setting(spark, COALESCE_PARTITIONS_CONF, "false"):
            conflicts_df = strict_batches.find_conflicting_batches(
                spark.range(200).select("id", keys).toDF("batch", "key")
            )
    assert_same_rows(
        conflicts_df, [(batch,) for batch in range(200) if batch // chains % 2]
    )
    assert len(calls) == passes
