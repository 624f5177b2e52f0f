from tests.support import assert_same_rows, make_df, utc
from tillflow.catalog import SELLERS
from tillflow.operators.changes import unusable_reason, with_envelope
from tillflow.operators.records import judge
from tillflow.sources import kafka


def make_kafka_source_df(spark, *messages: tuple):
    """Build a DataFrame that mimics Spark's Kafka source from (partition, offset, key, value) tuples."""
    common_fields = {"topic": SELLERS.topic, "timestamp": utc(2024, 6, 1)}
    rows = [
        dict(zip(["partition", "offset", "key", "value"], message)) | common_fields
        for message in messages
    ]
    schema = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
    df = make_df(spark, schema, rows)
    return df.withColumns({name: df[name].cast("binary") for name in ("key", "value")})


def test_converts_messages_to_change_log(spark):
    log_df = kafka.as_change_log(
        make_kafka_source_df(
            spark, (1, 7, "k", '{"op":"d","ts_ms":1}'), (1, 8, "k", None)
        )
    )
    assert log_df.dtypes == make_df(spark, "change_log", []).dtypes
    assert_same_rows(
        with_envelope(log_df).select("topic_offset", unusable_reason()),
        [(7, None), (8, "tombstone")],
    )


def test_converts_messages_to_records_with_unique_sequence_numbers(spark):
    long_payload = '{"seller_id":"' + "é" * 200 + '"}'
    kafka_df = make_kafka_source_df(
        spark,
        (0, 1, "sellers", long_payload),
        (1, 1, None, "{}"),
        (0, 2, "sellers", None),
    )
    validated_rows = (
        judge(kafka.as_stream_records(kafka_df)).orderBy("sequence_number").collect()
    )
    assert [row.reason for row in validated_rows] == [
        None,
        "unknown_table",
        "malformed",
    ]
    assert len({row.sequence_number for row in validated_rows}) == 3
