"""Kafka sources for the change stream and record stream, mapped to the schemas the jobs expect.

Opening a stream requires Spark's ``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.catalog import TOPIC_PREFIX
from tillflow.functions.expressions import encode_base64

# Number of low bits in a sequence number that hold the partition. The high bits hold the offset.
_PARTITION_BITS = 16


def as_change_log(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the change log schema. Tombstones keep their null content."""
    return kafka_df.select(
        F.col("key").cast("string").alias("record_key"),
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("record_content"),
    )


def as_stream_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows (key: table name, value: JSON object) to the stream record schema."""
    return kafka_df.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "sequence_number"
        ),
        F.coalesce(F.col("key").cast("string"), F.lit("")).alias("partition_key"),
        F.col("timestamp").alias("arrived_at"),
        F.coalesce(encode_base64(F.col("value")), F.lit("")).alias("data"),
    )


def _subscribe(
    spark: SparkSession,
    bootstrap_servers: str,
    batch_size: int | None,
    **subscription: str,
) -> DataFrame:
    # minPartitions lets Spark split a high-volume Kafka partition across multiple tasks.
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    if batch_size:
        options["maxOffsetsPerTrigger"] = batch_size
    return (
        spark.readStream.format("kafka")
        .options(startingOffsets="earliest", **options, **subscription)
        .load()
    )


def change_stream(
    spark: SparkSession, bootstrap_servers: str, batch_size: int | None = None
) -> DataFrame:
    """Stream all CDC topics of the shop database, with at most ``batch_size`` messages per micro-batch."""
    return as_change_log(
        _subscribe(
            spark,
            bootstrap_servers,
            batch_size,
            subscribePattern=f"{re.escape(TOPIC_PREFIX)}.*",
        )
    )


def record_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    batch_size: int | None = None,
) -> DataFrame:
    """Read the shared record stream from ``topic``, with at most ``batch_size`` records per micro-batch."""
    return as_stream_records(
        _subscribe(spark, bootstrap_servers, batch_size, subscribe=topic)
    )
