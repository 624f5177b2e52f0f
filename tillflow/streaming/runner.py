"""Runs a streaming query so that each micro-batch is committed to the lake exactly once."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.skew import OrderedGroups, running_count
from tillflow.session import new_scratch_path, configure_session
from tillflow.sources.folders import HadoopFileSystem
from tillflow.sources.lake import Lake, Transaction

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamConfig:
    """Trigger, retry and batch size settings for a stream.

    The stream triggers every ``interval_seconds``; with ``drain`` it processes the available data and stops.
    A failed batch is retried up to ``retries`` times before the stream fails. Record stream batches
    hold at most ``batch_records`` records; other streams set their batch size through source options.
    """

    interval_seconds: float = 10
    drain: bool = False
    retries: int = 3
    retry_pause_seconds: float = 1
    batch_records: int = 500


# For processing a backlog, where throughput matters more than latency.
DRAIN = StreamConfig(drain=True, batch_records=10_000_000)


def _split_into_ranges(
    df: DataFrame, seq_column: str, size: int, resume_after: int | None
) -> Iterator[tuple[DataFrame, int | None]]:
    """Split the rows above ``resume_after`` into ranges of ``size`` distinct sequence numbers.

    Yields each range with its inclusive upper bound, or None for the final range. If there are multiple
    ranges, the rows are first written out sorted so that reading one range skips the others.
    """
    remaining = (
        df if resume_after is None else df.filter(F.col(seq_column) > resume_after)
    )
    if remaining.count() <= size:
        yield remaining, None
        return
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "backlog")
    try:
        remaining.repartitionByRange(seq_column).sortWithinPartitions(
            seq_column
        ).write.parquet(scratch_path)
        remaining = backlog = spark.read.schema(df.schema).parquet(scratch_path)
        seq_numbers = OrderedGroups(
            backlog.select(seq_column).distinct(), [], [seq_column]
        )
        ranked = seq_numbers.before(seq_numbers.rows, earlier=running_count())
        range_starts = (
            ranked.filter((F.col("earlier") % size == 0) & (F.col("earlier") > 0))
            .select(seq_column)
            .orderBy(seq_column)
        )
        for (next_start,) in range_starts.toLocalIterator():
            yield remaining.filter(F.col(seq_column) < next_start), next_start - 1
            remaining = backlog.filter(F.col(seq_column) >= next_start)
        yield remaining, None
    finally:
        HadoopFileSystem(spark, scratch_path).remove(scratch_path)


def start(
    name: str,
    stream: DataFrame,
    lake: Lake,
    process_batch: Callable[[Transaction, DataFrame, int], object],
    config: StreamConfig,
    on_failure: Callable[[Lake], None] | None = None,
    numbered_by: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch(transaction, batch, batch_no)`` for each batch, and commit it.

    A batch is the data from one trigger. With ``numbered_by``, it is split into ranges of that column,
    which are processed in order. Each commit records its progress, so data that Spark replays after a
    restart is skipped. Progress is tied to the checkpoint: if the checkpoint is lost, nothing is skipped.
    """
    progress_key = f"stream:{name}"

    def commit(batch: DataFrame, progress: dict) -> None:
        with lake.transaction() as transaction:
            if transaction.marks.get(progress_key) != progress:
                process_batch(transaction, batch, progress["batch_no"])
                transaction.marks[progress_key] = progress

    def commit_with_retries(batch: DataFrame, progress: dict) -> None:
        for attempt in range(config.retries + 1):
            try:
                return commit(batch, progress)
            except Exception:
                _log.exception(
                    "batch %d of %s failed at attempt %d",
                    progress["batch_no"],
                    name,
                    attempt + 1,
                )
                if on_failure:
                    on_failure(lake)
                if attempt == config.retries:
                    raise
                time.sleep(config.retry_pause_seconds * 2**attempt)

    def handle_micro_batch(df: DataFrame, batch_id: int) -> None:
        delivery_id = [
            configure_session(df.sparkSession).sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            ),
            batch_id,
        ]
        last_progress = lake.snapshot().marks.get(
            progress_key, {"delivery": None, "batch_no": -1}
        )
        is_replay = last_progress["delivery"] == delivery_id
        if is_replay and last_progress["done_up_to"] is None:
            return
        if not numbered_by:
            return commit_with_retries(
                df, {"delivery": delivery_id, "batch_no": batch_id, "done_up_to": None}
            )
        resume_after = last_progress["done_up_to"] if is_replay else None
        with closing(
            _split_into_ranges(df, numbered_by, config.batch_records, resume_after)
        ) as ranges:
            for batch_no, (batch, upper_bound) in enumerate(
                ranges, last_progress["batch_no"] + 1
            ):
                commit_with_retries(
                    batch,
                    {
                        "delivery": delivery_id,
                        "batch_no": batch_no,
                        "done_up_to": upper_bound,
                    },
                )

    interval = f"{int(config.interval_seconds * 1000)} milliseconds"
    writer = stream.writeStream.foreachBatch(handle_micro_batch)
    writer = (
        writer.trigger(availableNow=True)
        if config.drain
        else writer.trigger(processingTime=interval)
    )
    return writer.option("checkpointLocation", f"{lake.root}/streams/{name}").start()
