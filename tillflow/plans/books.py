"""Daily close job that maintains an append-only revenue journal.

The lake also stores the state of each order and payment as of the last close. This makes each close
incremental: it reads only the messages that arrived since then and looks up the affected orders.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.clock import timestamp_lit, utc_date
from tillflow.operators.bookkeeping import (
    JOURNAL_SCHEMA,
    closing_states,
    daily_states,
    revenue_journal,
)
from tillflow.operators.changes import ROW_ID_COLUMNS
from tillflow.operators.skew import skew_join
from tillflow.sources.lake import Lake, Transaction

REVENUE_JOURNAL = "revenue_journal"
CLOSING_STATES = "closing_states"
_LAST_CLOSE_MARK = "last_close"
_DAY = timedelta(days=1)


def close_books(lake: Lake, log_df: DataFrame, end_date: date | None = None) -> None:
    """Append daily closes to the journal through ``end_date``, or through the end of the log.

    Earlier closes are immutable. A late-arriving message for the last closed day is booked in the next close.
    """
    with lake.transaction() as transaction:
        transaction.create(REVENUE_JOURNAL, JOURNAL_SCHEMA)
        watermark = transaction.marks.get(_LAST_CLOSE_MARK)
        last_close = date.fromisoformat(watermark) if watermark else None
        if last_close:
            log_df = log_df.filter(F.col("arrived_at") >= timestamp_lit(last_close))
        if end_date:
            log_df = log_df.filter(F.col("arrived_at") < timestamp_lit(end_date + _DAY))
        latest_date = log_df.agg(utc_date(F.max("arrived_at"))).head()[0]
        if latest_date in (None, last_close):
            return
        entries_df, states_df = (
            _compute_incremental_closes(transaction, log_df, last_close)
            if last_close
            else _compute_initial_closes(transaction, log_df)
        )
        transaction.append(REVENUE_JOURNAL, entries_df, order="order_id")
        transaction.upsert(CLOSING_STATES, closing_states(states_df), ROW_ID_COLUMNS)
        transaction.marks[_LAST_CLOSE_MARK] = latest_date.isoformat()


def _compute_initial_closes(
    transaction: Transaction, log_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    states_df = transaction.stage(daily_states(log_df))
    return revenue_journal(states_df), states_df


def _compute_incremental_closes(
    transaction: Transaction, log_df: DataFrame, last_close: date
) -> tuple[DataFrame, DataFrame]:
    """Return the journal entries after ``last_close``, and the stored and new states for the IDs in ``log_df``."""

    def read_stored_states(keys_df: DataFrame) -> DataFrame:
        return transaction.stage(
            transaction.read(CLOSING_STATES, keys_df).withColumn(
                "since", F.lit(last_close)
            )
        )

    new_states_df = transaction.stage(
        daily_states(log_df, first_close=last_close + _DAY)
    )
    affected_df = new_states_df.unionByName(
        read_stored_states(new_states_df.select(*ROW_ID_COLUMNS).distinct())
    )
    order_ids_df = transaction.stage(affected_df.select("order_id").dropna().distinct())
    unchanged_df = read_stored_states(order_ids_df).join(
        new_states_df, ROW_ID_COLUMNS, "left_anti"
    )
    entries_df = revenue_journal(affected_df.unionByName(unchanged_df)).filter(
        F.col("close_date") > F.lit(last_close)
    )

    journal_counts_df = (
        transaction.read(REVENUE_JOURNAL, order_ids_df).groupBy("order_id").count()
    )
    is_correction = F.col("is_correction") | F.col("count").isNotNull()
    flagged_df = skew_join(
        entries_df, journal_counts_df, "order_id", "left"
    ).withColumn("is_correction", is_correction)
    return flagged_df.select(*entries_df.columns), affected_df
