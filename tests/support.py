"""Helpers for reading and writing test tables and comparing results."""

from __future__ import annotations

import base64
import json
import math
import os
import zlib
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillflow import catalog

SCHEMAS = {
    **{table.stored_name: table.schema for table in catalog.TABLES},
    "stream_records": catalog.STREAM_RECORDS_SCHEMA,
    "change_log": catalog.CHANGE_LOG_SCHEMA,
    "export_lines": catalog.EXPORT_LINES_SCHEMA,
}
# JSON string columns, which are parsed before comparison.
JSON_COLUMNS = ("payload", "cdc_source_info", "image")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def make_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    columns = [column.split() for column in schema.split(", ")]
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_df(
    spark: SparkSession, name_or_schema: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame using a shop table's schema or any flat DDL schema. Omitted columns are null."""
    return spark.createDataFrame(
        make_arrow_table(SCHEMAS.get(name_or_schema, name_or_schema), rows)
    )


def write_tables(data_dir: Path, tables: dict[str, Sequence[dict]]) -> Path:
    """Write every table to ``data_dir`` as Parquet and return the directory. Tables not in ``tables`` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return data_dir


def add_feed_file(data_dir: Path, feed: str, rows: Sequence[dict]) -> None:
    """Append rows to a feed in ``data_dir`` as one new Parquet file."""
    feed_dir = data_dir / f"{feed}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(feed_dir.iterdir()))
    pq.write_table(
        make_arrow_table(SCHEMAS[feed], rows), feed_dir / f"{file_index}.parquet"
    )
    # The streaming file source processes files in modification time order.
    os.utime(feed_dir / f"{file_index}.parquet", (1_700_000_000 + file_index,) * 2)


def split_into_batches(rows: Sequence[dict], num_batches: int) -> list[Sequence[dict]]:
    batch_size = math.ceil(len(rows) / num_batches)
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def record(
    sequence_number: int,
    table_name: str,
    payload: dict | str,
    arrived_at: datetime = utc(2024, 6, 1),
) -> dict:
    """Build a ``stream_records`` row with a base64-encoded payload."""
    text = payload if isinstance(payload, str) else json.dumps(payload)
    data = base64.b64encode(text.encode()).decode()
    return {
        "sequence_number": sequence_number,
        "partition_key": table_name,
        "arrived_at": arrived_at,
        "data": data,
    }


def change(table: catalog.Table, op: str, ts_ms: int, row: dict, pos: int = 0) -> dict:
    """Build a ``change_log`` row. Identical changes get the same offset, so they represent the same message."""
    envelope = {
        "after": None if op == "d" else row,
        "source": {"file": "log.1", "pos": pos},
        "op": op,
        "ts_ms": ts_ms,
    }
    key = json.dumps({name: row[name] for name in table.key})
    content = json.dumps(envelope)
    topic_metadata = {
        "topic": table.topic,
        "topic_partition": 0,
        "topic_offset": zlib.crc32((key + content).encode()),
    }
    return {
        "record_key": key,
        **topic_metadata,
        "arrived_at": utc(2024, 6, 1),
        "record_content": content,
    }


class Dataset:
    """Exposes the tables in a data directory as lists of dicts and as DuckDB views."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self.rows = cache(
            lambda name: pq.read_table(folder / f"{name}.parquet").to_pylist()
        )

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as conn:
            for name in SCHEMAS:
                conn.read_parquet(f"{self.folder}/{name}.parquet").create_view(name)
            return pa.table(conn.sql(statement))


@contextmanager
def setting(spark: SparkSession, name: str, value: str | None):
    """Temporarily override a Spark session config and restore it on exit. A value of None skips the override."""
    previous_value = spark.conf.get(name, None)
    if value is not None:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        (
            spark.conf.unset(name)
            if previous_value is None
            else spark.conf.set(name, previous_value)
        )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            [text and json.loads(text) for text in column.to_pylist()]
            if name in JSON_COLUMNS
            else column.to_pylist()
        )
        for name, column in zip(table.column_names, table.columns)
    ]
    return list(zip(*columns))


def _normalize_value(value):
    if isinstance(value, datetime):
        return (value.astimezone(UTC) if value.tzinfo else value).replace(tzinfo=None)
    return json.dumps(value, sort_keys=True) if isinstance(value, dict) else value


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-14)
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a small tolerance."""

    def normalize_and_sort(rows) -> list[tuple]:
        normalized = [
            tuple(map(_normalize_value, row))
            for row in (collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        ]
        return sorted(
            normalized,
            key=lambda row: [
                f"{v + 0.0:.9g}" if isinstance(v, float) else repr(v) for v in row
            ],
        )

    actual = normalize_and_sort(actual)
    expected = normalize_and_sort(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"only on one side: {(actual + expected)[-1]}, {actual[len(expected):][:3]}"


def get_physical_plan(df: DataFrame, run: bool = False) -> str:
    """Return the physical plan. If ``run`` is true, execute the query first to get the final adaptive (AQE) plan."""
    if run:
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
