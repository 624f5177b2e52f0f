"""Build a web archive index with an external merge sort, ordering captures by URL key and timestamp.

Each task sorts its partition into a *run*. Runs are split at shared range boundaries, and each range's
segments are shuffled to one task, which merges them with a loser tree. Boundaries are full sort keys, so
a hot URL does not cause skew: even one with a third of all captures is simply spread across many ranges.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillflow.functions.expressions import let
from tillflow.llm.tables import (
    interim,
    with_row_index,
    null_to_empty,
    private_name,
    stored,
)
from tillflow.llm.urls import url_host, url_path
from tillflow.operators.skew import skew_join
from tillflow.session import scoped_settings

RANGE_ROWS = 500_000
_SAMPLES_PER_RANGE = 32
# Maps each CDXJ JSON field to its source column in ``warc.read_archives``.
CDXJ_FIELDS = {
    "url": "url",
    "type": "record_type",
    "digest": "payload_digest",
    "filename": "archive",
    "offset": "offset",
    "length": "length",
}

Item = TypeVar("Item")


def url_key(url: Column | str) -> Column:
    """Return a SURT-style key that sorts URLs by site: ``https://www.Example.org/a?y&x#z`` becomes ``org,example)/a?x&y``."""

    def reverse_host(host: Column) -> Column:
        labels = F.split(F.regexp_replace(host, r":\d+$", ""), r"\.")
        return F.concat(
            F.array_join(F.reverse(labels), ","), F.regexp_extract(host, r":\d+$", 0)
        )

    host = let(
        F.regexp_replace(url_host(url), r"^(.*@)?(www\d*\.)?|:(80|443)$", ""),
        reverse_host,
    )
    query = F.array_join(
        F.sort_array(
            F.split(F.regexp_extract(null_to_empty(url), r"^[^?#]*\?([^#]*)", 1), "&")
        ),
        "&",
    )
    host_and_path = F.concat(
        host, F.lit(")"), F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/"))
    )
    surt_key = F.lower(F.concat_ws("?", host_and_path, F.when(query != "", query)))
    return F.when(null_to_empty(url).contains("://"), surt_key).otherwise(
        null_to_empty(url)
    )


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with a loser tree, using one comparison per level per item. Ties go to the earlier run."""
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None
        return (heads[a], a) < (heads[b], b)

    # Node n has children 2n and 2n + 1; the leaf for run r is at index num_runs + r.
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _sort_key(
    url_col: str, captured_at_col: str, tiebreak_cols: Sequence[str]
) -> Column:
    """Build a binary sort key from the URL key, the timestamp (nulls first) and hashes of the tiebreak columns."""
    unsigned_micros = F.unix_micros(captured_at_col).bitwiseXOR(F.lit(-(1 << 63)))
    timestamp_hex = null_to_empty(F.lpad(F.hex(unsigned_micros), 16, "0"))
    key = F.replace(url_key(url_col), F.lit("\0"), F.lit("\0z"))
    return F.concat_ws(
        "\0",
        key,
        timestamp_hex,
        *(F.md5(F.to_json(F.struct(column))) for column in tiebreak_cols),
    ).cast("binary")


def _sample_range_boundaries(entries: DataFrame, range_rows: int) -> list[bytes]:
    """Pick evenly spaced keys from a sample, one per range. They affect partitioning only, not the final order."""
    num_rows = entries.count()
    num_ranges = max(
        math.ceil(num_rows / range_rows),
        entries.sparkSession.sparkContext.defaultParallelism,
    )
    step = max(1, min(_SAMPLES_PER_RANGE, num_rows // num_ranges))
    sample = entries.select("key").sample(
        min(1.0, num_ranges * step / max(num_rows, 1)), seed=0
    )
    boundaries = with_row_index(sample, ["key"], "rank").where(
        F.col("rank") % step == step - 1
    )
    return sorted({bytes(row.key) for row in boundaries.collect()})


def _merge_range(segments: pa.Table, schema: pa.Schema) -> pa.Table:
    """Merge one range's sorted segments into rows of (range ID, rank within the range, capture)."""
    runs = segments["entries"].combine_chunks()
    indices = iter(range(len(runs.flatten())))
    keyed_runs = [
        list(zip(run.values.field("key").to_pylist(), indices)) for run in runs
    ]
    captures = (
        runs.flatten()
        .field("capture")
        .take([index for _, index in merge_runs(keyed_runs)])
    )
    columns = [
        pa.repeat(segments["range"][0], len(captures)),
        pa.array(range(len(captures))),
        captures,
    ]
    return pa.table(columns, schema.names).cast(schema)


def merge_index(
    captures: DataFrame,
    *,
    range_rows: int = RANGE_ROWS,
    url_col: str = "url",
    captured_at_col: str = "captured_at",
    tiebreak_cols: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Add ``url_key`` and ``position``, a contiguous zero-based index ordered by URL key and timestamp.

    Each task merges about ``range_rows`` captures. Null URLs get an empty key, and null timestamps sort first.
    Ties are broken deterministically by ``tiebreak_cols``, and duplicate rows are adjacent.
    Existing columns with the output names are overwritten. Empty input produces empty output.
    """
    keyed_captures = captures.withColumn("url_key", url_key(url_col)).drop("position")
    # Append a unique row ID so that even duplicate rows can be split across ranges.
    key = F.concat(
        _sort_key(url_col, captured_at_col, tiebreak_cols),
        F.monotonically_increasing_id().cast("string").cast("binary"),
    )
    with interim(
        keyed_captures.select(key.alias("key"), F.struct("*").alias("capture"))
    ) as entries:
        boundaries = _sample_range_boundaries(entries, range_rows)

        def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run in batches:
                keys = run["key"].to_pylist()
                range_ids = []
                offsets = [0]
                while offsets[-1] < len(keys):
                    range_ids.append(
                        range_id := bisect_left(boundaries, keys[offsets[-1]])
                    )
                    offsets.append(
                        bisect_right(keys, boundaries[range_id])
                        if range_id < len(boundaries)
                        else len(keys)
                    )
                segments = pa.ListArray.from_arrays(offsets, run.to_struct_array())
                yield pa.record_batch(
                    {"range": pa.array(range_ids, pa.int64()), "entries": segments}
                )

        null_bigint = F.lit(None).cast("bigint")
        segment_schema = entries.select(
            null_bigint.alias("range"), F.array(F.struct("*")).alias("entries")
        ).schema
        merged_schema = entries.select(
            null_bigint.alias("range"), null_bigint.alias("rank"), "capture"
        ).schema
        segments = entries.sortWithinPartitions("key").mapInArrow(
            split_runs, segment_schema.toNullable()
        )
        arrow_schema = to_arrow_schema(merged_schema)
        merged = stored(
            segments.groupBy("range").applyInArrow(
                lambda group: _merge_range(group, arrow_schema), merged_schema
            )
        )

    range_sizes = merged.groupBy("range").count()
    range_starts = range_sizes.select(
        "range",
        (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("start"),
    )
    return merged.join(range_starts, "range").select(
        "capture.*", (F.col("start") + F.col("rank")).alias("position")
    )


def with_capture_history(index: DataFrame) -> DataFrame:
    """Add ``capture_no`` (one-based sequence number) and ``n_captures`` per URL key to the merged index."""
    history_col = private_name("history")
    history_agg = F.struct(
        F.min("position").alias("start"), F.count("*").alias("captures")
    ).alias(history_col)
    joined = skew_join(index, index.groupBy("url_key").agg(history_agg), "url_key")
    history = F.col(history_col)
    new_columns = {
        "capture_no": F.col("position") - history["start"] + 1,
        "n_captures": history["captures"],
    }
    return joined.withColumns(new_columns).drop(history_col)


def write_index(
    index: DataFrame,
    output_dir: str,
    fields: Mapping[str, str] = CDXJ_FIELDS,
    *,
    captured_at_col: str = "captured_at",
) -> None:
    """Write the merged index as CDXJ lines (URL key, UTC timestamp, JSON) to ``output_dir``, which must not exist.

    Read in filename order, the files form the full sorted index, so a URL's history can be found by binary
    search. Each line gives the location of its record. Empty keys and null timestamps are written as ``-``,
    and whitespace in keys as ``%20``. Empty input produces no lines.
    """
    key = F.nullif(F.regexp_replace("url_key", r"\s", "%20"), F.lit(""))
    timestamp = F.date_format(captured_at_col, "yyyyMMddHHmmss")
    json_block = F.to_json(
        F.struct(*(F.col(column).alias(name) for name, column in fields.items()))
    )
    line = F.concat_ws(
        " ", *(F.coalesce(part, F.lit("-")) for part in (key, timestamp)), json_block
    )
    with scoped_settings(index.sparkSession, {"spark.sql.session.timeZone": "UTC"}):
        index.select("position", line.alias("line")).orderBy("position").select(
            "line"
        ).write.text(str(output_dir))
