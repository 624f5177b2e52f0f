"""Jobs that convert, publish and load export files from the drop folder."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.catalog import TABLES, Table
from tillflow.functions.clock import timestamp_lit
from tillflow.functions.expressions import encode_base64, map_lookup
from tillflow.functions.raw_fields import (
    row_key,
    cast_declared_fields,
    build_key_from_fields,
)
from tillflow.operators import csv_exports
from tillflow.operators.json_arrays import read_array_files, read_line_folders
from tillflow.operators.records import RECORD_COLUMNS, deduplicate_deliveries, judge
from tillflow.operators.skew import skew_join, union_all, unseen
from tillflow.plans.ingest import (
    append_to_stream,
    load_validated_records,
    next_sequence_number,
)
from tillflow.session import materialize
from tillflow.sources.drops import read_drop_folder
from tillflow.sources.folders import HadoopFileSystem
from tillflow.sources.lake import Lake

BROKEN_LINES = "broken_lines"
UNREADABLE_FILES = "unreadable_files"
PUBLISHED_LINES = "published_lines"
LINE_TRACE = "line_trace"
REJECTED_LINES = "rejected_lines"

# Files are published table by table in this order, so parent tables precede their children.
PUBLISH_ORDER = (
    "customers",
    "sellers",
    "orders",
    "products",
    "items",
    "payments",
    "reviews",
    "product_categories",
)

_JSON_ROOT = "json_root"
# Line sequence numbers start far below those of any stream, so both can be loaded into the same lake.
_FIRST_SEQUENCE_NUMBER = -(2**62)
_LINE_KEY_COLUMNS = ["file_path", "line_no"]


def _move_to_output_paths(folders: HadoopFileSystem, root: str) -> None:
    """Rename each Spark partition directory under ``root`` to its decoded ``output_path`` value."""

    def move_partition(partition_dir: str) -> None:
        path = unquote(partition_dir.partition("=")[2])
        if ".." in path.split("/"):
            raise ValueError(f"the output path {path} would leave the output folder")
        folders.rename(f"{root}/{partition_dir}", f"{root}/{path}")

    with ThreadPoolExecutor(16) as pool:
        list(
            pool.map(
                move_partition,
                [
                    name
                    for name in folders.names(root)
                    if name.startswith("output_path=")
                ],
            )
        )


def _convert(lake: Lake, lines_df: DataFrame) -> DataFrame:
    parsed_df = materialize(csv_exports.parse_data_lines(lines_df))
    converted_df = csv_exports.with_numeric_flags(parsed_df)
    with lake.transaction() as transaction:
        transaction.replace(BROKEN_LINES, csv_exports.broken_lines(parsed_df))
        transaction.marks[_JSON_ROOT] = root = transaction.new_folder("json")
        # Range partitioning gives a small file one task and splits a large file across tasks, preserving part order.
        sort_columns = ["output_path", *_LINE_KEY_COLUMNS]
        records_df = csv_exports.to_json_records(
            converted_df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        )
        records_df.drop(*_LINE_KEY_COLUMNS).write.partitionBy("output_path").text(root)
        _move_to_output_paths(lake.folders, root)
    return converted_df


def convert_to_json(lake: Lake, lines_df: DataFrame) -> DataFrame:
    """Convert each CSV file to JSON Lines, quarantine malformed lines, and return the converted cells.

    Each file's records are written to ``json_root(lake)/<output_path>`` as one or more part files,
    depending on size. A rerun writes to a new root and switches to it once the write is complete.
    """
    return csv_exports.explode_cells(
        _convert(lake, csv_exports.filter_csv_files(lines_df))
    )


def json_root(lake: Lake) -> str:
    """Return the output folder of the latest conversion."""
    return lake.snapshot().marks[_JSON_ROOT]


def read_json_elements(
    lake: Lake,
    lines_df: DataFrame,
    tables: Sequence[Table] = TABLES,
    folders: bool = True,
) -> DataFrame:
    """Return the elements of the JSON datasets for ``tables``, each with its ``table_name``.

    A dataset is a file containing a single array or, if ``folders`` is true, a JSON Lines folder
    as written by the conversion. Unreadable datasets are recorded in the lake.
    """
    table_name = csv_exports.json_dataset_table_name("file_path", tables)
    read_results = [read_array_files(lines_df.filter(table_name.isNotNull()))]
    if folders:
        is_part_file = (
            table_name.isNull()
            & csv_exports.json_dataset_table_name(
                csv_exports.parent_folder("file_path"), tables
            ).isNotNull()
        )
        read_results.append(read_line_folders(lines_df.filter(is_part_file)))
    with lake.transaction() as transaction:
        transaction.replace(
            UNREADABLE_FILES, union_all(result.unreadable for result in read_results)
        )
    return union_all(result.elements for result in read_results).withColumn(
        "table_name", table_name
    )


def read_json_datasets(
    lake: Lake,
    lines_df: DataFrame,
    tables: Sequence[Table] = TABLES,
    folders: bool = True,
) -> dict[Table, DataFrame]:
    """Return the output of ``read_json_elements`` as one typed DataFrame per table."""
    elements_df = read_json_elements(lake, lines_df, tables, folders)

    def select_typed_rows(table: Table) -> DataFrame:
        table_df = elements_df.filter(F.col("table_name") == table.name)
        return table_df.select(
            "file_path", "element_no", *cast_declared_fields("fields", table.fields)
        )

    return {table: select_typed_rows(table) for table in tables}


def publish_elements(
    elements_df: DataFrame, stream_path: str, run_time: datetime
) -> None:
    """Append the output of ``read_json_elements`` to the stream, sequenced by table, file and position in the file.

    Each element's text is published verbatim, so on ingestion a missing field still gets its default
    and a record that doesn't match the schema is still dead-lettered.
    """
    table_rank = map_lookup(
        "table_name", {name: index for index, name in enumerate(PUBLISH_ORDER)}
    )
    offsets_df = csv_exports.with_file_offsets(
        elements_df.withColumn("rank", table_rank), ["rank", "file_path"], "element_no"
    )
    first_sequence_number = next_sequence_number(elements_df.sparkSession, stream_path)
    records_df = offsets_df.select(
        (first_sequence_number + F.col("start") + F.col("element_no")).alias(
            "sequence_number"
        ),
        F.col("table_name").alias("partition_key"),
        timestamp_lit(run_time).alias("arrived_at"),
        encode_base64(F.col("text")).alias("data"),
        row_key(build_key_from_fields(F.col("fields"))).alias("row_key"),
        "file_path",
        F.col("element_no").alias("record_no"),
    )
    append_to_stream(records_df.orderBy("sequence_number"), stream_path)


def convert_and_publish(
    lake: Lake,
    lines_df: DataFrame,
    stream_path: str,
    run_time: datetime,
    arrays: Sequence[Table],
) -> None:
    """Convert the table files and publish the output, along with the JSON array files for the tables in ``arrays``.

    Each converted record is published with its source file and line number, recovered by joining on its digest.
    """
    source_df = csv_exports.to_json_records(
        _convert(lake, csv_exports.filter_table_files(lines_df))
    )
    written_df = read_line_folders(
        read_drop_folder(lake.spark, json_root(lake))
    ).elements
    join_keys = ["output_path", "digest"]
    payloads_df = written_df.select(
        F.col("file_path").alias("output_path"),
        F.md5("text").alias("digest"),
        "text",
        "fields",
    )
    lineage_df = source_df.select(
        "output_path",
        F.md5("record").alias("digest"),
        "file_path",
        F.col("line_no").alias("element_no"),
    )
    converted_df = skew_join(
        csv_exports.filter_table_files(lineage_df),
        payloads_df.dropDuplicates(join_keys),
        join_keys,
    ).drop(*join_keys)
    elements_df = converted_df.unionByName(
        read_json_elements(lake, lines_df, arrays, folders=False)
    )
    publish_elements(materialize(elements_df), stream_path, run_time)


def load_exports(lake: Lake, lines_df: DataFrame, run_time: datetime) -> None:
    """Convert the table files, publish their rows and ingest them in a single transaction.

    Every data line gets a row in the line trace, and rejected lines are also stored with their reason.
    Lines already in the trace are skipped, so a rerun loads only new files.
    """
    with lake.transaction() as transaction:
        parsed_df = csv_exports.parse_data_lines(
            csv_exports.filter_table_files(lines_df)
        )
        last_sequence_number = _FIRST_SEQUENCE_NUMBER
        if transaction.has_rows(LINE_TRACE):
            parsed_df = unseen(
                parsed_df, transaction.read(LINE_TRACE), _LINE_KEY_COLUMNS
            )
            last_sequence_number = (
                transaction.read(PUBLISHED_LINES)
                .agg(F.max("sequence_number"))
                .head()[0]
                or last_sequence_number
            )
        parsed_df = transaction.cache(parsed_df)

        published_df = csv_exports.to_stream_records(
            parsed_df, last_sequence_number
        ).withColumn("arrived_at", timestamp_lit(run_time))
        transaction.append(
            PUBLISHED_LINES, published_df.select(*RECORD_COLUMNS, *_LINE_KEY_COLUMNS)
        )
        records_df = transaction.read(PUBLISHED_LINES).filter(
            F.col("sequence_number") > last_sequence_number
        )
        validated_df = transaction.cache(judge(deduplicate_deliveries(records_df)))
        loaded_df = load_validated_records(transaction, validated_df).select(
            "sequence_number", F.lit("loaded").alias("loaded")
        )

        outcomes_df = validated_df.join(loaded_df, "sequence_number", "left").select(
            *_LINE_KEY_COLUMNS,
            "table_name",
            F.coalesce("reason", "loaded", F.lit("duplicate")).alias("outcome"),
            F.when(F.col("reason").isNull(), row_key("key")).alias("row_key"),
        )
        malformed_df = parsed_df.filter(F.col("values").isNull()).withColumn(
            "outcome", F.lit("broken_line")
        )
        trace_df = outcomes_df.unionByName(
            malformed_df.select(*_LINE_KEY_COLUMNS, "table_name", "outcome"),
            allowMissingColumns=True,
        )
        transaction.append(LINE_TRACE, trace_df)
        invalid_df = (
            validated_df.dropna(subset=["reason"])
            .select(*_LINE_KEY_COLUMNS, "reason")
            .join(parsed_df.select(*_LINE_KEY_COLUMNS, "line"), _LINE_KEY_COLUMNS)
        )
        transaction.append(
            REJECTED_LINES,
            invalid_df.union(
                malformed_df.select(*_LINE_KEY_COLUMNS, "outcome", "line")
            ),
        )
