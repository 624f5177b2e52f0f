"""Convert, profile and load incoming export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.catalog import PRODUCTS
from tillflow.operators import csv_exports
from tillflow.operators.records import decode
from tillflow.plans import exports
from tillflow.queries.dates import RUN_CLOCK
from tillflow.session import new_scratch_path
from tillflow.sources.lake import Lake
from tillflow.sources.shop import Shop


def convert_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every CSV file to JSON records, with numeric types inferred per file and explicit nulls.

    Returns one row per cell. A column is numeric only if all of its values in that file are numbers, so a
    single non-numeric value keeps it a string. Malformed lines are written to the ``broken_lines`` table.
    """
    return exports.convert_to_json(
        Lake.scratch(spark), Shop(spark, data_dir).export_lines
    )


def infer_export_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the CSV columns across all file drops to assess the data before loading.

    Returns one row per file name and column, with its completeness, cardinality and the narrowest type that
    fits every value.
    """
    return csv_exports.profile_columns(
        csv_exports.filter_csv_files(Shop(spark, data_dir).export_lines)
    )


def read_json_array_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse product files, each containing one JSON array, into typed rows.

    Returns one unvalidated row per element, with type mismatches set to null. A corrupt file yields no rows,
    since a partial dataset could be mistaken for a complete one; it is listed in ``unreadable_files``.
    """
    lines = Shop(spark, data_dir).export_lines
    return exports.read_json_datasets(
        Lake.scratch(spark), lines, [PRODUCTS], folders=False
    )[PRODUCTS]


def publish_converted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the table files, then publish the JSON output and incoming product arrays, in order and unchanged.

    Returns one row per stream record, with its source, field count and null field count.
    """
    lines = Shop(spark, data_dir).export_lines
    stream_path = new_scratch_path(spark, "stream")
    exports.convert_and_publish(
        Lake.scratch(spark), lines, stream_path, RUN_CLOCK, arrays=[PRODUCTS]
    )
    schema = "file_path string, record_no bigint, partition_key string, sequence_number bigint, data string"
    records = spark.read.schema(schema).parquet(stream_path)
    null_values = F.filter(F.map_values("fields"), lambda value: value.isNull())
    count_columns = {
        "fields": F.array_size(F.map_keys("fields")),
        "null_fields": F.array_size(null_values),
    }
    return (
        decode(records)
        .withColumns(count_columns)
        .select(*records.columns, *count_columns)
    )


def load_exports_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table files into typed tables via the stream, and report each line's outcome.

    Returns one row per data line, whose ``outcome`` is loaded, duplicate, broken_line or a validation error.
    Lines are deduplicated by key, keeping the first by path and line number.
    """
    lake = Lake.scratch(spark)
    exports.load_exports(lake, Shop(spark, data_dir).export_lines, RUN_CLOCK)
    return lake.read(exports.LINE_TRACE)
