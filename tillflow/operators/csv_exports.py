"""Parse CSV file drops, represented as rows of ``file_path``, ``line_no`` and ``line``.

Each file has its own header, which is joined to its lines so that no file has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.catalog import TABLES, Table
from tillflow.functions.csv_text import null_if_missing, split_record
from tillflow.functions.expressions import let, once, or_zero, sum_or_zero, map_lookup
from tillflow.functions.json_text import to_json_string
from tillflow.functions.raw_fields import INFERRED_TYPES, matches_type, typed
from tillflow.operators.records import encode_record_data
from tillflow.operators.skew import OrderedGroups, skew_join, running_sum

# Export naming rule: these replacements, applied in order, map a CSV file name to its JSON file name.
FILE_NAME_REPLACEMENTS = (("shop_", ""), ("_dataset", ""), (".csv", ".json"))


def file_name() -> Column:
    return F.substring_index("file_path", "/", -1)


def parent_folder(path: Column | str) -> Column:
    return F.regexp_replace(path, r"/?[^/]*\z", "")


def output_path() -> Column:
    """Return a file's output path: the same folder, with the export naming rule applied to the file name."""
    name = file_name()
    for old, new in FILE_NAME_REPLACEMENTS:
        name = F.replace(name, F.lit(old), F.lit(new))
    return F.concat(
        F.left("file_path", F.length("file_path") - F.length(file_name())), name
    )


def filter_csv_files(lines: DataFrame) -> DataFrame:
    """Keep lines from files with ``.csv`` anywhere in their name."""
    return lines.filter(file_name().contains(".csv"))


def json_dataset_table_name(path: Column | str, tables: Sequence[Table]) -> Column:
    """Return the name of the table whose JSON export matches the last segment of ``path``, or null if none does."""

    def to_json_file_name(name: str) -> str:
        for old, new in FILE_NAME_REPLACEMENTS:
            name = name.replace(old, new)
        return name

    return map_lookup(
        F.substring_index(path, "/", -1),
        {to_json_file_name(table.export_file): table.name for table in tables},
    )


def filter_table_files(lines: DataFrame) -> DataFrame:
    """Keep lines from files whose name matches a table's export file, and add ``table_name``."""
    tagged_lines = lines.withColumn(
        "table_name",
        map_lookup(file_name(), {table.export_file: table.name for table in TABLES}),
    )
    return tagged_lines.filter(F.col("table_name").isNotNull())


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's column names, skipping files whose first line cannot be parsed."""
    first_lines = lines.filter(F.col("line_no") == 1)
    return first_lines.select(
        "file_path", once(split_record(F.col("line"))).alias("header")
    ).dropna()


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into ``values`` and attach their file's ``header``. Malformed lines get null ``values``."""

    def validate_values(values: Column) -> Column:
        return F.when(
            F.size(values) == F.size("header"), F.transform(values, null_if_missing)
        )

    data_lines = lines.filter(F.col("line_no") > 1).join(
        parse_headers(lines), "file_path"
    )
    return data_lines.withColumn(
        "values", once(let(split_record(F.col("line")), validate_values))
    )


def broken_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines from ``parse_data_lines`` that have a stray quote or the wrong number of fields."""
    return parsed_lines.filter(F.col("values").isNull()).select(
        "file_path", "line_no", "line"
    )


def with_numeric_flags(parsed_lines: DataFrame) -> DataFrame:
    """Return valid lines with ``output_path`` and ``numeric`` flags marking their file's all-numeric columns."""
    valid_lines = parsed_lines.filter(F.col("values").isNotNull()).withColumn(
        "output_path", output_path()
    )
    cells = valid_lines.select(
        "file_path", F.posexplode("values").alias("position", "value")
    )
    column_flags = cells.groupBy("file_path", "position").agg(
        F.bool_and(matches_type(F.col("value"), "double")).alias("numeric")
    )
    ordered_flags = F.sort_array(F.collect_list(F.struct("position", "numeric")))[
        "numeric"
    ]
    return skew_join(
        valid_lines,
        column_flags.groupBy("file_path").agg(ordered_flags.alias("numeric")),
        "file_path",
    )


def to_json_records(lines: DataFrame) -> DataFrame:
    """Serialize each line from ``with_numeric_flags`` as a JSON object, with full numeric precision and explicit nulls."""

    def format_member(cell: Column) -> Column:
        number = F.regexp_replace(cell["values"], r"\A(-?)0+(?=[0-9])", "$1")
        value = F.when(cell["numeric"], number).otherwise(
            to_json_string(cell["values"])
        )
        return F.concat(
            to_json_string(cell["header"]), F.lit(":"), F.coalesce(value, F.lit("null"))
        )

    members = F.array_join(
        F.transform(F.arrays_zip("header", "values", "numeric"), format_member), ","
    )
    record = F.concat(F.lit("{"), members, F.lit("}")).alias("record")
    return lines.select("output_path", "file_path", "line_no", record)


def explode_cells(lines: DataFrame) -> DataFrame:
    """Explode each line from ``with_numeric_flags`` into one row per column, with a text or numeric value."""
    cells = lines.select(
        "file_path",
        "line_no",
        "output_path",
        F.posexplode(F.arrays_zip("header", "values", "numeric")).alias(
            "position", "cell"
        ),
    )
    value = F.col("cell.values")
    is_numeric = F.col("cell.numeric")
    return cells.select(
        "file_path",
        "line_no",
        (F.col("position") + 1).alias("column_no"),
        "output_path",
        F.col("cell.header").alias("column_name"),
        F.when(~is_numeric, value).alias("text_value"),
        F.when(is_numeric, typed(value, "double")).alias("number_value"),
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """Profile completeness and infer the narrowest type per file name and column, across all folders."""
    group_cols = ["file_name", "column_name"]
    header_columns = parse_headers(lines).select(
        file_name().alias("file_name"), F.explode("header").alias("column_name")
    )
    cells = parse_data_lines(lines).select(
        file_name().alias("file_name"),
        F.inline(F.arrays_zip("header", "values")).alias("column_name", "value"),
    )
    value = F.col("value")
    inferred_type = F.when(F.count(value) == 0, "empty")
    for type_name in INFERRED_TYPES:
        inferred_type = inferred_type.when(
            F.bool_and(matches_type(value, type_name)),
            "integer" if type_name == "int" else type_name,
        )
    profiles = (
        cells.groupBy(*group_cols, "value")
        .count()
        .groupBy(*group_cols)
        .agg(
            sum_or_zero(F.when(value.isNull(), F.col("count"))).alias("missing_values"),
            sum_or_zero(F.when(value.isNotNull(), F.col("count"))).alias(
                "present_values"
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            inferred_type.otherwise("string").alias("inferred_type"),
        )
    )
    file_counts = header_columns.groupBy(*group_cols).agg(F.count("*").alias("files"))
    return file_counts.join(profiles, group_cols, "left").select(
        *group_cols,
        "files",
        *map(or_zero, ["missing_values", "present_values", "distinct_values"]),
        "max_length",
        F.coalesce("inferred_type", F.lit("empty")).alias("inferred_type"),
    )


def with_file_offsets(
    df: DataFrame, file_cols: Sequence[str], row_number_col: str
) -> DataFrame:
    """Add a per-file ``start`` offset such that ``start`` plus ``row_number_col`` increases across files in order."""
    files = OrderedGroups(
        df.groupBy(*file_cols).agg(F.max(row_number_col).alias("length")), [], file_cols
    )
    return df.join(
        files.before(files.rows, start=running_sum("length")).select(
            *file_cols, or_zero("start")
        ),
        list(file_cols),
    )


def to_stream_records(parsed_lines: DataFrame, last_sequence_number: int) -> DataFrame:
    """Convert the valid lines of table files to stream records, sequenced by file path and then line number.

    Values remain strings so that an all-digit id is not mistaken for a number.
    """
    row = F.map_from_arrays("header", "values")
    # A header with duplicate column names cannot produce a readable record.
    row = F.when(F.size(F.array_distinct("header")) == F.size("header"), row)
    return (
        with_file_offsets(parsed_lines, ["file_path"], "line_no")
        .dropna(subset=["values"])
        .select(
            (last_sequence_number + F.col("start") + F.col("line_no")).alias(
                "sequence_number"
            ),
            F.col("table_name").alias("partition_key"),
            F.coalesce(encode_record_data(row), F.lit("")).alias("data"),
            "file_path",
            "line_no",
        )
    )
