"""Read a drop folder recursively as rows of ``file_path``, ``line_no`` and ``line``.

CSV records can contain line breaks, so Spark's multiline reader processes each file in a single task.
This module splits files as plain text instead, then uses prefix scans to reassemble multiline records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.csv_text import has_unclosed_quote, split_record
from tillflow.functions.expressions import or_zero
from tillflow.operators.skew import OrderedGroups, nearest, running_count, running_sum
from tillflow.session import configure_session
from tillflow.sources.folders import HadoopFileSystem

# Matches text that begins with a valid continuation of an open JSON string.
_STRING_CONTINUATION_PATTERN = r'\A(?:[^"\\]++|\\.)*+(?:\z|"\s*+(?:[:,\]]|\z))'


def _read_text_lines(
    spark: SparkSession, folder: str, file_filter: Column, line_end: str = "\n"
) -> DataFrame:
    """Read lines from files matching ``file_filter``. ``block`` and ``row`` define the order within a file."""
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    root = HadoopFileSystem(spark, folder).qualified(folder)
    # The reader strips the byte order mark. Carriage returns are preserved because they may be part of a value.
    text_df = configure_session(spark).read.text(
        folder, lineSep=line_end, recursiveFileLookup=True
    )
    return text_df.filter(file_filter).select(
        F.substr(path, F.lit(len(root) + 2)).alias("file_path"),
        F.col("_metadata.file_name").contains(".csv").alias("is_csv"),
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` as one row per line, or one row per record for CSV files.

    Lines after an improperly closed quote are not merged, so a malformed line does not corrupt other records.
    """
    return _assemble_records(_read_text_lines(spark, str(folder), F.lit(True)))


def read_json_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_drop_folder``, but split ``.json`` files after each object instead of at line breaks.

    This lets even a single-line array be read in parallel, preserving its content and any syntax errors.
    """
    is_json = F.col("_metadata.file_name").endswith(".json")
    other_files_df = _assemble_records(_read_text_lines(spark, str(folder), ~is_json))
    return other_files_df.unionByName(
        _reassemble_json_fragments(
            _read_text_lines(spark, str(folder), is_json, line_end="}")
        )
    )


def _reassemble_json_fragments(fragments_df: DataFrame) -> DataFrame:
    """Restore the closing braces used as delimiters and merge fragments that were split inside a string."""
    file_groups = OrderedGroups(fragments_df, ["file_path"], ["block", "row"])
    line = F.col("line")
    byte_length = F.octet_length("line")
    quote_count = F.regexp_count(F.regexp_replace(line, r"\\.", ""), F.lit('"'))
    df = file_groups.before(
        file_groups.rows,
        quotes=running_sum(quote_count),
        offset=running_sum(byte_length + 1),
    )
    # Quote parity alone would merge the rest of the file after an unmatched quote.
    starts_in_string = (or_zero("quotes") % 2 == 1) & line.rlike(
        _STRING_CONTINUATION_PATTERN
    )
    df = file_groups.after(
        df.withColumn("is_first", ~starts_in_string), later=running_count()
    )

    # A brace at EOF is detectable only from the file size: one byte remains, or four with a byte order mark.
    has_brace = (F.col("later") > 0) | (
        F.col("file_size") - or_zero("offset") - byte_length
    ).isin(1, 4)
    return _merge_continuation_lines(
        file_groups,
        df.withColumn(
            "line", F.when(has_brace, F.concat(line, F.lit("}"))).otherwise(line)
        ),
        "",
    )


def _assemble_records(text_df: DataFrame) -> DataFrame:
    file_groups = OrderedGroups(text_df, ["file_path"], ["block", "row"])
    line = F.col("line")
    quote_prefixed_line = F.concat(F.lit('"'), line)
    lines_df = file_groups.rows.withColumns(
        {
            "toggles": F.col("is_csv") & has_unclosed_quote(line),
            "passes_on": has_unclosed_quote(quote_prefixed_line),
        }
    )

    # Each line toggles the quote state, preserves it, or resets it to unquoted.
    lines_df = file_groups.before(lines_df, toggled=running_count("toggles"))
    lines_df = file_groups.before(
        lines_df,
        at_reset=nearest(
            F.when(~F.col("toggles") & ~F.col("passes_on"), F.col("toggled"))
        ),
    )
    starts_in_quotes = (F.col("toggled") - F.coalesce("at_reset", F.lit(0))) % 2 == 1

    closes_record = F.when(
        ~F.col("passes_on"), split_record(quote_prefixed_line).isNotNull()
    )
    lines_df = file_groups.after(lines_df, closed_later=nearest(closes_record))
    lines_df = lines_df.withColumn(
        "is_first",
        ~(starts_in_quotes & F.coalesce(closes_record, "closed_later", F.lit(False))),
    )
    return _merge_continuation_lines(file_groups, lines_df, "\n")


def _merge_continuation_lines(
    file_groups: OrderedGroups, lines_df: DataFrame, separator: str
) -> DataFrame:
    """Concatenate each ``is_first`` line with its continuation lines and number the resulting records."""
    lines_df = file_groups.before(lines_df, earlier=running_count("is_first"))
    line_no = (F.col("earlier") + F.col("is_first").cast("int")).alias("line_no")
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "row", "line")))[
        "line"
    ]
    return lines_df.groupBy("file_path", line_no).agg(
        F.array_join(sorted_lines, separator).alias("line")
    )
