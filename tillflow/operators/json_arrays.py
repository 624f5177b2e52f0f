"""Parse files that each contain one JSON array, represented as rows of ``file_path``, ``line_no`` and ``line``.

Spark's multi-line JSON reader processes a whole file in one task and keeps the leading elements of a
truncated file. This module instead tokenizes lines on brackets and commas, computes nesting depth with
a running sum, and splits elements on commas at depth one. Only individual elements are reassembled.
Rows are the unit of parallelism. ``sources.drops.read_json_folder`` emits many even for a single-line array.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import once, or_zero
from tillflow.functions.json_text import JSON_STRING, is_json, object_fields
from tillflow.operators.csv_exports import parent_folder
from tillflow.operators.skew import OrderedGroups, running_count, running_sum
from tillflow.session import materialize

# A JSON string cannot span lines, so no line of a well-formed file starts inside a string.
_FLAT_OBJECT_PATTERN = rf'\{{(?:[^"\[\]{{}}]++|{JSON_STRING})*+\}}'
_TOKEN_PATTERN = (
    rf'(?:[^"\[\]{{}},]++|{JSON_STRING}|{_FLAT_OBJECT_PATTERN})++|[\[\]{{}},"]'
)


@dataclass(frozen=True)
class ParsedArrayFiles:
    """The result of parsing JSON array files.

    ``elements`` holds each element's ``text`` and raw ``fields``. ``unreadable`` lists the rejected
    files with a ``reason``.
    """

    elements: DataFrame
    unreadable: DataFrame


def _tokenize_lines(lines: DataFrame) -> DataFrame:
    """Split lines into tokens, each with its ``role`` in the top-level array and its ``element_no``."""
    token = F.col("piece")
    tokens = lines.select(
        "file_path",
        "line_no",
        F.posexplode(F.regexp_extract_all("line", F.lit(_TOKEN_PATTERN), 0)).alias(
            "piece_no", "piece"
        ),
    ).filter(F.btrim(token, F.lit(" \t\r\n")) != "")
    depth_delta = (
        F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
    )
    file_groups = OrderedGroups(
        tokens.withColumn("step", depth_delta), ["file_path"], ["line_no", "piece_no"]
    )
    depth = F.coalesce("depth", F.lit(0))
    role = (
        F.when(depth <= 0, F.when(token == "[", "open").otherwise("stray"))
        .when(
            (depth == 1) & (F.col("step") < 0),
            F.when(token == "]", "close").otherwise("stray"),
        )
        .when((depth == 1) & (token == ","), "comma")
        .otherwise("content")
    )
    classified_tokens = file_groups.before(
        file_groups.rows, depth=running_sum("step")
    ).withColumn("role", role)
    numbered_tokens = file_groups.before(
        classified_tokens, commas=running_count(F.col("role") == "comma")
    )
    return numbered_tokens.withColumn("element_no", F.col("commas") + 1)


def read_array_files(lines: DataFrame) -> ParsedArrayFiles:
    """Parse each file that consists of exactly one well-formed array. Any other file yields no elements."""
    tokens = _tokenize_lines(lines)
    role_counts = {
        role: F.count_if(F.col("role") == role)
        for role in ("open", "close", "stray", "comma", "content")
    }
    array_files = materialize(
        tokens.groupBy("file_path")
        .agg(
            (
                (role_counts["open"] == 1)
                & (role_counts["close"] == 1)
                & (role_counts["stray"] == 0)
            ).alias("is_array"),
            F.when(role_counts["comma"] + role_counts["content"] == 0, 0)
            .otherwise(role_counts["comma"] + 1)
            .alias("expected"),
        )
        .filter("is_array")
    )

    content_tokens = tokens.filter(F.col("role") == "content").join(
        array_files, "file_path", "left_semi"
    )
    ordered_tokens = F.sort_array(
        F.collect_list(F.struct("line_no", "piece_no", "piece"))
    )["piece"]
    raw_elements = content_tokens.groupBy("file_path", "element_no").agg(
        F.array_join(ordered_tokens, "\n").alias("text")
    )
    parsed_elements = raw_elements.withColumn(
        "fields", once(object_fields(F.col("text")))
    )
    valid_elements = parsed_elements.filter(
        F.col("fields").isNotNull() | is_json(F.col("text"))
    )
    elements = materialize(
        valid_elements.select("file_path", "element_no", "text", "fields")
    )

    element_counts = elements.groupBy("file_path").agg(F.count("*").alias("found"))
    files = (
        lines.select("file_path")
        .distinct()
        .join(array_files, "file_path", "left")
        .join(element_counts, "file_path", "left")
    )
    reason = F.when(F.col("is_array").isNull(), "not_one_array").when(
        F.col("expected") != F.col("found"), "malformed_element"
    )
    file_stats = files.select("file_path", "is_array", "expected", or_zero("found"))
    unreadable = materialize(
        file_stats.select("file_path", reason.alias("reason")).dropna()
    )
    return ParsedArrayFiles(
        elements.join(unreadable, "file_path", "left_anti"), unreadable
    )


def read_line_folders(lines: DataFrame) -> ParsedArrayFiles:
    """Parse each JSON Lines folder as one array, ordering its part files by name. Blank lines are skipped."""
    non_blank_lines = lines.filter(F.btrim("line", F.lit(" \t\r")) != "")
    part_lines = non_blank_lines.select(
        parent_folder("file_path").alias("folder"),
        F.col("file_path").alias("part"),
        "line_no",
        "line",
    )
    folder_groups = OrderedGroups(part_lines, ["folder"], ["part", "line_no"])
    numbered_lines = folder_groups.before(folder_groups.rows, earlier=running_count())
    raw_elements = numbered_lines.select("folder", F.col("earlier") + 1, "line").toDF(
        "file_path", "element_no", "text"
    )
    elements = materialize(
        raw_elements.withColumn("fields", once(object_fields(F.col("text"))))
    )
    malformed_folders = (
        elements.filter(F.col("fields").isNull() & ~is_json(F.col("text")))
        .select("file_path")
        .distinct()
    )
    unreadable = materialize(
        malformed_folders.withColumn("reason", F.lit("malformed_element"))
    )
    return ParsedArrayFiles(
        elements.join(unreadable, "file_path", "left_anti"), unreadable
    )
