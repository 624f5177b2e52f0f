"""Schema drift, column change and continuity checks on the change log's row images."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.clock import epoch_ms_to_date
from tillflow.functions.raw_fields import (
    canonicalize,
    canonical_values,
    declared_fields,
    declared_type,
    is_type_mismatch,
)
from tillflow.operators.changes import (
    POSITION_COLUMNS,
    ROW_ID_COLUMNS,
    distinct_changes,
    group_in_version_order,
    version,
    with_image_fields,
)
from tillflow.operators.skew import nearest, running_count


def detect_schema_drift(change_log: DataFrame) -> DataFrame:
    """Profile each table's after-image fields: catalog membership, nulls, type mismatches and first/last seen times."""
    images = with_image_fields(distinct_changes(change_log), "after")
    fields = images.select(
        "table_name", "ts_ms", F.explode("after").alias("field_name", "text")
    )
    raw_value = F.col("text")
    type_name = F.col("type")
    return (
        fields.withColumn("type", declared_type(F.col("field_name")))
        .groupBy("table_name", "field_name", type_name.isNotNull().alias("is_known"))
        .agg(
            F.count("*").alias("changes"),
            F.count_if(raw_value.isNull()).alias("null_values"),
            F.count_if(is_type_mismatch(raw_value, type_name)).alias("misfit_values"),
            F.min("ts_ms").alias("first_seen_ms"),
            F.max("ts_ms").alias("last_seen_ms"),
        )
    )


def count_column_changes(change_log: DataFrame) -> DataFrame:
    """Count the updates that changed a column's typed value, by table, day and column."""
    updates = with_image_fields(
        distinct_changes(change_log).filter(F.col("op") == "u"), "before", "after"
    )
    before, after = F.col("before"), F.col("after")
    # Identical raw strings have identical typed values, so only cast the fields whose strings differ.
    candidate_fields = F.filter(
        declared_fields(),
        lambda field: ~before[field["name"]].eqNullSafe(after[field["name"]]),
    )

    def build_value_pair(field: Column) -> Column:
        old, new = (
            canonicalize(image[field["name"]], field["type"])
            for image in (before, after)
        )
        return F.struct(
            field["name"].alias("column_name"), old.alias("old"), new.alias("new")
        )

    column_values = updates.dropna(subset=["before", "after"]).select(
        "table_name",
        "id",
        epoch_ms_to_date("ts_ms").alias("change_date"),
        F.inline(F.transform(candidate_fields, build_value_pair)),
    )
    return (
        column_values.filter(~F.col("old").eqNullSafe(F.col("new")))
        .groupBy("table_name", "change_date", "column_name")
        .agg(
            F.count("*").alias("updates"),
            F.count_if(F.col("old").isNull()).alias("from_null"),
            F.count_if(F.col("new").isNull()).alias("to_null"),
            F.count_distinct("id").alias("ids"),
        )
    )


def _with_previous_change(change_log: DataFrame) -> DataFrame:
    """Add the count of ``earlier`` changes for the same id, and the previous change's op, timestamp and content."""
    # Slicing a hot key drops ``record_content``, so carry it through under an alias.
    changes = distinct_changes(change_log).select(
        *ROW_ID_COLUMNS,
        *POSITION_COLUMNS,
        "op",
        F.col("record_content").alias("content"),
    )
    id_groups = group_in_version_order(
        changes.withColumn("record_content", F.lit("")), change_log
    )
    sliced_changes = id_groups.rows.drop("record_content").withColumnRenamed(
        "content", "record_content"
    )
    # Slices were assigned without the content tiebreaker, so pick each slice's last change by maximum version.
    previous_columns = {
        f"previous_{name}": replace(
            nearest(name), of_slice=lambda value, _: F.max_by(value, version())
        )
        for name in ("op", "ts_ms", "record_content")
    }
    return id_groups.before(sliced_changes, earlier=running_count(), **previous_columns)


def _differing_columns(actual_image: Column, expected_image: Column) -> Column:
    """Return the names of columns whose typed values differ between two images, or null if either image is missing."""

    def differs(field: Column) -> Column:
        # Identical raw strings have identical typed values, so only cast the fields whose strings differ.
        raw_value_differs = ~actual_image[field["name"]].eqNullSafe(
            expected_image[field["name"]]
        )
        return raw_value_differs & (
            canonical_values(actual_image, F.array(field))
            != canonical_values(expected_image, F.array(field))
        )

    return F.when(
        actual_image.isNotNull() & expected_image.isNotNull(),
        F.filter(declared_fields(), differs)["name"],
    )


def find_continuity_breaks(change_log: DataFrame) -> DataFrame:
    """Find changes whose before state differs from the previous change's after state, indicating a lost change."""
    row_exists = F.coalesce(F.col("previous_op") != "d", F.lit(False))
    requires_row = F.col("op").isin("u", "d")
    is_duplicate_insert = (F.col("op") == "c") & row_exists
    candidates = with_image_fields(
        _with_previous_change(change_log).filter(requires_row | is_duplicate_insert),
        "before",
    )
    candidates = with_image_fields(
        candidates.withColumn("record_content", F.col("previous_record_content")),
        "after",
    )
    compared_changes = candidates.withColumn(
        "differing",
        F.array_join(_differing_columns(F.col("before"), F.col("after")), ","),
    )
    issue = (
        F.when(requires_row & ~row_exists, "missing_insert")
        .when(is_duplicate_insert, "missing_delete")
        .when(F.col("differing") != "", "missing_update")
    )
    return compared_changes.filter(issue.isNotNull()).select(
        "table_name",
        "id",
        (F.col("earlier") + 1).alias("change_no"),
        issue.alias("issue"),
        F.when(issue == "missing_update", F.col("differing")).alias(
            "differing_columns"
        ),
        F.col("ts_ms").alias("ts_ms_cdc"),
        "previous_ts_ms",
    )
