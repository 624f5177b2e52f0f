"""Data quality checks. Each takes the data to validate as arguments and returns its results as a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillflow.functions.money import EXACT_DECIMAL_TYPE, exact_sum
from tillflow.operators.skew import union_all


def _non_null_values(
    tables: Mapping[str, DataFrame], table: str, column: str
) -> DataFrame:
    """Return the non-null values of a table's column, cast to string."""
    label_columns = [
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
    ]
    return (
        tables[table]
        .dropna(subset=[column])
        .select(*label_columns, F.col(column).cast("string").alias("value"))
    )


def find_duplicate_values(
    tables: Mapping[str, DataFrame], unique_columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Find duplicate values for each (table, column) pair in ``unique_columns``, ignoring nulls."""
    values = union_all(
        _non_null_values(tables, table, column) for table, column in unique_columns
    )
    duplicates = values.groupBy(*values.columns).count().filter(F.col("count") > 1)
    return duplicates.toDF(
        "table_name", "column_name", "duplicate_value", "occurrences"
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Find child values missing from the parent for each (child table, column, parent table) foreign key.

    All foreign keys are checked in one shuffle, and a parent referenced by several children is read once.
    """
    key_sources = {
        (table, column, parent)
        for child, column, parent in foreign_keys
        for table in (child, parent)
    }
    values = union_all(
        _non_null_values(tables, table, column).withColumn("parent", F.lit(parent))
        for table, column, parent in sorted(key_sources)
    )
    child_tables = sorted({child for child, _, _ in foreign_keys})
    counts = values.groupBy("value", "column_name", "parent").agg(
        F.bool_or(F.col("table_name") == F.col("parent")).alias("in_parent"),
        *(
            F.count_if(F.col("table_name") == child).alias(child)
            for child in child_tables
        ),
    )
    orphan_keys = counts.filter(~F.col("in_parent")).unpivot(
        ["column_name", "value"], child_tables, "table_name", "child_rows"
    )
    return orphan_keys.filter(F.col("child_rows") > 0).select(
        "table_name", "column_name", F.col("value").alias("missing_value"), "child_rows"
    )


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls and empty strings in every column, scanning each table once."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_exprs = [
            f"struct('{column.name}' AS column_name, count(*) AS total_rows, "
            f"count(*) - count(`{column.name}`) AS null_rows, "
            + (
                f"count_if(`{column.name}` = '')"
                if isinstance(column.dataType, StringType)
                else "0L"
            )
            + " AS empty_rows)"
            for column in df.schema
        ]
        totals = df.selectExpr(f"array({', '.join(column_exprs)}) AS columns")
        return totals.select(F.lit(table_name).alias("table_name"), F.inline("columns"))

    profiles = union_all(
        profile_table(table_name, df) for table_name, df in tables.items()
    )
    return profiles.withColumn("passed", F.col("null_rows") == 0)


def column_test_failures(df: DataFrame, column: str) -> DataFrame:
    """Return one row counting ``model_rows`` and a column's duplicated values (``unique``) and nulls (``not_null``)."""
    value, count = F.col("value"), F.col("count")
    return (
        df.groupBy(F.col(column).alias("value"))
        .count()
        .agg(
            F.coalesce(F.sum(count), F.lit(0)).alias("model_rows"),
            F.count_if(value.isNotNull() & (count > 1)).alias("unique"),
            F.coalesce(F.sum(F.when(value.isNull(), count)), F.lit(0)).alias(
                "not_null"
            ),
        )
    )


def find_payment_mismatches(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Find orders whose payments differ from item prices plus freight, or that lack either items or payments."""
    zero = F.lit(0).cast(EXACT_DECIMAL_TYPE)

    def sum_amounts(*amount_columns: str) -> Column:
        return F.round(
            sum(F.coalesce(exact_sum(column), zero) for column in amount_columns), 2
        )

    item_totals = items.groupBy("order_id").agg(
        sum_amounts("price", "freight_value").alias("items_total")
    )
    payment_totals = payments.groupBy("order_id").agg(
        sum_amounts("payment_value").alias("paid_total")
    )
    difference = F.coalesce("paid_total", F.lit(0)) - F.coalesce(
        "items_total", F.lit(0)
    )
    issue = (
        F.when(F.col("paid_total").isNull(), "no_payments")
        .when(F.col("items_total").isNull(), "no_items")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
    )
    return (
        item_totals.join(payment_totals, "order_id", "full")
        .select(
            "order_id",
            issue.alias("issue"),
            F.col("items_total").cast("double"),
            F.col("paid_total").cast("double"),
            difference.cast("double").alias("difference"),
        )
        .dropna(subset=["issue"])
    )
