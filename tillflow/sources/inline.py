"""Build DataFrames from literals in the JVM, without starting a Python worker."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.expressions import nested_lit


def create_inline_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from ``rows``, each a mapping of column names to JSON-serializable values."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_lit(list(rows), f"array<struct<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return create_inline_df(spark, [], schema).limit(0)
