"""Build pushdown filters from a batch's keys, enabling Parquet data skipping on tables sorted by those keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.expressions import as_column, quoted
from tillflow.session import MAX_PUSHDOWN_IN_VALUES

PruningValues = Collection[str | int] | None


def collect_pruning_values(
    batch_df: DataFrame, table_col: Column, value: Column | str, max_values: int
) -> dict[str, PruningValues]:
    """Collect the distinct lookup values for each table referenced in the batch.

    A table maps to None if it has more than ``max_values`` rows in the batch or the value type is unsupported
    for pushdown. It then falls back to a full scan, which is slower but gives the same result.
    """
    pairs_df = batch_df.select(
        table_col.alias("table"), as_column(value).alias("value")
    ).dropna()
    if dict(pairs_df.dtypes)["value"] not in ("string", "int", "bigint"):
        max_values = 0
    row_number = F.row_number().over(Window.partitionBy("table").orderBy("value"))
    values_by_table = defaultdict(list)
    for row in (
        pairs_df.withColumn("place", row_number)
        .filter(F.col("place") <= max_values + 1)
        .collect()
    ):
        values_by_table[row.table].append(row.value)
    return {
        name: set(values) if len(values) <= max_values else None
        for name, values in values_by_table.items()
    }


def _to_sql_literal(value: str | int) -> str:
    """Format ``value`` as a SQL literal. Strings are hex-encoded to avoid escaping."""
    return (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else str(value)
    )


def build_in_filter(column: str, values: PruningValues) -> Column:
    """Build an IN predicate on ``column``, or an always-true predicate if ``values`` is None.

    Values are split into IN lists small enough for per-value Parquet pushdown.
    """
    if values is None:
        return F.lit(True)
    literals = list(map(_to_sql_literal, sorted(values)))
    in_lists = (
        ", ".join(literals[start : start + MAX_PUSHDOWN_IN_VALUES])
        for start in range(0, len(literals), MAX_PUSHDOWN_IN_VALUES)
    )
    return F.expr(
        " OR ".join(f"{quoted(column)} IN ({in_list})" for in_list in in_lists)
        or "false"
    )
