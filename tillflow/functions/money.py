"""Monetary aggregates. Amounts are stored as doubles but summed as decimals, so totals do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.expressions import as_column

EXACT_DECIMAL_TYPE = "decimal(38,10)"


def exact_sum(amount: Column | str) -> Column:
    """Return the unrounded decimal sum, or null if there are no values."""
    return F.sum(as_column(amount).cast(EXACT_DECIMAL_TYPE))


def round_to_cents(total: Column | str) -> Column:
    """Round an exact total to two decimal places (half away from zero) and cast it to double."""
    return F.round(total, 2).cast("double")


def money_sum(amount: Column | str) -> Column:
    """Sum the amounts, rounding only the final total to cents."""
    return round_to_cents(exact_sum(amount))
