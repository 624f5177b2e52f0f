"""Forecast daily unit sales per category for the coming weeks.

Sales in a single category are too sparse to estimate weekly seasonality or trend. The forecast is
top-down: both are estimated from total sales, and each category is allocated its recent share of the total.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.clock import timestamp_lit, utc_date
from tillflow.functions.expressions import or_zero
from tillflow.operators.reports import PURCHASED_AT_COLUMN
from tillflow.session import materialize

CATEGORY_COLUMN = "product_category_name"

# All history is used, with exponential decay: fastest for the level, slowest for weekly seasonality.
_LEVEL_HALF_LIFE_DAYS = 10
_TREND_HALF_LIFE_DAYS = 42
_PATTERN_HALF_LIFE_DAYS = 182
_SHARE_HALF_LIFE_DAYS = 90
# Daily totals are capped at this multiple of their week's median; anything higher is treated as a promotion.
_PROMOTION_FACTOR = 2.0
_TREND_DAMPING = 0.5


def aggregate_daily_units(
    orders: DataFrame, items: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return ``units`` sold per category and purchase ``day`` before ``cutoff``, omitting days with no sales."""
    order_items = orders.filter(
        F.col(PURCHASED_AT_COLUMN) < timestamp_lit(cutoff)
    ).join(items, "order_id")
    per_product = order_items.groupBy(
        "product_id", utc_date(PURCHASED_AT_COLUMN).alias("day")
    ).count()
    categorized = per_product.join(
        products.dropna(subset=[CATEGORY_COLUMN]), "product_id"
    )
    return categorized.groupBy(CATEGORY_COLUMN, "day").agg(
        F.sum("count").alias("units")
    )


def extrapolate_series(totals: np.ndarray, horizon: int) -> list[float]:
    """Forecast daily totals from level, damped trend and weekly seasonality. ``totals`` must span whole weeks."""
    weeks = totals.reshape(-1, 7).astype(float)
    weekly_medians = np.median(weeks, axis=1, keepdims=True)
    weeks = np.minimum(weeks, _PROMOTION_FACTOR * np.maximum(weekly_medians, 1))
    ages = 7 * np.arange(len(weeks))[::-1] + 4
    # Add-one smoothing keeps the seasonality flat when data is sparse.
    seasonality = 0.5 ** (ages / _PATTERN_HALF_LIFE_DAYS) @ weeks + 1
    (level, level_age), (baseline, baseline_age) = (
        np.average(
            [weeks.mean(axis=1), ages], axis=1, weights=0.5 ** (ages / half_life)
        )
        for half_life in (_LEVEL_HALF_LIFE_DAYS, _TREND_HALF_LIFE_DAYS)
    )
    slope = _TREND_DAMPING * (level - baseline) / max(baseline_age - level_age, 7)
    steps = np.arange(horizon)
    return (
        np.maximum(level + slope * (steps + level_age), 0)
        * seasonality[steps % 7]
        / seasonality.mean()
    ).tolist()


def forecast(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    start: date,
    horizon: int = 28,
) -> DataFrame:
    """Return forecast and actual units per category and day. The forecast uses only data before ``start``."""
    daily_units = materialize(
        aggregate_daily_units(orders, items, products, start + timedelta(days=horizon))
    )
    history = daily_units.withColumn("age", F.datediff(F.lit(start), "day")).filter(
        F.col("age") > 0
    )

    units_by_age = dict(history.groupBy("age").agg(F.sum("units")).collect())
    totals = np.zeros(7 * math.ceil(max(units_by_age, default=1) / 7))
    for age, units in units_by_age.items():
        totals[-age] = units

    decayed_units = F.col("units") * 0.5 ** (F.col("age") / _SHARE_HALF_LIFE_DAYS)
    weights = history.groupBy(CATEGORY_COLUMN).agg(F.sum(decayed_units).alias("weight"))
    share = F.coalesce(
        F.try_divide("weight", weights.agg(F.sum("weight")).scalar()), F.lit(0.0)
    )
    total_forecast = F.posexplode(F.lit(extrapolate_series(totals, horizon))).alias(
        "step", "total"
    )
    category_steps = weights.select(
        CATEGORY_COLUMN, share.alias("share"), total_forecast
    )
    forecasts = category_steps.withColumn(
        "forecast_date", F.date_add(F.lit(start), F.col("step"))
    )
    actuals = daily_units.toDF(CATEGORY_COLUMN, "forecast_date", "actual_units")
    return forecasts.join(actuals, [CATEGORY_COLUMN, "forecast_date"], "left").select(
        CATEGORY_COLUMN,
        "forecast_date",
        or_zero("actual_units"),
        (F.col("share") * F.col("total")).alias("forecast_units"),
    )
