"""Predict product categories with Naive Bayes on log-transformed numeric features.

The model stores an integer count, sum and sum of squares per category and feature. A labelled product's
contribution can be subtracted exactly, giving leave-one-out predictions without label leakage.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillflow.catalog import PRODUCTS
from tillflow.session import materialize

MEASURES = [field.name for field in PRODUCTS.fields if field.type == "double"]
# Approximate number of categories sent to the executors per scoring pass.
CATEGORIES_PER_PAGE = 10_000

_UNITS_PER_LOG = 100
# Smooth each category's variance with two pseudo-observations at a standard deviation of 0.4 in log space.
_PSEUDO_PRODUCTS = 2
_PSEUDO_SPREAD = 0.4 * _UNITS_PER_LOG
# A Student's t likelihood with these degrees of freedom is robust to a single outlier, such as a data entry error.
_DEGREES_OF_FREEDOM = 5
_UNKNOWN_MEASURE = -math.log(10 * _UNITS_PER_LOG)
_SCORED_LABEL_TYPE = "struct<score double, label string>"


def _compute_label_stats(features_df: DataFrame) -> DataFrame:
    """Compute each label's product count and its per-feature count, sum and sum of squares."""
    feature_cols = [F.col(name) for name in MEASURES]
    return (
        features_df.dropna(subset=["label"])
        .groupBy("label")
        .agg(
            F.count("*").alias("products"),
            F.array(*map(F.count, feature_cols)).alias("counts"),
            F.array(*map(F.sum, feature_cols)).alias("totals"),
            F.array(*(F.sum(col * col) for col in feature_cols)).alias("squares"),
        )
    )


def _predict_best_category(categories: list[Row]) -> Column:
    """Return each product's top score and label among ``categories``. The label is null if none can be scored.

    Uses NumPy because Spark would interpret its higher-order functions once per product and category.
    """

    def score_category(
        category: Row, values: np.ndarray, is_member: np.ndarray
    ) -> np.ndarray:
        member_mask = is_member[:, None]
        count = np.array(category.counts, float) - member_mask
        total = np.array(category.totals, float) - member_mask * values
        sum_squares = np.array(category.squares, float) - member_mask * values**2
        mean = total / count
        variance = (
            sum_squares - total * mean + _PSEUDO_PRODUCTS * _PSEUDO_SPREAD**2
        ) / (count - 1 + _PSEUDO_PRODUCTS)
        log_likelihood = -np.log(variance) / 2 - (
            _DEGREES_OF_FREEDOM + 1
        ) / 2 * np.log1p((values - mean) ** 2 / (_DEGREES_OF_FREEDOM * variance))
        log_likelihood = np.select(
            [np.isnan(values), count == 0], [0.0, _UNKNOWN_MEASURE], log_likelihood
        )
        return np.log(category.products - is_member) + log_likelihood.sum(axis=1)

    @F.pandas_udf(_SCORED_LABEL_TYPE)
    def predict_batch(products: pd.DataFrame) -> pd.DataFrame:
        values = products[MEASURES].to_numpy(float, na_value=np.nan)
        best_scores = np.full(len(products), -np.inf)
        best_labels = np.full(len(products), None, object)
        for category in sorted(categories):
            with np.errstate(divide="ignore", invalid="ignore"):
                scores = score_category(
                    category,
                    values,
                    products["label"].isin([category.label]).to_numpy(),
                )
            is_best = np.isfinite(scores) & (scores >= best_scores)
            best_scores[is_best], best_labels[is_best] = scores[is_best], category.label
        return pd.DataFrame({"score": best_scores, "label": best_labels})

    return predict_batch(F.struct("label", *MEASURES))


def impute_categories(
    products: DataFrame, categories_per_page: int = CATEGORIES_PER_PAGE
) -> DataFrame:
    """Return each product's ``predicted_category`` and a ``filled_category`` that imputes only missing categories."""
    log_features = {
        name: F.round(F.log1p(F.abs(name)) * _UNITS_PER_LOG).cast("bigint")
        for name in MEASURES
    }
    features_df = products.withColumns(
        {"label": F.nullif("product_category_name", F.lit("")), **log_features}
    )
    label_stats_df = materialize(_compute_label_stats(features_df))

    num_pages = math.ceil(label_stats_df.count() / categories_per_page)
    scored_df = features_df.withColumn("best", F.lit(None).cast(_SCORED_LABEL_TYPE))
    for page in range(num_pages):
        page_best = _predict_best_category(
            label_stats_df.where(
                F.pmod(F.xxhash64("label"), F.lit(num_pages)) == page
            ).collect()
        )
        scored_df = (materialize(scored_df) if page else scored_df).withColumn(
            "best", F.greatest("best", page_best)
        )
    predicted_label = F.col("best.label")
    return scored_df.select(
        "product_id",
        "product_category_name",
        predicted_label.alias("predicted_category"),
        F.coalesce("label", predicted_label).alias("filled_category"),
    )
