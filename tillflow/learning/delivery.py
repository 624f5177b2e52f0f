"""Predict delivery time in days with ridge regression on features available at purchase time."""

from __future__ import annotations

import math
import sys
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.clock import elapsed_days, timestamp_lit
from tillflow.operators.marts import DELIVERED_AT_COLUMN
from tillflow.operators.reports import ESTIMATED_DELIVERY_COLUMN, PURCHASED_AT_COLUMN
from tillflow.sources.lake import Lake

_MODEL_NAME = "delivery_model"
_LOCATION_FEATURES = ["route", "origin", "destination"]
_NUMERIC_FEATURES = [
    "same_state",
    "promise_known",
    "log_promise",
    "log_weight",
    "log_units",
]
_LOG_OF_LARGEST_DOUBLE = math.floor(math.log(sys.float_info.max))


def _signed_log(value: Column) -> Column:
    """Apply a sign-preserving ``log1p`` transform, mapping null to 0."""
    return F.coalesce(F.signum(value) * F.log1p(F.abs(value)), F.lit(0.0))


def build_order_features(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Build the features and ``actual_days`` target for each order, using the first item's seller as the origin."""
    item_summary_df = (
        items.join(products, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.min_by("seller_id", "order_item_id").alias("seller_id"),
            F.max("product_weight_g").alias("weight"),
            F.count("*").alias("units"),
        )
    )
    with_seller_df = orders.join(item_summary_df, "order_id", "left").join(
        sellers, "seller_id", "left"
    )
    enriched_df = with_seller_df.join(customers, "customer_id", "left")
    origin, destination = (
        F.format_string("[%s]", name) for name in ("seller_state", "customer_state")
    )
    actual_days = elapsed_days(PURCHASED_AT_COLUMN, DELIVERED_AT_COLUMN)
    estimated_days = elapsed_days(PURCHASED_AT_COLUMN, ESTIMATED_DELIVERY_COLUMN)
    return enriched_df.select(
        "order_id",
        PURCHASED_AT_COLUMN,
        DELIVERED_AT_COLUMN,
        F.when(actual_days >= 0, actual_days).alias("actual_days"),
        F.concat_ws(">", origin, destination).alias("route"),
        origin.alias("origin"),
        destination.alias("destination"),
        (F.col("seller_state") == F.col("customer_state"))
        .eqNullSafe(True)
        .alias("same_state"),
        estimated_days.isNotNull().alias("promise_known"),
        _signed_log(estimated_days).alias("log_promise"),
        _signed_log(F.col("weight")).alias("log_weight"),
        _signed_log(F.col("units")).alias("log_units"),
    )


def train(
    lake: Lake, features_df: DataFrame, delivered_before: datetime
) -> PipelineModel | None:
    """Fit the model and save it to the lake. Return None if the training set is empty.

    The target is log-transformed, so predictions reflect the typical duration rather than the mean.
    Routes and states are one-hot encoded, and values not seen in training contribute nothing.
    """
    train_df = features_df.filter(
        F.col(DELIVERED_AT_COLUMN) < timestamp_lit(delivered_before)
    ).dropna(subset=["actual_days"])
    if train_df.isEmpty():
        return None
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in _LOCATION_FEATURES]
        for suffix in ("index", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=_LOCATION_FEATURES, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*one_hot_cols, *_NUMERIC_FEATURES], outputCol="features"
        ),
        LinearRegression(regParam=0.02),
    ]
    model = Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.log1p("actual_days"))
    )
    with lake.transaction() as transaction:
        transaction.marks[_MODEL_NAME] = model_path = transaction.new_folder(
            _MODEL_NAME
        )
        model.save(model_path)
    return model


def load(lake: Lake) -> PipelineModel | None:
    """Load the most recently trained model from the lake, or return None if there is none."""
    model_path = lake.snapshot().marks.get(_MODEL_NAME)
    return PipelineModel.load(model_path) if model_path else None


def predict(model: PipelineModel | None, features_df: DataFrame) -> DataFrame:
    """Return ``predicted_days`` for each order, along with ``actual_days`` for delivered orders."""
    if model is None:
        return features_df.select(
            "order_id",
            "actual_days",
            F.lit(None).cast("double").alias("predicted_days"),
        )
    predicted_days = F.greatest(
        F.expm1(F.least("prediction", F.lit(_LOG_OF_LARGEST_DOUBLE))), F.lit(0.0)
    )
    return model.transform(features_df).select(
        "order_id", "actual_days", predicted_days.alias("predicted_days")
    )
