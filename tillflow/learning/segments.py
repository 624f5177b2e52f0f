"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.clock import as_utc, timestamp_lit, utc_date
from tillflow.functions.money import round_to_cents
from tillflow.operators.marts import aggregate_order_payments
from tillflow.operators.reports import PURCHASED_AT_COLUMN
from tillflow.session import materialize

RFM_FEATURES = ["recency_days", "orders", "spend"]
_CONSTANT_FEATURE_TOLERANCE = 1e-9


def compute_customer_rfm(
    orders: DataFrame, payments: DataFrame, customers: DataFrame, as_of: datetime
) -> DataFrame:
    """Return days since last order, order count and spend for each known customer with orders up to ``as_of``."""
    order_payments = orders.filter(
        F.col(PURCHASED_AT_COLUMN) <= timestamp_lit(as_of)
    ).join(aggregate_order_payments(payments), "order_id", "left")
    rfm = order_payments.groupBy("customer_id").agg(
        F.datediff(
            F.lit(as_utc(as_of).date()), utc_date(F.max(PURCHASED_AT_COLUMN))
        ).alias("recency_days"),
        F.count("*").alias("orders"),
        F.greatest(round_to_cents(F.sum("paid")), F.lit(0.0)).alias("spend"),
    )
    return rfm.join(customers, "customer_id", "left_semi")


def segment(rfm: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a ``segment`` column, numbered from 0 by ascending spend. Features are log-transformed and standardized."""
    rfm = materialize(rfm)
    log_features = [F.log1p(name) for name in RFM_FEATURES]
    moments = [
        F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features
    ]
    count, *stats = rfm.agg(F.count("*"), *moments).head()
    if not count:
        return rfm.withColumn("segment", F.lit(0))
    scaled = [
        (
            (feature - mean) / stddev
            if stddev > _CONSTANT_FEATURE_TOLERANCE
            else F.lit(0.0)
        )
        for feature, (mean, stddev) in zip(log_features, stats)
    ]
    features = rfm.withColumn("features", array_to_vector(F.array(*scaled)))

    model = KMeans(k=num_segments, seed=1, maxIter=20, tol=0.02).fit(features)
    clusters_by_spend = sorted(
        range(len(model.clusterCenters())),
        key=lambda cluster: model.clusterCenters()[cluster][-1],
    )
    segment_id = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features).select(
        *rfm.columns, segment_id.cast("int").alias("segment")
    )
