"""A Spark data platform for an online shop: ingestion, CDC replication, loyalty points and data marts."""

from tillflow.session import build_session
from tillflow.sources.lake import Lake
from tillflow.sources.shop import Shop

__all__ = ["Lake", "Shop", "build_session"]
