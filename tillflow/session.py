"""Spark session configuration and the shared directory for checkpoints and scratch data."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_PUSHDOWN_IN_VALUES = 500

# Required for correct results. Applied to every session passed to a job.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A type mismatch in one JSON field must not null out its sibling fields.
    "spark.sql.json.enablePartialResults": "true",
    # Duplicate field names in a record must not fail the job.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}
# Performance tuning that does not affect results. Applied only where the session has no explicit value.
PREFERRED_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE choose the partition count of a cached micro-batch based on its size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike legacy INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Parquet skips pages by individual value for IN lists up to this size. Longer lists use only the min/max range.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHDOWN_IN_VALUES),
    # Apply per-group top-N limits before the shuffle, for N up to this threshold.
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
}
# Optional defaults. Applied only to sessions created by build_session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Micro-batches are mostly JSON text, so cache compression costs time without saving memory.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch runs the same plans. These two settings avoid recompiling the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tillflow").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings and any unset preferred settings to an existing session."""
    missing_settings = {
        name: value
        for name, value in PREFERRED_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in (missing_settings | REQUIRED_SETTINGS).items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors (``spark.checkpoint.dir``).

    Only local sessions may leave it unset. They fall back to a temporary directory that is removed at exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillflow-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_stats(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet so that Spark has size statistics and broadcasts it only if it is small."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
