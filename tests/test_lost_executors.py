"""Jobs give the same results when all that the executors hold is lost on the way."""

import pytest
from pyspark.sql import functions as F

from tests.brute_force import changes, exports, records
from tests.support import assert_same_rows
from tillflow.queries import all_queries
from tillflow.session import materialize
from tillflow.sources.lake import Transaction


def simulate_executor_loss(spark) -> None:
    """Forget every shuffle output and cached block, as Spark does when the executors that hold them die."""
    context = spark.sparkContext._jsc
    environment = context.sc().env()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    for rdd_id in list(context.getPersistentRDDs().keys()):
        environment.blockManager().master().removeRdd(rdd_id, True)


def test_a_loss_forces_recomputation_of_all_but_materialized_rows(spark):
    clock = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime"))
    cached = spark.range(1).select(clock).repartition(2).persist()
    kept = materialize(cached)
    before = cached.collect()
    simulate_executor_loss(spark)
    assert cached.select("*").collect() != before == kept.collect()
    cached.unpersist()


@pytest.mark.parametrize(
    "expected",
    [
        exports.load_exports_to_tables,
        records.ingest_atomic_batches,
        changes.replica_incremental_merge,
        changes.customer_history_versions,
        changes.link_customer_accounts,
    ],
)
def test_losses_before_writes_and_before_the_result_change_nothing(
    spark, awkward, small_groups, monkeypatch, expected
):
    submit = Transaction._submit

    def lose_and_submit(transaction, *arguments, **options):
        if not transaction._pending:
            simulate_executor_loss(spark)
        submit(transaction, *arguments, **options)

    monkeypatch.setattr(Transaction, "_submit", lose_and_submit)
    result = all_queries()[expected.__name__](spark, awkward.folder)
    simulate_executor_loss(spark)
    assert_same_rows(result, expected(awkward))
