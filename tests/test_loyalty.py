from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.brute_force import records as brute_force
from tests.support import assert_same_rows, collect_rows, write_tables
from tillflow import Shop
from tillflow.catalog import CUSTOMERS
from tillflow.plans import daily, ingest, loyalty, models
from tillflow.queries import sql_statements
from tillflow.queries.dates import RUN_CLOCK

SECOND = timedelta(seconds=1)


def test_points_are_awarded_once_on_the_day_an_order_becomes_eligible(
    spark, lake, tmp_path
):
    ten_days = timedelta(hours=240)
    eleven_days = timedelta(hours=264)
    # customer_id: (balance, time since delivery, payment values)
    cases = {
        "halves": (100, ten_days, [25.0, 25.0, 35.0]),
        "refund": (10, eleven_days - SECOND, [-30.0, None]),
        "no_balance": (None, ten_days, [50.0]),
        "yesterday": (1, eleven_days, [50.0]),
        "tomorrow": (2, ten_days - SECOND, [50.0]),
    }
    tables = {"shop_customers": [], "shop_orders": [], "shop_payments": []}
    for name, (balance, age, values) in cases.items():
        ids = {"customer_id": name, "order_id": name}
        tables["shop_customers"].append(
            {**ids, "customer_city": "unchanged", "reward_points": balance}
        )
        tables["shop_orders"].append(
            {**ids, "order_delivered_customer_date": RUN_CLOCK - age}
        )
        tables["shop_payments"] += [
            {**ids, "payment_sequential": i, "payment_value": v}
            for i, v in enumerate(values)
        ]
    shop = Shop(spark, write_tables(tmp_path / "shop", tables))

    def award_and_get_balances(run_time) -> dict:
        loyalty.run_award(lake, shop, run_time)
        customers_df = lake.read(CUSTOMERS.stored_name).filter(
            F.col("customer_city") == "unchanged"
        )
        return dict(collect_rows(customers_df.select("customer_id", "reward_points")))

    expected = {
        "halves": 108,
        "refund": 7,
        "no_balance": None,
        "yesterday": 1,
        "tomorrow": 2,
    }
    assert award_and_get_balances(RUN_CLOCK) == expected
    assert award_and_get_balances(RUN_CLOCK) == expected
    assert award_and_get_balances(RUN_CLOCK + timedelta(hours=1)) == expected | {
        "tomorrow": 7
    }
    assert award_and_get_balances(RUN_CLOCK + timedelta(days=1)) == expected | {
        "tomorrow": 7
    }


def test_balance_type_is_preserved_and_points_are_held_on_overflow(
    spark, lake, tmp_path
):
    near_int_max, day = 2**31 - 3, timedelta(days=1)
    tables = {
        "shop_customers": [{"customer_id": "c", "reward_points": near_int_max}],
        "shop_orders": [],
        "shop_payments": [],
    }
    for i, value in enumerate([50.0, -40.0]):
        delivered_at = RUN_CLOCK + (i - 10) * day
        tables["shop_orders"].append(
            {
                "order_id": str(i),
                "customer_id": "c",
                "order_delivered_customer_date": delivered_at,
            }
        )
        tables["shop_payments"].append(
            {"order_id": str(i), "payment_sequential": 1, "payment_value": value}
        )
    shop = Shop(spark, write_tables(tmp_path / "shop", tables))
    for run_time, stored_points, held_points in (
        (RUN_CLOCK, near_int_max, 5),
        (RUN_CLOCK + day, near_int_max + 1, 0),
    ):
        loyalty.run_award(lake, shop, run_time)
        assert lake.read(CUSTOMERS.stored_name).dtypes == shop.customers.dtypes
        assert lake.read(CUSTOMERS.stored_name).head().reward_points == stored_points
        assert collect_rows(lake.read(loyalty.HELD_POINTS)) == (
            [("c", held_points)] if held_points else []
        )
        assert (
            loyalty.read_balances(lake.snapshot()).head().reward_points
            == stored_points + held_points
        )


def test_incremental_ledger_backfill_matches_full_backfill(spark, awkward, lake):
    shop = Shop(spark, awkward.folder)
    for run_time in (RUN_CLOCK - timedelta(days=30), RUN_CLOCK, RUN_CLOCK):
        loyalty.backfill_ledger(
            lake, shop.orders, shop.payments, shop.customers, run_time
        )
    expected = collect_rows(awkward.sql(sql_statements()["points_ledger_backfill"]))
    assert_same_rows(loyalty.read_ledger(lake.snapshot()), expected)

    loyalty.run_award(lake, shop, RUN_CLOCK)
    last_run_entries = [
        entry[:-1] for entry in expected if entry[2].date() == RUN_CLOCK.date()
    ]
    assert last_run_entries
    assert_same_rows(
        loyalty.read_awarded_orders(lake.snapshot(), RUN_CLOCK), last_run_entries
    )


def test_daily_pipeline_resumes_from_failed_stage(spark, awkward, lake, monkeypatch):
    def fail(*_):
        raise OSError("the cluster is away")

    shop = Shop(spark, awkward.folder)
    for module, stage in ((loyalty, "award_points"), (models, "build")):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(module, stage, fail)
            daily.run_daily_pipeline(lake, shop, RUN_CLOCK)
    for _ in range(2):
        assert_same_rows(
            daily.run_daily_pipeline(lake, shop, RUN_CLOCK),
            brute_force.daily_shop_run(awkward),
        )
    assert lake.read(ingest.LOAD_LOG).agg(F.sum("delivered")).head()[0] == len(
        awkward.rows("stream_records")
    )
    assert {*models.MARTS, ingest.DEAD_LETTERS} <= set(lake.snapshot().names())
