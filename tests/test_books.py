from datetime import date, timedelta

from tests.brute_force import changes as brute_force
from tests.support import assert_same_rows, change, make_df, utc, write_tables
from tillflow.catalog import ORDERS, PAYMENTS
from tillflow.cli import main
from tillflow.plans.books import REVENUE_JOURNAL, close_books

DELIVERY_DATE = date(2024, 5, 31)


def june(day: int) -> date:
    return date(2024, 6, day)


def order(arrival_day: int, order_id: str) -> dict:
    row = {
        "order_id": order_id,
        "order_delivered_customer_date": f"{DELIVERY_DATE} 10:00:00",
    }
    return change(ORDERS, "c", 1, row) | {"arrived_at": utc(2024, 6, arrival_day)}


def make_payment_change(
    arrival_day: int, op: str, ts_ms: int, order_id: str, amount: float, number: int = 1
) -> dict:
    row = {"order_id": order_id, "payment_sequential": number, "payment_value": amount}
    return change(PAYMENTS, op, ts_ms, row) | {
        "arrived_at": utc(2024, 6, arrival_day, 23, 59, 59)
    }


def test_incremental_closes_match_full_journal_recompute(spark, dataset, lake):
    rows = dataset.rows("change_log")
    days = sorted({row["arrived_at"].date() for row in rows})
    start_date = date.min
    for close_date in [*days[len(days) // 3 :: len(days) // 3 + 1], *days[-1:]]:
        new_rows = [row for row in rows if row["arrived_at"].date() >= start_date]
        close_books(lake, make_df(spark, "change_log", new_rows), close_date)
        start_date = close_date + timedelta(days=1)
    close_books(lake, make_df(spark, "change_log", rows))
    assert_same_rows(
        lake.read(REVENUE_JOURNAL), brute_force.revenue_journal_from_log(dataset)
    )


def test_later_closes_append_adjustments_without_modifying_earlier_entries(spark, lake):
    original_payment = make_payment_change(1, "c", 1, "from", 7.0)
    first_batch = [
        *(order(1, order_id) for order_id in ("from", "to", "refunded", "slow")),
        original_payment,
        make_payment_change(1, "c", 1, "slow", 1.0),
    ]
    first_batch += [
        make_payment_change(1, "c", 1, "refunded", 5.0),
        make_payment_change(2, "d", 3, "refunded", 5.0),
    ]
    reassigned_payment = make_payment_change(3, "u", 2, "to", 7.0) | {
        "record_key": original_payment["record_key"]
    }
    stale_update = make_payment_change(3, "u", 2, "refunded", 99.0)
    late_arriving_payment = make_payment_change(2, "c", 1, "slow", 2.0, number=2)
    second_batch = [
        reassigned_payment,
        stale_update,
        late_arriving_payment,
        make_payment_change(3, "c", 4, "refunded", 4.0, number=2),
    ]
    for messages in (first_batch, first_batch + second_batch):
        close_books(lake, make_df(spark, "change_log", messages))
    expected = [
        (june(1), "from", 7.0, 7.0, False),
        (june(1), "refunded", 5.0, 5.0, False),
        (june(1), "slow", 1.0, 1.0, False),
        (june(2), "refunded", 0.0, -5.0, True),
        (june(3), "from", 0.0, -7.0, True),
        (june(3), "to", 7.0, 7.0, False),
        (june(3), "refunded", 4.0, 4.0, True),
        (june(3), "slow", 3.0, 2.0, True),
    ]
    assert_same_rows(lake.read(REVENUE_JOURNAL).drop("delivery_date"), expected)


def test_close_command_closes_only_completed_days(lake, tmp_path):
    change_log = [
        order(1, "o"),
        make_payment_change(1, "c", 1, "o", 5.0),
        make_payment_change(2, "u", 2, "o", 6.0),
    ]
    data_dir = write_tables(tmp_path / "data", {"change_log": change_log})
    for _ in range(2):
        main(["close", str(data_dir), lake.root, "--clock", "2024-06-02T12:00"])
    assert lake.latest_version() == 1
    assert_same_rows(
        lake.read(REVENUE_JOURNAL), [(june(1), "o", DELIVERY_DATE, 5.0, 5.0, False)]
    )
