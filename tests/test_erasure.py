import base64

from tests.support import assert_same_rows, change, record, write_tables
from tillflow import Shop
from tillflow.catalog import CUSTOMERS, ORDERS
from tillflow.plans import erasure


def erased(spark, shop: Shop, output_dir) -> Shop:
    erasure.erase_accounts(
        shop, erasure.find_closed_accounts(shop.change_log), str(output_dir)
    )
    return Shop(spark, output_dir)


def test_erasure_removes_only_pii_and_is_idempotent(spark, tmp_path):
    # Synthetic change event: an order is reassigned from a closed account to an open one.
    change_template = '{"payload": {"before": {"Customer_Id" : %s, "price": 7.00}, "after": {"customer_id": "open"}}}'
    record_template = (
        '{"customer_id": %s, "customer_city": %s, "note": {"customer_city": "stays"}}'
    )
    tables = {
        "shop_customers": [
            {"customer_id": "gone", "customer_city": "lisa"},
            {"customer_id": "open"},
        ],
        "shop_orders": [
            {"order_id": "o", "customer_id": "gone"},
            {"order_id": "p", "customer_id": "open"},
        ],
        "stream_records": [
            record(1, "any", record_template % ('"gone"', '"lisa"')),
            record(2, "any", '{"customer_id": "gone"'),
        ],
        "change_log": [
            change(CUSTOMERS, "d", 5, {"customer_id": "gone"}),
            change(ORDERS, "u", 1, {"order_id": "o"})
            | {"record_content": change_template % '"gone"'},
        ],
    }
    redacted_shop = erased(
        spark, Shop(spark, write_tables(tmp_path / "data", tables)), tmp_path / "once"
    )
    assert_same_rows(redacted_shop.customers.select("customer_id"), [("open",)])
    assert_same_rows(
        redacted_shop.orders.select("order_id", "customer_id"),
        [("o", None), ("p", "open")],
    )
    assert base64.b64decode(
        redacted_shop.records.orderBy("sequence_number").head().data
    ).decode() == record_template % ("null", "null")
    contents = {row.record_content for row in redacted_shop.change_log.collect()}
    assert contents == {
        tables["change_log"][0]["record_content"],
        change_template % "null",
    }
    assert_same_rows(
        spark.read.parquet(redacted_shop.path(erasure.UNSEARCHED_CONTENT)),
        [("stream_records", "2")],
    )
    assert spark.read.parquet(
        erased(spark, redacted_shop, tmp_path / "twice").path(erasure.ERASURES)
    ).isEmpty()
