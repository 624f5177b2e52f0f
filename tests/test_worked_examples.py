"""Check queries against hand-computed results on a five-order dataset covering ties, nulls and boundary values."""

import base64
import json
from datetime import date, timedelta

import pytest

from tests.support import assert_same_rows, record, collect_rows, utc, write_tables
from tillflow.catalog import ORDERS
from tillflow.queries import all_queries

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def minute(offset: int):
    return utc(2024, 6, 1, 0, offset)


def days(start_date: date, end_date: date, *values) -> list[tuple]:
    return [
        (start_date + timedelta(days=offset), *values)
        for offset in range((end_date - start_date).days + 1)
    ]


SHOP = {
    "shop_customers": rows(
        "customer_id customer_unique_id customer_city customer_state reward_points",
        ("a", "person", "lisa", "N", 5),
        ("b", "person", "lisa", "S", None),
        ("c", None, None, None, 0),
    ),
    "shop_sellers": rows(
        "seller_id seller_state", ("s", "N"), ("t", None), ("idle", "N")
    ),
    "shop_products": rows(
        "product_id product_category_name",
        ("novel", ""),
        *((name, "toys") for name in ("ball", "kite", "top1", "top2", "top3", "top4")),
    ),
    "product_categories": rows(
        "product_category_name product_category_name_english",
        ("toys", "Toys"),
        ("toys", "Toys"),
        ("toys", None),
        (None, "Toys"),
    ),
    # o1 is at the window start and o4 is just before it. o2 matures and o3 is delivered exactly at the run time.
    "shop_orders": rows(
        "order_id customer_id order_purchase_timestamp order_delivered_customer_date "
        "order_estimated_delivery_date order_delivered_carrier_date",
        (
            "o1",
            "a",
            utc(2024, 5, 29),
            utc(2024, 5, 31),
            utc(2024, 5, 30, 23, 59, 59),
            utc(2024, 5, 30),
        ),
        ("o2", "b", utc(2024, 6, 16, 12), utc(2024, 6, 20, 12), utc(2024, 6, 20)),
        ("o3", "a", utc(2024, 6, 28), utc(2024, 6, 30, 12)),
        ("o4", "c", None, utc(2024, 5, 30, 23, 59, 59)),
        ("o5", "stranger", utc(2024, 6, 1)),
    ),
    "shop_items": rows(
        "order_id order_item_id product_id seller_id price freight_value shipping_limit_date",
        ("o1", 1, "ball", "s", 10.0, 2.5, utc(2024, 5, 30)),
        ("o1", 2, "ball", "s", 10.0, 2.5, utc(2024, 5, 29, 23, 59, 59)),
        ("o2", 1, "kite", "t", 30.005),
        ("o2", 2, "novel", "s"),
        *(("o3", i, f"top{i}", "t", 1.0) for i in (4, 3, 2, 1)),
        ("lost", 1, "ghost", None, 1.0),
    ),
    "shop_payments": rows(
        "order_id payment_sequential payment_value",
        *(
            ("o1", 1, 25.0),
            ("o2", 1, 35.0),
            ("o2", 2, None),
            ("o3", 1, 15.0),
            ("o3", 2, -12.0),
            ("o4", 1, None),
        ),
    ),
    "shop_reviews": rows(
        "review_id order_id review_score review_answer_timestamp",
        ("r2", "o1", 5, utc(2024, 6, 1)),
        ("r1", "o1", 1, utc(2024, 6, 1)),
        ("r1", "o2"),
    ),
    "change_log": rows(
        "topic topic_partition topic_offset arrived_at record_key record_content",
        (ORDERS.topic, 0, 1, minute(1), "k", "{}"),
        (ORDERS.topic, 0, 1, minute(1), "k", "{}"),
        (ORDERS.topic, 0, 2, minute(7), "k", None),
        (ORDERS.topic, 0, 5, minute(3), None, "{"),
        (ORDERS.topic, 1, 9, minute(4), "K", "{}"),
        (ORDERS.topic.lower(), 0, 0, minute(5), "k", "{}"),
        (ORDERS.topic.lower(), 0, 2, minute(6), "k", "{}"),
    ),
    "stream_records": [
        *(
            record(number, "sellers", {}, utc(2024, 6, 1, 0, 0, 9))
            for number in [0, *range(501)]
        ),
        record(501, "sellers", {}, utc(2024, 6, 1, 0, 0, 10)),
        record(502, "sellers", {}, utc(2024, 6, 2)),
    ],
}

EXPECTED = {
    "starter_models_build": [
        ("starter_table", "table", 5, 1, 2),
        ("starter_filtered", "view", 2, 1, 0),
        ("starter_not_null", "view", 3, 1, 0),
    ],
    "build_and_test_models": [
        (f"previous_month_{model}", test, column, row_count, failures, not failures)
        for test in ("unique", "not_null")
        for model, column, row_count, failures in (
            ("orders", "order_id", 3, 0),
            ("category_sales", "product_category_name_english", 3, 1),
            ("city_revenue", "customer_city", 1, 0),
        )
    ],
    "previous_month_category_units": [
        ("toys", "Toys", 7),
        ("toys", "Toys", 7),
        ("toys", None, 7),
    ],
    "top_products_per_category": [
        ("", 1, "novel", 1, 1.0),
        ("toys", 1, "ball", 2, 2 / 7),
        *(
            ("toys", rank, name, 1, 1 / 7)
            for rank, name in enumerate(["kite", "top1", "top2", "top3"], start=2)
        ),
    ],
    "check_unique_columns": [
        ("shop_customers", "customer_unique_id", "person", 2),
        ("shop_reviews", "review_id", "r1", 2),
        ("shop_reviews", "order_id", "o1", 2),
        ("product_categories", "product_category_name", "toys", 3),
        ("product_categories", "product_category_name_english", "Toys", 3),
    ],
    "check_references": [
        ("shop_orders", "customer_id", "stranger", 1),
        ("shop_items", "order_id", "lost", 1),
        ("shop_items", "product_id", "ghost", 1),
        ("shop_products", "product_category_name", "", 1),
    ],
    "check_payments_against_items": [
        ("o2", "overpaid", 30.01, 35.0, 4.99),
        ("o3", "underpaid", 4.0, 3.0, -1.0),
        ("o4", "no_items", None, 0.0, 0.0),
        ("lost", "no_payments", 1.0, None, -1.0),
    ],
    "city_revenue_daily_backfill": [
        *days(date(2024, 5, 30), date(2024, 6, 29), None, 1, None),
        *days(date(2024, 5, 31), date(2024, 6, 19), "lisa", 1, 25.0),
        *days(date(2024, 6, 20), date(2024, 6, 29), "lisa", 2, 60.0),
        (date(2024, 6, 30), "lisa", 3, 63.0),
    ],
    "customer_cohort_retention": [(MAY, 0, 1, 1, 1.0), (MAY, 1, 1, 1, 1.0)],
    "delivery_times_by_route": [
        ("N", "N", 1, 2.0, 2.0, 1),
        ("N", "S", 1, 4.0, 4.0, 0),
        (None, "S", 1, 4.0, 4.0, 0),
        (None, "N", 1, 2.5, 2.5, 0),
    ],
    "monthly_revenue_rollup": [
        ("city", MAY, "N", "lisa", 1, 1, 25.0),
        ("city", MAY, None, None, 1, 1, None),
        ("city", JUNE, "S", "lisa", 1, 1, 35.0),
        ("city", JUNE, "N", "lisa", 1, 1, 3.0),
        ("state", MAY, "N", None, 1, 1, 25.0),
        ("state", MAY, None, None, 1, 1, None),
        ("state", JUNE, "S", None, 1, 1, 35.0),
        ("state", JUNE, "N", None, 1, 1, 3.0),
        ("month", MAY, None, None, 2, 2, 25.0),
        ("month", JUNE, None, None, 2, 2, 38.0),
        ("total", None, None, None, 4, 3, 63.0),
    ],
    "order_fact_table": [
        ("o1", "a", None, "lisa", "N", date(2024, 5, 29), 2, 2, 1, 20.0, 5.0, 25.0, 5),
        (
            "o2",
            "b",
            None,
            "lisa",
            "S",
            date(2024, 6, 16),
            4,
            2,
            2,
            30.01,
            None,
            35.0,
            None,
        ),
        (
            "o3",
            "a",
            None,
            "lisa",
            "N",
            date(2024, 6, 28),
            2,
            4,
            2,
            4.0,
            None,
            3.0,
            None,
        ),
        ("o4", "c", None, None, None, None, None, 0, 1, None, None, None, None),
        ("o5", "stranger", None, None, None, JUNE, None, 0, 0, None, None, None, None),
    ],
    "points_ledger_backfill": [
        ("o1", "a", utc(2024, 6, 10, 12), 2, 2),
        ("o2", "b", utc(2024, 6, 30, 12), 4, 4),
    ],
    "points_pending_by_customer": [("a", 5, 1, 1, utc(2024, 7, 10, 12))],
    "seller_scorecard": [
        ("s", "N", 3, 2, 20.0, 1, 2, 3.0),
        ("t", None, 5, 2, 34.01, 0, 0, None),
        ("idle", "N", 0, 0, None, 0, 0, None),
    ],
    "allocate_payments_to_items": [
        ("o1", 1, "ball", "s", 1250),
        ("o1", 2, "ball", "s", 1250),
        ("o2", 1, "kite", "t", 3500),
        ("o2", 2, "novel", "s", 0),
        *(("o3", i, f"top{i}", "t", 75) for i in (1, 2, 3, 4)),
        ("o4", None, None, None, 0),
        ("lost", 1, "ghost", None, 0),
    ],
    "route_change_topics": [
        (ORDERS.topic, "ORDERS_CDC", 5, 4, 2, 1, minute(1), minute(7)),
        (ORDERS.topic.lower(), None, 2, 2, 1, 0, minute(5), minute(6)),
    ],
    "change_log_offset_gaps": [
        (ORDERS.topic, 0, 3, 4, 2, minute(7), minute(3)),
        (ORDERS.topic.lower(), 0, 1, 1, 1, minute(5), minute(6)),
    ],
    "ingest_batching_savings": [
        (JUNE, 1, 100, 502, 7, 100, 502 / 7),
        (JUNE, 10, 500, 502, 3, 500, 502 / 3),
        (JUNE, 60, 500, 502, 2, 500, 251.0),
        (JUNE, 60, 10_000, 502, 1, 502, 502.0),
        *(
            (date(2024, 6, 2), *setting, 1, 1, 1, 1.0)
            for setting in ((1, 100), (10, 500), (60, 500), (60, 10_000))
        ),
    ],
}


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("five_orders"), SHOP)
    return lambda name: all_queries()[name](spark, str(folder))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(result_of, name):
    assert_same_rows(result_of(name), EXPECTED[name])


def test_not_null_check_rejects_nulls_but_allows_empty_strings_and_zeros(result_of):
    columns = {
        row[:2]: row[2:] for row in collect_rows(result_of("check_not_null_columns"))
    }
    assert len(columns) == 48
    assert columns["shop_products", "product_category_name"] == (7, 0, 1, True)
    assert columns["product_categories", "product_category_name"] == (4, 1, 0, False)
    assert columns["shop_customers", "reward_points"] == (3, 1, 0, False)


def test_every_row_is_published_with_explicit_nulls(result_of):
    published = [
        (*row[:2], json.loads(base64.b64decode(row[2])))
        for row in collect_rows(result_of("publish_record_stream"))
    ]
    assert len(published) == 40
    assert (
        "product_categories",
        "",
        {"product_category_name": None, "product_category_name_english": "Toys"},
    ) in published
    (item,) = (
        fields for table, key, fields in published if (table, key) == ("items", "o1|2")
    )
    assert (item["order_item_id"], item["shipping_limit_date"]) == (
        2,
        "2024-05-29 23:59:59",
    )
