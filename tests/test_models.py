from collections import defaultdict
from datetime import date

import pytest

from tests.support import assert_same_rows, collect_rows, utc, write_tables
from tillflow import Shop
from tillflow.plans import models
from tillflow.queries import sql_statements
from tillflow.queries.dates import RUN_DATE


def test_marts_match_hand_computed_results(spark, tmp_path):
    # order_id: (customer_id, delivery time, payment values, product IDs)
    orders = {
        "first_second": (
            "north",
            utc(2024, 5, 31),
            [1.0, 0.005],
            ["ball", "ball", "kite"],
        ),
        "last_second": (
            "south",
            utc(2024, 6, 30, 23, 59, 59),
            [2.0],
            ["ball", "novel", "unknown"],
        ),
        "unvalued": ("island", utc(2024, 6, 15), [None], []),
        "unpaid": ("hill", utc(2024, 6, 15), [], []),
        "too_early": ("north", utc(2024, 5, 30, 23, 59, 59), [100.0], ["doll"]),
        "too_late": ("north", utc(2024, 7, 1), [100.0], ["doll"]),
        "undelivered": ("north", None, [100.0], ["doll"]),
    }
    cities = {"north": "twin", "south": "twin", "island": "isle", "hill": "top"}
    categories = {
        "ball": "toys",
        "kite": "toys",
        "doll": "toys",
        "novel": "untranslated",
    }
    tables = defaultdict(list)
    for order_id, (customer, delivered_at, values, products) in orders.items():
        key = {"order_id": order_id}
        tables["shop_orders"].append(
            {
                **key,
                "customer_id": customer,
                "order_delivered_customer_date": delivered_at,
            }
        )
        tables["shop_payments"] += [
            {**key, "payment_sequential": i, "payment_value": v}
            for i, v in enumerate(values)
        ]
        tables["shop_items"] += [
            {**key, "order_item_id": i, "product_id": p} for i, p in enumerate(products)
        ]
    tables["shop_customers"] = [
        {"customer_id": c, "customer_city": cities[c], "customer_state": c}
        for c in cities
    ]
    tables["shop_products"] = [
        {"product_id": p, "product_category_name": name}
        for p, name in categories.items()
    ]
    tables["product_categories"] = [
        {"product_category_name": "toys", "product_category_name_english": "Toys"}
    ]

    built_models = models.build(
        models.mart_models(RUN_DATE), Shop(spark, write_tables(tmp_path, tables)).named
    )
    assert {row[0] for row in collect_rows(built_models[models.ORDERS_MODEL])} == set(
        list(orders)[:4]
    )
    assert collect_rows(built_models[models.CATEGORY_MODEL]) == [("Toys", 2)]
    assert collect_rows(built_models[models.CITY_MODEL]) == [
        ("isle", None),
        ("twin", 3.01),
    ]


@pytest.mark.parametrize("as_tables", [(), models.MARTS])
def test_models_build_in_dependency_order_and_replace_previous_build(
    spark, awkward, lake, as_tables
):
    for run_date in (date(2024, 4, 30), RUN_DATE):
        with lake.transaction() as transaction:
            models.build(
                models.mart_models(run_date, as_tables)[::-1],
                Shop(spark, awkward.folder).named,
                transaction,
            )
    assert lake.snapshot().names() == sorted(as_tables)
    for name in models.MARTS:
        assert_same_rows(
            spark.table(name), collect_rows(awkward.sql(sql_statements()[name]))
        )


def test_builds_only_selected_model_and_its_dependencies(spark, awkward):
    built_models = models.build(
        models.mart_models(RUN_DATE),
        Shop(spark, awkward.folder).named,
        only=[models.CITY_MODEL],
    )
    assert list(built_models) == [models.ORDERS_MODEL, models.CITY_MODEL]


def test_table_materialization_requires_transaction(spark, awkward):
    with pytest.raises(ValueError, match="starter_table"):
        models.build(models.STARTER_MODELS, Shop(spark, awkward.folder).named)


def test_runs_column_tests_declared_by_model(spark):
    column_tests = {"id": ["unique", "not_null"], "parity": ["unique"]}
    model_defs = [
        models.Model(
            "numbers",
            [],
            lambda: spark.range(3).selectExpr("id", "id % 2 AS parity"),
            column_tests,
        )
    ]
    results_df = models.run_tests(
        model_defs, models.build(model_defs, spark.table)
    ).select("column_name", "test_name", "failures")
    assert_same_rows(
        results_df,
        [("id", "unique", 0), ("id", "not_null", 0), ("parity", "unique", 1)],
    )
