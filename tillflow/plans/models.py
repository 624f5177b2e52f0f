"""Models: named queries that can depend on each other, are materialized as views or tables, and have column tests."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators import marts
from tillflow.operators.quality import column_test_failures
from tillflow.operators.skew import union_all
from tillflow.sources.inline import create_inline_df
from tillflow.sources.lake import Transaction

ORDERS_MODEL = "previous_month_orders"
CATEGORY_MODEL = "previous_month_category_sales"
CITY_MODEL = "previous_month_city_revenue"
MARTS = (ORDERS_MODEL, CATEGORY_MODEL, CITY_MODEL)
TEST_RESULTS = "model_test_results"
COLUMN_TESTS = ("unique", "not_null")


@dataclass(frozen=True)
class Model:
    """A model whose ``query`` is called with the upstream tables or models listed in ``reads``, in order.

    ``tests`` maps column names to the ``COLUMN_TESTS`` they should pass.
    """

    name: str
    reads: Sequence[str]
    query: Callable[..., DataFrame]
    tests: Mapping[str, Sequence[str]] = field(default_factory=dict)
    materialization: str = "view"

    def __post_init__(self):
        if unknown := {test for tests in self.tests.values() for test in tests} - set(
            COLUMN_TESTS
        ):
            raise ValueError(
                f"the model {self.name} names unknown tests: {sorted(unknown)}"
            )


def mart_models(run_date: date, as_tables: Collection[str] = ()) -> list[Model]:
    """Return the three mart models for ``run_date``, materialized as views unless listed in ``as_tables``."""
    models = [
        Model(
            ORDERS_MODEL,
            ["orders"],
            partial(marts.recent_orders, run_date=run_date),
            {"order_id": COLUMN_TESTS},
        ),
        Model(
            CATEGORY_MODEL,
            [ORDERS_MODEL, "items", "products", "product_categories"],
            marts.category_sales,
            {"product_category_name_english": COLUMN_TESTS},
        ),
        Model(
            CITY_MODEL,
            [ORDERS_MODEL, "payments", "customers"],
            marts.city_revenue,
            {"customer_city": COLUMN_TESTS},
        ),
    ]
    return [
        replace(model, materialization="table") if model.name in as_tables else model
        for model in models
    ]


def _scores_and_examples(reviews: DataFrame) -> DataFrame:
    examples = create_inline_df(
        reviews.sparkSession, [{"id": 1}, {"id": None}], "id int"
    )
    return reviews.select(F.col("review_score").alias("id")).union(examples)


# A template for new models. The starter table includes a null id to demonstrate a failing test.
STARTER_MODELS = (
    Model(
        "starter_table",
        ["reviews"],
        _scores_and_examples,
        {"id": COLUMN_TESTS},
        materialization="table",
    ),
    Model(
        "starter_filtered",
        ["starter_table"],
        lambda df: df.filter(F.col("id") == 1),
        {"id": COLUMN_TESTS},
    ),
    Model(
        "starter_not_null",
        ["starter_table"],
        lambda df: df.dropna(subset=["id"]),
        {"id": COLUMN_TESTS},
    ),
)


def _materialize(
    model: Model, df: DataFrame, transaction: Transaction | None
) -> DataFrame:
    if model.materialization == "table":
        if transaction is None:
            raise ValueError(
                f"the model {model.name} is a table, so it needs a transaction"
            )
        transaction.replace(model.name, df)
        df = transaction.read(model.name)
    df.createOrReplaceTempView(model.name)
    return df


def build(
    models: Sequence[Model],
    source: Callable[[str], DataFrame],
    transaction: Transaction | None = None,
    only: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Build all models, or those in ``only`` and their dependencies, and register each as a temp view.

    ``source`` resolves any name that is not a model. Table models are written to ``transaction``.
    """
    models_by_name = {model.name: model for model in models}
    model_dfs: dict[str, DataFrame] = {}

    def resolve(name: str) -> DataFrame:
        if name not in models_by_name:
            return source(name)
        if name not in model_dfs:
            model = models_by_name[name]
            model_dfs[name] = _materialize(
                model, model.query(*map(resolve, model.reads)), transaction
            )
        return model_dfs[name]

    for name in only or models_by_name:
        resolve(name)
    return model_dfs


def summarize_column_tests(
    models: Sequence[Model], model_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the row count and the ``unique`` and ``not_null`` failure counts per model and tested column."""
    return union_all(
        column_test_failures(model_dfs[model.name], column).select(
            F.lit(model.name).alias("model"),
            F.lit(model.materialization).alias("materialization"),
            F.lit(column).alias("column_name"),
            "*",
        )
        for model in models
        for column in model.tests
    )


def run_tests(models: Sequence[Model], model_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one result row per model, column and declared test. Failures are reported, not raised."""
    results = summarize_column_tests(models, model_dfs).unpivot(
        ["model", "column_name", "model_rows"],
        ["unique", "not_null"],
        "test_name",
        "failures",
    )
    declared_tests = [
        [model.name, column, test]
        for model in models
        for column in model.tests
        for test in model.tests[column]
    ]
    results = results.filter(
        F.array("model", "column_name", "test_name").isin(*map(F.lit, declared_tests))
    )
    passed = (F.col("failures") == 0).alias("passed")
    return results.select(
        "model", "test_name", "column_name", "model_rows", "failures", passed
    )
