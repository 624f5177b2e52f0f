"""Sales marts built from the source tables or the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.catalog import CATEGORIES, ITEMS, ORDERS, PRODUCTS, TABLES, table_named
from tillflow.operators import bookkeeping, marts, reports
from tillflow.plans import books, daily, models, replication
from tillflow.queries.dates import LOG_END, RUN_CLOCK, RUN_DATE
from tillflow.sources.lake import Lake
from tillflow.sources.shop import Shop
from tillflow.streaming import live_marts
from tillflow.streaming.runner import DRAIN


def _build_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return models.build(
        models.mart_models(RUN_DATE), Shop(spark, data_dir).named, only=[name]
    )[name]


def previous_month_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base model of orders delivered on the run date or in the preceding 30 days.

    Filters on the UTC delivery date, regardless of status. Each mart is also registered as a view under its
    name.
    """
    return _build_mart(spark, data_dir, models.ORDERS_MODEL)


def previous_month_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct products sold per category in the last 31 days, using English category names.

    Despite its name, ``unit_sales`` counts a product once however often it sold. Returns one row per
    category translation, so untranslated categories are omitted.
    """
    return _build_mart(spark, data_dir, models.CATEGORY_MODEL)


def previous_month_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments by customer city for orders delivered in the last 31 days.

    Sorted by revenue descending, nulls first. Cities are grouped by exact name only, ignoring state.
    """
    return _build_mart(spark, data_dir, models.CITY_MODEL)


def previous_month_category_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units sold per category in the last 31 days.

    Each item is one unit. Returns one row per category translation, sorted by units descending.
    """
    shop = Shop(spark, data_dir)
    return marts.category_units(
        marts.recent_orders(shop.orders, RUN_DATE),
        shop.items,
        shop.products,
        shop.categories,
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's five best-selling products of the last 31 days.

    Ties are broken by lowest product ID. ``unit_share`` is relative to the category's total units.
    """
    shop = Shop(spark, data_dir)
    return marts.top_products(
        marts.recent_orders(shop.orders, RUN_DATE), shop.items, shop.products
    )


def build_and_test_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three marts in dependency order and run their column tests.

    Returns one row per model and test (``unique`` or ``not_null``). Test failures are reported without
    aborting the run.
    """
    model_defs = models.mart_models(RUN_DATE)
    return models.run_tests(
        model_defs, models.build(model_defs, Shop(spark, data_dir).named)
    )


def starter_models_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the starter models: a materialized table and two views over it.

    Returns one row per model. The table contains the review scores and two inline rows, one of which is null
    to demonstrate a failing test.
    """
    with Lake.scratch(spark).transaction() as transaction:
        model_dfs = models.build(
            models.STARTER_MODELS, Shop(spark, data_dir).named, transaction
        )
    return models.summarize_column_tests(models.STARTER_MODELS, model_dfs).select(
        "model",
        "materialization",
        "model_rows",
        F.col("unique").alias("unique_failures"),
        F.col("not_null").alias("not_null_failures"),
    )


def city_revenue_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the city revenue mart for every past run date as a rolling series.

    Returns one row per run date and city. Rows for the last date match ``previous_month_city_revenue``.
    """
    shop = Shop(spark, data_dir)
    return marts.rolling_city_revenue(
        shop.orders, shop.payments, shop.customers, RUN_DATE
    )


def city_revenue_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate recent revenue by the customer's city as of purchase time.

    The city is looked up in the change log, falling back to the current city. ``moved_orders`` counts orders
    where the two differ.
    """
    shop = Shop(spark, data_dir)
    return marts.city_revenue_as_of_purchase(
        shop.orders, shop.payments, shop.customers, shop.change_log, RUN_DATE
    )


def monthly_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by calendar month, state and city, with subtotals and a grand total.

    Months are based on delivery date. ``level`` distinguishes subtotals from groups with a null state or city.
    """
    shop = Shop(spark, data_dir)
    return marts.monthly_rollup(shop.orders, shop.payments, shop.customers)


def order_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a wide fact table with each order's customer, items, payments and latest review.

    Every order has one row, with zero counts and null sums where related records are missing.
    """
    dependencies = ["orders", "customers", "items", "payments", "reviews"]
    fact_model = models.Model(
        "order_facts", dependencies, reports.order_facts, materialization="table"
    )
    with Lake.scratch(spark).transaction() as transaction:
        return models.build([fact_model], Shop(spark, data_dir).named, transaction)[
            fact_model.name
        ]


def category_sales_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category sales mart from the change log alone, using typed views over the replicas.

    Each product counts under its latest category, and deleted rows are excluded.
    """
    lake = Lake.scratch(spark)
    replication.load_replicas(
        lake,
        Shop(spark, data_dir).change_log,
        LOG_END,
        [ORDERS, ITEMS, PRODUCTS, CATEGORIES],
    )
    replicas = lake.snapshot()

    def register_replica_view(name: str) -> DataFrame:
        return replication.register_view(replicas, table_named(name))

    return models.build(
        models.mart_models(RUN_DATE),
        register_replica_view,
        only=[models.CATEGORY_MODEL],
    )[models.CATEGORY_MODEL]


def live_city_revenue_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the city revenue mart from the change stream.

    Updates and deletes retract a row's previous contribution, so when a customer moves, their revenue is
    reassigned to the new city.
    """
    lake = Lake.scratch(spark)
    live_marts.start_city_revenue(
        Shop(spark, data_dir).change_stream(), lake, RUN_DATE, DRAIN
    ).awaitTermination()
    return live_marts.city_revenue(lake.snapshot())


def live_marts_on_shared_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain all three marts on shared replicas of the change stream, then test them.

    The run date is the date of the latest change, so orders age out of the marts as it advances. ``mart``
    identifies each row's model, and ``label`` is its order, category or city.
    """
    lake = Lake.scratch(spark)
    change_stream = Shop(spark, data_dir).change_stream()
    live_marts.start_marts(
        change_stream, lake, live_marts.sales_marts(), DRAIN, TABLES
    ).awaitTermination()
    with lake.transaction() as transaction:
        model_defs, model_dfs = live_marts.sales_models(transaction.before)
        transaction.replace(
            models.TEST_RESULTS, models.run_tests(model_defs, model_dfs)
        )

    def select_mart_rows(
        model: str, mart: str, label_column: str, *measures: str
    ) -> DataFrame:
        run_date = F.lit(live_marts.get_latest_change_date(transaction)).alias(
            "run_date"
        )
        return model_dfs[model].select(
            run_date,
            F.lit(mart).alias("mart"),
            F.col(label_column).alias("label"),
            *measures,
        )

    return (
        select_mart_rows(models.ORDERS_MODEL, "orders", "order_id")
        .unionByName(
            select_mart_rows(
                models.CATEGORY_MODEL,
                "category_sales",
                "product_category_name_english",
                "unit_sales",
            ),
            True,
        )
        .unionByName(
            select_mart_rows(
                models.CITY_MODEL, "city_revenue", "customer_city", "revenue"
            ),
            True,
        )
    )


def revenue_journal_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a journal of delivered-order revenue as of each daily close, including later adjustments.

    Returns one row per close, order and delivery date whose amount changed. A delete reverses revenue and a
    delivery date change moves it to the new date, so the adjustments sum to the current amounts.
    """
    lake = Lake.scratch(spark)
    books.close_books(lake, Shop(spark, data_dir).change_log)
    return lake.read(books.REVENUE_JOURNAL)


def allocate_payments_to_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payments to its items to the cent, so revenue by seller or product reconciles."""
    shop = Shop(spark, data_dir)
    return bookkeeping.allocate_payments(shop.items, shop.payments)


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track undelivered orders past their estimated delivery date using the change stream.

    The as-of date is the date of the latest order change. An order is removed when it is delivered, canceled
    or deleted.
    """
    lake = Lake.scratch(spark)
    live_marts.start_overdue_orders(
        Shop(spark, data_dir).change_stream(), lake, DRAIN
    ).awaitTermination()
    return live_marts.overdue_orders(lake.snapshot())


def daily_shop_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline: ingest the stream, award points, refresh the marts, and report by city.

    Returns one row per city, with its customer count, newly awarded points, total points balance and revenue
    for the last 31 days.
    """
    return daily.run_daily_pipeline(
        Lake.scratch(spark), Shop(spark, data_dir), RUN_CLOCK
    )
