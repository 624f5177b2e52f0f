"""Sales marts: recent orders, aggregated into sales by category and revenue by city.

To avoid skew, facts are pre-aggregated by join key, so a hot order, product or customer is reduced
to a single row before each join.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.clock import (
    timestamp_lit,
    explode_run_dates,
    utc_date,
    utc_month,
)
from tillflow.functions.money import exact_sum, round_to_cents
from tillflow.operators.history import with_customer_as_of

DELIVERED_AT_COLUMN = "order_delivered_customer_date"
# The "previous month" is the run date and the 30 days before it, not a calendar month.
WINDOW_DAYS = 31


def delivered_recently(run_date: date) -> Column:
    """Return a predicate for UTC delivery dates in the reporting window. A plain range allows predicate pushdown."""
    end = run_date + timedelta(days=1)
    return (
        F.col(DELIVERED_AT_COLUMN) >= timestamp_lit(end - timedelta(days=WINDOW_DAYS))
    ) & (F.col(DELIVERED_AT_COLUMN) < timestamp_lit(end))


def recent_orders(orders: DataFrame, run_date: date) -> DataFrame:
    """Return the marts' base dataset: orders delivered in the reporting window, regardless of status."""
    return orders.filter(delivered_recently(run_date)).select("order_id", "customer_id")


def product_units(
    recent: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Count the ``units`` sold per known product in the given orders, and add the product's category."""
    units = (
        items.join(recent, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.count("*").alias("units"))
    )
    return units.join(
        products.select("product_id", "product_category_name"), "product_id"
    )


def _aggregate_by_category(
    product_sales: DataFrame, categories: DataFrame, measure: Column
) -> DataFrame:
    translations = categories.select(
        "product_category_name", "product_category_name_english"
    )
    return (
        product_sales.groupBy("product_category_name")
        .agg(measure)
        .join(translations, "product_category_name")
    )


def products_per_category(product_sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the category mart from ``product_sales``, which has one row per sold product with its category."""
    sales = _aggregate_by_category(
        product_sales, categories, F.count("*").alias("unit_sales")
    )
    return sales.select("product_category_name_english", "unit_sales").orderBy(
        F.desc("unit_sales")
    )


def category_sales(
    recent: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count the distinct products sold per category. See ``category_units`` for unit counts."""
    return products_per_category(product_units(recent, items, products), categories)


def category_units(
    recent: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count the units sold per category."""
    sales = _aggregate_by_category(
        product_units(recent, items, products),
        categories,
        F.sum("units").alias("units"),
    )
    return sales.select(
        "product_category_name", "product_category_name_english", "units"
    ).orderBy(F.desc("units"))


def top_products(
    recent: DataFrame, items: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each category's best-selling products and their share of its units.

    Spark also applies the rank limit before the shuffle, so no single task receives all of a large category.
    """
    product_sales = product_units(recent, items, products).dropna(
        subset=["product_category_name"]
    )
    rank_window = Window.partitionBy("product_category_name").orderBy(
        F.desc("units"), "product_id"
    )
    top_ranked = product_sales.withColumn(
        "sales_rank", F.row_number().over(rank_window)
    ).filter(F.col("sales_rank") <= top_n)
    totals = product_sales.groupBy("product_category_name").agg(
        F.sum("units").alias("all_units")
    )
    share = (F.col("units") / F.col("all_units")).alias("unit_share")
    return top_ranked.join(totals, "product_category_name").select(
        "product_category_name", "sales_rank", "product_id", "units", share
    )


def aggregate_order_payments(payments: DataFrame) -> DataFrame:
    """Compute each order's payment count (``payments``), non-null value count (``valued``) and exact total (``paid``)."""
    return payments.groupBy("order_id").agg(
        F.count("*").alias("payments"),
        F.count("payment_value").alias("valued"),
        exact_sum("payment_value").alias("paid"),
    )


def filter_payments_by_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Keep payments for the given orders, typically a few weeks' worth, to reduce the data before aggregation."""
    return payments.join(orders.select("order_id"), "order_id", "left_semi")


def _customer_spend(
    orders: DataFrame, payments: DataFrame, customers: DataFrame, *group_cols: Column
) -> DataFrame:
    """Aggregate paid ``orders`` and total ``paid`` by known customer and ``group_cols``, adding the customer's columns."""
    paid_orders = orders.join(aggregate_order_payments(payments), "order_id")
    spend = paid_orders.groupBy("customer_id", *group_cols).agg(
        F.count("*").alias("orders"),
        F.sum("valued").alias("valued"),
        F.sum("paid").alias("paid"),
    )
    return spend.join(customers, "customer_id")


def city_totals(
    recent: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute unrounded totals for the city mart. They are additive across disjoint sets of orders."""
    agg_exprs = [F.sum(name).alias(name) for name in ("orders", "valued", "paid")]
    return (
        _customer_spend(recent, filter_payments_by_orders(recent, payments), customers)
        .groupBy("customer_city")
        .agg(*agg_exprs)
    )


def rounded_city_revenue(totals: DataFrame) -> DataFrame:
    """Build the city mart from ``city_totals``. Revenue is null if all of a city's payment values are null."""
    revenue = F.when(F.col("valued") > 0, round_to_cents("paid")).alias("revenue")
    return totals.select("customer_city", revenue).orderBy(
        F.desc_nulls_first("revenue")
    )


def city_revenue(
    recent: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Sum payments for the given orders by customer city, highest first. The customer's state is ignored."""
    return rounded_city_revenue(city_totals(recent, payments, customers))


def rolling_city_revenue(
    orders: DataFrame, payments: DataFrame, customers: DataFrame, last_run_date: date
) -> DataFrame:
    """Build the city mart for every run date up to ``last_run_date``. Only daily totals are exploded across run dates."""
    delivered_orders = orders.filter(
        F.col(DELIVERED_AT_COLUMN) < timestamp_lit(last_run_date + timedelta(days=1))
    )
    agg_exprs = [F.sum("orders").alias("orders"), F.sum("paid").alias("paid")]
    spend = _customer_spend(
        delivered_orders,
        payments,
        customers,
        utc_date(DELIVERED_AT_COLUMN).alias("day"),
    )
    daily_totals = spend.groupBy("customer_city", "day").agg(*agg_exprs)
    exploded_totals = daily_totals.withColumn(
        "run_date", explode_run_dates(F.col("day"), WINDOW_DAYS, last_run_date)
    )
    rolling_totals = exploded_totals.groupBy("run_date", "customer_city").agg(
        *agg_exprs
    )
    return rolling_totals.select(
        "run_date", "customer_city", "orders", round_to_cents("paid").alias("revenue")
    )


def city_revenue_as_of_purchase(
    orders: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    log: DataFrame,
    run_date: date,
) -> DataFrame:
    """Compute recent revenue by the customer's city at purchase time, according to the change log.

    Falls back to the current city if the log has no record of the customer at that time.
    """
    recent = orders.filter(delivered_recently(run_date))
    recent = recent.join(
        aggregate_order_payments(filter_payments_by_orders(recent, payments)),
        "order_id",
    )
    purchases = recent.select("customer_id", "order_purchase_timestamp", "paid").dropna(
        subset=["customer_id"]
    )
    enriched_purchases = with_customer_as_of(
        purchases, log, F.col("order_purchase_timestamp")
    )
    spend = enriched_purchases.groupBy(
        "customer_id",
        F.col("customer_then").isNotNull().alias("logged"),
        F.col("customer_then.customer_city").alias("city_then"),
    ).agg(F.count("*").alias("orders"), F.sum("paid").alias("paid"))
    current_city = F.col("city_now")
    purchase_city = F.when(F.col("logged"), F.col("city_then")).otherwise(current_city)
    return (
        spend.join(
            customers.select("customer_id", F.col("customer_city").alias("city_now")),
            "customer_id",
        )
        .groupBy(purchase_city.alias("customer_city"))
        .agg(
            F.sum("orders").alias("orders"),
            F.sum(
                F.when(purchase_city.eqNullSafe(current_city), 0).otherwise(
                    F.col("orders")
                )
            ).alias("moved_orders"),
            round_to_cents(F.sum("paid")).alias("revenue"),
        )
    )


def monthly_rollup(
    orders: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Roll up revenue by month, state and city. ``level`` identifies the subtotals and the grand total.

    Each customer has one city, so customer counts are additive within a month. The grand total counts
    each customer in their first month only, which avoids a distinct count over four copies of the data.
    """
    delivered_orders = orders.dropna(subset=[DELIVERED_AT_COLUMN])
    monthly_spend = _customer_spend(
        delivered_orders,
        payments,
        customers,
        utc_month(DELIVERED_AT_COLUMN).alias("delivery_month"),
    )
    # Each window partition has one row per month, regardless of how many orders the customer has.
    first_month = F.min("delivery_month").over(Window.partitionBy("customer_id"))
    group_cols = ["delivery_month", "customer_state", "customer_city"]
    monthly_city_totals = (
        monthly_spend.withColumn("is_first", F.col("delivery_month") == first_month)
        .groupBy(*group_cols)
        .agg(
            F.sum("orders").alias("orders"),
            F.count("*").alias("customers"),
            F.count_if("is_first").alias("first_timers"),
            F.sum("paid").alias("paid"),
        )
    )
    rollup_level = F.bit_count(F.grouping_id())
    rollup_totals = monthly_city_totals.rollup(*group_cols).agg(
        F.get(F.lit(["city", "state", "month", "total"]), rollup_level).alias("level"),
        F.sum("orders").alias("orders"),
        F.when(rollup_level == len(group_cols), F.sum("first_timers"))
        .otherwise(F.sum("customers"))
        .alias("customers"),
        round_to_cents(F.sum("paid")).alias("revenue"),
    )
    return rollup_totals.select("level", *group_cols, "orders", "customers", "revenue")


def city_report(
    customers: DataFrame, earned_points: DataFrame, revenue: DataFrame
) -> DataFrame:
    """Report the customer count, newly awarded points, total points balance and revenue per city.

    Earned points count as awarded only for customers with a non-null balance.
    """
    awarded_points = F.when(F.col("reward_points").isNotNull(), F.col("points_earned"))
    city_stats = (
        customers.join(earned_points, "customer_id", "left")
        .groupBy("customer_city")
        .agg(
            F.count("*").alias("customers"),
            F.coalesce(F.sum(awarded_points), F.lit(0)).alias("points_awarded"),
            F.sum("reward_points").alias("points_balance"),
        )
    )
    revenue = revenue.withColumnRenamed("customer_city", "city")
    return city_stats.join(
        revenue, F.col("customer_city").eqNullSafe(F.col("city")), "left"
    ).drop("city")
