"""Data quality checks and cleanup jobs for the shop's tables and incoming records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.catalog import TABLES
from tillflow.operators import cities, quality, records
from tillflow.operators.history import current_text_columns
from tillflow.plans import erasure
from tillflow.session import materialize, new_scratch_path
from tillflow.sources.shop import Shop

# (table, column)
UNIQUE_COLUMNS = (
    ("shop_orders", "order_id"),
    ("shop_customers", "customer_unique_id"),
    ("shop_reviews", "review_id"),
    ("shop_reviews", "order_id"),
    ("product_categories", "product_category_name"),
    ("product_categories", "product_category_name_english"),
)
# (child table, column, parent table). The column has the same name in both.
FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "shop_customers"),
    ("shop_items", "order_id", "shop_orders"),
    ("shop_payments", "order_id", "shop_orders"),
    ("shop_reviews", "order_id", "shop_orders"),
    ("shop_items", "product_id", "shop_products"),
    ("shop_items", "seller_id", "shop_sellers"),
    ("shop_products", "product_category_name", "product_categories"),
)


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    shop = Shop(spark, data_dir)
    return {table.stored_name: shop.table(table) for table in TABLES}


def check_unique_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in columns declared unique.

    Checks the columns in ``UNIQUE_COLUMNS``. Nulls are ignored, and an empty result means the check passed.
    """
    return quality.find_duplicate_values(_tables(spark, data_dir), UNIQUE_COLUMNS)


def check_not_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness and the not-null test result for each column of the eight tables.

    Returns one row per column. Empty strings are counted separately and do not fail the test.
    """
    return quality.null_counts(_tables(spark, data_dir))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys, whose rows the marts' joins would silently drop.

    Returns one row per relationship in ``FOREIGN_KEYS`` and missing parent key, with the number of
    referencing rows. Nulls are not reported.
    """
    return quality.find_orphan_keys(_tables(spark, data_dir), FOREIGN_KEYS)


def check_replica_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the replicas, e.g. after a lost insert or a delete that did not cascade.

    Uses the same output format as ``check_references``, but checks the live rows at the end of the change log.
    """
    change_log = Shop(spark, data_dir).change_log
    foreign_key_columns = sorted({column for _, column, _ in FOREIGN_KEYS})
    current_rows = materialize(current_text_columns(change_log, foreign_key_columns))
    replicas = {
        table.stored_name: current_rows.filter(F.col("table_name") == table.name)
        for table in TABLES
    }
    return quality.find_orphan_keys(replicas, FOREIGN_KEYS)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and incomplete primary keys in the incoming records.

    Returns one row per duplicate key, plus one per table for records with a missing key. Redeliveries do not
    count as duplicates.
    """
    return records.find_key_violations(Shop(spark, data_dir).records)


def check_payments_against_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payment total does not match their item and freight total.

    Returns one row per order that is overpaid or underpaid by at least a cent, or is missing items or payments.
    """
    shop = Shop(spark, data_dir)
    return quality.find_payment_mismatches(shop.items, shop.payments)


def standardize_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize customer and seller city names, and impute missing cities from the zip prefix.

    Returns one row per customer or seller. Its ``outcome`` is kept, respelled, filled or unknown.
    """
    shop = Shop(spark, data_dir)
    customers = shop.customers.select(
        F.lit("customers"), "customer_id", "customer_city", "customer_zip_code_prefix"
    )
    sellers = shop.sellers.select(
        F.lit("sellers"), "seller_id", "seller_city", "seller_zip_code_prefix"
    )
    locations = customers.union(sellers).toDF(
        "table_name", "row_key", "city", "zip_prefix"
    )
    return cities.standardize_cities(locations).drop("zip_prefix")


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the tables and feeds, erasing the personal data of accounts deleted at the source.

    Returns an audit log with one row per data store, entry and account, and the number of values erased.
    """
    shop = Shop(spark, data_dir)
    redacted_shop = Shop(spark, new_scratch_path(spark, "erased"))
    erasure.erase_accounts(
        shop, erasure.find_closed_accounts(shop.change_log), redacted_shop.folder
    )
    return spark.read.parquet(redacted_shop.path(erasure.ERASURES))
