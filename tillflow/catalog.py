"""Definitions of the shop's eight tables and the schemas of the three feeds that populate them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

TOPIC_PREFIX = "shop-db.shop_db."

STREAM_RECORDS_SCHEMA = (
    "sequence_number bigint, partition_key string, arrived_at timestamp, data string"
)
CHANGE_LOG_SCHEMA = (
    "record_key string, topic string, topic_partition int, topic_offset bigint, "
    "arrived_at timestamp, record_content string"
)
EXPORT_LINES_SCHEMA = "file_path string, line_no bigint, line string"


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` limits string length; ``default`` applies when a record omits the field.

    ``sent_as`` is the source field name in the feeds, set when it could not be used as the column name.
    """

    name: str
    type: str = "string"
    max_length: int = 255
    default: int | None = None
    sent_as: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``name`` identifies it in the stream and change log, ``stored_name`` in storage, and ``export_file`` in file drops.
    """

    name: str
    stored_name: str
    export_file: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    mapped_topic: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def key_fields(self) -> list[Field]:
        return [self.fields[self.columns.index(name)] for name in self.key]

    @property
    def topic(self) -> str:
        return self.mapped_topic or TOPIC_PREFIX + self.name.upper()

    @property
    def log_name(self) -> str:
        return f"{self.name.upper()}_CDC"

    @property
    def replica_name(self) -> str:
        return f"REPLICA_MYSQL_{self.name.upper()}"

    @property
    def task_name(self) -> str:
        return f"{self.log_name}_TASK_REPLICATION"


# Column names, types, length limits and primary keys mirror the shop's source database.
CUSTOMERS = Table(
    "customers",
    "shop_customers",
    "shop_customers_dataset.csv",
    key=("customer_id",),
    fields=(
        Field("customer_id"),
        Field("customer_unique_id"),
        Field("customer_zip_code_prefix", "int"),
        Field("customer_city"),
        Field("customer_state", max_length=5),
        Field("reward_points", "int", default=0),
    ),
)
SELLERS = Table(
    "sellers",
    "shop_sellers",
    "shop_sellers_dataset.csv",
    key=("seller_id",),
    fields=(
        Field("seller_id"),
        Field("seller_zip_code_prefix", "int"),
        Field("seller_city"),
        Field("seller_state", max_length=5),
    ),
)
PRODUCTS = Table(
    "products",
    "shop_products",
    "shop_products_dataset.csv",
    key=("product_id",),
    fields=(
        Field("product_id"),
        Field("product_category_name"),
        Field("product_name_length", "double"),
        Field("product_description_length", "double"),
        Field("product_photos_qty", "double"),
        Field("product_weight_g", "double"),
        Field("product_length_cm", "double"),
        Field("product_height_cm", "double"),
        Field("product_width_cm", "double"),
    ),
)
ORDERS = Table(
    "orders",
    "shop_orders",
    "shop_orders_dataset.csv",
    key=("order_id",),
    fields=(
        Field("order_id"),
        Field("customer_id"),
        Field("order_status"),
        Field("order_purchase_timestamp", "timestamp"),
        Field("order_approved_at", "timestamp"),
        Field("order_delivered_carrier_date", "timestamp"),
        Field("order_delivered_customer_date", "timestamp"),
        Field("order_estimated_delivery_date", "timestamp"),
    ),
)
ITEMS = Table(
    "items",
    "shop_items",
    "shop_order_items_dataset.csv",
    key=("order_id", "order_item_id"),
    fields=(
        Field("order_id"),
        Field("order_item_id", "bigint"),
        Field("product_id"),
        Field("seller_id"),
        Field("shipping_limit_date", "timestamp"),
        Field("price", "double"),
        Field("freight_value", "double"),
    ),
)
PAYMENTS = Table(
    "payments",
    "shop_payments",
    "shop_order_payments_dataset.csv",
    key=("order_id", "payment_sequential"),
    fields=(
        Field("order_id"),
        Field("payment_sequential", "bigint"),
        Field("payment_type"),
        Field("payment_installments", "int"),
        Field("payment_value", "double"),
    ),
)
REVIEWS = Table(
    "reviews",
    "shop_reviews",
    "shop_order_reviews_dataset.csv",
    key=("order_id", "review_id"),
    fields=(
        Field("review_id"),
        Field("order_id"),
        Field("review_score", "int"),
        Field("review_comment_title"),
        Field("review_comment_message"),
        Field("review_creation_date", "timestamp"),
        Field("review_answer_timestamp", "timestamp"),
    ),
)
CATEGORIES = Table(
    "product_categories",
    "product_categories",
    "product_categories.csv",
    key=("product_category_name",),
    fields=(Field("product_category_name"), Field("product_category_name_english")),
)

TABLES = (CUSTOMERS, SELLERS, PRODUCTS, ORDERS, ITEMS, PAYMENTS, REVIEWS, CATEGORIES)


def table_named(name: str) -> Table:
    """Look up a table by name or stored name, ignoring case."""
    for table in TABLES:
        if name.lower() in (table.name, table.stored_name):
            return table
    raise ValueError(
        f"no table {name!r}; the tables are {', '.join(table.name for table in TABLES)}"
    )


def mapped_tables(topic_map: Mapping[str, str]) -> list[Table]:
    """Resolve a topic-to-table mapping to table definitions. Undeclared tables are replicated without a schema."""
    tables_by_name = {table.name: table for table in TABLES}
    names = [name.lower() for name in topic_map.values()]
    if len(set(names)) < len(names) or not all(
        name.isascii() and name.isidentifier() for name in names
    ):
        raise ValueError(
            "each topic needs a table of its own, named by letters, digits and underscores"
        )
    tables = (
        tables_by_name.get(name) or Table(name, name, f"{name}.csv", key=(), fields=())
        for name in names
    )
    return [
        table if table.topic == topic else replace(table, mapped_topic=topic)
        for table, topic in zip(tables, topic_map)
    ]
