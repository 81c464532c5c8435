"""Schema definitions for every input and warehouse table.

Readers, writers, parsers and checks all take their columns, types, widths and keys from here.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class FieldType(Enum):
    """The logical type of a column. ``ID`` and ``TIME_TEXT`` are strings with their own validation rules."""

    ID = auto()
    TEXT = auto()
    TIME_TEXT = auto()
    INT = auto()
    LONG = auto()
    MONEY = auto()
    DATE = auto()
    MOMENT = auto()
    FLAG = auto()


_SPARK_TYPES = {
    FieldType.ID: StringType(),
    FieldType.TEXT: StringType(),
    FieldType.TIME_TEXT: StringType(),
    FieldType.INT: IntegerType(),
    FieldType.LONG: LongType(),
    FieldType.MONEY: DecimalType(18, 2),
    FieldType.DATE: DateType(),
    FieldType.MOMENT: TimestampNTZType(),
    FieldType.FLAG: BooleanType(),
}


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``width`` is the maximum length in code points; ``parent`` is the table that a foreign key references.
    """

    name: str
    kind: FieldType
    width: int | None = None
    required: bool = True
    parent: Table | None = None

    @property
    def data_type(self) -> DataType:
        return _SPARK_TYPES[self.kind]

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)


@dataclass(frozen=True)
class Table:
    """A flat table definition. ``key`` is the primary key: unique in the warehouse, but not guaranteed in a feed.

    If ``dated_by`` names a date key, the table is partitioned by month and each file is sorted by that key.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    dated_by: str | None = None

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def times(self) -> list[str]:
        return [
            field.name for field in self.fields if field.kind is FieldType.TIME_TEXT
        ]

    @property
    def widths(self) -> dict[str, int]:
        return {field.name: field.width for field in self.fields if field.width}

    @property
    def parents(self) -> dict[str, Table]:
        return {field.name: field.parent for field in self.fields if field.parent}


def _id(name: str, parent: Table | None = None) -> Field:
    return Field(name, FieldType.ID, width=32, parent=parent)


def _time_field(name: str, required: bool = True) -> Field:
    return Field(name, FieldType.TIME_TEXT, width=50, required=required)


def _int_fields(*names: str) -> list[Field]:
    return [Field(name, FieldType.INT) for name in names]


def _address_fields(prefix: str = "") -> list[Field]:
    widths = {"zip_code_prefix": 10, "city": 100, "state": 10}
    return [
        Field(prefix + name, FieldType.TEXT, widths[name], required=False)
        for name in ADDRESS_COLUMNS
    ]


def _product_size_fields(prefix: str = "") -> list[Field]:
    return [
        Field(prefix + name, FieldType.INT, required=False)
        for name in LISTING_SIZE_COLUMNS + MEASURE_COLUMNS
    ]


ADDRESS_COLUMNS = ("zip_code_prefix", "city", "state")
LISTING_SIZE_COLUMNS = ("name_length", "description_length", "photos_qty")
MEASURE_COLUMNS = ("weight_g", "length_cm", "height_cm", "width_cm")

# The eight feeds of a shop export, with their columns in file order.

CUSTOMERS = Table(
    "feed_customers",
    key=("customer_id",),
    fields=(
        _id("customer_id"),
        _id("customer_unique_id"),
        *_address_fields("customer_"),
    ),
)
SELLERS = Table(
    "feed_sellers",
    key=("seller_id",),
    fields=(_id("seller_id"), *_address_fields("seller_")),
)
TRANSLATION = Table(
    "feed_translation",
    key=("product_category_name",),
    fields=(
        Field("product_category_name", FieldType.TEXT, 100),
        Field("product_category_name_english", FieldType.TEXT, 100),
    ),
)
PRODUCTS = Table(
    "feed_products",
    key=("product_id",),
    fields=(
        _id("product_id"),
        Field(
            "product_category_name",
            FieldType.TEXT,
            100,
            required=False,
            parent=TRANSLATION,
        ),
        *_product_size_fields("product_"),
    ),
)
ORDERS = Table(
    "feed_orders",
    key=("order_id",),
    fields=(
        _id("order_id"),
        _id("customer_id", CUSTOMERS),
        Field("order_status", FieldType.TEXT, 20),
        _time_field("order_purchase_timestamp"),
        _time_field("order_approved_at"),
        _time_field("order_delivered_carrier_date", required=False),
        _time_field("order_delivered_customer_date", required=False),
        _time_field("order_estimated_delivery_date"),
    ),
)
ITEMS = Table(
    "feed_order_items",
    key=("order_id", "order_item_id"),
    fields=(
        _id("order_id", ORDERS),
        Field("order_item_id", FieldType.INT),
        _id("product_id", PRODUCTS),
        _id("seller_id", SELLERS),
        _time_field("shipping_limit_date"),
        Field("price", FieldType.MONEY),
        Field("freight_value", FieldType.MONEY),
    ),
)
PAYMENTS = Table(
    "feed_payments",
    key=("order_id", "payment_sequential"),
    fields=(
        _id("order_id", ORDERS),
        Field("payment_sequential", FieldType.INT),
        Field("payment_type", FieldType.TEXT, 50),
        Field("payment_installments", FieldType.INT),
        Field("payment_value", FieldType.MONEY),
    ),
)
REVIEWS = Table(
    "feed_reviews",
    key=("review_id",),
    fields=(
        _id("review_id"),
        _id("order_id", ORDERS),
        Field("review_score", FieldType.INT),
        Field("review_comment_title", FieldType.TEXT, 200, required=False),
        Field("review_comment_message", FieldType.TEXT, required=False),
        _time_field("review_creation_date"),
        _time_field("review_answer_timestamp"),
    ),
)
FEEDS = (CUSTOMERS, SELLERS, PRODUCTS, TRANSLATION, ORDERS, ITEMS, PAYMENTS, REVIEWS)

# Change logs and incremental inputs.

CUSTOMER_UPDATES = Table(
    "customer_updates",
    key=("update_id",),
    fields=(
        Field("update_id", FieldType.LONG),
        *CUSTOMERS.fields,
        Field("changed_at", FieldType.MOMENT),
        Field("received_at", FieldType.MOMENT),
    ),
)
ORDER_UPDATES = Table(
    "order_updates",
    key=("update_id",),
    fields=(
        Field("update_id", FieldType.LONG),
        _id("order_id"),
        _id("customer_id"),
        Field("order_status", FieldType.TEXT, 20),
        Field("changed_at", FieldType.MOMENT),
        Field("received_at", FieldType.MOMENT),
    ),
)
SELLER_SNAPSHOTS = Table(
    "seller_snapshots",
    key=("seller_id", "snapshot_date"),
    fields=(*SELLERS.fields, Field("snapshot_date", FieldType.DATE)),
)
LANDING_LINES = Table(
    "landing_lines",
    key=("file_name", "line_no"),
    fields=(
        Field("file_name", FieldType.TEXT),
        Field("line_no", FieldType.LONG),
        Field("feed", FieldType.TEXT),
        Field("line_text", FieldType.TEXT),
    ),
)
LANDING_PARENT_LINES = replace(LANDING_LINES, name="landing_parent_lines")

# The star schema. In addition to its declared columns, each stored fact row has a hash of its source row, which
# incremental loads use to distinguish an exact duplicate from a different row with the same key.

SOURCE_DIGEST = "source_digest"

DIM_DATE = Table(
    "dim_date",
    key=("date_key",),
    fields=(
        Field("date_key", FieldType.INT),
        Field("full_date", FieldType.DATE),
        *_int_fields("year", "quarter", "month", "day_of_month", "day_of_week"),
    ),
)
DIM_CUSTOMER = Table(
    "dim_customer",
    key=("customer_key",),
    fields=(
        Field("customer_key", FieldType.LONG),
        _id("customer_id"),
        _id("customer_unique_id"),
        *_address_fields(),
    ),
)
DIM_SELLER = Table(
    "dim_seller",
    key=("seller_key",),
    fields=(Field("seller_key", FieldType.LONG), _id("seller_id"), *_address_fields()),
)
DIM_CATEGORY = Table(
    "dim_category",
    key=("category_key",),
    fields=(
        Field("category_key", FieldType.LONG),
        Field("category_name", FieldType.TEXT, 100),
        Field("category_name_en", FieldType.TEXT, 100),
    ),
)
DIM_PRODUCT = Table(
    "dim_product",
    key=("product_key",),
    fields=(
        Field("product_key", FieldType.LONG),
        _id("product_id"),
        Field("category_key", FieldType.LONG, parent=DIM_CATEGORY),
        *_product_size_fields(),
    ),
)
DIM_PAYMENT_TYPE = Table(
    "dim_payment_type",
    key=("payment_type_key",),
    fields=(
        Field("payment_type_key", FieldType.LONG),
        Field("payment_type", FieldType.TEXT, 50),
    ),
)
DIM_REVIEW_SCORE = Table(
    "dim_review_score",
    key=("review_score_key",),
    fields=(
        Field("review_score_key", FieldType.LONG),
        Field("review_score", FieldType.INT),
    ),
)
FACT_ORDERS = Table(
    "fact_orders",
    key=("order_id",),
    dated_by="order_date_key",
    fields=(
        _id("order_id"),
        Field("customer_key", FieldType.LONG, parent=DIM_CUSTOMER),
        Field("order_status", FieldType.TEXT, 20),
        Field("order_date_key", FieldType.INT, parent=DIM_DATE),
        Field("approved_date_key", FieldType.INT, parent=DIM_DATE),
        Field(
            "delivered_carrier_date_key", FieldType.INT, required=False, parent=DIM_DATE
        ),
        Field(
            "delivered_customer_date_key",
            FieldType.INT,
            required=False,
            parent=DIM_DATE,
        ),
        Field("estimated_delivery_date_key", FieldType.INT, parent=DIM_DATE),
    ),
)
FACT_ITEMS = Table(
    "fact_order_items",
    key=("order_id", "order_item_id"),
    dated_by="shipping_date_key",
    fields=(
        _id("order_id"),
        Field("order_item_id", FieldType.INT),
        Field("product_key", FieldType.LONG, parent=DIM_PRODUCT),
        Field("seller_key", FieldType.LONG, parent=DIM_SELLER),
        Field("shipping_date_key", FieldType.INT, parent=DIM_DATE),
        Field("price", FieldType.MONEY),
        Field("freight_value", FieldType.MONEY),
    ),
)
FACT_PAYMENTS = Table(
    "fact_payments",
    key=("order_id", "payment_seq"),
    fields=(
        _id("order_id"),
        Field("payment_seq", FieldType.INT),
        Field("payment_type_key", FieldType.LONG, parent=DIM_PAYMENT_TYPE),
        Field("payment_installments", FieldType.INT),
        Field("payment_value", FieldType.MONEY),
    ),
)
FACT_REVIEWS = Table(
    "fact_reviews",
    key=("review_id",),
    dated_by="creation_date_key",
    fields=(
        _id("review_id"),
        _id("order_id", FACT_ORDERS),
        Field("review_score_key", FieldType.LONG, parent=DIM_REVIEW_SCORE),
        Field("creation_date_key", FieldType.INT, parent=DIM_DATE),
        Field("answer_date_key", FieldType.INT, parent=DIM_DATE),
    ),
)
DIMENSIONS = (
    DIM_DATE,
    DIM_CUSTOMER,
    DIM_SELLER,
    DIM_CATEGORY,
    DIM_PRODUCT,
    DIM_PAYMENT_TYPE,
    DIM_REVIEW_SCORE,
)
FACT_FEEDS = {
    FACT_ORDERS: ORDERS,
    FACT_ITEMS: ITEMS,
    FACT_PAYMENTS: PAYMENTS,
    FACT_REVIEWS: REVIEWS,
}
DATED_FACTS = tuple(fact for fact in FACT_FEEDS if fact.dated_by)
STAR = (*DIMENSIONS, *FACT_FEEDS)

# The versioned warehouse adds two SCD Type 2 dimensions, and a version key to the facts that reference them.
# ``valid_from`` is inclusive and ``valid_to`` is exclusive; null means unbounded.

DIM_CUSTOMER_VERSION = Table(
    "dim_customer_version",
    key=("customer_key",),
    fields=(
        Field("customer_key", FieldType.LONG),
        _id("customer_id"),
        Field("version", FieldType.INT),
        _id("customer_unique_id"),
        *_address_fields(),
        Field("valid_from", FieldType.MOMENT, required=False),
        Field("valid_to", FieldType.MOMENT, required=False),
        Field("is_current", FieldType.FLAG),
    ),
)
DIM_SELLER_VERSION = Table(
    "dim_seller_version",
    key=("seller_key",),
    fields=(
        Field("seller_key", FieldType.LONG),
        _id("seller_id"),
        Field("version", FieldType.INT),
        *_address_fields(),
        Field("valid_from", FieldType.DATE, required=False),
        Field("valid_to", FieldType.DATE, required=False),
        Field("ended_by", FieldType.TEXT, required=False),
    ),
)
VERSIONED_ORDERS = replace(
    FACT_ORDERS,
    fields=(
        *FACT_ORDERS.fields,
        Field("customer_version_key", FieldType.LONG, parent=DIM_CUSTOMER_VERSION),
    ),
)
VERSIONED_ITEMS = replace(
    FACT_ITEMS,
    fields=(
        *FACT_ITEMS.fields,
        Field("seller_version_key", FieldType.LONG, parent=DIM_SELLER_VERSION),
    ),
)
VERSIONED_STAR = (
    *DIMENSIONS,
    DIM_CUSTOMER_VERSION,
    DIM_SELLER_VERSION,
    VERSIONED_ORDERS,
    VERSIONED_ITEMS,
    FACT_PAYMENTS,
    FACT_REVIEWS,
)
# Orders that appear in the status log but haven't arrived in an export yet.
HELD_ORDERS = replace(ORDERS, name="held_orders")


def staging_table(feed: Table) -> Table:
    """Return the table that stages a feed's rows between import and load, such as ``stage_orders``."""
    return replace(feed, name=feed.name.replace("feed_", "stage_"))


def quarantine_table(source: Table) -> Table:
    """Return the table that stores a source's rejected rows with all their columns, such as ``rejected_orders``."""
    name = "rejected_" + source.name.removeprefix("feed_")
    return replace(
        source, name=name, fields=(*source.fields, Field("reason", FieldType.TEXT))
    )
