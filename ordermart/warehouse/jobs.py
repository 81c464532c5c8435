"""Jobs that load one part of the star schema into ``target_dir`` and return the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordermart import schemas
from ordermart.analytics import fulfilment, headline
from ordermart.operators.joins import join_dimensions, lookup
from ordermart.operators.relational import distinct_rows, union_all
from ordermart.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TRANSLATION,
    Table,
)
from ordermart.sources.database import Database
from ordermart.sources.inputs import Tables, read_feeds, read_input
from ordermart.warehouse.admission import unambiguous_customers, orders_with_valid_times
from ordermart.warehouse.facts import missing_amounts
from ordermart.warehouse.star import load_tables, screen_fact

_CATALOGUE_DIMENSIONS = (schemas.DIM_CATEGORY, schemas.DIM_PRODUCT, schemas.DIM_SELLER)


def load_dim_customer(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load deduplicated customers with consecutive surrogate keys."""
    feeds = read_feeds(spark, source_dir, [CUSTOMERS])
    return load_tables(feeds, Database(spark, target_dir), schemas.DIM_CUSTOMER)[
        schemas.DIM_CUSTOMER
    ]


def load_dim_seller(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load deduplicated sellers with consecutive surrogate keys."""
    feeds = read_feeds(spark, source_dir, [SELLERS])
    return load_tables(feeds, Database(spark, target_dir), schemas.DIM_SELLER)[
        schemas.DIM_SELLER
    ]


def load_dim_date(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load every date referenced by orders, items or reviews."""
    feeds = read_feeds(spark, source_dir, [ORDERS, ITEMS, REVIEWS])
    return load_tables(feeds, Database(spark, target_dir), schemas.DIM_DATE)[
        schemas.DIM_DATE
    ]


def load_lookup_dimensions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the category, payment type and review score dimensions, and return the members of all three."""
    feeds = read_feeds(spark, source_dir, [TRANSLATION, PAYMENTS, REVIEWS])
    tables = (schemas.DIM_CATEGORY, schemas.DIM_PAYMENT_TYPE, schemas.DIM_REVIEW_SCORE)
    star = load_tables(feeds, Database(spark, target_dir), *tables)

    def select_members(table: Table) -> DataFrame:
        english_name = (
            col("category_name_en") if table is schemas.DIM_CATEGORY else lit(None)
        )
        return star[table].select(
            lit(table.name).alias("dimension"),
            col(table.key[0]).alias("member_key"),
            col(table.attributes[0]).cast("string").alias("member"),
            english_name.cast("string").alias("member_en"),
        )

    return union_all(map(select_members, tables))


def load_dim_product(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load categories and products, and return the products joined to their category names."""
    feeds = read_feeds(spark, source_dir, [PRODUCTS, TRANSLATION])
    star = load_tables(
        feeds, Database(spark, target_dir), schemas.DIM_CATEGORY, schemas.DIM_PRODUCT
    )
    return _join_dimension_labels(
        star, schemas.DIM_PRODUCT, category_key=["category_name", "category_name_en"]
    )


def load_fact_orders(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the orders with their customer and date keys, and quarantine rejected rows."""
    feeds = read_feeds(spark, source_dir, [ORDERS, CUSTOMERS])
    star = load_tables(
        feeds, Database(spark, target_dir), schemas.DIM_CUSTOMER, schemas.FACT_ORDERS
    )
    return _join_dimension_labels(
        star, schemas.FACT_ORDERS, customer_key=["customer_id"]
    )


def load_fact_order_items(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the items with their product, seller and date keys, and quarantine rejected rows."""
    feeds = read_feeds(spark, source_dir, [ITEMS, PRODUCTS, TRANSLATION, SELLERS])
    star = load_tables(
        feeds, Database(spark, target_dir), *_CATALOGUE_DIMENSIONS, schemas.FACT_ITEMS
    )
    return _join_dimension_labels(
        star, schemas.FACT_ITEMS, product_key=["product_id"], seller_key=["seller_id"]
    )


def load_fact_payments(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the payments with their payment type key."""
    feeds = read_feeds(spark, source_dir, [PAYMENTS])
    star = load_tables(
        feeds,
        Database(spark, target_dir),
        schemas.DIM_PAYMENT_TYPE,
        schemas.FACT_PAYMENTS,
    )
    return _join_dimension_labels(
        star, schemas.FACT_PAYMENTS, payment_type_key=["payment_type"]
    )


def load_fact_reviews(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the reviews of valid orders with their score and date keys, and quarantine the rest."""
    feeds = read_feeds(spark, source_dir, [REVIEWS, ORDERS, CUSTOMERS])
    valid_time_orders = distinct_rows(
        orders_with_valid_times(feeds[ORDERS]), "order_id", "customer_id"
    )
    inputs = feeds | {
        schemas.FACT_ORDERS: lookup(
            valid_time_orders, unambiguous_customers(feeds[CUSTOMERS]), "customer_id"
        )
    }
    star = load_tables(
        inputs,
        Database(spark, target_dir),
        schemas.DIM_REVIEW_SCORE,
        schemas.FACT_REVIEWS,
    )
    return _join_dimension_labels(
        star, schemas.FACT_REVIEWS, review_score_key=["review_score"]
    )


def quarantine_rejected_rows(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Quarantine the orders and items that a load would reject, and return their monetary amounts."""
    feeds = read_feeds(
        spark,
        source_dir,
        [ORDERS, CUSTOMERS, ITEMS, PRODUCTS, TRANSLATION, SELLERS, PAYMENTS],
    )
    inputs = feeds | load_tables(
        feeds, Database(spark), schemas.DIM_CUSTOMER, *_CATALOGUE_DIMENSIONS
    )
    validated = [
        screen_fact(fact, inputs) for fact in (schemas.FACT_ORDERS, schemas.FACT_ITEMS)
    ]
    rejected = Database(spark, target_dir).write_all(
        {rows.quarantine: rows.rejected() for rows in validated}
    )
    return missing_amounts(*rejected.values(), feeds[PAYMENTS])


def customer_months(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the orders, and return each customer's purchase months from the stored tables."""
    star = _load_orders(spark, source_dir, target_dir)
    return _replace_customer_key_with_id(headline.customer_months(star), star)


def customer_month_counts(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the orders, and count each customer's purchase months from the stored tables."""
    star = _load_orders(spark, source_dir, target_dir)
    return _replace_customer_key_with_id(headline.customer_month_counts(star), star)


def delivery_weekdays(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the date dimension, and use it to break down orders by purchase weekday and delivery weekday."""
    dim_date = load_dim_date(spark, source_dir, target_dir)
    return fulfilment.delivery_weekdays(read_input(spark, source_dir, ORDERS), dim_date)


def _load_orders(
    spark: SparkSession, source_dir: str, target_dir: str | None
) -> Tables:
    feeds = read_feeds(spark, source_dir, [ORDERS, CUSTOMERS, ITEMS, REVIEWS])
    return load_tables(
        feeds,
        Database(spark, target_dir),
        schemas.DIM_DATE,
        schemas.DIM_CUSTOMER,
        schemas.FACT_ORDERS,
    )


def _replace_customer_key_with_id(df: DataFrame, star: Tables) -> DataFrame:
    joined_df = join_dimensions(df, [(star[schemas.DIM_CUSTOMER], "customer_key")])
    return joined_df.select("customer_id", *df.drop("customer_key").columns)


def _join_dimension_labels(
    star: Tables, table: Table, **labels: list[str]
) -> DataFrame:
    """Join the given dimension columns to a stored table, placing them after their foreign key."""
    joins = [
        (star[table.parents[key]].select(key, *names), key)
        for key, names in labels.items()
    ]
    columns = [
        column for name in table.columns for column in (name, *labels.get(name, ()))
    ]
    return join_dimensions(star[table], joins).select(columns)
