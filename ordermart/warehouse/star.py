"""Star schema orchestration: table builders, their dependencies and the load order."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from ordermart import schemas
from ordermart.schemas import STAR, Table
from ordermart.session import run_concurrently
from ordermart.sources.database import Database
from ordermart.sources.inputs import Tables
from ordermart.sources.scratch import cache, materialize, temporary_results
from ordermart.warehouse import dimensions, facts

# Tables depend only on the feeds and on earlier waves, so the tables within a wave are built concurrently.
LOAD_WAVES = (
    (
        schemas.DIM_DATE,
        schemas.DIM_CUSTOMER,
        schemas.DIM_SELLER,
        schemas.DIM_CATEGORY,
        schemas.DIM_PAYMENT_TYPE,
        schemas.DIM_REVIEW_SCORE,
    ),
    (schemas.DIM_PRODUCT, schemas.FACT_ORDERS),
    (schemas.FACT_ITEMS, schemas.FACT_PAYMENTS, schemas.FACT_REVIEWS),
)

# Each dimension's builder, and the feeds or upstream tables passed to it.
DIMENSION_BUILDERS = {
    schemas.DIM_DATE: (
        dimensions.dim_date,
        (schemas.ORDERS, schemas.ITEMS, schemas.REVIEWS),
    ),
    schemas.DIM_CUSTOMER: (dimensions.dim_customer, (schemas.CUSTOMERS,)),
    schemas.DIM_SELLER: (dimensions.dim_seller, (schemas.SELLERS,)),
    schemas.DIM_CATEGORY: (dimensions.dim_category, (schemas.TRANSLATION,)),
    schemas.DIM_PRODUCT: (
        dimensions.dim_product,
        (schemas.PRODUCTS, schemas.DIM_CATEGORY),
    ),
    schemas.DIM_PAYMENT_TYPE: (dimensions.dim_payment_type, (schemas.PAYMENTS,)),
    schemas.DIM_REVIEW_SCORE: (dimensions.dim_review_score, (schemas.REVIEWS,)),
}
FACT_BUILDERS = {
    schemas.FACT_ORDERS: (facts.fact_orders, (schemas.ORDERS, schemas.DIM_CUSTOMER)),
    schemas.FACT_ITEMS: (
        facts.fact_order_items,
        (schemas.ITEMS, schemas.DIM_PRODUCT, schemas.DIM_SELLER, schemas.PRODUCTS),
    ),
    schemas.FACT_PAYMENTS: (
        facts.fact_payments,
        (schemas.PAYMENTS, schemas.DIM_PAYMENT_TYPE),
    ),
    schemas.FACT_REVIEWS: (
        facts.fact_reviews,
        (schemas.REVIEWS, schemas.DIM_REVIEW_SCORE, schemas.FACT_ORDERS),
    ),
}


class BuildStep(Protocol):
    """Builds one table, and returns it together with any side outputs such as its quarantine table."""

    def __call__(self, table: Table, inputs: Tables) -> Tables: ...


def build_dimension(
    table: Table, inputs: Tables, existing_df: DataFrame | None = None
) -> DataFrame:
    """Build a dimension from the feeds and upstream tables, returning only new rows if ``existing_df`` is given."""
    builder, sources = DIMENSION_BUILDERS[table]
    return builder(*(inputs[source] for source in sources), existing_df)


def screen_fact(table: Table, inputs: Tables, **options) -> facts.ValidatedRows:
    """Validate a fact's feed rows and resolve them against upstream tables, passing ``options`` to its builder."""
    builder, sources = FACT_BUILDERS[table]
    return builder(*(inputs[source] for source in sources), **options)


def run_in_waves(
    spark: SparkSession, feeds: Tables, step: BuildStep, tables: Iterable[Table] = STAR
) -> Tables:
    """Run ``step`` for each table, passing it the feeds and all outputs of earlier waves."""
    requested = set(tables)
    built: Tables = {}
    for wave in LOAD_WAVES:
        build = partial(step, inputs=feeds | built)
        for outputs in run_concurrently(
            spark, build, (table for table in wave if table in requested)
        ).values():
            built |= outputs
    return built


def load_tables(feeds: Tables, warehouse: Database, *tables: Table) -> Tables:
    """Build and overwrite the given tables, without an audit, and return the stored results."""
    return run_in_waves(
        warehouse.spark, feeds, partial(save_table, database=warehouse), tables
    )


def save_table(table: Table, inputs: Tables, database: Database) -> Tables:
    """Write a table directly in its final layout, along with its quarantine table if it is a fact."""
    if table in DIMENSION_BUILDERS:
        return {table: database.write_table(table, build_dimension(table, inputs))}
    with temporary_results(database.spark):
        return save_cached_fact(
            table, screen_fact(table, inputs).tables(cache), database
        )


def save_cached_fact(fact: Table, tables: Tables, database: Database) -> Tables:
    """Write a fact before the tables that share its cache, as concurrent writes would each compute the rows."""
    stored = {fact: database.write_table(fact, tables[fact])}
    return stored | database.write_all(
        {table: df for table, df in tables.items() if table != fact}
    )


def draft_table(table: Table, inputs: Tables) -> Tables:
    """Materialize a table and any quarantine table in scratch storage, for a dry run or as an intermediate result."""
    if table in FACT_BUILDERS:
        return screen_fact(table, inputs).tables()
    return {table: materialize(build_dimension(table, inputs))}


def reset_warehouse(warehouse: Database, namespace: str | None = None) -> None:
    """Recreate the star schema and existing quarantine tables empty; register the star under ``namespace`` if given."""
    quarantine_tables = map(schemas.quarantine_table, schemas.FACT_FEEDS.values())
    warehouse.reset([*STAR, *filter(warehouse.exists, quarantine_tables)])
    if namespace:
        warehouse.register(namespace, STAR)
