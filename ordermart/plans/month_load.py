"""Reload one monthly partition of the date-partitioned facts without rewriting the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ordermart.operators.joins import filter_by_keys
from ordermart.operators.relational import union_all
from ordermart.plans.append_load import extend_dimensions
from ordermart.schemas import (
    DATED_FACTS,
    FACT_FEEDS,
    FACT_ITEMS,
    FACT_ORDERS,
    FACT_REVIEWS,
    PAYMENTS,
    REVIEWS,
    Table,
)
from ordermart.session import run_concurrently
from ordermart.sources.database import Database, month_partition_path
from ordermart.sources.inputs import Tables
from ordermart.sources.scratch import cache, materialize, temporary_results
from ordermart.warehouse.audit import validate_required_values, validate_constraints
from ordermart.warehouse.facts import ValidatedRows, get_partition_time_column
from ordermart.warehouse.star import run_in_waves, save_cached_fact, screen_fact


def reload_month(feeds: Tables, warehouse: Database, year: int, month: int) -> None:
    """Overwrite one month's orders, items, reviews and quarantined rows from the eight feeds.

    Existing dimension rows keep their keys, and new ones are appended. The month is written and audited in a
    draft location before it is published, so a failure leaves the existing rows readable.

    The month's feed rows and related rows from other months are filtered once and materialized in scratch
    storage. Downstream steps then scale with the size of the month rather than the full history.
    """
    spark = warehouse.spark

    def is_in_month(fact: Table) -> Column:
        timestamp = col(get_partition_time_column(fact))
        return timestamp.isNotNull() & timestamp.startswith(f"{year:04}-{month:02}-")

    def extract_month(fact: Table) -> DataFrame:
        return materialize(feeds[FACT_FEEDS[fact]].filter(is_in_month(fact)))

    date_key_range = year * 10000 + month * 100, year * 10000 + month * 100 + 99
    other_months = {
        fact: warehouse.read(fact).filter(~col(fact.dated_by).between(*date_key_range))
        for fact in DATED_FACTS
    }

    with temporary_results(spark), warehouse.drafts() as draft_db:
        batch = {feed: df for feed, df in feeds.items() if feed is not PAYMENTS}
        batch |= {
            FACT_FEEDS[fact]: df
            for fact, df in run_concurrently(spark, extract_month, DATED_FACTS).items()
        }
        validate_required_values(batch)
        # Review ids in this month may conflict with reviews from any other month.
        same_key_reviews = {
            REVIEWS: materialize(
                filter_by_keys(feeds[REVIEWS], batch[REVIEWS], REVIEWS.key)
            )
        }

        def write_draft(fact: Table, inputs: Tables) -> Tables:
            if fact is FACT_REVIEWS:
                referenced_orders = filter_by_keys(
                    other_months[FACT_ORDERS], batch[REVIEWS], FACT_ORDERS.key
                )
                inputs = inputs | {
                    FACT_ORDERS: inputs[FACT_ORDERS].union(referenced_orders)
                }
            validated = ValidatedRows(
                fact, screen_fact(fact, inputs).rows.filter(is_in_month(fact))
            )
            tables = validated.tables(cache)
            other_month_rejects = warehouse.read_or_empty(validated.quarantine).filter(
                ~is_in_month(fact)
            )
            tables[validated.quarantine] = tables[validated.quarantine].union(
                other_month_rejects
            )
            return save_cached_fact(fact, tables, draft_db)

        dimensions = extend_dimensions(batch, warehouse)
        draft_tables = run_in_waves(
            spark, batch | same_key_reviews | dimensions, write_draft, DATED_FACTS
        )
        facts_to_audit = _with_related_rows(
            draft_tables,
            other_months,
            {FACT_ORDERS: warehouse.read_month(FACT_ORDERS, year, month)},
        )
        validate_constraints(spark, dimensions | facts_to_audit, DATED_FACTS)
        paths = [
            month_partition_path(table, year, month) if table.dated_by else table.name
            for table in draft_tables
        ]
        warehouse.switch_to(draft_db, paths)


def _with_related_rows(
    draft_tables: Tables, other_months: Tables, old_partitions: Tables
) -> Tables:
    """Return the month's facts plus rows from other months that share a key or are linked by a foreign key."""

    def union_with_draft(fact: Table, related_df: DataFrame) -> DataFrame:
        return draft_tables[fact].union(materialize(related_df.distinct()))

    items = union_with_draft(
        FACT_ITEMS,
        filter_by_keys(
            other_months[FACT_ITEMS], draft_tables[FACT_ITEMS], FACT_ITEMS.key
        ),
    )
    same_key_reviews = filter_by_keys(
        other_months[FACT_REVIEWS], draft_tables[FACT_REVIEWS], FACT_REVIEWS.key
    )
    dependent_reviews = filter_by_keys(
        other_months[FACT_REVIEWS], old_partitions[FACT_ORDERS], FACT_ORDERS.key
    )
    reviews = union_with_draft(FACT_REVIEWS, same_key_reviews.union(dependent_reviews))
    order_keys = union_all(
        df.select(*FACT_ORDERS.key) for df in (draft_tables[FACT_ORDERS], reviews)
    )
    orders = union_with_draft(
        FACT_ORDERS,
        filter_by_keys(other_months[FACT_ORDERS], order_keys, FACT_ORDERS.key),
    )
    return {FACT_ORDERS: orders, FACT_ITEMS: items, FACT_REVIEWS: reviews}
