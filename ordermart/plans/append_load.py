"""Incremental load that appends possibly overlapping batches without modifying loaded rows.

Each existing table is first filtered to the ids referenced by the batch. Spark broadcasts those if they are small
enough, so a small batch scans the warehouse but avoids a warehouse-sized shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from ordermart import schemas
from ordermart.operators.joins import lookup, filter_by_keys
from ordermart.operators.relational import union_all
from ordermart.operators.sieves import bloom_prefilter, split_possible_duplicates
from ordermart.schemas import (
    DIMENSIONS,
    FACT_FEEDS,
    SOURCE_DIGEST,
    STAR,
    Table,
    quarantine_table,
)
from ordermart.sources.database import Database
from ordermart.sources.inputs import Tables, empty_dataframe, with_missing_feeds
from ordermart.sources.scratch import materialize, temporary_results
from ordermart.warehouse.audit import validate_required_values
from ordermart.warehouse.facts import ValidatedRows, source_digest, with_order_presence
from ordermart.warehouse.star import (
    DIMENSION_BUILDERS,
    build_dimension,
    run_in_waves,
    screen_fact,
)

# Rejection reasons that a late-arriving parent record can resolve.
MISSING_PARENT_REASONS = (
    "unknown_customer",
    "unknown_product",
    "unknown_seller",
    "unknown_order",
)

# Lookup tables that grow with the data, mapped to the join key that feed rows use.
_LOOKUP_KEYS = {
    schemas.DIM_CUSTOMER: "customer_id",
    schemas.DIM_SELLER: "seller_id",
    schemas.DIM_PRODUCT: "product_id",
    schemas.FACT_ORDERS: "order_id",
}


def append_delivery(
    batch: Tables, warehouse: Database, needs_order: bool = False
) -> Tables:
    """Append new rows from any of the eight feeds and return the stored warehouse tables.

    Surrogate keys for new dimension rows continue from the existing ones. Every distinct fact row is either loaded
    or quarantined: an exact duplicate of a loaded row is skipped, and a different row with an existing key is
    rejected as ``repeated_key``. A rejected row is retried when a batch contains its customer, product, seller or
    order, and is removed from quarantine if it loads. With ``needs_order``, items and payments are also
    quarantined until their order arrives.

    The load is idempotent: rerunning a batch, even after a partial failure, appends only the missing rows.
    """
    validate_required_values(batch)
    stale_rejects: Tables = {}

    def append_table(table: Table, inputs: Tables) -> Tables:
        if table in DIMENSIONS:
            return _extend_dimension(table, inputs, batch, warehouse)
        feed = FACT_FEEDS[table]
        attempted_feeds = {}
        if feed in batch or warehouse.exists(quarantine_table(feed)):
            attempted_feeds[feed], stale_rejects[quarantine_table(feed)] = _extend_fact(
                table, inputs, warehouse, needs_order
            )
        warehouse.create_missing([table])
        return {table: warehouse.read(table), **attempted_feeds}

    with temporary_results(warehouse.spark):
        stored_tables = run_in_waves(
            warehouse.spark, with_missing_feeds(warehouse.spark, batch), append_table
        )
        _remove_from_quarantine(stale_rejects, warehouse)
    return {table: stored_tables[table] for table in STAR}


def extend_dimensions(batch: Tables, warehouse: Database) -> Tables:
    """Append only new dimension rows and return the stored dimensions."""

    def append_dimension(table: Table, inputs: Tables) -> Tables:
        return _extend_dimension(table, inputs, batch, warehouse)

    return run_in_waves(
        warehouse.spark,
        with_missing_feeds(warehouse.spark, batch),
        append_dimension,
        DIMENSIONS,
    )


def _extend_dimension(
    table: Table, inputs: Tables, batch: Tables, warehouse: Database
) -> Tables:
    _, sources = DIMENSION_BUILDERS[table]
    if any(source in batch for source in sources):
        warehouse.write_table(
            table,
            build_dimension(table, inputs, warehouse.read_or_empty(table)),
            "append",
        )
    warehouse.create_missing([table])
    return {table: warehouse.read(table)}


def _extend_fact(
    fact: Table, inputs: Tables, warehouse: Database, needs_order: bool
) -> tuple[DataFrame, DataFrame]:
    """Append to a fact and its quarantine. Return the attempted feed rows and the stale quarantine entries."""
    feed = FACT_FEEDS[fact]
    quarantine = quarantine_table(feed)
    prior_rejects = _find_affected_rejects(feed, inputs, warehouse)
    attempted_df = inputs[feed].select(feed.columns).union(prior_rejects.drop("reason"))
    new_df = _filter_unloaded_rows(attempted_df, fact, warehouse)

    rejected_df = new_df.filter("is_contested").select(
        *feed.columns, lit("repeated_key").alias("reason")
    )
    if not new_df.isEmpty():
        untranslated_df = prior_rejects.filter("reason = 'untranslated_product'")
        unique_df = new_df.filter("NOT is_contested").select(feed.columns)
        outputs = _validate_fact_rows(
            fact, inputs | {feed: unique_df}, untranslated_df, needs_order
        ).tables()
        rejected_df = rejected_df.union(outputs[quarantine])
        warehouse.write_all(
            {fact: outputs[fact], quarantine: rejected_df.subtract(prior_rejects)},
            "append",
        )
    return attempted_df, prior_rejects.subtract(rejected_df)


def _find_affected_rejects(
    feed: Table, inputs: Tables, warehouse: Database
) -> DataFrame:
    """Return quarantined rows that share a key with an incoming row or reference an incoming parent."""
    quarantine = quarantine_table(feed)
    if (
        not warehouse.exists(quarantine)
        or (rejected_df := warehouse.read(quarantine)).isEmpty()
    ):
        return empty_dataframe(warehouse.spark, quarantine.schema)

    def find_matching_rejects(source: Table) -> DataFrame:
        # Either side may be large, so prefilter each with a Bloom filter built from the other.
        keys_df = inputs[source].select(*source.key)
        candidates_df = bloom_prefilter(rejected_df, keys_df, source.key)
        return filter_by_keys(
            rejected_df,
            materialize(bloom_prefilter(keys_df, candidates_df, source.key)),
            source.key,
        )

    return materialize(
        union_all(map(find_matching_rejects, (feed, *feed.parents.values()))).distinct()
    )


def _filter_unloaded_rows(df: DataFrame, fact: Table, warehouse: Database) -> DataFrame:
    """Deduplicate feed rows and drop loaded ones. ``is_contested`` flags key conflicts with stored or new rows."""
    feed = FACT_FEEDS[fact]
    new_df, conflicting_df = _split_new_and_conflicting(df, fact, warehouse)
    unique_df, possible_duplicates = split_possible_duplicates(new_df, feed.key)
    distinct_df = possible_duplicates.distinct().withColumn("key", struct(*feed.key))
    counted_df = lookup(
        distinct_df,
        distinct_df.groupBy("key").count().filter("count > 1"),
        "key",
        "left",
    )
    flagged_dfs = (
        unique_df.withColumn("is_contested", lit(False)),
        counted_df.select(*feed.columns, isnotnull("count").alias("is_contested")),
        conflicting_df.distinct().withColumn("is_contested", lit(True)),
    )
    return materialize(union_all(flagged_dfs))


def _split_new_and_conflicting(
    df: DataFrame, fact: Table, warehouse: Database
) -> tuple[DataFrame, DataFrame]:
    """Split feed rows into those with a new key and those whose key belongs to a different stored row.

    A single join drops already loaded rows so that later steps do not read them again.
    """
    feed = FACT_FEEDS[fact]
    if not warehouse.exists(fact):
        return df, df.limit(0)
    digests = warehouse.read_digests(fact).toDF(*feed.key, SOURCE_DIGEST)
    candidates_df = bloom_prefilter(digests, df, feed.key).withColumn(
        "is_taken", lit(True)
    )
    unmatched_df = df.join(candidates_df, list(feed.key), "left").filter(
        ~source_digest(feed).eqNullSafe(col(SOURCE_DIGEST))
    )
    unloaded_df = materialize(unmatched_df.select(*feed.columns, "is_taken"))

    # An unaudited load may have left several rows with the same key. A match with any of them counts as loaded.
    conflicting_df = unloaded_df.filter("is_taken").withColumn(
        SOURCE_DIGEST, source_digest(feed)
    )
    conflicting_df = conflicting_df.join(
        filter_by_keys(digests, conflicting_df, feed.key), digests.columns, "left_anti"
    )
    return unloaded_df.filter(isnull("is_taken")).select(
        feed.columns
    ), conflicting_df.select(feed.columns)


def _validate_fact_rows(
    fact: Table, inputs: Tables, untranslated_df: DataFrame, needs_order: bool
) -> ValidatedRows:
    """Run the standard fact validation against only the stored rows that the feed references."""
    feed = FACT_FEEDS[fact]
    join_keys = {
        table: key for table, key in _LOOKUP_KEYS.items() if key in feed.parents
    }
    inputs = inputs | {
        table: filter_by_keys(inputs[table], inputs[feed], [key])
        for table, key in join_keys.items()
    }
    if fact is schemas.FACT_ITEMS:
        # Untranslated products are not in any dimension, so the quarantine is the only record of their arrival.
        product_dfs = (inputs[schemas.PRODUCTS], untranslated_df)
        inputs[schemas.PRODUCTS] = union_all(
            df.select("product_id") for df in product_dfs
        )
    df = screen_fact(fact, inputs).rows
    if needs_order and fact in (schemas.FACT_ITEMS, schemas.FACT_PAYMENTS):
        reason = coalesce("reason", when(isnull("has_order"), "unknown_order"))
        df = with_order_presence(df, inputs[schemas.FACT_ORDERS]).withColumn(
            "reason", reason
        )
    return ValidatedRows(fact, df)


def _remove_from_quarantine(stale_rejects: Tables, warehouse: Database) -> None:
    """Delete stale quarantine entries. Orders go last so that a rerun after a failure retries their child rows."""
    remaining_rejects = {}
    for table in reversed([quarantine_table(feed) for feed in FACT_FEEDS.values()]):
        if table in stale_rejects and not stale_rejects[table].isEmpty():
            stale_df = materialize(
                stale_rejects[table].select(struct("*").alias("entry"))
            )
            remaining_rejects[table] = warehouse.read(table).join(
                stale_df, struct(*table.columns) == stale_df["entry"], "left_anti"
            )
    if remaining_rejects:
        warehouse.replace_all(remaining_rejects)
