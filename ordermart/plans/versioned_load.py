"""Recurring load with data cleansing and SCD Type 2 history.

Builds the standard star schema from cleansed feeds, with one current row per customer and seller,
so all headline queries work on it. Orders and items get an additional foreign key to the customer
or seller version in effect at purchase time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    sort_array,
    struct,
    substring,
    trim,
    try_element_at,
    when,
)

from ordermart import schemas
from ordermart.functions.times import date_from_key, day_start, parse_time, repair_time
from ordermart.history.customers import customer_versions
from ordermart.history.orders import status_entered_at
from ordermart.history.sellers import seller_versions
from ordermart.operators.joins import lookup, lookup_key
from ordermart.operators.numbering import add_surrogate_key
from ordermart.operators.relational import (
    select_and_rename,
    distinct_rows,
    filter_not_null,
    max_row_per_key,
    min_row_per_key,
)
from ordermart.operators.sieves import bloom_prefilter, split_possible_duplicates
from ordermart.operators.timeline import join_as_of
from ordermart.quality.cleansing import (
    default_translation,
    impute_measures,
    standardise_addresses,
)
from ordermart.schemas import ADDRESS_COLUMNS, Table
from ordermart.session import run_concurrently
from ordermart.sources.database import Database
from ordermart.sources.inputs import Tables
from ordermart.sources.scratch import cache, materialize, temporary_results
from ordermart.transforms.orders import get_purchases
from ordermart.warehouse.audit import validate_constraints
from ordermart.warehouse.dimensions import PRODUCT_COLUMNS, SELLER_COLUMNS
from ordermart.warehouse.facts import ValidatedRows
from ordermart.warehouse.star import run_in_waves, save_table, screen_fact

INPUTS = (
    *schemas.FEEDS,
    schemas.CUSTOMER_UPDATES,
    schemas.SELLER_SNAPSHOTS,
    schemas.ORDER_UPDATES,
)
DEFAULT_CATEGORY = "uncategorised"

# Maximum number of versions inlined as an array per customer or seller. Longer histories use an as-of join.
MAX_INLINE_VERSIONS = 16

# Maps each order status to the column that records when the order entered it.
STATUS_TIMESTAMP_COLUMNS = {
    "processing": "order_purchase_timestamp",
    "invoiced": "order_approved_at",
    "shipped": "order_delivered_carrier_date",
    "delivered": "order_delivered_customer_date",
}


def rebuild_versioned(inputs: Tables, warehouse: Database) -> Tables:
    """Rebuild the versioned warehouse from ``INPUTS``, publishing only after every table passes its audit."""
    spark = warehouse.spark
    preprocessors = {
        schemas.DIM_CUSTOMER_VERSION: _customer_versions,
        schemas.DIM_SELLER_VERSION: _seller_versions,
        schemas.PRODUCTS: _clean_products,
        schemas.ORDERS: _current_orders,
        schemas.HELD_ORDERS: _log_only_orders,
    }
    versioned_fact_builders = {
        schemas.FACT_ORDERS: _orders_with_version,
        schemas.FACT_ITEMS: _items_with_version,
    }
    quarantines = map(schemas.quarantine_table, schemas.FACT_FEEDS.values())
    tables = (*schemas.VERSIONED_STAR, *quarantines, schemas.HELD_ORDERS)
    with temporary_results(spark), warehouse.drafts() as draft_db:

        def write_draft(table: Table, inputs: Tables) -> Tables:
            if table not in versioned_fact_builders:
                return save_table(table, inputs, draft_db)
            with temporary_results(spark):
                return draft_db.write_all(versioned_fact_builders[table](inputs)) | {
                    table: draft_db.read(table)
                }

        def prepare_table(table: Table) -> DataFrame:
            df = preprocessors[table](inputs)
            return (
                draft_db.write_table(table, df) if table in tables else materialize(df)
            )

        prepared = run_concurrently(spark, prepare_table, preprocessors)
        star = prepared | run_in_waves(
            spark, prepared | _clean_feeds(inputs, prepared), write_draft
        )
        validate_constraints(spark, star, schemas.VERSIONED_STAR)
        warehouse.switch_to(draft_db, [table.name for table in tables])
    return warehouse.read_all(tables)


def _customer_versions(inputs: Tables) -> DataFrame:
    """Build customer versions, standardising addresses first so spelling variants do not create new versions."""
    customers = standardise_addresses(inputs[schemas.CUSTOMERS], "customer_")
    return customer_versions(
        customers, standardise_addresses(inputs[schemas.CUSTOMER_UPDATES], "customer_")
    )


def _seller_versions(inputs: Tables) -> DataFrame:
    """Build seller versions. Sellers absent from all snapshots get one version with unbounded validity."""
    snapshots = inputs[schemas.SELLER_SNAPSHOTS]
    snapshot_versions = seller_versions(standardise_addresses(snapshots, "seller_"))
    unmatched_sellers = _deduplicate_sellers(inputs).join(
        distinct_rows(snapshots, "seller_id"), "seller_id", "left_anti"
    )
    versions = snapshot_versions.unionByName(
        unmatched_sellers.withColumn("version", lit(1)), allowMissingColumns=True
    )
    return add_surrogate_key(materialize(versions), "seller_key")


def _deduplicate_sellers(inputs: Tables) -> DataFrame:
    """Return one row per seller, preferring rows that have an address."""
    sellers = standardise_addresses(
        select_and_rename(inputs[schemas.SELLERS], SELLER_COLUMNS)
    )
    return max_row_per_key(sellers, ["seller_id"], ADDRESS_COLUMNS)


def _clean_products(inputs: Tables) -> DataFrame:
    """Deduplicate products, fill in missing categories and impute the four measures."""
    renamed_df = select_and_rename(inputs[schemas.PRODUCTS], PRODUCT_COLUMNS)
    deduped_df = max_row_per_key(renamed_df, ["product_id"], renamed_df.columns[1:])
    categorised_df = deduped_df.withColumn(
        "category_name",
        coalesce(_normalize_label("category_name"), lit(DEFAULT_CATEGORY)),
    )
    return (
        impute_measures(categorised_df)
        .select(renamed_df.columns)
        .toDF(*PRODUCT_COLUMNS)
    )


def _summarize_order_log(inputs: Tables) -> DataFrame:
    """Aggregate the status log into each order's ``latest`` update and the time it first entered each status."""
    per_order = (
        inputs[schemas.ORDER_UPDATES]
        .withColumn("order_status", _normalize_label("order_status"))
        .groupBy("order_id")
    )
    return per_order.agg(
        F.max(struct("changed_at", "update_id", "order_status", "customer_id")).alias(
            "latest"
        ),
        *(
            F.min(status_entered_at(status)).alias(status)
            for status in STATUS_TIMESTAMP_COLUMNS
        ),
    )


def _log_only_orders(inputs: Tables) -> DataFrame:
    """Return orders found only in the log. They lack a delivery estimate, so they are held until exported."""
    exported_orders = bloom_prefilter(
        inputs[schemas.ORDERS], inputs[schemas.ORDER_UPDATES], ["order_id"]
    )
    log_only_df = _summarize_order_log(inputs).join(
        distinct_rows(exported_orders, "order_id"), "order_id", "left_anti"
    )
    timestamps = [
        _format_timestamp(col(status), lit(None)).alias(name)
        for status, name in STATUS_TIMESTAMP_COLUMNS.items()
    ]
    estimated_delivery = lit(None).cast("string").alias("order_estimated_delivery_date")
    return log_only_df.select(
        "order_id",
        "latest.customer_id",
        "latest.order_status",
        *timestamps,
        estimated_delivery,
    )


def _current_orders(inputs: Tables) -> DataFrame:
    """Merge the status log into exported orders, filling missing timestamps and applying newer statuses."""
    orders = _with_repaired_times(inputs, schemas.ORDERS).withColumn(
        "order_status", _normalize_label("order_status")
    )
    unchanged_df, merge_candidates = split_possible_duplicates(
        orders, ["order_id"], inputs[schemas.ORDER_UPDATES]
    )
    log_summary = _summarize_order_log(inputs)
    export_timestamps = {
        status: parse_time(name) for status, name in STATUS_TIMESTAMP_COLUMNS.items()
    }
    should_update_status = (
        col("latest.changed_at") > greatest(*export_timestamps.values())
    ) & (col("order_status") != "canceled")
    status = when(should_update_status, col("latest.order_status")).otherwise(
        col("order_status")
    )
    timestamps = {
        name: _format_timestamp(
            coalesce(export_timestamps[status_name], status_name), name
        )
        for status_name, name in STATUS_TIMESTAMP_COLUMNS.items()
    }
    merged_df = (
        merge_candidates.distinct()
        .join(log_summary, "order_id", "left")
        .withColumns({**timestamps, "order_status": status})
    )
    return merged_df.select(schemas.ORDERS.columns).union(
        unchanged_df.select(schemas.ORDERS.columns)
    )


def _clean_feeds(inputs: Tables, prepared: Tables) -> Tables:
    """Cleanse the eight feeds of conflicting and missing values that would cause fact rows to be rejected."""
    customers = (
        prepared[schemas.DIM_CUSTOMER_VERSION]
        .filter("is_current")
        .select(schemas.DIM_CUSTOMER.attributes)
    )
    feed_sellers = _deduplicate_sellers(inputs).withColumn("is_present", lit(True))
    seller_candidates = feed_sellers.unionByName(
        prepared[schemas.DIM_SELLER_VERSION], allowMissingColumns=True
    )
    sellers = max_row_per_key(
        seller_candidates, ["seller_id"], ["is_present", "version", *ADDRESS_COLUMNS]
    ).select("seller_id", *ADDRESS_COLUMNS)

    category_col, english_col = schemas.TRANSLATION.columns
    translations = inputs[schemas.TRANSLATION].withColumns(
        {category_col: _normalize_label(category_col), "is_default": lit(False)}
    )
    defaults = default_translation(prepared[schemas.PRODUCTS]).withColumn(
        "is_default", lit(True)
    )
    return {
        schemas.CUSTOMERS: customers.toDF(*schemas.CUSTOMERS.columns),
        schemas.SELLERS: sellers.toDF(*schemas.SELLERS.columns),
        schemas.PRODUCTS: prepared[schemas.PRODUCTS],
        schemas.TRANSLATION: min_row_per_key(
            translations.unionByName(defaults),
            [category_col],
            ["is_default", english_col],
        ).drop("is_default"),
        schemas.ORDERS: prepared[schemas.ORDERS],
        schemas.ITEMS: _with_repaired_times(inputs, schemas.ITEMS),
        schemas.PAYMENTS: inputs[schemas.PAYMENTS].withColumn(
            "payment_type", _normalize_label("payment_type")
        ),
        schemas.REVIEWS: _with_repaired_times(inputs, schemas.REVIEWS),
    }


def _orders_with_version(star: Tables) -> Tables:
    """Build the order fact with customer version keys, along with its quarantine table."""
    customers, changes = _with_history(
        star[schemas.DIM_CUSTOMER], star[schemas.DIM_CUSTOMER_VERSION], "customer"
    )
    validated_df = screen_fact(
        schemas.FACT_ORDERS,
        star | {schemas.DIM_CUSTOMER: customers},
        carried=["history"],
    ).rows
    timestamped_df = validated_df.withColumn(
        "purchased_at", parse_time("order_purchase_timestamp")
    )
    tables = ValidatedRows(
        schemas.FACT_ORDERS, timestamped_df, ["history", "purchased_at"]
    ).tables(cache)
    orders = filter_not_null(tables.pop(schemas.FACT_ORDERS), "order_id")
    return tables | {
        schemas.VERSIONED_ORDERS: _with_version(orders, changes, "customer")
    }


def _items_with_version(star: Tables) -> Tables:
    """Build the item fact with seller version keys, along with its quarantine table.

    Items with no known purchase time fall back to their shipping limit date.
    """
    sellers, changes = _with_history(
        star[schemas.DIM_SELLER], star[schemas.DIM_SELLER_VERSION], "seller"
    )
    tables = screen_fact(
        schemas.FACT_ITEMS, star | {schemas.DIM_SELLER: sellers}, carried=["history"]
    ).tables(cache)
    items = tables.pop(schemas.FACT_ITEMS)
    # Skip the purchase time lookup when the seller has only ever had one version.
    needs_timestamp = isnull("history") | isnotnull(
        try_element_at("history", lit(-1))["since"]
    )
    timestamped_df = lookup(
        items.filter(needs_timestamp), _purchase_times(star), "order_id", "left"
    )
    timestamped_df = timestamped_df.withColumn(
        "purchased_at",
        coalesce("purchased_at", day_start(date_from_key("shipping_date_key"))),
    )
    items = timestamped_df.unionByName(
        items.filter(~needs_timestamp), allowMissingColumns=True
    )
    return tables | {schemas.VERSIONED_ITEMS: _with_version(items, changes, "seller")}


def _with_history(
    dimension_df: DataFrame, versions: DataFrame, entity: str
) -> tuple[DataFrame, DataFrame]:
    """Return the dimension with a ``history`` array (null if too long to inline), and all version changes."""
    key = f"{entity}_key"
    version_key = f"{entity}_version_key"
    effective_from = when(col("version") > 1, col("valid_from").cast("timestamp_ntz"))
    changes = lookup_key(
        versions.withColumnRenamed(key, version_key), dimension_df, f"{entity}_id", key
    )
    changes = materialize(
        changes.select(key, effective_from.alias("since"), version_key)
    )
    long_history_keys = (
        changes.groupBy(key).count().filter(col("count") > MAX_INLINE_VERSIONS)
    )
    history = sort_array(collect_list(struct("since", version_key))).alias("history")
    return (
        dimension_df.join(
            lookup(changes, long_history_keys, key, "left_anti")
            .groupBy(key)
            .agg(history),
            key,
            "left",
        ),
        changes,
    )


def _with_version(fact_df: DataFrame, changes: DataFrame, entity: str) -> DataFrame:
    """Add the key of the version in effect at purchase time.

    A purchase before the first version maps to that version; one in a gap maps to the preceding version.
    """
    key = f"{entity}_key"
    version_key = f"{entity}_version_key"
    eligible_versions = F.filter(
        "history",
        lambda change: isnull(change["since"])
        | (change["since"] <= col("purchased_at")),
    )
    inline_matches = fact_df.filter(isnotnull("history")).withColumn(
        "found", try_element_at(eligible_versions, lit(-1))
    )
    long_history_df = fact_df.filter(isnull("history"))
    # Deduplicating to one row per entity and second bounds the rows per day, even for the busiest seller.
    join_key = struct(key, "purchased_at").alias("moment")
    version_lookup = join_as_of(
        distinct_rows(long_history_df, key, "purchased_at"),
        changes,
        key,
        "purchased_at",
        "since",
        out="found",
    )
    as_of_matches = lookup(
        long_history_df.select("*", join_key),
        version_lookup.select(join_key, "found"),
        "moment",
    )
    columns = *fact_df.drop("purchased_at", "history").columns, f"found.{version_key}"
    return inline_matches.select(*columns).union(as_of_matches.select(*columns))


def _purchase_times(star: Tables) -> DataFrame:
    unique_df, possible_duplicates = split_possible_duplicates(
        star[schemas.ORDERS], ["order_id"]
    )
    purchase_times = unique_df.select(
        "order_id", parse_time("order_purchase_timestamp").alias("purchased_at")
    )
    return purchase_times.union(
        get_purchases(possible_duplicates).select(purchase_times.columns)
    )


def _with_repaired_times(inputs: Tables, feed: Table) -> DataFrame:
    return inputs[feed].withColumns(
        {name: _format_timestamp(repair_time(name), name) for name in feed.times}
    )


def _format_timestamp(timestamp: Column, raw_value: Column | str) -> Column:
    """Format a timestamp as a feed string. If null, keep the raw value so the quarantine shows the original input."""
    return coalesce(substring(timestamp.cast("string"), 1, 19), raw_value)


def _normalize_label(column_name: str) -> Column:
    return lower(trim(column_name))
