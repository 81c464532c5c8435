"""Cleansing and imputation of addresses, timestamps, product measures and missing translations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_entries,
    struct,
    trim,
    when,
)

from ordermart.functions import any_of
from ordermart.functions.text import clean_city, clean_state, clean_zip
from ordermart.functions.times import is_bad_time, repair_time
from ordermart.operators.joins import lookup
from ordermart.operators.quantiles import quantile, rank_values
from ordermart.operators.relational import (
    select_and_rename,
    distinct_rows,
    filter_not_null,
)
from ordermart.operators.spelling import commonest_neighbour
from ordermart.schemas import MEASURE_COLUMNS, ORDERS, TRANSLATION
from ordermart.sources.scratch import materialize
from ordermart.warehouse.dimensions import PRODUCT_COLUMNS, customer_members

ORDER_TIMESTAMP_COLUMNS = dict(
    zip(
        ORDERS.times,
        ("purchased_at", "approved_at", "carrier_at", "delivered_at", "estimated_at"),
    )
)


def standardise_addresses(df: DataFrame, prefix: str = "") -> DataFrame:
    """Standardise the zip prefix, city and state, setting invalid values to null."""
    cleaners = {"zip_code_prefix": clean_zip, "city": clean_city, "state": clean_state}
    return df.withColumns(
        {prefix + name: clean(prefix + name) for name, clean in cleaners.items()}
    )


def impute_addresses(df: DataFrame) -> DataFrame:
    """Impute a missing city or state with the mode for its zip prefix, and flag the row in ``was_filled``."""
    columns = ("city", "state")
    non_null = filter_not_null(
        df.unpivot("zip_code_prefix", columns, "part", "value"),
        "zip_code_prefix",
        "value",
    )
    counts = non_null.groupBy("zip_code_prefix", "part", "value").agg(
        (-count("*")).alias("rarity")
    )
    candidate = struct("rarity", "value")
    modes = [
        F.min(when(col("part") == name, candidate))["value"].alias(f"usual_{name}")
        for name in columns
    ]
    with_modes = lookup(
        df, counts.groupBy("zip_code_prefix").agg(*modes), "zip_code_prefix", "left"
    )
    was_filled = any_of(isnull(name) & isnotnull(f"usual_{name}") for name in columns)
    imputed = {name: coalesce(name, f"usual_{name}") for name in columns}
    return with_modes.withColumns({**imputed, "was_filled": was_filled}).select(
        *df.columns, "was_filled"
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Return the distinct customer rows with addresses standardised and missing cities and states imputed."""
    return impute_addresses(
        materialize(standardise_addresses(customer_members(customers)))
    )


def suggest_city_corrections(customers: DataFrame, max_distance: int = 2) -> DataFrame:
    """Per state, match each city spelling to the best one with more customers within ``max_distance`` edits."""
    cities = customers.select(
        col("customer_state").alias("group"),
        lower(trim("customer_city")).alias("text"),
        "customer_id",
    )
    per_spelling = (
        filter_not_null(cities, "group")
        .filter(col("text") != "")
        .groupBy("group", "text")
    )
    spellings = materialize(
        per_spelling.agg(count_distinct("customer_id").alias("uses"))
    )
    matches = commonest_neighbour(spellings, max_distance).select(
        "group", "text", "uses", "neighbour", "distance"
    )
    return matches.toDF("state", "spelling", "customers", "best_spelling", "distance")


def repair_order_timestamps(orders: DataFrame) -> DataFrame:
    """Parse each order's five timestamps, counting how many were repaired and how many were unparseable."""
    parsed = orders.select(
        "order_id",
        *(
            repair_time(source_col).alias(target_col)
            for source_col, target_col in ORDER_TIMESTAMP_COLUMNS.items()
        ),
        _count_true(map(isnotnull, ORDER_TIMESTAMP_COLUMNS)).alias("given"),
        _count_true(map(is_bad_time, ORDER_TIMESTAMP_COLUMNS)).alias("invalid"),
    )
    unparseable_count = col("given") - _count_true(
        map(isnotnull, ORDER_TIMESTAMP_COLUMNS.values())
    )
    counts = {
        "repaired_count": col("invalid") - unparseable_count,
        "lost_count": unparseable_count,
    }
    return (
        parsed.dropDuplicates(["order_id"]).withColumns(counts).drop("given", "invalid")
    )


def impute_measures(products: DataFrame) -> DataFrame:
    """Impute null or non-positive ``MEASURE_COLUMNS``, and count the imputed values in ``imputed_count``.

    Uses the exact median for the row's ``category_name``, falling back to the global median.
    """
    valid_measures = {name: when(col(name) > 0, col(name)) for name in MEASURE_COLUMNS}
    cleaned = products.withColumns(valid_measures)
    # Each value contributes to its category's median and to the global median, whose scope has a null category.
    scopes = array_distinct(array("category_name", lit(None)))
    exploded = cleaned.withColumn("category_name", explode(scopes)).withColumn(
        "scope", struct("category_name")
    )
    ranked = rank_values(
        exploded.unpivot("scope", MEASURE_COLUMNS, "measure", "value"),
        ["scope", "measure"],
        "value",
    )
    per_measure = ranked.groupBy("scope", "measure").agg(
        quantile("value", 50).alias("median")
    )
    median_map = map_from_entries(collect_list(struct("measure", "median")))
    medians = materialize(
        per_measure.groupBy("scope.category_name").agg(median_map.alias("medians"))
    )

    global_medians = medians.filter(isnull("category_name")).select("medians").scalar()
    joined = lookup(cleaned, medians, "category_name", "left").withColumn(
        "overall", global_medians
    )
    imputed = {
        name: coalesce(name, col("medians")[name], col("overall")[name])
        for name in MEASURE_COLUMNS
    }
    imputed_count = _count_true(
        isnull(name) & isnotnull(value) for name, value in imputed.items()
    )
    return joined.withColumns({**imputed, "imputed_count": imputed_count}).select(
        *products.columns, "imputed_count"
    )


def build_imputed_products(products: DataFrame) -> DataFrame:
    """Return the distinct product rows with their category and four measures, imputing missing measures."""
    imputed = impute_measures(select_and_rename(products, PRODUCT_COLUMNS).distinct())
    return imputed.select(
        "product_id", "category_name", *MEASURE_COLUMNS, "imputed_count"
    )


def default_translation(products: DataFrame) -> DataFrame:
    """Build a translation feed that maps each category in use to itself."""
    name_col, english_col = TRANSLATION.columns
    return distinct_rows(filter_not_null(products, name_col), name_col).withColumn(
        english_col, col(name_col)
    )


def _count_true(conditions: Iterable[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), lit(0))
