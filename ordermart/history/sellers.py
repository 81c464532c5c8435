"""SCD Type 2 seller history derived from periodic full snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    isnotnull,
    lag,
    lead,
    max_by,
    struct,
    when,
)

from ordermart.operators.relational import (
    select_and_rename,
    distinct_rows,
    min_row_per_key,
)
from ordermart.schemas import DIM_SELLER_VERSION, ADDRESS_COLUMNS
from ordermart.warehouse.dimensions import SELLER_COLUMNS


def seller_versions(snapshots: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots in which a seller has the same address.

    A version ends at the first snapshot in which the seller has ``changed`` or was ``removed``.
    Rows are first deduplicated to one per seller and snapshot, so the number of snapshot dates bounds
    the size of both the window partitions and the broadcast date table.
    """
    snapshot_dates = distinct_rows(snapshots, "snapshot_date")
    snapshot_dates = snapshot_dates.withColumn(
        "next_export", lead("snapshot_date").over(Window.orderBy("snapshot_date"))
    )
    renamed = select_and_rename(
        snapshots, {**SELLER_COLUMNS, "snapshot_date": "snapshot_date"}
    )
    deduplicated = min_row_per_key(
        renamed, ["seller_id", "snapshot_date"], ADDRESS_COLUMNS
    ).join(broadcast(snapshot_dates), "snapshot_date")

    seller_window = Window.partitionBy("seller_id").orderBy("snapshot_date")
    expected = lag(
        struct(col("next_export").alias("snapshot_date"), *ADDRESS_COLUMNS)
    ).over(seller_window)
    is_new_version = ~struct("snapshot_date", *ADDRESS_COLUMNS).eqNullSafe(expected)
    versioned = deduplicated.withColumn(
        "version", count_if(is_new_version).over(seller_window).cast("int")
    )
    versions = versioned.groupBy("seller_id", "version", *ADDRESS_COLUMNS).agg(
        F.min("snapshot_date").alias("valid_from"),
        max_by("next_export", "snapshot_date").alias("valid_to"),
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("seller_id").orderBy("version")
    )
    ended_by = when(next_valid_from == col("valid_to"), "changed").when(
        isnotnull("valid_to"), "removed"
    )
    return versions.withColumn("ended_by", ended_by).select(
        DIM_SELLER_VERSION.attributes
    )
