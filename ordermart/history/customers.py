"""Customer account history: current state (SCD Type 1), versions (SCD Type 2) and point-in-time joins."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_add,
    when,
)

from ordermart.functions.money import total
from ordermart.functions.times import month_start, seconds_between
from ordermart.operators.joins import lookup, filter_new_rows
from ordermart.operators.numbering import add_surrogate_key
from ordermart.operators.relational import (
    select_and_rename,
    distinct_rows,
    max_row_per_key,
    min_row_per_key,
)
from ordermart.operators.sieves import split_possible_duplicates
from ordermart.operators.timeline import day_block, join_as_of
from ordermart.operators.windows import lead, over_blocks, lag, row_number
from ordermart.schemas import DIM_CUSTOMER_VERSION, ADDRESS_COLUMNS
from ordermart.sources.batches import KeyedTable
from ordermart.sources.database import Database
from ordermart.sources.scratch import materialize, temporary_results
from ordermart.transforms.parties import customer_states
from ordermart.transforms.payments import purchases_with_payments
from ordermart.warehouse.dimensions import CUSTOMER_COLUMNS, max_surrogate_key

ACCOUNT_COLUMNS = ("customer_unique_id", *ADDRESS_COLUMNS)


class CurrentCustomers:
    """A persisted SCD Type 1 dimension with one row per account and stable surrogate keys."""

    SCHEMA = """
        customer_key long, customer_id string, customer_unique_id string, zip_code_prefix string,
        city string, state string, last_update_id long, last_changed_at timestamp_ntz, was_placeholder boolean
    """

    def __init__(self, database: Database):
        self.table = KeyedTable(
            database, "dim_customer_current", self.SCHEMA, key=["customer_id"]
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def add_accounts(self, customers: DataFrame) -> None:
        """Insert accounts from the feed that are not yet in the dimension."""
        self._insert(initial_accounts(customers))

    def add_placeholders(self, orders: DataFrame) -> None:
        """Insert a placeholder row for each unknown customer in ``orders`` so their orders can be loaded."""
        self._insert(distinct_rows(orders, "customer_id"), are_placeholders=True)

    def placeholders(self) -> DataFrame:
        """Return rows originally inserted as placeholders, including those populated since."""
        return self.read().filter("was_placeholder")

    def merge(self, updates: DataFrame) -> None:
        """Upsert each account's latest update, unless a newer one is already stored.

        Only changed rows are written. The merge is idempotent: replaying the same or older updates has no effect.
        """
        column_mapping = {
            **CUSTOMER_COLUMNS,
            "changed_at": "last_changed_at",
            "update_id": "last_update_id",
        }
        order_by = ("last_changed_at", "last_update_id")
        latest = max_row_per_key(
            select_and_rename(updates, column_mapping),
            ["customer_id"],
            [*order_by, *ACCOUNT_COLUMNS],
        )
        existing = self.read()
        affected = existing.join(latest, "customer_id", "left_semi")
        metadata = affected.select(
            "customer_id",
            "customer_key",
            "was_placeholder",
            struct(*order_by).alias("stored"),
        )
        joined = latest.join(metadata, "customer_id", "left").fillna(
            {"was_placeholder": False}
        )
        is_newer = isnull("stored") | (struct(*order_by) > col("stored"))
        with temporary_results(updates.sparkSession):
            changes = materialize(joined.filter(is_newer).drop("stored"))
            new_accounts = changes.filter(isnull("customer_key")).drop("customer_key")
            inserts = add_surrogate_key(
                new_accounts,
                "customer_key",
                after=max_surrogate_key(existing, "customer_key"),
            )
            self.table.upsert(
                changes.filter(isnotnull("customer_key")).unionByName(inserts)
            )

    def _insert(self, accounts: DataFrame, are_placeholders: bool = False) -> None:
        existing = self.read()
        new_accounts = filter_new_rows(accounts, existing, ["customer_id"])
        keyed = add_surrogate_key(
            new_accounts,
            "customer_key",
            after=max_surrogate_key(existing, "customer_key"),
        )
        flagged = keyed.withColumn("was_placeholder", lit(are_placeholders))
        self.table.upsert(
            flagged.unionByName(existing.limit(0), allowMissingColumns=True)
        )


def initial_accounts(customers: DataFrame) -> DataFrame:
    """Deduplicate sign-up records, keeping the row that sorts first by ``ACCOUNT_COLUMNS`` for each account."""
    return min_row_per_key(
        select_and_rename(customers, CUSTOMER_COLUMNS), ["customer_id"], ACCOUNT_COLUMNS
    )


def batch_by_received_at(updates: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split a change log into batches covering equal ``received_at`` intervals, in chronological order."""
    received_at = col("received_at")
    time_range = updates.agg(
        F.min(received_at).cast("string"),
        seconds_between(F.min(received_at), F.max(received_at)),
    )
    min_received_at, total_seconds = time_range.first()
    batch_seconds = (total_seconds or 0) // num_batches + 1
    start = lit(min_received_at).cast("timestamp_ntz")
    boundaries = [
        timestamp_add("SECOND", lit(batch_seconds * i), start)
        for i in range(num_batches + 1)
    ]
    for batch_start, batch_end in pairwise(boundaries):
        yield updates.filter((received_at >= batch_start) & (received_at < batch_end))


def customer_versions(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 account history, with validity intervals based on event time rather than arrival time.

    The sign-up version has a null ``valid_from``. No-op updates do not create a new version.
    """
    changes = select_and_rename(
        updates,
        {**CUSTOMER_COLUMNS, "changed_at": "valid_from", "update_id": "update_id"},
    )
    deduped = max_row_per_key(
        changes, ["customer_id", "valid_from"], ["update_id", *ACCOUNT_COLUMNS]
    ).drop("update_id")
    history = materialize(
        deduped.unionByName(initial_accounts(customers), allowMissingColumns=True)
    )
    # Accounts that never changed have a single version, so they can skip the sort.
    unchanged, maybe_changed = split_possible_duplicates(
        history.filter(isnotnull("customer_id")), ["customer_id"]
    )

    window_args = ["customer_id"], ["valid_from"], day_block("valid_from")
    attributes = struct(*ACCOUNT_COLUMNS)
    with_previous = over_blocks(maybe_changed, *window_args, before=lag(attributes))
    version_starts = materialize(
        with_previous.filter(~attributes.eqNullSafe(col("before"))).drop("before")
    )
    numbered = over_blocks(
        version_starts, *window_args, version=row_number(), valid_to=lead("valid_from")
    )
    versions = materialize(
        numbered.unionByName(
            unchanged.withColumn("version", lit(1)), allowMissingColumns=True
        )
    )
    keyed = add_surrogate_key(versions, "customer_key").withColumn(
        "is_current", isnull("valid_to")
    )
    return keyed.to(DIM_CUSTOMER_VERSION.schema)


def revenue_by_state(
    orders: DataFrame, payments: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate orders and revenue by month and the customer's state of residence at purchase time."""
    changes = max_row_per_key(
        updates, ["customer_id", "changed_at"], ["update_id", "customer_state"]
    ).drop("update_id")
    with_first_state = lookup(
        changes,
        customer_states(customers).toDF("customer_id", "first_state"),
        "customer_id",
        "left",
    )
    state_history = with_first_state.select(
        "customer_id",
        "changed_at",
        "customer_state",
        expr("NOT customer_state <=> first_state").alias("moved"),
    ).unionByName(customer_states(customers), allowMissingColumns=True)
    # Pre-aggregate to one row per customer and second to bound the rows per day, even for hot keys.
    per_timestamp = purchases_with_payments(orders, payments).groupBy(
        "customer_id", "purchased_at"
    )
    purchases = materialize(
        per_timestamp.agg(count("*").alias("orders"), F.sum("paid").alias("paid"))
    )
    joined = join_as_of(
        purchases,
        state_history,
        "customer_id",
        "purchased_at",
        "changed_at",
        out="home",
    )
    month = month_start(col("purchased_at").cast("date"))
    return joined.groupBy(
        month.alias("month"), col("home.customer_state").alias("state")
    ).agg(
        F.sum("orders").alias("order_count"),
        total("paid").alias("revenue"),
        F.sum(when(col("home.moved"), col("orders")).otherwise(0)).alias(
            "moved_orders"
        ),
    )
