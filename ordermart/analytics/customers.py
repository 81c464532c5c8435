"""Customer analytics: purchase months, cohort retention, churn, lifetime value and RFM scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    get,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    product,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from ordermart.analytics.headline import order_months, repeat_flag
from ordermart.functions.money import ratio, total
from ordermart.functions.times import month_from_number, month_number, year_month
from ordermart.operators.quantiles import quantile, rank_values
from ordermart.operators.timeline import fill_gaps
from ordermart.sources.scratch import materialize
from ordermart.transforms.orders import purchase_days
from ordermart.transforms.parties import customer_unique_ids
from ordermart.transforms.payments import purchases_with_payments
from ordermart.warehouse.admission import unambiguous_customers

EARLY_VALUE_DAYS = (90, 365)
QUINTILE_PERCENTILES = (20, 40, 60, 80)


def purchase_months(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarise the purchase months and longest monthly streak of each customer counted in the retention rate."""
    active = _active_months(order_months(orders), "month").join(
        unambiguous_customers(customers), "customer_id"
    )
    return active.select(
        "customer_id",
        size("months").alias("month_count"),
        year_month(month_from_number(array_min("months"))).alias("first_month"),
        year_month(month_from_number(array_max("months"))).alias("last_month"),
        repeat_flag(size("months")).alias("repeat_flag"),
        _longest_consecutive_run("months").alias("longest_run"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active customers and retention by first-purchase month and months since first purchase."""
    active = _active_months(purchase_days(orders), "purchase_day")
    activity = active.select(
        array_min("months").alias("cohort"), explode("months").alias("month")
    )
    cohort_counts = activity.groupBy("cohort", "month").agg(
        count("*").alias("active_customers")
    )
    # The data is now one row per pair of calendar months, so an unpartitioned window is safe.
    with_last_month = cohort_counts.withColumn(
        "last_month", F.max("month").over(Window.partitionBy())
    )
    grid = fill_gaps(
        with_last_month, "month", group=["cohort"], through=col("last_month")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return grid.select(
        month_from_number("cohort").alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        ratio("active_customers", cohort_size).alias("retention"),
    )


def monthly_churn(orders: DataFrame) -> DataFrame:
    """Count active (new, retained or returned) and lapsed customers per month, and compute the churn rate."""
    active = _active_months(purchase_days(orders), "purchase_day")
    month_gaps = transform(
        "months",
        lambda month, i: struct(
            month.alias("month"), (month - get("months", i - 1)).alias("gap")
        ),
    )
    per_month = active.select(inline(month_gaps)).groupBy("month")
    counts = per_month.agg(
        count("*").alias("active_customers"),
        count_if(isnull("gap")).alias("new_customers"),
        count_if(col("gap") == 1).alias("retained_customers"),
        count_if(col("gap") > 1).alias("returned_customers"),
    )
    prev_active = lag("active_customers", 1, 0).over(Window.orderBy("month"))
    lapsed = prev_active - col("retained_customers")
    churn_cols = {"lapsed_customers": lapsed, "churn_rate": ratio(lapsed, prev_active)}
    return (
        fill_gaps(counts, "month")
        .withColumns(churn_cols)
        .withColumn("month", month_from_number("month"))
    )


def lifetime_value(
    orders: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Sum payments across each unique customer's accounts, overall and in their first 90 and 365 days.

    Orders are pre-aggregated by day before each window function, so partition size is bounded by the
    number of days, even for a shared guest account.
    """
    per_day = purchases_with_payments(orders, payments).groupBy(
        "customer_id", "purchase_day"
    )
    account_days = per_day.agg(count("*").alias("orders"), F.sum("paid").alias("paid"))
    is_first_day = (
        row_number().over(Window.partitionBy("customer_id").orderBy("purchase_day"))
        == 1
    )
    joined = account_days.withColumn("opens_account", is_first_day).join(
        customer_unique_ids(customers), "customer_id"
    )
    person_days = joined.groupBy("customer_unique_id", "purchase_day").agg(
        count_if("opens_account").alias("accounts"),
        F.sum("orders").alias("orders"),
        F.sum("paid").alias("paid"),
    )
    tenure_days = datediff(
        "purchase_day",
        F.min("purchase_day").over(Window.partitionBy("customer_unique_id")),
    )
    per_person = person_days.withColumn("age", tenure_days).groupBy(
        "customer_unique_id"
    )
    return per_person.agg(
        F.sum("accounts").alias("account_count"),
        F.sum("orders").alias("order_count"),
        F.min("purchase_day").alias("first_day"),
        F.max("purchase_day").alias("last_day"),
        total("paid").alias("lifetime_value"),
        *(
            total(when(col("age") < days, col("paid"))).alias(f"value_{days}d")
            for days in EARLY_VALUE_DAYS
        ),
    )


def recency_frequency_monetary(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``monetary`` for each customer with an order.

    Recency is relative to the latest purchase date in the dataset.
    """
    per_customer = purchases_with_payments(orders, payments).groupBy("customer_id")
    customer_metrics = materialize(
        per_customer.agg(
            F.max("purchase_day").alias("last_day"),
            count("*").alias("frequency"),
            total("paid").alias("monetary"),
        )
    )
    latest_day = customer_metrics.agg(unix_date(F.max("last_day"))).first()[0] or 0
    recency = latest_day - unix_date("last_day")
    return customer_metrics.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def rfm_scores(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Assign each customer recency, frequency and monetary quintile scores from 1 to 5. Ties share a score.

    A value outranks at least k/5 of customers if and only if it exceeds the k-th quintile,
    so twelve exact cut points replace three global rankings of all customers.
    """
    customers = recency_frequency_monetary(orders, payments)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quintiles = array(
        *(quantile("merit", percentile) for percentile in QUINTILE_PERCENTILES)
    )
    cutoffs = dict(
        rank_values(unpivoted, ["score"], "merit")
        .groupBy("score")
        .agg(quintiles)
        .collect()
    )

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] > lit(cutoff)).cast("int")
                for cutoff in cutoffs.get(name, ())
            ),
            lit(1),
        )

    return customers.withColumns({name: compute_score(name) for name in metrics})


def repurchase_survival(orders: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days between a customer's first and second purchase dates."""
    per_customer = purchase_days(orders).groupBy("customer_id")
    history = per_customer.agg(sort_array(collect_set("purchase_day")).alias("days"))
    first, second = get("days", 0), get("days", 1)
    outcomes = history.groupBy(
        datediff(second, first).alias("wait"),
        when(isnull(second), first).alias("since"),
    )
    # This aggregation leaves at most two rows per calendar day, so unpartitioned windows are safe.
    counts = outcomes.agg(
        count("*").alias("customers"), F.max(array_max("days")).alias("last_day")
    )
    duration = coalesce(
        "wait", datediff(F.max("last_day").over(Window.partitionBy()), "since")
    )
    per_duration = counts.withColumn("days", duration).groupBy("days")
    event_table = per_duration.agg(
        F.sum(F.sum("customers")).over(Window.orderBy(desc("days"))).alias("at_risk"),
        F.sum(when(isnull("since"), col("customers")).otherwise(0)).alias(
            "repurchased"
        ),
        F.sum(when(isnull("wait"), col("customers")).otherwise(0)).alias("censored"),
    )
    return event_table.withColumn(
        "survival",
        product(1 - ratio("repurchased", "at_risk")).over(Window.orderBy("days")),
    )


def _active_months(purchases: DataFrame, date_col: str) -> DataFrame:
    """Collect each customer's distinct purchase month numbers into an ascending ``months`` array.

    The array size is bounded by the number of calendar months in the data.
    """
    return purchases.groupBy("customer_id").agg(
        sort_array(collect_set(month_number(date_col))).alias("months")
    )


def _longest_consecutive_run(array_col: str) -> Column:
    """Return the length of the longest run of consecutive integers in an ascending array."""

    def make_state(
        last_value: Column, run_length: Column, max_length: Column
    ) -> Column:
        return struct(
            last_value.alias("last"), run_length.alias("run"), max_length.alias("best")
        )

    def update_state(acc: Column, value: Column) -> Column:
        run_length = when(value == acc["last"] + 1, acc["run"] + 1).otherwise(1)
        return make_state(value, run_length, greatest(run_length, acc["best"]))

    return aggregate(array_col, make_state(lit(0), lit(0), lit(0)), update_state)[
        "best"
    ]
