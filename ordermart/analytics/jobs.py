"""Analytics jobs that run directly on the feeds in ``source_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.analytics import (
    customers,
    dashboards,
    estimates,
    fulfilment,
    headline,
    products,
    reports,
    revenue,
)
from ordermart.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    STAR,
    TRANSLATION,
)
from ordermart.sources.database import Database
from ordermart.sources.inputs import read_feeds, read_input, read_inputs
from ordermart.sources.scratch import scratch_folder


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum payments for valid orders by purchase month."""
    return headline.feed_revenue(
        *read_inputs(spark, source_dir, PAYMENTS, ORDERS, CUSTOMERS)
    )


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten categories by total sales of valid items."""
    return headline.feed_categories(
        *read_inputs(spark, source_dir, ITEMS, PRODUCTS, TRANSLATION, SELLERS)
    )


def retention_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of purchasing customers with orders in more than one calendar month."""
    return headline.feed_retention(*read_inputs(spark, source_dir, ORDERS, CUSTOMERS))


def revenue_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly revenue in report format, keyed by the first day of each month."""
    return reports.revenue_report(monthly_revenue(spark, source_dir))


def category_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five categories in report format."""
    return reports.category_report(top_categories(spark, source_dir))


def retention_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return retention in report format: total and repeat customer counts and a percentage."""
    return reports.retention_report(retention_rate(spark, source_dir))


def publish_reports(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write the revenue, category and retention report files, and return their lines.

    Metrics come from the warehouse in ``warehouse_dir`` if given, otherwise from feed rows that pass its validation.
    """
    output_dir = target_dir or scratch_folder(spark)
    if warehouse_dir:
        metrics = headline.metrics_from_warehouse(
            Database(spark, warehouse_dir).read_all(STAR)
        )
    else:
        feeds = read_feeds(
            spark,
            source_dir,
            [CUSTOMERS, SELLERS, PRODUCTS, TRANSLATION, ORDERS, ITEMS, PAYMENTS],
        )
        metrics = headline.metrics_from_feeds(feeds)
    reports.write_reports(spark, metrics, output_dir)
    return reports.read_report_lines(spark, output_dir)


def average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean and median order value per month."""
    return revenue.order_values_by_month(
        *read_inputs(spark, source_dir, ORDERS, PAYMENTS)
    )


def daily_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily revenue with rolling 28-day, year-to-date and year-over-year metrics."""
    return revenue.daily_trend(*read_inputs(spark, source_dir, ORDERS, PAYMENTS))


def weekday_hour_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate orders by weekday and hour, with weeks starting on Monday."""
    return revenue.demand_by_weekday_and_hour(
        *read_inputs(spark, source_dir, ORDERS, PAYMENTS)
    )


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down monthly revenue by payment type."""
    return revenue.payment_mix(*read_inputs(spark, source_dir, PAYMENTS, ORDERS))


def customer_purchase_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the purchase months of each customer counted in the retention rate."""
    return customers.purchase_months(*read_inputs(spark, source_dir, ORDERS, CUSTOMERS))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for each first-purchase cohort."""
    return customers.cohort_retention(read_input(spark, source_dir, ORDERS))


def monthly_customer_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each month's new, retained, returned and lapsed customers."""
    return customers.monthly_churn(read_input(spark, source_dir, ORDERS))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum payments per unique customer, overall and in their first 90 and 365 days."""
    return customers.lifetime_value(
        *read_inputs(spark, source_dir, ORDERS, PAYMENTS, CUSTOMERS)
    )


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(*read_inputs(spark, source_dir, ORDERS, PAYMENTS))


def repurchase_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the share of customers who have not repurchased, by days since first purchase."""
    return customers.repurchase_survival(read_input(spark, source_dir, ORDERS))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the three best-selling products per category and month."""
    return products.top_products(
        *read_inputs(spark, source_dir, ITEMS, ORDERS, PRODUCTS)
    )


def category_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute price statistics per category to help detect outliers caused by data entry errors."""
    return products.category_price_stats(
        *read_inputs(spark, source_dir, ITEMS, PRODUCTS)
    )


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all products by sales and assign ABC classes at 80% and 95% of cumulative sales."""
    return products.abc_classes(read_input(spark, source_dir, ITEMS))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with confidence and lift."""
    return products.bought_together(read_input(spark, source_dir, ITEMS))


def product_centrality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score products by their centrality in the co-purchase graph."""
    return products.centrality(read_input(spark, source_dir, ITEMS))


def frequent_category_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find frequent itemsets of categories across orders."""
    return products.frequent_category_sets(
        *read_inputs(spark, source_dir, ITEMS, PRODUCTS)
    )


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each seller's sales, cancellations, late handovers and review scores."""
    return fulfilment.seller_scorecard(
        *read_inputs(spark, source_dir, ITEMS, ORDERS, REVIEWS)
    )


def delivery_by_lane(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute delivery days, late delivery rate and freight per seller state and customer state."""
    return fulfilment.delivery_by_lane(
        *read_inputs(spark, source_dir, ORDERS, ITEMS, CUSTOMERS, SELLERS)
    )


def category_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare review scores for late and on-time deliveries in each category."""
    return fulfilment.category_review_scores(
        *read_inputs(spark, source_dir, REVIEWS, ORDERS, ITEMS, PRODUCTS)
    )


def open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the end-of-day count and value of undelivered orders, and the number that are overdue."""
    return fulfilment.open_order_backlog(
        *read_inputs(spark, source_dir, ORDERS, PAYMENTS)
    )


def order_wide_table(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write a denormalised table with one row per order for dashboards."""
    wide = dashboards.wide_orders(
        *read_inputs(spark, source_dir, ORDERS, CUSTOMERS, ITEMS, PAYMENTS, REVIEWS)
    )
    return Database(spark, target_dir).save("order_wide", wide)


def sales_cube(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write sales by quarter, category and seller state, with all subtotals."""
    cube = dashboards.sales_cube(
        *read_inputs(spark, source_dir, ITEMS, PRODUCTS, TRANSLATION, SELLERS)
    )
    return Database(spark, target_dir).save("sales_cube", cube)


def approx_active_customers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write daily customer sketches and use them to estimate 7-, 30- and 365-day active customers."""
    sketches = estimates.daily_customer_sketches(read_input(spark, source_dir, ORDERS))
    return estimates.active_customers(
        Database(spark, target_dir).save("daily_customer_sketches", sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate percentiles of order value for each month and for all time."""
    return estimates.order_value_quantiles(
        *read_inputs(spark, source_dir, ORDERS, PAYMENTS)
    )


def approx_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the products and sellers that appear in at least 1% of all item rows."""
    return estimates.heavy_hitters(read_input(spark, source_dir, ITEMS))


def approx_retention_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate retention from a deterministic 10% sample of customers."""
    return estimates.sampled_retention(read_input(spark, source_dir, ORDERS))
