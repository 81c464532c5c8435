"""Ad hoc SQL queries against a persisted warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermart.schemas import STAR
from ordermart.sources.database import Database

MONTHLY_REVENUE = """
    SELECT o.year, o.month, sum(p.payment_value) AS total_revenue
    FROM fact_orders o JOIN fact_payments p USING (order_id)
    GROUP BY ALL
    ORDER BY ALL
"""

TOP_CATEGORIES = """
    SELECT category_name, CAST(sum(sales) AS decimal(28, 2)) AS total_sales
    FROM (SELECT product_key, sum(price) AS sales FROM fact_order_items GROUP BY product_key)
    JOIN dim_product USING (product_key)
    JOIN dim_category USING (category_key)
    GROUP BY category_name
    ORDER BY total_sales DESC, category_name
    LIMIT 10
"""

RETENTION = """
    SELECT count(*) AS total_customers,
           count_if(came_back) AS repeat_customers,
           try_divide(repeat_customers, total_customers) AS retention_rate
    FROM (SELECT min(year * 12 + month) < max(year * 12 + month) AS came_back FROM fact_orders GROUP BY customer_key)
"""

REGIONAL_SALES = """
    SELECT d.year, d.quarter, c.state AS customer_state, category_name_en,
           count(DISTINCT order_id) AS order_count,
           count(DISTINCT customer_id) AS customer_count,
           sum(price) AS sales,
           sum(if(s.state = c.state, price, 0)) AS local_sales
    FROM fact_order_items
    JOIN dim_product USING (product_key)
    JOIN dim_category USING (category_key)
    JOIN dim_seller s USING (seller_key)
    JOIN fact_orders USING (order_id)
    JOIN dim_customer c USING (customer_key)
    JOIN dim_date d ON d.date_key = order_date_key
    GROUP BY ALL
"""

# Built-in queries by name. They also serve as templates for custom queries.
QUERIES = {
    "monthly_revenue": MONTHLY_REVENUE,
    "top_categories": TOP_CATEGORIES,
    "retention": RETENTION,
    "regional_sales": REGIONAL_SALES,
}


def run_query(warehouse: Database, namespace: str, sql: str) -> DataFrame:
    """Register the star schema tables in ``namespace`` and run Spark SQL with qualified or unqualified table names.

    Only the warehouse directory is required, and opening it does not modify its contents.
    """
    catalog = warehouse.spark.catalog
    warehouse.register(namespace, STAR)
    previous_database = catalog.currentDatabase()
    catalog.setCurrentDatabase(namespace)
    try:
        return warehouse.spark.sql(sql)
    finally:
        catalog.setCurrentDatabase(previous_database)
