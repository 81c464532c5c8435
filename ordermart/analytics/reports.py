"""Format and publish reports of the headline metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_date, posexplode, regexp_replace, split

from ordermart.analytics.headline import HeadlineMetrics, top_categories
from ordermart.functions.money import TOTAL, percentage
from ordermart.functions.text import csv_record
from ordermart.functions.times import year_month
from ordermart.operators.relational import select_and_rename, union_all
from ordermart.session import run_concurrently
from ordermart.sources import filesystem

REVENUE_FILE = "monthly_revenue.csv"
CATEGORY_FILE = "top_categories.csv"
RETENTION_FILE = "customer_retention.txt"
REPORTED_CATEGORIES = 5

# Line templates for the retention report.
RETENTION_LINES = (
    "Total customers: {total_customers}",
    "Repeat customers (purchased in >1 months): {repeat_customers}",
    "Retention rate: {retention_pct}%",
)


def revenue_report(revenue: DataFrame) -> DataFrame:
    """Return monthly revenue as ``payment_value``, with ``month`` as the first day of the month."""
    month = make_date("year", "month", lit(1))
    return revenue.select(
        month.alias("month"), col("total_revenue").alias("payment_value")
    )


def category_report(categories: DataFrame) -> DataFrame:
    """Return the top five categories by sales, using the source feeds' column names."""
    column_mapping = {"category_name": "product_category_name", "total_sales": "price"}
    return select_and_rename(
        top_categories(categories, REPORTED_CATEGORIES), column_mapping
    )


def retention_report(retention: DataFrame) -> DataFrame:
    """Return total and repeat customer counts, with ``retention_pct`` rounded to two decimal places."""
    retention_pct = percentage("repeat_customers", "total_customers")
    return retention.select(
        "total_customers", "repeat_customers", retention_pct.alias("retention_pct")
    )


def summarize_metrics(metrics: HeadlineMetrics) -> DataFrame:
    """Combine the three headline metrics in long format: ``analysis``, ``label`` and ``value``."""
    counts = select_and_rename(
        metrics.retention, {"total_customers": "total", "repeat_customers": "repeat"}
    )
    analyses = {
        "revenue": revenue_report(metrics.revenue).select(
            year_month("month"), "payment_value"
        ),
        "categories": metrics.categories,
        "retention": counts.unpivot([], counts.columns, "label", "value"),
    }
    return union_all(
        df.toDF("label", "value").select(
            lit(name).alias("analysis"), "label", col("value").cast(TOTAL)
        )
        for name, df in analyses.items()
    )


def write_reports(
    spark: SparkSession, metrics: HeadlineMetrics, report_dir: str
) -> None:
    """Write the three report files, overwriting existing ones. Each is small, with at most one line per month."""
    renderers = {
        REVENUE_FILE: lambda: _csv_lines(revenue_report(metrics.revenue)),
        CATEGORY_FILE: lambda: _csv_lines(category_report(metrics.categories)),
        RETENTION_FILE: lambda: _retention_lines(retention_report(metrics.retention)),
    }
    for name, lines in run_concurrently(
        spark, lambda name: renderers[name](), renderers
    ).items():
        filesystem.write_text(
            spark, f"{report_dir}/{name}", "".join(f"{line}\n" for line in lines)
        )


def read_report_lines(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the report files as rows of ``file_name``, ``line_no`` and ``line_text``."""
    paths = [
        f"{report_dir}/{name}" for name in (REVENUE_FILE, CATEGORY_FILE, RETENTION_FILE)
    ]
    files = spark.read.text(paths, wholetext=True)
    lines = files.select(
        "_metadata.file_name",
        posexplode(split(regexp_replace("value", r"\n\z", ""), "\n")),
    )
    return lines.select(
        "file_name", (col("pos") + 1).alias("line_no"), col("col").alias("line_text")
    )


def _csv_lines(report: DataFrame) -> list[str]:
    return [
        ",".join(report.columns),
        *(line for (line,) in report.select(csv_record(*report.columns)).collect()),
    ]


def _retention_lines(report: DataFrame) -> list[str]:
    metrics = report.first().asDict()
    return [template.format(**metrics) for template in RETENTION_LINES]
