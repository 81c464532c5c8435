"""Line-by-line parsing of raw CSV deliveries, so that a malformed line never fails a whole file."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    element_at,
    get,
    isnull,
    length,
    lit,
    size,
    split,
)

from ordermart.functions import evaluate_once, case_when
from ordermart.functions.text import csv_fields
from ordermart.functions.times import is_bad_time
from ordermart.schemas import (
    CUSTOMERS,
    ITEMS,
    LANDING_LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    FieldType,
    Table,
)
from ordermart.sources.inputs import stream_files
from ordermart.sources.records import numbered_lines

DELIVERED_FEEDS = (ORDERS, ITEMS, PAYMENTS, REVIEWS)
PARENT_FEEDS = (CUSTOMERS, SELLERS, PRODUCTS)
FIELD_RULES = ("missing_value", "bad_number", "long_id", "bad_time")

_NUMBER_PATTERNS = {
    FieldType.INT: r"\A-?[0-9]{1,9}\z",
    FieldType.MONEY: r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z",
}


def stream_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the lines of the CSV files that arrive at ``<landing_dir>/<feed name>/<file>``.

    The first line of a file is always treated as its header. Large files are split across tasks.
    """
    lines = numbered_lines(
        stream_files(spark).option("recursiveFileLookup", True).text(landing_dir)
    )
    file_name, feed_name = (element_at(split("path", "/"), i) for i in (-1, -2))
    return lines.select(file_name, "line_no", feed_name, "value").toDF(
        *LANDING_LINES.columns
    )


def classify_lines(
    lines: DataFrame,
    feeds: Iterable[Table] = DELIVERED_FEEDS,
    rules: Sequence[str] = FIELD_RULES,
) -> DataFrame:
    """Add each line's parsed ``fields`` and validation ``outcome``. Supports streaming DataFrames.

    The outcome is the first match among ``header``, ``blank``, ``malformed`` (invalid quoting, a
    wrong field count or an unexpected feed), each of ``rules``, and ``accepted``.
    """
    outcome_cases = [(col("line_no") == 1, "header"), (col("line_text") == "", "blank")]
    for feed in feeds:
        violations = list(_field_violations(feed))
        failed_rule = case_when(
            (condition, name)
            for rule in rules
            for condition, name in violations
            if name == rule
        )
        matches_feed = (col("feed") == feed.name) & (size("fields") == len(feed.fields))
        outcome_cases.append((matches_feed, coalesce(failed_rule, lit("accepted"))))
    parsed = lines.withColumn("fields", evaluate_once(csv_fields("line_text")))
    return parsed.withColumn(
        "outcome", coalesce(case_when(outcome_cases), lit("malformed"))
    )


def accepted_rows(
    classified: DataFrame, feed: Table, keep: Sequence[str] = ()
) -> DataFrame:
    """Return a feed's accepted lines as typed rows, with the line columns named in ``keep`` first."""
    typed_cols = [
        get("fields", i).try_cast(field.data_type).alias(field.name)
        for i, field in enumerate(feed.fields)
    ]
    is_accepted = (col("feed") == feed.name) & (col("outcome") == "accepted")
    return classified.filter(is_accepted).select(*keep, *typed_cols)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the raw lines that are neither accepted nor headers, with their rejection ``reason``."""
    rejected = classified.filter(~col("outcome").isin("accepted", "header"))
    return rejected.select(*LANDING_LINES.columns, col("outcome").alias("reason"))


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Return the ``line_count`` and ``first_line_no`` for each file and outcome."""
    per_outcome = classified.groupBy("file_name", "outcome")
    return per_outcome.agg(
        count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )


def _field_violations(feed: Table) -> Iterator[tuple[Column, str]]:
    """Yield a (violation condition, rule name) pair for every check on the feed's fields."""
    for i, field in enumerate(feed.fields):
        value = get("fields", i)
        if field.required:
            yield isnull(value), "missing_value"
        if field.kind in _NUMBER_PATTERNS:
            yield coalesce(
                ~value.rlike(_NUMBER_PATTERNS[field.kind]), lit(field.required)
            ), "bad_number"
        elif field.kind is FieldType.ID:
            yield length(value) > field.width, "long_id"
        elif field.kind is FieldType.TIME_TEXT:
            yield is_bad_time(value), "bad_time"
