"""Importing and exporting feeds as UTF-8 CSV with a header and standard quoting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    left,
    lit,
    raise_error,
    size,
    when,
)

from ordermart import schemas
from ordermart.functions import evaluate_once
from ordermart.functions.text import split_csv_record
from ordermart.schemas import Field, FieldType, Table
from ordermart.session import run_concurrently
from ordermart.sources import filesystem
from ordermart.sources.inputs import Tables
from ordermart.sources.records import read_csv_records

# Each feed's file name in a shop export. It may refer to a single file or a directory of files.
FILE_NAMES = {
    schemas.CUSTOMERS: "customers.csv",
    schemas.SELLERS: "sellers.csv",
    schemas.PRODUCTS: "products.csv",
    schemas.TRANSLATION: "product_category_translation.csv",
    schemas.ORDERS: "orders.csv",
    schemas.ITEMS: "order_items.csv",
    schemas.PAYMENTS: "order_payments.csv",
    schemas.REVIEWS: "order_reviews.csv",
}

RECORDS_PER_FILE = 1_000_000

# A cast alone would round 1.239 and accept 1e3.
_NUMBER_PATTERNS = {
    FieldType.INT: r"\A-?[0-9]+\z",
    FieldType.MONEY: r"\A-?[0-9]+(\.[0-9]{1,2})?\z",
}


def read_feed(spark: SparkSession, feed: Table, path: str) -> DataFrame:
    """Read a feed's CSV files by column position, skipping each header. Files of any size are split across tasks.

    Records end in LF or CRLF, and empty lines are skipped. Empty fields become null, and all other text is
    preserved, including line breaks inside quotes. Malformed quoting, a wrong field count, or a number that its
    column type can't represent exactly fails the job.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"No CSV file or folder for {feed.name} at {path}")
    parsed = read_csv_records(spark, path).withColumn(
        "fields", evaluate_once(split_csv_record("record"))
    )
    parse_error = raise_error(
        concat(lit(f"{feed.name} has a malformed record: "), left("record", lit(200)))
    )
    validated = parsed.filter(
        when(size("fields") == len(feed.fields), True).otherwise(parse_error)
    )
    return validated.select(
        [
            _cast_field(feed, field, get("fields", i))
            for i, field in enumerate(feed.fields)
        ]
    )


def read_export(
    spark: SparkSession, export_dir: str, feeds: Iterable[Table] = schemas.FEEDS
) -> Tables:
    """Read the feeds from an export directory."""
    return run_concurrently(
        spark,
        lambda feed: read_feed(spark, feed, f"{export_dir}/{FILE_NAMES[feed]}"),
        feeds,
    )


def list_feeds(spark: SparkSession, export_dir: str) -> list[Table]:
    """List the feeds present in an export directory."""
    return [
        feed
        for feed, name in FILE_NAMES.items()
        if filesystem.exists(spark, f"{export_dir}/{name}")
    ]


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    compression: str | None = None,
) -> None:
    """Write a directory of CSV files. Nulls and empty strings become empty fields; whitespace is preserved."""
    df.write.mode(mode).options(
        header=True,
        encoding="UTF-8",
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(path, compression=compression)


def write_export(
    spark: SparkSession, feeds: Tables, export_dir: str, compression: str | None = None
) -> None:
    """Write each feed to its own CSV directory, named as ``read_export`` expects, overwriting existing output.

    With a ``compression`` codec such as ``gzip``, each file is read by a single task, but holds at most
    ``RECORDS_PER_FILE`` records.
    """

    def write_feed(feed: Table) -> None:
        write_csv(
            feeds[feed].select(feed.columns),
            f"{export_dir}/{FILE_NAMES[feed]}",
            "overwrite",
            compression,
        )

    run_concurrently(spark, write_feed, feeds)


def _cast_field(feed: Table, field: Field, raw_value: Column) -> Column:
    if field.is_text:
        return when(raw_value != "", raw_value).alias(field.name)
    number = when(
        raw_value.rlike(_NUMBER_PATTERNS[field.kind]),
        raw_value.try_cast(field.data_type),
    )
    cast_error = raise_error(
        concat(lit(f"{feed.name}.{field.name} is not a number: "), raw_value)
    )
    return when(raw_value != "", coalesce(number, cast_error)).alias(field.name)
