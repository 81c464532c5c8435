"""Streaming ingestion of raw payment lines from the landing zone."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions.money import total
from ordermart.schemas import LANDING_LINES, PAYMENTS, Table, quarantine_table
from ordermart.sources import landing
from ordermart.sources.database import Database
from ordermart.streaming.combiners import deduplicate_stream
from ordermart.streaming.runtime import start_stream

LANDED_PAYMENTS = replace(PAYMENTS, name="landed_payments")
REJECTED_LINES = replace(quarantine_table(LANDING_LINES), name="rejected_payment_lines")


class PaymentIngestion:
    """Appends each distinct payment exactly once, even if its line or file is resent, and quarantines invalid lines.

    Both tables are Spark file sinks, whose commit logs hide the uncommitted files of an interrupted micro-batch.
    """

    def __init__(self, database: Database):
        self.database = database

    def start(
        self, lines: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        classified = landing.classify_lines(
            lines.filter(col("feed") == PAYMENTS.name), [PAYMENTS]
        )
        deduped_payments = deduplicate_stream(
            landing.accepted_rows(classified, PAYMENTS), PAYMENTS.columns
        )
        return [
            self._append(deduped_payments, LANDED_PAYMENTS, interval),
            self._append(landing.rejected_lines(classified), REJECTED_LINES, interval),
        ]

    def totals(self) -> DataFrame:
        """Return the count and total value of stored payments by payment type."""
        per_type = self.database.read_or_empty(LANDED_PAYMENTS).groupBy("payment_type")
        return per_type.agg(
            count("*").alias("payment_count"), total("payment_value").alias("revenue")
        )

    def _append(
        self, df: DataFrame, table: Table, interval: str | None
    ) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option(
            "path", self.database.path(table.name)
        )
        return start_stream(writer, self.database, table.name, interval)
