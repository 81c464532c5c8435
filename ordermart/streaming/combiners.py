"""Map-side combiners that reduce skew from hot keys before a stateful operator's shuffle.

Unlike aggregations, streaming deduplication and joins have no partial aggregation step, and would send
every row of a hot key to one task. The Arrow functions are nested so that they are pickled by value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def deduplicate_stream(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream across all micro-batches, keeping the first row for each key."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(key_cols))


def compute_partial_sums(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Pre-aggregate by a string ``key``. Sum each key's partial ``row_count`` and ``subtotal`` to get its totals."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = (
                pa.table(batch)
                .group_by(key, use_threads=False)
                .aggregate([(measure, "count"), (measure, "sum")])
            )
            projected = sums.select([key, f"{measure}_count", f"{measure}_sum"])
            yield from projected.rename_columns(
                [key, "row_count", "subtotal"]
            ).to_batches()

    values = df.select(key, col(measure).cast("decimal(38,2)"))
    return values.mapInArrow(
        aggregate_batches, f"{key} string, row_count long, subtotal decimal(38,2)"
    )
