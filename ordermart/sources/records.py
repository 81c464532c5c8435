"""Parallel readers for text lines and multiline CSV records, splitting each file across tasks by size.

Spark splits text files at line breaks, but a quoted line break doesn't end a record. A first pass counts quotes
per split, and the parity of the preceding quotes determines whether a split starts inside a quoted field. Each
task then assembles its own lines into records, and only the few records that cross a split boundary are shuffled.
Files with non-splittable compression skip the first pass.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    left,
    length,
    lit,
    octet_length,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ordermart.functions import any_of
from ordermart.sources import filesystem
from ordermart.sources.scratch import materialize

# An incomplete record that exceeds this size is assumed to contain an unclosed quote.
MAX_RECORD_BYTES = 64 << 20

_CODEC_SUFFIXES = (".bz2", ".deflate", ".gz", ".lz4", ".snappy", ".zst")

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty ``record``, skipping every file's header line and stripping LF or CRLF terminators."""
    text_df = spark.read.text(path, lineSep="\n")
    lines = _with_split(text_df)
    continuation_splits = _find_continuation_splits(
        _with_split(_filter_multi_split_files(text_df))
    )
    if continuation_splits.isEmpty():
        records = _assemble_records(
            lines.withColumn("opener", lit(None).cast("long"))
        ).select("text")
    else:
        assembled = _assemble_records(
            lines.join(materialize(continuation_splits), ["file", "split"], "left")
        )
        fragments = sort_array(collect_list(struct("split", "text")))["text"]
        cross_split = (
            assembled.filter("opener IS NOT NULL")
            .groupBy("file", "opener")
            .agg(array_join(fragments, "\n"))
        )
        records = (
            assembled.filter("opener IS NULL")
            .select("text")
            .union(cross_split.drop("file", "opener"))
        )
    text = col("text")
    record = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return records.filter(~text.isin("", "\r")).select(record.alias("record"))


def numbered_lines(text_df: DataFrame) -> DataFrame:
    """Return the ``path``, ``line_no`` and ``value`` of every line in a batch or streaming text source.

    Line numbers start at 1. Later splits of a large file count from the split's byte offset instead,
    which keeps the numbers unique and increasing without scanning the preceding splits.
    """

    def add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, last_line_no), split_batches in _group_by_split(batches):
            for batch in split_batches:
                line_numbers = pa.array(last_line_no + 1 + np.arange(len(batch)))
                yield batch.select(["path", "value"]).append_column(
                    "line_no", line_numbers
                )
                last_line_no += len(batch)

    lines = _with_split(text_df, col("_metadata.file_path").alias("path"))
    return lines.mapInArrow(add_line_numbers, "path string, value string, line_no long")


def _with_split(text_df: DataFrame, *extra_cols) -> DataFrame:
    """Select each line's ``value`` with its ``file`` (path hash) and ``split`` (starting byte offset)."""
    split_cols = xxhash64("_metadata.file_path").alias("file"), col(
        "_metadata.file_block_start"
    ).alias("split")
    return text_df.select(*split_cols, "value", *extra_cols)


def _filter_multi_split_files(text_df: DataFrame) -> DataFrame:
    """Keep only the lines of files that have multiple splits.

    Spark applies a file name filter before opening the file, but evaluates the split length filter on every line read.
    """
    unsplittable = [
        suffix
        for suffix in _CODEC_SUFFIXES
        if not filesystem.is_splittable(text_df.sparkSession, suffix)
    ]
    splittable_df = text_df.filter(
        ~any_of(map(col("_metadata.file_name").endswith, unsplittable))
    )
    return splittable_df.filter("_metadata.file_block_length < _metadata.file_size")


def _find_continuation_splits(lines: DataFrame) -> DataFrame:
    """Find the splits that start inside a quoted field. ``opener`` is the split in which that record began.

    Only a line with an odd number of quotes opens or closes a multiline record.
    """
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    splits = lines.groupBy("file", "split").agg(
        F.sum(quote_count % 2).alias("odd_lines")
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_odd_split = F.max(when(col("odd_lines") > 0, col("split"))).over(
        preceding_window
    )
    start_split = when(
        F.sum("odd_lines").over(preceding_window) % 2 == 1, last_odd_split
    )
    return splits.select("file", "split", start_split.alias("opener")).filter(
        "opener IS NOT NULL"
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into complete records (null ``opener``) and fragments (``opener`` is the record's first split)."""

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file_id, split), split_batches in _group_by_split(batches):
            for start_split, texts in _parse_split_records(split, split_batches):
                keys = {"file": file_id, "split": split, "opener": start_split}
                key_cols = {
                    name: pa.repeat(pa.scalar(value, pa.int64()), len(texts))
                    for name, value in keys.items()
                }
                yield pa.record_batch({**key_cols, "text": texts})

    return lines.mapInArrow(assemble, "file long, split long, opener long, text string")


def _parse_split_records(
    split: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int | None, pa.Array]]:
    start_split = pending = None
    for batch in batches:
        if pending is None:
            start_split = batch["opener"][0].as_py()
            lines = batch["value"] if split else _skip_header(batch["value"])
        else:
            lines = pa.concat_arrays([pending, batch["value"]])
        cumulative_quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy()) + (
            start_split is not None
        )
        offsets = np.append(0, np.flatnonzero(cumulative_quotes % 2 == 0) + 1)
        records = _concat_line_ranges(lines, offsets)
        pending = lines[offsets[-1] :]
        if start_split is not None and len(records):
            yield start_split, records[:1]
            start_split, records = None, records[1:]
        yield None, records
        if pending.nbytes > MAX_RECORD_BYTES:
            raise ValueError(f"A quote is never closed: {pending[0].as_py()[:200]}")
    if len(pending):
        yield split if start_split is None else start_split, _concat_line_ranges(
            pending, np.array([0, len(pending)])
        )


def _skip_header(lines: pa.Array) -> pa.Array:
    if "\r" in lines[0].as_buffer().to_pybytes().decode(errors="replace").rstrip("\r"):
        raise ValueError("Lines must end in LF or CRLF, not in a bare CR.")
    return lines[1:]


def _concat_line_ranges(lines: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, lines), pa.scalar("\n", lines.type)
    )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], Iterator[pa.RecordBatch]]]:
    """Group a task's lines by file and split. Each split's lines must be contiguous and in order."""

    def slice_by_split() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack(
                [batch["file"].to_numpy(), batch["split"].to_numpy()]
            )
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in itertools.pairwise([0, *boundaries, len(batch)]):
                yield tuple(keys[start].tolist()), batch[start:end]

    for key, group in itertools.groupby(slice_by_split(), key=lambda pair: pair[0]):
        yield key, (batch for _, batch in group)
