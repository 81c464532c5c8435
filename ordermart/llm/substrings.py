"""Substring deduplication: remove passages that already appear in an earlier document.

Comparing every word window would shuffle many times the size of the corpus. Instead:

1. Recompression extracts landmarks from the texts, about one per five words, and Spark counts them across the corpus.
   A window that contains a unique landmark is itself unique. Windows with only shared landmarks remain candidates.
2. Candidate windows, including the few without any landmark, are verified with a 128-bit digest of their exact words.
   Each digest is owned by the smallest ``doc_id`` that contains it.
3. Candidate windows are removed from every document except their owner.

Both counting steps are plain aggregations and passages are never join keys, so frequent passages don't cause skew.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, isnotnull, when

from ordermart.llm.documents import select_id_and_text, checkpoint_and_cleanup
from ordermart.llm.recompression import find_landmarks
from ordermart.llm.tasks import Words, offsets, text_slices

WINDOW = 13

_LANDMARK_SCHEMA = "symbol long, doc_id long, revision int, stretch long"
_CANDIDATE_SCHEMA = "high long, low long, doc_id long"
_WORD_AND_WHITESPACE = re.compile(r"\S+\s*", re.ASCII)
# A range of window starts is packed into one integer: the count in this many low bits, the first start above them.
_COUNT_BITS = 24


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed`` and deduplicated ``text``.

    A word and its trailing whitespace are removed if it is part of ``window`` consecutive words that also appear in a
    document with a smaller id. Windows are matched against the original input. Repeats within one document are kept.

    A null text has no words and stays null. Rows that share an id, including duplicate rows, are all returned and are
    not deduplicated against each other. A row with a null id has no ordering, so it is left unchanged and causes no
    removals elsewhere. Other columns are ignored, and empty input returns no rows.
    """
    docs = select_id_and_text(docs).withColumn("revision", F.hash("text"))
    has_id = isnotnull("doc_id")

    landmarks = _map_slices(
        docs.filter(has_id), _landmark_rows, window, _LANDMARK_SCHEMA
    )
    unique_ranges = when(
        col("revision") == col("cleared_revision"), col("cleared")
    ).alias("cleared")
    docs_with_ranges = docs.join(
        checkpoint_and_cleanup(_unique_window_ranges(landmarks)), "doc_id", "left"
    ).select("doc_id", "text", unique_ranges)

    candidates = _map_slices(
        docs_with_ranges, _candidate_rows, window, _CANDIDATE_SCHEMA
    )
    owners = (
        candidates.groupBy("high", "low")
        .agg(F.min("doc_id").alias("doc_id"))
        .filter(has_id)
    )
    owned_digests = owners.groupBy("doc_id").agg(collect_list("high").alias("owned"))

    # Both uses of docs_with_ranges are in the same plan, so the texts are shuffled only once.
    docs_with_digests = docs_with_ranges.join(owned_digests, "doc_id", "left")
    return _map_slices(
        docs_with_digests,
        _remove_duplicate_spans,
        window,
        "doc_id long, n_words long, n_removed long, text string",
    )


def _unique_window_ranges(landmarks: DataFrame) -> DataFrame:
    """Collect each document's window ranges that contain a unique landmark. Ids with multiple texts get none."""
    location_aggs = [
        F.max(name).alias(name) for name in ("doc_id", "revision", "stretch")
    ]
    unique = (
        landmarks.groupBy("symbol")
        .agg(count("*").alias("uses"), *location_aggs)
        .filter("uses = 1")
    )
    revision = when(F.min("revision") == F.max("revision"), F.min("revision"))
    return unique.groupBy("doc_id").agg(
        revision.alias("cleared_revision"), collect_list("stretch").alias("cleared")
    )


def _map_slices(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch, Words, int], dict],
    window: int,
    schema: str,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.record_batch(func(batch, Words(batch["text"]), window))

    return docs.mapInArrow(process_batches, schema)


def _landmark_rows(batch: pa.RecordBatch, words: Words, window: int) -> dict:
    """Return each landmark with the range of windows in its document that contain its full context."""
    encoded = words.values.cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    # Texts are parsed as one sequence. A context that crosses a document boundary fits no window and is dropped below.
    symbols, starts, ends = find_landmarks(
        word_hashes[encoded.indices.to_numpy()], max(window // 4, 1), window
    )
    rows = np.searchsorted(words.bounds[1:-1], starts, side="right")
    range_starts = np.maximum(ends - window, words.bounds[rows])
    counts = np.minimum(starts, words.bounds[rows + 1] - window) - range_starts + 1
    packed_ranges = ((range_starts - words.bounds[rows]) << _COUNT_BITS) + counts
    fits_window = counts > 0
    doc_columns = {
        name: batch[name].take(rows[fits_window]) for name in ("doc_id", "revision")
    }
    return {
        "symbol": symbols[fits_window].view(np.int64),
        **doc_columns,
        "stretch": packed_ranges[fits_window],
    }


def _candidate_rows(batch: pa.RecordBatch, words: Words, window: int) -> dict:
    _, rows, digests = _find_candidate_windows(batch, words, window)
    return {
        "high": digests[:, 0],
        "low": digests[:, 1],
        "doc_id": batch["doc_id"].take(rows),
    }


def _remove_duplicate_spans(batch: pa.RecordBatch, words: Words, window: int) -> dict:
    starts, rows, digests = _find_candidate_windows(batch, words, window)
    owned_digests, owner_rows = _flatten_with_row_indices(batch["owned"])
    # Add the row index to each digest so that a single sorted search covers all rows.
    is_duplicate = ~np.isin(digests[:, 0] + rows, owned_digests + owner_rows)
    is_duplicate &= batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)[rows]
    remove_mask = _range_mask(starts[is_duplicate], window, len(words.values))
    removed_counts = np.diff(offsets(remove_mask)[words.bounds])

    def rebuild_text(row: int) -> str:
        keep_mask = ~remove_mask[words.bounds[row] : words.bounds[row + 1]]
        return "".join(
            itertools.compress(
                _WORD_AND_WHITESPACE.findall(batch["text"][row].as_py()),
                keep_mask.tolist(),
            )
        )

    rebuilt_texts = list(map(rebuild_text, np.flatnonzero(removed_counts)))
    texts = pc.replace_with_mask(
        batch["text"],
        pa.array(removed_counts > 0),
        pa.array(rebuilt_texts, batch["text"].type),
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": removed_counts,
        "text": texts,
    }


def _find_candidate_windows(
    batch: pa.RecordBatch, words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, row index and both digest halves of each window not marked unique by a landmark."""
    packed_ranges, rows = _flatten_with_row_indices(batch["cleared"])
    range_starts, counts = np.divmod(packed_ranges, 1 << _COUNT_BITS)
    is_unique = _range_mask(
        words.bounds[rows] + range_starts, counts, len(words.values)
    )
    is_window_start = _range_mask(
        words.bounds[:-1], np.maximum(words.counts - window + 1, 0), len(words.values)
    )
    starts = np.flatnonzero(is_window_start & ~is_unique)
    digests = b"".join(map(xxhash.xxh3_128_digest, words.phrases(starts, window)))
    return (
        starts,
        np.searchsorted(words.bounds[1:], starts, side="right"),
        np.frombuffer(digests, "<i8").reshape(-1, 2),
    )


def _flatten_with_row_indices(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0)
    )


def _range_mask(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + lengths, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
