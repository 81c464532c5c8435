"""Helpers for the Arrow and NumPy code that runs inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")

# Texts are processed in slices of about this size to bound memory usage and keep the arrays in the CPU cache.
SLICE_BYTES = 1 << 20


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Value]
) -> Callable[[], Value]:
    """Return a getter for a value that is built once per Python worker and cached across tasks.

    Everything ``factory`` captures is broadcast, so it must not grow with the corpus.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["build"])()
        return cache["value"]

    return get


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release unused Arrow pool memory to the operating system after the block completes.

    Python workers outlive their tasks, so that memory would otherwise be unavailable to later stages on the executor.
    """
    yield
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_bounds(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row ranges with about ``target_bytes`` of text each. A single text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(offsets(sizes)[:-1] // target_bytes, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` in the ``text`` column."""
    for batch in batches:
        for rows in slice_bounds(batch["text"], target_bytes):
            yield batch[rows]


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    bounds = offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


class Words:
    """A flat array of the words in multiple texts, split on ASCII whitespace. A null text has no words."""

    def __init__(self, texts: pa.Array):
        fields = pc.ascii_split_whitespace(texts.fill_null(""))
        flat = fields.flatten()
        is_word = pc.binary_length(flat).to_numpy() > 0
        self.values = flat.filter(is_word).cast(pa.string())
        self.bounds = offsets(is_word)[offsets(pc.list_value_length(fields).to_numpy())]
        self.counts = np.diff(self.bounds)

    def phrases(self, starts: np.ndarray, lengths: np.ndarray | int) -> Iterator[bytes]:
        """Return the n-gram of ``lengths`` words at each start, joined by single spaces, as UTF-8 bytes."""
        spaced = pc.binary_join_element_wise(self.values, "", " ")
        byte_offsets = offsets(pc.binary_length(spaced).to_numpy())
        text = spaced.buffers()[2].to_pybytes() if len(spaced) else b""
        return (
            text[start:end]
            for start, end in zip(
                byte_offsets[starts].tolist(),
                (byte_offsets[starts + lengths] - 1).tolist(),
            )
        )
