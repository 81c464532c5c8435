"""Hierarchical multi-length sequence packing (based on Yao et al., "Hierarchical Balance Packing", 2025).

Short documents don't need a long context, and attention cost is quadratic in document length. Documents are
therefore routed to the shortest context tier that fits them, and each tier is packed into windows of its own length.
Windows with similar attention cost are grouped into training steps to balance load across devices.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart.llm.documents import select_id_and_text, text_or_empty
from ordermart.llm.tasks import offsets, cache_per_worker, text_slices
from ordermart.llm.tokens import TOKEN_TYPE, Encoder

TIERS = (512, 1024, 2048, 4096)

_SEQUENCE_SCHEMA = """
    sequence_id long, step_id long, tier int, n_tokens int, attention_cost long, tokens binary,
    pieces array<struct<doc_id: long, start: long, length: long, offset: long, doc_tokens: long>>
"""
# Sequence and step IDs store the pool ID in the high bits and a per-pool counter in the low bits.
_POOL_SHIFT = 32
_ROW_OVERHEAD_BYTES = 64


class Piece(NamedTuple):
    """A span of ``length`` consecutive tokens from the document at index ``row``."""

    row: int
    start: int
    length: int


class TrainingStep(NamedTuple):
    """A batch of windows with context length ``tier``, processed in one training step."""

    tier: int
    windows: list[list[Piece]]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = 32_768,
    pool_bytes: int = 6 << 20,
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` to each, and pack them into one row per sequence.

    ``tokens`` holds a sequence's unpadded token IDs as little-endian uint32 values, and ``pieces`` maps them back to
    their source documents. Every token belongs to exactly one piece. Sequences with the same ``step_id`` share a
    ``tier`` and contain ``step_tokens`` tokens in total.

    Documents are hash-partitioned into pools of about ``pool_bytes``. This mixes sources, spreads out duplicate
    texts and makes the result independent of input partitioning. Each pool has at most one partial sequence and
    one partial step.

    Null text is treated as empty and produces only the EOS token. Null IDs are preserved, duplicate rows are packed
    once per occurrence, other columns are ignored, and empty input produces no sequences.
    """
    if min(tiers) < 1 or any(step_tokens % tier for tier in tiers):
        raise ValueError("Every tier must be a positive divisor of step_tokens.")
    docs = select_id_and_text(docs)
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: Encoder(tokenizer_definition)
    )
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_id = key[0].as_py() << _POOL_SHIFT
        sequence_ids = itertools.count(first_id)
        step_ids = itertools.count(first_id)
        for table in _bounded_tables(batches, 2 * pool_bytes):
            table = table.sort_by("draw")
            tokens, doc_lengths = get_encoder().encode(table["text"].combine_chunks())
            tokens = np.insert(tokens, np.cumsum(doc_lengths), eos_token_id)
            doc_lengths = doc_lengths + 1
            documents = list(
                zip(
                    table["doc_id"].to_pylist(),
                    np.split(tokens, offsets(doc_lengths)[1:-1]),
                )
            )
            for step, step_id in zip(
                plan_steps(doc_lengths.tolist(), tiers, step_tokens), step_ids
            ):
                sequences = [
                    {
                        "sequence_id": next(sequence_ids),
                        "step_id": step_id,
                        "tier": step.tier,
                    }
                    | _build_sequence(window, documents)
                    for window in step.windows
                ]
                yield pa.RecordBatch.from_pylist(sequences, schema)

    total_bytes = (
        docs.agg(F.sum(octet_length(text_or_empty()) + _ROW_OVERHEAD_BYTES)).first()[0]
        or 1
    )
    hashed_df = docs.withColumn("draw", xxhash64("doc_id", "text"))
    pooled_df = hashed_df.withColumn(
        "pool", pmod("draw", lit(math.ceil(total_bytes / pool_bytes)))
    )
    return pooled_df.groupBy("pool").applyInArrow(pack_pool, _SEQUENCE_SCHEMA)


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its slice of ``tokens`` and their CRC-32 checksum."""
    byte_offset, byte_length = (
        col(name).cast("int") * TOKEN_TYPE.itemsize for name in ("offset", "length")
    )
    pieces_df = sequences.select("*", inline("pieces")).withColumn(
        "tokens", substring("tokens", byte_offset + 1, byte_length)
    )
    source_columns = [
        "doc_id",
        "start",
        "length",
        crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
    ]
    return pieces_df.select(
        *source_columns, "sequence_id", "offset", "tier", "step_id", "tokens"
    )


def plan_steps(
    doc_lengths: Sequence[int], tiers: Sequence[int], step_tokens: int
) -> Iterator[TrainingStep]:
    """Pack documents of the given token lengths into training steps, from the longest tier to the shortest.

    Each tier opens a window for every piece that is too long for the next tier, then adds windows to fill its last
    step. Windows are sorted by attention cost so that those with similar cost share a step.
    """
    tiers = sorted(tiers, reverse=True)
    pending = _PendingPieces()
    for row, doc_length in enumerate(doc_lengths):
        for start in range(0, doc_length, tiers[0]):
            pending.add(Piece(row, start, min(tiers[0], doc_length - start)))

    for tier, next_tier in zip(tiers, [*tiers[1:], 0]):
        windows_per_step = step_tokens // tier
        windows = []
        while pending and (
            pending.longest > next_tier or len(windows) % windows_per_step
        ):
            windows.append(_fill_window(pending, tier))
        windows.sort(key=attention_cost, reverse=True)
        for step_start in range(0, len(windows), windows_per_step):
            yield TrainingStep(
                tier, windows[step_start : step_start + windows_per_step]
            )


def attention_cost(window: Sequence[Piece]) -> int:
    """Return the number of token pairs in a window when attention is restricted to each piece."""
    return sum(piece.length**2 for piece in window)


class _PendingPieces:
    """Pieces not yet assigned to a window, indexed by length."""

    def __init__(self) -> None:
        self._lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = defaultdict(list)

    def __bool__(self) -> bool:
        return bool(self._lengths)

    @property
    def longest(self) -> int:
        return self._lengths[-1]

    def add(self, piece: Piece) -> None:
        if not self._pieces[piece.length]:
            bisect.insort(self._lengths, piece.length)
        self._pieces[piece.length].append(piece)

    def take(self, capacity: int) -> Piece:
        """Pop the longest piece that fits. If none fits, split the shortest and requeue the remainder."""
        index = max(bisect.bisect_right(self._lengths, capacity) - 1, 0)
        piece = self._pieces[self._lengths[index]].pop()
        if not self._pieces[piece.length]:
            del self._lengths[index]
        if piece.length <= capacity:
            return piece
        self.add(Piece(piece.row, piece.start + capacity, piece.length - capacity))
        return piece._replace(length=capacity)


def _fill_window(pending: _PendingPieces, capacity: int) -> list[Piece]:
    window = []
    while pending and capacity:
        window.append(pending.take(capacity))
        capacity -= window[-1].length
    return window


def _build_sequence(
    window: Sequence[Piece], documents: Sequence[tuple[int | None, np.ndarray]]
) -> dict:
    pieces, token_slices, offset = [], [], 0
    for row, start, length in window:
        doc_id, tokens = documents[row]
        pieces.append((doc_id, start, length, offset, len(tokens)))
        token_slices.append(tokens[start : start + length])
        offset += length
    return {
        "n_tokens": offset,
        "attention_cost": attention_cost(window),
        "tokens": b"".join(token_slices),
        "pieces": pieces,
    }


def _bounded_tables(
    batches: Iterator[pa.RecordBatch], threshold_bytes: int
) -> Iterator[pa.Table]:
    """Yield a pool as one table, or as several if very long texts or a heavily duplicated row make it too large."""
    buffered_batches, buffered_bytes = [], 0
    for batch in text_slices(batches):
        buffered_batches.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes > threshold_bytes:
            yield pa.Table.from_batches(buffered_batches)
            buffered_batches, buffered_bytes = [], 0
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)
