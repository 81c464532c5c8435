"""Recompression (Jeż, 2016): identical passages parse to identical symbols, except near their boundaries.

Each round first replaces every run of a repeated symbol with a new symbol. It then partitions the alphabet into
left and right symbols and merges each adjacent left-right pair. A symbol's ID and side are both hashes of its
content, so all tasks agree on them without sharing a dictionary.

Each symbol tracks its context: the span of words that determined how it was formed. Wherever that span recurs,
in any document, the same symbol is produced at the same relative position.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np

_RUN_SALT = np.uint64(0x9E3779B97F4A7C15)


class Landmarks(NamedTuple):
    """Landmark hashes with the start (inclusive) and end (exclusive) word offsets of their contexts."""

    names: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


class _Level(NamedTuple):
    """One parse level. Symbol ``i`` covers the words from ``cuts[i]`` to ``cuts[i + 1]`` (exclusive)."""

    names: np.ndarray
    cuts: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    reported: np.ndarray
    """Whether the symbol is a landmark or contains one."""


def find_landmarks(words: np.ndarray, min_words: int, max_context: int) -> Landmarks:
    """Find the lowest-level symbols covering at least ``min_words`` with a context of at most ``max_context`` words.

    ``words`` holds 64-bit word IDs. Any text that contains a landmark's context also produces that landmark, so a
    passage around a landmark that is unique in the corpus can't be a duplicate. A landmark's hash includes its
    context, because in a large corpus the few words of the symbol itself recur by chance.
    """
    boundaries = np.arange(len(words) + 1, dtype=np.int32)
    level = _Level(
        words, boundaries, boundaries[:-1], boundaries[1:], np.zeros(len(words), bool)
    )
    landmarks = []
    for step in itertools.count():
        is_eligible = ~level.reported & (level.ends - level.firsts <= max_context)
        new_indices = np.flatnonzero(is_eligible & (np.diff(level.cuts) >= min_words))
        level.reported[new_indices] = True
        landmarks.append(
            (
                level.names[new_indices],
                level.firsts[new_indices],
                level.ends[new_indices],
            )
        )
        if len(level.names) == 1 or not is_eligible.any():
            break
        level = (
            _compress_pairs(level, step) if step % 2 else _compress_runs(level, words)
        )

    symbols, starts, ends = map(np.concatenate, zip(*landmarks))
    prefix_sums = np.insert(np.cumsum(words), 0, 0)
    return Landmarks(
        _hash_pair(
            symbols,
            prefix_sums.take(ends, mode="clip") - prefix_sums.take(starts, mode="clip"),
        ),
        starts,
        ends,
    )


def _compress_runs(level: _Level, words: np.ndarray) -> _Level:
    # One extra word of context is enough to detect a run boundary, unless that word could continue the run.
    symbols, boundaries, starts, ends, _ = level
    first_words = words[boundaries[:-1]]
    last_words = words[boundaries[1:] - 1]
    expanded_starts = np.minimum(starts, boundaries[:-1] - 1)
    expanded_ends = np.maximum(ends, boundaries[1:] + 1)
    ambiguous = np.flatnonzero(last_words[1:] == last_words[:-1])
    expanded_starts[ambiguous + 1] = np.minimum(
        expanded_starts[ambiguous + 1], starts[ambiguous]
    )
    expanded_ends[ambiguous + 1] = np.maximum(
        expanded_ends[ambiguous + 1], ends[ambiguous]
    )
    ambiguous = np.flatnonzero(first_words[1:] == first_words[:-1])
    expanded_starts[ambiguous] = np.minimum(
        expanded_starts[ambiguous], starts[ambiguous + 1]
    )
    expanded_ends[ambiguous] = np.maximum(expanded_ends[ambiguous], ends[ambiguous + 1])

    run_starts = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
    run_lengths = np.diff(run_starts, append=len(symbols))
    runs = np.flatnonzero(run_lengths > 1)
    new_symbols = symbols[run_starts]
    new_symbols[runs] = _hash_pair(
        new_symbols[runs] ^ _RUN_SALT, run_lengths[runs].astype(np.uint64)
    )
    return _merge_symbols(
        level._replace(firsts=expanded_starts, ends=expanded_ends),
        run_starts,
        new_symbols,
    )


def _compress_pairs(level: _Level, step: int) -> _Level:
    # Paired or not, a left symbol's context includes the next symbol's, and a right symbol's the previous one's.
    symbols, _, starts, ends, _ = level
    is_left = _splitmix64(symbols + np.uint64(step)) >> np.uint64(63) == 1
    adjacent = np.clip(
        np.arange(-1, len(symbols) - 1) + 2 * is_left, 0, len(symbols) - 1
    )
    expanded = level._replace(
        firsts=np.minimum(starts, starts[adjacent]),
        ends=np.maximum(ends, ends[adjacent]),
    )

    is_pair_start = is_left[:-1] & ~is_left[1:]
    pair_starts = np.flatnonzero(is_pair_start)
    new_symbols = symbols.copy()
    new_symbols[pair_starts] = _hash_pair(
        symbols[pair_starts], symbols[pair_starts + 1]
    )
    group_starts = np.flatnonzero(np.concatenate([[True], ~is_pair_start]))
    return _merge_symbols(expanded, group_starts, new_symbols[group_starts])


def _merge_symbols(
    level: _Level, group_starts: np.ndarray, new_symbols: np.ndarray
) -> _Level:
    """Merge each group of symbols delimited by ``group_starts`` into one, taking the union of their contexts."""
    merged_indices = np.delete(np.arange(len(level.names)), group_starts)
    group_ids = merged_indices - np.arange(1, len(merged_indices) + 1)
    starts = level.firsts[group_starts]
    ends = level.ends[group_starts]
    reported = level.reported[group_starts]
    np.minimum.at(starts, group_ids, level.firsts[merged_indices])
    np.maximum.at(ends, group_ids, level.ends[merged_indices])
    reported[group_ids[level.reported[merged_indices]]] = True
    return _Level(
        new_symbols,
        np.append(level.cuts[group_starts], level.cuts[-1]),
        starts,
        ends,
        reported,
    )


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _splitmix64(_splitmix64(left) + right)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
