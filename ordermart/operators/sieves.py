"""Bloom filters that prune rows by key hash before a shuffle.

Each filter is stored as a table of 64-bit words. Its size is bounded, so it can always be broadcast. It has no false
negatives, but its false positive rate rises as it fills. Matches must be passed to an exact join or aggregation, so a
saturated filter affects performance but never correctness.

The input is scanned more than once, so it should be cheap to read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

# Gives a false positive rate of about 4% at four million keys.
SIEVE_WORDS = 1 << 19

_KEY_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))" for offset in (40, 46, 52)
)


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all rows whose key appears in ``keys_df``, plus any false positives, without shuffling ``rows``."""
    # Cast to string so that equal numbers hash the same regardless of their type's width.
    key_hash = xxhash64(*(col(name).cast("string") for name in key)).alias("_hash")
    return _bloom_join(
        rows.select("*", key_hash), keys_df.select(key_hash), "left_semi"
    )


def split_possible_duplicates(
    rows: DataFrame, key: Sequence[str], other_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (definitely unique, possibly duplicate) by key, also checking against ``other_df`` if given.

    Rows with the same key always go to the same output, and nulls compare equal. Only hashes are shuffled.
    """
    key_hash = xxhash64(*key).alias("_hash")
    keys = rows.select(*key)
    all_keys = (
        keys
        if other_df is None
        else keys.union(other_df.select(*key).to(keys.schema.toNullable()))
    )
    duplicate_hashes = all_keys.groupBy(key_hash).count().filter("count > 1")
    hashed_df = rows.select("*", key_hash)
    return _bloom_join(hashed_df, duplicate_hashes, "left_anti"), _bloom_join(
        hashed_df, duplicate_hashes, "left_semi"
    )


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Remove duplicate rows, shuffling full rows only for possible duplicates."""
    unique_rows, possible_duplicates = split_possible_duplicates(rows, rows.columns)
    return unique_rows.union(possible_duplicates.distinct())


def _bloom_join(rows: DataFrame, hashes: DataFrame, how: str) -> DataFrame:
    word_index = f"_hash & {SIEVE_WORDS - 1}"
    bloom_filter = hashes.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({_KEY_BITS}) AS _bits")
    )
    might_contain = expr(f"({word_index}) = _word AND (({_KEY_BITS}) & ~_bits) = 0")
    return rows.join(broadcast(bloom_filter), might_contain, how).drop("_hash")
