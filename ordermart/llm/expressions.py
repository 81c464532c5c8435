"""Column expressions for text and arrays, all evaluated inside the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    floor,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

# Words are delimited by ASCII whitespace. A term is a run of ASCII letters, digits and non-ASCII characters.
# Term separators are listed individually so that Java uses a single table lookup, which is twice as fast as ranges.
WORD = r"\S+"
TERM_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def matches(text: Column, pattern: str | Column) -> Column:
    """Return all leftmost non-overlapping matches of a regular expression."""
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII input uses Spark's much faster byte-wise path."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def record(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum, maximum or other associative aggregate of an array without nulls.

    Each pass doubles the stride, which takes O(n log n) steps instead of the O(n^2) of repeated appends.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    levels = sequence(lit(0), floor(log2(size(values) + 1)))
    return aggregate(levels, values, scan_step)


def total(values: Column) -> Column:
    """Return the sum of an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def join_sorted_distinct(values: Column) -> Column:
    """Deduplicate and sort an array of strings, then join it with commas."""
    return array_join(sort_array(array_distinct(values)), ",")
