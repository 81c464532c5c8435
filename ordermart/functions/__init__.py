"""Column expressions for timestamps, monetary amounts and strings."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when, xxhash64

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so Spark doesn't recompute it for a later filter."""
    return explode(array(expr))


def rows_differ(*columns: str) -> Column:
    """Return a null-safe aggregate that checks whether a group's rows differ in any of ``columns``."""
    return F.min(struct(*columns)) < F.max(struct(*columns))


def hash_128(*columns: str) -> Column:
    """Compute a 128-bit hash of the columns, hashing each one first so null positions affect the result."""
    halves = {
        half: [xxhash64(lit(half), name) for name in columns]
        for half in ("high", "low")
    }
    return struct(*(xxhash64(*hashes).alias(half) for half, hashes in halves.items()))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def case_when(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition, or null if none match."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))
