"""Exact arithmetic on monetary amounts and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, lit, try_divide, when

from ordermart.functions import ColumnOrName, as_column

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"


def round_money(amount: ColumnOrName) -> Column:
    """Round an amount to cents, with ties rounded away from zero."""
    return F.round(amount, 2).cast(MONEY)


def coalesce_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def total(amount: ColumnOrName) -> Column:
    """Sum an amount column, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount)).cast(TOTAL)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents. Multiplication of scale-0 decimals is exact in Spark."""
    return (as_column(amount).cast(TOTAL) * 100).cast("decimal(28,0)")


def from_cents(cents: ColumnOrName) -> Column:
    return (as_column(cents).cast("decimal(28,0)") * expr("0.01")).cast(TOTAL)


def divide_toward_zero(dividend: Column, divisor: Column) -> Column:
    """Divide two scale-0 decimals, truncating toward zero.

    Decimal division is slow, so it is only a fallback for the rare operands that overflow a long.
    """
    long_quotient = call_function(
        "div", dividend.try_cast("long"), divisor.try_cast("long")
    )
    return coalesce(
        long_quotient, ((dividend - dividend % divisor) / divisor).cast("decimal(28,0)")
    )


def divide_half_away(dividend: Column, divisor: Column) -> Column:
    """Divide two scale-0 decimals and round once to an integer, with ties rounded away from zero.

    Rounding the result of ``/`` would cause double rounding, because division keeps as few as six decimal places.
    """
    rounding_offset = when(dividend < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
    return divide_toward_zero(dividend * 2 + rounding_offset, divisor * 2)


def ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part / whole`` as a double, or null if ``whole`` is 0."""
    return try_divide(as_column(part).cast("double"), as_column(whole).cast("double"))


def decimal_ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return the ratio of two counts of any size to 13 decimal places, or null if ``whole`` is 0."""
    count_type = "decimal(19,0)"
    return try_divide(
        as_column(part).cast(count_type), as_column(whole).cast(count_type)
    ).cast("decimal(23,13)")


def percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return one count as a percentage of another, rounded half up to two decimal places, or 0 if ``whole`` is 0."""
    part, whole = (as_column(count).cast("decimal(19,0)") for count in (part, whole))
    basis_points = when(whole != 0, divide_half_away(part * 10000, whole))
    return from_cents(coalesce_zero(basis_points))
