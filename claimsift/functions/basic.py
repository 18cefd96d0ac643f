"""Common column expressions shared across operators."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_format,
    inline,
    lit,
    rint,
    struct,
    to_date,
    try_divide,
    when,
)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 for a zero denominator or null input."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percentage(value: Column, total: Column) -> Column:
    """Return ``value`` as a percentage of ``total``, or null if the total is zero or null."""
    return try_divide(100.0 * value, total)


def sum_or_zero(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def precise_mean(column: str, window: WindowSpec | None = None) -> Column:
    """Compute a numerically stable mean, as an aggregate or over a window.

    A plain sum accumulates floating-point error over many rows. Here the integer parts sum
    exactly, so only the small remainders are subject to rounding.
    """
    aggs = F.sum(rint(column)), F.sum(col(column) - rint(column)), F.count(column)
    integer_sum, remainder_sum, count = (
        agg.over(window) if window else agg for agg in aggs
    )
    return try_divide(integer_sum + remainder_sum, count)


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Replace values within ``tolerance`` of zero with 0.0 to remove floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def year_month(date_column: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return date_format(to_date(date_column), "yyyy-MM")


def record(**fields: object) -> Column:
    """Build a struct from named columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_structs(*structs: Column) -> Column:
    """Explode the given structs into one row each."""
    return inline(array(*structs))
