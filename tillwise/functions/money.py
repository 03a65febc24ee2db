"""Exact money arithmetic.

Amounts are stored as doubles with two decimal places. Floating-point sums depend on partitioning, so amounts
are converted to cents, summed as 64-bit integers and converted back at the end. This is several times faster
than decimal arithmetic and supports totals up to 9 * 10**16; beyond that, Spark's ANSI mode raises on overflow.

Amounts with a higher scale use decimal cents, so the same thresholds and reverse conversion apply at any scale.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    rint,
    shiftright,
    try_divide,
    when,
)

CENT_DECIMALS = 2
MAX_DECIMALS = 6


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def cents_sql(column: str, scale: int = CENT_DECIMALS) -> str:
    """Build a SQL expression that converts ``column`` to cents, keeping ``scale`` decimal places of the amount."""
    if scale == CENT_DECIMALS:
        return f"CAST(rint({column} * 100) AS BIGINT)"
    return f"CAST(CAST({column} AS DECIMAL(28, {scale})) * 100 AS DECIMAL(28, {scale - CENT_DECIMALS}))"


def cents(column: str) -> Column:
    """Convert the amount in ``column`` to integer cents."""
    return expr(cents_sql(column))


def exceeds_scale(column: str, scale: int) -> Column:
    """Check whether the amount in ``column`` has more than ``scale`` decimal places."""
    scaled = col(column) * 10**scale
    return (F.abs(scaled) < 2**53) & (rint(scaled) / 10**scale != col(column))


def amount(amount_cents: Column | str) -> Column:
    """Convert cents to currency units."""
    return _to_column(amount_cents) / 100.0


def mean_amount(total_cents: Column | str, count: Column | str) -> Column:
    """Return ``total_cents`` divided by ``count``, in currency units; null if ``count`` is zero."""
    return try_divide(total_cents, _to_column(count) * 100.0)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``; null if ``total`` is zero."""
    return try_divide(_to_column(part) * 100.0, total)


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide an integer by a positive integer exactly, rounding halves away from zero."""
    magnitude = call_function("div", F.abs(dividend) + shiftright(divisor, 1), divisor)
    return when(dividend < 0, -magnitude).otherwise(magnitude)


def deterministic_sum(value: Column) -> Column:
    """Sum values that are not whole cents to 12 decimal places, independently of row order.

    Values too large to have a fractional part are summed as doubles to avoid decimal overflow.
    """
    is_large = F.abs(value) >= 2.0**53
    decimal_sum = F.sum(when(is_large, 0).otherwise(value).cast("decimal(38,12)")).cast(
        "double"
    )
    return decimal_sum + F.sum(when(is_large, value.cast("double")).otherwise(0.0))


def deterministic_mean(value: Column) -> Column:
    """Compute the mean using :func:`deterministic_sum`."""
    return try_divide(deterministic_sum(value), F.count(value))
