"""Exact sums and ratios, so that results do not depend on partitioning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(25,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def to_money(amount: Column | str) -> Column:
    """Cast a dollar amount to the decimal type used in reports, treating null as zero."""
    return null_to_zero(amount).cast(MONEY_TYPE)


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to decimal to avoid 64-bit overflow when multiplying counts."""
    return _to_column(count).cast("decimal(38,0)")


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), _to_column(value))


def as_written(value: Column | str) -> Column:
    """Cast a double to the decimal it prints as. NaN, infinities and magnitudes >= 10^15 become null."""
    return _to_column(value).try_cast("decimal(30,15)")


def outsized(value: Column | str) -> Column:
    """Return the double if it is finite but overflows :func:`as_written`, otherwise null."""
    return F.when(F.abs(value) >= 1e15, finite_or_null(value))


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``100 * part / whole``, or null if ``whole`` is 0."""
    return F.try_divide(
        _to_column(part).cast("double") * 100, _to_column(whole).cast("double")
    )


def rounded_ratio(total: Column | str, count: Column | str) -> Column:
    """Return ``total / count`` rounded half away from zero to two decimal places, or null if ``count`` is 0.

    The quotient is first truncated to three places, which avoids double-rounding errors.
    """
    thousandth = F.lit(Decimal("0.001"))
    scaled_quotient = F.call_function(
        "div", _to_column(total), F.nullif(count, F.lit(0)) * thousandth
    )
    return F.round(scaled_quotient * thousandth, 2).cast(MONEY_TYPE)


def rounded_mean(decimal_sum: Column, overflow_sum: Column, count: Column) -> Column:
    """Compute the mean of ``count`` doubles to two decimal places from their ``as_written`` and ``outsized`` sums."""
    approx_mean = F.round(
        F.try_divide(null_to_zero(decimal_sum).cast("double") + overflow_sum, count), 2
    )
    return F.when(overflow_sum != 0, approx_mean).otherwise(
        rounded_ratio(null_to_zero(decimal_sum), count).cast("double")
    )


def rounded_percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``100 * part / whole`` rounded half up to two decimal places, or null if ``whole`` is 0."""
    return rounded_ratio(_to_column(part) * 100, whole).cast("double")
