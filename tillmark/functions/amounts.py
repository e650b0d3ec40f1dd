"""Sums, means and ratios that match decimal arithmetic with the performance of doubles.

Summing monetary amounts as doubles gives results that depend on row order and miss exact zeros and
exact halves. Decimal columns avoid that, but are several times slower and can overflow.

These functions scale values to micros (millionths) instead. A value with up to six decimal places becomes
an integer, and doubles add integers exactly up to 2^53, which is nine billion dollars per group. Larger
totals and higher-precision values fall back to ordinary double precision; nothing is truncated.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MILLION = 1e6


def to_micros(value: Column | str) -> Column:
    """Scale `value` to micros. The result is a whole number if `value` has at most six decimal places."""
    value = (F.col(value) if isinstance(value, str) else value).cast("double")
    scaled = value * MILLION
    rounded = F.rint(scaled)
    return F.when(rounded / MILLION == value, rounded).otherwise(scaled)


def exact_sum(value: Column | str) -> Column:
    """Return the sum of the non-null values, or null if there are none."""
    return F.sum(to_micros(value)) / MILLION


def exact_sum_over(value: Column | str, window: WindowSpec) -> Column:
    """Return the sum of the non-null values over a window, or null if there are none."""
    return F.sum(to_micros(value)).over(window) / MILLION


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(exact_sum(value), F.lit(0.0))


def exact_mean(value: Column | str) -> Column:
    """Return the mean of the non-null values, or null if there are none."""
    return F.try_divide(F.sum(to_micros(value)), F.count(value) * MILLION)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two amounts, returning null if the denominator is 0 or null.

    The result is the double nearest to the decimal quotient, so `F.round` rounds exact halves away from zero.
    """
    return F.try_divide(to_micros(numerator), to_micros(denominator))


def difference(minuend: Column | str, subtrahend: Column | str) -> Column:
    """Subtract one amount from another without floating-point error in the last digits."""
    return (to_micros(minuend) - to_micros(subtrahend)) / MILLION


def without_dust(amount: str) -> Column:
    """Replace conversion residuals (amounts with an absolute value below 0.00005) with 0."""
    return F.when(F.abs(amount) < 0.00005, 0.0).otherwise(F.col(amount))
