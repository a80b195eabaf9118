"""Exact rounding for ratios, rates, means and totals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions import ColumnOrName, column


def ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, scale: int, precision: int = 18
) -> Column:
    """Divide integers or decimals exactly and round half up to ``scale`` (at most 5). A zero divisor yields null.

    Spark rounds a decimal quotient before ``round`` is applied, so double rounding can push ``x.x4999...`` upwards.
    Truncating the quotient to ``scale + 1`` decimal places first gives the same result as rounding the exact value.
    """
    factor = F.lit(Decimal(10 ** (scale + 1)))
    scaled = column(dividend) * factor
    truncated = F.try_divide(
        scaled - F.try_mod(scaled, divisor), column(divisor) * factor
    )
    return F.round(truncated, scale).cast(f"decimal({precision},{scale})")


def percentage(dividend: ColumnOrName, divisor: ColumnOrName, scale: int = 1) -> Column:
    """Return ``100 * dividend / divisor`` rounded half up, or null if ``divisor`` is zero."""
    return ratio(column(dividend) * F.lit(Decimal(100)), divisor, scale)


def mean(values: ColumnOrName, scale: int) -> Column:
    """Aggregate function: return the exact mean of the non-null values, rounded half up."""
    return ratio(F.sum(values), F.count(values), scale)


def total(values: ColumnOrName, scale: int = 2) -> Column:
    """Aggregate function: return the sum at maximum decimal precision, or null if there are no non-null values."""
    return F.sum(values).cast(f"decimal(38,{scale})")


def sum_or_zero(values: ColumnOrName, scale: int = 2) -> Column:
    """Aggregate function: return the sum at maximum decimal precision, or zero if there are no non-null values."""
    return zero_if_null(total(values, scale))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite floating-point values with null."""
    return F.when(F.abs(value) < float("inf"), column(value))
