"""Time-based filtering and splitting. Every filter compares the column directly to allow predicate pushdown."""

from datetime import UTC, date, datetime, time, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright import functions
from lakewright.functions import ColumnOrName
from lakewright.functions.times import timestamp_literal


class TimeRange(NamedTuple):
    """The time range of a DataFrame: its distinct days, and its earliest and latest times as literals."""

    days: list[date]
    first: Column
    last: Column

    def holds(self, column: str) -> Column:
        """Return whether ``column`` is between ``first`` and ``last``, inclusive."""
        return F.col(column).between(self.first, self.last)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time(), UTC)


def changed_since(
    df: DataFrame,
    column: str,
    watermark: datetime | None,
    ceiling: datetime | None = None,
) -> DataFrame:
    """Return the rows where ``watermark < column <= ceiling``. A bound of ``None`` is not applied."""
    if watermark is not None:
        df = df.filter(F.col(column) > timestamp_literal(watermark))
    return (
        df
        if ceiling is None
        else df.filter(F.col(column) <= timestamp_literal(ceiling))
    )


def is_before_day(timestamp: ColumnOrName, day: date) -> Column:
    """Return whether ``timestamp`` is before the start of ``day`` in UTC."""
    return functions.column(timestamp) < timestamp_literal(start_of_day(day))


def filter_by_month(df: DataFrame, column: str, month: date) -> DataFrame:
    """Return the rows whose timestamp falls in the UTC month starting on ``month``."""
    next_month = (month + timedelta(days=31)).replace(day=1)
    return df.filter(~is_before_day(column, month) & is_before_day(column, next_month))


def periods(df: DataFrame, day: ColumnOrName) -> list[date]:
    """Collect the sorted distinct days or months. The result size is bounded by the date range, not the row count."""
    return sorted(
        row[0] for row in df.select(day).distinct().collect() if row[0] is not None
    )


def get_time_range(df: DataFrame, column: str, day: ColumnOrName) -> TimeRange:
    """Compute the time range from ``column`` and ``day``, which must be non-null. Empty input gives an empty range."""
    daily_bounds = df.groupBy(day).agg(F.min(column), F.max(column)).toArrow()
    days, min_times, max_times = (values.to_pylist() for values in daily_bounds.columns)
    first = min(min_times, default=None)
    last = max(max_times, default=None)
    return TimeRange(
        sorted(days), _to_literal(df, column, first), _to_literal(df, column, last)
    )


def split_by_time(df: DataFrame, column: str, num_slices: int) -> list[DataFrame]:
    """Split ``df`` by a date or timestamp column into at most ``num_slices`` consecutive slices of similar size.

    Nulls go in the first slice and rows with equal times stay together. Returns at least one slice, possibly empty.
    """
    probabilities = [i / num_slices for i in range(1, num_slices + 1)]
    quantiles = (
        df.agg(F.percentile_approx(column, probabilities)).toArrow()[0][0].as_py() or []
    )
    bounds = [
        _to_literal(df, column, quantile) for quantile in sorted(set(quantiles))[:-1]
    ]
    if not bounds:
        return [df]
    value = F.col(column)
    middle_slices = [
        df.filter((value > low) & (value <= high)) for low, high in pairwise(bounds)
    ]
    return [
        df.filter(value.isNull() | (value <= bounds[0])),
        *middle_slices,
        df.filter(value > bounds[-1]),
    ]


def _to_literal(df: DataFrame, column: str, value: date | datetime | None) -> Column:
    """Convert a value collected via Arrow to a literal of the column's type. Its UTC offset makes it unambiguous."""
    return F.lit(value and value.isoformat()).cast(df.schema[column].dataType)
