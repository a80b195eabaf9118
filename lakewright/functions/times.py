"""UTC date, month and fixed-width time bucket functions that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions import ColumnOrName, column

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_epoch_micros(dt: datetime) -> int:
    """Convert ``dt`` to epoch microseconds. Naive values are local time, matching timestamps collected from Spark."""
    return duration_to_micros(dt.astimezone(UTC) - EPOCH)


def from_epoch_micros(count: int | None) -> datetime | None:
    """Return the UTC datetime ``count`` microseconds after the Unix epoch."""
    return None if count is None else EPOCH + timedelta(microseconds=count)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. It is constant-folded, so comparisons against it support predicate pushdown."""
    return F.timestamp_micros(F.lit(to_epoch_micros(dt)))


def floor_to_multiple(value: ColumnOrName, step: Column | int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    return column(value) - F.pmod(value, F.lit(step))


def bucket_start(time: ColumnOrName, width: timedelta) -> Column:
    """Return the start of the bucket containing ``time``. Buckets are aligned to the Unix epoch."""
    return F.timestamp_micros(
        floor_to_multiple(F.unix_micros(time), duration_to_micros(width))
    )


def utc_clock(time: ColumnOrName) -> Column:
    """Convert ``time`` to UTC wall-clock time as a ``TIMESTAMP_NTZ``."""
    since_epoch = F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(time)
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def utc_month(time: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(time), "month")
