"""Column expressions that run in the JVM and are independent of the session time zone and ANSI mode."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert ``value`` to a Column, treating a string as a column name."""
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it multiple times."""
    return F.transform(F.array(value), func)[0]
