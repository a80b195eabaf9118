"""PII masking functions. Each preserves the column's data type and propagates nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_VISIBLE_CHARACTERS = 4


def unmasked(value: Column) -> Column:
    """Return the value unchanged."""
    return value


def hidden(value: Column) -> Column:
    """Replace the value with a null of the same type."""
    return F.when(F.lit(False), value)


def last_four(text: Column) -> Column:
    """Mask all but the last four characters. Strings of four or fewer are fully masked to avoid exposing them."""
    length = F.length(text)
    suffix = F.when(
        length > _VISIBLE_CHARACTERS, F.right(text, F.lit(_VISIBLE_CHARACTERS))
    ).otherwise("")
    return F.lpad(suffix, length, "*")


def domain_only(email: Column) -> Column:
    """Replace everything before the last ``@`` with ``***``, or the whole string if there is no ``@``."""
    return F.concat(F.lit("***"), F.regexp_extract(email, r"@[^@]*\z", 0))


def year_only(day: Column) -> Column:
    """Truncate the date to January 1 of its year."""
    return F.trunc(day, "year")
