"""Strict parsers for string columns. Malformed values become null instead of failing the job.

Spark's casts are more lenient than the source formats (``1e3``, ``2024-1-5``, ``NaN``), so each parser validates the
format first. This also avoids the slow exception path that ``try_cast`` takes for invalid values.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions import ColumnOrName, column

MONEY_TYPE = "decimal(18,2)"
ISO_DATE_FORMAT = "yyyy-MM-dd"

_NUMBER_PATTERN = r" *[+-]?[0-9]+(?:\.[0-9]+)? *"
_INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_TIMESTAMP_PATTERN = (
    rf"\A({_YEAR_PATTERN}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?)\D*\z"
)
_FORMAT_TOKEN_PATTERNS = {"yyyy": _YEAR_PATTERN, "'T'": "T", "XXX": r"[+-]\d\d:\d\d"}


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the regex. Unlike ``$``, this does not ignore a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def to_whole_number(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer with an optional sign, ignoring surrounding spaces."""
    return F.when(is_full_match(text, _INTEGER_PATTERN), F.trim(text).try_cast("int"))


def to_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a number in plain notation. A decimal ``data_type`` rounds half up and yields null on overflow."""
    return F.when(
        is_full_match(text, _NUMBER_PATTERN), F.trim(text).try_cast(data_type)
    )


def to_money(text: ColumnOrName) -> Column:
    """Parse a monetary amount as a two-place decimal so that sums do not depend on row order."""
    return to_number(text, MONEY_TYPE)


def to_date(text: ColumnOrName, pattern: str = ISO_DATE_FORMAT) -> Column:
    """Parse a valid calendar date that matches ``pattern`` exactly, including leading zeros."""
    parsed = (
        column(text).try_cast("date")
        if pattern == ISO_DATE_FORMAT
        else F.try_to_date(text, pattern)
    )
    return F.when(is_full_match(text, _datetime_format_to_regex(pattern)), parsed)


def to_timestamp(text: ColumnOrName) -> Column:
    """Parse a space- or ``T``-separated UTC timestamp with an optional fraction, ignoring trailing non-digits."""
    timestamp_text = empty_to_null(F.regexp_extract(text, _TIMESTAMP_PATTERN, 1))
    return F.concat(timestamp_text, F.lit("Z")).try_cast("timestamp")


def to_timestamp_in(text: ColumnOrName, pattern: str) -> Column:
    """Parse a timestamp that matches ``pattern`` exactly. Assume UTC unless the pattern ends in an offset (``XXX``)."""
    if pattern.endswith("XXX"):
        parsed = F.try_to_timestamp(text, F.lit(pattern))
    else:
        parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f"{pattern}X"))
    return F.when(is_full_match(text, _datetime_format_to_regex(pattern)), parsed)


def to_epoch_timestamp(text: ColumnOrName) -> Column:
    """Parse a Unix timestamp in seconds, which must have exactly ten digits."""
    return F.when(
        is_full_match(text, "[0-9]{10}"),
        F.timestamp_seconds(column(text).try_cast("bigint")),
    )


def to_flag(text: ColumnOrName) -> Column:
    """Parse ``Y`` or ``y`` as true, ignoring surrounding spaces. Anything else, including null, is false."""
    return F.coalesce(F.trim(text).isin("Y", "y"), F.lit(False))


def _datetime_format_to_regex(pattern: str) -> str:
    """Convert a datetime pattern to a regex that matches strings in that format."""
    return re.sub(
        "yyyy|'T'|XXX|MM|dd|HH|mm|ss",
        lambda match: _FORMAT_TOKEN_PATTERNS.get(match[0], r"\d\d"),
        pattern,
    )
