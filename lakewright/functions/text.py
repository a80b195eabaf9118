"""String normalisation for names, codes, categories and phone numbers."""

import string
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions import ColumnOrName, column
from lakewright.functions.parsing import empty_to_null


def title(text: ColumnOrName) -> Column:
    """Trim the string and convert each space-separated word to title case."""
    return F.initcap(F.trim(text))


def code(text: ColumnOrName) -> Column:
    """Trim the string and convert it to upper case."""
    return F.upper(F.trim(text))


def compact_code(text: ColumnOrName) -> Column:
    """Remove spaces and uppercase ASCII letters. Other letters are unchanged so they still fail format validation."""
    return F.translate(text, string.ascii_lowercase + " ", string.ascii_uppercase)


def standardise(
    text: ColumnOrName,
    spellings: Mapping[str, str],
    default: str,
    ignore_case: bool = False,
) -> Column:
    """Map known spellings to their canonical values, using ``default`` for unmapped values and null."""
    if ignore_case:
        text, spellings = F.lower(text), {
            spelling.lower(): value for spelling, value in spellings.items()
        }
    return F.coalesce(_lookup_value(text, spellings), F.lit(default))


def decode(text: ColumnOrName, names: Mapping[str, str]) -> Column:
    """Map known codes to their names, leaving unknown codes unchanged."""
    return F.coalesce(_lookup_value(text, names), text)


def international_phone(text: ColumnOrName, home_country_code: str) -> Column:
    """Normalise a phone number to E.164 (``+`` and 8 to 15 digits), or return null if it is invalid.

    A ``+`` or ``00`` prefix precedes a country code. A single leading ``0`` is replaced with ``home_country_code``.
    """
    stripped = F.translate(text, " -()", "")
    with_country_code = F.regexp_replace(stripped, r"\A0(?!0)", home_country_code)
    digits = F.regexp_extract(with_country_code, r"\A(?:\+|00)?([1-9][0-9]{7,14})\z", 1)
    return F.concat(F.lit("+"), empty_to_null(digits))


def _lookup_value(text: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    lookup_map = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.try_element_at(lookup_map, column(text))
