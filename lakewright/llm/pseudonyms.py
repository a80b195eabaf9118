"""Format-preserving pseudonyms for personal data in free text, in built-in functions alone.

A value that passes its format's validation is read as digits, permuted under a secret key and written back into the
same layout, so the pseudonym is valid too. Equal values get equal pseudonyms in all documents, however they are
spaced, and different values get different ones. No table of values is kept, and nothing is shuffled.
"""

import hashlib
from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions import bind_once
from lakewright.llm.feistel import digit, permute

# Dates from 1900 to 2100 are permuted; their 73,414 days make two digits of these radices.
_FIRST_DAY = "DATE '1900-01-01'"
_ERAS = 142
_ERA_DAYS = 517


class PiiFormat(NamedTuple):
    """A kind of personal data. Its pattern must match a pseudonym wherever it matches the value."""

    pattern: str
    is_valid: Callable[[Column], Column]
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _extract_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """``text`` with the matches of ``pattern`` replaced in turn."""
    parts = F.zip_with(
        F.split(text, pattern), replacements, lambda gap, new: F.concat_ws("", gap, new)
    )
    return F.array_join(parts, "")


def _numbers(found: Column) -> Column:
    return _extract_all(found, r"\d+").cast("array<int>")


def _replace_numbers(found: Column, numbers: Column) -> Column:
    """Each number of ``found`` replaced by a new one of the same width."""
    padded = F.zip_with(
        _extract_all(found, r"\d+"),
        numbers,
        lambda old, new: F.lpad(new.cast("string"), F.length(old), "0"),
    )
    return _replace_matches(found, r"\d+", padded)


def _with_boundaries(pattern: str) -> str:
    """Not within a word or a longer number. The time of day may follow a date."""
    return rf"(?<![A-Za-z0-9])(?<!\d[.-])(?:{pattern})(?![A-SU-Za-z0-9]|T(?!\d)|[.-]\d)"


def _build_alphanumeric_format(
    pattern: str, secret: str, seal: Callable[[Column], Column] = lambda found: found
) -> PiiFormat:
    """A format whose ``secret`` characters stay digits or letters of their case. ``seal`` sets its check digits."""

    def first_of_class(character: Column) -> Column:
        return (
            F.when(character >= "a", ord("a"))
            .when(character >= "A", ord("A"))
            .otherwise(ord("0"))
        )

    def as_digit(character: Column) -> Column:
        return digit(
            F.ascii(character) - first_of_class(character),
            F.when(character >= "A", 26).otherwise(10),
        )

    def write(found: Column, values: Column) -> Column:
        new = F.zip_with(
            _extract_all(found, secret),
            values,
            lambda old, value: F.char(first_of_class(old) + value),
        )
        return bind_once(_replace_matches(found, secret, new), seal)

    return PiiFormat(
        pattern,
        lambda found: seal(found) == found,
        lambda found: F.transform(_extract_all(found, secret), as_digit),
        write,
    )


def _with_luhn_digit(card: Column) -> Column:
    body = F.left(card, F.length(card) - 1)
    weighted = F.transform(
        F.reverse(_extract_all(body, r"\d")).cast("array<int>"),
        lambda value, at: value * (2 - at % 2),
    )
    total = F.aggregate(
        weighted,
        F.lit(0),
        lambda so_far, value: so_far + value - 9 * (value > 9).cast("int"),
    )
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_digits(iban: Column) -> Column:
    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    values = F.transform(
        _extract_all(F.concat(account, country, F.lit("00")), r"\w"),
        lambda each: F.conv(each, 36, 10),
    )
    rest = F.aggregate(
        values,
        F.lit(0),
        lambda so_far, value: F.concat_ws("", so_far, value).cast("int") % 97,
    )
    return F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), account)


def _build_ssn_format() -> PiiFormat:
    """The area is from 001 to 899 but never 666, and neither group nor serial is zero."""

    def read(found: Column) -> Column:
        area, group, serial = (_numbers(found)[position] for position in range(3))
        return F.array(
            digit(area - 1 - (area > 666).cast("int"), 898),
            digit(group - 1, 99),
            digit(serial - 1, 9999),
        )

    def write(found: Column, values: Column) -> Column:
        area = values[0] + 1 + (values[0] >= 665).cast("int")
        return _replace_numbers(found, F.array(area, values[1] + 1, values[2] + 1))

    return PiiFormat(
        _with_boundaries(r"\d{3}-\d\d-\d{4}"),
        lambda found: ~found.rlike("^(000|666|9)|-00-|-0000"),
        read,
        write,
    )


def _build_ip_address_format() -> PiiFormat:
    """Every octet is at most 255 and keeps its number of digits, leading zeros aside."""

    def least(octet: Column) -> Column:
        return F.when(octet >= 100, 100).when(octet >= 10, 10).otherwise(0)

    def as_digit(octet: Column) -> Column:
        return digit(
            octet - least(octet),
            F.when(octet >= 100, 156).when(octet >= 10, 90).otherwise(10),
        )

    def write(found: Column, values: Column) -> Column:
        return _replace_numbers(
            found,
            F.zip_with(_numbers(found), values, lambda old, value: least(old) + value),
        )

    return PiiFormat(
        _with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        lambda found: F.array_max(_numbers(found)) <= 255,
        lambda found: F.transform(_numbers(found), as_digit),
        write,
    )


def dates(day_first: bool = False) -> PiiFormat:
    """Calendar dates such as 1987-03-25, 25.03.1987 and 03/25/1987; one day has one pseudonym in all layouts.

    ``day_first`` says how to read the last layout. A date that fits only the other way is read and written that
    way, and can be restored only if its pseudonym happens to be just as unmistakable.
    """
    over_twelve = r"(?:1[3-9]|[23]\d)"
    starts_with_day = (
        rf"^\d\d(?:\.|.(?!{over_twelve}))"
        if day_first
        else rf"^(?:\d\d\.|{over_twelve})"
    )

    def layout(found: Column) -> Column:
        order = (
            F.when(found.rlike(r"^\d{4}"), "ymd")
            .when(found.rlike(starts_with_day), "dmy")
            .otherwise("mdy")
        )
        return _extract_all(order, ".")

    def day_number(found: Column) -> Column:
        parts = F.map_from_arrays(layout(found), _extract_all(found, r"\d+"))
        day = bind_once(
            parts,
            lambda part: F.concat_ws("-", part["y"], part["m"], part["d"]).try_cast(
                "date"
            ),
        )
        return F.date_diff(day, F.expr(_FIRST_DAY))

    def as_digits(day: Column) -> Column:
        return F.array(
            digit(F.floor(day / _ERA_DAYS), _ERAS), digit(day % _ERA_DAYS, _ERA_DAYS)
        )

    def write(found: Column, values: Column) -> Column:
        day = F.date_add(F.expr(_FIRST_DAY), values[0] * _ERA_DAYS + values[1])
        parts = F.map_from_arrays(F.lit(["y", "m", "d"]), _numbers(day.cast("string")))
        return _replace_numbers(
            found, F.transform(layout(found), lambda part: parts[part])
        )

    layouts = "|".join(
        rf"\d{{4}}{mark}\d\d{mark}\d\d|\d\d{mark}\d\d{mark}\d{{4}}"
        for mark in ("-", "/", r"\.")
    )
    return PiiFormat(
        _with_boundaries(layouts),
        lambda found: day_number(found).between(0, _ERAS * _ERA_DAYS - 1),
        lambda found: bind_once(day_number(found), as_digits),
        write,
    )


# Where formats could match at the same place, the first counts. What stays readable: the domain of an e-mail address,
# the country and letters of an IBAN, the first two digits of a card and the first one or two of a country code.
PII_FORMATS: Mapping[str, PiiFormat] = {
    "email": _build_alphanumeric_format(
        r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
        r"[A-Za-z0-9](?=.*@)",
    ),
    "iban": _build_alphanumeric_format(
        _with_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
        ),
        r"(?<=.{4})\d",
        _with_iban_digits,
    ),
    "card": _build_alphanumeric_format(
        _with_boundaries(
            r"\d{16}|\d{4}(?:[ -]\d{4}){3}|(?:2[2-7]|[3-6]\d)(?:\d{11,17}|\d\d[ -]\d{6}[ -]\d{4,5})"
        ),
        r"(?<=..)\d(?=.)",
        _with_luhn_digit,
    ),
    "ssn": _build_ssn_format(),
    "ipv4": _build_ip_address_format(),
    "date": dates(),
    "phone": _build_alphanumeric_format(
        _with_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
            r"|\+1(?:[ .-]?\d){10}|\+[2-9](?:[ ().-]{0,2}\d){7,14}"
        ),
        r"(?<!\+)(?<!\+[2-689])\d(?!(?<=^1)(?:\D*\d){10})",
    ),
}


def pseudonymise(
    docs: DataFrame,
    secret: bytes,
    formats: Mapping[str, PiiFormat] = PII_FORMATS,
    restore: bool = False,
) -> DataFrame:
    """For every row its ``doc_id``, its ``text`` with pseudonyms, and the ``kinds`` of the values replaced, in order.

    A text keeps its length, and whatever fails validation stays as it is. A null text stays null and has no kinds.
    With ``restore`` and the same ``secret``, pseudonyms are turned back into their values.
    """
    if len(secret) < 16:
        raise ValueError("The secret must have at least 16 bytes")
    key = hashlib.sha256(secret).digest()
    text = F.col("text")
    any_kind = "|".join(f"(?:{each.pattern})" for each in formats.values())

    def first_that(
        holds: Callable[[str, PiiFormat], Column],
        then: Callable[[str, PiiFormat], Column],
    ) -> Column:
        first, *others = (
            (holds(name, each), then(name, each)) for name, each in formats.items()
        )
        return reduce(lambda chosen, case: chosen.when(*case), others, F.when(*first))

    def kind_of(found: Column) -> Column:
        return first_that(
            lambda _, each: found.rlike(f"^(?:{each.pattern})$"),
            lambda name, each: F.when(each.is_valid(found), name),
        )

    def replace(found: Column, kind: Column) -> Column:
        def by_kind(use: Callable[[PiiFormat], Column]) -> Column:
            return first_that(lambda name, _: kind == name, lambda _, each: use(each))

        permuted = permute(by_kind(lambda each: each.read(found)), key, kind, restore)
        pseudonym = bind_once(
            permuted, lambda values: by_kind(lambda each: each.write(found, values))
        )
        return F.when(kind.isNull(), found).otherwise(pseudonym)

    # Every format has a digit or an at sign, which is far quicker to look for.
    found = F.when(text.rlike("[0-9@]"), _extract_all(text, any_kind)).otherwise(
        F.array()
    )
    candidates = docs.select("doc_id", text, found.alias("found")).withColumn(
        "kinds", F.transform("found", kind_of)
    )
    replaced = F.array_compact("kinds")
    new_text = F.when(
        F.size(replaced) > 0,
        _replace_matches(text, any_kind, F.zip_with("found", "kinds", replace)),
    )
    return candidates.select(
        "doc_id", new_text.otherwise(text).alias("text"), replaced.alias("kinds")
    )
