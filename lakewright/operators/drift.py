"""Schema drift: the fields of JSON payloads that appear, vanish or change their name over time."""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.documents import has_key, extract_json_numbers
from lakewright.operators.shaping import with_column_computed_once

# No table can be planned with many more columns; so many names come from a sender that invents them without end.
MAX_PAYLOAD_FIELDS = 10_000

_SNAKE_CASE_PATTERN = re.compile(r"[a-z][a-z0-9]*(_[a-z0-9]+)*")


def field_names(rows: DataFrame, payload: str) -> list[str]:
    """All keys that occur in JSON objects, sorted. Raises ``ValueError`` if they are ``RUNAWAY_FIELDS`` or more."""
    names = (
        rows.select(F.explode(F.json_object_keys(payload)))
        .distinct()
        .take(MAX_PAYLOAD_FIELDS)
    )
    if len(names) == MAX_PAYLOAD_FIELDS:
        raise ValueError(
            f"{payload} has {MAX_PAYLOAD_FIELDS} or more different fields, too many to give each a column"
        )
    return sorted(name for (name,) in names)


def fields_to_columns(
    rows: DataFrame, payload: str, names: Sequence[str], renames: Mapping[str, str]
) -> DataFrame:
    """Replace JSON objects with a numeric column for each of the fields ``names``, under its current name.

    ``renames`` maps former names to current ones; a former name counts only where the current one is absent.
    """
    taken = set(rows.columns)
    current = list(dict.fromkeys(renames.get(name, name) for name in names))
    read = current + [old for old, new in renames.items() if new in current]
    number_of = {
        name: F.col("_numbers")[f"n{position}"] for position, name in enumerate(read)
    }

    def value(name: str) -> Column:
        former = [number_of[old] for old, new in renames.items() if new == name]
        return F.coalesce(
            number_of[name],
            *(F.when(~has_key(payload, name), number) for number in former),
        )

    columns = {column_name(name, taken): value(name) for name in current}
    return (
        with_column_computed_once(rows, "_numbers", extract_json_numbers(payload, read))
        .withColumns(columns)
        .drop(payload, "_numbers")
    )


def column_name(field: str, taken: Collection[str]) -> str:
    """The column for a field. A name that could clash, also by case, is made unique by appending its bytes in hex."""
    if _SNAKE_CASE_PATTERN.fullmatch(field) and field not in taken:
        return field
    return f"field_{re.sub('[^a-z0-9]', '', field.lower())}__{field.encode().hex()}"


def classify_drift(
    before: Column, after: Column, renames: Mapping[str, str]
) -> dict[str, Column]:
    """``added_fields``, ``renamed_fields`` and ``dropped_fields`` between two arrays of names, each sorted.

    A rename, written ``old>new``, is one name of a pair vanishing while the other appears. It may go in either
    direction, since senders get rolled back.
    """
    appeared = F.array_except(after, before)
    vanished = F.array_except(before, after)
    both_ways = [*renames.items(), *((new, old) for old, new in renames.items())]
    pairs = F.array(*(F.array(F.lit(old), F.lit(new)) for old, new in both_ways)).cast(
        "array<array<string>>"
    )
    renamed = F.filter(
        pairs,
        lambda pair: F.array_contains(vanished, pair[0])
        & F.array_contains(appeared, pair[1]),
    )
    return {
        "added_fields": F.sort_array(F.array_except(appeared, F.flatten(renamed))),
        "renamed_fields": F.sort_array(
            F.transform(renamed, lambda pair: F.array_join(pair, ">"))
        ),
        "dropped_fields": F.sort_array(F.array_except(vanished, F.flatten(renamed))),
    }
