"""Mapping tables for the listings load, so new fields, country codes and property type aliases need no code change."""

import dataclasses
import re
from datetime import UTC, datetime

from lakewright.plans.listings.layouts import LAYOUTS, Layout
from lakewright.sources.journal import Journal, Record
from lakewright.sources.warehouse import Warehouse

# Maps source values to standard property types; unmapped values become "Other".
PROPERTY_TYPES = {
    "Apartment": "Apartment",
    "Flat": "Apartment",
    "Studio": "Apartment",
    "Condo": "Apartment",
    "House": "House",
    "Single Family": "House",
    "Bungalow": "House",
    "Villa": "Villa",
    "Townhouse": "Townhouse",
    "Penthouse": "Penthouse",
    "Multi-Family": "Multi-Family",
}

# Metadata columns populated by the load itself.
_RESERVED_COLUMNS = ("source_region", "source_file", "ingested_at")


class ListingMappings:
    """Control tables for column, country and property type mappings, each seeded only if empty.

    A later entry overrides an earlier one for the same field, code or alias. Mappings are applied as lookup
    expressions rather than joins, so they cannot drop or duplicate records.
    """

    def __init__(self, warehouse: Warehouse):
        def init_journal(
            name: str, columns: tuple[str, ...], entries: list[tuple]
        ) -> Journal:
            journal = warehouse.journal(
                name,
                dict.fromkeys(columns, "string") | {"added_at": "timestamp"},
                columns[:2],
            )
            if not journal.last_number():
                seed_records = [
                    _with_added_at(**dict(zip(columns, entry))) for entry in entries
                ]
                journal.revise(lambda latest: [] if latest else seed_records)
            return journal

        fields = [
            (layout.extension, *entry)
            for layout in LAYOUTS
            for entry in layout.fields.items()
        ]
        countries = [
            (layout.extension, *entry)
            for layout in LAYOUTS
            for entry in layout.country_names.items()
        ]
        self.columns = init_journal(
            "listing_columns", ("file_format", "source_column", "target_column"), fields
        )
        self.countries = init_journal(
            "listing_countries", ("file_format", "code", "country"), countries
        )
        self.spellings = init_journal(
            "listing_property_types",
            ("spelling", "property_type"),
            list(PROPERTY_TYPES.items()),
        )

    def add_column(
        self, file_format: str, source_column: str, target_column: str | None
    ) -> None:
        """Map a source field to a column, or ``None`` to drop it. New columns are strings; new CSV fields come last."""
        if target_column and (
            target_column in _RESERVED_COLUMNS
            or not re.fullmatch("[a-z][a-z0-9_]*", target_column)
        ):
            raise ValueError(
                f"No field can be mapped to a column named {target_column!r}"
            )
        entry = _with_added_at(
            file_format=_known(file_format),
            source_column=source_column,
            target_column=target_column,
        )
        self.columns.append(entry)

    def add_country(self, file_format: str, code: str, country: str) -> None:
        """Map a country code to a country name. The code must match exactly."""
        self.countries.append(
            _with_added_at(file_format=_known(file_format), code=code, country=country)
        )

    def add_property_type(self, alias: str, property_type: str) -> None:
        """Map a case-insensitive alias to its standard property type in silver."""
        self.spellings.append(
            _with_added_at(spelling=alias, property_type=property_type)
        )

    def layouts(self) -> list[Layout]:
        """Return the layouts with fields and country names loaded from the mapping tables."""
        columns = self.columns.records()
        countries = self.countries.records()

        def build_mapping(
            records: list[Record], layout: Layout, key: str, value: str
        ) -> dict[str, str]:
            return {
                record[key]: record[value]
                for record in records
                if record["file_format"] == layout.extension
            }

        return [
            dataclasses.replace(
                layout,
                fields=build_mapping(columns, layout, "source_column", "target_column"),
                country_names=build_mapping(countries, layout, "code", "country"),
            )
            for layout in LAYOUTS
        ]

    def property_types(self) -> dict[str, str]:
        """Return the standard property types, keyed by lowercase alias."""
        return {
            record["spelling"].lower(): record["property_type"]
            for record in self.spellings.records()
        }


def _with_added_at(**values: str | None) -> Record:
    return {**values, "added_at": datetime.now(UTC)}


def _known(file_format: str) -> str:
    if file_format not in (layout.extension for layout in LAYOUTS):
        raise ValueError(f"No office delivers {file_format!r} files")
    return file_format
