"""Listing file layouts for each regional office and their mappings to the unified schema.

Files are routed by extension, so supporting another format means adding one ``Layout`` to ``LAYOUTS``. The fields
and country names defined here seed the mapping tables, which loads read at runtime.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.parsing import (
    MONEY_TYPE,
    to_date,
    to_money,
    to_number,
    to_whole_number,
)
from lakewright.functions.text import decode, standardise, title
from lakewright.sources.file_formats import CSV, JSON, XLSX, FileFormat

# The unified schema. Only Excel files have the extra columns, which are added to the bronze table when first loaded.
COMMON_SCHEMA = {
    "listing_id": "string",
    "agent_name": "string",
    "property_type": "string",
    "city": "string",
    "state": "string",
    "country": "string",
    "bedrooms": "int",
    "bathrooms": "int",
    "area_sqft": "double",
    "listing_price": MONEY_TYPE,
    "list_date": "date",
    "status": "string",
    "description": "string",
    "listing_url": "string",
    "source_region": "string",
    "source_file": "string",
    "ingested_at": "timestamp",
}
EXTRA_SCHEMA = {
    "price_per_sqft": MONEY_TYPE,
    "view_type": "string",
    "furnished_status": "string",
}
UNIFIED_SCHEMA = {**COMMON_SCHEMA, **EXTRA_SCHEMA}

SQUARE_FEET_PER_SQUARE_METRE = Decimal("10.764")

# Country names by ISO 3166 code for the countries covered by the European office.
COUNTRY_NAMES = {
    "GB": "United Kingdom",
    "FR": "France",
    "DE": "Germany",
    "ES": "Spain",
    "NL": "Netherlands",
    "IT": "Italy",
    "BE": "Belgium",
    "PT": "Portugal",
    "CH": "Switzerland",
    "AT": "Austria",
}

Conversion = Callable[[Column], Column]

_COMMON_CONVERSIONS: dict[str, Conversion] = {
    "bedrooms": to_whole_number,
    "bathrooms": to_whole_number,
    "area_sqft": to_number,
    "listing_price": to_money,
    "price_per_sqft": to_money,
}


@dataclass(frozen=True)
class Layout:
    """The file format and column mappings for one regional office.

    Args:
        fields: source fields in file order, each mapped to its target column, or to ``None`` to drop it.
        conversions: office-specific conversions from raw strings, keyed by target column.
        country_names: country names by source code; unmapped values pass through unchanged.
    """

    region: str
    file_format: FileFormat
    fields: Mapping[str, str | None]
    conversions: Mapping[str, Conversion]
    country_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def extension(self) -> str:
        return self.file_format.extension

    def open(self, content: Column) -> Column:
        """Parse file bytes into a struct of ``columns`` and ``records``, or null if the file is unreadable."""
        return self.file_format.open(content, list(self.fields))

    def split(self, record: Column) -> Column:
        """Split a record into raw string values, in field order."""
        return self.file_format.split(record, list(self.fields))

    def values(self, record: Column) -> dict[str, Column]:
        """Build this layout's target column expressions from a record returned by ``split``.

        If several fields map to the same column, the first non-null value is used.
        """
        conversions = {**_COMMON_CONVERSIONS, **self.conversions}
        raw_values = {}
        if self.country_names:
            conversions["country"] = partial(decode, names=self.country_names)
        for position, name in enumerate(self.fields.values()):
            if name:
                raw = F.get(record, position)
                raw_values[name] = (
                    F.coalesce(raw_values[name], raw) if name in raw_values else raw
                )
        converted = {
            name: conversions[name](raw) if name in conversions else raw
            for name, raw in raw_values.items()
        }
        return {**converted, "source_region": F.lit(self.region)}


def _to_square_feet(square_metres: Column) -> Column:
    """Convert to square feet, rounded to one decimal place. Uses decimals, falling back to doubles on overflow."""
    exact_sqft = F.round(
        to_number(square_metres, "decimal(32,20)")
        * F.lit(SQUARE_FEET_PER_SQUARE_METRE),
        1,
    )
    return F.coalesce(
        exact_sqft.cast("double"),
        F.round(to_number(square_metres) * float(SQUARE_FEET_PER_SQUARE_METRE), 1),
    )


def _make_status_conversion(active_label: str, ignore_case: bool = False) -> Conversion:
    return partial(
        standardise,
        spellings={active_label: "Active", "Sold": "Sold"},
        default="Other",
        ignore_case=ignore_case,
    )


USA = Layout(
    region="USA",
    file_format=CSV,
    fields={
        "ListingID": "listing_id",
        "AgentName": "agent_name",
        "PropertyType": "property_type",
        "City": "city",
        "State": "state",
        "Country": "country",
        "Bedrooms": "bedrooms",
        "Bathrooms": "bathrooms",
        "SqFt": "area_sqft",
        "ListingPrice": "listing_price",
        "ListDate": "list_date",
        "Status": "status",
        "Description": "description",
        "URL": "listing_url",
        "LastModified": None,
    },
    conversions={
        "list_date": partial(to_date, pattern="MM/dd/yyyy"),
        "status": _make_status_conversion("Active"),
    },
)

EUROPE = Layout(
    region="Europe",
    file_format=JSON,
    fields={
        "listing_id": "listing_id",
        "agent_name": "agent_name",
        "agent_email": None,
        "property_type": "property_type",
        "city": "city",
        "country_code": "country",
        "num_bedrooms": "bedrooms",
        "num_bathrooms": "bathrooms",
        "area_sqm": "area_sqft",
        "asking_price": "listing_price",
        "listed_on": "list_date",
        "status": "status",
        "description": "description",
        "listing_url": "listing_url",
        "last_modified": None,
    },
    conversions={
        "property_type": title,
        "area_sqft": _to_square_feet,
        "list_date": partial(to_date, pattern="dd-MM-yyyy"),
        "status": lambda raw: _make_status_conversion("Active", ignore_case=True)(
            F.trim(raw)
        ),
    },
    country_names=COUNTRY_NAMES,
)

APAC = Layout(
    region="APAC",
    file_format=XLSX,
    fields={
        "PropertyRef": "listing_id",
        "ListingAgent": "agent_name",
        "Type": "property_type",
        "CityName": "city",
        "Location": "country",
        "BedCount": "bedrooms",
        "BathCount": "bathrooms",
        "FloorArea_sqft": "area_sqft",
        "Price_USD": "listing_price",
        "PricePerSqFt": "price_per_sqft",
        "DateListed": "list_date",
        "ListingStatus": "status",
        "ViewType": "view_type",
        "FurnishedStatus": "furnished_status",
        "Description": "description",
        "LastUpdated": None,
    },
    conversions={
        "property_type": lambda raw: title(decode(raw, {"Studio": "Apartment"})),
        "list_date": partial(to_date, pattern="yyyy/MM/dd"),
        "status": _make_status_conversion("Available"),
    },
)

LAYOUTS = (USA, EUROPE, APAC)
