"""Row-by-row Python reference implementation of the listing rules, used to verify the Spark jobs."""

import csv
import io
import json
import re
import zipfile
from dataclasses import dataclass
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from xml.dom import minidom

import pyarrow.parquet as pq

from lakewright.plans.listings.layouts import (
    APAC,
    COUNTRY_NAMES,
    EUROPE,
    UNIFIED_SCHEMA,
    USA,
)
from lakewright.plans.listings.mappings import PROPERTY_TYPES

LAYOUTS_BY_EXTENSION = {layout.extension: layout for layout in (USA, EUROPE, APAC)}
DATE_FORMATS = {"csv": "%m/%d/%Y", "json": "%d-%m-%Y", "xlsx": "%Y/%m/%d"}


@dataclass
class ListingFile:
    name: str
    extension: str
    arrived_at: datetime
    content: bytes
    problem: str | None
    columns: set[str]
    records: list[dict]


@cache
def listing_files(data_dir: str) -> list[ListingFile]:
    landing_files = pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    return [
        _parse_listing_file(*row.values())
        for row in landing_files
        if row["file_path"].startswith("listings/")
    ]


def bronze(data_dir: str) -> list[dict]:
    return [record for file in listing_files(data_dir) for record in file.records]


def get_first_failed_rule(record: dict) -> str | None:
    area = record["area_sqft"]
    violations = {
        "null_id": record["listing_id"] is None,
        "invalid_price": (record["listing_price"] or 0) <= 0,
        "null_city": record["city"] is None,
        "null_date": record["list_date"] is None,
        "invalid_bedrooms": (record["bedrooms"] or 0) < 0,
        "invalid_bathrooms": (record["bathrooms"] or 0) < 0,
        "invalid_area": area is not None and not 50 <= area <= 50000,
    }
    return next((rule for rule, is_violated in violations.items() if is_violated), None)


def silver(data_dir: str) -> list[dict]:
    type_lookup = {alias.lower(): name for alias, name in PROPERTY_TYPES.items()}
    cleaned = [
        record
        | {
            "country": _to_title_case(record["country"]),
            "city": _to_title_case(record["city"]),
        }
        | {
            "property_type": type_lookup.get(
                (record["property_type"] or "").lower(), "Other"
            )
        }
        for record in bronze(data_dir)
        if not get_first_failed_rule(record)
    ]
    cleaned.sort(
        key=lambda row: [
            (row[name] is not None, row[name]) for name in ("ingested_at", *sorted(row))
        ]
    )
    return list({record["listing_id"]: record for record in cleaned}.values())


def round_half_up(number: Decimal | None, step: str) -> Decimal | None:
    return None if number is None else number.quantize(Decimal(step), ROUND_HALF_UP)


def _parse_listing_file(path: str, arrived_at: datetime, content: bytes) -> ListingFile:
    name = path.partition("/")[2]
    extension = name.rpartition(".")[2].lower() if "." in name else "unknown"
    file = ListingFile(name, extension, arrived_at, content, None, set(), [])
    if extension not in LAYOUTS_BY_EXTENSION:
        file.problem = f"Unsupported file format: .{extension}"
        return file
    try:
        file.columns, raw_records = {
            "csv": _read_csv,
            "json": _read_json,
            "xlsx": _read_xlsx,
        }[extension](content)
    except (ValueError, KeyError, zipfile.BadZipFile):
        file.problem = "Unreadable file"
        return file
    file.records = [_normalize_record(file, record) for record in raw_records]
    return file


def _read_csv(content: bytes) -> tuple[set, list[dict]]:
    header, *lines = re.split("\r?\n", content.decode())
    rows = (next(csv.reader([line])) for line in lines if line.strip())
    return set(next(csv.reader([header]))) - {""}, [
        dict(zip(USA.fields, row)) for row in rows
    ]


def _read_json(content: bytes) -> tuple[set, list[dict]]:
    items = json.loads(content, parse_float=Decimal, parse_int=Decimal)
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        raise ValueError("not an array of objects")
    return {key for item in items for key in item}, items


def _read_xlsx(content: bytes) -> tuple[set, list[dict]]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(part: str, tag: str) -> list:
        return minidom.parseString(
            archive.read("xl/" + part.removeprefix("/xl/"))
        ).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def parse_cell(cell) -> str | Decimal:
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        return (
            Decimal(raw_value)
            if raw_value and not cell_type
            else raw_value or get_text(cell, "t")
        )

    rels = {
        rel.getAttribute("Id"): rel
        for rel in read_elements("_rels/workbook.xml.rels", "Relationship")
    }
    string_parts = [
        rel.getAttribute("Target")
        for rel in rels.values()
        if "shared" in rel.getAttribute("Type")
    ]
    shared_strings = [
        get_text(item, "t")
        for part in string_parts
        for item in read_elements(part, "si")
    ]
    sheet_path = rels[
        read_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    ].getAttribute("Target")
    header, *rows = [
        {
            cell.getAttribute("r")[0]: parse_cell(cell)
            for cell in row.childNodes
            if parse_cell(cell) != ""
        }
        for row in read_elements(sheet_path, "row")
    ] or [{}]
    return set(header.values()), [
        {name: row.get(letter) for letter, name in header.items()}
        for row in rows
        if row
    ]


def _normalize_record(file: ListingFile, record: dict) -> dict:
    layout = LAYOUTS_BY_EXTENSION[file.extension]
    row = dict.fromkeys(UNIFIED_SCHEMA)
    row.update(
        {
            name: record.get(field)
            for field, name in layout.fields.items()
            if name and record.get(field) != ""
        }
    )
    area = _parse_decimal(row["area_sqft"])
    status = row["status"]
    prop_type = row["property_type"]
    if layout is EUROPE:
        area = area and round_half_up(area * Decimal("10.764"), "0.1")
        status = _to_title_case(status)
        prop_type = _to_title_case(prop_type)
        row["country"] = COUNTRY_NAMES.get(row["country"], row["country"])
    if layout is APAC:
        status = {"Available": "Active", "Sold": "Sold"}.get(status)
        prop_type = "Apartment" if prop_type == "Studio" else _to_title_case(prop_type)
    return row | {
        "listing_id": None if row["listing_id"] is None else str(row["listing_id"]),
        "property_type": prop_type,
        "bedrooms": _parse_int(row["bedrooms"]),
        "bathrooms": _parse_int(row["bathrooms"]),
        "area_sqft": None if area is None else float(area),
        "listing_price": round_half_up(_parse_decimal(row["listing_price"]), "0.01"),
        "price_per_sqft": round_half_up(_parse_decimal(row["price_per_sqft"]), "0.01"),
        "list_date": _parse_date(row["list_date"], DATE_FORMATS[file.extension]),
        "status": status if status in ("Active", "Sold") else "Other",
        "source_region": layout.region,
        "source_file": file.name,
        "ingested_at": file.arrived_at,
    }


def _parse_decimal(value) -> Decimal | None:
    if isinstance(value, str) and re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", value):
        return Decimal(value)
    return value if isinstance(value, Decimal) else None


def _parse_int(value) -> int | None:
    number = _parse_decimal(value)
    is_invalid = (
        number is None or number % 1 or (isinstance(value, str) and "." in value)
    )
    return None if is_invalid else int(number)


def _parse_date(text, date_format: str):
    try:
        return datetime.strptime(text, date_format).date() if len(text) == 10 else None
    except (TypeError, ValueError):
        return None


def _to_title_case(text: str | None) -> str | None:
    return text and " ".join(word.capitalize() for word in text.strip(" ").split(" "))
