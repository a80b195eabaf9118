"""Helpers for building synthetic input files for tests."""

import io
import json
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape

from lakewright.plans.listings.layouts import USA

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(str):
    """Raw XML inserted after a cell's address attribute, for cell types that plain values cannot express."""


def workbook(rows: Sequence[Sequence], shared_strings: bool = False) -> bytes:
    """Build an XLSX file with ``rows`` in its first sheet, stored as ``sheet2.xml``. ``None`` omits a cell."""
    string_table: list[str] = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if shared_strings:
            string_table.append(f'<si><t xml:space="preserve">{escape(value)}</t></si>')
            return f'<c r="{address}" t="s"><v>{len(string_table) - 1}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'

    def render_row(row_number: int, cells: Sequence) -> str:
        xml_cells = (
            render_cell(f"{chr(65 + i)}{row_number}", value)
            for i, value in enumerate(cells)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(xml_cells)}</row>'

    def render_sheet(sheet_rows: Sequence[Sequence]) -> str:
        body = "".join(
            render_row(row_number, cells)
            for row_number, cells in enumerate(sheet_rows, start=1)
        )
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'

    targets = {
        "worksheets/sheet1.xml": "worksheet",
        "/xl/worksheets/sheet2.xml": "worksheet",
        "text.xml": "sharedStrings",
    }
    relationships = (
        f'<Relationship Id="rId{rel_id}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (target, rel_type) in enumerate(targets.items(), start=1)
    )
    sheets = '<sheet name="Listings" sheetId="2" r:id="rId2"/><sheet name="Notes" sheetId="1" r:id="rId1"/>'
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>',
        "xl/worksheets/sheet1.xml": render_sheet([["PropertyRef"], ["not a listing"]]),
        "xl/worksheets/sheet2.xml": render_sheet(rows),
        "xl/text.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(string_table)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_usa_file(*listing_ids: str, price: int = 100) -> bytes:
    lines = [
        f"{listing_id},Agent,Condo,Town,NY,Land,2,1,800,{price},01/31/2025,Active,,,"
        for listing_id in listing_ids
    ]
    return "\n".join([",".join(USA.fields), *lines]).encode()


def make_europe_file(*listing_ids: str) -> bytes:
    defaults = {
        "city": "Town",
        "country_code": "DE",
        "asking_price": 100,
        "listed_on": "31-01-2025",
    }
    return json.dumps(
        [{"listing_id": listing_id, **defaults} for listing_id in listing_ids], indent=1
    ).encode()


def make_apac_file(*listing_ids: str) -> bytes:
    header = ["PropertyRef", "CityName", "Price_USD", "DateListed", "ViewType"]
    return workbook(
        [
            header,
            *(
                [listing_id, "Town", 100, "2025/01/31", "Sea"]
                for listing_id in listing_ids
            ),
        ]
    )
