"""Parses xlsx workbooks inside Spark tasks, since Spark has no built-in reader for them."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Callable, Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa

_CONTENTS_TYPE = pa.struct(
    {"columns": pa.list_(pa.string()), "records": pa.list_(pa.list_(pa.string()))}
)

# Exceptions raised when reading a corrupt, encrypted or non-xlsx archive.
_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_MAX_EXPONENT = 400


def make_batch_reader(fields: list[str]) -> Callable[[pa.Array], pa.Array]:
    """Return a function that parses an Arrow batch of workbooks, preserving nulls."""

    def read_batch(workbooks: pa.Array) -> pa.Array:
        contents = [
            read_workbook(workbook.as_py(), fields) if workbook.is_valid else None
            for workbook in workbooks
        ]
        return pa.array(contents, _CONTENTS_TYPE)

    return read_batch


def read_workbook(content: bytes, fields: list[str]) -> dict | None:
    """Return the first sheet's header names and the ``fields`` of each non-empty row, or ``None`` if unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            rows = _iter_first_sheet_rows(archive)
            header = next(rows, {})
            positions = {name: position for position, name in reversed(header.items())}
            field_positions = [positions.get(field) for field in fields]
            records = [
                [row.get(position) for position in field_positions]
                for row in rows
                if row
            ]
    except _READ_ERRORS:
        return None
    return {"columns": list(dict.fromkeys(header.values())), "records": records}


def _iter_first_sheet_rows(archive: zipfile.ZipFile) -> Iterator[dict[int, str]]:
    """Yield each row's non-empty cells by column number, streaming to avoid holding the full XML tree in memory."""
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    part_names = {
        relationship.get("Id"): _resolve_part_name(relationship)
        for relationship in relationships
    }
    shared_strings = [
        _extract_text(item)
        for relationship in relationships
        if relationship.get("Type", "").endswith("/sharedStrings")
        for item in ElementTree.fromstring(
            archive.read(_resolve_part_name(relationship))
        )
    ]
    sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    relationship_id = {_local_name(name): value for name, value in sheet.items()}["id"]
    for _, element in ElementTree.iterparse(archive.open(part_names[relationship_id])):
        if element.tag.endswith("row"):
            yield _read_row_cells(element, shared_strings)
            element.clear()


def _read_row_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> dict[int, str]:
    cells, position = {}, 0
    for cell in row:
        letters = cell.get("r", "").rstrip("0123456789")
        position = _parse_column_number(letters) if letters else position + 1
        if value := _read_cell_value(cell, shared_strings):
            cells[position] = value
    return cells


def _read_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    """Return a cell's value as a string, using the cached result for a formula."""
    cell_type = cell.get("t", "n")
    for child in cell:
        if child.tag.endswith("is"):
            return _extract_text(child)
        if child.tag.endswith("v") and child.text and cell_type != "e":
            if cell_type == "s":
                return shared_strings[int(child.text)]
            if cell_type == "b":
                return "TRUE" if child.text == "1" else "FALSE"
            return _normalise_number(child.text) if cell_type == "n" else child.text
    return None


def _extract_text(item: ElementTree.Element) -> str:
    """Return a string item's text, concatenating rich text runs and skipping phonetic hints."""
    text = ""
    for child in item:
        name = _local_name(child.tag)
        if name == "t":
            text += child.text or ""
        elif name == "r":
            text += _extract_text(child)
    return text


def _normalise_number(text: str) -> str:
    """Normalise a number to plain decimal notation, e.g. ``3.0`` to ``3`` and ``1.2E+3`` to ``1200``."""
    if text.isdigit():
        return text
    try:
        number = Decimal(text)
    except ArithmeticError:
        return text
    if not number.is_finite() or abs(number.adjusted()) > _MAX_EXPONENT:
        return text
    return format(number.normalize(), "f")


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _resolve_part_name(relationship: ElementTree.Element) -> str:
    return posixpath.normpath(
        posixpath.join("/xl", relationship.attrib["Target"])
    ).lstrip("/")


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]
