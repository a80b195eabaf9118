"""File format readers implemented as column expressions over binary file content.

This allows all formats to be read in a single scan, and a corrupt file yields null instead of failing the task.
Parsing has two steps, so that only the first needs a whole file or file part in one task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from lakewright.functions import ColumnOrName, bind_once
from lakewright.functions.documents import (
    is_valid_json,
    json_text,
    build_field_schemas,
    starts_with_bracket,
)
from lakewright.sources import splitting, workbooks

# Pickle the workbook reader by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(workbooks)

_CSV_DIALECT = {"escape": '"'}
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,]+'


@dataclass(frozen=True)
class FileFormat:
    """The parsing steps for a file extension. Both steps receive the names of the requested fields.

    Args:
        open: parses a file's bytes into a struct of its declared ``columns`` and its raw, format-specific
            ``records``. Returns null if the file is unreadable.
        split: parses a record into an array of the requested fields as strings. Missing or empty fields are null.
        splitter: the name of the strategy used to split a large file into parts.
    """

    extension: str
    open: Callable[[Column, Sequence[str]], Column]
    split: Callable[[Column, Sequence[str]], Column]
    splitter: str = splitting.WHOLE


def decode_utf8(content: ColumnOrName) -> Column:
    """Decode UTF-8 bytes and strip the byte order mark. Returns null for invalid UTF-8."""
    return F.ltrim(F.try_validate_utf8(content), F.lit("\ufeff"))


def decode_lines(content: ColumnOrName) -> Column:
    """Decode a UTF-8 file into lines, splitting on LF or CRLF."""
    return F.split(decode_utf8(content), r"\r?\n")


def get_data_lines(lines: Column) -> Column:
    """Return the non-blank lines after the header."""
    return F.filter(
        lines, lambda line, index: (index > 0) & (F.trim(line, F.lit(" \r")) != "")
    )


def _open_csv(content: Column, _fields: Sequence[str]) -> Column:
    def parse_lines(lines: Column) -> Column:
        raw_names = F.regexp_extract_all(F.get(lines, 0), F.lit(_CSV_FIELD_PATTERN), 0)
        column_names = F.transform(
            raw_names,
            lambda name: F.from_csv(name, "name string", _CSV_DIALECT)["name"],
        )
        return F.when(
            lines.isNotNull(),
            _build_contents_struct(column_names, get_data_lines(lines)),
        )

    return bind_once(decode_lines(content), parse_lines)


def _parse_csv_line(line: Column, fields: Sequence[str]) -> Column:
    names = [f"field_{index}" for index in range(len(fields))]
    record = F.from_csv(
        line, ", ".join(f"{name} string" for name in names), _CSV_DIALECT
    )
    return bind_once(record, lambda parsed: F.array(*(parsed[name] for name in names)))


def _open_json(content: Column, fields: Sequence[str]) -> Column:
    """Parse a JSON array of objects. Only field values become variants, so files can exceed the variant size limit."""
    named_schema, positional_schema = map(
        ArrayType, build_field_schemas(fields, VariantType())
    )

    def parse_text(text: Column) -> Column:
        def build_contents(objects: Column) -> Column:
            keys = F.flatten(F.transform(objects, F.map_keys))
            records = F.from_json(text, named_schema).cast(positional_schema)
            return F.when(
                F.forall(objects, F.isnotnull), _build_contents_struct(keys, records)
            )

        is_array = starts_with_bracket(text, "[") & is_valid_json(text)
        return F.when(
            is_array,
            bind_once(F.from_json(text, "array<map<string,string>>"), build_contents),
        )

    return bind_once(decode_utf8(content), parse_text)


def _parse_json_object(item: Column, fields: Sequence[str]) -> Column:
    values = F.array(*(item[f"n{index}"] for index in range(len(fields))))
    return F.transform(
        F.transform(values, json_text), lambda text: F.when(text != "", text)
    )


def _open_workbook(content: Column, fields: Sequence[str]) -> Column:
    return_type = "struct<columns: array<string>, records: array<array<string>>>"
    return F.arrow_udf(workbooks.make_batch_reader(list(fields)), return_type)(content)


def _build_contents_struct(columns: Column, records: Column) -> Column:
    return F.struct(
        F.array_compact(F.array_distinct(columns)).alias("columns"),
        records.alias("records"),
    )


# A header followed by one comma-separated record per line. Fields are matched by position.
CSV = FileFormat("csv", _open_csv, _parse_csv_line, splitting.LINES)

# A single array of objects, which may span multiple lines. Fields are matched by key.
JSON = FileFormat("json", _open_json, _parse_json_object, splitting.JSON_ARRAY)

# The first sheet of a workbook, with the header in the first row. Fields are matched by header name.
XLSX = FileFormat("xlsx", _open_workbook, lambda cells, _fields: cells)
