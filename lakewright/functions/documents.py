"""Strict JSON parsing that rejects incomplete documents, keeps numbers exact and distinguishes them from strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, MapType, StructField, StructType

from lakewright.functions import ColumnOrName, column, bind_once, is_true

JSON_OBJECT = "map<string,variant>"

_PLAIN_DECIMAL_FORMAT = "0." + "#" * 30
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(text: ColumnOrName) -> Column:
    """Check whether ``text`` is a single well-formed JSON value with no trailing content. Never returns null.

    Spark stops parsing after the first value, so the text is wrapped in an array and followed by a sentinel element.
    The sentinel is the text's own digest, so input that closes the array early cannot forge it.
    """
    digest = F.md5(text)
    envelope = F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    return is_true(
        F.slice(F.from_json(envelope, "array<string>", _STRICT_JSON_OPTIONS), 2, 2)
        == F.array(digest)
    )


def parse_json_document(text: ColumnOrName, data_type: str) -> Column:
    """Parse a JSON document as ``data_type``, or return null if it is invalid. Fields of the wrong type become null.

    If an object has duplicate keys, the last value is kept.
    """
    schema = DataType.fromDDL(data_type)

    def cast_to_schema(variant: Column) -> Column:
        # Variant handles type mismatches best, but may reject duplicate keys and very large documents.
        fallback = _deduplicate_map_keys(F.from_json(text, schema), schema)
        return F.when(
            variant.isNotNull(), F.try_variant_get(variant, "$", data_type)
        ).otherwise(fallback)

    return F.when(
        is_valid_json(text), bind_once(F.try_parse_json(text), cast_to_schema)
    )


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether ``text`` is a single complete JSON object. Never returns null."""
    return is_valid_json(text) & starts_with_bracket(text, "{")


def starts_with_bracket(text: ColumnOrName, bracket: str) -> Column:
    """Check whether a JSON string starts with ``bracket``, ignoring leading whitespace."""
    return F.ltrim(text, F.lit(" \t\r\n")).startswith(bracket)


def has_key(text: ColumnOrName, key: str) -> Column:
    """Check whether a JSON object has ``key``, parsing only if it contains the key or an escape that may encode it."""
    may_have_key = column(text).contains(key) | column(text).contains("\\")
    return may_have_key & F.array_contains(F.json_object_keys(text), key)


def extract_json_numbers(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Extract ``keys`` from a JSON object into a struct of doubles. Values that are not JSON numbers become null.

    Keys are arbitrary strings and may differ only in case, so struct fields are named by position: ``n0``, ``n1``, ...
    """
    by_key, by_position = build_field_schemas(keys, DoubleType())
    unused_key = "".join(keys) + "_"
    return F.from_json(
        text, by_key, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": unused_key}
    ).cast(by_position)


def build_field_schemas(
    keys: Sequence[str], field_type: DataType
) -> tuple[StructType, StructType]:
    """Build a schema for parsing an object's ``keys`` and an equivalent schema with positional field names."""
    by_key = StructType([StructField(key, field_type) for key in keys])
    return by_key, StructType(
        [StructField(f"n{position}", field_type) for position in range(len(keys))]
    )


def json_text(value: Column) -> Column:
    """Cast a variant to string, expanding scientific notation (``1e3`` to ``1000``) so the string parsers accept it."""

    def to_plain_notation(text: Column) -> Column:
        is_float = (text.contains("E") | text.endswith(".0")) & (
            F.schema_of_variant(value) == "DOUBLE"
        )
        formatted = F.call_function(
            "format_number", value.try_cast("double"), F.lit(_PLAIN_DECIMAL_FORMAT)
        )
        return F.when(is_float, formatted).otherwise(text)

    return bind_once(value.try_cast("string"), to_plain_notation)


def _deduplicate_map_keys(value: Column, data_type: DataType) -> Column:
    """Keep the last entry per map key. Spark's JSON parser deduplicates struct fields but not map keys."""

    def deduplicate_entries(entries: Column) -> Column:
        def is_last_occurrence(entry: Column, position: Column) -> Column:
            return (
                F.array_position(F.reverse(entries["key"]), entry["key"])
                == F.size(entries) - position
            )

        return F.map_from_entries(F.filter(entries, is_last_occurrence))

    if isinstance(data_type, MapType):
        return bind_once(F.map_entries(value), deduplicate_entries)
    for field in data_type if isinstance(data_type, StructType) else ():
        if "map<" in field.simpleString():
            value = value.withField(
                f"`{field.name}`",
                _deduplicate_map_keys(value[field.name], field.dataType),
            )
    return value
